"""Reusable DataFrame operators: cleansing, windows, joins, profiling and sketches."""
