"""Operators that prepare text, pages and vectors as training data for language models.

Each module holds one operator and the query that applies it to its whole table.
Everything here may be left out: no other part of the library imports it.
"""
