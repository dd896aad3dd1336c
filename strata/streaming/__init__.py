"""Structured Streaming variants of the sales cleansing and monitoring."""
