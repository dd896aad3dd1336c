"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs and carriage returns stay."""
    return F.trim(col_of(c))


def match_key(c: Column | str) -> Column:
    """Normal form of a business key for matching across systems.

    Keys are compared case-insensitively and without trailing spaces, so
    ``'tb-q770-bl '`` and ``'TB-Q770-BL'`` are the same product.
    """
    return F.upper(F.rtrim(col_of(c)))


def differs_from_stripped(c: Column | str) -> Column:
    """True when a value has leading or trailing spaces; NULL never qualifies."""
    c = col_of(c)
    return F.coalesce(c != F.trim(c), F.lit(False))


def width(c: Column | str) -> Column:
    """Characters (code points) of a value without its trailing spaces."""
    return F.length(F.rtrim(col_of(c)))
