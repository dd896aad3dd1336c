"""Repair rules for sales amounts and prices.

Both rules read the original values of the same row, so they must be evaluated in one
projection and never chained: ``(-20, 2, -10)`` becomes amount 20 with price -10.
Arithmetic is done in 64 bits and narrowed back to ``int`` with ``try_cast``, so an
overflowing product gives NULL instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import col_of


def expected_amount(quantity: Column | str, price: Column | str) -> Column:
    """``quantity * |price|`` in 64 bits."""
    return col_of(quantity).cast("long") * F.abs(col_of(price).cast("long"))


def repaired_amount(amount: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """The amount, replaced by ``quantity * |price|`` when it is NULL, not positive, or
    differs from that product.  A comparison with NULL is not true, so with a NULL
    quantity or price a positive amount stays."""
    a = col_of(amount)
    expected = expected_amount(quantity, price)
    broken = a.isNull() | (a <= 0) | (a.cast("long") != expected)
    return F.when(broken, expected.try_cast("int")).otherwise(a)


def repaired_price(amount: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """The price, replaced by ``amount div quantity`` (truncated toward zero, NULL when
    the quantity is 0) when it is NULL or negative.  A zero price stays."""
    a, q, p = col_of(amount), col_of(quantity), col_of(price)
    derived = F.call_function("div", a.cast("long"), F.nullif(q, F.lit(0)).cast("long"))
    return F.when(p.isNull() | (p < 0), derived.try_cast("int")).otherwise(p)
