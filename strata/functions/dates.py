"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import col_of


def parse_yyyymmdd(c: Column | str) -> Column:
    """Turn a ``yyyyMMdd`` integer into a date.

    NULL when the value is NULL, not positive, not exactly eight digits, or not a real
    calendar day (``20230230``).  Never fails the query.  The parts are taken apart with
    integer arithmetic and the day is checked against the month's last day, which is
    about twice as fast as parsing text with a date pattern.
    """
    c = col_of(c)
    year = F.floor(c / 10_000).cast("int")
    month = (F.floor(c / 100) % 100).cast("int")
    day = (c % 100).cast("int")
    plausible = c.between(10_000_000, 99_999_999) & month.between(1, 12) & (day >= 1)
    month_first = F.make_date(year, F.when(plausible, month).otherwise(F.lit(1)), F.lit(1))
    return F.when(plausible & (day <= F.dayofmonth(F.last_day(month_first))), F.make_date(year, month, day))


def parse_iso_date(c: Column | str) -> Column:
    """Parse text written exactly ``yyyy-MM-dd`` as a real day, else NULL."""
    c = col_of(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def not_after(c: Column | str, as_of) -> Column:
    """The date itself when on or before ``as_of``, else NULL."""
    c = col_of(c)
    return F.when(c <= F.lit(as_of), c)


def month_start(c: Column | str) -> Column:
    return F.trunc(col_of(c), "month")
