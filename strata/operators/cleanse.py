"""Row-level cleansing operators.  None of them shuffles."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import UNKNOWN


def category_of_key(key: Column | str, length: int = 5) -> Column:
    """Category id of a composite product key: its first characters, ``-`` made ``_``."""
    key = F.col(key) if isinstance(key, str) else key
    return F.replace(F.substring(key, 1, length), F.lit("-"), F.lit("_"))


def number_of_key(key: Column | str, start: int = 7) -> Column:
    """Product number of a composite product key: everything from ``start`` on."""
    key = F.col(key) if isinstance(key, str) else key
    return F.substr(key, F.lit(start))


def current_rows(df: DataFrame, end_col: str) -> DataFrame:
    """Keep only the open-ended version of each entity."""
    return df.where(F.col(end_col).isNull())


def prefer_source(primary: Column | str, fallback: Column | str, unknown: str = UNKNOWN) -> Column:
    """The primary value unless it is ``unknown`` or NULL, then the fallback, then ``unknown``."""
    p = F.col(primary) if isinstance(primary, str) else primary
    f = F.col(fallback) if isinstance(fallback, str) else fallback
    return F.coalesce(F.nullif(p, F.lit(unknown)), f, F.lit(unknown))


def stamp_load_time(df: DataFrame, load_ts: datetime, col: str = "dwh_load_date") -> DataFrame:
    """Add the load timestamp (without time zone) to every row."""
    return df.withColumn(col, F.lit(load_ts).cast("timestamp_ntz"))
