"""The bronze acceptance rule: which source rows the warehouse loads.

A row is good when every value fits its declared type and no text value is longer than
``TEXT_WIDTH`` characters (code points, spaces counted).  ``strata.sources.tables`` marks
values outside their types; text feeds are typed first by ``strata.sources.feeds``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.schemas import TEXT_WIDTH


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def reject_reason(df: DataFrame, max_width: int = TEXT_WIDTH) -> Column:
    """``'type'`` for a row with a value outside its type, ``'width'`` for one with an
    overlong text value, else NULL."""
    cols = [c for c in text_columns(df) if c != "_misfit"]
    misfit = F.col("_misfit").isNotNull() if "_misfit" in df.columns else F.lit(False)
    if not cols:
        return F.when(misfit, F.lit("type"))
    too_wide = None
    for c in cols:
        cond = F.coalesce(F.length(F.col(c)) > max_width, F.lit(False))
        too_wide = cond if too_wide is None else too_wide | cond
    return F.when(misfit, F.lit("type")).when(too_wide, F.lit("width"))


def good_rows(df: DataFrame, max_width: int = TEXT_WIDTH) -> DataFrame:
    """Rows the bronze load accepts, unchanged."""
    return df.where(reject_reason(df, max_width).isNull())


def split_rows(df: DataFrame, max_width: int = TEXT_WIDTH) -> DataFrame:
    """All rows with a ``_reject`` column: NULL for good rows, else the reason."""
    return df.withColumn("_reject", reject_reason(df, max_width))
