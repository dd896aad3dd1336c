"""Helpers of several operators: stored tables with numbered rows, and remembered values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import new_work_dir


class Remembered(dict):
    """Values of a function, worked out once each; a full memory is emptied and fills again.

    With ``longest``, values of longer keys are worked out each time, and take no memory.
    """

    def __init__(self, function, limit: int = 300_000, longest: int | None = None):
        self.function, self.limit, self.longest = function, limit, longest

    def __missing__(self, key):
        value = self.function(key)
        if self.longest is not None and len(key) > self.longest:
            return value
        if len(self) >= self.limit:
            self.clear()
        self[key] = value
        return value


def store_numbered(table: DataFrame, label: str, **extra: Column) -> DataFrame:
    """Write ``table`` to the shared folder as ``row`` (all its columns), ``position`` and ``extra``.

    Numbers are stored with the rows, so they hold even if executors are lost later.  They
    tell apart rows with the same id, or with none, and columns of any name stay out of
    the way.  ``extra`` columns are worked out from ``row``.
    """
    path = new_work_dir(table.sparkSession, label)
    packed = table.select(F.struct(*(F.col(f"`{c}`") for c in table.columns)).alias("row"))
    packed.select("row", F.monotonically_increasing_id().alias("position"), *(c.alias(n) for n, c in extra.items())).write.parquet(path)
    return table.sparkSession.read.parquet(path)
