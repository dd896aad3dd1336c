"""Counts of different values beside sums, per group, and rows that are repeated."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import col_of
from strata.session import stored


def sums_and_distinct_counts(df: DataFrame, group: str, different: dict[str, Column | str], *sums: Column) -> DataFrame:
    """One row per non-NULL ``group``: aggregates, and how many different non-NULL values columns have.

    ``different`` maps new columns to those whose values are counted.  Several distinct counts in
    one aggregate would repeat each row for every one of them and hold all in one hash table.
    Here each has an aggregate of its own, of two columns, so ``df`` should be cheap to read.
    """
    rows = df.where(F.col(group).isNotNull())
    parts = [rows.groupBy(group).agg(*sums)]
    for name, column in different.items():
        values = rows.select(group, col_of(column).alias("_value")).where(F.col("_value").isNotNull()).distinct()
        parts.append(values.select(group, F.lit(1).alias(name)))
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    # Only one row of a group has its sums.
    summed = [F.max(c).alias(c) for c in parts[0].columns if c != group]
    return together.groupBy(group).agg(*summed, *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in different))


def repeated_rows(df: DataFrame, copies: str) -> DataFrame:
    """Each different row of ``df`` that occurs more than once, NULLs being equal, and how often (``copies``).

    Grouping whole rows would hold nearly all of them in hash tables.  So hashes of the rows are
    counted first, and only rows whose hash is repeated are compared as they are.
    """
    coded = df.withColumn("_hash", F.xxhash64(*df.columns))
    hashes = coded.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    alike = coded.join(stored(hashes.select("_hash"), "repeated-hashes"), "_hash", "left_semi")
    return alike.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies)).where(F.col(copies) > 1)
