"""Approximate aggregates with stated error bounds, on Spark's mergeable sketches.

Each sketch is built per partition and merged in the shuffle, so memory per group is
fixed by the accuracy, not by the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# HyperLogLog relative standard error.  At 1% a 5% error is five standard errors out.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct_per_group(df: DataFrame, group: Column, value: Column, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Rows and estimated distinct non-NULL values per group: ``(group, lines, approx)``.

    The sketch of a group starts with a few bytes and grows with its values up to a fixed size,
    so a task can meet very many small groups."""
    registers = math.ceil(2 * math.log2(1.04 / rsd))
    return df.groupBy(group.alias("group")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.hll_sketch_estimate(F.hll_sketch_agg(value, registers)).alias("approx"),
    )


def approx_quantiles_per_group(
    df: DataFrame, group: Column, value: Column, probabilities: list[float], accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Row count and approximate quantiles of ``value`` per group:
    ``(group, n, q)`` with ``q`` an array in the order of ``probabilities``."""
    return df.groupBy(group.alias("group")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, probabilities, accuracy).alias("q"),
    )


def heavy_hitters(df: DataFrame, item: Column, share: float) -> DataFrame:
    """Items on at least ``share`` of all rows (rows with a NULL item count in the
    total), with their row counts: ``(item, count)``.

    The count per item is a partial-then-final aggregate whose shuffle carries at most
    one row per item and map task, so exact counts cost no more than a sketch would;
    the threshold is a scalar subquery on the total, keeping the whole query one plan.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.where(item.isNotNull()).groupBy(item.alias("item")).agg(F.count(F.lit(1)).alias("count"))
    return counts.where(F.col("count") >= F.lit(share) * total)
