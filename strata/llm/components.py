"""Connected components of links between rows, in Spark and inside one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import shared_dir


def local_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label nodes 0..size-1 with the smallest node they reach over the links left-right."""
    label = np.arange(size)
    while True:
        lowest = np.minimum(label[left], label[right])
        moved = label.copy()
        np.minimum.at(moved, label[left], lowest)
        np.minimum.at(moved, label[right], lowest)
        moved = moved[moved[moved]]
        if np.array_equal(moved, label):
            return label
        label = moved


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node reached) for every linked node.

    ``links`` has two bigint columns, ``a`` and ``b``.  Alternating star operations:
    first every larger neighbour of a node, then every smaller one, is tied to the
    smallest neighbour, until only stars remain.  Minima are taken before the joins, so a
    node with very many links costs one row per link.  Every round is checkpointed to the
    shared folder, which cuts the lineage and survives lost executors.
    """
    shared_dir(links.sparkSession)

    def settle(pairs: DataFrame) -> DataFrame:
        return pairs.filter("high > low").distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())

    edges = settle(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))).checkpoint()
    before, now = None, state(edges)
    while now != before:
        lowest = edges.groupBy("high").agg(F.min("low").alias("least"))
        wide = settle(
            edges.join(lowest.withColumnRenamed("high", "low"), "low", "left").select("high", F.coalesce("least", "low").alias("low"))
        )
        least = wide.groupBy("high").agg(F.min("low").alias("least"))
        narrow = wide.join(least, "high").select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
        edges = settle(narrow).checkpoint()
        before, now = now, state(edges)
    lows = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(lows)
