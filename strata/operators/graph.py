"""Groups of linked nodes in graphs of any shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach: ``(node, component)``.

    ``links`` has ``a`` and ``b``, in any direction; links to itself and repeated links do no
    harm.  Two steps take turns until nothing changes: every node hands its larger neighbours
    to its smallest one, then its smaller ones.  That shortens chains by about half each time,
    so a chain of a million nodes takes some twenty turns.  Only the smallest neighbour of a
    node is looked up, by a grouped minimum, so a node with very many links is no burden.
    Each turn is checkpointed: a lost executor costs one turn at most.
    """
    shared_dir(links.sparkSession)

    def turn(edges: DataFrame, from_larger: bool) -> DataFrame:
        """Link neighbours of each node (all larger ones, or all smaller ones and itself) to its smallest."""
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if from_larger else edges
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("lowest"))
        moved = both.join(lowest, "a")
        if from_larger:
            return moved.where("b > a").select(F.col("b").alias("a"), F.col("lowest").alias("b"))
        return moved.select(F.col("b").alias("a"), F.col("lowest").alias("b")).unionByName(lowest.select("a", F.col("lowest").alias("b")))

    downward = lambda edges: edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = lambda edges: tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    edges, before = downward(links.select("a", "b")).checkpoint(), None
    while (now := state(edges)) != before:
        edges, before = downward(turn(downward(turn(edges, True)), False)).checkpoint(), now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
