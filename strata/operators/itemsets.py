"""Level-wise (Apriori) frequent itemset mining over order baskets.

Input is a DataFrame of distinct ``(order, item)`` rows.  Level k+1 is counted from the
itemsets found frequent at level k, so only supersets of frequent sets are ever formed, and
only sets that some order contains.  An order with very many items is spread over tasks by
the itemsets it contains.  Each level is checkpointed to cut the lineage of the loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import hot_keys, skew_aware_join
from strata.session import shared_dir


def frequent_itemsets_by_count(baskets: DataFrame, min_count: float, max_size: int | None = None) -> DataFrame:
    """All itemsets contained in at least ``min_count`` baskets: ``(items, orders)``
    with ``items`` an ascending array of distinct items."""
    shared_dir(baskets.sparkSession)
    frequent = F.count(F.lit(1)).alias("orders")
    level = baskets.groupBy("item").agg(frequent).where(F.col("orders") >= F.lit(min_count)).checkpoint()
    kept = baskets.join(level.select("item"), "item", "left_semi").checkpoint()
    large = hot_keys(kept, "order")
    extra = kept.select(F.col("order").alias("_order"), F.col("item").alias("_item"))

    found = level.select(F.array("item").alias("items"), "orders")
    contained = kept.select("order", F.array("item").alias("items"))
    size = 1
    while max_size is None or size < max_size:
        longer = F.col("_item") > F.element_at("items", -1)
        grown = skew_aware_join(contained, extra, "order", "_order", "inner", condition=longer, hot=large).select(
            "order", F.concat("items", F.array("_item")).alias("items")
        )
        level = grown.groupBy("items").agg(frequent).where(F.col("orders") >= F.lit(min_count)).checkpoint()
        if level.isEmpty():
            break
        found = found.unionByName(level)
        size += 1
        if size != max_size:
            contained = grown.join(level.select("items"), "items", "left_semi").checkpoint()
    return found


def frequent_itemsets(baskets: DataFrame, min_support: float, max_size: int | None = None) -> DataFrame:
    """Itemsets in at least ``min_support`` of the baskets: ``(items, orders, support)``."""
    n_orders = baskets.select(F.count_distinct("order")).first()[0]
    if not n_orders:
        return baskets.sparkSession.createDataFrame([], "items array<string>, orders bigint, support double")
    found = frequent_itemsets_by_count(baskets, min_support * n_orders, max_size)
    return found.select("items", "orders", (F.col("orders") / F.lit(float(n_orders))).alias("support"))
