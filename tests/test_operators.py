"""Operators checked against brute-force versions on rows built here."""

from __future__ import annotations

import itertools
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.distinct import repeated_rows
from strata.operators.itemsets import frequent_itemsets_by_count
from strata.operators.joins import hot_keys, skew_aware_join
from strata.operators.windows import asc_nulls_last, close_validity, store_order, surrogate_key, with_neighbours


def test_surrogate_key_is_gap_free_and_ordered(spark):
    df = spark.range(0, 20000).select(
        (F.col("id") % 731).alias("a"), F.when(F.col("id") % 7 == 0, None).otherwise(F.col("id") % 5).alias("b")
    ).repartition(13)
    keyed = surrogate_key(df, asc_nulls_last(["a", "b"]), "k")
    rows = keyed.collect()
    assert sorted(r["k"] for r in rows) == list(range(1, 20001))
    ordered = sorted(rows, key=lambda r: r["k"])
    pairs = [(r["a"], (r["b"] is None, r["b"] or 0)) for r in ordered]
    assert pairs == sorted(pairs)


def test_surrogate_key_matches_row_number(spark):
    df = spark.range(0, 3000).select((F.col("id") * 37 % 101).alias("x"), (F.col("id") % 3).alias("y"))
    keyed = surrogate_key(df, asc_nulls_last(["x", "y"]), "k")
    ref = df.withColumn("k", F.row_number().over(Window.orderBy("x", "y")))
    assert Counter(map(tuple, keyed.select("k", "x", "y").collect())) == Counter(
        map(tuple, ref.select("k", "x", "y").collect())
    )


def test_skew_aware_join_equals_plain_join(spark):
    # One key carries half of the left rows; the right side repeats some keys.
    left = spark.range(0, 4000).select(
        F.when(F.col("id") % 2 == 0, F.lit(7)).when(F.col("id") % 11 == 0, None).otherwise(F.col("id") % 50).alias("k"),
        F.col("id").alias("v"),
    )
    right = spark.createDataFrame([(7, "a"), (7, "b"), (3, "c"), (None, "n"), (99, "z")], "rk long, w string")
    for how in ["left", "inner", "left_anti", "left_semi"]:
        for hot in ([7], [], None):
            got = skew_aware_join(left, right, F.col("k"), F.col("rk"), how, hot=hot)
            plain = left.join(right, F.col("k") == F.col("rk"), how)
            assert Counter(map(tuple, got.select(*plain.columns).collect())) == Counter(map(tuple, plain.collect()))


def test_hot_keys_finds_dominant_key(spark):
    df = spark.range(0, 200000).select(F.when(F.col("id") % 3 == 0, F.lit(-1)).otherwise(F.col("id")).alias("k"))
    assert hot_keys(df, "k") == [-1]


def _brute_itemsets(baskets: dict[str, set[str]], min_count: float) -> dict[tuple, int]:
    items = sorted(set().union(*baskets.values()))
    out = {}
    for size in range(1, len(items) + 1):
        found = False
        for combo in itertools.combinations(items, size):
            n = sum(1 for b in baskets.values() if set(combo) <= b)
            if n >= min_count:
                out[combo] = n
                found = True
        if not found:
            break
    return out


def test_frequent_itemsets_match_brute_force(spark):
    baskets = {
        "o1": {"A", "B", "C"}, "o2": {"A", "B"}, "o3": {"A", "C", "D"}, "o4": {"B", "C"},
        "o5": {"A", "B", "C", "D"}, "o6": {"A"}, "o7": {"A", "B", "C", "E"}, "o8": {"C", "D", "E"},
        "big": {"A", "B", "C", "D", "E", "F", "G"},
    }
    df = spark.createDataFrame([(o, i) for o, items in baskets.items() for i in items], "order string, item string")
    expected = _brute_itemsets(baskets, 3)
    got = frequent_itemsets_by_count(df, 3).collect()
    assert {tuple(r["items"]): r["orders"] for r in got} == expected


def test_pairs_of_a_large_order(spark):
    items = [f"p{i:03d}" for i in range(300)]
    df = spark.createDataFrame([(o, i) for o in ("a", "b") for i in items] + [("c", "p000")], "order string, item string")
    got = frequent_itemsets_by_count(df, 2, max_size=2).groupBy(F.size("items").alias("n")).count().collect()
    assert {r["n"]: r["count"] for r in got} == {1: 300, 2: 300 * 299 // 2}


def test_surrogate_keys_with_columns_outside_the_order(spark):
    df = spark.range(0, 200000).select((F.col("id") * 7919 % 1000).alias("x"), F.col("id").cast("string").alias("payload"))
    keyed = surrogate_key(df, asc_nulls_last(["x"]), "k")
    stats = keyed.agg(F.count_distinct("k"), F.min("k"), F.max("k"), F.count_distinct("payload")).first()
    assert tuple(stats) == (200000, 1, 200000, 200000)


@pytest.fixture
def small_partitions(spark):
    """Keep partitions apart that Spark would join for being small."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_neighbours_across_partitions_equal_a_window(spark, small_partitions):
    # One group holds most rows; others are small, missing or alone in a partition.
    group = F.when(F.col("id") % 3 > 0, "hot").when(F.col("id") % 11 == 0, None).otherwise((F.col("id") % 40).cast("string"))
    day = F.when(F.col("id") % 13 > 0, F.date_add(F.lit("2020-01-01").cast("date"), (F.col("id") * 7919 % 1000).cast("int")))
    df = spark.range(0, 6000).select(group.alias("g"), day.alias("d"), F.col("id").alias("v")).repartition(4)
    order = [F.col("d").asc_nulls_first(), F.col("v").asc()]
    assert store_order(df, [F.col("g"), *order]).where("g = 'hot'").select("_part").distinct().count() > 2
    w = Window.partitionBy("g").orderBy(*order)
    want = df.withColumns({"before": F.lag("v").over(w), "after": F.lead("d").over(w), "n": F.row_number().over(w)})
    for large in (0, 10**6):
        got = with_neighbours(df, ["g"], order, {"before": "v"}, {"after": "d"}, "n", large=large)
        assert got.columns == want.columns
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
    ranged = close_validity(df, "g", "d", "v", "until", large=0).collect()
    assert Counter(map(tuple, ranged)) == Counter(map(tuple, df.withColumn("until", F.date_sub(F.lead("d").over(w), 1)).collect()))
    assert with_neighbours(df.limit(0), ["g"], order, {"before": "v"}, large=-1).count() == 0


def test_repeated_rows_are_counted_whole(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "a"), (None, "a"), (1, None), (1, "a "), (2, "b"), (None, None), (None, None)]
    got = repeated_rows(spark.createDataFrame(rows, "x int, y string"), "copies").collect()
    assert sorted(map(tuple, got), key=str) == sorted(((*row, n) for row, n in Counter(rows).items() if n > 1), key=str)
