"""Window operators: latest row per key, version ranges and gap-free surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import shared_dir

# Rows of a group that one task may sort.
LARGE_GROUP = 1_000_000


def asc_nulls_last(cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def latest_per_key(df: DataFrame, keys: list[str], newest_first: list[Column]) -> DataFrame:
    """Keep one whole row per key: the first in ``newest_first`` order.

    ``row_number() == 1`` lets Spark plan a partial ``WindowGroupLimit`` before the shuffle,
    so each map task forwards at most one row per key: a key carrying a large share of
    the rows costs no more shuffle than any other key.
    """
    w = Window.partitionBy(*keys).orderBy(*newest_first)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def with_neighbours(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    previous: dict[str, str] | None = None,
    following: dict[str, str] | None = None,
    number: str | None = None,
    sized_by: DataFrame | None = None,
    large: int = LARGE_GROUP,
) -> DataFrame:
    """Add values of the row before and after each row of its group, and its place in it.

    ``previous`` and ``following`` map new columns to the columns they take their value from;
    they are NULL at the ends of a group.  ``number`` names a column for the place, from 1.
    The result is that of ``lag``, ``lead`` and ``row_number`` over the group.

    A window sorts each group in one task.  That is planned while no group has more than
    ``large`` rows, counted on ``sized_by`` if that is cheaper to read than ``df`` and has at
    least its rows.  Otherwise all rows are range-partitioned in order, so that a large group
    is spread over many tasks, and each partition learns from a table with one row per
    partition what stands before its first row and after its last one.
    """
    previous, following = previous or {}, following or {}
    counts = (df if sized_by is None else sized_by).groupBy(*group).agg(F.count(F.lit(1)).alias("n"))
    if (counts.agg(F.max("n")).first()[0] or 0) <= large:
        w = Window.partitionBy(*group).orderBy(*order)
        added = {new: F.lag(old).over(w) for new, old in previous.items()} | {new: F.lead(old).over(w) for new, old in following.items()}
        return df.withColumns(added | ({number: F.row_number().over(w)} if number else {}))

    ordered = store_order(df, [*(F.col(g).asc_nulls_first() for g in group), *order])
    key = F.struct(*group)
    whole = F.struct(key.alias("key"), F.struct(*df.columns).alias("row"))
    ends = ordered.groupBy("_part").agg(F.min_by(whole, "_pos").alias("first"), F.max_by(whole, "_pos").alias("last"))
    tails = ordered.groupBy(F.col("_part").alias("_tail"), key.alias("key")).agg(F.count(F.lit(1)).alias("n"))
    ends = ends.join(tails, (F.col("_part") == F.col("_tail")) & F.col("last.key").eqNullSafe(F.col("key")))
    # One row per partition: its neighbours, and how many rows of its first group precede it.
    by_part = Window.orderBy("_part")
    through = F.sum("n").over(Window.partitionBy("last.key").orderBy("_part"))
    edges = ends.withColumn("through", through).select(
        F.col("_part").alias("_edge"),
        F.lag("last").over(by_part).alias("_before"),
        F.lead("first").over(by_part).alias("_after"),
        F.lag("through").over(by_part).alias("_through"),
    )
    w = Window.partitionBy("_part", *group).orderBy("_pos")
    place = ordered.withColumns({"_place": F.row_number().over(w), "_end": F.lead(F.lit(1)).over(w).isNull()}
                                | {f"_p{i}": F.lag(old).over(w) for i, old in enumerate(previous.values())}
                                | {f"_f{i}": F.lead(old).over(w) for i, old in enumerate(following.values())})
    joined = place.join(F.broadcast(edges), F.col("_part") == F.col("_edge"))
    goes_on = (F.col("_place") == 1) & F.col("_before.key").eqNullSafe(key)
    comes_on = F.col("_end") & F.col("_after.key").eqNullSafe(key)
    # Only the first group of a partition can have begun before it.
    begun = F.when(F.col("_before.key").eqNullSafe(key), F.col("_through")).otherwise(0)
    added = {new: F.when(goes_on, F.col(f"_before.row.{old}")).otherwise(F.col(f"_p{i}")) for i, (new, old) in enumerate(previous.items())}
    added |= {new: F.when(comes_on, F.col(f"_after.row.{old}")).otherwise(F.col(f"_f{i}")) for i, (new, old) in enumerate(following.items())}
    added |= {number: (F.col("_place") + begun).cast("int")} if number else {}
    kept = [F.col(c) for c in df.columns if c not in added]
    return joined.select(*kept, *(value.alias(new) for new, value in added.items()))


def close_validity(df: DataFrame, group: str, start_col: str, tie_breaker: str, end_col: str, large: int = LARGE_GROUP) -> DataFrame:
    """Rebuild version ranges: a version ends the day before the next version of its
    group starts (versions ordered by start, NULL first, then ``tie_breaker``); the last
    version is open (NULL end).  Any end date sent by the source is replaced."""
    order = [F.col(start_col).asc_nulls_first(), F.col(tie_breaker).asc_nulls_first()]
    ranged = with_neighbours(df, [group], order, following={"_next_start": start_col}, large=large)
    return ranged.withColumn(end_col, F.date_sub("_next_start", 1)).drop("_next_start")


def store_order(df: DataFrame, order_by: list[Column]) -> DataFrame:
    """All rows in a global order, with their partition (``_part``) and their place in it (``_pos``, from 0).

    No single task ever sees all rows.  They are range-partitioned, sorted and checkpointed in
    the shared folder, which fixes both.  ``monotonically_increasing_id`` has the partition in
    the upper bits and the place in the lower 33.
    """
    shared_dir(df.sparkSession)
    pos_bits = 33
    ordered = df.orderBy(*order_by).checkpoint().withColumn("_id", F.monotonically_increasing_id())
    place = F.col("_id").bitwiseAND(F.lit((1 << pos_bits) - 1))
    return ordered.withColumns({"_part": F.shiftright("_id", pos_bits), "_pos": place}).drop("_id")


def surrogate_key(df: DataFrame, order_by: list[Column], name: str) -> DataFrame:
    """Number all rows 1..N without gaps in the global order ``order_by``.

    The rows are stored in order, spread over partitions.  A running sum over the partitions'
    row counts, one row per partition, is broadcast back as the partition's offset.  Rows that
    tie on the order key are numbered as they were stored.
    """
    ordered = store_order(df, order_by)
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = ordered.join(F.broadcast(offsets), "_part")
    key = (F.col("_offset") + F.col("_pos") + F.lit(1)).cast("long").alias(name)
    return numbered.select(key, *[F.col(c) for c in df.columns])
