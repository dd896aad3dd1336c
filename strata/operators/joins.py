"""Join operators: lookups, surrogate-key resolution, NOT IN checks and skew handling.

Every join here is an equi-join.  Spark picks broadcast-hash or sort-merge from table
statistics; nothing is broadcast on faith.  Where one key may carry a large share of the
rows (a best-selling product, a wholesale customer, or no key at all), ``skew_aware_join``
spreads its rows over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import col_of
from strata.session import shared_dir

HOT_SHARE = 0.01
HOT_SAMPLE_FRACTION = 0.01
SALTS = 32


def hot_keys(
    df: DataFrame,
    key: Column | str,
    share: float = HOT_SHARE,
    sample_fraction: float = HOT_SAMPLE_FRACTION,
    seed: int = 7,
) -> list:
    """Key values that carry at least about ``share`` of the rows, found on a sample.

    At most ``2 / share`` values can pass the sampled threshold of ``share / 2``, so the
    list brought to the driver is bounded.  Missing a hot key only costs speed: the
    caller's result never depends on this list.
    """
    counts = df.select(col_of(key).alias("k")).sample(fraction=sample_fraction, seed=seed).groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    limit = int(2 / share) + 1
    top = counts.orderBy(F.desc("n")).limit(limit + 1).withColumn("total", counts.agg(F.sum("n")).scalar()).collect()
    return [r["k"] for r in top if r["k"] is not None and r["n"] >= share / 2 * r["total"]][:limit]


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    left_key: Column | str,
    right_key: Column | str,
    how: str = "left",
    condition: Column | None = None,
    hot: list | None = None,
    salts: int = SALTS,
) -> DataFrame:
    """Equi-join ``left`` to ``right`` on two key expressions, spreading hot keys.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``; ``condition`` is an
    optional extra predicate over columns of both sides (their names must not clash).
    The join is on the key and a salt.  Rows of ``left`` with a hot key or none take one of
    ``salts`` salts by their content, all others take salt 0, and only the ``right`` rows of
    hot keys are repeated for each salt.  So each side is read and shuffled once at most,
    and Spark may broadcast ``right`` where it is small.  The result is the same multiset
    of rows as a plain join.
    """
    hot = hot_keys(left, left_key) if hot is None else hot
    is_hot = lambda key: F.coalesce(key.isin(hot), F.lit(False))
    lk = left.withColumn("_jk", col_of(left_key))
    spread = F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in left.columns)), F.lit(salts)).cast("int")
    lk = lk.withColumn("_salt", F.when(F.col("_jk").isNull() | is_hot(F.col("_jk")), spread).otherwise(0))
    rk = right.withColumn("_rjk", col_of(right_key)).where(F.col("_rjk").isNotNull())
    if how in ("left_semi", "left_anti") and condition is None:
        rk = rk.select("_rjk").distinct()
    salted = F.when(is_hot(F.col("_rjk")), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    rk = rk.withColumn("_rsalt", F.explode(salted))
    on = (F.col("_jk") == F.col("_rjk")) & (F.col("_salt") == F.col("_rsalt"))
    joined = lk.join(rk, on if condition is None else on & condition, how)
    return joined.drop("_jk", "_rjk", "_salt", "_rsalt")


def missing_keys(
    df: DataFrame,
    key: Column | str,
    parent: DataFrame,
    parent_key: Column | str,
    nulls: str = "sql",
) -> DataFrame:
    """Rows of ``df`` whose key is not among the parent's keys.

    ``nulls="sql"`` follows SQL ``NOT IN``: a NULL parent key empties the result, and a
    NULL child key is returned only when the parent has no rows.  ``nulls="report"``
    ignores NULL parent keys and returns NULL child keys as missing.

    The parent is read once, for its distinct keys.  They are checkpointed in the shared
    folder, and the check for NULL or no keys looks at them alone.
    """
    shared_dir(df.sparkSession)
    keys = parent.select(col_of(parent_key).alias("_pk")).distinct().checkpoint()
    if nulls == "sql":
        if keys.isEmpty():
            return df
        if not keys.where(F.col("_pk").isNull()).isEmpty():
            return df.where(F.lit(False))
        df = df.where(col_of(key).isNotNull())
    return skew_aware_join(df, keys, key, "_pk", "left_anti")
