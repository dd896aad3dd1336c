"""Balanced shards by vector bin packing over bytes, tokens and rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import new_work_dir

# A group of equal texts stays together up to this part of a shard; a larger one is dealt
# out in pieces of about PIECE of a shard.
WHOLE = 1 / 16
PIECE = 1 / 256
# Groups that one task packs, and rows of a shard that one task numbers.
PACKED = 100_000

MEASURES = ["bytes", "tokens", "rows"]
# Bytes come first: their sums are to be near equal, and the others as even as that allows.
WEIGHTS = np.array([1, 0.1, 0.03])


def pack_groups(sizes: np.ndarray, shards: int, first: int = 0) -> np.ndarray:
    """Shard of every group, given one row of measures for each.

    Each shard may take an equal share of every measure.  The largest groups go first, each
    to the shard where the dot product of its sizes with the residual capacity is highest.
    Equal residuals are taken from shard ``first`` on.
    """
    total = sizes.sum(axis=0)
    shares = sizes / np.where(total > 0, total, 1) * shards
    left = np.ones((shards, sizes.shape[1]))
    placed = np.zeros(len(sizes), np.int32)
    for group in np.argsort(-shares[:, 0], kind="stable"):
        share = shares[group]
        best = int((left @ (WEIGHTS * share)).argmax())
        placed[group] = (best + first) % shards
        left[best] -= share
    return placed


def assign_shards(rows: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0 in each shard) to ``rows``.

    ``rows`` is a stored table with ``group`` (equal for rows that belong together), ``id``,
    ``place`` (a number of its own for each row) and the measures ``bytes``, ``tokens`` and
    ``rows``.  Groups are summed up first, so equal texts cost one
    row.  Only groups above ``WHOLE`` of a shard are cut; there are at most
    ``3 * shards / WHOLE`` of them, so their list may go to all tasks.

    Portions of groups are packed side by side, each into an equal share of every shard;
    shares and portions add up, and what one portion leaves uneven is as small as its
    smallest groups.
    """
    spark = rows.sparkSession
    groups = rows.groupBy("group").agg(*(F.sum(m).alias(m) for m in MEASURES)).checkpoint()
    totals = groups.agg(F.count("*").alias("groups"), *(F.sum(m).alias(m) for m in MEASURES)).first()
    portions = totals["groups"] // PACKED + 1
    share = F.greatest(*(F.col(m) * shards / max(totals[m] or 0, 1) for m in MEASURES))
    large = groups.filter(share > WHOLE).select("group", F.ceil(share / PIECE).alias("pieces"))
    piece = F.coalesce(F.pmod(F.xxhash64("id", "place"), "pieces"), F.lit(0))
    cut = rows.join(F.broadcast(large), "group", "left").withColumn("piece", piece).drop("pieces")
    pieces = cut.groupBy("group", "piece").agg(*(F.sum(m).alias(m) for m in MEASURES))

    def pack(key: tuple, portion: pd.DataFrame) -> pd.DataFrame:
        portion = portion.sort_values(["group", "piece"], ignore_index=True)
        return portion[["group", "piece"]].assign(shard=pack_groups(portion[MEASURES].to_numpy(np.float64), shards, key[0]))

    portion = F.pmod(F.xxhash64("group", "piece"), F.lit(portions)).alias("portion")
    placed = pieces.groupBy(portion).applyInPandas(pack, "group string, piece long, shard int")

    numbered = totals["rows"] // (PACKED * shards) + 1 if totals["rows"] else 1
    stored = new_work_dir(spark, "shards")
    cut.join(placed, ["group", "piece"]).withColumn("portion", F.pmod(F.xxhash64("id", "place"), F.lit(numbered))).write.parquet(stored)
    sharded = spark.read.parquet(stored)
    counts = sharded.groupBy("shard", "portion").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("portion")) - F.col("n")
    offsets = counts.select("shard", "portion", before.alias("before"))
    inside = F.row_number().over(Window.partitionBy("shard", "portion").orderBy("id", "place")) - 1
    return (
        sharded.withColumn("inside", inside)
        .join(F.broadcast(offsets), ["shard", "portion"])
        .withColumn("slot", F.col("before") + F.col("inside"))
        .drop("inside", "before", "portion", "piece")
    )


def shard_texts(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Deal ``docs`` (doc_id, text) into shards of nearly equal bytes, tokens and rows.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and 8 for the id), ``text_crc32``,
    ``shard`` and ``slot``.  A null text is an empty one.  Rows with equal texts stay
    together as long as that leaves the shards even.  Tokens are counted as words.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").alias("id"),
        F.monotonically_increasing_id().alias("place"),
        F.md5(text.cast("binary")).alias("group"),
        F.crc32(text.cast("binary")).alias("crc32"),
        (F.octet_length(text) + 8).cast("long").alias("bytes"),
        (F.length(text) - F.length(F.translate(text, " \n\t", "")) + 1).cast("long").alias("tokens"),
        F.lit(1).cast("long").alias("rows"),
    )
    stored = new_work_dir(docs.sparkSession, "sizes")
    rows.write.parquet(stored)
    sharded = assign_shards(docs.sparkSession.read.parquet(stored), shards)
    return sharded.select(F.col("id").alias("doc_id"), F.col("bytes").alias("size"), F.col("crc32").alias("text_crc32"), "shard", "slot")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and place of every document in 24 shards of nearly equal size."""
    return shard_texts(spark.read.parquet(f"{source_dir}/documents.parquet")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )
