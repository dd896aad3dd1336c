"""Document lengths in flat token files that have no index: a scan for the end-of-document id."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Bytes that a task searches at a time; a multiple of every id width.
BLOCK_BYTES = 32 << 20


def open_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a location as Spark writes it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1)) if "://" in uri else (fs.LocalFileSystem(), uri)


def document_lengths(spark: SparkSession, folder: str, end_id: int, width: str = "<u2") -> DataFrame:
    """Every document in the token files of ``folder``, taken in order of their names.

    Returns ``doc_index`` (from 0), ``start`` (ids before it in all files), ``n_tokens`` (with
    the end id) and ``closed``: false only for ids after the last end id.  A document may run
    on from block to block and from file to file.

    Each block is searched by itself.  What a document needs from earlier blocks is only
    where the last one ended and how many there were, so prefix scans over one row per
    block, and then over one row per file, stitch the boundaries.
    """
    size = np.dtype(width).itemsize
    files = spark.read.format("binaryFile").load(folder).select("path", (F.col("length") / size).cast("long").alias("ids"))
    per_block = BLOCK_BYTES // size
    blocks = files.filter("ids > 0").select("path", "ids", F.explode(F.sequence(F.lit(0), F.col("ids") - 1, F.lit(per_block))).alias("low"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, ids, low in zip(batch["path"], batch["ids"], batch["low"]):
                system, name = open_file_system(path)
                with system.open_input_file(name) as file:
                    file.seek(int(low) * size)
                    block = np.frombuffer(file.read(min(per_block, int(ids - low)) * size), width)
                yield pd.DataFrame({"path": [path], "low": [low], "ids": [len(block)], "ends": [low + 1 + np.flatnonzero(block == end_id)]})

    spread = blocks.repartition(F.col("path"), F.col("low"))
    found = spread.mapInPandas(search, "path string, low long, ids long, ends array<long>").checkpoint()

    # The scans see only numbers of each block; where its ends lie is joined back to them later.
    # Places are counted within a file first; ``reach`` is the last end so far.
    last_end = F.when(F.size("ends") > 0, F.element_at("ends", -1))
    numbers = found.select("path", "low", "ids", F.size("ends").alias("docs"), last_end.alias("last_end"))
    earlier = Window.partitionBy("path").orderBy("low").rowsBetween(Window.unboundedPreceding, -1)
    in_file = numbers.select(
        "path", "low", F.coalesce(F.sum("docs").over(earlier), F.lit(0)).alias("docs"), F.last("last_end", True).over(earlier).alias("reach")
    )
    totals = numbers.groupBy("path").agg(F.sum("ids").alias("ids"), F.sum("docs").alias("docs"), F.max("last_end").alias("reach"))
    before = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    placed = totals.withColumn("offset", F.coalesce(F.sum("ids").over(before), F.lit(0)))
    carried = placed.select(
        "path",
        "offset",
        F.coalesce(F.sum("docs").over(before), F.lit(0)).alias("docs_before"),
        F.coalesce(F.last(F.col("offset") + F.col("reach"), True).over(before), F.lit(0)).alias("reach_before"),
    )
    scanned = in_file.join(carried, "path").select(
        "path",
        "low",
        "offset",
        (F.col("docs_before") + F.col("docs")).alias("first"),
        F.coalesce(F.col("offset") + F.col("reach"), "reach_before").alias("begin"),
    )
    stitched = found.select("path", "low", "ends").join(scanned, ["path", "low"]).select(
        "first", "begin", F.transform("ends", lambda end: end + F.col("offset")).alias("ends")
    )
    begins = F.concat(F.array("begin"), F.slice("ends", 1, F.size("ends") - 1))
    closed = stitched.filter(F.size("ends") > 0).select("first", F.posexplode(F.arrays_zip(begins.alias("begin"), F.col("ends").alias("end"))))
    whole = F.sum("ids"), F.sum("docs"), F.coalesce(F.max(F.col("offset") + F.col("reach")), F.lit(0))
    rest = placed.agg(*(c.alias(n) for c, n in zip(whole, ("ids", "docs", "reach")))).filter("ids > reach")
    return closed.select(
        (F.col("first") + F.col("pos")).alias("doc_index"),
        F.col("col.begin").alias("start"),
        (F.col("col.end") - F.col("col.begin")).alias("n_tokens"),
        F.lit(True).alias("closed"),
    ).union(rest.select("docs", "reach", F.col("ids") - F.col("reach"), F.lit(False)))
