"""Embedding near-duplicates through a pivot-permutation index."""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import connected_components, local_components
from strata.session import shared_dir

# A vector is described by its PREFIX nearest pivots; a pair that shares SHARED of them is a candidate.
PREFIX = 12
SHARED = 5
# Pivots are the square root of the number of vectors, at most this many (they are sent to all tasks).
MOST_PIVOTS = 4096
# Vectors of one inverted list that a task holds from each side.
BLOCK = 2048
# Lists of more blocks are divided by a second shared pivot.
MOST_BLOCKS = 16


def usable(vector: str = "embedding") -> F.Column:
    """True for vectors with a direction: not null or empty, all components finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors) -> np.ndarray:
    matrix = np.array([np.asarray(v, np.float64) for v in vectors])
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def spread_out(vectors: np.ndarray, count: int) -> np.ndarray:
    """Choose ``count`` vectors, each the farthest from those before it.

    Without this, a large group of copies would supply many pivots that all lie equally
    near to its members, and their order would say nothing.
    """
    nearest, chosen = np.full(len(vectors), -2.0), [0]
    while len(chosen) < min(count, len(vectors)):
        nearest = np.maximum(nearest, vectors @ vectors[chosen[-1]])
        nearest[chosen[-1]] = 2
        chosen.append(int(np.argmin(nearest)))
    return vectors[chosen]


def describe(vectors: DataFrame, pivots: np.ndarray, prefix: int = PREFIX) -> DataFrame:
    """Add ``nearest``: numbers of the nearest pivots, the nearest first.

    Pivots are directions of one length; a vector of another length is compared over the
    components that both have, since the description only has to be alike for like vectors.
    """

    @F.pandas_udf("array<int>")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = np.zeros((len(batch), min(prefix, len(pivots))), np.int32)
            lengths = batch.map(len).to_numpy()
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                width = min(int(length), pivots.shape[1])
                for part in np.array_split(rows, len(rows) // 1024 + 1):
                    cosines = _unit(batch.iloc[part])[:, :width] @ pivots[:, :width].T
                    found[part] = np.argsort(-cosines, axis=1, kind="stable")[:, : found.shape[1]]
            yield pd.Series(list(found))

    return vectors.withColumn("nearest", nearest("embedding"))


def _link_block(left: pd.DataFrame, right: pd.DataFrame, same: bool, pivot: int, below: int, shared: int, threshold: float):
    """Link counts and groups among the vectors of two blocks of one inverted list.

    A pair is dealt with only where it shares ``below`` pivots lower than ``pivot``: in the list
    of its lowest shared pivot, or of its lowest two, so that no other list counts it again.
    """
    rows = left if same else pd.concat([left, right], ignore_index=True)
    names, coded = np.unique(np.array(rows["nearest"].tolist()), return_inverse=True)
    coded = coded.reshape(len(rows), -1)
    member = np.zeros((len(rows), len(names)), np.float32)
    member[np.arange(len(rows))[:, None], coded] = 1
    lower = member * (names < pivot)
    units, weight = _unit(rows["embedding"]), rows["copies"].to_numpy(np.int64)
    split = 0 if same else len(left)
    links, held = np.zeros(len(rows), np.int64), np.empty((2, 0), np.int64)
    for low in range(0, len(left), 512):
        top = slice(low, min(low + 512, len(left)))
        candidate = (member[top] @ member[split:].T >= shared) & (lower[top] @ lower[split:].T == below)
        linked = candidate & (units[top] @ units[split:].T >= threshold)
        if same:
            linked[np.arange(top.stop - low), np.arange(low, top.stop)] = False
        else:
            links[split:] += weight[top] @ linked
        links[top] += linked @ weight[split:]
        a, b = np.nonzero(linked)
        group = local_components(len(rows), np.concatenate([held[0], a + low]), np.concatenate([held[1], b + split]))
        held = np.stack([np.arange(len(rows)), group])[:, group != np.arange(len(rows))]
    group = np.arange(len(rows))
    group[held[0]] = held[1]
    found = np.flatnonzero(links)
    key = rows["node"].to_numpy()
    return pd.DataFrame({"node": key[found], "links": links[found], "other": key[group[found]]})


def find_links(vectors: DataFrame, threshold: float = 0.98, prefix: int = PREFIX, shared: int = SHARED) -> DataFrame:
    """Links among distinct vectors: ``node``, ``links`` (linked rows) and ``other`` (one of its group).

    ``vectors`` has ``node``, ``label``, ``embedding`` and ``copies``; only equal labels are
    compared.  A node comes back once for each block in which it has links.

    Pivots are drawn from a sample of four times their number, the vectors with the smallest
    hashes; all vectors are indexed.  Two prefixes with ``shared`` common
    pivots also share one among the ``prefix - shared + 1`` lowest-numbered of each, so only
    those go into inverted lists.  As pivots are limited and vectors are not, lists grow; a
    list of over ``MOST_BLOCKS`` blocks is divided into one for each second pivot, which a
    candidate shares among the ``prefix - shared + 2`` lowest, so none is lost.  What is
    still long is cut into blocks, and pairs of blocks are spread over tasks; pairs of
    vectors are counted there and never written out.
    """
    size = vectors.count()
    wanted = min(MOST_PIVOTS, max(prefix, isqrt(size)))
    sample = vectors.orderBy(F.xxhash64("embedding", "label")).limit(4 * wanted)
    drawn = [row.embedding for row in sample.select("embedding").collect()]
    width = max(map(len, drawn), default=1)
    pivots = spread_out(_unit([np.pad(v, (0, width - len(v))) for v in drawn]), wanted) if drawn else np.ones((1, 1))
    shared = min(shared, len(pivots))
    listed = min(prefix, len(pivots)) - shared + 1

    described = describe(vectors, pivots, prefix).withColumn("length", F.size("embedding")).checkpoint()
    # Postings travel without their vectors until tasks compare them.
    postings = described.select("node", "label", "length", F.array_sort("nearest").alias("sorted")).withColumn(
        "pivot", F.explode(F.slice("sorted", 1, listed))
    )
    first = ["label", "length", "pivot"]
    long = postings.groupBy(first).agg(F.count("*").alias("rows")).filter(F.col("rows") > MOST_BLOCKS * BLOCK).select(*first, F.lit(True).alias("long"))
    # Where only one pivot has to be shared, there is no second one to divide by.
    second = F.filter(F.slice("sorted", 1, listed + 1), lambda p: p > F.col("pivot")) if shared > 1 else F.array(F.lit(-1))
    postings = postings.join(long, first, "left").withColumn("second", F.explode(F.when(F.col("long"), second).otherwise(F.array(F.lit(-1)))))

    lists = [*first, "second"]
    blocks = postings.groupBy(lists).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    spread = (
        postings.join(blocks, lists)
        .withColumn("block", block)
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "with"))
        .withColumn("high", F.greatest("block", "with"))
        .select("node", "pivot", "second", "low", "high", "block")
        .join(described, "node")
        .select(*lists, "low", "high", "block", "node", "copies", "embedding", "nearest")
    )

    def link(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        pivot, second, low, high = key[-4:]
        left, right = rows[rows["block"] == low], rows[rows["block"] == high]
        below = int(second >= 0)
        return _link_block(left.reset_index(drop=True), right, low == high, second if below else pivot, below, shared, threshold)

    return spread.groupBy(*lists, "low", "high").applyInPandas(link, "node long, links long, other long")


def vector_groups(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """``n_links``, ``component_id`` and ``kept`` for every row of ``vectors`` (vec_id, embedding, label).

    Rows are linked when their labels are equal and not null and the cosine is at least
    ``threshold``.  Null, zero or non-finite vectors link with nothing.  Equal vectors are
    compared once and count as links of each other; a row never counts itself.
    """
    shared_dir(vectors.sparkSession)
    rows = vectors.select("vec_id", "embedding", "label").withColumn("comparable", usable() & F.col("label").isNotNull())
    distinct = (
        rows.filter("comparable")
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
        .checkpoint()
    )
    found = find_links(distinct, threshold).checkpoint()
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    component = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    labelled = distinct.join(component, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = (
        labelled.join(lowest, "component")
        .join(counts, "node", "left")
        .select("label", "embedding", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    compared = rows.filter("comparable").join(known, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.filter("NOT comparable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return compared.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding, at a cosine of 0.98 within a label."""
    return vector_groups(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
