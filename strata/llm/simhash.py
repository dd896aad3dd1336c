"""SimHash near-duplicates: fingerprints linked through BK-trees over shards of the bit space."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import connected_components, local_components
from strata.llm.rows import store_numbered
from strata.session import shared_dir

SEED = 42
# A shard with more fingerprints than this is cut once more, by further bits.
LARGE_SHARD = 4096
# Links held in a task before they are reduced to one link per fingerprint.
HELD_LINKS = 2_000_000

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash of the word shingles of a text, repeats included.

    A-Z are lower-cased and words are split at ASCII white space.  A text with fewer words
    than a shingle is one shingle; a text without words (null too) has fingerprint 0.  A
    bit is set if it is set in over half of the shingles' XXH64 hashes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    digest, size = xxhash.xxh64_intdigest, min(shingle_words, len(words))
    shingles = zip(*(words[i:] for i in range(size)))
    hashes = np.fromiter((digest(b" ".join(s), SEED) for s in shingles), np.uint64, len(words) - size + 1)
    seen = np.bincount((hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + _BYTE).ravel(), minlength=2048)
    ones = (seen.reshape(8, 256) @ _BITS).ravel()
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column | str, shingle_words: int = 3) -> Column:
    """``fingerprint`` of a text column, as bigint."""

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return hashed(text)


def tree_links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (node, group) tying every fingerprint that has a neighbour to its group.

    Builds a BK-tree, whose children are keyed by their Hamming distance to the parent, and
    sends all fingerprints down it together.  By the triangle inequality only the edges
    within ``radius`` of a fingerprint's own distance can lead to a neighbour.
    """
    everyone = np.arange(len(prints))
    pending, held, count = [(everyone, everyone)], [], 0

    def reduced() -> np.ndarray:
        pairs = np.concatenate(held, axis=1) if held else np.empty((2, 0), np.int64)
        group = local_components(len(prints), *pairs)
        return np.stack([everyone, group])[:, group != everyone]

    while pending:
        members, seekers = pending.pop()
        root, rest = members[0], members[1:]
        away = np.bitwise_count(prints[seekers] ^ prints[root]).astype(np.int64)
        near = seekers[away <= radius]
        held.append(np.stack([near, np.full(len(near), root)]))
        count += len(near)
        if count > HELD_LINKS:
            held = [reduced()]
            count = held[0].shape[1]
        depth = np.bitwise_count(prints[rest] ^ prints[root])
        for edge in np.unique(depth):
            followers = seekers[np.abs(away - int(edge)) <= radius]
            if len(followers):
                pending.append((rest[depth == edge], followers))
    node, group = reduced()
    return node, group


def shard_masks(bits: list[int], radius: int) -> list[int]:
    """Bit masks of which fingerprints within ``radius`` agree on at least one.

    ``radius`` differing bits touch at most that many of ``radius + 2`` blocks, so two
    blocks are always equal.
    """
    blocks = [sum(1 << b for b in bits[i :: radius + 2]) for i in range(radius + 2)]
    return [a | b for a, b in combinations(blocks, 2)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def link_fingerprints(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Group distinct fingerprints that are linked at ``radius`` or fewer differing bits.

    ``prints`` has one bigint column ``fingerprint``, each value once.  Returns ``node`` and
    ``component`` for every fingerprint with a neighbour.

    Fingerprints that agree on two blocks of bits form a shard, and each shard gets a tree.
    A large shard is cut again by the bits that are still free, so no tree has more than
    65,536 fingerprints at radius 2, whatever the data.  Trees reach the tasks by a shuffle
    on the shard, since together they grow with the corpus.
    """
    coarse = shard_masks(list(range(64)), radius)
    fine = {m: [m | f for f in shard_masks([b for b in range(64) if not m >> b & 1], radius)] for m in coarse}
    literals = lambda masks: F.array(*(F.lit(_signed(m)) for m in masks))
    finer = F.create_map(*(x for m in coarse for x in (F.lit(_signed(m)), literals(fine[m]))))
    shard = F.col("fingerprint").bitwiseAND(F.col("mask"))

    keyed = prints.select("fingerprint", F.explode(literals(coarse)).alias("mask")).withColumn("shard", shard)
    shared = keyed.groupBy("mask", "shard").agg(F.count("*").alias("members")).filter("members > 1")
    cut = F.when(F.col("members") > LARGE_SHARD, finer[F.col("mask")]).otherwise(F.array("mask"))
    groups = (
        keyed.join(shared, ["mask", "shard"])
        .select("fingerprint", F.explode(cut).alias("mask"))
        .groupBy("mask", shard.alias("shard"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
        .select("members")
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for members in batch["members"]:
                values = np.asarray(members, dtype=np.int64)
                node, group = tree_links(values.view(np.uint64), radius)
                if len(node):
                    yield pd.DataFrame({"a": values[node], "b": values[group]})

    return connected_components(groups.mapInPandas(search, "a long, b long"))


def near_duplicate_ids(rows: DataFrame, radius: int = 2) -> DataFrame:
    """Smallest id reachable from each fingerprint: columns ``fingerprint``, ``component_id``.

    ``rows`` has ``fingerprint`` and ``id``.  Ids are reduced per fingerprint before
    anything is linked, so groups of exact copies cost one row.  Null ids are passed over;
    a group with no other id keeps null.
    """
    own = rows.groupBy("fingerprint").agg(F.min("id").alias("id")).checkpoint()
    linked = link_fingerprints(own.select("fingerprint"), radius).withColumnRenamed("node", "fingerprint")
    joined = own.join(linked, "fingerprint")
    lowest = joined.groupBy("component").agg(F.min("id").alias("lowest"))
    reached = linked.join(lowest, "component").select("fingerprint", F.lit(True).alias("linked"), "lowest")
    return own.join(reached, "fingerprint", "left").select(
        "fingerprint", F.when(F.col("linked"), F.col("lowest")).otherwise(F.col("id")).alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, radius: int = 2, shingle_words: int = 3) -> DataFrame:
    """Keep one row of every group of near-duplicate texts: the one with the smallest doc_id.

    Columns stay as they are.  Rows without a doc_id come last in the choice, and of fully
    equal rows one stays.  The fingerprinted rows are stored once in the shared folder.
    """
    kept = store_numbered(docs, "simhash", fingerprint=fingerprint_column("row.text", shingle_words))
    order = F.struct(F.col("row.doc_id").isNull().alias("last"), F.col("row.doc_id").alias("doc_id"), "position")
    first = near_duplicate_ids(kept.select("fingerprint", order.alias("id")), radius)
    chosen = first.select(F.col("component_id.position").alias("position")).distinct()
    return kept.join(chosen, "position", "left_semi").select("row.*")


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    ``component_id`` is the smallest doc_id reachable over links of two or fewer differing
    bits.  Documents without words have fingerprint zero and are linked like any other.
    """
    shared_dir(spark)
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    prints = docs.select("doc_id", fingerprint_column("text").alias("fingerprint")).checkpoint()
    groups = near_duplicate_ids(prints.select("fingerprint", F.col("doc_id").alias("id")))
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
