"""Importance resampling: draw the documents whose word features resemble a target collection.

Features are runs of consecutive words, hashed by CRC-32 into buckets.  A CRC is linear, so the
checksum of a feature is the XOR of what each of its bytes contributes at its distance from the
end, and of a constant for its length.  Whole columns of text are hashed by table lookups that way.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.rows import Remembered
from strata.operators.windows import surrogate_key
from strata.session import new_work_dir

BUCKETS = 10_000
SEED = 2024
# Percentage of the documents with at least so many words that is drawn.
PERCENT, MIN_WORDS = 10, 20

# Bytes of a feature that one pass folds; the position table has a row for each.
BLOCK = 64
# Bytes of text, and of features, that are worked on at once.
PORTION = 1 << 20

# What a byte adds to the CRC-32 of a text in which so many bytes follow it (row: distance from the end).
_POSITIONS = np.array(
    [[zlib.crc32(bytes([byte]) + bytes(after)) ^ zlib.crc32(bytes(after + 1)) for byte in range(256)] for after in range(BLOCK)], np.uint32
)
_FLAT = _POSITIONS.ravel()
# CRC-32 of so many zero bytes.
_LENGTHS = np.array([zlib.crc32(bytes(length)) for length in range(BLOCK + 1)], np.uint32)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Words consist of digits, Latin letters and everything beyond ASCII.
_IN_WORD = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])


def span_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of the non-empty spans of ``data`` (bytes), which may overlap."""
    lengths = ends - starts
    found, done = np.empty(len(starts), np.uint32), 0
    reach = np.cumsum(lengths)
    while done < len(starts):
        before = reach[done - 1] if done else 0
        upto = max(done + 1, int(np.searchsorted(reach, before + PORTION, "right")))
        found[done:upto] = _checksums(data, starts[done:upto], lengths[done:upto])
        done = upto
    return found


def _checksums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    begin = np.cumsum(lengths) - lengths
    at = np.arange(int(lengths.sum()))
    # Distance from the end of the block; blocks are counted from the end of the span.
    after = (np.repeat(begin + lengths - 1, lengths) - at) % BLOCK
    shares = _FLAT[(after << 8) + data[at + np.repeat(starts - begin, lengths)]]
    if lengths.max() <= BLOCK:
        return np.bitwise_xor.reduceat(shares, begin) ^ _LENGTHS[lengths]
    opens = after == BLOCK - 1
    opens[begin] = True
    folded = np.bitwise_xor.reduceat(shares, np.flatnonzero(opens))
    blocks = (lengths + BLOCK - 1) // BLOCK
    first = np.cumsum(blocks) - blocks
    total = folded[first]
    left = np.flatnonzero(blocks > 1)
    for step in range(1, int(blocks.max())):
        left = left[blocks[left] > step]
        total[left] = _moved(total[left]) ^ folded[first[left] + step]
    constant = Remembered(lambda length: zlib.crc32(bytes(length)))
    return total ^ np.array([constant[length] for length in lengths.tolist()], np.uint32)


def _moved(sums: np.ndarray) -> np.ndarray:
    """What partial sums amount to once a whole block follows them."""
    parts = [_POSITIONS[BLOCK - 1 - i][(sums >> np.uint32(8 * i)) & np.uint32(255)] for i in range(4)]
    return parts[0] ^ parts[1] ^ parts[2] ^ parts[3]


def features(texts: pa.Array, longest: int = 1, buckets: int = BUCKETS) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Features of a column of UTF-8 texts, in portions of whole texts.

    Gives the number of the first text, the words of each text of the portion, and for every
    feature its text (counted from the first one) and its bucket.  Null texts have no words.
    """
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = np.frombuffer(texts.buffers()[2], np.uint8) if offsets[-1] > offsets[0] else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        upto = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PORTION, "right")) - 1)
        cuts = offsets[row : upto + 1] - offsets[row]
        data = _LOWER[buffer[offsets[row] : offsets[upto]]]
        yield row, *_features(data, cuts, longest, buckets)
        row = upto


def _features(data: np.ndarray, cuts: np.ndarray, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    texts, inside = len(cuts) - 1, np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IN_WORD[data]
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    # A word ends with its text, also where the next text goes on with a letter.
    edges = cuts[(cuts > 0) & (cuts < len(data))]
    opens[edges], closes[edges - 1] = inside[edges + 1], inside[edges]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    owner = np.searchsorted(cuts, starts, "right") - 1
    if longest > 1 and len(starts):
        # Join the words by single spaces, so that runs of them are spans as well.
        lengths = ends - starts
        moved = np.cumsum(lengths + 1) - lengths - 1
        source = np.arange(int(lengths.sum()) + len(lengths)) + np.repeat(starts - moved, lengths + 1)
        data = data[np.minimum(source, len(data) - 1)]
        starts, ends = moved, moved + lengths
        data[ends] = 32
    owners, places = [owner[:0]], [owner[:0]]
    for size in range(1, longest + 1):
        whole = np.flatnonzero(owner[: len(owner) - size + 1] == owner[size - 1 :]) if len(owner) >= size else owner[:0]
        owners.append(owner[whole])
        places.append(span_checksums(data, starts[whole], ends[whole + size - 1]).astype(np.int64) % buckets)
    return np.bincount(owner, minlength=texts), np.concatenate(owners), np.concatenate(places)


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of the column ``text`` fall into each bucket.  Tasks add up their own."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, _, places in features(batch.column(0), longest, buckets):
                total += np.bincount(places, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "uses"])

    column = texts.select(F.col("text").cast("binary").alias("text"))
    summed = column.mapInArrow(counted, "bucket long, uses long").groupBy("bucket").agg(F.sum("uses").alias("uses"))
    counts = np.zeros(buckets, np.int64)
    for bucket, uses in summed.collect():
        counts[bucket] = uses
    return counts


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of smoothed shares in the target and in the raw texts, rounded down."""
    many, all_raw, all_target = len(raw), int(raw.sum()), int(target.sum())
    ratios = (((t + 1) * (all_raw + many)) / ((s + 1) * (all_target + many)) for s, t in zip(raw.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def weighed(spark: SparkSession, text: Column | str, gains: np.ndarray, longest: int = 1) -> Column:
    """Words, features and sum of gains of a text column."""
    shared = spark.sparkContext.broadcast(gains)

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weighing(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = shared.value
        for texts in batches:
            words, uses, weights = (np.zeros(len(texts), np.int64) for _ in range(3))
            for row, counts, owners, places in features(texts, longest, len(table)):
                part = slice(row, row + len(counts))
                words[part] = counts
                uses[part] = np.bincount(owners, minlength=len(counts))
                # Sums of whole numbers are exact in doubles up to 2**53.
                weights[part] = np.bincount(owners, table[places], len(counts)).astype(np.int64)
            yield pa.StructArray.from_arrays([pa.array(words), pa.array(uses), pa.array(weights)], ["n_words", "n_features", "weight"])

    return weighing(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary"))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, longest: int = 1, buckets: int = BUCKETS, seed: int = SEED
) -> DataFrame:
    """Draw ``percent`` of the documents, the likelier the more their features resemble ``target``.

    ``docs`` has doc_id and text, ``target`` has text; other columns are ignored.  The score is
    the weight plus Gumbel noise from a hash of doc_id, so the highest scores are a draw without
    replacement in proportion to exp(weight / 1000), and reruns agree.  Only documents with
    ``min_words`` words can be drawn.  Returns doc_id, n_features, weight, score and rank (1, 2,
    ... for those drawn, by score and then by doc_id; null for the others) for every row of
    ``docs``, also for null, empty and repeated texts.
    """
    spark = docs.sparkSession
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.sha2(key, 256).substr(1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    # Sorting reads its input twice; the texts are weighed once.
    path = new_work_dir(spark, "weights")
    scored = docs.select("doc_id", weighed(spark, "text", gains, longest).alias("found")).select("doc_id", "found.*", noise.alias("noise"))
    scored.select("*", (F.col("weight") + F.col("noise")).alias("score")).write.parquet(path)
    scored = spark.read.parquet(path)
    fit = scored.filter(F.col("n_words") >= min_words)
    quota = percent * fit.count() // 100
    ranked = surrogate_key(fit, [F.col("score").desc(), F.col("doc_id").asc_nulls_last()], "place")
    rank = F.when(F.col("place") <= quota, F.col("place"))
    rest = scored.filter(F.col("n_words") < min_words).withColumn("place", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def benchmark_like_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tenth of all documents whose words are most like those of the benchmark, with every document's score."""
    return resample(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
