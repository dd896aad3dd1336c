"""Collocations: phrases whose words occur together far more often than apart.

Counting works on sorted streams, as in external estimation of language models.  Counts of
phrases of all lengths are kept in prefix order (by first word, then second, ...) and in suffix
order (by last word, then the one before, ...).  One walk along the first gives every phrase the
counts of its beginnings and of its extensions to the right, one walk along the second those of
its endings and of its extensions to the left; a merge join brings both together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import new_work_dir, shared_dir

MIN_COUNT, MAX_WORDS, TOP = 10, 3, 2000
# A phrase is dropped if a longer one around it has at least this percentage of its count.
COVERED = 50
# Words that a task holds before it sorts them and hands over their counts.
PORTION = 2_000_000

# No word holds a full stop, so it can stand for every sign that ends a piece of text.
_BREAK = b"."
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 9 else 46 if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a text, A to Z in lower case, with a full stop between pieces."""
    return (text or b"").translate(_PLAIN).replace(_BREAK, b" . ").split()


class _Portion:
    """Words of one language as numbers, until they are counted."""

    def __init__(self):
        self.numbers, self.texts = {_BREAK: 0}, []

    def add(self, text: bytes | None) -> int:
        words = words_of(text)
        numbers = self.numbers
        for word in words:
            if word not in numbers:
                numbers[word] = len(numbers)
        self.texts += (np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), np.zeros(1, np.int64))
        return len(words) + 1

    def counts(self, longest: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Phrases of one word, then of two, and so on, with their counts, each found by sorting.

        First comes the empty phrase with the number of all words.
        """
        # Words are numbered in their own order, so all counts come out in prefix order, and
        # neighbours, which begin alike, compress better on their way to other tasks.
        words = pa.array(list(self.numbers), pa.binary())
        order = pc.sort_indices(words[1:]).to_numpy().astype(np.int64) + 1
        rank = np.zeros(len(words), np.int64)
        rank[order] = np.arange(1, len(words))
        ids, words = rank[np.concatenate(self.texts)], words.take(pa.array(np.concatenate((np.zeros(1, np.int64), order))))
        uses = np.bincount(ids, minlength=len(words))
        yield pa.array([b""], pa.binary()), uses[1:].sum(keepdims=True)
        yield words[1:], uses[1:]
        # ``phrases[held[i] - 1]`` is the phrase that starts at word i, or there is none if that is 0.
        phrases, held = words[1:], ids
        for size in range(2, longest + 1):
            held = held[:-1]
            at = np.flatnonzero((held > 0) & (ids[size - 1 :] > 0))
            keys, number, uses = np.unique(held[at] * len(words) + ids[size - 1 :][at], return_inverse=True, return_counts=True)
            phrases = pc.binary_join_element_wise(phrases.take(pa.array(keys // len(words) - 1)), words.take(pa.array(keys % len(words))), b" ")
            held = np.zeros(len(held), np.int64)
            held[at] = number + 1
            yield phrases, uses


def phrase_counts(docs: DataFrame, longest: int = MAX_WORDS) -> DataFrame:
    """Count (``uses``) of every phrase of up to ``longest`` words within a piece of text, by ``lang``.

    The empty phrase has the number of all words.  ``docs`` has lang and text.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        portions: dict[str, _Portion] = {}
        held = 0

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, portion in portions.items():
                for phrases, uses in portion.counts(longest):
                    for start in range(0, len(phrases), 50_000):
                        part, n = phrases[start : start + 50_000], uses[start : start + 50_000]
                        keys = pc.binary_join_element_wise(pa.scalar(lang.encode()), part, b"\t").cast(pa.string())
                        yield pa.RecordBatch.from_arrays([keys, pa.array(n, pa.int64())], ["key", "uses"])
            portions.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if lang not in portions:
                    portions[lang] = _Portion()
                held += portions[lang].add(text.as_py())
                if held >= PORTION:
                    yield from flush()
                    held = 0
        yield from flush()

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    # One column holds language and phrase, as most phrases are rare and all of them are shuffled; no word has a tab.
    summed = texts.mapInArrow(counted, "key string, uses long").groupBy("key").agg(F.sum("uses").alias("uses"))
    phrase = F.substring_index("key", "\t", -1)
    return summed.select(F.expr("left(key, length(key) - length(substring_index(key, '\t', -1)) - 1)").alias("lang"), phrase.alias("phrase"), "uses")


def parts_and_extensions(stream: DataFrame) -> DataFrame:
    """Walk along phrase counts in order: the counts of each phrase's beginnings and extensions.

    ``stream`` has lang, key (array of words) and uses.  Returns these with ``parts`` (counts of
    the first one, two, ... words, without the whole) and ``longer`` (highest count among phrases
    with one more word at the end, 0 without any).

    In order, the beginnings of a phrase stand before it and its extensions right after it, so
    each task holds no more than the beginnings of the current phrase, however many phrases
    start alike.  A task that starts amid the extensions of a phrase is given the counts of its
    first phrase's beginnings: one row per task and beginning.
    """
    spark = stream.sparkSession
    shared_dir(spark)
    ordered = stream.select("lang", "key", "uses").orderBy("lang", "key").checkpoint()
    first = ordered.groupBy(F.spark_partition_id().alias("part")).agg(F.min(F.struct("lang", "key")).alias("first"))
    begins = first.select("part", F.col("first.lang").alias("lang"), F.explode(F.expr("transform(sequence(0, size(first.key) - 1), n -> slice(first.key, 1, n))")).alias("key"))
    carried: dict[int, list[tuple]] = {}
    for part, lang, key, uses in begins.filter(F.size("key") > 0).join(ordered, ["lang", "key"]).select("part", "lang", "key", "uses").collect():
        carried.setdefault(part, []).append((lang, tuple(key), uses))
    shared = spark.sparkContext.broadcast(carried)

    columns = ["lang", "key", "uses", "parts", "longer"]

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Open phrases, each the beginning of the next: language, words, count, highest extension, known here.
        opened = [[lang, key, uses, 0, False] for lang, key, uses in sorted(shared.value.get(TaskContext.get().partitionId(), ()), key=lambda row: len(row[1]))]
        rows: list[tuple] = []

        def close(depth: int) -> None:
            while len(opened) > depth:
                lang, key, uses, longer, here = opened.pop()
                if here or longer:
                    rows.append((lang, list(key), uses, [part[2] for part in opened] if here else None, longer))

        for batch in batches:
            for lang, key, uses in zip(batch["lang"], batch["key"], batch["uses"]):
                key = tuple(key)
                while opened and (opened[-1][0] != lang or opened[-1][1] != key[: len(opened[-1][1])]):
                    close(len(opened) - 1)
                if opened:
                    opened[-1][3] = max(opened[-1][3], uses)
                opened.append([lang, key, uses, 0, True])
            yield pd.DataFrame(rows, columns=columns)
            rows.clear()
        close(0)
        yield pd.DataFrame(rows, columns=columns)

    found = ordered.mapInPandas(walk, "lang string, key array<string>, uses long, parts array<long>, longer long")
    # A phrase whose extensions reach into the next task has a row from each.
    return found.groupBy("lang", "key").agg(F.max("uses").alias("uses"), F.max("parts").alias("parts"), F.max("longer").alias("longer"))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = MAX_WORDS, covered: int = COVERED, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their parts occur together than apart.

    ``docs`` has lang (null: ``und``) and text (null: empty); other columns are ignored, repeated
    rows count each time.  A phrase of two to ``longest`` words with ``min_count`` occurrences (a)
    is cut where floor(1000000 * a * a / (l * r)) is lowest, l and r being the counts of its
    parts; that is its score, and ties go to the first cut.  Phrases with a longer one around
    them that occurs ``covered`` percent as often are left out.  Returns lang, rank, phrase, a,
    l, r, n (words of the language) and score.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "phrases")
    # Parts of a phrase are as frequent as the phrase, so rarer ones are never needed.
    phrase_counts(docs, longest).filter((F.col("uses") >= min_count) | (F.col("phrase") == "")).write.parquet(path)
    stored = spark.read.parquet(path)
    counts = stored.filter(F.col("phrase") != "").withColumn("words", F.split("phrase", " "))
    totals = stored.filter(F.col("phrase") == "").select("lang", F.col("uses").alias("n"))

    by_start = parts_and_extensions(counts.withColumn("key", F.col("words")))
    by_end = parts_and_extensions(counts.withColumn("key", F.reverse("words")))
    left = by_start.select("lang", F.col("key").alias("words"), F.col("uses").alias("a"), F.col("parts").alias("lefts"), "longer")
    right = by_end.select("lang", F.reverse("key").alias("words"), F.reverse("parts").alias("rights"), F.col("longer").alias("wider"))
    phrases = left.filter(F.size("words") > 1).join(right.hint("merge"), ["lang", "words"])
    alone = phrases.filter(100 * F.greatest("longer", "wider") < covered * F.col("a"))

    # Decimals hold the products, which may pass 64 bits.
    wide = lambda column: column.cast("decimal(15,0)")
    score = lambda l, r: F.call_function("div", wide(F.col("a")) * wide(F.col("a")) * F.lit(1_000_000), wide(l) * wide(r))
    cuts = F.zip_with("lefts", "rights", lambda l, r: F.struct(score(l, r).alias("score"), l.alias("l"), r.alias("r")))
    numbered = F.transform(cuts, lambda cut, k: F.struct(cut["score"].alias("score"), k.alias("k"), cut["l"].alias("l"), cut["r"].alias("r")))
    scored = alone.withColumn("cut", F.array_min(numbered)).select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The strongest collocations of each language in all documents."""
    return collocations(spark.read.parquet(f"{source_dir}/documents.parquet"))
