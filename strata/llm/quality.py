"""Quality classifier: learned subword vectors, averaged per document, with a softmax on top."""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.rows import Remembered

# Labelled documents that a model is fitted on at most, chosen by a hash of their text.
SAMPLE = 3_000
BUCKETS = 1 << 17
DIMENSIONS = 8
GRAM = 3
EPOCHS = 5
AGAIN = "<again>"
# Longer words, such as whole lines of a script without spaces, are not remembered.
LONGEST = 40


def grams(word: str) -> Iterator[str]:
    """A word and its character n-grams, with its ends marked."""
    marked = f"<{word}>"
    yield marked
    for i in range(len(marked) - GRAM + 1):
        yield marked[i : i + GRAM]


def bucket(gram: str) -> int:
    """Place of a word or n-gram in the table of vectors."""
    return zlib.crc32(gram.encode()) % BUCKETS


def tokens(text: str) -> list[str]:
    """Words of a text, split at white space; a word that repeats the one before is marked."""
    words = text.split()
    return [w if w != previous else AGAIN for previous, w in zip(["", *words], words)]


@dataclass
class SubwordModel:
    """Vectors of the feature buckets and the softmax layer of two classes."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def scorer(self):
        """Function from a text to the probability of class 1.

        The mean of vectors times the output layer is the mean of each word's own share, so
        a word is worked out once and then remembered.
        """
        share = (self.vectors @ (self.output[:, 1] - self.output[:, 0])).tolist()
        offset = float(self.bias[1] - self.bias[0])
        of_gram = Remembered(lambda gram: share[bucket(gram)], longest=LONGEST).__getitem__

        def of_word(word: str) -> float:
            return sum(map(of_gram, grams(word))) / (len(word) + 1)

        known = Remembered(of_word, longest=LONGEST).__getitem__

        def score(text: str | None) -> float:
            words = tokens(text or "")
            return float(1 / (1 + np.exp(-(sum(map(known, words)) / max(len(words), 1) + offset))))

        return score


def train(texts: list[str | None], labels: list[int], seed: int = 1) -> SubwordModel:
    """Fit by stochastic gradient descent, one document a step, at a falling rate."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    output, bias = np.zeros((DIMENSIONS, 2)), np.zeros(2)
    known = Remembered(lambda word: array("i", map(bucket, grams(word))), longest=LONGEST)
    examples = []
    for text in texts:
        buckets: dict[int, float] = {}
        words = tokens(text or "")
        for word in words:
            found = known[word]
            for place in found:
                buckets[place] = buckets.get(place, 0.0) + 1 / len(found)
        weights = np.fromiter(buckets.values(), np.float32, len(buckets)) / max(len(words), 1)
        examples.append((np.fromiter(buckets, np.int32, len(buckets)), weights))
    steps, done = EPOCHS * len(examples), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(examples)):
            rate = 0.5 * (1 - done / steps)
            done += 1
            buckets, weights = examples[i]
            mean = weights @ vectors[buckets]
            logits = mean @ output + bias
            chance = np.exp(logits - logits.max())
            chance /= chance.sum()
            chance[labels[i]] -= 1
            step = output @ chance
            output -= rate * np.outer(mean, chance)
            bias -= rate * chance
            # Weights are shares of one document; the scale brings them to a step of usual size.
            vectors[buckets] -= (rate * np.sqrt(len(buckets)) * weights)[:, None] * step
    return SubwordModel(vectors, output.astype(np.float32), bias)


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, size: int = SAMPLE) -> DataFrame:
    """At most ``size`` distinct labelled texts outside the held-out fifth: ``text``, ``target``.

    Equal texts count once, with the label that most of their rows have.
    """
    known = labels.filter(F.col(target).isNotNull() & ~held_out()).groupBy("doc_id").agg(F.max(target).alias("target"))
    # Only hashes of the texts meet the labels; whole texts are fetched for the few that are chosen.
    texts = docs.select("doc_id", F.xxhash64("text").alias("key")).join(known, "doc_id")
    chosen = texts.groupBy("key").agg(F.avg("target").alias("share"), F.min("doc_id").alias("doc_id"))
    picked = chosen.orderBy("key").limit(size).select("doc_id", F.round("share").cast("int").alias("target"))
    return picked.join(docs.select("doc_id", "text"), "doc_id").dropDuplicates(["doc_id"]).select("text", "target")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, target: str = "quality") -> SubwordModel:
    """Train on a bounded sample of labelled documents.  Without labels every text scores a half."""
    sample = labelled_sample(docs, labels, target).collect()
    sample.sort(key=lambda row: zlib.crc32((row.text or "").encode()))
    return train([row.text for row in sample], [row.target for row in sample])


def quality_score(spark: SparkSession, text: Column | str, model: SubwordModel) -> Column:
    """Probability, from 0 to 1, that a text is of good quality."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score = shared.value.scorer()
        for texts in batches:
            yield pd.Series([score(t) for t in texts], dtype="float64")

    return scored(text)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, by a model fitted to the labels outside the held-out fifth."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = fit(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(spark, "text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
