"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

Every stage takes ``(spark, docs, sf_dir)`` and returns a table, which is stored and becomes
the ``docs`` of the next stage.  ``sf_dir`` holds the tables that a stage learns from or
compares with: ``labels`` (doc_id, quality, toxic) and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import byte_bpe, decontaminate, quality, simhash, toxicity
from strata.session import new_work_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier gives at least 0.3."""
    model = quality.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.filter(quality.quality_score(spark, "text", model) >= 0.3)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity is below a half."""
    model = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.filter(toxicity.toxicity_score(spark, "text", model) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by SimHash fingerprints of word triples, two bits apart at most."""
    return simhash.drop_near_duplicates(docs, radius=2, shingle_words=3)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no run of ten words with the benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ``ids``, and whether those decode to the text (``exact``).

    Columns that had these names are replaced."""
    ranks = byte_bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    coded = docs.withColumn("ids", byte_bpe.round_trip(spark, "text", ranks))
    exact = F.col("ids.decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.withColumns({"exact": exact, "ids": F.col("ids.ids")})


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("decontamination", drop_benchmark_copies),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir``; each result is stored in the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
