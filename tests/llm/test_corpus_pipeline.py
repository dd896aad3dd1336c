"""The corpus pipeline on made-up documents: junk, insults, copies and benchmark passages go, the rest stays."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(11)
    syllables = ["lo", "ser", "ti", "on", "the", "an", "mo", "ra", "nel", "qui", "ven", "du"]
    prose = lambda n: " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n))
    passage = prose(14)
    texts = {i: prose(60) for i in range(500)}
    junk, toxic, quoting = range(300, 380), range(380, 460), range(460, 465)
    texts |= {i: " ".join(w.upper() + "!!" for w in texts[i].split()) for i in junk}
    texts |= {i: f"{prose(30)} blockhead {prose(30)}" for i in toxic}
    texts |= {i: f"{prose(30)} {passage} {prose(30)}" for i in quoting}
    texts |= {600: texts[10], 601: texts[10], 602: None, 603: ""}
    # Columns that the stages use names of, and a row that is there twice.
    rows = [(i, text, "en", i, "kept") for i, text in texts.items()] + [(20, texts[20], "en", 20, "kept")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, position long, fingerprint string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i not in junk), int(i in toxic)) for i in range(500)] + [(7, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "text", "lang", "position", "fingerprint", "ids", "exact"]
    kept = {r["doc_id"]: r for r in result.collect()}
    assert len(kept) == result.count() and all(r["exact"] and r["fingerprint"] == "kept" and r["position"] == i for i, r in kept.items())
    clean = set(range(300)) | set(range(465, 500))
    assert kept.keys() - {602, 603} == clean
    # Texts without words are alike, so one of them stays at most.
    assert len(kept.keys() & {602, 603}) <= 1
