"""Importance resampling against a plain computation; all texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from strata.llm import resampling

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_checksums_of_spans(monkeypatch):
    monkeypatch.setattr(resampling, "PORTION", 500)
    rng = random.Random(1)
    data = rng.randbytes(3000)
    spans = [(a, a + rng.choice((1, 2, 63, 64, 65, 128, 129, 700))) for a in (rng.randrange(2300) for _ in range(300))]
    found = resampling.span_checksums(np.frombuffer(data, np.uint8), *np.array(spans).T)
    assert found.tolist() == [zlib.crc32(data[a:b]) for a, b in spans]


def _features(text: str | None, longest: int) -> list[str]:
    words = WORDS.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_equals_a_plain_computation(spark, longest):
    rng = random.Random(2)
    vocabulary = ["Alpha", "beta2", "ÉTÉ", "слово", "天地", "x" * 200, "end", "mid-dle"]
    make = lambda: rng.choice((" ", ", ", "")).join(rng.choices(vocabulary, k=rng.randint(0, 40)))
    rows = [(i, make(), i) for i in range(200)] + [(300, None, 0), (301, "", 0), (302, "--- !", 0), (303, "same " * 30, 0), (303, "same " * 30, 0), (304, "tail" * 5000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int").repartition(4)
    items = [("Alpha beta2 ÉTÉ end",), (None,), ("end end",)]
    target = spark.createDataFrame(items, "text string")

    place = lambda feature: zlib.crc32(feature.encode()) % 50
    raw, wanted = (Counter(place(f) for text in texts for f in _features(text, longest)) for texts in ([r[1] for r in rows], [i[0] for i in items]))
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (raw.total() + 50) / ((raw[b] + 1) * (wanted.total() + 50))))
    expected = []
    for doc_id, text, _ in rows:
        found = _features(text, longest)
        weight = sum(gain(place(f)) for f in found)
        chance = (int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        expected.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(chance))), len(_features(text, 1)) >= 5])
    fit = sorted((row for row in expected if row[4]), key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(fit, 1):
        row[4] = rank if rank <= len(fit) * 30 // 100 else None
    expected = [tuple(row[:4]) + (row[4] or None,) for row in expected]
    result = resampling.resample(docs, target, percent=30, min_words=5, longest=longest, buckets=50, seed=7)
    assert result.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    order = lambda row: (row[0], row[4] or 0)
    assert sorted(map(tuple, result.collect()), key=order) == sorted(expected, key=order)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(docs, docs).count() == 0
    some = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    assert [r["rank"] for r in resampling.resample(some, docs, percent=100, min_words=1).collect()] == [1]
