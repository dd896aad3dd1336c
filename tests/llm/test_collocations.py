"""Collocations against a plain computation; all texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from strata.llm import collocations


def _plain(rows, min_count, longest, covered, top):
    counts, totals = {}, Counter()
    for lang, text in rows:
        found = counts.setdefault("und" if lang is None else lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals["und" if lang is None else lang] += len(words)
            found.update(tuple(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    result = []
    for lang, found in counts.items():
        scored = []
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        inside = lambda p, q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
        for p, a in frequent.items():
            if not any(len(q) > len(p) and 100 * b >= covered * a and inside(p, q) for q, b in frequent.items()):
                cuts = [(10**6 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        result += [(lang, rank, p.decode(), -a, l, r, totals[lang], -score) for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return result


@pytest.mark.parametrize("partitions, portion, longest", [(1, 10**6, 3), (7, 500, 4)])
def test_result_equals_a_plain_computation(spark, monkeypatch, partitions, portion, longest):
    monkeypatch.setattr(collocations, "PORTION", portion)
    rng = random.Random(3)
    vocabulary = ["New", "york", "a", "a\x01", "the", "été", "天地", "b-c", "\x02", "É"]
    pairs = ["new york city", "the the", "天地 été", "a b-c a"]
    make = lambda: "".join(rng.choice([*vocabulary, *pairs]) + rng.choice([" ", " ", " ", "\t", "  ", ". ", "\n", ","]) for _ in range(rng.randint(0, 60)))
    rows = [(rng.choice(["en", "en", "en", "fr", None, ""]), make()) for _ in range(300)] + [("en", None), ("en", ""), ("xx", ".,;"), ("en", "the " * 3000)]
    rows += [("en", "copied text of a few words")] * 40
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, rank int").repartition(5)
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = collocations.collocations(docs, min_count=4, longest=longest, covered=50, top=25).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before[1])
    assert sorted(map(tuple, found)) == sorted(_plain([(lang, text) for lang, text in rows], 4, longest, 50, 25))


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
