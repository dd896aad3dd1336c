"""Near-duplicates and benchmark copies against brute force.  All rows are made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from strata.llm import decontaminate, pivot_index, simhash
from strata.llm.components import connected_components


def _components(nodes: list, linked) -> dict:
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if label[a] != label[b] and linked(a, b):
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


@pytest.mark.parametrize("large", [4096, 3])
def test_fingerprints_within_two_bits_are_linked(spark, monkeypatch, large):
    monkeypatch.setattr(simhash, "LARGE_SHARD", large)
    rng = random.Random(4)
    prints = {0, 3, 7, (1 << 64) - 1}
    for _ in range(12):
        seed = rng.getrandbits(64)
        prints |= {seed ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (rng.random() < 0.3) * (1 << rng.randrange(64)) for _ in range(12)}
    signed = {p: p - (1 << 64) if p >> 63 else p for p in prints}
    expected = _components([*signed.values()], lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 2)
    found = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in signed.values()], "fingerprint long"))
    assert {r["node"]: r["component"] for r in found.collect()} == {n: c for n, c in expected.items() if list(expected.values()).count(c) > 1}


def test_one_row_of_each_group_of_copies_stays(spark):
    base = " ".join(f"word{i}" for i in range(4000))
    rows = [(5, base, "a"), (2, base, "b"), (2, base, "b"), (None, base, "c"), (9, base + " more", "d"), (1, "quite another text", "e"), (None, None, "f"), (4, "", "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, position string")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["position"] for r in kept.collect()) == ["b", "e", "g"]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("phrase_bytes", [8_000_000, 60])
def test_benchmark_copies_are_found_whole(spark, monkeypatch, phrase_bytes):
    """Also with a benchmark so large for its portions that each holds one item."""
    monkeypatch.setattr(decontaminate, "PHRASE_BYTES", phrase_bytes)
    words = [f"w{i}" for i in range(40)]
    item, short = " ".join(words[:15]), "tiny item"
    docs = [
        (1, "x " + item.upper() + " y"), (2, " ".join(words[3:13])), (3, " ".join(words[3:12])), (4, "a Tiny, item b tiny item"),
        (5, None), (6, ""), (None, "see " + item), (1, "nothing here"), (7, " ".join(words[:9]) + " gap " + " ".join(words[9:15])),
    ]
    bench = spark.createDataFrame([(11, item), (2, item), (2, item), (3, short), (4, None), (None, short)], "item_id long, text string")
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = [(r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in decontaminate.contamination(table, bench).collect()]
    expected = [
        (1, 17, 15, ["11", "2"]), (2, 10, 10, ["11", "2"]), (3, 9, 0, []), (4, 6, 4, ["3"]), (5, 0, 0, []), (6, 0, 0, []),
        (None, 16, 15, ["11", "2"]), (1, 2, 0, []), (7, 16, 0, []),
    ]
    assert sorted(found, key=str) == sorted(expected, key=str)
    kept = decontaminate.drop_contaminated(table, bench).collect()
    assert sorted((r["doc_id"] for r in kept), key=str) == [1, 3, 5, 6, 7]
    assert decontaminate.contamination(table.limit(0), bench).count() == decontaminate.contamination(table, bench.limit(0)).where("n_hit > 0").count() == 0


def test_words_in_any_order_nearby(spark, tmp_path):
    table = spark.createDataFrame([(1, "the cat that sat on a mat"), (2, "mat and then much later came a cat that sat"), (3, "cat sat")], "doc_id long, text string")
    index = decontaminate.build_index(table, str(tmp_path / "index"))
    found = decontaminate.find_phrases(index, spark.createDataFrame([(1, "mat cat sat")], "item_id long, text string"), within=5).collect()
    assert [(r["first"], r["last"]) for r in found] == [([1], [6])]


def test_nearby_words_equal_a_search_of_all_places(spark, tmp_path):
    rng = random.Random(8)
    texts = [[rng.choice("abcde") for _ in range(rng.randrange(12))] for _ in range(60)] + [["cat"], ["cat", "x", "cat"]]
    phrases = [["cat", "cat"], ["a", "a", "a"], ["a", "b", "a", "b"], ["e", "d", "c"], ["b"]]
    index = decontaminate.build_index(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1), str(tmp_path / "index"))
    items = spark.createDataFrame([(i, " ".join(p)) for i, p in enumerate(phrases)], "item_id long, text string")
    found = {(r["doc"], r["item"]) for r in decontaminate.find_phrases(index, items, within=2).collect()}
    total = {w: sum(t.count(w) for t in texts) for w in "abcde"} | {"cat": 3}

    def near(text: list[str], phrase: list[str]) -> bool:
        rarest = min(phrase, key=lambda w: total[w])
        around = [text[max(0, i - 2) : i + 3] for i, word in enumerate(text) if word == rarest]
        return any(all(words.count(w) >= phrase.count(w) for w in phrase) for words in around)

    assert found == {(d, i) for d, t in enumerate(texts) for i, p in enumerate(phrases) if near(t, p)}


@pytest.mark.parametrize("block, most_blocks", [(2048, 16), (8, 1)])
def test_embedding_groups_equal_brute_force(spark, monkeypatch, block, most_blocks):
    """Also with lists so short that nearly all are divided by a second pivot."""
    monkeypatch.setattr(pivot_index, "BLOCK", block)
    monkeypatch.setattr(pivot_index, "MOST_BLOCKS", most_blocks)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 16))
    vectors = [(c + rng.normal(size=16) * 0.05 * rng.integers(0, 3)).tolist() for c in centres for _ in range(8)] + [centres[0].tolist()] * 5
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, vectors[0], None), (904, [1.0, 2.0], 1), (905, [], 1), (906, [None] * 16, 1)]
    units = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    linked = lambda a, b: a % 2 == b % 2 and units[a] @ units[b] >= 0.98
    expected = _components([*units], linked)
    links = {a: sum(linked(a, b) for b in units if a != b) for a in units}
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in pivot_index.vector_groups(table).collect()}
    assert found == {i: (links[i], expected[i], i == expected[i]) for i in units} | {i: (0, i, True) for i, *_ in odd}
    assert pivot_index.vector_groups(table.limit(0)).count() == 0


def test_hundred_pivots_lose_few_links(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(2500, 32))
    vectors = np.concatenate([base, *(base + rng.normal(size=base.shape) * rng.uniform(0.02, 0.2, (2500, 1)) for _ in range(3))])
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = (units @ units.T >= 0.98).sum(axis=1) - 1
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    found = np.array([r["n_links"] for r in pivot_index.vector_groups(table).select("vec_id", "n_links").orderBy("vec_id").collect()])
    assert expected.sum() > 3000 and (found <= expected).all() and found.sum() >= 0.97 * expected.sum()
