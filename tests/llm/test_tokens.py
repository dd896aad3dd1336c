"""Token files, token counts, byte-level BPE and shards against plain computations.

All texts are made up for these tests.
"""

from __future__ import annotations

import os
import random
import tempfile
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import byte_bpe, sharding, token_counts, token_files

TOKENIZERS = os.environ["TOKENIZER_DIR"]
TEXTS = ["It was a Fine day.", None, "", "  \n\t ", "It was a Fine day.", "l'été, naïve!! 日本語 ½ ²3", "word " * 5000, "İ. ß ſ 'tis it's", "é" * 3000]
SCHEMA = "doc_id long, text string, ids string"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: null, empty, long and repeated texts, a null and a repeated id, a column named like a result."""
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x"), (3, "again 3", "x"), (3, "again 3", "x")]
    return spark.createDataFrame(rows, SCHEMA)


def test_packed_ranks_come_back():
    ranks = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    for size in range(len(ranks) + 1):
        control, data = token_files.pack(ranks[:size])
        assert token_files.unpack(control, data, size).tolist() == ranks[:size].tolist()


def test_token_files_hold_what_the_tokenizer_gives(spark, docs):
    path, name = tempfile.mkdtemp(prefix="tokens-") + "/set", f"{TOKENIZERS}/word_bpe_49k.json"
    token_files.write_token_files(docs, path, name)
    read = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r["start"])
    plain = Tokenizer.from_file(name)
    expected = [(r["doc_id"], np.array([*plain.encode(r["text"] or "", add_special_tokens=False).ids, 2], "<u4").tobytes()) for r in docs.collect()]
    assert sorted((r["doc_id"] or -1, bytes(r["ids"])) for r in read) == sorted((i or -1, ids) for i, ids in expected)
    assert [r["doc_id"] for r in read] == [None, 0, 1, 2, 3, 3, 3, 4, 5, 6, 7, 8]
    assert [r["start"] for r in read] == np.cumsum([0, *(len(r["ids"]) // 4 for r in read)])[:-1].tolist()
    empty = tempfile.mkdtemp(prefix="tokens-") + "/set"
    token_files.write_token_files(docs.limit(0), empty, name)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_counts_across_blocks_and_files(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "BLOCK_BYTES", 10)
    folder = tempfile.mkdtemp(prefix="flat-")
    for name, ids in (("a", [5, 9, 9, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1]), ("b", []), ("c", [1, 1, 9]), ("d", [3, 9, 4, 4])):
        with open(f"{folder}/{name}.bin", "wb") as file:
            file.write(np.array(ids, "<u2").tobytes())
    found = token_counts.document_lengths(spark, folder, end_id=9).orderBy("doc_index").collect()
    assert [tuple(r) for r in found] == [(0, 0, 2, True), (1, 2, 1, True), (2, 3, 13, True), (3, 16, 2, True), (4, 18, 2, False)]


def test_byte_bpe_equals_tiktoken(spark, docs):
    ranks = byte_bpe.load_ranks(f"{TOKENIZERS}/{byte_bpe.RANK_FILE}")
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    own, rng = byte_bpe.ByteBpe(ranks), random.Random(1)
    for alphabet in ("ab", "thean", "aé日 =-\n", "0123456789"):
        for size in (1, 5, 40, 400):
            text = "".join(rng.choice(alphabet) for _ in range(size))
            assert own.encode(text).tolist() == plain.encode_ordinary(text)
    coded = docs.select("text", byte_bpe.encode_texts(spark, "text", ranks).alias("ids"))
    for row in coded.withColumn("back", byte_bpe.decode_ids(spark, "ids", ranks)).collect():
        assert row["ids"] == plain.encode_ordinary(row["text"] or "") and bytes(row["back"]) == (row["text"] or "").encode()


def test_shards_are_even_and_slots_gapless(spark):
    rng = random.Random(2)
    texts = ["x" * rng.randint(0, 300) + str(i) for i in range(3000)] + ["hot copy " * 10] * 1500 + [None] * 50 + ["pair of copies"] * 2
    docs = spark.createDataFrame([(i if i % 9 else None, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = sharding.shard_texts(docs, 6).collect()
    sizes = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(6)]
    assert len(rows) == len(texts) and max(sizes) - min(sizes) < 0.01 * sum(sizes) / 6
    assert sorted((r["size"], r["text_crc32"]) for r in rows) == sorted((len(t or "") + 8, zlib.crc32((t or "").encode())) for t in texts)
    for shard in range(6):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert len({r["shard"] for r in rows if r["text_crc32"] == zlib.crc32(b"pair of copies")}) == 1
    assert sharding.shard_texts(docs.where(F.lit(False)), 6).count() == 0
