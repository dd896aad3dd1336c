"""Tokenised documents in compact files: frequency-ranked ids in a byte-aligned code.

A common token gets a low rank and so one byte; rarer ones take up to four.  The length of
every id is kept apart, as two bits in a control byte for each four ids, so that a reader
finds all ids of a block by table lookup, without a loop over bytes.

A file set is a folder with ``vocabulary`` (rank, token) and ``blocks``, Parquet tables that
any Parquet reader opens.  A block holds consecutive documents: their ids, their lengths,
the control bytes and the data bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.rows import Remembered
from strata.session import new_work_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
# A block is closed once it has this many ids.
BLOCK_IDS = 1_000_000
# Words whose ids a task remembers; a full memory is emptied and fills again.
REMEMBERED = 900_000

# Words that the tokenizer splits into runs of letters, single digits and runs of signs: those
# of composed Latin letters and ASCII, without the apostrophe of contractions.
_LETTERS = "a-zA-Z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u0148\u014a-\u017e"
_SIMPLE = re.compile(f"[!-&(-~{_LETTERS}]+").fullmatch
_RUNS = re.compile(f"[{_LETTERS}]+|[0-9]|[^0-9{_LETTERS}]+").findall
# The letters by which byte-level tokenizers write the bytes that are no printable signs of
# Latin-1: those from 256 on, in turn.
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _PRINTED)}

# For each control byte: the lengths of its four ids, and where each starts.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of ranks below 2**32."""
    padded = np.zeros(-(-len(ranks) // 4) * 4, "<u4")
    padded[: len(ranks)] = ranks
    extra = (padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    control = (extra.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4) <= extra[:, None]
    return control.tobytes(), padded.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` ranks that ``pack`` was given."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()
    ends = np.cumsum(lengths)
    values = np.concatenate([np.frombuffer(data, np.uint8), np.zeros(3, np.uint8)])
    ranks = np.zeros(len(lengths), np.uint32)
    for byte in range(4):
        rows = np.flatnonzero(lengths > byte) if byte else slice(None)
        ranks[rows] |= values[(ends - lengths)[rows] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return ranks[:count]


class WordEncoder:
    """Encodes texts word by word, as packed ids, and remembers the ids of words.

    The tokenizer drops white space and never joins tokens across it, and it splits letters
    from punctuation, so the ids of a text are those of its words in turn.
    """

    def __init__(self, definition: str, width: str):
        self.tokenizer, self.size = Tokenizer.from_str(definition), np.dtype(width).itemsize
        # The strings of special tokens are ordinary text in a document.
        self.tokenizer.encode_special_tokens = True
        self.words = Remembered(self._word, REMEMBERED)

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))

    def _word(self, word: str) -> bytes:
        if not _SIMPLE(word):
            return self._packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        lower = word.lower()
        if lower != word:
            return self.words[lower]
        runs = _RUNS(word)
        if len(runs) > 1:
            return b"".join(map(self.words.__getitem__, runs))
        # What is left of the tokenizer's steps is its spelling of bytes and the merges.
        return self._packed([token.id for token in self.tokenizer.model.tokenize(word.encode().decode("latin-1").translate(_BYTE_LETTERS))])

    def _packed(self, ids: list[int]) -> bytes:
        return b"".join([i.to_bytes(self.size, "little") for i in ids])


_ENCODERS: dict[str, WordEncoder] = {}


def encode_ids(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id`` and ``ids`` of every row: little-endian unsigned 16 or 32-bit ids in one binary.

    ``end_id`` closes each document.  A null text is an empty one.  The tokenizer is sent
    with the job, so executors need no file of their own.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    width = id_type(tokenizer_file)

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if tokenizer_file not in _ENCODERS:
            _ENCODERS[tokenizer_file] = WordEncoder(tokenizer.value, width)
        encode, end = _ENCODERS[tokenizer_file].encode, np.array([end_id], width).tobytes()
        for texts in batches:
            yield pd.Series([encode(t or "") + end for t in texts], dtype=object)

    return docs.select("doc_id", encoded("text").alias("ids"))


def id_type(tokenizer_file: str) -> str:
    """Numpy type that holds every id of a tokenizer."""
    return "<u2" if Tokenizer.from_file(tokenizer_file).get_vocab_size() <= 1 << 16 else "<u4"


def count_ids(encoded: DataFrame, width: str) -> DataFrame:
    """How often each token occurs: ``token``, ``uses``.  Tasks add up their own rows first."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                seen = np.bincount(np.frombuffer(ids, width))
                if len(seen) > len(total):
                    total = np.pad(total, (0, len(seen) - len(total)))
                total[: len(seen)] += seen
        tokens = np.flatnonzero(total)
        yield pd.DataFrame({"token": tokens, "uses": total[tokens]})

    return encoded.select("ids").mapInPandas(counted, "token long, uses long").groupBy("token").agg(F.sum("uses").alias("uses"))


_BLOCKS = ["part", "block", "doc_ids", "lengths", "control", "data"]
_BLOCK_TYPES = "part int, block int, doc_ids array<long>, lengths array<long>, control binary, data binary"


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Tokenise ``docs`` and write a file set to ``path``, in ascending doc_id order.

    Null ids come first; rows of one id are ordered by their tokens.  The ids are stored once
    in between, since ranks are only known when all are counted.  The vocabulary bounds what
    the tasks need to know of the whole corpus.
    """
    spark, width = docs.sparkSession, id_type(tokenizer_file)
    stored = new_work_dir(spark, "token-ids")
    encode_ids(docs, tokenizer_file, end_id).write.option("compression", "zstd").parquet(stored)
    encoded = spark.read.parquet(stored)
    tokens = [row.token for row in count_ids(encoded, width).orderBy(F.desc("uses"), "token").collect()]
    spark.createDataFrame(pd.DataFrame({"rank": range(len(tokens)), "token": tokens}), "rank long, token long").coalesce(1).write.parquet(
        f"{path}/vocabulary"
    )
    rank = np.zeros(max(tokens, default=0) + 1, np.uint32)
    rank[tokens] = np.arange(len(tokens))
    ranks = spark.sparkContext.broadcast(rank)

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number, ids, lists, held = TaskContext.get().partitionId(), 0, [], [], 0

        def block() -> pd.DataFrame:
            control, data = pack(ranks.value[np.concatenate(lists)])
            known = [None if i is None else int(i) for i in ids]
            return pd.DataFrame([(part, number, known, list(map(len, lists)), control, data)], columns=_BLOCKS)

        for batch in batches:
            for doc_id, packed in zip(batch["doc_id"], batch["ids"]):
                ids.append(doc_id)
                lists.append(np.frombuffer(packed, width))
                held += len(lists[-1])
                if held >= BLOCK_IDS:
                    yield block()
                    number, ids, lists, held = number + 1, [], [], 0
        if ids:
            yield block()

    spread = encoded.withColumn("tie", F.xxhash64("ids"))
    ordered = spread.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    # As text, since pandas turns a bigint column with nulls into floating point.
    ordered.select(F.col("doc_id").cast("string").alias("doc_id"), "ids").mapInPandas(blocks, _BLOCK_TYPES).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a file set: ``doc_id``, ``start`` (ids of all documents before it) and
    ``ids`` (little-endian unsigned 32-bit integers, with the end id).

    Starts come from the blocks' sizes, added up within each part and then over the parts.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    tokens = np.array([r.token for r in spark.read.parquet(f"{path}/vocabulary").orderBy("rank").collect()], np.uint32)
    vocabulary = spark.sparkContext.broadcast(tokens)
    sizes = blocks.select("part", "block", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("size"))
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size"))
    before = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    inside = F.sum("size").over(Window.partitionBy("part").orderBy("block")) - F.col("size")
    starts = sizes.withColumn("inside", inside).join(before, "part").select("part", "block", (F.col("inside") + F.col("before")).alias("start"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ends = np.cumsum(np.asarray(row.lengths, np.int64))
                begins = ends - row.lengths
                ids = vocabulary.value[unpack(row.control, row.data, int(ends[-1]))]
                known = pd.array([None if i is None else int(i) for i in row.doc_ids], "Int64")
                lists = [ids[a:b].tobytes() for a, b in zip(begins, ends)]
                yield pd.DataFrame({"doc_id": known, "start": row.start + begins, "ids": lists})

    columns = blocks.join(starts, ["part", "block"]).withColumn("doc_ids", F.col("doc_ids").cast("array<string>"))
    return columns.mapInPandas(documents, "doc_id long, start long, ids binary")


def written_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and read them back: place, length and checksum of each."""
    path = new_work_dir(spark, "token-files")
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    write_token_files(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"), path, tokenizer_file)
    return read_token_files(spark, path).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
