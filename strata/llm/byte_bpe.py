"""Byte-level BPE as a tree reduction: encodings of neighbouring parts are joined at their boundary."""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.rows import Remembered

# The split pattern that belongs to the rank files: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Entries that a task remembers of each kind.
REMEMBERED = 250_000
# Parts of up to so many bytes are not halved, and up to so many are remembered.
LEAF, RECURRING = 4, 8
# Texts whose results a task hands over at a time.
PORTION = 500
# Up to this length, looking at all pairs again is quicker than keeping them in order.
SHORT = 24


class ByteBpe:
    """Encodes and decodes with a table of byte strings and their ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.spelling = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.pieces = Remembered(self._piece, REMEMBERED)
        self.parts = Remembered(self._halves, REMEMBERED)
        self.stable = Remembered(self._settled, REMEMBERED)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; each match of the split pattern is encoded by itself."""
        return np.frombuffer(b"".join(map(self.pieces.__getitem__, self.split(text))), np.int32)

    def decode(self, ids) -> bytes:
        """Bytes of the tokens, put together up the tree."""
        if len(ids) > 4096:
            middle = len(ids) // 2
            return self.decode(ids[:middle]) + self.decode(ids[middle:])
        return b"".join(map(self.spelling.__getitem__, ids))

    def _piece(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.ranks.get(data)
        return np.array(self._reduce(data) if whole is None else (whole,), np.int32).tobytes()

    def _reduce(self, data: bytes) -> tuple[int, ...]:
        """Encode both halves and join them; short parts recur and are remembered."""
        return self.parts[data] if len(data) <= RECURRING else self._halves(data)

    def _halves(self, data: bytes) -> tuple[int, ...]:
        if len(data) <= LEAF:
            return self._merge(data)
        middle = len(data) // 2
        return self._join(self._reduce(data[:middle]), self._reduce(data[middle:]))

    def _join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        """Encoding of two encoded neighbours.

        An encoding is right exactly when every adjacent pair of its tokens encodes to
        itself.  So only a window around the boundary is encoded again, and it grows on
        the side where its outer token and the one beyond it would still change.
        """
        if self.stable[left[-1], right[0]]:
            return left + right
        before, after = 1, 1
        while True:
            outer, inner = left[: len(left) - before], right[after:]
            window = self._merge(self.decode(left[len(left) - before :] + right[:after]))
            left_done = not outer or self.stable[outer[-1], window[0]]
            right_done = not inner or self.stable[window[-1], inner[0]]
            if left_done and right_done:
                return outer + window + inner
            if not left_done:
                before = min(2 * before, len(left))
            if not right_done:
                after = min(2 * after, len(right))

    def _settled(self, pair: tuple[int, int]) -> bool:
        return self._merge(self.spelling[pair[0]] + self.spelling[pair[1]]) == pair

    def _merge(self, data: bytes) -> tuple[int, ...]:
        """Join the adjacent pair of lowest rank, the leftmost first, until none is in the table."""
        rank_of, size = self.ranks.get, len(data)
        if size <= SHORT:
            parts, none = [data[i : i + 1] for i in range(size)], 1 << 62
            ranks = [rank_of(data[i : i + 2], none) for i in range(size - 1)]
            while ranks and (lowest := min(ranks)) < none:
                i = ranks.index(lowest)
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
                del ranks[i]
                if i < len(ranks):
                    ranks[i] = rank_of(parts[i] + parts[i + 1], none)
                if i:
                    ranks[i - 1] = rank_of(parts[i - 1] + parts[i], none)
            return tuple(map(self.ranks.__getitem__, parts))
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        end = list(range(1, size + 1))
        waiting = [(rank, i, i + 2) for i in range(size - 1) if (rank := rank_of(data[i : i + 2])) is not None]
        heapify(waiting)

        def offer(start: int) -> None:
            following = after[start]
            if following < size and (rank := rank_of(data[start : end[following]])) is not None:
                heappush(waiting, (rank, start, end[following]))

        while waiting:
            _, start, stop = heappop(waiting)
            following = after[start] if end[start] else size
            if following >= size or end[following] != stop:
                continue
            end[start], end[following] = stop, 0
            after[start] = after[following]
            if after[start] < size:
                before[after[start]] = start
            offer(start)
            if before[start] >= 0:
                offer(before[start])
        return tuple(self.ranks[data[i : end[i]]] for i in range(size) if end[i])


_LOADED: dict[str, ByteBpe] = {}


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _tokenizer(ranks: dict[bytes, int], key: str) -> ByteBpe:
    """One tokenizer for each rank table in a worker process, so that its memory serves all tasks there."""
    if key not in _LOADED:
        _LOADED[key] = ByteBpe(ranks)
    return _LOADED[key]


def _shared(spark: SparkSession, ranks: dict[bytes, int]):
    key = hashlib.sha256(b"".join(b"%d %b " % (rank, token) for token, rank in ranks.items())).hexdigest()
    return spark.sparkContext.broadcast(ranks), key


def _portions(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The same rows in smaller series, so that a task holds few results at once."""
    for rows in batches:
        for start in range(0, len(rows), PORTION):
            yield rows[start : start + PORTION]


def encode_texts(spark: SparkSession, text: Column | str, ranks: dict[bytes, int]) -> Column:
    """Token ids (array of int) of a text column; a null text is an empty one."""
    table, key = _shared(spark, ranks)

    @F.pandas_udf("array<int>")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = _tokenizer(table.value, key).encode
        for texts in _portions(batches):
            yield pd.Series([encode(t or "") for t in texts], dtype=object)

    return encoded(text)


def decode_ids(spark: SparkSession, ids: Column | str, ranks: dict[bytes, int]) -> Column:
    """Bytes of a column of token ids; null ids give none."""
    table, key = _shared(spark, ranks)

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decode = _tokenizer(table.value, key).decode
        for lists in _portions(batches):
            yield pd.Series([b"" if ids is None else decode(ids.tolist()) for ids in lists], dtype=object)

    return decoded(ids)


def round_trip(spark: SparkSession, text: Column | str, ranks: dict[bytes, int]) -> Column:
    """Both at once, as a struct of ``ids`` and the bytes ``decoded`` from them."""
    table, key = _shared(spark, ranks)

    @F.pandas_udf("ids array<int>, decoded binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(table.value, key)
        for texts in _portions(batches):
            ids = [tokenizer.encode(t or "") for t in texts]
            yield pd.DataFrame({"ids": ids, "decoded": [tokenizer.decode(i.tolist()) for i in ids]})

    return encoded(text)


def token_round_trip(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count, and digests of the ids and of the decoded bytes, for every document."""
    ranks = load_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return docs.select("doc_id", round_trip(spark, "text", ranks).alias("coded")).select("doc_id", "coded.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
