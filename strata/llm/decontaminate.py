"""Benchmark decontamination with a positional inverted index of the training text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.rows import store_numbered
from strata.llm.token_counts import open_file_system
from strata.session import new_work_dir

# Bytes of text whose words one index part covers, and bytes of benchmark words searched at a time.
PART_BYTES = 4_000_000
PHRASE_BYTES = 8_000_000
# Index parts that a search holds open while it reads the benchmark.
OPEN_PARTS = 4
# Candidate positions that a search checks at once.
CANDIDATES = 500_000
# Stands for an item without an id.
NO_ITEM = -(1 << 63)

_WORDS = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
_INDEX = "part long, doc_ids binary, id_known binary, starts binary, terms binary, counts binary, positions binary"
_PORTION = "terms binary, width int, phrases binary, owners binary, items binary"
_FOUND = "part long, doc long, item long, first array<int>, last array<int>"


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits or of any non-ASCII characters, with A-Z lower-cased."""
    return _WORDS((text or "").encode().lower())


def _index_part(number: int, ids: list, texts: list) -> dict:
    """Postings of some documents: for each term the ascending positions of its occurrences.

    Positions run on through the part, with one left free after every document, so that no
    phrase reaches from one into the next.
    """
    vocabulary: dict[bytes, int] = {}
    starts, numbered = np.zeros(len(ids) + 1, np.int64), []
    for i, text in enumerate(texts):
        words = words_of(text)
        numbered.append(np.fromiter((vocabulary.setdefault(w, len(vocabulary)) for w in words), np.int32, len(words)))
        starts[i + 1] = starts[i] + len(words) + 1
    terms = np.concatenate(numbered) if numbered else np.empty(0, np.int32)
    lengths = np.diff(starts) - 1
    places = np.arange(len(terms)) + np.repeat(np.arange(len(ids)), lengths)
    return {
        "part": number,
        "doc_ids": np.array([i or 0 for i in ids], np.int64).tobytes(),
        "id_known": np.array([i is not None for i in ids], np.bool_).tobytes(),
        "starts": starts.tobytes(),
        "terms": b" ".join(vocabulary),
        "counts": np.bincount(terms, minlength=len(vocabulary)).astype(np.int64).tobytes(),
        "positions": places[np.argsort(terms, kind="stable")].astype(np.int32).tobytes(),
    }


def build_index(docs: DataFrame, path: str) -> DataFrame:
    """Write the positional inverted index of ``docs`` (doc_id, text) to ``path``; returns it.

    One row covers consecutive documents of about ``PART_BYTES`` of text and holds the
    postings of all their words.  Parts are independent: a search needs no shuffle, and a
    lost task rebuilds only its own parts.  Null texts have no words, null ids are kept.
    """

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        ids, texts, held = [], [], 0
        for batch in batches:
            for known, doc_id, text in zip(batch["known"], batch["doc_id"], batch["text"]):
                ids.append(int(doc_id) if known else None)
                texts.append(text)
                held += len(text or "")
                if held >= PART_BYTES:
                    yield pd.DataFrame([_index_part(number, ids, texts)])
                    number, ids, texts, held = number + 1, [], [], 0
        if ids:
            yield pd.DataFrame([_index_part(number, ids, texts)])

    known = F.col("doc_id").isNotNull()
    docs.select(known.alias("known"), F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc_id"), "text").mapInPandas(
        index, _INDEX
    ).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


@dataclass
class Phrases:
    """Distinct phrases as rows of term numbers (-1 beyond the end) and the items that hold them."""

    terms: list[bytes]
    phrases: np.ndarray
    items: list[np.ndarray]

    def row(self) -> dict:
        """One row of a table of portions."""
        return {
            "terms": b" ".join(self.terms),
            "width": self.phrases.shape[1],
            "phrases": self.phrases.astype(np.int32).tobytes(),
            "owners": np.array([len(i) for i in self.items], np.int64).tobytes(),
            "items": np.concatenate([*self.items, np.empty(0, np.int64)]).astype(np.int64).tobytes(),
        }

    @classmethod
    def of_row(cls, row: dict) -> Phrases:
        bounds = np.cumsum(np.frombuffer(row["owners"], np.int64))[:-1]
        phrases = np.frombuffer(row["phrases"], np.int32).reshape(-1, row["width"])
        return cls(row["terms"].split(b" "), phrases, np.split(np.frombuffer(row["items"], np.int64), bounds))


def make_phrases(items: list[tuple[int, list[bytes]]], window: int) -> Phrases:
    """All runs of ``window`` words of each item; an item of fewer words is one phrase."""
    numbers: dict[bytes, int] = {}
    owners: dict[tuple[int, ...], set[int]] = {}
    for item, words in items:
        coded = [numbers.setdefault(w, len(numbers)) for w in words]
        for i in range(max(1, len(coded) - window + 1) if coded else 0):
            owners.setdefault(tuple(coded[i : i + window]), set()).add(item)
    table = np.full((len(owners), window), -1, np.int64)
    for row, phrase in enumerate(owners):
        table[row, : len(phrase)] = phrase
    return Phrases(list(numbers), table, [np.array(sorted(o), np.int64) for o in owners.values()])


class Postings:
    """One part of the index, opened for searching."""

    def __init__(self, row):
        self.starts = np.frombuffer(row.starts, np.int64)
        terms = row.terms.split(b" ") if row.terms else []
        self.number = dict(zip(terms, range(len(terms))))
        self.counts = np.frombuffer(row.counts, np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(self.counts)])
        self.positions = np.frombuffer(row.positions, np.int32).astype(np.int64)
        self.span = int(self.starts[-1]) + 1
        # Ascending in (term, position), so that one binary search looks up any list.
        self.keys = np.repeat(np.arange(len(terms)), self.counts) * self.span + self.positions

    def _candidates(self, phrases: Phrases) -> Iterator[tuple[np.ndarray, ...]]:
        """Rows of phrases whose terms all occur here, with the occurrences of their rarest term."""
        local = np.array([self.number.get(t, -2) for t in phrases.terms] + [-1], np.int64)[phrases.phrases]
        rows = np.flatnonzero((local != -2).all(axis=1))
        local = local[rows]
        if not len(rows):
            return
        counts = np.where(local >= 0, self.counts[local], np.iinfo(np.int64).max)
        order = np.argsort(counts, axis=1, kind="stable")
        rarest = order[:, 0]
        term = local[np.arange(len(rows)), rarest]
        done = np.concatenate([[0], np.cumsum(self.counts[term])])
        for low in range(0, int(done[-1]), CANDIDATES):
            place = np.arange(low, min(low + CANDIDATES, int(done[-1])))
            row = np.searchsorted(done, place, side="right") - 1
            yield rows[row], local[row], order[row], self.positions[self.offsets[term[row]] + place - done[row]] - rarest[row]

    def exact(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrase, first and last position of every occurrence.

        The lists are intersected from the rarest term on, each shifted by its place in the
        phrase, and only what is left is looked up in the next list.
        """
        found = [np.empty((3, 0), np.int64)]
        for phrase, local, order, start in self._candidates(phrases):
            for step in range(1, order.shape[1]):
                column = order[:, step]
                term = local[np.arange(len(column)), column]
                wanted = term * self.span + start + column
                at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
                keep = (term < 0) | ((start >= 0) & (self.keys[at] == wanted))
                phrase, local, order, start = phrase[keep], local[keep], order[keep], start[keep]
            found.append(np.stack([phrase, start, start + (local >= 0).sum(axis=1) - 1]))
        return tuple(np.concatenate(found, axis=1))

    def _offset(self, at: np.ndarray, base: np.ndarray, centre: np.ndarray, edge: np.ndarray, within: int) -> np.ndarray:
        """Words from ``centre`` to the occurrence at ``at``; over ``within`` if that is of another term or document."""
        offset = self.keys[np.clip(at, 0, len(self.keys) - 1)] - base - centre
        inside = (at >= 0) & (at < len(self.keys)) & (centre + offset >= self.starts[edge - 1]) & (centre + offset < self.starts[edge])
        return np.where(inside, offset, within + 1)

    def near(self, phrases: Phrases, within: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like ``exact``, but the terms may come in any order, each at most ``within`` words from the rarest."""
        found = [np.empty((3, 0), np.int64)]
        for phrase, local, order, start in self._candidates(phrases):
            centre = start + order[:, 0]
            edge = np.searchsorted(self.starts, centre, side="right")
            first, last = centre.copy(), centre.copy()
            for step in range(1, order.shape[1]):
                column = order[:, step]
                term = local[np.arange(len(centre)), column]
                base = term * self.span
                # A word that the phrase repeats needs as many occurrences: the next nearest each time.
                earlier = ((local == term[:, None]) & (np.arange(local.shape[1]) < column[:, None]) & (term >= 0)[:, None]).sum(axis=1)
                above = np.searchsorted(self.keys, base + centre)
                below, distance = above - 1, np.full(len(centre), within + 1)
                for turn in range(int(earlier.max(initial=0)) + 1):
                    up, down = (self._offset(at, base, centre, edge, within) for at in (above, below))
                    nearer = np.abs(down) < np.abs(up)
                    distance = np.where(turn <= earlier, np.where(nearer, down, up), distance)
                    above, below = above + ~nearer, below - nearer
                keep = (term < 0) | (np.abs(distance) <= within)
                distance = np.where(term < 0, 0, distance)
                first, last = np.minimum(first, centre + distance), np.maximum(last, centre + distance)
                phrase, local, order = phrase[keep], local[keep], order[keep]
                centre, edge, first, last = centre[keep], edge[keep], first[keep], last[keep]
            found.append(np.stack([phrase, first, last]))
        return tuple(np.concatenate(found, axis=1))


def _merged(doc: np.ndarray, item: np.ndarray, first: np.ndarray, last: np.ndarray) -> Iterator[tuple]:
    """Per document and item the ascending, non-overlapping spans that its matches cover."""
    order = np.lexsort((first, item, doc))
    doc, item, first, last = doc[order], item[order], first[order], last[order]
    begins = np.concatenate([[0], np.flatnonzero((np.diff(doc) != 0) | (np.diff(item) != 0)) + 1, [len(doc)]])
    for low, high in zip(begins[:-1], begins[1:]):
        if low == high:
            continue
        reach = np.maximum.accumulate(last[low:high])
        new = np.concatenate([[True], first[low + 1 : high] > reach[:-1] + 1])
        end = np.concatenate([np.flatnonzero(new)[1:] - 1, [high - low - 1]])
        yield int(doc[low]), int(item[low]), first[low:high][new], reach[end]


def store_phrases(benchmark: DataFrame, window: int, path: str) -> list[str]:
    """Write the phrases of ``benchmark`` (item_id, text) to ``path``, and list its files.

    Tasks form the phrases; each row holds those of items with about ``PHRASE_BYTES`` of text.
    """

    def portions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for known, item, text in zip(batch["known"], batch["item_id"], batch["text"]):
                if words := words_of(text):
                    held.append((int(item) if known else NO_ITEM, words))
                    size += sum(map(len, words))
                if size >= PHRASE_BYTES:
                    yield pd.DataFrame([make_phrases(held, window).row()])
                    held, size = [], 0
        if held:
            yield pd.DataFrame([make_phrases(held, window).row()])

    spark, known = benchmark.sparkSession, F.col("item_id").isNotNull()
    items = benchmark.select(known.alias("known"), F.coalesce("item_id", F.lit(0)).cast("long").alias("item_id"), "text")
    # Few, full portions, however many files the benchmark comes in: each is searched in every part.
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    items.coalesce(total // PHRASE_BYTES + 1).mapInPandas(portions, _PORTION).write.parquet(path)
    return sorted(spark.read.parquet(path).inputFiles())


def _stored_portions(files: list[str]) -> Iterator[Phrases]:
    for file in files:
        system, name = open_file_system(file)
        with system.open_input_file(name) as source:
            table = pq.ParquetFile(source)
            for batch in table.iter_batches(batch_size=1):
                yield from map(Phrases.of_row, batch.to_pylist())


def find_phrases(index: DataFrame, benchmark: DataFrame, window: int = 10, within: int | None = None) -> DataFrame:
    """Where phrases of ``benchmark`` (item_id, text) occur in the indexed documents.

    Returns ``part`` and ``doc`` (the document's place in the index), ``item``, and the
    covered word positions as arrays ``first`` and ``last``.  Without ``within`` only exact
    phrases match; with it, all words of a phrase within that many words of its rarest one.

    The phrases are stored in portions in the shared folder.  Each task opens a few parts of
    the index and reads one portion after another, so memory is bounded whatever the
    benchmark's size, and the index is read once.  Items without an id are numbered
    ``NO_ITEM``; items without words match nothing.
    """
    files = store_phrases(benchmark, window, new_work_dir(index.sparkSession, "phrases"))

    def spans(number: int, part: Postings, phrases: Phrases) -> list[tuple]:
        phrase, first, last = part.exact(phrases) if within is None else part.near(phrases, within)
        owners = [phrases.items[p] for p in phrase]
        repeat = np.array([len(o) for o in owners], np.int64)
        first, last = np.repeat(first, repeat), np.repeat(last, repeat)
        doc = np.searchsorted(part.starts, first, side="right") - 1
        items = np.concatenate(owners) if owners else np.empty(0, np.int64)
        base = part.starts
        return [(number, d, i, a - base[d], b - base[d]) for d, i, a, b in _merged(doc, items, first, last)]

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), OPEN_PARTS):
                opened = [(row.part, Postings(row)) for row in batch.iloc[low : low + OPEN_PARTS].itertuples(index=False)]
                for phrases in _stored_portions(files):
                    for number, part in opened:
                        if found := spans(number, part, phrases):
                            yield pd.DataFrame(found, columns=["part", "doc", "item", "first", "last"])

    return index.select("part", "starts", "terms", "counts", "positions").mapInPandas(look_up, _FOUND)


def indexed_documents(index: DataFrame) -> DataFrame:
    """One row per indexed document: its place (``part``, ``doc``), ``doc_id`` and ``n_words``."""

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids = pd.array(np.frombuffer(row.doc_ids, np.int64), dtype="Int64")
                ids[~np.frombuffer(row.id_known, np.bool_)] = pd.NA
                lengths = np.diff(np.frombuffer(row.starts, np.int64)) - 1
                yield pd.DataFrame({"part": row.part, "doc": np.arange(len(ids)), "doc_id": ids, "n_words": lengths})

    columns = index.select("part", "doc_ids", "id_known", "starts")
    return columns.mapInPandas(listed, "part long, doc long, doc_id long, n_words long")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Words and benchmark items hit in every document.

    Columns: doc_id, n_words, n_hit (words inside any occurrence), ``items`` (item ids as
    strings, sorted, each once; items without an id mark words but are not listed).
    """
    spark = docs.sparkSession
    index = build_index(docs, new_work_dir(spark, "index"))
    spans = F.transform(F.arrays_zip("first", "last"), lambda s: F.struct(s["first"].alias("first"), s["last"].alias("last")))
    start = F.struct(F.lit(0).alias("words"), F.lit(-1).alias("reach"))
    step = lambda seen, span: F.struct(
        (seen["words"] + F.greatest(F.lit(0), span["last"] - F.greatest(span["first"], seen["reach"] + 1) + 1)).alias("words"),
        F.greatest(seen["reach"], span["last"]).alias("reach"),
    )
    hits = (
        find_phrases(index, benchmark, window)
        .withColumn("spans", spans)
        .groupBy("part", "doc")
        .agg(
            F.aggregate(F.array_sort(F.flatten(F.collect_list("spans"))), start, step, lambda seen: seen["words"]).alias("n_hit"),
            F.array_sort(F.collect_set(F.when(F.col("item") != NO_ITEM, F.col("item").cast("string")))).alias("items"),
        )
    )
    return indexed_documents(index).join(hits, ["part", "doc"], "left").select(
        "doc_id",
        "n_words",
        F.coalesce(F.col("n_hit").cast("long"), F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Rows of ``docs`` whose text repeats no run of ``window`` words of the benchmark."""
    stored = store_numbered(docs, "decontaminate")
    index = build_index(stored.select(F.col("position").alias("doc_id"), F.col("row.text").alias("text")), new_work_dir(docs.sparkSession, "index"))
    hits = find_phrases(index, benchmark, window).select("part", "doc").distinct()
    positions = indexed_documents(index).join(hits, ["part", "doc"]).select(F.col("doc_id").alias("position"))
    return stored.join(positions, "position", "left_anti").select("row.*")


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats runs of ten words of the benchmark."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    return contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
