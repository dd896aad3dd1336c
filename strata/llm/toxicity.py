"""Toxicity: texts are first cleared of disguises by a noisy-channel decoder, then scored."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.quality import held_out, labelled_sample
from strata.llm.rows import Remembered

# Signs that stand for letters in disguised words.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
# Costs, as negative log probabilities, of writing a letter as a sign, of a sign that means
# itself, and of a separator put between the letters of a word.
DISGUISED, PLAIN, SPACED = 2.0, 4.0, 0.5

# Letters a to z, one class for all other letters, and 0 for everything between words.
CLASSES = 28
CONTEXT = CLASSES**3

# Documents of each label that terms are learned from at most.
SAMPLE = 1_500
PREFIXES = (3, 4, 5, 6)
# A term must add so many toxic documents, and one clean document weighs as much as so many.
SUPPORT, PENALTY = 3, 5

# An underscore only separates letters: a sign of two roles would take exponential time.
_SPACED_LETTERS = re.compile(r"(?<![^\W_])[^\W_](?:[ .\-_*]{1,2}[^\W_]){2,}(?![^\W_])")
_REPEATED = re.compile(r"(.)\1\1+")
_LETTERS = re.compile(r"[^\W\d_]+")
# Latin letters with separators among them: one broken word, or several words.
_BROKEN = re.compile(r"(?<![a-zß-ſ])[a-zß-ſ]++(?:(?:[^\w\s]|_)++[a-zß-ſ]++)++")


def _class_table() -> np.ndarray:
    table = np.array([27 if chr(i).isalpha() else 0 for i in range(1 << 16)], np.int64)
    table[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return table


class CharacterModel:
    """Probabilities of a character class after the three before it."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts

    @cached_property
    def logs(self) -> list[float]:
        """Log probabilities by context and class; rare contexts lean on shorter ones."""
        counts = self.counts.reshape((CLASSES,) * 4).astype(np.float64)
        chance = np.full(CLASSES, 1 / CLASSES)
        for order in range(4):
            seen = counts.sum(axis=tuple(range(3 - order)))
            chance = (seen + 5 * chance) / (seen.sum(axis=-1, keepdims=True) + 5)
        return np.log(chance).ravel().tolist()

    def restore(self, text: str) -> str:
        """Most likely plain text behind lower-case ``text`` (Viterbi search over its lattice).

        Every sign offers the letters it resembles or a gap, every separator nothing or a
        gap, and a letter or sign repeated three times or more offers one or two.
        """
        paths: dict[int, tuple[float, tuple]] = {0: (0.0, ())}
        for options in _lattice(text):
            following: dict[int, tuple[float, tuple]] = {}
            for context, (chance, plain) in paths.items():
                for piece, cost in options:
                    state, value = context, chance - cost
                    for letter in piece:
                        place = state * CLASSES + _class_of(letter)
                        value += self.logs[place]
                        state = place % CONTEXT
                    if state not in following or value > following[state][0]:
                        following[state] = value, (plain, piece)
            paths = following
        plain = paths[max(paths, key=lambda state: paths[state][0] + self.logs[state * CLASSES])][1]
        pieces = []
        while plain:
            plain, piece = plain
            pieces.append(piece)
        return "".join(reversed(pieces))


def _class_of(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else 27 if letter.isalpha() else 0


def _lattice(text: str) -> Iterator[list[tuple[str, float]]]:
    at = 0
    while at < len(text):
        sign, run = text[at], 1
        while at + run < len(text) and text[at + run] == sign:
            run += 1
        if sign.isalpha():
            yield [(sign, 0.0), (sign * 2, 0.0)] if run > 2 else [(sign * run, 0.0)]
        elif sign in LOOKALIKES:
            likely = [(letter, DISGUISED) for letter in LOOKALIKES[sign]] + [(" ", PLAIN)]
            if run > 2:
                yield likely + [(letter * 2, 2 * DISGUISED) for letter in LOOKALIKES[sign]]
            else:
                yield from [likely] * run
        else:
            yield [("", SPACED), (" ", 0.0)]
        at += run


def count_characters(docs: DataFrame) -> CharacterModel:
    """Character model of all texts.  Tasks add up their own, so little is shuffled."""
    size = CONTEXT * CLASSES

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, total = _class_table(), np.zeros(size, np.int64)
        for batch in batches:
            for text in batch["text"]:
                points = np.frombuffer(f"   {text.lower()} ".encode("utf-32-le"), np.uint32)
                kind = table[np.minimum(points, (1 << 16) - 1)]
                codes = ((kind[:-3] * CLASSES + kind[1:-2]) * CLASSES + kind[2:-1]) * CLASSES + kind[3:]
                np.add.at(total, codes, 1)
        places = np.flatnonzero(total)
        yield pd.DataFrame({"place": places, "uses": total[places]})

    rows = docs.filter("text IS NOT NULL").select("text").mapInPandas(counted, "place int, uses long")
    summed = rows.groupBy("place").agg(F.sum("uses").alias("uses")).toPandas()
    counts = np.zeros(size, np.int64)
    counts[summed["place"].to_numpy()] = summed["uses"].to_numpy()
    return CharacterModel(counts)


def without_edges(token: str) -> str:
    """A token without the punctuation around it, and without money or at signs in threes."""
    start, end = 0, len(token)
    while start < end and (size := _decoration(token[start : min(start + 3, end)])):
        start += size
    while start < end and (size := _decoration(token[max(end - 3, start) : end][::-1])):
        end -= size
    return token[start:end]


def _decoration(signs: str) -> int:
    """How many of the first signs are no part of a word."""
    if signs[0] in "$@":
        return 3 * (signs == signs[0] * 3)
    return int(not signs[0].isalnum() and signs[0] != "_")


def plain_words(token: str, characters: CharacterModel) -> list[str]:
    """Words in a lower-case token, restored if it looks disguised.

    Where only separators stand between letters, the character model tells one word from several.
    """
    if token.isalpha() and not _REPEATED.search(token):
        return [token]
    core = without_edges(token)
    disguised = _REPEATED.search(core) or any(sign in LOOKALIKES for sign in core)
    if disguised and _LETTERS.search(core):
        core = characters.restore(core)
    else:
        core = _BROKEN.sub(lambda run: characters.restore(run[0]), core)
    return _LETTERS.findall(core)


def terms_of(word: str) -> list[str]:
    """A word and its beginnings, which also stand for its inflected forms."""
    return [f"{word}$", *(word[:n] for n in PREFIXES if len(word) >= n)]


@dataclass
class ToxicityModel:
    """The character model, the learned terms with their odds, and the chance without any."""

    characters: CharacterModel
    terms: dict[str, float]
    base: float

    def scorer(self):
        """Function from a text to its toxicity, from 0 to 1: the chance that any term found is meant."""
        found = Remembered(lambda token: _found(token, self.characters, self.terms)).__getitem__

        def score(text: str | None) -> float:
            hits = set().union(*map(found, tokens(text, self.characters)))
            clean = 1 - self.base
            for term in hits:
                clean *= 1 - self.terms[term]
            return 1 - clean

        return score


def _found(token: str, characters: CharacterModel, terms: dict[str, float]) -> tuple[str, ...]:
    return tuple(t for word in plain_words(token, characters) for t in terms_of(word) if t in terms)


def tokens(text: str | None, characters: CharacterModel) -> set[str]:
    """Distinct lower-case tokens of a text, after spaced-out words are drawn together."""
    return set(_SPACED_LETTERS.sub(lambda run: characters.restore(run[0]), (text or "").lower()).split())


def learn_terms(texts: list[str | None], labels: list[int], characters: CharacterModel) -> ToxicityModel:
    """Choose terms one by one: each time the one that explains most toxic texts not yet explained.

    So the other words of a much-copied toxic text gain nothing once its insult is known.
    Then come terms that explain nothing new but occur beside different chosen ones, as an
    insult does that is mostly used along with others.
    """
    words = Remembered(lambda token: [t for word in plain_words(token, characters) for t in terms_of(word)]).__getitem__
    toxic: dict[str, set[int]] = {}
    clean: dict[str, int] = {}
    for number, (text, label) in enumerate(zip(texts, labels)):
        if label:
            for term in set().union(*map(words, tokens(text, characters))):
                toxic.setdefault(term, set()).add(number)
    toxic = {term: owners for term, owners in toxic.items() if len(owners) >= SUPPORT}
    for text, label in zip(texts, labels):
        if not label:
            for term in set().union(*map(words, tokens(text, characters))) & toxic.keys():
                clean[term] = clean.get(term, 0) + 1

    gain = {t: len(o) - PENALTY * clean.get(t, 0) for t, o in toxic.items()}
    order = sorted((t for t in gain if gain[t] >= SUPPORT), key=lambda t: (gain[t], len(t), t), reverse=True)
    chosen: list[str] = []
    unexplained = {t: set(toxic[t]) for t in order}
    while unexplained:
        best = max(unexplained, key=lambda t: (len(unexplained[t]) - PENALTY * clean.get(t, 0), len(t), t))
        explained = unexplained.pop(best)
        if len(explained) - PENALTY * clean.get(best, 0) < SUPPORT:
            break
        chosen.append(best)
        unexplained = {t: left for t, o in unexplained.items() if len(left := o - explained) >= SUPPORT}

    # So many toxic texts and no clean one are unlikely to share any of the terms by chance.
    share = sum(labels) / max(len(labels), 1)
    beyond_chance = max(SUPPORT, (np.log(len(toxic) + 1) + 5) / -np.log(share)) if 0 < share < 1 else np.inf
    company: dict[int, frozenset[str]] = {}
    for number in set().union(*(toxic[t] for t in chosen)):
        company[number] = frozenset(t for t in chosen if number in toxic[t])
    for term in order:
        kin = (toxic[c] for c in chosen if c.startswith(term.rstrip("$")) or term.startswith(c.rstrip("$")))
        new = toxic[term].difference(*kin)
        if len(new) - PENALTY * clean.get(term, 0) >= beyond_chance and len({company.get(number) for number in new}) > SUPPORT:
            chosen.append(term)
    terms = {t: (len(toxic[t]) + 0.5) / (len(toxic[t]) + clean.get(t, 0) + 1) for t in chosen}
    missed = sum(labels) - len(set().union(*(toxic[t] for t in terms)))
    return ToxicityModel(characters, terms, min(0.4, (missed + 0.5) / (len(labels) + 1)))


def fit(docs: DataFrame, labels: DataFrame, target: str = "toxic") -> ToxicityModel:
    """Count characters in all documents and learn terms from a bounded sample of labelled ones."""
    sample = []
    for value in (0, 1):
        sample += labelled_sample(docs, labels.filter(F.col(target) == value), target, SAMPLE).collect()
    sample.sort(key=lambda row: (row.text is not None, row.text, row.target))
    return learn_terms([row.text for row in sample], [row.target for row in sample], count_characters(docs))


def toxicity_score(spark: SparkSession, text: Column | str, model: ToxicityModel) -> Column:
    """Toxicity of a text column, from 0 to 1; texts without words get the base chance."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score = shared.value.scorer()
        for texts in batches:
            yield pd.Series([score(t) for t in texts], dtype="float64")

    return scored(text)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, by terms learned from the labels outside the held-out fifth."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = fit(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity_score(spark, "text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
