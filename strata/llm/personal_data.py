"""Personal data: addresses and numbers found by pattern, and the words around them that give them away.

Removing a telephone number helps little if the name beside it stands next to that number wherever
it occurs.  How much a term discloses about a protected value is measured in the corpus: the
information that both share, as part of the information in the value itself.  Terms above a
threshold are replaced by their general kind, terms that all but name the value are removed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.rows import store_numbered
from strata.operators.joins import skew_aware_join
from strata.session import new_work_dir

KINDS = ("email", "ip", "card", "phone")
# Part of a value's information from which a term is generalised, and from which it is removed.
GENERALISED, REMOVED = 0.9, 0.98
# A term must stand near a value in so many different surroundings; copies of a text are one.
SUPPORT = 3
# Characters on each side of a value in which terms are looked for.
REACH = 80
# Different words that a task counts before it hands them over.
HELD_WORDS = 500_000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TERM = re.compile(r"(?<!\w)\w{3,}")
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
_NEAR = pa.struct([("value", pa.string()), ("term", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("around", pa.string())])


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Places of e-mail addresses, found from their @ so that time grows with the text only."""
    done, at = 0, text.find("@")
    while at >= 0:
        domain, start = _DOMAIN.match(text, at + 1), at
        while domain and start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def digits(text: str) -> str:
    """The digits 0 to 9 of a text."""
    return "".join(sign for sign in text if "0" <= sign <= "9")


def is_card(number: str) -> bool:
    """True for 16 to 19 digits whose check digit is right (Luhn)."""
    figures = [int(sign) for sign in reversed(number)] if 16 <= len(number) <= 19 else [1]
    return (sum(figures[::2]) + sum(_DOUBLED[figure] for figure in figures[1::2])) % 10 == 0


def find_values(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of all e-mail and IP addresses, card and telephone numbers, by kind and start."""
    found = [("email", *span) for span in emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() >= 16 and is_card(digits(m[0]))]
    return found + [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(digits(m[0])) <= 15]


def terms_near(text: str, values: list[tuple[str, int, int]]) -> Iterator[tuple[str, str, int, int, str]]:
    """Value, term, its place and the surroundings, for all whole words close to a value and outside of all values."""
    taken = bytearray(len(text))
    for _, start, end in values:
        taken[start:end] = b"\1" * (end - start)
    for kind, start, end in values:
        value = f"{kind}:{text[start:end].lower() if kind in ('email', 'ip') else digits(text[start:end])}"
        low, high = max(0, start - REACH), end + REACH
        around = text[low:high]
        for word in _TERM.finditer(text, low, high):
            cut = word.end() == high < len(text) and (text[high].isalnum() or text[high] == "_")
            if not cut and not any(taken[word.start() : word.end()]):
                yield value, word[0].lower(), word.start(), word.end(), around


def _found(text: Column) -> Column:
    """Values of a text and the terms near them."""

    @F.arrow_udf("values array<struct<kind string, start long, end long>>, near array<struct<value string, term string, start long, end long, around string>>")
    def finding(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            values = [find_values(text.as_py() or "") for text in texts]
            near = [list(terms_near(text.as_py(), found)) if found else [] for text, found in zip(texts, values)]
            yield pa.StructArray.from_arrays([pa.array(values, pa.list_(_SPAN)), pa.array(near, pa.list_(_NEAR))], ["values", "near"])

    return finding(text)


def term_uses(docs: DataFrame) -> DataFrame:
    """Number of texts (``uses``) that hold each ``term``, in lower case."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_arrays([pa.array(list(uses), pa.string()), pa.array(list(uses.values()), pa.int64())], ["term", "uses"])
            uses.clear()
            return rows

        for batch in batches:
            for text in batch.column(0):
                uses.update({word.lower() for word in _TERM.findall(text.as_py() or "")})
                if len(uses) > HELD_WORDS:
                    yield flush()
        yield flush()

    return docs.select("text").mapInArrow(counted, "term string, uses long").groupBy("term").agg(F.sum("uses").alias("uses"))


def disclosures(near: DataFrame, uses: DataFrame, texts: int, support: int = SUPPORT) -> DataFrame:
    """How much of each protected ``value`` a ``term`` near it gives away, from 0 to 1 (``disclosed``).

    With t texts that hold the term, v that hold the value and b that hold both close together,
    of n ``texts`` in all, it is ln(b * n / (t * v)) / ln(n / v): the pointwise mutual information
    over the information of the value.  It is 1 for a term that is never without the value.
    ``near`` has position, value, term and around; every group is counted in parts before it is
    shuffled, so a value in most texts does no harm.
    """
    once = near.groupBy("value", "term", "position").agg(F.min(F.xxhash64("around")).alias("around"))
    settings = once.groupBy("value", "term", "around").agg(F.count(F.lit(1)).alias("together"))
    pairs = settings.groupBy("value", "term").agg(F.sum("together").alias("together"), F.count(F.lit(1)).alias("settings"))
    held = near.select("value", "position").distinct().groupBy("value").agg(F.count(F.lit(1)).alias("held"))
    known = pairs.filter(F.col("settings") >= support).join(held, "value").join(uses, "term")
    shared = F.log(F.col("together") * F.lit(float(texts)) / (F.col("uses") * F.col("held")))
    return known.select("value", "term", (shared / F.nullif(F.log(F.lit(float(texts)) / F.col("held")), F.lit(0.0))).alias("disclosed"))


def find_personal_data(docs: DataFrame, keep: list[str], generalised: float = GENERALISED, removed: float = REMOVED, support: int = SUPPORT) -> DataFrame:
    """The columns ``keep`` of every document with ``values`` and ``terms`` (arrays of kind, start, end).

    ``docs`` has text (null: empty).  Places count characters, ends excluded.  ``terms`` are the
    words near the document's values that disclose one of them, of kind ``generalised`` or
    ``removed``; a word that discloses several counts by the highest.  Documents without values
    have no terms.  Repeated rows stay apart.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "personal-data")
    kept = F.struct(*keep).alias("kept")
    docs.select(kept, F.monotonically_increasing_id().alias("position"), _found(F.col("text")).alias("found")).select("kept", "position", "found.*").write.parquet(path)
    stored = spark.read.parquet(path)
    near = stored.select("position", F.explode("near").alias("near")).select("position", "near.*")
    found = disclosures(near, term_uses(docs), stored.count(), support).filter(F.col("disclosed") >= generalised)
    pair = F.concat_ws("\t", "value", "term")
    telling = found.select(pair.alias("telling"), "disclosed")
    marked = skew_aware_join(near.select(pair.alias("pair"), "position", "start", "end"), telling, "pair", "telling", "inner")
    worst = marked.groupBy("position", "start", "end").agg(F.max("disclosed").alias("disclosed"))
    kind = F.when(F.col("disclosed") >= removed, "removed").otherwise("generalised").alias("kind")
    terms = worst.groupBy("position").agg(F.array_sort(F.collect_list(F.struct(kind, "start", "end"))).alias("terms"))
    whole = stored.select("kept", "position", "values").join(terms, "position", "left")
    none = F.array().cast("array<struct<kind string, start long, end long>>")
    return whole.select("kept.*", "values", F.coalesce("terms", none).alias("terms"))


def clean_text(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    """A text without the given spans: values become their kind, generalised terms a general word."""
    parts, done = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in spans):
        if start >= done:
            term = text[start:end]
            general = "[number]" if any(sign.isdigit() for sign in term) else "[name]" if term[0].isupper() else "[word]"
            parts += (text[done:start], "" if kind == "removed" else general if kind == "generalised" else f"[{kind}]")
        done = max(done, end)
    return "".join((*parts, text[done:])) if spans else text


def sanitise(docs: DataFrame, **thresholds) -> DataFrame:
    """``docs`` with personal data taken out of ``text``; all other columns and rows stay as they are."""
    numbered = store_numbered(docs, "sanitised")
    found = find_personal_data(numbered.select("position", "row.text"), ["position"], **thresholds)
    spans = found.select("position", F.concat("values", "terms").alias("spans")).filter(F.size("spans") > 0)

    @F.arrow_udf("string")
    def cleaned(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = ([tuple(span.values()) for span in found or ()] for found in spans.to_pylist())
        return pa.array([clean_text(text, found) for text, found in zip(texts.to_pylist(), rows)], pa.string())

    joined = numbered.join(spans, "position", "left")
    return joined.withColumn("row", F.col("row").withField("text", cleaned("row.text", "spans"))).select("row.*")


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of their places, and all spans with revealing terms."""
    found = find_personal_data(spark.read.parquet(f"{source_dir}/documents.parquet"), ["doc_id"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("values", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(number(kind).alias(f"n_{kind}") for kind in KINDS), F.sha2(listed(F.col("values")), 256).alias("base_sha256"), listed(F.concat("values", "terms")).alias("spans"))
