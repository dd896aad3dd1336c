"""Personal data against plain patterns; all names, addresses and numbers are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import time

from strata.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(number: str) -> bool:
    total = 0
    for place, sign in enumerate(reversed(number)):
        doubled = int(sign) * (1 + place % 2)
        total += doubled - 9 * (doubled > 9)
    return total % 10 == 0


def _plain(text: str) -> list[tuple[str, int, int]]:
    valid = {
        "email": lambda found: True,
        "ip": lambda found: all(int(part) <= 255 for part in found.split(".")),
        "card": lambda found: 16 <= len(re.sub("[ -]", "", found)) <= 19 and _luhn(re.sub("[ -]", "", found)),
        "phone": lambda found: 8 <= len(re.findall("[0-9]", found)) <= 15,
    }
    return [(kind, *m.span()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text) if valid[kind](m[0])]


def test_values_equal_those_of_the_plain_patterns():
    rng = random.Random(4)
    pieces = ["a.b@c-d.example", "@x.y", "@", ".", "é", " ", "-", "12.0.255.1", "300.1.2.3", "0001.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111111111111112", "+1 (555) 010-9999", "+", "1", "00", "(", "٣"]
    found = 0
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 9)))
        assert personal_data.find_values(text) == _plain(text), text
        found += len(_plain(text))
    assert found > 10_000


def test_time_grows_with_the_text_only():
    begin = time.monotonic()
    for sign in ("a", "1", "@", "a@", "1.", "+1", "+1(", "1 ", "-", "a.b@c", "0.0.0."):
        personal_data.find_values(sign * 200_000)
    assert time.monotonic() - begin < 20


def _corpus() -> list[tuple[int, str | None]]:
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("wind", "stone", "river", "cloud", "tree") for b in ("ing", "ful", "less", "ly", "er", "ish")]
    filler = lambda n: " ".join(rng.choices(words, k=n))
    rows = [(i, filler(40)) for i in range(400)]
    rows += [(400 + i, f"{filler(20)} Quillon Vexby calls from +1 (555) 010-9999 {filler(20)}") for i in range(6)]
    # Copies of one text are a single surrounding: their rare words prove nothing.
    rows += [(500 + i, "Zorblat writes to z.orb@mail.example daily") for i in range(20)]
    return rows + [(600, None), (601, ""), (602, "127.0.0.1"), (602, "127.0.0.1")]


def test_telling_terms_are_found_and_taken_out(spark):
    rows = _corpus()
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, terms string, position int").repartition(5)
    found = personal_data.find_personal_data(docs, ["doc_id"]).collect()
    assert sorted(r["doc_id"] for r in found) == [doc_id for doc_id, _ in rows]
    texts = dict(rows)
    for row in found:
        text = texts[row["doc_id"]] or ""
        assert [tuple(s) for s in row["values"]] == _plain(text)
        told = {text[s["start"] : s["end"]] for s in row["terms"]}
        assert told == ({"Quillon", "Vexby", "calls", "from"} if 400 <= row["doc_id"] < 500 else set())
    clean = personal_data.sanitise(docs)
    assert clean.columns == docs.columns
    result = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert all(result[i] == text for i, text in rows[:400]) and result[600] is None and result[601] == "" and result[602] == "[ip]"
    assert "[phone]" in result[400] and "Quillon" not in result[400] and result[500] == "Zorblat writes to [email] daily"


def test_disclosure_is_shared_information(spark):
    near = spark.createDataFrame([(i, "v", "t", str(i)) for i in range(4)] + [(i, "v", "u", "same") for i in range(4)], "position long, value string, term string, around string")
    uses = spark.createDataFrame([("t", 8), ("u", 4)], "term string, uses long")
    found = personal_data.disclosures(near, uses, 100).collect()
    assert [(r["value"], r["term"]) for r in found] == [("v", "t")]
    assert math.isclose(found[0]["disclosed"], math.log(4 * 100 / (8 * 4)) / math.log(100 / 4))


def test_digest_of_places(spark, odd_dir):
    docs = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()}
    for row in personal_data.document_personal_data(spark, odd_dir).collect():
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in _plain(docs[row["doc_id"]]))
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest() and row["spans"].startswith(listed)
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [sum(k == kind for k, _, _ in _plain(docs[row["doc_id"]])) for kind in PATTERNS]
    assert personal_data.find_personal_data(spark.createDataFrame([], "doc_id long, text string"), ["doc_id"]).count() == 0
