"""Page text, quality and toxicity on small made-up texts; insults and disguises in them are made up too."""

from __future__ import annotations

import itertools
import random
import time

import numpy as np

from strata.llm import page_text, quality, toxicity

MENU = '<nav><a href="/">Home</a></nav><header>The Site</header><div class="cookie-notice">We use cookies</div>'
END = '<section id="comments"><p>Nice!</p></section><aside>More</aside><form>Name <input></form><footer>&copy; us</footer>'


def test_main_text_of_a_page():
    page = (
        f"<html><head><title>T</title><script>if (a < b) '</p>'</script></head><body>{MENU}<article><header><h1>Big &amp; small</h1></header>"
        f"<!-- <p>no</p> --><p>One <b>bo</b>ld\n  line<br>next<p>Two<ul><li>a<li>b</ul><div class='ad'>Buy!</div></article>{END}"
    )
    assert page_text.page_text(page) == "Big & small One bold line next Two a b"
    assert [page_text.page_text(p) for p in (None, "", "just text", "<p>a<", "</div><p>x")] == ["", "", "just text", "a<", "x"]


def test_names_of_layouts_do_not_hide_the_article():
    for start, end in (
        ('<div class="content with-sidebar">', "</div>"), ("<div class='site-content no-sidebar'>", "</div>"), ('<article class="post comments-open">', "</article>"),
        ('<article class="post social">', "</article>"), ('<div id="widget"><div><article>', "</article></div></div>"), ('<div class="search"><main class="menu">', "</main></div>"),
    ):
        page = f'{start}<p>The text</p><div class="comment-list"><p>Nice!</p></div><p>More <span class="ad">Buy!</span></p>{end}<div class="box sidebar"><p>Links</p></div>'
        assert page_text.page_text(page) == "The text More", start
    assert page_text.page_text('<article><p>The text</p></article><div id="comments"><article class="comment">Nice!</article></div>') == "The text"


def test_lines_that_all_pages_of_a_host_share_are_template(spark):
    rng = random.Random(5)
    body = lambda: "".join(f"<p>{' '.join(rng.choice('abcdefgh') * 5 for _ in range(12))}</p>" for _ in range(rng.randint(1, 5)))
    bodies = [body() for _ in range(30)]
    rows = [(i, "https://news.test/1", f"<div><div>{b}</div><p>Read more on our front page</p></div>", "x") for i, b in enumerate(bodies)]
    rows += [(100 + i, "https://copies.test/1", "<div><p>All pages hold this one text</p></div>", "x") for i in range(20)] + [(200, None, None, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, wrapper_id string").repartition(5)
    found = {r["page_id"]: r["main_text"] for r in page_text.extract_text(pages).collect()}
    assert all(found[i] == b.replace("</p><p>", " ").replace("<p>", "").replace("</p>", "") for i, b in enumerate(bodies))
    assert found[100] == "All pages hold this one text" and found[200] == "" and len(found) == 51
    assert page_text.extract_text(pages.limit(0)).count() == 0


def test_long_lists_are_aligned_as_well_as_short_ones(monkeypatch):
    rng = random.Random(8)
    block = lambda: rng.choice(("<p>a</p>", "<p>b</p>", "<h2>c</h2>", f"<p>{rng.random()}</p>", "<div><p>a</p><p>b</p></div>" * 2))
    pages = [page_text.Slot.of_page(page_text.parse("".join(block() for _ in range(rng.randint(2, 14))))) for _ in range(60)]
    score = lambda a, b: sum(page_text.tree_match(x, y) for x, y in page_text.align(a.children, b.children) if x and y)
    whole = [score(a, b) for a, b in zip(pages, pages[1:])]
    monkeypatch.setattr(page_text, "PAIRS", 4)
    assert [score(a, b) for a, b in zip(pages, pages[1:])] == whole


def test_template_lines_of_long_pages():
    page = lambda i, size: "".join(f"<p>{i} {n}</p>" for n in range(size)) + "<p>Read more</p>"
    sizes = [3, 900, 5, 1200, 700, 4, 1000, 800, 2, 1100]
    wrapper = None
    for i, size in enumerate(sizes):
        slot = page_text.Slot.of_page(page_text.parse(page(i, size)))
        wrapper = page_text.merge(wrapper, slot) if wrapper else slot
    for i, size in enumerate(sizes):
        assert "Read more" not in page_text.page_text(page(i, size), wrapper)


def test_template_longer_than_the_articles(spark):
    notice = "<p>" + "All rights reserved by the publisher. " * 8 + "</p>"
    rows = [(i, "https://short.test/1", f"<div><p>Article number {i} is short</p>{notice}</div>") for i in range(40)]
    rows += [(100 + i, "https://short.test/2", f"<div><p>A much copied article</p>{notice}</div>") for i in range(400)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5)
    found = {r["page_id"]: r["main_text"] for r in page_text.extract_text(pages).collect()}
    assert found == {i: f"Article number {i} is short" if i < 100 else "A much copied article" for i, *_ in rows}


def _corpus(size: int) -> list[tuple[int, str, int, int]]:
    rng = random.Random(6)
    syllables = ["lo", "ser", "ti", "on", "the", "an", "mo", "ra", "nel", "qui"]
    rows = []
    for i in range(size):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(60)]
        good, toxic = rng.random() < 0.7, rng.random() < 0.3
        if toxic:
            words.insert(rng.randrange(60), "blockhead")
        rows.append((i, " ".join(words if good else [w.upper() + "!!" for w in words]), int(good), int(toxic)))
    return rows


def test_classifiers_on_held_out_documents(spark):
    rows = _corpus(600)
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, None), (1000, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2], r[3]) for r in rows] + [(None, 1, None), (5, None, None)], "doc_id long, quality int, toxic int")
    good = docs.select("doc_id", quality.held_out().alias("held"), quality.quality_score(spark, "text", quality.fit(docs, labels)).alias("s")).collect()
    assert all((r["s"] >= 0.5) == rows[r["doc_id"]][2] for r in good if r["held"] and r["doc_id"] < 600)
    toxic = docs.select("doc_id", quality.held_out().alias("held"), toxicity.toxicity_score(spark, "text", toxicity.fit(docs, labels)).alias("s")).collect()
    assert all((r["s"] >= 0.5) == rows[r["doc_id"]][3] for r in toxic if r["held"] and r["doc_id"] < 600)
    assert all(0 <= r["s"] <= 1 for r in good + toxic) and len(toxic) == 602
    empty = toxicity.fit(docs.limit(0), labels.limit(0)).scorer()
    assert 0 <= empty("any text") <= 1 and 0 <= quality.fit(docs.limit(0), labels.limit(0)).scorer()("any") <= 1


def test_words_of_any_length_are_read_to_their_end():
    rng = random.Random(7)
    run = lambda signs, size: "".join(rng.choices(signs, k=size))
    texts = [run("天地人山水火", 60) + run("好美真" if i % 2 else "坏丑假", 200) for i in range(200)]
    score = quality.train(texts[:150], [i % 2 for i in range(150)]).scorer()
    assert [score(text) >= 0.5 for text in texts[150:]] == [i % 2 == 1 for i in range(150, 200)]


def test_disguised_words_are_restored(spark):
    texts = spark.createDataFrame([(" ".join(["the blockhead", "a loser", "plain words here"] * 50),)], "text string")
    characters = toxicity.count_characters(texts)
    for disguised in ("bl0ckh3ad", "b l o c k h e a d", "bloooockhead", "b.l.o.c.k.h.e.a.d!", "8lockhe@d", "bloc.khead", "blo*ckhead", "blockh-ead,"):
        words = [w for token in toxicity.tokens(disguised, characters) for w in toxicity.plain_words(token, characters)]
        assert words == ["blockhead"], disguised
    for token, words in (("plain-words", ["plain", "words"]), ("loser,blockhead", ["loser", "blockhead"]), ("слово,дело", ["слово", "дело"])):
        assert toxicity.plain_words(token, characters) == words


def test_toxicity_takes_linear_time():
    characters = toxicity.CharacterModel(np.zeros(toxicity.CONTEXT * toxicity.CLASSES))
    characters.logs
    begin = time.monotonic()
    for line in ("name:" + "_" * 100_000 + "john", "a" + "!" * 100_000 + "b", "abc" * 50_000 + "1", "a_" * 20_000 + "bc", "$" * 100_000 + "x", ".-" * 50_000 + "x"):
        for token in toxicity.tokens(line, characters):
            toxicity.plain_words(token, characters)
    assert time.monotonic() - begin < 10
    assert [toxicity.without_edges(t) for t in ("(word)!", "$$$word$$$", "$word@@", "!!!", "$$$$", "_a_")] == ["word", "word", "$word@@", "", "$", "_a_"]


def test_restored_text_is_the_best_of_all_paths():
    rng = random.Random(9)
    counts = np.array([rng.randrange(50) for _ in range(toxicity.CONTEXT * toxicity.CLASSES)])
    characters = toxicity.CharacterModel(counts)

    def value(pieces) -> float:
        context, total = 0, 0.0
        for piece, cost in (*pieces, (" ", 0.0)):
            total -= cost
            for letter in piece:
                place = context * toxicity.CLASSES + (ord(letter) - 96 if letter != " " else 0)
                total, context = total + characters.logs[place], place % toxicity.CONTEXT
        return total

    for _ in range(60):
        text = "".join(rng.choices("abc@10.$", k=rng.randint(1, 6)))
        paths = list(itertools.product(*toxicity._lattice(text)))
        best = max(map(value, paths))
        assert any("".join(p for p, _ in path) == characters.restore(text) and value(path) > best - 1e-9 for path in paths), text


def test_pages_of_any_shape(spark):
    begin = time.monotonic()
    deep = "".join(f"<div>a{i} " for i in range(10_000)) + "</div>end" * 10_000
    assert page_text.page_text(deep).split() == [f"a{i}" for i in range(10_000)] + ["end"] * 10_000
    assert page_text.page_text("<p>x</p>" + "<a " * 300_000).startswith("x <a")
    assert page_text.page_text("<p>x</p>y<!-- not shown") == "x y"
    pages = spark.createDataFrame([(1, "http://a.test/", deep, "w", "m")], "page_id long, url string, html string, wrapper string, main_text string")
    assert page_text.extract_text(pages).first()["wrapper"] == "w"
    assert time.monotonic() - begin < 60


def test_shared_lines_of_long_pages_with_a_moving_box():
    def page(i: int, size: int) -> str:
        box = "<div><p>Top stories</p><p>Weather</p></div>"
        body = "".join(f"<p>{i} {n}</p>" for n in range(size)) + "<p>Shared line</p>" + "".join(f"<p>{n} {i}</p>" for n in range(size))
        return box + body if i % 4 == 0 else body + box

    wrapper = None
    for i in range(20):
        slot = page_text.Slot.of_page(page_text.parse(page(i, 150)))
        wrapper = page_text.merge(wrapper, slot) if wrapper else slot
    assert not any("Shared line" in page_text.page_text(page(i, 150), wrapper) for i in range(20))
