"""Main text of web pages by wrapper induction over the pages of a host."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import new_work_dir

# Partial wrappers of a host that one task merges.
FAN_IN = 32
# A text is template when this part of at least so many pages of the host has it in its place.
CONSTANT, PAGES = 0.8, 8
# Lists of children with more pairs than this are aligned in halves, to save memory; the result is the same.
PAIRS = 40_000
# Elements inside so many others are dissolved in the innermost of these, as browsers do.
DEPTH = 100

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:\"[^\"]*+\"|'[^']*+'|[^>\"'])*+)>|<[!?/][^>]*+>|([^<]+|<)",
    re.S | re.I,
)
# No tag is whole behind the last ">" of a page, so no more than comments are looked for there.
_TAIL = re.compile(r"<!--.*|([^<]+|<)", re.S)
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rp rt s samp small span strike strong sub sup time tt u var".split())
# An opening tag of a key ends an open element of its values.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPES = {"ul", "ol", "dl", "table", "td", "th", "article", "section", "div", "main", "aside", "nav", "body"}

# Elements that never hold article text, and names that sites give to such parts.
_ASIDE_TAGS = {"head", "nav", "aside", "footer", "form", "button", "select", "dialog", "menu", "object", "canvas"}
_LISTED = (
    r"(?:ads?|advert[a-z]*|banner|sponsor[a-z]*|promo[a-z]*|sidebar|widgets?|menu|nav|navbar|navigation"
    r"|breadcrumbs?|footer|masthead|site-header|page-header|comments?|disqus|repl(?:y|ies)|respond|cookies?|consent|notices?|alert|popup|modal"
    r"|newsletter|subscri[a-z]*|signup|login|share|sharing|social|related|recommend[a-z]*|toolbar|pagination|pager|complementary|contentinfo|search)"
)
# A name counts as a whole: "comment-list" is a part of its own, "comments-open" and "no-sidebar" describe another one.
_ASIDE_NAMES = re.compile(
    r"(?<![\w-])(?:class|id|role)\s*=\s*(?:[\"'](?:[^\"'>]*\s)?)?(?:(?:site|page|main|primary|secondary|top|bottom|post|entry|article)[-_]+)?"
    rf"{_LISTED}(?:[-_]+(?:{_LISTED}|list|box|section|block|container|wrapper|wrap|area|bar|links?|buttons?|posts?|articles?|form|items?|slot|unit|\d+))*(?![\w-])",
    re.I,
)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)


class Node:
    """An element of the page: with ``text`` if it holds nothing else, or else with children.

    Text beside other blocks is a child of its own, with the name ``#``.  ``aside`` elements
    hold no article text; ``doubtful`` ones have the name of such a part, and ``holds`` tells
    which of the elements article and main they are or contain.
    """

    __slots__ = ("name", "children", "text", "aside", "doubtful", "holds")

    def __init__(self, name: str, text: str = "", aside: bool = False, doubtful: bool = False):
        self.name, self.text, self.aside, self.doubtful, self.children, self.holds = name, text, aside, doubtful, [], ()


def parse(html: str | None) -> Node:
    """Tree of the blocks of a page that may hold article text.

    Inline markup is dissolved in its text.  Menus, adverts, forms, comments and the like are
    left out by their elements and names; a page header is too, but not that of an article.
    A name does not count against the main element, nor against the articles of a page that
    has none elsewhere.
    """
    root = Node("html")
    stack, words = [root], []
    spared = {"main", "article"}

    def close_text() -> None:
        text = " ".join(unescape("".join(words)).split())
        words.clear()
        if text and not stack[-1].aside:
            stack[-1].children.append(Node("#", text))

    def close(depth: int) -> None:
        close_text()
        for at in range(len(stack) - 1, depth - 1, -1):
            node = stack[at]
            if at > DEPTH:
                continue
            if node.doubtful and not node.holds:
                stack[at - 1].children.pop()
            if len(node.children) == 1 and node.children[0].name == "#":
                node.text, node.children = node.children[0].text, []
        del stack[depth:]

    html = html or ""
    tail = html.rfind(">") + 1
    whole = (found.groups() for found in _TOKEN.finditer(html, 0, tail))
    for _, ending, name, attributes, text in chain(whole, ((None,) * 4 + found.groups() for found in _TAIL.finditer(html, tail))):
        if text:
            if not stack[-1].aside:
                words.append(text)
            continue
        if not name or (name := name.lower()) in _INLINE and not (attributes and (_ASIDE_NAMES.search(attributes) or _HIDDEN.search(attributes))):
            continue
        if ending:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name), 0)
            if depth:
                close(depth)
            continue
        close_text()
        if name in _VOID or name in ("html", "body"):
            continue
        ended = _ENDS.get(name, ()) if name in _ENDS else {"p"} if name not in _INLINE else ()
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].name in ended:
                close(depth)
                break
            if stack[depth].name in _SCOPES:
                break
        inside = any(node.name in ("article", "main") for node in stack[: DEPTH + 1])
        aside = stack[-1].aside or name in _ASIDE_TAGS or name == "header" and not inside
        aside = aside or name != "main" and bool(attributes and _HIDDEN.search(attributes))
        doubtful = not aside and bool(attributes and _ASIDE_NAMES.search(attributes))
        if len(stack) > DEPTH:
            node = Node(name, aside=aside or doubtful)
            node.children = stack[-1].children
            stack.append(node)
            continue
        node = Node(name, aside=aside, doubtful=doubtful)
        if not aside:
            stack[-1].children.append(node)
        stack.append(node)
        if name in ("article", "main") and not aside:
            for around in stack:
                around.holds = {*around.holds, name}
            if name == "article" and not any(around.doubtful for around in stack):
                spared.discard(name)
    close(1)
    waiting = [root]
    while waiting:
        node = waiting.pop()
        node.children = [child for child in node.children if not child.doubtful or spared & child.holds]
        waiting += node.children
    return _main_part(root)


def _main_part(root: Node) -> Node:
    """The articles of a page, or its main element, or all that is left of it."""
    for name in ("article", "main"):
        parts, waiting = [], [root]
        while waiting:
            node = waiting.pop()
            if node.name == name:
                parts.append(node)
            else:
                waiting.extend(reversed(node.children))
        if any(texts(part) for part in parts):
            whole = Node("html")
            whole.children = parts
            return whole
    return root


def texts(node: Node | Slot) -> list:
    """Nodes with text from ``node`` on, in page order."""
    found, waiting = [], [node]
    while waiting:
        node = waiting.pop()
        if node.text:
            found.append(node)
        waiting.extend(reversed(node.children))
    return found


class Slot:
    """A place in the wrapper of a host.

    ``pages`` have it; ``text`` is the hash of the text that most of them may share there (0
    for none), and ``votes`` counts its pages less those with another one.
    """

    __slots__ = ("name", "pages", "text", "votes", "children")

    def __init__(self, name: str, pages: int, text: int, votes: int, children: list[Slot]):
        self.name, self.pages, self.text, self.votes, self.children = name, pages, text, votes, children

    @classmethod
    def of_page(cls, node: Node) -> Slot:
        text = int.from_bytes(blake2b(node.text.encode(), digest_size=8).digest()) if node.text else 0
        return cls(node.name, 1, text, 1, [cls.of_page(child) for child in node.children])

    def packed(self) -> list:
        """Nested lists without the places that under half of the pages have: no constant text is there."""
        kept = [child.packed() for child in self.children if 2 * child.pages >= self.pages]
        return [self.name, self.pages, self.text, self.votes, kept]

    @classmethod
    def unpacked(cls, packed: list) -> Slot:
        return cls(*packed[:4], [cls.unpacked(child) for child in packed[4]])


def tree_match(one, other) -> int:
    """Simple tree matching: the most pairs of nodes that agree in name, order and ancestors.

    Equal texts count twice more, so that a constant line finds itself among others.
    """
    if one.name != other.name:
        return 0
    if not one.children or not other.children:
        return 3 if one.text and one.text == other.text else 1
    if len(one.children) * len(other.children) > PAIRS:
        return 1 + sum(tree_match(a, b) for a, b in align(one.children, other.children) if a and b)
    return 1 + _table(one.children, other.children)[-1][-1]


def _table(ones: list, others: list) -> list[list[int]]:
    rows = [[0] * (len(others) + 1)]
    for one in ones:
        above, row = rows[-1], [0]
        for j, other in enumerate(others):
            best = above[j + 1] if above[j + 1] > row[j] else row[j]
            if one.name == other.name and (matched := above[j] + tree_match(one, other)) > best:
                best = matched
            row.append(best)
        rows.append(row)
    return rows


def align(ones: list, others: list) -> Iterator[tuple]:
    """Pairs of matching children in order; None stands where one side has no partner."""
    if len(ones) == len(others) == 1 and ones[0].name == others[0].name:
        yield ones[0], others[0]
        return
    if len(ones) * len(others) > PAIRS and min(len(ones), len(others)) > 1:
        start, end = _equal_ends(ones, others)
        yield from zip(ones[:start], others[:start])
        middle, rest = ones[start : len(ones) - end], others[start : len(others) - end]
        if len(middle) * len(rest) > PAIRS and min(len(middle), len(rest)) > 1:
            half, cut = _halves(middle, rest)
            yield from align(middle[:half], rest[:cut])
            yield from align(middle[half:], rest[cut:])
        else:
            yield from align(middle, rest)
        yield from zip(ones[len(ones) - end :], others[len(others) - end :])
        return
    rows, pairs, i, j = _table(ones, others), [], len(ones), len(others)
    while i or j:
        if i and j and (gain := rows[i][j] - rows[i - 1][j - 1]) and gain == tree_match(ones[i - 1], others[j - 1]):
            i, j = i - 1, j - 1
            pairs.append((ones[i], others[j]))
        elif i and rows[i][j] == rows[i - 1][j]:
            i -= 1
            pairs.append((ones[i], None))
        else:
            j -= 1
            pairs.append((None, others[j]))
    yield from reversed(pairs)


def _halves(ones: list, others: list) -> tuple[int, int]:
    """Places where the alignment of two long lists falls apart in two.

    The first list is halved, and the other one where the best matches of both halves add up to
    most.  That is exact, and takes memory for single rows of the table only.
    """
    first, second = _kinds(ones, others)
    found = Counter(second)
    names, marks = np.array([k[0] for k in found]), np.array([k[1] for k in found], np.uint64)
    kinds = {k: number for number, k in enumerate(found)}
    examples, samples = dict(zip(first, ones)), dict(zip(second, others))

    @lru_cache(maxsize=4096)
    def gains(k: tuple) -> np.ndarray:
        """``tree_match`` with each kind of the other list."""
        name, mark, inner = k
        row = (names == name) * (1 + 2 * (marks == np.uint64(mark)) * bool(mark))
        for other in kinds if inner else ():
            if other[2] and other[0] == name:
                row[kinds[other]] = tree_match(examples[k], samples[other])
        return row

    def best(places: range, numbers: np.ndarray) -> np.ndarray:
        row = np.zeros(len(numbers) + 1, np.int64)
        for i in places:
            row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + gains(first[i])[numbers]))
        return row

    numbers = np.array([kinds[k] for k in second])
    half = len(ones) // 2
    total = best(range(half), numbers) + best(range(len(ones) - 1, half - 1, -1), numbers[::-1])[::-1]
    return half, int(total.argmax())


def _kinds(ones: list, others: list) -> tuple[list[tuple], list[tuple]]:
    """For each node of two lists, all that decides how it matches nodes of the other list."""
    shared = {node.text for one in ones for node in texts(one)} & {node.text for other in others for node in texts(other)}

    def kind(node) -> tuple:
        return node.name, node.text if node.text in shared else 0, tuple(map(kind, node.children))

    return list(map(kind, ones)), list(map(kind, others))


def _equal_ends(ones: list, others: list) -> tuple[int, int]:
    """How many nodes of two lists match in full from the start, and from the end of the rest.

    No other partner is better for either of two such nodes, so they belong together.
    """
    first, second = _kinds(ones, others)
    start, end, most = 0, 0, min(len(ones), len(others))
    while start < most and first[start] == second[start]:
        start += 1
    while end < most - start and first[-1 - end] == second[-1 - end]:
        end += 1
    return start, end


def merge(wrapper: Slot, other: Slot) -> Slot:
    """Wrapper of the pages of both."""
    wrapper.pages += other.pages
    if wrapper.text == other.text:
        wrapper.votes += other.votes
    else:
        if other.votes > wrapper.votes:
            wrapper.text = other.text
        wrapper.votes = abs(wrapper.votes - other.votes)
    wrapper.children = [merge(a, b) if a and b else a or b for a, b in align(wrapper.children, other.children)]
    return wrapper


def has_template(wrapper: Slot) -> bool:
    """True if some places of the wrapper hold template text."""
    return any(is_constant(slot, wrapper.pages) for slot in texts(wrapper))


def is_constant(slot: Slot, pages: int) -> bool:
    return bool(slot.text) and pages >= PAGES and slot.votes >= CONSTANT * pages


def page_text(html: str | None, wrapper: Slot | None = None) -> str:
    """Article text of a page: its blocks in order, without what the wrapper knows as template."""
    page = parse(html)
    if not wrapper:
        return " ".join(node.text for node in texts(page))
    places, template = Slot.of_page(page), set()
    waiting = [(wrapper, places)]
    while waiting:
        slot, place = waiting.pop()
        if is_constant(slot, wrapper.pages) and slot.text == place.text:
            template.add(id(place))
        waiting += [(a, b) for a, b in align(slot.children, place.children) if a and b]
    return " ".join(node.text for node, place in zip(texts(page), texts(places)) if id(place) not in template)


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """``host`` and ``wrapper`` (as JSON) for hosts whose pages share template text.

    ``pages`` has ``host`` and ``html``.  Pages of a host with equal blocks count once, so that
    copies of an article do not pass for template; only hashes of the texts are compared and
    shuffled.  Each task folds its pages into one partial wrapper per host, and partial wrappers
    are merged ``FAN_IN`` at a time, so a host with most of the pages is spread over all tasks
    and never met in one.
    """

    def outline(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            trees = [json.dumps(Slot.of_page(parse(html)).packed()) for html in batch["html"]]
            yield pd.DataFrame({"host": batch["host"], "tree": trees})

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wrappers: dict[str, Slot] = {}
        for batch in batches:
            for host, tree in zip(batch["host"], batch["tree"]):
                page = Slot.unpacked(json.loads(tree))
                if host in wrappers:
                    merge(wrappers[host], page)
                    if wrappers[host].pages % 64 == 0:
                        wrappers[host] = Slot.unpacked(wrappers[host].packed())
                else:
                    wrappers[host] = page
        rows = [(host, TaskContext.get().partitionId(), json.dumps(w.packed())) for host, w in wrappers.items()]
        yield pd.DataFrame(rows, columns=["host", "part", "wrapper"])

    def join(key: tuple, partial: pd.DataFrame) -> pd.DataFrame:
        whole = None
        for packed in partial.sort_values("part")["wrapper"]:
            other = Slot.unpacked(json.loads(packed))
            whole = merge(whole, other) if whole else other
        return pd.DataFrame([(*key, json.dumps(whole.packed()))], columns=["host", "part", "wrapper"])

    schema = "host string, part int, wrapper string"
    distinct = pages.select("host", "html").mapInPandas(outline, "host string, tree string").distinct()
    # In the order of a hash, pages of one build do not come together, and reruns agree.
    partial = distinct.sortWithinPartitions(F.xxhash64("tree"), "host").mapInPandas(fold, schema).checkpoint()
    parts = partial.agg(F.max("part")).first()[0] or 0
    while True:
        parts //= FAN_IN
        partial = partial.groupBy("host", F.floor(F.col("part") / FAN_IN).cast("int").alias("part")).applyInPandas(join, schema)
        if not parts:
            break

    @F.pandas_udf("boolean")
    def useful(wrappers: pd.Series) -> pd.Series:
        return wrappers.map(lambda packed: has_template(Slot.unpacked(json.loads(packed))))

    return partial.filter(useful("wrapper")).select("host", "wrapper")


@lru_cache(maxsize=64)
def _opened(packed: str) -> Slot:
    return Slot.unpacked(json.loads(packed))


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``main_text`` to ``pages`` (url, html), in place of a column of that name; null or empty pages have an empty one.

    The wrappers are stored before they are joined, so that Spark knows their size and
    sends them to all tasks where they are few.
    """
    spark = pages.sparkSession
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    stored = new_work_dir(spark, "wrappers")
    induce_wrappers(pages.select(host.alias("host"), "html")).write.parquet(stored)
    wrappers = spark.read.parquet(stored).select(F.col("host").alias("wrapper_host"), "wrapper")

    @F.pandas_udf("string")
    def extracted(html: pd.Series, wrapper: pd.Series) -> pd.Series:
        return pd.Series([page_text(h, _opened(w) if w else None) for h, w in zip(html, wrapper)], dtype=object)

    whole = pages.select(F.struct(*(F.col(f"`{c}`") for c in pages.columns if c != "main_text")).alias("page"), host.alias("host"))
    joined = whole.join(wrappers, F.col("host") == F.col("wrapper_host"), "left")
    return joined.select("page.*", extracted("page.html", "wrapper").alias("main_text"))


def article_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page, and its length in characters."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars")
    )
