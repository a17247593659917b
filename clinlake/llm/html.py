"""Extract the main text of web pages.

A page is read into a tree of its block elements.  Boosted trees score every
element by its tag, its attributes, the text and links below it and its place
among its siblings.  The choice is then made for the whole tree at once: an
element counts only if all elements around it do, and a weak container is kept
if what it holds outweighs it.

The scorer is fitted on pages that this module lays out itself from common
page parts, so no labelled pages are needed.
"""

from __future__ import annotations

import html
import math
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.boosting import Boosted, fit
from clinlake.llm.words import pieces
from clinlake.session import prepare_workers

#: A tag, a comment or a declaration.  Where quotes don't pair up before its end, a tag ends at the next bracket.
_TAG = re.compile(
    r"""<(?:(?P<end>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*+)(?:(?P<rest>(?:"[^"]*"|'[^']*'|[^>"'])*+)>|(?P<open>[^>]*+)>)|!--|[!?][^>]*+>)"""
)
_ATTRIBUTE = re.compile(r"""(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content is not text of the page.
HIDDEN = frozenset("script style noscript template title textarea select svg iframe object annotation annotation-xml".split())
_CLOSE = {tag: re.compile(f"</{tag}", re.IGNORECASE | re.ASCII) for tag in HIDDEN}
#: The end of a start tag that is its element's end, too; a slash in a bare attribute value is part of that value.
_EMPTY = re.compile(r"""(?<!\S)/$|["']/$|(?:^|\s)[^\s"'=]+/$""")
#: Elements that run within a line of text.
INLINE = frozenset(
    "math semantics mrow mi mo mn mtext mspace mfrac msqrt mroot mstyle msup msub msubsup mover munder munderover mtable mtr mtd button "
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Open elements that the start of the key ends.
_ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"}, "body": {"head"},
}
#: Elements beyond which an open element is not ended by the start of another.
_BOUNDS = frozenset("table ul ol dl body article section div main aside nav header footer form".split())

#: Tag groups that the scorer tells apart.
GROUPS = (
    "article main", "nav menu", "header", "footer", "aside", "form fieldset dialog input", "p blockquote pre figcaption", "h1 h2 h3 h4 h5 h6",
    "ul ol li dl dt dd", "table tbody thead tr td th", "div section", "html body",
)
_GROUP = {tag: i for i, tags in enumerate(GROUPS) for tag in tags.split()}
#: Parts of attribute values that usually mark the main text, and others.
CONTENT_WORDS = frozenset("article body content entry main post story text prose".split())
OTHER_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer form header login menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related reply respond search share sidebar signup social sponsor sponsored "
    "subscribe teaser toolbar widget alert complementary contentinfo".split()
)


@dataclass
class Node:
    tag: str
    parent: int
    depth: int
    place: int
    good: int
    bad: int
    children: int = 0
    chars: int = 0
    linked: int = 0
    tags: int = 1
    stops: int = 0


@dataclass
class Page:
    """Elements in page order (a parent before its children) and the blocks of
    text with the element that holds each."""

    nodes: list[Node] = field(default_factory=lambda: [Node("html", -1, 0, 0, 0, 0)])
    blocks: list[tuple[int, list[str]]] = field(default_factory=list)


def read(source: str) -> Page:
    """Read a page, however badly its tags are closed."""
    page, stack, links, at = Page(), [0], 0, 0
    nodes, blocks = page.nodes, page.blocks
    open_block = False

    def text(part: str) -> None:
        nonlocal open_block
        if part:
            if not open_block:
                blocks.append((stack[-1], []))
                open_block = True
            blocks[-1][1].append(part)
            size = len(part)
            node = nodes[stack[-1]]
            node.chars += size
            node.linked += size if links else 0
            node.stops += part.count(". ") + part.count(", ")

    # No tag reaches beyond the last bracket.
    last = source.rfind(">") + 1
    while m := _TAG.search(source, at, max(last, at)):
        text(source[at : m.start()])
        at = m.end()
        if not m["tag"]:
            if m[0] == "<!--":
                end = source.find("-->", at)
                at = len(source) if end < 0 else end + 3
            continue
        tag, closing, rest = m["tag"].lower(), bool(m["end"]), m["rest"] or m["open"] or ""
        if tag in ("svg", "math") and _EMPTY.search(rest):
            continue
        if tag in HIDDEN and not closing:
            end = _CLOSE[tag].search(source, at)
            at = end.start() if end else len(source)
            continue
        if tag in INLINE or tag in HIDDEN:
            links = max(0, links + (-1 if closing else 1)) if tag == "a" else links
            continue
        if tag == "hr":
            open_block = False
            continue
        if tag in VOID:
            text(" ")
            continue
        open_block, links = False, 0
        if closing:
            for i in range(len(stack) - 1, 0, -1):
                if nodes[stack[i]].tag == tag:
                    del stack[i:]
                    break
            continue
        ends = _ENDS.get(tag, frozenset()) | {"p"}
        for i in range(len(stack) - 1, 0, -1):
            own = nodes[stack[i]].tag
            if own in ends:
                del stack[i:]
            elif own in _BOUNDS:
                break
        marks = {w.lower() for value in _ATTRIBUTE.findall(rest) for w in _PART.findall(value)} if rest else ()
        parent = nodes[stack[-1]]
        good, bad = (sum(w in known for w in marks) for known in (CONTENT_WORDS, OTHER_WORDS))
        nodes.append(Node(tag, stack[-1], parent.depth + 1, parent.children, good, bad))
        parent.children += 1
        stack.append(len(nodes) - 1)
    text(source[at:])
    for node in reversed(nodes[1:]):
        parent = nodes[node.parent]
        parent.chars += node.chars
        parent.linked += node.linked
        parent.tags += node.tags
        parent.stops += node.stops
    return page


def describe(page: Page) -> list[tuple]:
    """Features of every element."""
    nodes, whole, out = page.nodes, page.nodes[0].chars + 1, []
    for n in nodes:
        parent = nodes[max(n.parent, 0)]
        size = n.chars + 1
        out.append(
            (
                *(_GROUP.get(n.tag) == i for i in range(len(GROUPS))),
                _GROUP.get(parent.tag, -1), n.good, n.bad, parent.good, parent.bad, math.log(size), n.linked / size, math.log(size / n.tags),
                size / whole, n.stops / size, min(n.depth, 30), n.place, n.place / max(parent.children, 1), parent.children,
            )
        )
    return out


def choose(page: Page, score: list[float]) -> list[bool]:
    """Which elements are part of the main text: the choice with the largest
    total score in which no chosen element lies in one that isn't."""
    nodes, gain = page.nodes, list(score)
    for i in range(len(nodes) - 1, 0, -1):
        if gain[i] > 0:
            gain[nodes[i].parent] += gain[i]
    chosen = [True] * len(nodes)
    for i in range(1, len(nodes)):
        chosen[i] = chosen[nodes[i].parent] and gain[i] > 0
    return chosen


def _sample_page(rng: random.Random) -> tuple[str, list[bool]]:
    """A made-up page and whether each of its elements holds main text."""
    labels: list[bool] = [True]

    def words(low: int, high: int) -> str:
        return " ".join("".join(rng.choice("aeionrst") for _ in range(rng.randint(1, 9))) + rng.choice(["", "", "", "", ",", "."]) for _ in range(rng.randint(low, high)))

    def element(tag: str, label: bool, inside, mark: str = "") -> str:
        labels.append(label)
        body = inside() if callable(inside) else inside
        return f'<{tag}{f" {rng.choice(["class", "id"])}={chr(34)}{mark}{chr(34)}" if mark else ""}>{body}</{tag}>'

    def links(label: bool) -> str:
        item = lambda: element("li", label, f'<a href="/">{words(1, 3)}</a>')
        return element("ul", label, lambda: "".join(item() for _ in range(rng.randint(2, 9))))

    def other() -> str:
        kind = rng.randrange(6)
        tag = rng.choice(["nav", "header", "footer", "aside", "form"]) if kind < 3 else rng.choice(["div", "section"])
        mark = rng.choice(sorted(OTHER_WORDS)) if kind >= 3 or rng.random() < 0.4 else ""
        mark += rng.choice(["", "-box", "-content", " wide"]) if mark else ""
        inside = (
            lambda: links(False),
            lambda: words(2, 60),
            lambda: "".join(element(rng.choice(["p", "h3", "div"]), False, words(2, 70)) for _ in range(rng.randint(1, 5))),
        )
        return element(tag, False, rng.choice(inside), mark)

    def block() -> str:
        kind = rng.random()
        if kind < 0.08:
            return other()
        if kind < 0.14:
            return element("ul", True, lambda: "".join(element("li", True, words(3, 30)) for _ in range(rng.randint(1, 5))))
        if kind < 0.18:
            row = lambda: element("tr", True, lambda: element("td", True, words(1, 5)) + element("td", True, words(1, 5)))
            return element("table", True, lambda: row() + row())
        if kind < 0.3:
            return element(rng.choice(["h1", "h2", "h3"]), True, words(1, 12))
        return element(rng.choice(["p", "p", "p", "p", "blockquote", "pre", "div"]), True, words(1, rng.choice([5, 40, 200])))

    def story() -> str:
        tag = rng.choice(["article", "article", "main", "div", "section"])
        mark = rng.choice(sorted(CONTENT_WORDS)) if tag in ("div", "section") or rng.random() < 0.3 else ""
        inside = lambda: "".join(block() for _ in range(rng.randint(1, 12)))
        wrapped = lambda: element("div", True, inside, rng.choice(["", "wrap", "entry-content"]))
        return element(tag, True, wrapped if rng.random() < 0.2 else inside, mark)

    def body() -> str:
        before = "".join(other() for _ in range(rng.randint(0, 4)))
        main = element("div", True, story, rng.choice(["", "page", "container"])) if rng.random() < 0.3 else story() if rng.random() < 0.9 else block()
        return before + main + "".join(other() for _ in range(rng.randint(0, 4)))

    return element("body", True, body), labels


def fit_scorer(pages: int = 1200, seed: int = 4) -> Boosted:
    """Fit the scorer on made-up pages."""
    rng = random.Random(seed)
    rows, labels = [], []
    for _ in range(pages):
        source, wanted = _sample_page(rng)
        rows += describe(read(source))
        labels += wanted
    return fit(np.array(rows, dtype=np.float64), np.array(labels, dtype=np.float64))


def main_texts(sources: list[str | None], scorer: Boosted) -> list[str]:
    """The main text of each page: its blocks in page order, an empty line
    between two, white space inside a block as one space."""
    read_pages = [read(s or "") for s in sources]
    rows = [row for page in read_pages for row in describe(page)]
    score = scorer(np.array(rows, dtype=np.float64)).tolist() if rows else []
    out, at = [], 0
    for page in read_pages:
        chosen = choose(page, score[at : at + len(page.nodes)])
        at += len(page.nodes)
        texts = (" ".join(html.unescape("".join(parts)).split()) for node, parts in page.blocks if chosen[node])
        out.append("\n\n".join(filter(None, texts)))
    return out


def extract_text(pages: DataFrame, scorer: Boosted, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add ``text_col`` with the main text of every page, empty for a null page
    or one without text.  A column of that name is replaced."""
    spark = pages.sparkSession
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(scorer)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            sources = batch.where(batch.notna(), None)
            texts = [main_texts(sources.iloc[part].tolist(), shared.value) for part in pieces(batch)]
            yield pd.Series([t for part in texts for t in part], dtype=object)

    return pages.withColumn(text_col, extract(F.col(html_col).cast("string")))
