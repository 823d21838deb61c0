"""The main text of web pages, from boosted trees over DOM nodes.

Every element gets features: what its tag and attributes say, how dense the text
below it is, how much of that is links, its depth and its place among its
siblings.  Boosted trees give the odds that it belongs to the article.  Decoding
then chooses the labels of the whole page together: an element can be kept only
inside kept elements, and among such choices the likeliest one wins.  So no menu
survives inside an article, and no paragraph of a dropped sidebar comes back.

The trees learn from layouts composed here, with invented words, in which it is
known what is article and what isn't.

A null or empty page, or one without an article, gives an empty text.  Markup may
be broken or cut off.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from planetsift.llm.boosting import BoostedTrees

# Elements without content, elements whose text isn't shown, and those that begin a block.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style noscript template head title iframe select textarea button".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4"
    " h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Words in class, id and role that tell what an element is for.
MAIN_TOKENS = frozenset("article body content entry main post story text".split())
ASIDE_TOKENS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus feedback footer"
    " form header login masthead menu modal nav navbar navigation newsletter notice notification pagination popup promo promotion"
    " recommended related reply replies respond search share sharing sidebar signup social sponsor sponsored subscribe tags teaser"
    " toolbar widget".split()
)
ASIDE = sorted(ASIDE_TOKENS)
TAG_GROUPS = ("nav menu", "header", "footer", "aside", "form", "article main", "h1 h2 h3 h4 h5 h6", "p pre blockquote", "ul ol li dl dt dd", "a")
_GROUP = {tag: i for i, tags in enumerate(TAG_GROUPS) for tag in tags.split()}
RAW = frozenset("script style title textarea noscript iframe".split())
NOT_P = BLOCKS - {"p"}
ITEMS = frozenset("li dt dd tr td th option".split())
LISTS = frozenset("ul ol dl table select".split())
NO_TOKENS: frozenset = frozenset()
# Comments, declarations and tags; a quoted attribute may hold ">", unless quotes don't add up.
_START = re.compile(r"<(?:[!?]|/?[a-zA-Z])")
_MARKUP, _UNQUOTED = (
    re.compile(rf"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)({attributes})>", re.S)
    for attributes in (r"""(?:[^>"']|"[^"]*"|'[^']*')*+""", "[^>]*")
)
# Elements nested deeper than browsers allow are left out, and their text belongs to the one around them.
DEEPEST = 512
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SPACE = re.compile(r"\s+")


class Node:
    __slots__ = ("tag", "tokens", "parent", "children", "depth", "size", "linked", "tags", "marks", "index", "above", "place", "count", "largest")

    def __init__(self, tag: str, tokens: frozenset, parent: Node | None):
        self.tag, self.tokens, self.parent, self.children = tag, tokens, parent, []
        self.depth = parent.depth + 1 if parent else 0
        self.size = self.linked = self.tags = self.marks = self.index = self.place = self.count = self.largest = 0


class Page:
    """The elements of a page in document order; children are elements and texts."""

    def __init__(self, html: str):
        self.root = self.at = Node("#page", frozenset(), None)
        self.nodes: list[Node] = []
        self.opened: Counter = Counter()
        at, markup = 0, _MARKUP
        while start := _START.search(html, at):
            m = markup.match(html, start.start())
            if not m and markup is _MARKUP:
                # A quote is never closed: from here on quotes mean nothing.
                markup = _UNQUOTED
                m = markup.match(html, start.start())
            if start.start() > at:
                self.text(html[at : start.start()])
            if not m:  # cut off within a tag
                return
            at = m.end()
            if tag := m.group(2):
                tag = tag.lower()
                if m.group(1):
                    if self._inside(tag, ("#page",)):
                        self._close(tag)
                    continue
                self.open(tag, m.group(3))
                if tag in RAW:
                    end = re.compile(f"</{tag}", re.I).search(html, at)
                    at = html.find(">", end.end()) + 1 if end else 0
                    at = at or len(html)
                    if self.at.tag == tag:
                        self._close(tag)
        if at < len(html):
            self.text(html[at:])

    def text(self, data: str):
        self.at.children.append(unescape(data) if "&" in data else data)

    def open(self, tag: str, attributes: str):
        if tag in VOID:
            self.at.children.append(" ")
            return
        if self.at.depth >= DEEPEST:
            return
        if tag in BLOCKS and self._inside("p", NOT_P):
            self._close("p")
        if tag in ITEMS and self._inside(tag, LISTS):
            self._close(tag)
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)) if attributes else ""
        tokens = frozenset(w.lower() for w in _WORD.findall(names)) if names else NO_TOKENS
        node = Node(tag, tokens, self.at)
        node.index = len(self.nodes)
        self.nodes.append(node)
        self.at.children.append(node)
        self.at = node
        self.opened[tag] += 1

    def _inside(self, tag: str, limits) -> bool:
        if not self.opened[tag]:
            return False
        node = self.at
        while node.parent and node.tag != tag:
            if node.tag in limits:
                return False
            node = node.parent
        return node.tag == tag

    def _close(self, tag: str):
        closed = None
        while closed != tag:
            closed = self.at.tag
            self.opened[closed] -= 1
            self.at = self.at.parent


def features(page: Page) -> np.ndarray:
    """A row for each element."""
    for node in [*reversed(page.nodes), page.root]:
        for child in node.children:
            if not isinstance(child, str):
                node.count += 1
                child.place = node.count
                node.largest = max(node.largest, child.size)
            if isinstance(child, str):
                node.size += len(child)
                node.marks += child.count(".") + child.count(",")
            elif child.tag not in HIDDEN:
                node.size += child.size
                node.marks += child.marks
                node.tags += child.tags + 1
                node.linked += child.linked
        if node.tag == "a":
            node.linked = node.size
    rows = []
    page.root.above = (0, 0)
    whole = max(1, sum(n.size for n in page.root.children if isinstance(n, Node)))
    for node in page.nodes:
        groups = [0.0] * len(TAG_GROUPS)
        if node.tag in _GROUP:
            groups[_GROUP[node.tag]] = 1.0
        main, aside = len(node.tokens & MAIN_TOKENS), len(node.tokens & ASIDE_TOKENS)
        inside = node.parent.above
        node.above = (inside[0] + main + groups[5], inside[1] + aside + sum(groups[:5]))
        size = node.size
        rows.append(
            groups
            + [
                main,
                aside,
                *inside,
                math.log1p(size),
                size / (node.tags + 1.0),
                node.linked / (size + 1.0),
                node.marks * 100.0 / (size + 20.0),
                size / whole,
                size / (node.parent.size + 1.0),
                node.depth,
                node.parent.count,
                node.place,
                node.parent.largest / (size + 1.0),
            ]
        )
    return np.array(rows, float).reshape(len(rows), len(TAG_GROUPS) + 14)


def decode(page: Page, log_odds: list[float]) -> set[int]:
    """The likeliest set of elements in which every element's parent is kept too.
    Scores are relative to dropping everything, so a subtree is kept if its total
    is above 0."""
    gain = list(log_odds)
    for node in reversed(page.nodes):
        if node.tag in HIDDEN:
            gain[node.index] = -math.inf
        elif gain[node.index] > 0 and node.parent.parent:
            gain[node.parent.index] += gain[node.index]
    kept: set[int] = set()
    for node in page.nodes:
        if gain[node.index] > 0 and (not node.parent.parent or node.parent.index in kept):
            kept.add(node.index)
    return kept


def text_of(page: Page, kept: set[int]) -> str:
    blocks, parts = [], []

    def end_block():
        text = _SPACE.sub(" ", "".join(parts)).strip()
        if text:
            blocks.append(text)
        parts.clear()

    stack: list = [iter(page.root.children)]
    open_nodes: list[Node] = [page.root]
    while stack:
        child = next(stack[-1], None)
        if child is None:
            stack.pop()
            if open_nodes.pop().tag in BLOCKS:
                end_block()
        elif isinstance(child, str):
            parts.append(child)
        elif child.index in kept:
            if child.tag in BLOCKS:
                end_block()
            stack.append(iter(child.children))
            open_nodes.append(child)
    end_block()
    return "\n".join(blocks)


def _layout(r: random.Random) -> str:
    """A page with invented words; elements of the article carry data-main."""
    word = lambda: "".join(r.choice("bcdfglmnprst") + r.choice("aeiou") for _ in range(r.randint(1, 4)))
    says = lambda a, b: " ".join(word() + r.choice(["", "", "", "", ",", "."]) for _ in range(r.randint(a, b))) + "."
    links = lambda n: "".join(f'<li><a href="/{word()}">{says(1, 3)[:-1]}</a></li>' for _ in range(n))
    named = lambda names, more="": r.choice(["class", "id"]) + f'="{r.choice(names.split())}{r.choice(["", "-box", "-1", " wide"])}{more}"'
    # Articles and whole pages, too, carry names that speak of menus, tags or comments.
    also = lambda: r.choice(["", "", f" {r.choice(ASIDE)}-{word()}", f" has-{r.choice(ASIDE)}", f" {r.choice(ASIDE)}"])
    inline = lambda s: r.choice([s, s, f"{s} <{(t := r.choice(['math', 'svg', 'object']))} data-main><i data-main>{word()}</i></{t}> {says(1, 5)}", f"<b data-main>{s}</b>", f'{s} <a data-main href="/x">{word()}</a> {says(2, 9)}', f"<em data-main>{word()}</em> {s}"])

    def noise() -> str:
        kind = r.randrange(12)
        body = r.choice([f"<ul>{links(r.randint(2, 9))}</ul>", f"<p>{says(4, 40)}</p>", says(3, 30), f"<h3>{says(1, 4)}</h3><p>{says(3, 60)}</p>"])
        if kind == 0:
            return f"<nav><ul>{links(r.randint(2, 9))}</ul></nav>"
        if kind == 1:
            return f"<header>{r.choice([says(1, 6), f'<h1>{says(1, 4)}</h1>'])}{r.choice(['', body])}</header>"
        if kind == 2:
            return f"<footer>{body}</footer>"
        if kind == 3:
            return f"<aside>{body}</aside>"
        if kind == 4:
            return f"<form><label>{says(1, 5)}</label><input><p>{says(2, 12)}</p><button>{word()}</button></form>"
        if kind in (5, 6):
            each = "".join(f"<{t}>{says(5, 60)}</{t}>" for t in r.choices(["p", "div", "li"], k=r.randint(1, 6)))
            return f"<{r.choice(['div', 'section'])} {named('comments comment-list replies reader-comments disqus')}>{each}</div>"
        return f"<{(t := r.choice(['div', 'div', 'section', 'ul']))} {named(' '.join(sorted(ASIDE_TOKENS - {'form'})))}>{body}</{t}>"

    def article() -> str:
        parts = [f"<h1 data-main>{says(3, 10)}</h1>"] if r.random() < 0.8 else []
        for _ in range(r.choice([1, 1, 2, 4, 8, 14])):
            kind = r.random()
            if kind < 0.15:
                parts.append(f'<p data-main><a data-main href="/{word()}">{says(1, 12)}</a></p>')
            elif kind < 0.75:
                parts.append(f"<p data-main>{inline(says(r.choice([1, 4, 20]), 90))}</p>")
            elif kind < 0.83:
                parts.append(f"<h2 data-main>{says(1, 7)}</h2>")
            elif kind < 0.9:
                parts.append("<ul data-main>" + "".join(f"<li data-main>{says(2, 20)}</li>" for _ in range(r.randint(2, 6))) + "</ul>")
            elif kind < 0.95:
                parts.append(f"<blockquote data-main><p data-main>{says(5, 40)}</p></blockquote>")
            else:
                parts.append(noise())
        inner = "".join(parts)
        if r.random() < 0.1:
            return inner
        t = r.choice(["article", "article", "article", "main", "div", "div", "section"])
        names = "" if t in ("article", "main") and r.random() < 0.6 else " " + named("content article-body post entry-content story main-text post-content", also())
        return f"<{t}{names} data-main>{inner}</{t}>"

    pieces = [noise() for _ in range(r.randint(0, 4))] + [article()] + [noise() for _ in range(r.randint(0, 4))]
    inner = "".join(pieces)
    if r.random() < 0.4:
        inner = f"<div {named('page wrapper container layout site', also())} data-main>{inner}</div>"
    if r.random() < 0.15:
        return inner
    return f"<html data-main><head><title>{says(1, 8)}</title></head><body data-main>{inner}</body></html>"


class _Labelled(Page):
    def open(self, tag, attributes):
        before = len(self.nodes)
        super().open(tag, attributes)
        if len(self.nodes) > before:
            self.labels = [*getattr(self, "labels", []), float("data-main" in attributes)]


@lru_cache(maxsize=1)
def model(n_pages: int = 1000, seed: int = 11) -> BoostedTrees:
    r = random.Random(seed)
    pages = [_Labelled(_layout(r)) for _ in range(n_pages)]
    return BoostedTrees().fit(np.concatenate([features(p) for p in pages]), np.concatenate([p.labels for p in pages]))


def extract(pages: list[str | None], trees: BoostedTrees) -> list[str]:
    """The main texts of some pages; all their elements are scored together."""
    parsed = [Page(html or "") for html in pages]
    rows = [features(p) for p in parsed]
    odds = trees.log_odds(np.concatenate(rows)).tolist() if any(map(len, rows)) else []
    out, at = [], 0
    for page in parsed:
        out.append(text_of(page, decode(page, odds[at : at + len(page.nodes)])))
        at += len(page.nodes)
    return out


def main_texts(pages: DataFrame) -> DataFrame:
    """Adds ``text`` and its length ``n_chars`` in place of ``html``."""
    shared = pages.sparkSession.sparkContext.broadcast(model())
    keep = [c for c in pages.columns if c != "html"]

    def read(batches):
        for batch in batches:
            html = batch.column(batch.schema.get_field_index("html"))
            for at in range(0, batch.num_rows, 200):
                texts = extract(html.slice(at, 200).to_pylist(), shared.value)
                own = batch.select(keep).slice(at, 200).columns
                yield pa.RecordBatch.from_arrays([*own, pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], [*keep, "text", "n_chars"])

    schema = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in keep)
    return pages.mapInArrow(read, f"{schema}, text string, n_chars long")


def page_texts(spark, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_texts(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html"))
