"""Main text of web pages by tree scoring.

Paragraphs pass points for their length and commas to the elements around
them, less to farther ones. Points are discounted by the share of text inside
links. The best container and those of its siblings that read like text are
kept; elements that are boilerplate by their tag or class are left out first.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[a-zA-Z/!?][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none", re.IGNORECASE)
PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
CLOSED_BY_SAME = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Elements that never hold article text, by tag and by words of their class, id or role.
LEFT_OUT = frozenset("head nav footer aside form button select menu dialog object canvas audio video".split())
LEFT_OUT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner cookie cookies consent "
    "gdpr notice notices alert popup modal overlay newsletter subscribe subscription sidebar widget menu nav navbar navigation "
    "breadcrumb breadcrumbs pagination pager share sharing social related recommended comment comments respond disqus footer "
    "contentinfo complementary login signup search toolbar".split()
)
HEADER_NAMES = frozenset("header masthead topbar".split())
COMMENT_NAMES = frozenset("comment comments respond disqus".split())
# A page's own frame may be called after what stands beside the text, as in "main with-sidebar".
TEXT_NAMES = frozenset("main article post entry story".split())
TEXT_TAGS = ("article", "main")
# Nor does a name like "no-sidebar" or "sidebar-layout" mean a sidebar.
LAYOUT_NAMES = frozenset("with without no has layout".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements farther from a paragraph get no points from it.
REACH = 30


@dataclass
class Element:
    tag: str
    parent: Element | None
    left_out: bool = False
    in_text: bool = False
    depth: int = 0
    points: float = 0.0
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    headed: bool = False
    in_menu: bool = False
    kept: bool = False

    @property
    def score(self) -> float:
        return self.points * (1 - self.link_chars / max(self.chars, 1))


@dataclass
class Block:
    """A run of text within one block element."""

    element: Element
    text: str
    link_chars: int


@dataclass
class Page:
    """Reads a page's tokens into blocks of text and the elements around them."""

    blocks: list[Block] = field(default_factory=list)
    stack: list[Element] = field(default_factory=lambda: [Element("", None)])
    elements: list[Element] = field(default_factory=list)
    open_tags: Counter[str] = field(default_factory=Counter)
    pieces: list[str] = field(default_factory=list)
    link_chars: int = 0

    def read(self, html: str) -> Page:
        at = 0
        for token in TOKEN.finditer(html):
            self.text(html[at : token.start()])
            at = token.end()
            if tag := token["tag"]:
                tag = tag.lower()
                if token["end"]:
                    self.close(tag)
                else:
                    self.open(tag, token["rest"])
        self.text(html[at:])
        self.flush()
        return self

    def text(self, raw: str) -> None:
        if raw and not self.stack[-1].left_out:
            text = unescape(raw)
            self.pieces.append(text)
            if self.open_tags["a"]:
                self.link_chars += len(text)

    def flush(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append(Block(self.stack[-1], text, min(self.link_chars, len(text))))
        self.pieces, self.link_chars = [], 0

    def pop_to(self, depth: int) -> None:
        self.open_tags.subtract(e.tag for e in self.stack[depth:])
        del self.stack[depth:]

    def open(self, tag: str, rest: str) -> None:
        if tag == "br":
            self.text(" ")
        if tag in BLOCKS:
            self.flush()
            closed = CLOSED_BY_SAME.get(tag, ())
            for depth in range(len(self.stack) - 1, 0, -1):
                name = self.stack[depth].tag
                if name == "p" or name in closed:
                    self.pop_to(depth)
                    break
                if name in BLOCKS and not re.fullmatch(r"h[1-6]", name):
                    break
        if tag in VOID:
            return
        parent = self.stack[-1]
        left_out = parent.left_out or self.boilerplate(tag, rest, parent.in_text)
        element = Element(tag, parent, left_out, parent.in_text or tag in TEXT_TAGS, parent.depth + 1, links=int(tag == "a"))
        self.stack.append(element)
        self.elements.append(element)
        self.open_tags[tag] += 1

    def boilerplate(self, tag: str, rest: str, in_text: bool) -> bool:
        if tag in LEFT_OUT or (tag == "header" and not in_text):
            return True
        if not rest or tag in ("html", "body", *TEXT_TAGS):
            return False
        given = {name.lower(): "".join(value) for name, *value in ATTRIBUTE.findall(rest)}
        if "hidden" in given or given.get("aria-hidden", "").lower() == "true" or HIDDEN_STYLE.search(given.get("style", "")):
            return True
        names: set[str] = set()
        for name in " ".join(given.get(a, "") for a in ("class", "id", "role")).split():
            parts = {p.lower() for p in PART.findall(name)}
            names |= set() if parts & LAYOUT_NAMES else parts
        if names & COMMENT_NAMES:
            return True
        return not names & TEXT_NAMES and bool(names & LEFT_OUT_NAMES or (not in_text and names & HEADER_NAMES))

    def close(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        if not self.open_tags[tag]:
            return
        for depth in range(len(self.stack) - 1, 0, -1):
            name = self.stack[depth].tag
            if name == tag:
                self.pop_to(depth)
                return
            if tag not in BLOCKS and name in BLOCKS:
                return  # an inline end tag doesn't close the block around it


def score_elements(page: Page) -> None:
    """Give every element its points and sums, and mark lists of links only, which are menus without a name.

    In a marked article such a list is part of the text, like its sources.
    """
    for b in page.blocks:
        b.element.chars += len(b.text)
        b.element.link_chars += b.link_chars
        b.element.headed |= b.element.tag in HEADINGS
        points = 1 + b.text.count(",") + min(len(b.text) / 100, 3)
        e: Element | None = b.element
        for far in range(REACH):
            if e is None:
                break
            # the paragraph itself gets nothing, its parent all, the next half, others less by distance
            if far or e.tag not in ("p", "li", "td", "pre", *HEADINGS):
                e.points += points / (1 if far <= 1 else far if far == 2 else 3 * far)
            e = e.parent
    for e in reversed(page.elements):
        e.parent.chars += e.chars
        e.parent.link_chars += e.link_chars
        e.parent.links += e.links
        e.parent.headed |= e.headed
    for e in page.elements:
        menu = e.tag in ("ul", "ol") and e.links >= 3 and e.link_chars >= 0.8 * e.chars and not e.in_text
        e.in_menu = e.parent.in_menu or menu


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, joined by newlines; empty if there is none."""
    page = Page().read(html or "")
    score_elements(page)
    blocks = [b for b in page.blocks if not b.element.in_menu]
    elements = [e for e in page.elements if e.chars and not e.in_menu and e.tag != "html"]
    if not elements:
        return "\n".join(b.text for b in blocks)
    best = max(elements, key=lambda e: (e.score, e.depth))
    # an article that the page marks as such is kept whole
    at: Element | None = best
    while at:
        best, at = (at if at.tag in TEXT_TAGS else best), at.parent
    before = True
    for e in elements:
        before &= e is not best
        if e.parent is best.parent and best.tag != "body":
            plain = e.link_chars <= 0.3 * e.chars
            # a heading or lead may stand in an element of its own ahead of the text
            e.kept = e.score >= 0.2 * best.score or (plain and (e.tag == "p" or before and e.headed or e.tag == best.tag and e.tag in TEXT_TAGS))
    best.kept = True
    for e in page.elements:
        e.kept |= e.parent.kept
    return "\n".join(b.text for b in blocks if b.element.kept)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of all pages: rows (page_id, url, text, n_chars).

    `pages` has page_id, url and html. Character references are decoded and
    white space inside a block becomes one space. Missing, empty and text-free
    pages have an empty text; broken or cut-off markup is read as far as it
    goes; repeated rows stay repeated.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(h) for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), *[F.col(c).cast("string").alias(c) for c in ("url", "html")])
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")
