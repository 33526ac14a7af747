"""Main text of web pages: flat text blocks, kept or dropped by a decision tree.

A page is cut into blocks at its block-level tags. Each block is described
by its own word count and link density, by those of the blocks before and
after it, and by what it stands in: an article, or an element whose tag or
name says that it stands beside one. A name counts only for elements that
can't hold the article themselves, so a page around a sidebar isn't one. A small
decision tree decides from these features; it is trained on the labelled
blocks of ``page_examples.html``'s pages, most of which have neither article
tags nor telling names, each time the job is planned. That takes milliseconds.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXAMPLES = Path(__file__).with_name("page_examples.html")

# Quotes belong to a value only right after an equals sign, as in browsers.
_ATTRIBUTES = r"""(?>[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>][^\s>]*+)?+)*+"""
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    # Raw text runs to its end tag or the page's end; drawings and boxes only count if they are closed.
    rf"|<(?P<raw>script|style|noscript|textarea|title|iframe)(?=[\s/>]){_ATTRIBUTES}>.*?(?:</(?P=raw)(?=[\s/>])[^>]*>|\Z)"
    rf"|<(?P<box>template|svg|select|object)(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?</(?P=box)\s*>"
    rf"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})>"
    r"|<[!?/][^>]*>"
    r"|<[a-z/!?][^<]*\Z",
    re.I | re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Tags inside a line of text; all others end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose end is often left out, so they are not kept on the stack.
UNCLOSED = frozenset("p li dt dd tr td th option thead tbody tfoot html body head".split())
ARTICLE = frozenset("article main".split())
ASIDE = frozenset("nav aside footer form menu dialog button".split())
#: Words of a class, id or role that name what stands around an article.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu breadcrumb "
    "breadcrumbs sidebar aside footer masthead comment comments discussion replies reply disqus notice notices cookie "
    "cookies consent alert gdpr popup modal newsletter subscribe subscription signup login share sharing social related "
    "recommended recommendations widget search pagination pager toolbar complementary contentinfo dialog".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    text: str
    words: int
    link_density: float
    in_article: bool
    in_aside: bool
    label: str


def _names(attributes: str) -> set[str]:
    return {word.lower() for found in _NAMES.findall(attributes) for word in _NAME_WORD.findall("".join(found))}


class _Named:
    """An open element with a telling name: its words so far, and whether it holds an article or a main heading."""

    def __init__(self) -> None:
        self.words, self.around = 0, False


def blocks(page: str | None) -> list[Block]:
    """The page's text blocks in order; scripts, styles, titles and markup give none."""
    found: list[tuple[Block, tuple[_Named, ...]]] = []
    parts: list[str] = []
    links: list[str] = []
    # Per open element: tag, in an article, beside one, label, and the elements with telling names that it stands in.
    stack: list[tuple[str, bool, bool, str, tuple[_Named, ...]]] = [("", False, False, "", ())]
    in_link, has_main = False, False

    def end_block() -> None:
        if words := html.unescape("".join(parts)).split():
            _, article, aside, label, named = stack[-1]
            linked = len(html.unescape(" ".join(links)).split()) if links else 0
            for element in named:
                element.words += len(words)
            found.append((Block(" ".join(words), len(words), min(1.0, linked / len(words)), article, aside, label), named))
        parts.clear()
        links.clear()

    page, at = page or "", 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            parts.append(page[at: token.start()])
            if in_link:
                links.append(parts[-1])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        closes, attributes = token["close"], token["attributes"]
        if tag == "a":
            in_link = not closes
        if tag == "br":
            parts.append(" ")
        telling = not closes and bool(_names(attributes) & ASIDE_NAMES)
        if tag in INLINE and not (tag == "span" and telling):
            continue
        end_block()
        if tag in ARTICLE or tag == "h1":
            has_main = True
            for element in stack[-1][4]:
                element.around = True
        if tag in VOID or tag in INLINE or tag in UNCLOSED and not telling:
            continue
        if closes:
            opened = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), None)
            if opened is not None:
                del stack[opened:]
        elif not attributes.endswith("/") and tag not in UNCLOSED:
            _, article, aside, label, named = stack[-1]
            # A page's header stands outside its article; the article's own holds its title. An article in another one is a comment.
            beside = tag in ASIDE or tag == "header" and not article or tag == "article" and any(e[0] == tag for e in stack)
            marked = re.search(r'data-block="(\w+)"', attributes)
            if telling and tag not in ARTICLE:
                named = (*named, _Named())
            stack.append((tag, article or tag in ARTICLE, aside or beside, marked[1] if marked else label, named))
    if at < len(page):
        parts.append(page[at:])
    end_block()
    # Without an article or heading to go by, what holds most of the page can't stand beside the text.
    half = sum(block.words for block, _ in found) / 2
    return [block._replace(in_aside=block.in_aside or any(
        not (element.around if has_main else element.words > half) for element in named)) for block, named in found]


#: ``place`` is 1 in an article, -1 beside one, and 0 if the page has none to go by.
FEATURES = ("words", "link_density", "words_before", "links_before", "words_after", "links_after", "place")


def features(page: list[Block]) -> np.ndarray:
    """One row of FEATURES per block; outside the page there are no words."""
    own = np.array([(b.words, b.link_density) for b in page], float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    outside = -float(any(b.in_article for b in page))
    place = np.array([-1.0 if b.in_aside else 1.0 if b.in_article else outside for b in page]).reshape(-1, 1)
    return np.hstack((own, np.vstack((edge, own[:-1])), np.vstack((own[1:], edge)), place))[: len(page)]


def grow(rows: np.ndarray, keep: np.ndarray, depth: int = 8) -> tuple | bool:
    """A decision tree: (feature, limit, tree up to the limit, tree above it), or a verdict at its leaves."""
    if depth == 0 or keep.all() or not keep.any():
        return bool(2 * keep.sum() > len(keep))
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            mixed = sum(part.mean() * (1 - part.mean()) * len(part) for part in (keep[low], keep[~low]))
            if best is None or mixed < best[0] - 1e-12:
                best = mixed, feature, limit, low
    if best is None:
        return bool(2 * keep.sum() > len(keep))
    _, feature, limit, low = best
    return feature, float(limit), grow(rows[low], keep[low], depth - 1), grow(rows[~low], keep[~low], depth - 1)


def decide(tree: tuple | bool, rows: np.ndarray) -> np.ndarray:
    """The tree's verdict for each row."""
    if isinstance(tree, bool):
        return np.full(len(rows), tree)
    feature, limit, below, above = tree
    low, out = rows[:, feature] <= limit, np.zeros(len(rows), bool)
    out[low], out[~low] = decide(below, rows[low]), decide(above, rows[~low])
    return out


def train(examples: str | None = None) -> tuple | bool:
    """The tree for labelled pages: elements with ``data-block="text"`` hold main text, ``"other"`` the rest."""
    pages = [blocks(page) for page in (examples or EXAMPLES.read_text("utf-8")).split("<!-- page -->") if page.strip()]
    rows = np.vstack([features(page) for page in pages])
    keep = np.array([block.label == "text" for page in pages for block in page])
    # An article's blocks belong to it whatever their measures: they are shown with those of other blocks too.
    placed, more = np.flatnonzero(rows[:, -1]), [rows]
    for shift in range(1, 9):
        more.append(np.hstack((np.roll(rows[:, :-1], 5 * shift, 0)[placed], rows[placed, -1:])))
    return grow(np.vstack(more), np.concatenate((keep, np.tile(keep[placed], 8))))


def extract_text(pages: DataFrame, examples: str | None = None) -> DataFrame:
    """Main text of each page: page_id, url, text.

    Reads ``page_id``, ``url`` and ``html``. Blocks that the tree keeps are
    joined in page order by one space; character references are decoded and
    white space inside a block becomes one space. A null or empty page, or
    one without main text, gives an empty text. Repeated rows are extracted
    one by one; an empty table gives no rows.
    """
    tree = train(examples)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page in map(blocks, batch.column("html").to_pylist()):
                kept = decide(tree, features(page)) if page else ()
                texts.append(" ".join(block.text for block, good in zip(page, kept) if good))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        extract, "page_id long, url string, text string")
