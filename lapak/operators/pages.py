"""Listing extraction from stored web pages.

Pages are parsed once, on the executors, by a lenient HTML reader
(``mapInArrow``): implied end tags, a trailing unfinished tag dropped,
``script`` and ``style`` content kept out of the markup, character
references decoded. The parser does not decide anything: a page stays one row,
with an array of the elements that its marketplace profile's selectors match,
in page order: ``(role, priority, position, text, href)``. Array functions
choose the title, price and description among them, and link discovery is
ordinary column work on the anchors' ``href`` values. No step joins or groups
pages.

An element's text is its descendant text in document order, each ``br``
giving a line feed, then stripped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapak.functions.batches import in_slices
from lapak.functions.text import blank
from lapak.functions.times import stamp_collected_at
from lapak.functions.urls import canonical_from_parts, resolve_columns, with_canonical

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW_TEXT = frozenset(("script", "style"))
UNFINISHED_TAG = re.compile(r"<(?:[a-zA-Z/!?]|$)")
# Start tags that end an open paragraph (HTML's implied </p>).
CLOSES_P = frozenset(
    "address article aside blockquote details dialog div dl fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul li".split()
)


@dataclass(frozen=True)
class Selector:
    """A simple CSS-like selector: tag, one attribute test, and a parent or ancestor selector."""

    tag: str | None = None
    attr: str | None = None
    value: str | None = None
    op: str = "="  # '=' exact value, '*=' contains, 'has' attribute present
    parent: "Selector | None" = None
    ancestor: "Selector | None" = None

    def matches_self(self, tag: str, attrs: dict) -> bool:
        if self.tag is not None and tag != self.tag:
            return False
        if self.attr is None:
            return True
        v = attrs.get(self.attr)
        if v is None:
            return False
        if self.op == "has":
            return True
        if self.op == "*=":
            return self.value in v
        return v == self.value


@dataclass(frozen=True)
class Rule:
    role: str
    selector: Selector
    priority: int = 0
    wants_href: bool = False


@dataclass(frozen=True)
class Profile:
    """How one marketplace's pages are read."""

    name: str
    item_path: str
    detail_rules: tuple[Rule, ...] = field(default_factory=tuple)
    search_rules: tuple[Rule, ...] = field(default_factory=tuple)


ANCHORS = (Rule("link", Selector(tag="a", attr="href", op="has"), wants_href=True),)

MARKET_A = Profile(
    name="market_a",
    item_path="/marketplace/item/",
    detail_rules=(
        Rule("title", Selector(tag="span", attr="class", value="qz1 k7dr2 v0a9 lmw44")),
        Rule("description", Selector(tag="span", parent=Selector(tag="span", attr="dir", value="auto"))),
    ),
    search_rules=ANCHORS,
)

PASAR_B = Profile(
    name="pasar_b",
    item_path="/item/",
    detail_rules=(
        Rule("title", Selector(attr="data-qa", value="adTitle"), priority=0),
        Rule("title", Selector(tag="h1", ancestor=Selector(tag="main")), priority=1),
        Rule("title", Selector(tag="h1"), priority=2),
        Rule("price", Selector(attr="data-qa", value="adPrice")),
        Rule("modal", Selector(attr="data-qa", value="descModal")),
        Rule("inline", Selector(attr="data-qa", value="descInline")),
    ),
    search_rules=ANCHORS,
)

PROFILES = {p.name: p for p in (MARKET_A, PASAR_B)}


class _Collector(HTMLParser):
    """Walks a page and records the text of elements matched by ``rules``."""

    def __init__(self, rules: tuple[Rule, ...]):
        super().__init__(convert_charrefs=True)
        self.rules = rules
        self.stack: list[tuple[str, dict, list]] = []  # (tag, attrs, open captures)
        self.active: list[list] = []  # captures: [role, priority, position, parts, href]
        self.out: list[tuple] = []
        self.count = 0
        self.raw = 0

    def _matches(self, sel: Selector, tag: str, attrs: dict) -> bool:
        if not sel.matches_self(tag, attrs):
            return False
        if sel.parent is not None:
            if not self.stack or not sel.parent.matches_self(self.stack[-1][0], self.stack[-1][1]):
                return False
        if sel.ancestor is not None:
            if not any(sel.ancestor.matches_self(t, a) for t, a, _ in self.stack):
                return False
        return True

    def _close_to(self, index: int) -> None:
        while len(self.stack) > index:
            tag, _, caps = self.stack.pop()
            if tag in RAW_TEXT:
                self.raw -= 1
            for cap in caps:
                self.active.remove(cap)
                self.out.append((cap[0], cap[1], cap[2], "".join(cap[3]).strip(), cap[4]))

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P:
            for i in range(len(self.stack) - 1, -1, -1):
                if self.stack[i][0] == "p":
                    self._close_to(i)
                    break
        if tag == "li":
            for i in range(len(self.stack) - 1, -1, -1):
                if self.stack[i][0] == "li":
                    self._close_to(i)
                    break
                if self.stack[i][0] in ("ul", "ol"):
                    break
        if tag == "br":
            for cap in self.active:
                cap[3].append("\n")
            return
        a = {k: (v if v is not None else "") for k, v in attrs}
        pos = self.count
        self.count += 1
        caps = []
        for rule in self.rules:
            if self._matches(rule.selector, tag, a):
                cap = [rule.role, rule.priority, pos, [], a.get("href") if rule.wants_href else None]
                if tag in VOID:
                    self.out.append((cap[0], cap[1], cap[2], "", cap[4]))
                else:
                    caps.append(cap)
        if tag in VOID:
            return
        self.active.extend(caps)
        self.stack.append((tag, a, caps))
        if tag in RAW_TEXT:
            self.raw += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.stack and self.stack[-1][0] == tag:
            self._close_to(len(self.stack) - 1)

    def handle_endtag(self, tag):
        if tag == "br":
            self.handle_starttag("br", [])
            return
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                self._close_to(i)
                return

    def handle_data(self, data):
        if self.raw or not self.active:
            return
        for cap in self.active:
            cap[3].append(data)

    def finish(self) -> list[tuple]:
        # What the parser still holds back is text, or a tag that the page's end cut off.
        if UNFINISHED_TAG.match(self.rawdata):
            self.rawdata = ""
        self.close()
        self._close_to(0)
        return self.out


def parse_page(html: str, rules: tuple[Rule, ...]) -> list[tuple]:
    """Candidate rows (role, priority, position, text, href) of one page."""
    if not html or not rules:
        return []
    collector = _Collector(rules)
    try:
        collector.feed(html)
        return collector.finish()
    except Exception:
        # A page the reader cannot finish keeps the candidates found so far.
        collector._close_to(0)
        return collector.out


_ELEMENT = pa.struct([("role", pa.string()), ("priority", pa.int32()), ("position", pa.int64()), ("text", pa.string()),
                      ("href", pa.string())])


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches, 100):
        found = []
        for market, kind, html in zip(*(batch.column(name).to_pylist() for name in ("marketplace", "page_kind", "html"))):
            profile = PROFILES.get(market, PASAR_B)
            elements = parse_page(html, profile.search_rules if kind == "search" else profile.detail_rules)
            found.append([dict(zip(_ELEMENT.names, element)) for element in sorted(elements, key=lambda element: element[2])])
        kept = [name for name in batch.schema.names if name != "html"]
        yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(found, pa.list_(_ELEMENT))], [*kept, "found"])


def parse_pages(snapshots: DataFrame) -> DataFrame:
    """Each snapshot as one row without its markup: ``fetched`` tells whether there was a page, ``found`` what it holds.

    A detail page counts as fetched with status 200 only, a search page also
    without one. Others have nothing in ``found``.
    """
    fetched = F.col("html").isNotNull() & ((F.col("page_kind") == "search") | F.col("http_status").eqNullSafe(200))
    pages = snapshots.select("snapshot_id", "marketplace", "url", "page_kind", "fetched_at", fetched.alias("fetched"),
                             F.when(fetched, F.col("html")).alias("html"))
    return pages.mapInArrow(_parse_batches, (
        "snapshot_id long, marketplace string, url string, page_kind string, fetched_at timestamp, fetched boolean, "
        "found array<struct<role: string, priority: int, position: long, text: string, href: string>>"))


def _parsed(snapshots: DataFrame, kind: str) -> DataFrame:
    """Pages of one kind; those that come with their markup are parsed first."""
    pages = snapshots.where(F.col("page_kind") == kind)
    return pages if "found" in pages.columns else parse_pages(pages)


# ---------------------------------------------------------------- links


def page_links(snapshots: DataFrame) -> DataFrame:
    """(snapshot_id, marketplace, fetched_at, link) for every item link on a search page, parsed or not."""
    anchors = _parsed(snapshots, "search").select(
        "snapshot_id", "marketplace", "url", "fetched_at", F.explode("found.href").alias("href"))
    item_path = F.when(F.col("marketplace") == "market_a", F.lit(MARKET_A.item_path)).otherwise(F.lit(PASAR_B.item_path))
    hits = anchors.where(F.col("href").isNotNull() & ~blank("href") & F.col("href").contains(item_path))
    resolved = resolve_columns(hits, "href", "url")
    links = resolved.select(
        "snapshot_id", "marketplace", "fetched_at",
        canonical_from_parts("marketplace", "_r_scheme", "_r_auth", "_r_path").alias("link"))
    return links.where(F.col("link").isNotNull())


def discover_links(snapshots: DataFrame) -> DataFrame:
    """Distinct (marketplace, canonical item link) found on search pages."""
    return page_links(snapshots).select("marketplace", "link").distinct()


# ---------------------------------------------------------------- details

def _elements(role: str, with_text: bool = True) -> Column:
    """The page's elements of one role, in page order; by default only those whose text isn't blank."""
    return F.filter("found", lambda e: (e["role"] == role) & ((e["text"] != "") if with_text else F.lit(True)))


def _first_text(elements: Column) -> Column:
    return F.get(elements, F.lit(0))["text"]


def _preferred_text(elements: Column) -> Column:
    """The first text of the best selector."""
    return F.array_min(F.transform(elements, lambda e: F.struct(e["priority"], e["position"], e["text"].alias("text"))))["text"]


def _longest_text(elements: Column) -> Column:
    """The longest text; the first of equally long ones."""
    return F.array_max(F.transform(elements, lambda e: F.struct(F.length(e["text"]), -e["position"], e["text"].alias("text"))))["text"]


def extract_listings(snapshots: DataFrame) -> DataFrame:
    """One row per detail snapshot, parsed or not: the extracted listing, or an error.

    Errors: 'fetch_failed' (no html or status other than 200), 'bad_link'
    (the URL is not an item link), and for market_a 'no_title' or
    'no_description' when the page lacks those elements.
    """
    market_a, none = F.col("marketplace") == "market_a", F.lit("")
    title = F.when(market_a, _first_text(_elements("title", False))).otherwise(
        F.coalesce(_preferred_text(_elements("title")), none))
    price = F.when(market_a, F.lit("NaN")).otherwise(F.coalesce(_first_text(_elements("price")), none))
    described = F.when(market_a, F.coalesce(_longest_text(_elements("description")), none)).otherwise(
        F.coalesce(_first_text(_elements("modal", False)), _first_text(_elements("inline")), none))
    read = _parsed(snapshots, "detail").select(
        "snapshot_id", "marketplace", "url", "fetched_at", "fetched", title.alias("title"), price.alias("price"),
        described.alias("description"), (F.size(_elements("description", False)) > 0).alias("has_description"))
    pages = with_canonical(read, "url", "marketplace", out="link")
    error = (
        F.when(~F.col("fetched"), F.lit("fetch_failed"))
        .when(F.col("link").isNull(), F.lit("bad_link"))
        .when(market_a & F.col("title").isNull(), F.lit("no_title"))
        .when(market_a & ~F.col("has_description"), F.lit("no_description"))
    )
    return pages.withColumn("error", error).select(
        "snapshot_id", "marketplace", "link",
        *[F.when(F.col("error").isNull(), F.col(c)).alias(c) for c in ("title", "price", "description")],
        F.when(F.col("fetched"), stamp_collected_at(F.col("fetched_at"))).alias("timestamp"), "error", "fetched_at")


def quarantine_pages(extracted: DataFrame) -> DataFrame:
    """Detail pages that yielded no listing, with the reason."""
    return extracted.where(F.col("error").isNotNull()).select("snapshot_id", "marketplace", "link", "error")


def extracted_rows(extracted: DataFrame) -> DataFrame:
    return extracted.where(F.col("error").isNull())


def stamp_pages(snapshots: DataFrame) -> DataFrame:
    """Each snapshot's collection timestamp text."""
    return snapshots.select("snapshot_id", stamp_collected_at(F.col("fetched_at")).alias("timestamp"))


# Reference SQL (DuckDB): fetch time as collection text in the +07:00 offset.
STAMP_COLLECTED_AT_SQL = """
SELECT snapshot_id,
       strftime(timezone('UTC', fetched_at) + INTERVAL 7 HOUR, '%Y-%m-%dT%H:%M:%S') || '+07:00' AS "timestamp"
FROM page_snapshots
"""
