"""Listing extraction and link discovery on small hand-made pages.

All pages, links and listing text below are made up for these tests.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa

from lapak.operators import pages

SCHEMA = ("snapshot_id bigint, marketplace string, url string, page_kind string, fetched_at timestamp, "
          "http_status int, html string")
T = dt.datetime(2026, 3, 1, 10, 30, 15, 999999)

A_DETAIL = """<html><body>
<script>var s = '<span class="qz1 k7dr2 v0a9 lmw44">fake title</span>';</script>
<span class="qz1 k7dr2 v0a9 lmw44 extra">not the title</span>
<span class="qz1 k7dr2 v0a9 lmw44">  iPhone 12 &amp; case </span>
<span dir="auto"><span>short</span></span>
<span dir="auto"><span>Mulus<br>no minus &lt;3<p>unclosed para</span></span>
<div><span dir="auto"><span>also short</span></span></div>
<span dir="auto">direct text <b>bold"""

A_NO_DESC = '<span class="qz1 k7dr2 v0a9 lmw44">Title only</span><span dir="auto">no child span</span>'
A_NO_TITLE = '<span dir="auto"><span>desc</span></span>'

B_DETAIL = """<main><h1>  </h1><h1>Main heading</h1></main><h1>Other heading</h1>
<div data-qa="adTitle">   </div>
<span data-qa="adPriceAlt">Rp 1</span><span data-qa="adPrice">Rp 5.000.000</span>
<div data-qa="descInline">Cut off text...</div>
<div data-qa="descModal">  </div>
<div class="x"><a href="/help/about">help</a></div <"""

B_INLINE = """<h1>Only h1</h1><div data-qa="descInline">  </div><div data-qa="descInline">Second inline</div>"""

SEARCH_B = """<a href="/item/iphone-1-iid-1?x=1#f">one</a>
<a href="https://www.pasar-b.example/item/iphone-2-iid-2;p=3">two</a>
<a href="">empty</a><a>no href</a><a href="/help/about">help</a>
<a href="/search?next=/item/decoy">decoy</a>
<script>document.write('<a href="/item/in-script-iid-9">x</a>')</script>
<a href="item/relative-iid-3">rel</a>
<a href="/item/entity-iid-4?a=1&amp;b=2">ent</a>"""

SEARCH_A = """<a href="/marketplace/item/123/?ref=x">a</a><a href="https://other.example/marketplace/item/456/photos">b</a>
<a href="/marketplace/item/">empty id</a>"""


def snapshots(spark):
    rows = [
        (1, "market_a", "https://www.market-a.example/marketplace/item/777/?ref=s", "detail", T, 200, A_DETAIL),
        (2, "market_a", "https://www.market-a.example/marketplace/item/778/", "detail", T, 200, A_NO_DESC),
        (3, "market_a", "https://www.market-a.example/marketplace/item/779/", "detail", T, 200, A_NO_TITLE),
        (4, "market_a", "https://www.market-a.example/help/about", "detail", T, 200, A_DETAIL),
        (5, "pasar_b", "https://www.pasar-b.example/item/iphone-x-iid-5#top", "detail", T, 200, B_DETAIL),
        (6, "pasar_b", "https://www.pasar-b.example/item/iphone-y-iid-6", "detail", T, 200, B_INLINE),
        (7, "pasar_b", "https://www.pasar-b.example/item/iphone-z-iid-7", "detail", T, 404, "<p>gone</p>"),
        (8, "pasar_b", "https://www.pasar-b.example/item/iphone-w-iid-8", "detail", T, None, None),
        (9, "pasar_b", "https://www.pasar-b.example/search?q=iphone", "search", T, 200, SEARCH_B),
        (10, "market_a", "https://www.market-a.example/marketplace/search/?q=a", "search", T, 200, SEARCH_A),
        (11, "pasar_b", "https://www.pasar-b.example/item/iphone-v-iid-11", "detail", T, 200, ""),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_extract_listings(spark):
    out = {r["snapshot_id"]: r for r in pages.extract_listings(snapshots(spark)).collect()}
    a = out[1]
    assert a["link"] == "https://www.market-a.example/marketplace/item/777/"
    assert a["title"] == "iPhone 12 & case"
    assert a["description"] == "Mulus\nno minus <3unclosed para"
    assert a["price"] == "NaN" and a["error"] is None
    assert a["timestamp"] == "2026-03-01T17:30:15+07:00"
    assert out[2]["error"] == "no_description" and out[2]["title"] is None
    assert out[3]["error"] == "no_title"
    assert out[4]["error"] == "bad_link" and out[4]["link"] is None
    b = out[5]
    assert (b["title"], b["price"], b["description"], b["error"]) == ("Main heading", "Rp 5.000.000", "", None)
    assert b["link"] == "https://www.pasar-b.example/item/iphone-x-iid-5"
    c = out[6]
    assert (c["title"], c["price"], c["description"]) == ("Only h1", "", "Second inline")
    assert out[7]["error"] == "fetch_failed" and out[8]["error"] == "fetch_failed"
    assert out[7]["link"] == "https://www.pasar-b.example/item/iphone-z-iid-7"
    assert out[11]["error"] is None and out[11]["title"] == "" and out[11]["description"] == ""
    assert 9 not in out and 10 not in out


def test_quarantine_covers_failed_pages_once(spark):
    ex = pages.extract_listings(snapshots(spark))
    bad = {r["snapshot_id"]: r["error"] for r in pages.quarantine_pages(ex).collect()}
    assert bad == {2: "no_description", 3: "no_title", 4: "bad_link", 7: "fetch_failed", 8: "fetch_failed"}
    good = {r["snapshot_id"] for r in pages.extracted_rows(ex).collect()}
    assert good.isdisjoint(bad) and good | set(bad) == {1, 2, 3, 4, 5, 6, 7, 8, 11}


def test_discover_links(spark):
    # 'item/relative-iid-3' lacks '/item/' in the href itself, so it is not a listing link.
    got = {(r["marketplace"], r["link"]) for r in pages.discover_links(snapshots(spark)).collect()}
    assert got == {
        ("pasar_b", "https://www.pasar-b.example/item/iphone-1-iid-1"),
        ("pasar_b", "https://www.pasar-b.example/item/iphone-2-iid-2"),
        ("pasar_b", "https://www.pasar-b.example/item/entity-iid-4"),
        ("market_a", "https://www.market-a.example/marketplace/item/123/"),
        ("market_a", "https://www.market-a.example/marketplace/item/456/"),
    }


def test_parse_page_drops_unfinished_tag_and_skips_scripts():
    rules = pages.MARKET_A.detail_rules
    found = pages.parse_page('<span class="qz1 k7dr2 v0a9 lmw44">T</span><script><span>x</span></script><sp', rules)
    assert [(r[0], r[3]) for r in found] == [("title", "T")]


def test_only_cut_off_tags_are_dropped():
    rules = pages.PASAR_B.detail_rules
    read = lambda html: [(r[0], r[3]) for r in pages.parse_page(html, rules)]
    assert read('<p data-qa="adPrice">9<b title="a > b') == [("price", "9")]
    assert read('<p data-qa="adPrice">battery < 80 percent') == [("price", "battery < 80 percent")]
    assert read('<p data-qa="adPrice">A &amp; B</') == [("price", "A & B")]


def test_pages_are_parsed_some_at_a_time():
    page = {"snapshot_id": 1, "marketplace": "pasar_b", "page_kind": "detail", "html": B_DETAIL}
    parsed = list(pages._parse_batches(iter([pa.RecordBatch.from_pylist([page] * 250)])))
    assert sum(map(len, parsed)) == 250 and max(map(len, parsed)) <= 100
    assert {str(row["found"]) for batch in parsed for row in batch.to_pylist()} == {str(parsed[0].column("found")[0].as_py())}
