"""Documented behaviour on small inline rows (all rows are made up for these tests)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lapak import CATALOG_COLUMNS
from lapak.functions.phones import phone_type
from lapak.functions.text import label_key
from lapak.functions.urls import with_canonical
from lapak.operators import catalog as cat
from lapak.operators import collection, labels, search
from lapak.sources import exports
from lapak.sources.listings import normalize_listings, scan_sources

# Made up for the rule's clauses, one after the other.
TITLES = [
    ("Dijual cepat: iPhone 8 warna emas", "iPhone 8"),
    ("APPLE  IPHONE 14 PRO-MAX 1TB", "iPhone 14 Pro Max"),
    ("i - phone 13mini ungu", "iPhone 13 mini"),
    ("ip:15+ segel", "iPhone 15 Plus"),
    ("Casing bening murah", "Unknown"),
    ("iphone xr, bukan xs", "iPhone XR"),
    ("IP 5C", "iPhone 5c"),
    ("iphone-09", "iPhone 9"),
    ("iPhone 256GB", "Unknown"),
    ("iPhone SE3", "Unknown"),
    ("iPhone 15 Pro Max512", "iPhone 15 Pro"),
    ("Tukar iPhone 7 dengan iPhone 12 mini", "iPhone 7"),
    ("Tahan air IP67", "iPhone 67"),
    ("iPhone 14 + dus", "iPhone 14 Plus"),
    ("ｉＰｈｏｎｅ　１３　ｐｒｏ", "iPhone 13 Pro"),
    ("tip 12", "Unknown"),
    ("baris satu\niPhone X max/mulus", "iPhone X Max"),
    ("", "Unknown"),
]

SOURCE = "file_name string, line_no bigint, link string, title string, price string, description string, timestamp string"


def test_phone_types(spark):
    df = spark.createDataFrame(TITLES, "title string, want string")
    got = {(r["title"], r["got"]) for r in df.select("title", phone_type(F.col("title")).alias("got")).collect()}
    assert got == set(TITLES)


def test_label_keys(spark):
    df = spark.createDataFrame([("IPHONE_11",), ("iPhone - 11",), ("iPhone11",), ("-iPhone 11",)], "label string")
    keys = {r["label"]: r["k"] for r in df.select("label", label_key(F.col("label")).alias("k")).collect()}
    assert keys == {"IPHONE_11": "iphone 11", "iPhone - 11": "iphone 11", "iPhone11": "iphone11",
                    "-iPhone 11": " iphone 11"}


def test_registry_appends_in_order_of_first_appearance(spark):
    """The registry's own labels come first, then the catalog's by seq, then new listings' by file and line."""
    registry = labels.label_registry(spark.createDataFrame([(4, " Fairphone 5 "), (2, "iPhone SE")], "ordinal int, label string"))
    stored = spark.createDataFrame([(9, "Pixel_8", ""), (3, "PIXEL 8", ""), (5, "fairphone-5", ""), (6, "", "dijual ip 7")],
                                   "seq bigint, phone_type string, title string")
    new = spark.createDataFrame([("b.csv", 1, "iphone xs"), ("a.csv", 8, "iPhone 6s bekas"), ("a.csv", 9, "IPHONE se")],
                                "source string, line_no bigint, title string")
    grown = labels.grow_registry(registry, labels.catalog_candidates(labels.catalog_proposals(stored)),
                                 labels.new_row_candidates(new))
    assert [(r["ordinal"], r["label"]) for r in grown.orderBy("ordinal").collect()] == list(enumerate(
        ["iPhone SE", "Fairphone 5", "PIXEL 8", "iPhone 7", "iPhone 6s", "iPhone XS"]))


def test_stored_labels_are_respelt_but_not_reread(spark):
    """Only a blank label is taken from the title; 'changed' compares with the stripped old text."""
    registry = labels.label_registry(spark.createDataFrame([(0, "iPhone 15 Plus"), (1, "Unknown")], "ordinal int, label string"))
    rows = spark.createDataFrame([(1, " iPhone 15 Plus ", "iPhone 4"), (2, "IPHONE_15_plus", None), (3, "unknown", "iPhone 15+"),
                                  (4, "\t", "ganti layar ip15 +"), (5, None, None)], "seq bigint, phone_type string, title string")
    fixed, _ = labels.backfill_phone_types(rows, registry)
    assert {r["seq"]: (r["phone_type"], r["changed"]) for r in fixed.collect()} == {
        1: ("iPhone 15 Plus", False), 2: ("iPhone 15 Plus", True), 3: ("Unknown", True), 4: ("iPhone 15 Plus", True),
        5: ("Unknown", True)}


def test_equal_instants_keep_their_order(spark):
    """Three spellings of one instant stay in seq order, before a later one and the undated."""
    rows = spark.createDataFrame([(10, "2026-02-30"), (20, "2026-02-03T01:00:00Z"), (30, "2026-02-03T08:00:00+07:00"), (40, None),
                                  (50, "2026-02-02T20:00:00-05:00"), (60, "2026-02-02"), (70, "2026-02-03T01:00:00.001")],
                                 "seq bigint, timestamp string")
    assert [r["seq"] for r in cat.sort_chronological(rows).orderBy("position").collect()] == [60, 20, 30, 50, 70, 10, 40]


def test_the_file_name_decides_which_row_is_first(spark):
    """A listing counts once over all files; white space around its link doesn't make it another one."""
    rows = spark.createDataFrame([
        ("pasar_b_ads_2.csv", 1, "u/one", "late file", "", "", ""), ("pasar_b_ads_1.csv", 7, " u/one\n", "early file", "", "", ""),
        ("pasar_b_ads_1.csv", 3, None, "no link", "", "", ""), ("market_a_ads.csv", 2, "  ", "blank link", "", "", ""),
        ("market_a_ads.CSV", 1, "u/two", "no source file", "", "", ""), ("market_a_ads.csv", 9, "u/known", "stored", "", "", ""),
    ], SOURCE)
    stored = spark.createDataFrame([(0, "u/known ")], "seq bigint, link string")
    assert {(r["link"], r["title"]) for r in cat.new_listings(scan_sources(rows), stored).collect()} == {
        ("u/one", "early file"), ("", "blank link")}


def test_blank_prices_take_the_last_one_in_scan_order(spark):
    """Scan order is by file name and line, not by time; 'NaN' fills a blank but is never replaced."""
    rows = spark.createDataFrame([
        ("b.csv", 1, "u/a", "", "Rp 900.000", "", "2026-01-01"), ("a.csv", 5, "u/a", "", "Rp 800.000", "", "2026-06-01"),
        ("b.csv", 2, "u/a", "", " ", "", "2026-06-02"), ("a.csv", 6, "u/b", "", "NaN", "", ""), ("a.csv", 7, "", "", "Rp 1.000", "", "")], SOURCE)
    stored = spark.createDataFrame([(1, "u/a", None), (2, " u/b", "\u00a0"), (3, "u/a", "NaN"), (4, "", ""), (5, "u/c", "")],
                                   "seq bigint, link string, price string")
    assert {r["seq"]: (r["price"], r["updated"]) for r in cat.refresh_prices(stored, scan_sources(rows)).collect()} == {
        1: ("Rp 900.000", True), 2: ("NaN", True), 3: ("NaN", False), 4: ("", False), 5: ("", False)}


@pytest.mark.parametrize("raw,market,want", [
    ("marketplace/item/88", "market_a", "https://www.market-a.example/marketplace/item/88/"),
    ("HTTP://elsewhere.example/marketplace/item/a%20b//x#y", "market_a", "https://www.market-a.example/marketplace/item/a%20b/"),
    ("/marketplace//item/5", "market_a", None), ("/marketplace/items/5/", "market_a", None), (None, "market_a", None),
    (" /item/oppo-find;v=2?page=3 ", "pasar_b", "https://www.pasar-b.example/item/oppo-find"),
    ("//cdn.example/a/item/", "pasar_b", "https://cdn.example/a/item/"), ("./help/../item/z", "pasar_b", "https://www.pasar-b.example/item/z"),
    ("https://www.pasar-b.example/akun#/item/z", "pasar_b", None), ("mailto:item", "pasar_b", None),
])
def test_canonical_links(spark, raw, market, want):
    df = spark.createDataFrame([(raw,)], "raw string")
    assert with_canonical(df, "raw", market, out="c").collect()[0]["c"] == want


def test_a_worse_row_replaces_a_better_one_at_its_old_place(spark):
    """Per marketplace, places count from first appearance; the same link elsewhere is another listing."""
    item = "https://www.pasar-b.example/item/"
    rows = spark.createDataFrame([
        ("pasar_b_ads_1.csv", 4, item + "kamera", "Kamera", "Rp 5", "lengkap", ""), ("pasar_b_ads_1.csv", 2, item + "radio?x", "Radio", "Rp 7", "", ""),
        ("pasar_b_ads_2.csv", 1, "/item/kamera#foto", "", "", "...", ""), ("legacy_export_9.csv", 1, item + "tv", "Tv", "", "", ""),
        ("market_a_ads.csv", 1, "/marketplace/item/kamera", "Kamera", "Rp 5", "", "")], SOURCE)
    table = collection.upsert_listings(collection.stored_sequence(normalize_listings(rows)))
    assert {tuple(r)[:5] for r in table.select("marketplace", "position", "link", "title", "price").collect()} == {
        ("pasar_b", 1, item + "radio", "Radio", "Rp 7"), ("pasar_b", 2, item + "kamera", "", ""),
        ("market_a", 1, "https://www.market-a.example/marketplace/item/kamera/", "Kamera", "NaN")}


def test_what_is_fetched_next(spark):
    """New links and incomplete rows, each marketplace by its own rule for what is incomplete."""
    found = spark.createDataFrame([("market_a", "new"), ("market_a", "whole"), ("pasar_b", "whole"), ("pasar_b", "cut")],
                                  "marketplace string, link string")
    table = spark.createDataFrame([
        ("market_a", 1, "whole", "t", "ends in dots ..."), ("market_a", 2, "untitled", " ", "d"), ("pasar_b", 1, "whole", "", "d"),
        ("pasar_b", 2, "cut", "t", "goes on\u2026 "), ("pasar_b", 3, "empty", "t", "\n")],
        "marketplace string, position bigint, link string, title string, description string")
    assert {tuple(r) for r in collection.detail_frontier(found, table).collect()} == {
        ("market_a", "new"), ("market_a", "untitled"), ("pasar_b", "cut"), ("pasar_b", "empty")}


def test_search_pages_and_folding(spark):
    """Seven rows in pages of three; texts match across fields and letter forms, and wildcards are ordinary letters."""
    texts = ["Große Hülle", "100% asli", "grosse", None, "a_b", "GROẞE", "axb"]
    rows = spark.createDataFrame([(100 - i, f"u/{i}", t, "hülle", "toko.csv") for i, t in enumerate(texts)],
                                 "seq bigint, link string, title string, description string, source string")
    pages = [search.search_catalog(rows, "TOKO.csv", limit=3, offset=o).collect() for o in (0, 3, 6, 9)]
    assert [[r["link"] for r in page] for page in pages] == [["u/6", "u/5", "u/4"], ["u/3", "u/2", "u/1"], ["u/0"], []]
    assert [{(r["total"], r["has_more"]) for r in page} for page in pages] == [{(7, True)}, {(7, True)}, {(7, False)}, set()]
    hits = lambda query: {r["link"] for r in search.search_catalog(rows, query=query).collect()}
    assert hits("grosse HÜLLE") == {"u/0", "u/2", "u/5"} and hits("%") == {"u/1"} and hits("a_b") == {"u/4"} and hits(" hülle ") == set(
        f"u/{i}" for i in range(7))


def test_grid_of_awkward_cells(spark):
    """Cells go into the grid as they are, and a missing column is a column of blanks."""
    cells = ['say "hi" | there', " padded ", "two\r\nlines", None]
    rows = spark.createDataFrame([(i * 5, f"u/{i}", c) for i, c in enumerate(cells)], "seq bigint, link string, description string")
    grid = sorted(exports.export_grid(rows).collect(), key=lambda r: r["row_no"])
    assert grid[0]["cells"] == CATALOG_COLUMNS and [r["row_no"] for r in grid] == [0, 1, 2, 3, 4]
    assert [r["cells"][3] for r in grid[1:]] == [c or "" for c in cells]
    assert {(r["data_rows"], r["cell_count"]) for r in grid} == {(4, 36)}
