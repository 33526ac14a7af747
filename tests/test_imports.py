"""Raw files against Python's csv reader, and marketplaces known by their profile only."""

from __future__ import annotations

import csv
import datetime as dt
import io

import pandas as pd

from lapak import SOURCE_COLUMNS, jobs
from lapak.operators.profiles import collect_by_profile, profile_pages
from lapak.sources.imports import import_files
from tests import rules as ref


csv.field_size_limit(1 << 24)


def _read(name: str, content: str) -> list[tuple]:
    text = content.removeprefix("\ufeff")
    separator = "|" if "|" in text.split("\n")[0] else ","
    records = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=separator) if r]
    header = records[0] if records else []
    missing = sorted({"link", "title", "price", "description"} - set(header))
    if missing:
        return [(name, 0, *[None] * 5, ", ".join(missing))]
    rows = [dict(zip(header, record)) for record in records[1:]]
    return [(name, i + 1, *(row.get(c, "").strip() for c in SOURCE_COLUMNS), None) for i, row in enumerate(rows)]


def test_import_of_tables(spark, sf001):
    files = ref.table(sf001, "source_files")
    want = [row for name, content in zip(files["file_name"], files["content"]) if name.endswith(".csv")
            for row in _read(name, ref.val(content))]
    got = [tuple(r) for r in jobs.import_source_files(spark, sf001).collect()]
    key = lambda row: tuple(map(str, row))
    assert sorted(got, key=key) == sorted(want, key=key)


def test_import_of_odd_files(spark):
    # Made-up files: quotes inside cells, short, long and blank records, an empty cell first, a very long cell.
    files = {
        "a.csv": '\ufeffprice|link|title|description\r\n|l1|"say ""hi"" | there"|"two\r\nlines"\r\n\r\n9|l2\r\n1|l3|12" tv|d|more\r\n',
        "b.csv": 'link,title,price,description,timestamp\n"l","","1,5"," x ",t',
        "long.csv": "link,title,price,description\nl,t,1,\"" + 'word "" and\n' * 20_000 + '"\n',
        "bad.csv": "link|title\nx|y\n", "empty.csv": "", "null.csv": None, "head.csv": "link,title,price,description\n",
        "c.CSV": "link\nx\n"}
    got = [tuple(r) for r in import_files(spark.createDataFrame(list(files.items()), "file_name string, content string")).collect()]
    want = [row for name, content in files.items() if name.endswith(".csv") for row in _read(name, content or "")]
    assert sorted(got, key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])
    assert ("a.csv", 1, "l1", 'say "hi" | there', "", "two\r\nlines", "", None) in got


def test_collect_by_profile(spark):
    # Made-up marketplaces and pages.
    profiles = spark.createDataFrame([
        ("one", "https://one.example", "/ad/", "id", ["head", "name"], None, ["text"]),
        ("two", "https://two.example", "/x/", "path", ["head"], ["cost", "ask"], ["text", "note"])],
        "marketplace string, base_url string, item_path string, link_rule string, title_fields array<string>, "
        "price_fields array<string>, description_fields array<string>")
    page = '<b data-f="name">N</b><i data-f="head"> </i><i data-f="head">H<br>2</i><p data-f="ask">5<p data-f="note">less'
    at = dt.datetime(2026, 2, 1)
    rows = [(1, "one", " https://one.example/ad/7?x=1", at, 200, "<b data-f='head'>old</b>"),
            (2, "one", "/ad/7/photos", at, 200, page), (3, "one", "https://one.example/ad/", at, 200, page),
            (4, "two", "https://two.example/x/a-1;p#top", at, 200, page + " < 3 <b data-f='text"),
            (5, "two", "https://two.example/help?next=/x/a-1", at, 200, page), (6, "two", "/x/gone", at, 404, page),
            (7, "two", "/x/null", at, None, None), (8, "three", "/x/a", at, 200, page)]
    snapshots = spark.createDataFrame(rows, "snapshot_id long, marketplace string, url string, fetched_at timestamp, "
                                            "http_status int, html string")
    pages = profile_pages(snapshots, profiles)
    assert {r["snapshot_id"]: r["error"] for r in pages.where("error is not null").collect()} == {
        3: "bad_link", 5: "bad_link", 6: "fetch_failed", 7: "fetch_failed", 8: "no_profile"}
    stamp = "2026-02-01T07:00:00+07:00"
    assert {tuple(r) for r in collect_by_profile(pages, snapshots, profiles).collect()} == {
        ("one", "https://one.example/ad/7/", 2, "H\n2", "NaN", "", stamp),
        ("two", "https://two.example/x/a-1", 4, "H\n2", "5", "less < 3", stamp)}


def test_every_profile_page_is_a_listing_or_rejected(spark, sf001):
    profiles = {p.marketplace: p for p in ref.table(sf001, "marketplace_profiles").itertuples()}
    newest: dict = {}
    for row in ref.table(sf001, "profile_snapshots").itertuples():
        profile, url = profiles.get(row.marketplace), row.url.strip().split("?")[0].split("#")[0]
        start = profile and profile.base_url + profile.item_path
        if profile and row.http_status == 200 and pd.notna(row.html) and url.startswith(start) and url != start:
            item = url.removeprefix(start)
            link = f"{start}{item.split('/')[0]}/" if profile.link_rule == "id" else url
            newest[row.marketplace, link] = max(newest.get((row.marketplace, link), (row.fetched_at, -1)),
                                                (row.fetched_at, row.snapshot_id))
    got = jobs.collect_by_profile(spark, sf001).collect()
    assert {(r["marketplace"], r["link"]): r["snapshot_id"] for r in got} == {k: v[1] for k, v in newest.items()}
    assert len(got) == len(newest) and any(r["title"] for r in got)
