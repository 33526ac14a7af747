"""Runs that continue from the last published catalog, against replays in plain Python."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from lapak import CATALOG_COLUMNS, RATINGS, jobs
from lapak.plans import analyze
from lapak.session import latest_version
from lapak.sources import imports, tables
from tests import rules as ref


def stored_rows(spark, folder) -> list[list]:
    """[link, title, price, …, run] of the stored catalog by seq, phone types repaired."""
    types = {r["seq"]: r["phone_type"] for r in jobs.backfill_phone_types(spark, folder).collect()}
    rows = ref.table(folder, "catalog_rows").sort_values("seq").to_dict("records")
    return [[types[int(r["seq"])] if c == "phone_type" else ref.val(r[c]) for c in CATALOG_COLUMNS] + [0] for r in rows]


def fill_prices(rows: list[list], latest: dict[str, str]) -> None:
    for row in rows:
        link = ref.strip(row[0])
        if not ref.strip(row[2]) and link in latest:
            row[2] = latest[link]


def in_time_order(rows: list[list]) -> list[list]:
    """A stable sort by collection time; rows without one go last."""
    times = [ref.event_time(row[4]) for row in rows]
    dated = sorted((i for i, t in enumerate(times) if t is not None), key=lambda i: times[i])
    return [rows[i] for i in dated] + [row for row, t in zip(rows, times) if t is None]


def published(df) -> list[list]:
    return [[r[c] for c in (*CATALOG_COLUMNS, "run")] for r in sorted(df.collect(), key=lambda r: r["position"])]


def ratings_of(response: str | None, size: int) -> dict[int, tuple[str, str]] | None:
    """Ratings per row, or None unless all ``size`` rows have a valid one."""
    try:
        found = {r["row_id"]: (r["condition_rating"], ref.strip(r.get("condition_reason")))
                 for r in json.loads(response)["ratings"] if r.get("condition_rating") in RATINGS}
    except (TypeError, ValueError, KeyError):
        return None
    return found if set(range(size)) <= found.keys() else None


def test_imported_files_reach_the_catalog(spark, sf0001):
    first = jobs.analyze_catalog(spark, sf0001)
    rows = [[*row[:-1], int(row[0] in {r["link"] for r in jobs.new_listings(spark, sf0001).collect()})] for row in published(
        first.withColumn("run", F.lit(0)))]
    imported = imports.imported_sources(jobs.import_source_files(spark, sf0001))
    lines = sorted([*jobs.scan_sources(spark, sf0001).collect(), *imported.collect()], key=lambda r: (r["source"], r["line_no"]))
    fill_prices(rows, {r["link"]: r["price"] for r in lines if r["link"] and r["price"]})
    known, added = {ref.strip(row[0]) for row in rows}, []
    for r in lines:
        if r["link"] not in known:
            known.add(r["link"])
            added.append([r[c] for c in ("link", "title", "price", "description", "timestamp", "source")])
    found = published(jobs.analyze_imported_files(spark, sf0001))
    want = in_time_order(rows + [[*row, "", "", "", 2] for row in added])
    assert added and [row[:6] + row[-1:] for row in found] == [row[:6] + row[-1:] for row in want]
    assert [row[6:9] for row in found if row[-1] < 2] == [row[6:9] for row in want if row[-1] < 2]
    assert all(row[6] and row[7] in RATINGS for row in found if row[-1] == 2)
    rejected = {r["file_name"] for r in latest_version(spark, "rejected_files").collect()}
    assert rejected == {r["source"] for r in latest_version(spark, "imported_listings").where("error is not null").collect()}
    again = analyze.continue_analysis(spark, jobs.scan_sources(spark, sf0001).unionByName(imported), tables.condition_phrases(spark, sf0001))
    assert again.counts.first()["new_rows"] == 0
