"""Whole collection runs: their counts, their replay to a standstill, and what a failure leaves untouched."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lapak import jobs
from lapak.operators import pages
from lapak.plans import collect
from lapak.plans.analyze import run_counts
from lapak.session import latest_version
from lapak.sources import tables
from tests import rules as ref
from tests.test_brute_force_tables import VALUES, stored_table


def incomplete(market: str, title: str, description: str) -> bool:
    text = description.strip()
    return not text or (not title.strip() if market == "market_a" else text.endswith(("...", "…")))


def test_counts_of_a_collection_run(spark, sf0001):
    pairs = lambda df: {(r["marketplace"], r["link"]) for r in df.collect()}
    found, known = pairs(jobs.discover_links(spark, sf0001)), pairs(jobs.scan_links(spark, sf0001))
    table = stored_table(sf0001)
    stored = {(m, link) for m, _, link, *_ in table}
    retries = {(m, link) for m, _, link, title, _, text, _ in table if incomplete(m, title, text)}
    errors = [r["marketplace"] for r in jobs.quarantine_pages(spark, sf0001).collect()]
    for row in jobs.collection_run_summary(spark, sf0001).collect():
        of = lambda links: sum(m == row["marketplace"] for m, _ in links)
        assert row.asDict() == {
            "marketplace": row["marketplace"], "found": of(found), "known": of(known), "added": of(found - known), "stored": of(stored),
            "retries": of(retries), "frontier": of(found - stored | retries), "errors": errors.count(row["marketplace"])}


def test_run_counts_start_no_python_workers(spark):
    counts = run_counts(spark, found=3, added=2**40)
    assert [row.asDict() for row in counts.collect()] == [{"found": 3, "added": 2**40}]
    assert counts.dtypes == [("found", "bigint"), ("added", "bigint")]
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "Range" in plan and "ExistingRDD" not in plan


def test_replay_until_nothing_changes(spark, sf0001):
    """Month by month, then over all pages, on plain dictionaries."""
    snapshots = tables.page_snapshots(spark, sf0001)
    links = [(r["fetched_at"], (r["marketplace"], r["link"])) for r in pages.page_links(snapshots).collect()]
    rows = sorted(jobs._extracted(spark, sf0001).where("error is null").collect(), key=lambda r: (r["fetched_at"], r["snapshot_id"]))
    state = {(m, link): values for m, _, link, *values in sorted(stored_table(sf0001), key=lambda r: r[:2])}
    months = sorted({t.strftime("%Y-%m") for t in ref.table(sf0001, "page_snapshots")["fetched_at"]})
    changed, k = 0, 0
    while True:
        last = months[k] if k < len(months) else "9999"
        found = {key for at, key in links if at.strftime("%Y-%m") <= last}
        frontier = found - state.keys() | {key for key, v in state.items() if incomplete(key[0], v[0], v[2])}
        before = list(state.items())
        state = dict(before)
        for r in rows:
            key = r["marketplace"], r["link"]
            if key in frontier and r["fetched_at"].strftime("%Y-%m") <= last:
                state[key] = [r["title"], "NaN" if key[0] == "market_a" else r["price"], r["description"], r["timestamp"]]
        changed += list(state.items()) != before
        if list(state.items()) == before and k >= len(months):
            break
        k += 1
    places: dict = {}
    want = set()
    for (market, link), values in state.items():
        places[market] = places.get(market, 0) + 1
        want.add((market, places[market], link, *values, changed))
    got = jobs.settle_collection(spark, sf0001).select("marketplace", "position", "link", *VALUES, "runs").collect()
    assert {tuple(r) for r in got} == want


def test_a_failed_marketplace_leaves_all_source_tables_alone(spark, sf0001):
    inputs = [tables.page_snapshots(spark, sf0001), tables.link_files(spark, sf0001), tables.listing_rows(spark, sf0001),
              tables.catalog_rows(spark, sf0001), tables.phone_labels(spark, sf0001), tables.condition_phrases(spark, sf0001)]
    done = collect.collect_and_analyze(*inputs)
    source_tables = latest_version(spark, "source_tables")
    assert {r[0] for r in source_tables.select("marketplace").distinct().collect()} == {"market_a", "pasar_b"}
    links = {r["link"].strip() for r in done.catalog.select("link").collect()}
    assert links == {ref.strip(link) for link in ref.table(sf0001, "catalog_rows")["link"]} | {
        r["link"] for r in source_tables.select("link").collect()}

    # For this test, the second marketplace's files have lost their title column.
    inputs[2] = inputs[2].withColumn("title", F.when(F.col("file_name").startswith("market_a"), F.col("title")))
    with pytest.raises(RuntimeError, match="collection failed for pasar_b; analysis not started"):
        collect.collect_and_analyze(*inputs)
    assert latest_version(spark, "source_tables").inputFiles() == source_tables.inputFiles()
    assert latest_version(spark, "catalog").count() == done.catalog.count()
