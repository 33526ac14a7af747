"""Prices per model, and availability, against plain evaluations of the same tables."""

from __future__ import annotations

from statistics import median

import pandas as pd
from pyspark.sql import functions as F

from lapak import jobs
from lapak.operators.market import price_amount
from tests import rules as ref


def test_price_amounts(spark):
    cases = {"Rp 5.000.000": 5e6, "rp12,5JT": 12.5e6, "Rp 3 jt": 3e6, "Rp 750000": 750000.0, "NaN": None, "": None,
             "Hubungi penjual": None, "Rp 5.00": None, "5.000.000": None, "Rp 1.5jt": None}
    rows = spark.createDataFrame([(text,) for text in cases], "price string")
    assert {r["price"]: r["amount"] for r in rows.select("price", price_amount(F.col("price")).alias("amount")).collect()} == cases


def test_price_by_model(spark, sf001):
    types = {r["seq"]: r["phone_type"] for r in jobs.backfill_phone_types(spark, sf001).collect()}
    prices = {r["seq"]: r["amount"] for r in jobs.refresh_prices(spark, sf001).select(
        "seq", price_amount(F.col("price")).alias("amount")).collect()}
    groups: dict = {}
    for row in ref.table(sf001, "catalog_rows").itertuples(index=False):
        groups.setdefault((types[row.seq], ref.strip(row.condition_rating)), []).append(prices[row.seq])
    want = set()
    for key, amounts in groups.items():
        known = [a for a in amounts if a is not None]
        want.add((*key, len(amounts), len(known), *((min(known), median(known), max(known)) if known else (None,) * 3)))
    assert {tuple(r) for r in jobs.price_by_model(spark, sf001).collect()} == want


def test_listing_availability(spark, sf001):
    checks: dict = {}
    pages = ref.table(sf001, "page_snapshots").sort_values(["fetched_at", "snapshot_id"])
    for row in pages[(pages["page_kind"] == "detail") & pages["http_status"].isin([200, 404])].itertuples(index=False):
        last = checks.setdefault((row.marketplace, ref.canonical(row.marketplace, row.url)), [None, None, None])
        last[:2] = ["online" if row.http_status == 200 else "gone", row.fetched_at]
        last[2] = row.fetched_at if row.http_status == 200 else last[2]
    catalog = ref.table(sf001, "catalog_rows")
    markets = ["market_a" if ref.val(s).startswith("market_a") else "pasar_b" for s in catalog["source"]]
    listed = {(m, ref.canonical(m, link)) for m, link in zip(markets, catalog["link"])}
    want = {(*key, *checks.get(key, ("unchecked", None, None))) for key in listed if key[1]}
    plain = lambda t: None if t is None else pd.Timestamp(t).tz_localize(None)
    got = jobs.listing_availability(spark, sf001).toPandas().astype(object).where(lambda df: df.notna(), None)
    assert {(r.marketplace, r.link, r.state, plain(r.checked_at), plain(r.last_online)) for r in got.itertuples()} == {
        (m, link, state, plain(a), plain(b)) for m, link, state, a, b in want}


def amounts_of(spark, texts) -> dict:
    rows = spark.createDataFrame([(text,) for text in set(texts)], "price string")
    return {r["price"]: r["amount"] for r in rows.select("price", price_amount(F.col("price")).alias("amount")).collect()}


def test_price_trend(spark, sf0001):
    rows = jobs.normalize_listings(spark, sf0001).toPandas()
    arrived = ref.table(sf0001, "listing_rows").drop_duplicates("file_name").set_index("file_name")["arrived_at"]
    types = {r["title"]: r["phone_type"] for r in jobs.extract_phone_types(spark, sf0001).collect()}
    amount, last = amounts_of(spark, rows["price"]), {}
    for row in rows.itertuples(index=False):
        if amount[row.price] is not None:
            at = pd.Timestamp(ref.event_time(row.timestamp) or pd.Timestamp(arrived[row.file_name]).tz_localize(None))
            key = row.link, at.date().replace(day=1)
            last[key] = max(last.get(key, (pd.Timestamp(0),)), (at, row.file_name, row.line_no, types[row.title], amount[row.price]))
    groups: dict = {}
    for (_, month), (*_, model, value) in last.items():
        groups.setdefault((month, model), []).append(value)
    before = lambda month, model: groups.get(((pd.Timestamp(month) - pd.DateOffset(months=1)).date(), model))
    want = {(m, p, len(v), median(v), median(v) - median(before(m, p)) if before(m, p) else None) for (m, p), v in groups.items()}
    assert {tuple(r) for r in jobs.price_trend(spark, sf0001).collect()} == want


def test_compare_offers(spark, sf0001):
    gone = {(r["marketplace"], r["link"]) for r in jobs.listing_availability(spark, sf0001).where("state = 'gone'").collect()}
    types = {r["seq"]: r["phone_type"] for r in jobs.backfill_phone_types(spark, sf0001).collect()}
    prices = {r["seq"]: r["price"] for r in jobs.refresh_prices(spark, sf0001).collect()}
    amount, groups = amounts_of(spark, prices.values()), {}
    for row in ref.table(sf0001, "catalog_rows").itertuples(index=False):
        market = "market_a" if ref.val(row.source).startswith("market_a") else "pasar_b"
        link, value = ref.canonical(market, row.link), amount[prices[row.seq]]
        if link and (market, link) not in gone and value is not None:
            groups.setdefault((types[row.seq], ref.strip(row.condition_rating)), []).append((value, row.seq, link))
    want = set()
    for key, offers in groups.items():
        middle = median(value for value, *_ in offers)
        for value, seq, link in offers:
            want.add((seq, link, *key, value, len(offers), middle, 1 - value / middle if middle else None,
                      1 + sum(other < value for other, *_ in offers)))
    assert {tuple(r) for r in jobs.compare_offers(spark, sf0001).collect()} == want
