"""Composite jobs against Python compositions of already-checked pieces (sf0.01 and odd)."""

from __future__ import annotations

from collections import Counter

from lapak import jobs
from tests import rules as ref
from tests.test_brute_force_tables import VALUES, normalized, registry_from, stored_table


def _set(df, cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def upsert(stored_rows, incoming):
    """stored_rows: (marketplace, link, values, order); incoming likewise; Python upsert."""
    first, last = {}, {}
    for m, link, vals, order in stored_rows + incoming:
        key = (m, link)
        if key not in first or order < first[key]:
            first[key] = order
        if key not in last or order >= last[key][0]:
            last[key] = (order, vals)
    out = set()
    for m in ("market_a", "pasar_b"):
        keys = sorted((k for k in first if k[0] == m), key=lambda k: (first[k], k[1]))
        for i, k in enumerate(keys, 1):
            out.add((m, i, k[1], *last[k][1]))
    return out


def stored_rows(folder):
    rows = []
    for f, n, link, *vals in normalized(folder):
        if f.startswith(("market_a_ads", "pasar_b_ads")):
            rows.append(("market_a" if f.startswith("market_a") else "pasar_b", link, vals, (0, f, n, 0, 0)))
    return rows


def incoming_rows(spark, folder, frontier=None):
    out = []
    for r in jobs._extracted(spark, folder).where("error IS NULL").collect():
        if frontier is not None and (r["marketplace"], r["link"]) not in frontier:
            continue
        price = "NaN" if r["marketplace"] == "market_a" else r["price"]
        vals = [r["title"], price, r["description"], r["timestamp"]]
        out.append((r["marketplace"], r["link"], vals, (1, "", 0, r["fetched_at"].timestamp(), r["snapshot_id"])))
    return out


def test_upsert_listings(spark, sf001):
    want = upsert(stored_rows(sf001), incoming_rows(spark, sf001))
    assert _set(jobs.upsert_listings(spark, sf001), ["marketplace", "position", "link", *VALUES]) == want


def test_merge_links_and_frontier(spark, sf001):
    known = _set(jobs.scan_links(spark, sf001), ["marketplace", "link"])
    found = _set(jobs.discover_links(spark, sf001), ["marketplace", "link"])
    merged = {(m, link, (m, link) in found and (m, link) not in known) for m, link in known | found}
    assert _set(jobs.merge_links(spark, sf001), ["marketplace", "link", "is_new"]) == merged
    table = stored_table(sf001)
    stored = {(m, link) for m, _, link, *_ in table}
    retry = {(m, link) for m, _, link, title, price, desc, ts in table
             if (m == "market_a" and (not title.strip() or not desc.strip()))
             or (m == "pasar_b" and (not desc.strip() or desc.strip().endswith(("...", "…"))))}
    assert _set(jobs.detail_frontier(spark, sf001), ["marketplace", "link"]) == (found - stored) | retry


def test_collect_marketplace(spark, sf001):
    found = _set(jobs.discover_links(spark, sf001), ["marketplace", "link"])
    table = stored_table(sf001)
    stored = {(m, link) for m, _, link, *_ in table}
    retry = {(m, link) for m, _, link, title, price, desc, ts in table
             if (m == "pasar_b" and (not desc.strip() or desc.strip().endswith(("...", "…"))))}
    frontier = {k for k in (found - stored) | retry if k[0] == "pasar_b"}
    base = [r for r in stored_rows(sf001) if r[0] == "pasar_b"]
    want = upsert(base, incoming_rows(spark, sf001, frontier))
    got = _set(jobs.collect_marketplace(spark, sf001, "pasar_b"), ["marketplace", "position", "link", *VALUES])
    assert got == want


def test_phone_type_condition_counts(spark, sf001):
    fixed = {r["seq"]: r["phone_type"] for r in jobs.backfill_phone_types(spark, sf001).collect()}
    cat = ref.table(sf001, "catalog_rows")
    rows, links = Counter(), {}
    for s, rating, link in zip(cat["seq"], cat["condition_rating"], cat["link"]):
        key = (fixed[int(s)], ref.strip(rating))
        rows[key] += 1
        links.setdefault(key, set()).add(ref.strip(link))
    want = {(p, r, n, len(links[(p, r)])) for (p, r), n in rows.items()}
    assert _set(jobs.phone_type_condition_counts(spark, sf001),
                ["phone_type", "condition_rating", "listings", "links"]) == want


def test_analysis_run_summary(spark, sf001):
    s = jobs.analysis_run_summary(spark, sf001).collect()[0]
    new = jobs.new_listings(spark, sf001).count()
    assert s["source_rows"] == jobs.scan_sources(spark, sf001).count()
    assert s["known_links"] == jobs.known_links(spark, sf001).count()
    assert s["new_rows"] == new
    assert s["backfilled"] == jobs.backfill_phone_types(spark, sf001).where("changed").count()
    assert s["repriced"] == jobs.refresh_prices(spark, sf001).where("updated").count()
    assert s["batches"] == -(-new // 20)


def test_analyze_catalog(spark, sf001):
    out = jobs.analyze_catalog(spark, sf001).collect()
    cat = ref.table(sf001, "catalog_rows").sort_values("seq")
    fixed = {r["seq"]: r["phone_type"] for r in jobs.backfill_phone_types(spark, sf001).collect()}
    priced = {r["seq"]: r["price"] for r in jobs.refresh_prices(spark, sf001).collect()}
    stored = []
    for r in cat.itertuples(index=False):
        s = int(r.seq)
        stored.append((ref.event_time(r.timestamp), (ref.val(r.link), ref.val(r.title), priced[s],
                       ref.val(r.description), ref.val(r.timestamp), ref.val(r.source), fixed[s],
                       ref.val(r.condition_rating), ref.val(r.condition_reason))))
    types = {r["link"]: r["phone_type"] for r in jobs.resolve_labels(spark, sf001).collect()}
    rates = {r["link"]: (r["condition_rating"], r["condition_reason"]) for r in jobs.rate_by_rubric(spark, sf001).collect()}
    new = sorted(jobs.new_listings(spark, sf001).collect(), key=lambda r: (r["source"], r["line_no"]))
    fresh = [(ref.event_time(r["timestamp"]), (r["link"], r["title"], r["price"], r["description"], r["timestamp"],
              r["source"], types[r["link"]], *rates[r["link"]])) for r in new]
    ordered = sorted(stored + fresh, key=lambda x: (x[0] is None, x[0] or 0) if x[0] is None else (False, x[0]))
    want = {(i, *row) for i, (_, row) in enumerate(ordered)}
    cols = ["position", "link", "title", "price", "description", "timestamp", "source", "phone_type",
            "condition_rating", "condition_reason"]
    assert {tuple(r[c] for c in cols) for r in out} == want
    # Every registered spelling comes from the grown registry.
    reg = {r["label"] for r in jobs.grow_label_registry(spark, sf001).collect()}
    assert {r["phone_type"] for r in out} <= reg
