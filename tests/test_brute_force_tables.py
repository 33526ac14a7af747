"""Source tables, ordering, label repair and price settling against Python evaluations."""

from __future__ import annotations

import datetime as dt

from lapak import jobs
from lapak.functions.phones import phone_type
from lapak.functions.text import label_key
from tests import rules as ref

VALUES = ["title", "price", "description", "timestamp"]


def _set(df, cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def normalized(folder):
    out = []
    for r in ref.table(folder, "listing_rows").itertuples(index=False):
        m = "market_a" if r.file_name.startswith("market_a") else "pasar_b"
        link = ref.canonical(m, r.link)
        if link is None:
            continue
        price = "NaN" if m == "market_a" else ref.val(r.price)
        out.append((r.file_name, int(r.line_no), link, ref.val(r.title), price, ref.val(r.description),
                    ref.val(r.timestamp)))
    return out


def keep_last(rows):
    groups = {}
    for f, n, link, *vals in rows:
        g = groups.setdefault((f, link), [n, n, vals])
        g[0] = min(g[0], n)
        if n >= g[1]:
            g[1], g[2] = n, vals
    return groups


def stored_table(folder):
    """Per (marketplace, link): first position and last values over the marketplaces' own files."""
    rows = sorted((r for r in normalized(folder) if r[0].startswith(("market_a_ads", "pasar_b_ads"))),
                  key=lambda r: (r[0], r[1]))
    order, values = {}, {}
    for f, n, link, *vals in rows:
        key = ("market_a" if f.startswith("market_a") else "pasar_b", link)
        order.setdefault(key, (f, n))
        values[key] = vals
    out = set()
    for m in ("market_a", "pasar_b"):
        keys = sorted((k for k in order if k[0] == m), key=lambda k: order[k])
        for i, k in enumerate(keys, 1):
            out.add((m, i, k[1], *values[k]))
    return out


def test_normalize_listings(spark, sf001):
    got = {tuple(r) for r in jobs.normalize_listings(spark, sf001).collect()}
    assert got == set(normalized(sf001))


def test_dedup_keep_last(spark, sf001):
    want = {(f, link, first, *vals) for (f, link), (first, _, vals) in keep_last(normalized(sf001)).items()}
    got = _set(jobs.dedup_keep_last(spark, sf001), ["file_name", "link", "position", *VALUES])
    assert got == want


def test_migrate_source(spark, sf001):
    legacy = [r for r in normalized(sf001) if r[0].startswith("legacy_export")]
    groups = keep_last(legacy)
    want = set()
    for f in {k[0] for k in groups}:
        keys = sorted((k for k in groups if k[0] == f), key=lambda k: groups[k][0])
        for i, k in enumerate(keys, 1):
            want.add((f, i, k[1], *groups[k][2]))
    got = _set(jobs.migrate_source(spark, sf001), ["file_name", "position", "link", *VALUES])
    assert got == want


def test_stored_source_tables_and_retries(spark, sf001):
    table = stored_table(sf001)
    from lapak.plans.collect import collection_state
    from lapak.operators import collection
    from lapak.sources import tables

    rows = tables.listing_rows(spark, sf001)
    got = set()
    for m in ("market_a", "pasar_b"):
        got |= _set(collection.upsert_listings(collection_state(rows, m)),
                    ["marketplace", "position", "link", *VALUES])
    assert got == table
    inc = {r[2] for r in table if r[0] == "market_a" and (not r[3].strip() or not r[5].strip())}
    assert {r["link"] for r in jobs.incomplete_details(spark, sf001).collect()} == inc
    trunc = {r[2] for r in table if r[0] == "pasar_b"
             and (not r[5].strip() or r[5].strip().endswith("...") or r[5].strip().endswith("…"))}
    assert {r["link"] for r in jobs.truncated_descriptions(spark, sf001).collect()} == trunc


def _key(t):
    return (t is None, t or dt.datetime.min)


def test_sort_chronological_and_order_check(spark, sf001):
    cat = ref.table(sf001, "catalog_rows")
    rows = sorted(((ref.event_time(ts), int(s)) for ts, s in zip(cat["timestamp"], cat["seq"])),
                  key=lambda x: (_key(x[0]), x[1]))
    want = {(s, i, t) for i, (t, s) in enumerate(rows)}
    assert _set(jobs.sort_chronological(spark, sf001), ["seq", "position", "event_time"]) == want
    by_seq = {s: i for i, s in enumerate(sorted(int(x) for x in cat["seq"]))}
    moved = sum(1 for s, i, _ in want if by_seq[s] != i)
    assert _set(jobs.order_check(spark, sf001), ["already_sorted", "rows_out_of_place"]) == {(moved == 0, moved)}


def test_append_catalog_order(spark, sf001):
    cat = ref.table(sf001, "catalog_rows").sort_values("seq")
    stored = [("stored", int(r.seq), None, None, ref.val(r.link), ref.event_time(r.timestamp))
              for r in cat.itertuples(index=False)]
    new = sorted(((r["source"], r["line_no"], r["link"], r["timestamp"])
                  for r in jobs.new_listings(spark, sf001).collect()), key=lambda x: (x[0], x[1]))
    fresh = [("new", None, s, n, link, ref.event_time(ts)) for s, n, link, ts in new]
    ordered = sorted(stored + fresh, key=lambda r: _key(r[5]))  # stable: stored first, then new
    want = {(i, *r[:5]) for i, r in enumerate(ordered)}
    got = _set(jobs.append_catalog(spark, sf001), ["position", "origin", "seq", "source", "line_no", "link"])
    assert got == want


def test_listings_per_day(spark, sf001):
    from collections import Counter

    cat = ref.table(sf001, "catalog_rows")
    c = Counter()
    for ts, src in zip(cat["timestamp"], cat["source"]):
        t = ref.event_time(ts)
        c[(t.date() if t else None, "market_a" if ref.val(src).startswith("market_a") else "pasar_b")] += 1
    assert _set(jobs.listings_per_day(spark, sf001), ["day", "marketplace", "listings"]) == {
        (d, m, n) for (d, m), n in c.items()}


def labels_of(spark, folder):
    """(phone type by title, key by label) for everything in the tables."""
    catalog, rows = ref.table(folder, "catalog_rows"), ref.table(folder, "listing_rows")
    types = ref.Library(spark, phone_type, {ref.val(t) for t in [*catalog["title"], *rows["title"]]}
                        | {ref.strip(t) for t in rows["title"]})
    labels = {ref.val(t) for t in [*ref.table(folder, "phone_labels")["label"], *catalog["phone_type"]]}
    return types, ref.Library(spark, label_key, labels | {label.strip() for label in labels} | set(types.values()))


def registry_from(folder, keys):
    reg, order = {}, []
    for lab in ref.table(folder, "phone_labels").sort_values("ordinal")["label"]:
        k = keys[lab]
        if k not in reg:
            reg[k] = lab.strip()
            order.append(k)
    return reg, order


def test_backfill_phone_types(spark, sf001):
    types, keys = labels_of(spark, sf001)
    reg, order = registry_from(sf001, keys)
    cat = ref.table(sf001, "catalog_rows").sort_values("seq")
    proposals = []
    for r in cat.itertuples(index=False):
        old = ref.strip(r.phone_type)
        prop = types[ref.val(r.title)] if old == "" else old
        prop = prop.strip() or "Unknown"
        k = keys[prop]
        if k not in reg:
            reg[k] = prop
            order.append(k)
        proposals.append((int(r.seq), old, k))
    want = {(s, reg[k], reg[k] != old) for s, old, k in proposals}
    assert _set(jobs.backfill_phone_types(spark, sf001), ["seq", "phone_type", "changed"]) == want


def test_grow_label_registry(spark, sf001):
    types, keys = labels_of(spark, sf001)
    reg, order = registry_from(sf001, keys)
    cat = ref.table(sf001, "catalog_rows").sort_values("seq")
    cands = []
    for r in cat.itertuples(index=False):
        old = ref.strip(r.phone_type)
        cands.append(types[ref.val(r.title)] if old == "" else old)
    new = sorted(((r["source"], r["line_no"], r["title"]) for r in jobs.new_listings(spark, sf001).collect()),
                 key=lambda x: (x[0], x[1]))
    cands += [types[t] for _, _, t in new]
    for c in cands:
        c = c.strip() or "Unknown"
        k = keys[c]
        if k not in reg:
            reg[k] = c
            order.append(k)
    want = {(i, reg[k], k) for i, k in enumerate(order)}
    assert _set(jobs.grow_label_registry(spark, sf001), ["ordinal", "label", "label_key"]) == want


def test_settle_prices(spark, sf001):
    cleaned = [(r["source"], r["line_no"], r["link"], r["price"]) for r in jobs.scan_sources(spark, sf001).collect()]
    cleaned.sort(key=lambda r: (r[0], r[1]))
    latest, first = {}, {}
    for s, n, link, price in cleaned:
        if price:
            latest[link] = price
        first.setdefault(link, price)
    cat = ref.table(sf001, "catalog_rows").sort_values("seq")
    state = [[ref.strip(link), ref.val(p)] for link, p in zip(cat["link"], cat["price"])]
    rounds = 0
    while True:
        filled = 0
        for row in state:
            if row[1].strip() == "" and row[0] in latest:
                row[1] = latest[row[0]]
                filled += 1
        have = {k for k, _ in state}
        added = [[k, p] for k, p in first.items() if k not in have]
        added.sort(key=lambda kp: next(i for i, c in enumerate(cleaned) if c[2] == kp[0]))
        if not filled and not added:
            break
        rounds += 1
        state += added
    earliest = {}
    for k, p in state:
        earliest.setdefault(k, p)
    want = {(k, p, rounds) for k, p in earliest.items()}
    assert _set(jobs.settle_prices(spark, sf001), ["link", "price", "rounds"]) == want
