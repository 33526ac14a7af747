"""Jobs against brute-force Python evaluations of the same tables (sf0.01)."""

from __future__ import annotations

import json
import re
from collections import Counter

import pandas as pd

from lapak import jobs
from lapak.functions.text import label_key
from lapak.operators import bulk_search
from lapak.sources import tables
from tests import rules as ref


def _set(df, cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_canonical_id_urls(spark, sf001):
    got = _set(jobs.canonical_id_urls(spark, sf001), ["raw", "canonical"])
    raws = ref.table(sf001, "listing_rows")["link"].dropna().unique()
    assert got == {(r, ref.canonical_id(r)) for r in raws}


def test_canonical_path_urls(spark, sf001):
    got = _set(jobs.canonical_path_urls(spark, sf001), ["raw", "canonical"])
    raws = ref.table(sf001, "listing_rows")["link"].dropna().unique()
    assert got == {(r, ref.canonical_path(r)) for r in raws}


def test_canonical_links_are_fixed_points(spark, sf001):
    for name, rule in (("canonical_id_urls", ref.canonical_id), ("canonical_path_urls", ref.canonical_path)):
        for r in getattr(jobs, name)(spark, sf001).where("canonical IS NOT NULL").collect():
            assert rule(r["canonical"]) == r["canonical"]


def test_scan_links(spark, sf001):
    got = _set(jobs.scan_links(spark, sf001), ["marketplace", "link"])
    lines = ref.table(sf001, "link_files")
    want = {(m, ref.canonical(m, line)) for m, line in zip(lines["marketplace"], lines["line"])}
    assert got == {w for w in want if w[1] is not None}


def test_extract_phone_types(spark, sf001):
    got = _set(jobs.extract_phone_types(spark, sf001), ["title", "phone_type"])
    assert {title for title, _ in got} == set(ref.table(sf001, "listing_rows")["title"].fillna(""))
    assert all(re.fullmatch(r"Unknown|iPhone ([0-9]{1,2}[sc]?|X[SR]?|SE)( Pro Max| Pro| Max| Plus| mini)?", kind) for _, kind in got)


def test_label_keys(spark, sf001):
    got = _set(jobs.label_keys(spark, sf001), ["label", "label_key"])
    labels = set(ref.table(sf001, "phone_labels")["label"]) | set(ref.table(sf001, "catalog_rows")["phone_type"].dropna())
    assert {label for label, _ in got} == labels
    keys = {key for _, key in got}
    assert ref.Library(spark, label_key, keys) == {key: key for key in keys}


def test_label_registry(spark, sf001):
    got = sorted(_set(jobs.label_registry(spark, sf001), ["ordinal", "label", "label_key"]))
    keys = ref.Library(spark, label_key, ref.table(sf001, "phone_labels")["label"])
    seen, want = set(), []
    for lab in ref.table(sf001, "phone_labels").sort_values("ordinal")["label"]:
        k = keys[lab]
        if k not in seen:
            seen.add(k)
            want.append((len(want), lab.strip(), k))
    assert got == want


def test_parse_event_times(spark, sf001):
    got = _set(jobs.parse_event_times(spark, sf001), ["timestamp", "event_time"])
    texts = ref.table(sf001, "listing_rows")["timestamp"].dropna().unique()
    assert got == {(t, ref.event_time(t)) for t in texts}


def test_serve_search_requests(spark, sf001):
    got = _set(jobs.serve_search_requests(spark, sf001), ["request_id", "valid", "total", "has_more", "position", "link"])
    want = ref.answer(ref.table(sf001, "search_requests"), ref.table(sf001, "catalog_rows"))
    assert got == want


def test_search_catalog(spark, sf001):
    rows = jobs.search_catalog(spark, sf001, query="cracked", limit=50, offset=0).collect()
    req = pd.DataFrame([{"request_id": 0, "source": None, "condition_rating": None, "query": "cracked",
                         "limit_n": 50, "offset_n": 0}])
    want = ref.answer(req, ref.table(sf001, "catalog_rows"))
    assert {(0, True, r["total"], r["has_more"], r["position"], r["link"]) for r in rows} == want


def test_parse_rating_responses(spark, sf001):
    got = _set(jobs.parse_rating_responses(spark, sf001),
               ["batch_id", "row_id", "link", "condition_rating", "condition_reason"])
    assert got == ref.parse_replies(ref.table(sf001, "rating_exchanges"))


def test_attach_ratings_keeps_complete_batches_only(spark, sf001):
    ex = ref.table(sf001, "rating_exchanges")
    parsed = ref.parse_replies(ex)
    per_batch = Counter(b for b, *_ in parsed)
    ids = {e.batch_id: {int(r["row_id"]) for r in json.loads(e.request)} for e in ex.itertuples(index=False)}
    complete = {b for b, n in ids.items() if per_batch.get(b, 0) == len(n)}
    got = _set(jobs.attach_ratings(spark, sf001), ["batch_id", "row_id", "link", "condition_rating", "condition_reason"])
    assert got == {p for p in parsed if p[0] in complete}
    failures = {r["batch_id"]: r for r in jobs.rating_batch_failures(spark, sf001).collect()}
    assert set(failures) == set(ids) - complete
    for b, r in failures.items():
        have = {rid for bb, rid, *_ in parsed if bb == b}
        assert r["missing_row_ids"] == sorted(ids[b] - have)


def test_rating_prompts_round_trip(spark, sf001):
    batches = {}
    for r in jobs.rating_batches(spark, sf001).collect():
        batches.setdefault(r["batch_no"], []).append({"row_id": r["row_id"], "description": r["description"]})
    for p in jobs.rating_prompts(spark, sf001).collect():
        body = p["prompt"][p["prompt"].rindex("\n[") + 1:]
        assert json.loads(body) == sorted(batches[p["batch_no"]], key=lambda x: x["row_id"])
        assert p["row_count"] == len(batches[p["batch_no"]])
        assert "untrusted" in p["prompt"]


def test_rubric_matches_batch_rater(spark, sf001):
    a = _set(jobs.rate_by_rubric(spark, sf001), ["link", "condition_rating", "condition_reason"])
    b = _set(jobs.rate_conditions(spark, sf001), ["link", "condition_rating", "condition_reason"])
    assert a == b


def test_popular_queries(spark, sf001):
    req = ref.table(sf001, "search_requests")
    terms = Counter(q.casefold().strip() for q in req["query"].dropna() if q.casefold().strip())
    want = sorted(terms.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
    got = sorted(jobs.approx_popular_queries(spark, sf001).collect(), key=lambda r: r["rank"])
    assert [(r["term"], r["requests"]) for r in got] == want


def test_distinct_links_per_source_within_bounds(spark, sf001):
    rows = ref.table(sf001, "listing_rows")
    exact = rows.assign(k=rows["link"].map(ref.strip)).query("k != ''").groupby("file_name")["k"].nunique()
    for r in jobs.approx_distinct_links_per_source(spark, sf001).collect():
        assert abs(r["distinct_links"] - exact[r["file_name"]]) <= 0.05 * exact[r["file_name"]]
        assert r["rows"] == (rows["file_name"] == r["file_name"]).sum()


def test_duplicate_content_listings(spark, sf001):
    cat = ref.table(sf001, "catalog_rows")
    import re as _re

    def norm(v):
        return _re.sub(r"\s+", " ", ref.val(v).casefold().strip())

    groups = {}
    for t, d, link in zip(cat["title"], cat["description"], cat["link"]):
        nt, nd = norm(t), norm(d)
        if nt or nd:
            groups.setdefault(nt + "\n" + nd, set()).add(ref.strip(link))
    want = {(link, min(ls), len(ls)) for ls in groups.values() if len(ls) >= 2 for link in ls}
    assert _set(jobs.duplicate_content_listings(spark, sf001), ["link", "group_id", "group_size"]) == want


def test_search_in_narrow_ranges_and_small_slices(spark, sf001):
    """Pages that span many ranges, and filters that travel in several slices, give the same answers."""
    out = bulk_search.answer_requests(tables.search_requests(spark, sf001), tables.catalog_rows(spark, sf001),
                                      range_rows=37, slice_filters=60)
    got = _set(out, ["request_id", "valid", "total", "has_more", "position", "link"])
    assert got == ref.answer(ref.table(sf001, "search_requests"), ref.table(sf001, "catalog_rows"))
