"""Plain-Python statements of the rules, used to check the Spark jobs.

Each function restates one rule over Python values, row by row, so the
tests can compare a distributed job with a brute-force evaluation of the
same tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from urllib.parse import urljoin, urlparse, urlsplit

import pandas as pd

RATINGS = {"Excellent", "Good", "Fair", "Poor", "Unknown"}


def table(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


def strip(v) -> str:
    return "" if v is None or (isinstance(v, float) and v != v) else str(v).strip()


def val(v) -> str:
    return "" if v is None or (isinstance(v, float) and v != v) else str(v)


# ---------------------------------------------------------------- links

def canonical_id(raw):
    if raw is None:
        return None
    s = raw.strip()
    path = urlsplit(urljoin("https://www.market-a.example", s)).path
    path = re.sub(r";[^/]*$", "", path)
    m = re.match(r"^/marketplace/item/([^/]+)", path)
    return f"https://www.market-a.example/marketplace/item/{m.group(1)}/" if m else None


def canonical_path(raw):
    if raw is None:
        return None
    s = raw.strip()
    u = urlparse(urljoin("https://www.pasar-b.example/", s))
    if "/item/" not in u.path:
        return None
    return f"{u.scheme}://{u.netloc}{u.path}"


def canonical(marketplace: str, raw):
    return canonical_id(raw) if marketplace == "market_a" else canonical_path(raw)


# ---------------------------------------------------------------- labels

class Library(dict):
    """Values of a column function, looked up by text; its own rule is tested on hand-worked cases."""

    def __init__(self, spark, function, texts):
        texts = {"" if text is None else text for text in texts}
        rows = spark.createDataFrame([(text,) for text in texts], "text string")
        super().__init__((r["text"], r["value"]) for r in rows.select("text", function("text").alias("value")).collect())


# ---------------------------------------------------------------- times

ISO = re.compile(
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:.([0-9]{2})(?::([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{6}|[0-9]{3}))?)?)?"
    r"([+-][0-9]{2}:[0-9]{2})?)?$",
    re.DOTALL,
)


def event_time(text):
    if text is None:
        return None
    s = text.strip().replace("Z", "+00:00")
    m = ISO.match(s)
    if not m:
        return None
    y, mo, d, hh, mi, ss, frac, off = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(hh or 0), int(mi or 0), int(ss or 0),
                           int((frac or "").ljust(6, "0") or 0))
    except ValueError:
        return None
    if off:
        sign = 1 if off[0] == "+" else -1
        oh, om = int(off[1:3]), int(off[4:6])
        if om >= 60 or oh > 18 or (oh == 18 and om > 0):
            return None
        base = base - sign * dt.timedelta(hours=oh, minutes=om)
    return base


# ---------------------------------------------------------------- search

def answer(requests: pd.DataFrame, catalog: pd.DataFrame) -> set[tuple]:
    rows = []
    for r in catalog.sort_values("seq").itertuples(index=False):
        text = " ".join(val(x) for x in (r.title, r.description, r.condition_reason)).casefold()
        rows.append((r.seq, val(r.link), val(r.source).casefold(), val(r.condition_rating).casefold(), text))
    out = set()
    for q in requests.itertuples(index=False):
        limit = 100 if pd.isna(q.limit_n) else int(q.limit_n)
        offset = 0 if pd.isna(q.offset_n) else int(q.offset_n)
        if not (1 <= limit <= 500 and offset >= 0):
            out.add((q.request_id, False, None, None, None, None))
            continue
        s = None if q.source is None or q.source == "" else q.source.casefold()
        c = None if q.condition_rating is None or q.condition_rating == "" else q.condition_rating.casefold()
        t = None if q.query is None or q.query == "" else q.query.casefold()
        hits = [(seq, link) for seq, link, fs, fr, text in rows
                if (s is None or fs == s) and (c is None or fr == c) and (t is None or t in text)]
        page = hits[offset:offset + limit]
        total = len(hits)
        more = offset + len(page) < total
        if not page:
            out.add((q.request_id, True, total, more, None, None))
        for i, (_, link) in enumerate(page):
            out.add((q.request_id, True, total, more, offset + i, link))
    return out


# ---------------------------------------------------------------- replies

def parse_replies(exchanges: pd.DataFrame) -> set[tuple]:
    out = set()
    for e in exchanges.itertuples(index=False):
        ids = {int(r["row_id"]) for r in json.loads(e.request)}
        if e.response is None:
            continue
        try:
            reply = json.loads(e.response)
        except ValueError:
            continue
        if not isinstance(reply, dict):
            continue
        kept = {}
        for item in reply.get("ratings") or []:
            if not isinstance(item, dict):
                continue
            rid = item.get("row_id")
            if not isinstance(rid, int) or isinstance(rid, bool) or rid not in ids:
                continue
            if item.get("condition_rating") not in RATINGS:
                continue
            kept[rid] = (item["condition_rating"], strip(item.get("condition_reason")))
        links = list(e.row_links)
        for rid, (rating, reason) in kept.items():
            out.add((e.batch_id, rid, links[rid], rating, reason))
    return out
