"""Comparing a job's rows with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["page_snapshots", "link_files", "listing_rows", "catalog_rows", "phone_labels", "condition_phrases",
          "rating_exchanges", "search_requests"]


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def canon(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same(spark_df, folder: str, sql: str) -> None:
    cols, expected = duck_rows(folder, sql)
    got = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    g, e = canon(got), canon(expected)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    diff = [(a, b) for a, b in zip(g, e) if a != b]
    assert not diff, f"{len(diff)} rows differ, first: {diff[0]}"
