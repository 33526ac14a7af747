"""Near-duplicate clustering on made-up descriptions."""

from __future__ import annotations

import random

import pytest

from lapak import jobs
from tests import rules as ref

BASE = ("iphone 12 pro 256gb mulus no minus baterai 89 persen fullset box charger original "
        "cod jakarta selatan harga nego tipis bisa tukar tambah")


def test_learned_ratings_cover_every_held_out_row(spark, sf001):
    got = jobs.learn_condition_ratings(spark, sf001).toPandas()
    catalog = ref.table(sf001, "catalog_rows")
    held = got[got["origin"] == "held_out"]
    assert sorted(held["seq"]) == sorted(s for s in catalog["seq"] if s % 5 == 0)
    assert set(got["condition_rating"]) <= ref.RATINGS
    stored = {s: ref.strip(r) for s, r in zip(catalog["seq"], catalog["condition_rating"])}
    hits = [r == stored[s] for s, r in zip(held["seq"], held["condition_rating"]) if stored[s] in ref.RATINGS]
    assert sum(hits) / len(hits) >= 0.6


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
