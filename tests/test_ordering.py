"""Positions match a sort of the collected rows, null groups included."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import functions as F

from lapak.operators.ordering import with_group_position, with_position

ROWS = [(group, n) for group in ("b", None, "a", "c") for n in range(9, 0, -2)]


def test_global_positions(spark):
    rows = spark.createDataFrame(ROWS, "g string, n int").repartition(5)
    got = with_position(rows, [F.col("g").asc_nulls_last(), F.col("n").desc()]).collect()
    want = sorted(ROWS, key=lambda r: (r[0] is None, r[0] or "", -r[1]))
    assert [(r.g, r.n) for r in sorted(got, key=lambda r: r.position)] == want
    assert sorted(r.position for r in got) == list(range(len(ROWS)))


def test_group_positions_keep_null_groups(spark):
    rows = spark.createDataFrame(ROWS, "g string, n int").repartition(5)
    got = {(r.g, r.n): r.position for r in with_group_position(rows, ["g"], [F.col("n").asc()], start=1).collect()}
    want = {(g, n): i for g, some in groupby(ROWS, key=lambda r: r[0]) for i, (_, n) in enumerate(sorted(some, key=lambda r: r[1]), 1)}
    assert got == want
