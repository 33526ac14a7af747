"""Lookups that stay even when a few keys hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_uneven(rows: DataFrame, table: DataFrame, key: str, weight: str, spread: list[str], hot: int = 1000) -> DataFrame:
    """``rows`` left-joined with ``table`` on ``key``; ``table`` has one row per key.

    ``weight`` is the table's column that says how many rows a key has. The
    ``hot`` heaviest keys are looked up in a broadcast table, which is never
    larger than that. All others are joined by key; rows that the first
    lookup served are dealt out there by their ``spread`` columns, so that no
    task gets all rows of a heavy key.
    """
    values = [c for c in table.columns if c not in (key, weight)]
    named = [F.col(c).alias(f"_hot_{c}") for c in values]
    top = table.orderBy(F.col(weight).desc(), key).limit(hot).select(key, F.lit(True).alias("_hot"), *named)
    served = rows.join(F.broadcast(top), key, "left").withColumn(
        "_salt", F.when(F.col("_hot"), F.xxhash64(*spread)).otherwise(F.lit(0)))
    rest = table.select(F.col(key).alias("_key"), F.lit(0).cast("long").alias("_zero"), *values)
    joined = served.join(rest, (F.col(key) == F.col("_key")) & (F.col("_salt") == F.col("_zero")), "left")
    return joined.select(*rows.columns, *[F.when(F.col("_hot"), F.col(f"_hot_{c}")).otherwise(F.col(c)).alias(c) for c in values])
