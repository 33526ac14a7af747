"""Exact duplicates: equal texts found by a 128-bit hash, then compared byte by byte.

Only hashes meet in the first shuffle, which finds each hash's first row and
its number of rows. A second one compares the texts of each hash; equal ones
become one row before they travel, so a text with very many copies burdens no
task. Should different texts ever share a hash, their rows are grouped by the
text itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapak.operators.joins import join_uneven
from lapak.session import publish


def normalised(text: Column) -> Column:
    """A text with each run of ASCII white space as one space; '' for null."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _hash_128(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _repeated(rows: DataFrame, *keys: str) -> DataFrame:
    """Per key with several rows, its first row (smallest id, null ids last) and their number."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
    return rows.groupBy(*keys).agg(first, F.count(F.lit(1)).alias("n")).where("n > 1")


def duplicate_groups(documents: DataFrame, content_hash: Callable[[Column], Column] = _hash_128) -> DataFrame:
    """For each row of ``documents``, which row of those with an equal text stays.

    Reads ``doc_id`` (a long) and ``text``. Texts are equal if they are
    identical once ``normalised``; a null text is an empty one. Returns
    doc_id, keep_id (the smallest doc_id of the group), group_size, kept and
    text_sha256. Each group keeps one row, also where rows repeat an id; a row
    with a null id stays only if its group has no other. An empty table gives
    no rows.
    """
    rows = documents.select(F.col("doc_id").cast("long"), normalised(F.col("text")).alias("text")).select(
        "doc_id", F.monotonically_increasing_id().alias("row"), content_hash(F.col("text")).alias("hash"),
        F.sha2("text", 256).alias("text_sha256"), "text")
    hashed = publish(rows.drop("text"), "content_hashes")
    groups = publish(_repeated(hashed, "hash").withColumn("weight", F.col("n")), "repeated_hashes")
    texts = rows.select("hash", "text").distinct()
    collided = publish(texts.groupBy("hash").count().where("count > 1").select("hash"), "hash_collisions")
    found = join_uneven(hashed.join(collided, "hash", "left_anti"), groups, "hash", "weight", ["row"])
    if not collided.isEmpty():
        mixed = publish(rows.join(collided, "hash", "left_semi"), "hash_collisions")
        found = found.unionByName(mixed.join(_repeated(mixed, "hash", "text"), ["hash", "text"], "left").drop("text"))
    return found.select(
        "doc_id", F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        (F.col("n").isNull() | (F.col("first.row") == F.col("row"))).alias("kept"), "text_sha256")
