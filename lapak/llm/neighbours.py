"""Approximate nearest neighbours by cross-polytope hashing.

Each table turns all vectors by its own pseudo-rotation (three rounds of
random signs and a fast Hadamard transform) and puts a vector into the
bucket of the signed axis that it then lies nearest to. A query looks into
the buckets of its nearest axes in every table, not just the first. All that
it finds there is ranked by the exact distance on the original vectors.
Queries that find fewer rows than they ask for, as in a small table or a
cluster far from all others, are held against every row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapak.session import materialize


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of each row; the length is a power of two."""
    half = 1
    while half < rows.shape[1]:
        pairs = rows.reshape(len(rows), -1, 2, half)
        rows = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), 2).reshape(rows.shape)
        half *= 2
    return rows / np.sqrt(rows.shape[1])


def axes(vectors: np.ndarray, table: int, probes: int, seed: int = 11) -> np.ndarray:
    """For each vector its ``probes`` nearest signed axes in a table, nearest first."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    turned = np.zeros((len(vectors), width))
    turned[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng([seed, table]).choice((-1.0, 1.0), (3, width))
    for row in signs:
        turned = hadamard(turned * row)
    both = np.concatenate((turned, -turned), axis=1)
    probes = min(probes, 2 * width)
    if probes == 1:
        return both.argmax(1)[:, None]
    return np.argsort(-both, axis=1, kind="stable")[:, :probes]


def _hashed(rows: DataFrame, tables: int, probes: int) -> DataFrame:
    """(id, vector, bucket) for each of a row's buckets; bucket is table and axis in one number."""
    def hash_rows(batches):
        for batch in batches:
            if not len(batch):
                continue
            flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
            vectors = flat.reshape(len(batch), -1)
            unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            for table in range(tables):
                found = axes(unit, table, probes)
                at = np.repeat(np.arange(len(batch)), found.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(at)), batch.column("vector").take(pa.array(at)),
                     pa.array((found.ravel() + table * 2**24).astype(np.int32))], ["id", "vector", "bucket"])

    return rows.mapInArrow(hash_rows, "id long, vector array<double>, bucket int")


def nearest(query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and exact distances of the ``k`` nearest rows but ``own``, ties to the smaller id."""
    square = ((vectors - query) ** 2).sum(1)
    square[ids == own] = np.inf
    at = np.arange(len(ids))
    if len(ids) > k:
        at = np.flatnonzero(square <= np.partition(square, k - 1)[k - 1])
    at = at[np.isfinite(square[at])]
    at = at[np.lexsort((ids[at], square[at]))][:k]
    return ids[at], np.sqrt(square[at])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, tables: int = 4, probes: int = 32,
                       bucket_rows: int = 4_000) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries``.

    Both have ``id`` (long) and ``vector`` (array of numbers). Returns
    query_id, rank (from 1), id and distance (Euclidean, in double
    precision), nearest first, ties to the smaller id. A query's own id is no
    candidate. Vectors that are null, zero, or hold null or non-finite
    components take no part, nor do rows with a null id. Repeated rows count
    once. All vectors that take part must have one length. Empty tables give
    no rows.

    Buckets are groups of at most about ``bucket_rows`` vectors: a fuller one
    is split, and its queries go to every part. More ``probes`` and
    ``tables`` find more true neighbours and read more candidates.
    """
    def usable(rows: DataFrame) -> DataFrame:
        sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
        return rows.select(F.col("id").cast("long"), F.col("vector").cast("array<double>")).where(
            F.col("id").isNotNull() & F.col("vector").isNotNull()).where(
            sound & F.exists("vector", lambda x: x != 0))

    stored = _hashed(usable(vectors), tables, 1)
    parts = stored.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / F.lit(bucket_rows)).cast("int").alias("parts"))
    stored = stored.join(parts, "bucket").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    asked = _hashed(usable(queries), tables, probes).join(parts, "bucket").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

    def rank(left: pa.Table, right: pa.Table) -> pa.Table:
        out = {"query_id": [], "id": [], "distance": []}
        if len(left) and len(right):
            ids, first = np.unique(left.column("id").to_numpy(), return_index=True)
            rows = left.column("vector").combine_chunks().flatten().to_numpy().reshape(len(left), -1)[first]
            asking = right.column("vector").combine_chunks().flatten().to_numpy().reshape(len(right), -1)
            for query_id, query in zip(right.column("id").to_pylist(), asking):
                found, distance = nearest(query, ids, rows, query_id, k)
                out["query_id"] += [query_id] * len(found)
                out["id"] += found.tolist()
                out["distance"] += distance.tolist()
        return pa.table(out, pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("distance", pa.float64())]))

    columns = ["bucket", "part", "id", "vector"]

    def search(rows: DataFrame, queries: DataFrame) -> DataFrame:
        found = rows.select(columns).groupBy("bucket", "part").cogroup(
            queries.select(columns).groupBy("bucket", "part")).applyInArrow(rank, "query_id long, id long, distance double")
        # Tables find the same rows again; each query has tables * probes * k of them at most per part.
        order = Window.partitionBy("query_id").orderBy("distance", "id")
        return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    found = materialize(search(stored, asked))
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = materialize(usable(queries).dropDuplicates(["id"]).join(full, "id", "left_anti"))
    if not short.isEmpty():
        # In the first table every row stands in one bucket: these few queries go to all of them, block by block.
        first = stored.where(F.col("bucket") < 2**24)
        everywhere = first.select("bucket", "part").distinct().toDF("bucket", "part").crossJoin(short.toDF("id", "vector"))
        complete = search(first, everywhere)
        found = found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(complete)
    return found.select("query_id", F.col("rank").cast("int"), "id", "distance")
