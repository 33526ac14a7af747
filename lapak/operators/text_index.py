"""A stored index for free-text search, so that one search need not read the whole catalog.

The index has two tables:

- ``rows``: the catalog as it is, in one folder per shard (a range of ``seq``);
- ``postings``: for every run of three characters of the case-folded text, the
  rows that hold it, as one list per ``seq`` range. A run that nearly every
  row holds so has many short lists, never a long one.

A text can only stand in rows that hold all its runs. Their lists are
intersected range by range, and only shards with such rows are read, where the
usual search compares the texts themselves. Results are therefore those of a
search without an index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapak.functions.text import casefold
from lapak.operators.search import DEFAULT_LIMIT, search_catalog, search_text
from lapak.session import materialize

_RUN = 3
#: Padding lets the last characters of a text begin a run too.
_END = "\0" * (_RUN - 1)


def _place() -> Column:
    """A row's seq; rows without one are kept together."""
    return F.coalesce(F.col("seq").cast("long"), F.lit(-1))


def write_text_index(catalog: DataFrame, path: str, range_rows: int = 5_000, shard_rows: int = 100_000) -> None:
    """Write the index of ``catalog`` to ``path``, which must not hold one yet.

    ``range_rows`` bounds a posting list, ``shard_rows`` the rows of a shard;
    neither changes the result of a search.
    """
    shard = F.floor(_place() / F.lit(shard_rows))
    catalog.withColumn("shard", shard).repartitionByRange("shard", "seq").sortWithinPartitions("shard", "seq").write.partitionBy(
        "shard").parquet(f"{path}/rows")
    folded = F.concat(casefold(search_text(catalog)), F.lit(_END))
    runs = F.array_distinct(F.regexp_extract_all(folded, F.lit(f"(?s)(?=(.{{{_RUN}}}))"), F.lit(1)))
    postings = (
        catalog.select(_place().alias("place"), shard.alias("shard"), F.explode(runs).alias("run"))
        .groupBy("run", "shard", F.floor(F.col("place") / F.lit(range_rows)).alias("range"))
        .agg(F.collect_set("place").alias("places"))
    )
    # In order of runs, so that a search reads only the row groups with its own.
    postings.repartitionByRange("run", "range").sortWithinPartitions("run", "range").write.parquet(f"{path}/postings")


def candidate_rows(spark: SparkSession, path: str, query: str | None) -> DataFrame:
    """Catalog rows that may hold ``query``: all that do, and few others. Without a query, all rows."""
    rows = spark.read.parquet(f"{path}/rows")
    if not query:
        return rows.drop("shard")
    text = query.casefold()
    postings = spark.read.parquet(f"{path}/postings")
    if len(text) < _RUN:
        places = postings.where(F.col("run").startswith(text)).select("shard", F.explode("places").alias("place")).distinct()
    else:
        runs = sorted({text[i:i + _RUN] for i in range(len(text) - _RUN + 1)})
        lists = postings.where(F.col("run").isin(runs)).groupBy("shard", "range").agg(F.collect_list("places").alias("lists"))
        in_all = F.aggregate(F.slice("lists", 2, len(runs)), F.col("lists")[0], F.array_intersect)
        places = lists.where(F.size("lists") == len(runs)).select("shard", F.explode(in_all).alias("place"))
    places = materialize(places)
    # One number per shard at most.
    shards = [row.shard for row in places.select("shard").distinct().collect()]
    return rows.where(F.col("shard").isin(shards)).join(places.select("place"), _place() == F.col("place"), "left_semi").drop("shard")


def search_index(spark: SparkSession, path: str, source: str | None = None, condition_rating: str | None = None,
                 query: str | None = None, limit: int | None = DEFAULT_LIMIT, offset: int | None = 0) -> DataFrame:
    """What ``search_catalog`` returns for the indexed catalog."""
    return search_catalog(candidate_rows(spark, path, query), source, condition_rating, query, limit, offset)
