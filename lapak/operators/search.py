"""Catalog search: filters, paging, lookups, filter values and metadata.

A search filters by source file and condition rating (full Unicode
case-folded equality) and by free text (case-folded literal substring of
title, description and reason joined by spaces, so a match may span
fields), then returns one page in stored (``seq``) order with totals.

``search_catalog`` answers one call; ``lapak.operators.bulk_search`` answers a
whole table of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapak import CATALOG_COLUMNS
from lapak.functions.text import casefold
from lapak.operators.ordering import with_group_position

MAX_LIMIT = 500
DEFAULT_LIMIT = 100


def _off(value) -> bool:
    return value is None or value == ""


def _fold_literal(value: str) -> str:
    return value.casefold()


def search_text(df: DataFrame) -> Column:
    parts = [F.coalesce(F.col(c), F.lit("")) if c in df.columns else F.lit("")
             for c in ("title", "description", "condition_reason")]
    return F.concat_ws(" ", *parts)


def filter_listings(catalog: DataFrame, source: str | None = None, condition_rating: str | None = None,
                    query: str | None = None) -> DataFrame:
    """Rows matching every filter that is set (None or '' turns one off)."""
    out = catalog
    if not _off(source):
        col = F.coalesce(F.col("source"), F.lit("")) if "source" in catalog.columns else F.lit("")
        out = out.where(casefold(col) == F.lit(_fold_literal(source)))
    if not _off(condition_rating):
        col = F.coalesce(F.col("condition_rating"), F.lit("")) if "condition_rating" in catalog.columns else F.lit("")
        out = out.where(casefold(col) == F.lit(_fold_literal(condition_rating)))
    if not _off(query):
        out = out.where(casefold(search_text(catalog)).contains(F.lit(_fold_literal(query))))
    return out


def validate_page(limit, offset) -> tuple[int, int]:
    limit = DEFAULT_LIMIT if limit is None else limit
    offset = 0 if offset is None else offset
    if not 1 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be between 1 and {MAX_LIMIT}")
    if offset < 0:
        raise ValueError("offset must be zero or more")
    return limit, offset


def search_catalog(catalog: DataFrame, source=None, condition_rating=None, query=None,
                   limit=DEFAULT_LIMIT, offset=0, order: str = "seq") -> DataFrame:
    """One search call: the requested page of matches with ``total`` and ``has_more``.

    The page is a top-k (``orderBy().offset().limit()`` plans as a
    per-partition top-k merge), the total one count.
    """
    limit, offset = validate_page(limit, offset)
    matched = filter_listings(catalog, source, condition_rating, query)
    total = matched.count()
    returned = max(0, min(limit, total - offset))
    page = matched.orderBy(F.col(order).asc()).offset(offset).limit(limit)
    # At most ``limit`` (<= 500) rows: numbering them in one task is cheap.
    pos = F.row_number().over(Window.orderBy(F.col(order).asc())) - 1 + F.lit(offset)
    return page.select(
        pos.cast("bigint").alias("position"), *catalog.columns,
        F.lit(total).cast("bigint").alias("total"),
        F.lit(offset + returned < total).alias("has_more"),
    )


def listing_by_link(catalog: DataFrame, links: DataFrame) -> DataFrame:
    """For each requested link, the first catalog row (by seq) with exactly that link."""
    first = catalog.groupBy("link").agg(
        F.min(F.struct("seq", "title", "price", "condition_rating")).alias("r")
    )
    joined = links.select("link").distinct().join(first, "link", "left")
    return joined.select(
        "link", F.col("r").isNotNull().alias("found"), F.col("r.seq").alias("seq"),
        F.col("r.title").alias("title"), F.col("r.price").alias("price"),
        F.col("r.condition_rating").alias("condition_rating"),
    )


def distinct_values(catalog: DataFrame, columns=("source", "condition_rating")) -> DataFrame:
    """Sorted distinct non-empty values per column, with their 0-based rank.

    Values are compared case-sensitively and unstripped, in binary order.
    Ranks come from a distributed sort, so a column with very many values
    (one per source file) is not ranked in one task.
    """
    parts = []
    for c in columns:
        v = F.col(c) if c in catalog.columns else F.lit(None).cast("string")
        parts.append(catalog.select(F.lit(c).alias("column_name"), v.alias("value")))
    vals = parts[0]
    for p in parts[1:]:
        vals = vals.unionByName(p)
    vals = vals.where(F.col("value").isNotNull() & (F.col("value") != "")).distinct()
    ranked = with_group_position(vals, ["column_name"], [F.col("value").asc()], name="rank")
    return ranked.select("column_name", "value", F.col("rank").cast("int").alias("rank"))


def catalog_metadata(catalog: DataFrame, delimiter: str = "|") -> DataFrame:
    """One row: delimiter, catalog columns, row count, and the sources and ratings present."""
    cols = [c for c in CATALOG_COLUMNS]
    present = set(catalog.columns)

    def values(c):
        if c not in present:
            return F.array().cast("array<string>")
        return F.array_sort(F.collect_set(F.when(F.col(c) != "", F.col(c))))

    return catalog.agg(
        F.lit(delimiter).alias("delimiter"),
        F.array(*[F.lit(c) for c in cols]).alias("columns"),
        F.count(F.lit(1)).alias("row_count"),
        values("source").alias("sources"),
        values("condition_rating").alias("condition_ratings"),
    )


# Reference SQL (DuckDB) for lookups, filter values and metadata.
LISTING_BY_LINK_SQL = """
WITH req AS (SELECT DISTINCT link FROM listing_rows WHERE link IS NOT NULL),
first AS (SELECT link, seq, title, price, condition_rating,
                 row_number() OVER (PARTITION BY link ORDER BY seq) AS rn FROM catalog_rows)
SELECT req.link, first.seq IS NOT NULL AS found, first.seq, first.title, first.price, first.condition_rating
FROM req LEFT JOIN first ON first.link = req.link AND first.rn = 1
"""

DISTINCT_VALUES_SQL = """
WITH v AS (
  SELECT DISTINCT 'source' AS column_name, source AS value FROM catalog_rows WHERE source IS NOT NULL AND source <> ''
  UNION ALL
  SELECT DISTINCT 'condition_rating', condition_rating FROM catalog_rows
  WHERE condition_rating IS NOT NULL AND condition_rating <> '')
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS rank
FROM v
"""

CATALOG_METADATA_SQL = """
SELECT '|' AS delimiter,
       ['link', 'title', 'price', 'description', 'timestamp', 'source', 'phone_type', 'condition_rating',
        'condition_reason'] AS columns,
       count(*) AS row_count,
       coalesce(list_sort(list(DISTINCT source) FILTER (WHERE source IS NOT NULL AND source <> '')), []) AS sources,
       coalesce(list_sort(list(DISTINCT condition_rating)
                FILTER (WHERE condition_rating IS NOT NULL AND condition_rating <> '')), []) AS condition_ratings
FROM catalog_rows
"""
