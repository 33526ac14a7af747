"""Catalog maintenance: schema upgrade, identities, new rows, prices, order.

The catalog is keyed by its stripped link and ordered by collection time.
Stored rows carry ``seq``, their stored position; source rows carry
``(source, line_no)``, their scan order. Every order-sensitive step takes
its order from those columns, never from DataFrame row order.

Per-link choices (first row, last price) are aggregations with a struct
ordering key, so Spark combines rows map-side before the shuffle and a
link holding a large share of the rows never lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapak import CATALOG_COLUMNS, SOURCE_COLUMNS
from lapak.functions.text import blank, clean
from lapak.functions.times import parse_event_time
from lapak.operators.ordering import with_position
from lapak.sources.listings import SCAN_SOURCES_SQL
from lapak.functions.sqltext import sql_clean


class CatalogSchemaError(ValueError):
    """The stored catalog lacks its key column."""


def conform_catalog(catalog: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The nine catalog columns in fixed order; absent columns and nulls become ''.

    Values stay exactly as stored. ``keep`` lists extra columns (such as
    ``seq``) to carry in front. A catalog without ``link`` is an error, so
    a keyless catalog is never rated all over again.
    """
    if "link" not in catalog.columns:
        raise CatalogSchemaError("catalog has no link column")
    keep = keep if keep is not None else [c for c in ["seq"] if c in catalog.columns]
    cols = [F.coalesce(F.col(c), F.lit("")).alias(c) if c in catalog.columns else F.lit("").alias(c)
            for c in CATALOG_COLUMNS]
    return catalog.select(*keep, *cols)


def known_links(catalog: DataFrame) -> DataFrame:
    """Distinct stripped links of the catalog; a blank link is an ordinary key."""
    return catalog.select(clean("link").alias("link")).distinct()


def dedup_keep_first(cleaned: DataFrame) -> DataFrame:
    """The first row per link by (source, line_no), blank link included.

    ``min`` of a struct that leads with (source, line_no) picks that row;
    partial aggregation collapses repeats before the shuffle.
    """
    first = cleaned.groupBy("link").agg(
        F.min(F.struct("source", "line_no", *[c for c in SOURCE_COLUMNS if c != "link"])).alias("r")
    )
    return first.select(
        F.col("r.source").alias("source"),
        F.col("r.line_no").alias("line_no"),
        "link",
        *[F.col(f"r.{c}").alias(c) for c in SOURCE_COLUMNS if c != "link"],
    )


def new_listings(cleaned: DataFrame, catalog: DataFrame) -> DataFrame:
    """First source row of each link the catalog does not hold yet.

    Deduplicating before the anti-join lets the per-link aggregation shrink
    the hot links map-side; both steps are keyed by link, so the join reuses
    the aggregation's partitioning on that side.
    """
    return dedup_keep_first(cleaned).join(known_links(catalog), "link", "left_anti")


def latest_price_rows(cleaned: DataFrame) -> DataFrame:
    """Per non-blank link, its last row (source, line_no, price) in scan order with a non-blank price."""
    rows = cleaned.where((F.col("link") != "") & (F.col("price") != ""))
    last = rows.groupBy("link").agg(F.max(F.struct("source", "line_no", "price")).alias("r"))
    return last.select("link", "r.source", "r.line_no", "r.price")


def latest_prices(cleaned: DataFrame) -> DataFrame:
    """Per non-blank link, the price of its last row in scan order with a non-blank price."""
    return latest_price_rows(cleaned).select("link", "price")


def refresh_prices(catalog: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Fill blank catalog prices from ``latest_prices``; never overwrite one.

    Returns the catalog with ``price`` filled and ``updated`` marking filled
    rows. 'NaN' is a price, so it is never replaced.
    """
    return fill_prices(catalog, latest_prices(cleaned))


def fill_prices(catalog: DataFrame, latest: DataFrame) -> DataFrame:
    """Fill blank catalog prices from a (link, price) table keyed by stripped link."""
    prices = latest.withColumnRenamed("link", "_key").withColumnRenamed("price", "_latest")
    keyed = catalog.withColumn("_key", clean("link"))
    joined = keyed.join(prices, "_key", "left")
    fill = blank("price") & F.col("_latest").isNotNull()
    return joined.withColumn("updated", fill).withColumn(
        "price", F.when(fill, F.col("_latest")).otherwise(F.coalesce(F.col("price"), F.lit("")))
    ).drop("_key", "_latest")


def with_event_time(df: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    return df.withColumn("event_time", parse_event_time(F.col(ts_col)))


def sort_chronological(catalog: DataFrame) -> DataFrame:
    """Position of each stored row in a stable sort by collection instant.

    Rows without a valid time go last in seq order. The position comes from
    a distributed range sort (``with_position``), not a one-task window.
    """
    timed = with_event_time(catalog.select("seq", "timestamp"))
    ranked = with_position(timed, [F.col("event_time").asc_nulls_last(), F.col("seq").asc()])
    return ranked.select("seq", "position", "event_time")


def order_check(catalog: DataFrame) -> DataFrame:
    """Whether the catalog is already in chronological order, and how many rows move."""
    chrono = sort_chronological(catalog).select("seq", "position")
    stored = with_position(catalog.select("seq"), [F.col("seq").asc()], name="stored_position")
    moved = chrono.join(stored, "seq").where(F.col("position") != F.col("stored_position"))
    # Counting the misplaced rows is one global aggregate; it stays a
    # single-row result however large the catalog is.
    n = moved.agg(F.count(F.lit(1)).alias("rows_out_of_place"))
    return n.select((F.col("rows_out_of_place") == 0).alias("already_sorted"), "rows_out_of_place")


def catalog_order(stored: DataFrame, new_rows: DataFrame, new_order: str = "source") -> tuple[DataFrame, DataFrame]:
    """Positions in a stable time order over stored rows, then new ones.

    ``stored`` has seq and timestamp; ``new_rows`` has ``new_order`` (the file
    name by default), line_no and timestamp. Stored rows win time ties; new
    rows keep their scan order among themselves. Returns (seq, position) and
    (``new_order``, line_no, position): only these keys are sorted, and full
    rows meet their position by an ordinary join.
    """
    none = F.lit(None)
    keys = with_event_time(stored.select(
        F.lit(0).alias("o"), F.col("seq").cast("bigint").alias("seq"), none.cast("string").alias("src"),
        none.cast("bigint").alias("line_no"), "timestamp",
    ).unionByName(new_rows.select(
        F.lit(1).alias("o"), none.cast("bigint").alias("seq"), F.col(new_order).alias("src"),
        F.col("line_no").cast("bigint").alias("line_no"), "timestamp",
    ))).drop("timestamp")
    ranked = with_position(keys, [
        F.col("event_time").asc_nulls_last(), F.col("o").asc(), F.col("seq").asc_nulls_last(),
        F.col("src").asc_nulls_last(), F.col("line_no").asc_nulls_last()])
    return (ranked.where("o = 0").select("seq", "position"),
            ranked.where("o = 1").select(F.col("src").alias(new_order), "line_no", "position"))


def at_positions(rows: DataFrame, positions: DataFrame) -> DataFrame:
    """``rows`` with what ``positions`` holds for their keys, without sorting the rows."""
    keys = [c for c in positions.columns if c in ("seq", "line_no") or c != "position" and c in rows.columns]
    return rows.join(positions.hint("shuffle_hash"), keys)


def append_catalog(catalog: DataFrame, cleaned: DataFrame) -> DataFrame:
    """The combined catalog order after appending ``new_listings``; nothing is deduplicated."""
    stored = conform_catalog(catalog)
    fresh = new_listings(cleaned, catalog).select(
        "source", "line_no", "link", "title", "price", "description", "timestamp",
        *[F.lit("").alias(c) for c in ("phone_type", "condition_rating", "condition_reason")])
    of_stored, of_new = catalog_order(stored, fresh)
    return at_positions(stored, of_stored).select(
        "position", F.lit("stored").alias("origin"), "seq", F.lit(None).cast("bigint").alias("line_no"), *CATALOG_COLUMNS,
    ).unionByName(at_positions(fresh, of_new).select(
        "position", F.lit("new").alias("origin"), F.lit(None).cast("bigint").alias("seq"), "line_no", *CATALOG_COLUMNS))


# Reference SQL (DuckDB) for the jobs above, over the tables as views.
CONFORM_CATALOG_SQL = """
SELECT seq, coalesce(link, '') AS link, coalesce(title, '') AS title, coalesce(price, '') AS price,
       coalesce(description, '') AS description, coalesce("timestamp", '') AS "timestamp",
       coalesce(source, '') AS source, coalesce(phone_type, '') AS phone_type,
       coalesce(condition_rating, '') AS condition_rating, coalesce(condition_reason, '') AS condition_reason
FROM catalog_rows
"""

KNOWN_LINKS_SQL = f"""
SELECT DISTINCT {sql_clean('link')} AS link FROM catalog_rows
"""

DEDUP_KEEP_FIRST_SQL = f"""
WITH s AS ({SCAN_SOURCES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY link ORDER BY source, line_no) AS rn FROM s)
SELECT source, line_no, link, title, price, description, "timestamp" FROM r WHERE rn = 1
"""

NEW_LISTINGS_SQL = f"""
WITH f AS ({DEDUP_KEEP_FIRST_SQL}), k AS ({KNOWN_LINKS_SQL})
SELECT source, line_no, link, title, price, description, "timestamp" FROM f
WHERE link NOT IN (SELECT link FROM k)
"""

LATEST_PRICES_SQL = f"""
WITH s AS ({SCAN_SOURCES_SQL}),
r AS (SELECT link, price, row_number() OVER (PARTITION BY link ORDER BY source DESC, line_no DESC) AS rn
      FROM s WHERE link <> '' AND price <> '')
SELECT link, price FROM r WHERE rn = 1
"""

REFRESH_PRICES_SQL = f"""
WITH p AS ({LATEST_PRICES_SQL})
SELECT c.seq, coalesce(c.link, '') AS link,
       CASE WHEN {sql_clean('c.price')} = '' AND p.price IS NOT NULL THEN p.price ELSE coalesce(c.price, '') END AS price,
       ({sql_clean('c.price')} = '' AND p.price IS NOT NULL) AS updated
FROM catalog_rows c LEFT JOIN p ON p.link = {sql_clean('c.link')}
"""
