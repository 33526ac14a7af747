"""Collection: link lists, per-marketplace source tables and what to fetch next.

Each marketplace keeps a list of known item links and a source table
(one row per canonical link, in first-seen order). A collection run finds
links on search pages, merges them into the list, works out which detail
pages to fetch (new links plus stored links whose details are
incomplete), and upserts the extracted listings: a link seen again gets
the newest values at its old position.

Per-link "first position, last values" choices are one aggregation over
a struct order key, so repeats of a hot link are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapak.functions.text import blank, clean
from lapak.functions.urls import with_canonical
from lapak.operators.ordering import with_group_position
from lapak.sources.listings import marketplace_of

VALUE_COLUMNS = ["title", "price", "description", "timestamp"]


def canonical_urls(raw_links: DataFrame, marketplace: str) -> DataFrame:
    """Distinct raw links (null excluded) with their canonical form by ``marketplace``'s rule."""
    raw = raw_links.select(F.col("link").alias("raw")).where(F.col("raw").isNotNull()).distinct()
    return with_canonical(raw, "raw", marketplace, out="canonical").select("raw", "canonical")


def scan_links(link_lines: DataFrame) -> DataFrame:
    """Each marketplace's stored link list as a set of canonical links."""
    links = with_canonical(link_lines.select("marketplace", "line"), "line", "marketplace").select("marketplace", "link")
    return links.where(F.col("link").isNotNull()).distinct()


def merge_links(known: DataFrame, found: DataFrame) -> DataFrame:
    """known ∪ found, marking links that are new to their marketplace's list."""
    k = known.select("marketplace", "link", F.lit(True).alias("_known"))
    f = found.select("marketplace", "link", F.lit(True).alias("_found"))
    merged = k.join(f, ["marketplace", "link"], "full_outer")
    return merged.select(
        "marketplace", "link", (F.col("_found").isNotNull() & F.col("_known").isNull()).alias("is_new")
    )


def dedup_keep_last(rows: DataFrame, keys=("file_name", "link"), order: str = "line_no") -> DataFrame:
    """Per key, the last row's values at the first row's position (idempotent)."""
    agg = rows.groupBy(*keys).agg(
        F.min(order).alias("position"),
        F.max(F.struct(F.col(order).alias("_o"), *VALUE_COLUMNS)).alias("_last"),
    )
    return agg.select(*keys, "position", *[F.col(f"_last.{c}").alias(c) for c in VALUE_COLUMNS])


def migrate_source(normalized: DataFrame) -> DataFrame:
    """Legacy rows as canonical, deduplicated source tables.

    ``normalized`` is the legacy rows with their canonical link. Output:
    file_name, position (1-based rank of the first line within the file),
    link, and the last row's values.
    """
    kept = dedup_keep_last(normalized)
    ranked = with_group_position(kept.withColumnRenamed("position", "first_line"), ["file_name"],
                                 [F.col("first_line").asc()], name="position", start=1)
    return ranked.select("file_name", "position", "link", *VALUE_COLUMNS)


def stored_sequence(normalized: DataFrame) -> DataFrame:
    """Rows of the marketplaces' own source files, with their order key."""
    own = normalized.where(
        F.col("file_name").startswith("market_a_ads") | F.col("file_name").startswith("pasar_b_ads")
    )
    return own.select(
        marketplace_of("file_name").alias("marketplace"), "link", *VALUE_COLUMNS,
        F.struct(F.lit(0).alias("stage"), F.col("file_name").alias("f"), F.col("line_no").alias("n"),
                 F.lit(None).cast("timestamp").alias("t"), F.lit(None).cast("bigint").alias("s")).alias("_order"),
    )


def incoming_sequence(extracted: DataFrame) -> DataFrame:
    """Extracted listings (no error) with their order key; a non-canonical link fails the job."""
    good = with_canonical(extracted.where(F.col("error").isNull()), "link", "marketplace", out="_canon")
    canon = F.col("_canon")
    checked = F.when(
        F.col("link").isNull() | canon.isNull() | (canon != F.col("link")),
        F.raise_error(F.concat(F.lit("incoming listing link is not canonical: "), F.coalesce("link", F.lit("null")))),
    ).otherwise(F.col("link"))
    return good.select(
        "marketplace", checked.alias("link"),
        F.when(F.col("marketplace") == "market_a", F.lit("NaN")).otherwise(F.col("price")).alias("price"),
        "title", "description", "timestamp",
        F.struct(F.lit(1).alias("stage"), F.lit(None).cast("string").alias("f"), F.lit(None).cast("bigint").alias("n"),
                 F.col("fetched_at").alias("t"), F.col("snapshot_id").alias("s")).alias("_order"),
    )


def upsert_listings(stored: DataFrame, incoming: DataFrame | None = None) -> DataFrame:
    """Apply incoming rows to the source tables: replace in place, append the rest.

    ``stored`` and ``incoming`` come from ``stored_sequence`` and
    ``incoming_sequence``. Per (marketplace, link) the values of the last
    occurrence win, even if worse; position is the dense rank (from 1) of
    the first occurrence within the marketplace.
    """
    allrows = stored if incoming is None else stored.unionByName(incoming.select(*stored.columns))
    # Only keys are numbered. Both groupings are by link, so the values stay where the second one put them.
    firsts = allrows.groupBy("marketplace", "link").agg(F.min("_order").alias("_first"))
    ranked = with_group_position(firsts, ["marketplace"], [F.col("_first").asc(), F.col("link").asc()],
                                 name="position", start=1).select("marketplace", "link", "position")
    lasts = allrows.groupBy("marketplace", "link").agg(F.max(F.struct("_order", *VALUE_COLUMNS)).alias("_last"))
    return lasts.join(ranked, ["marketplace", "link"]).select(
        "marketplace", "position", "link", *[F.col(f"_last.{c}").alias(c) for c in VALUE_COLUMNS])


def incomplete_details(source_table: DataFrame) -> DataFrame:
    """market_a links whose stored title or description is blank."""
    a = source_table.where(F.col("marketplace") == "market_a")
    return a.where(blank("title") | blank("description")).select("link")


def truncated_descriptions(source_table: DataFrame) -> DataFrame:
    """pasar_b links whose stored description is blank or ends in '...' or '…'."""
    b = source_table.where(F.col("marketplace") == "pasar_b")
    d = clean("description")
    return b.where((d == "") | d.endswith("...") | d.endswith("…")).select("link")


def retry_links(source_table: DataFrame) -> DataFrame:
    """(marketplace, link) of stored rows whose details must be fetched again."""
    a = incomplete_details(source_table).select(F.lit("market_a").alias("marketplace"), "link")
    b = truncated_descriptions(source_table).select(F.lit("pasar_b").alias("marketplace"), "link")
    return a.unionByName(b)


def detail_frontier(found: DataFrame, source_table: DataFrame) -> DataFrame:
    """(found − stored) ∪ incomplete, per marketplace."""
    stored = source_table.select("marketplace", "link")
    fresh = found.select("marketplace", "link").join(stored, ["marketplace", "link"], "left_anti")
    return fresh.unionByName(retry_links(source_table)).distinct()
