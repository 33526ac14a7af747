"""Collection runs: from stored page snapshots to updated source tables.

One run for one marketplace:

1. check that its source files have the required columns;
2. migrate legacy source files to canonical, deduplicated tables;
3. parse its pages once and keep the candidates;
4. find item links on search pages and merge them into the link list;
5. work out the detail frontier: new links plus stored links whose
   details are incomplete;
6. extract listings from detail pages, setting failed pages apart;
7. upsert the extracted listings of frontier links into the source table
   and publish it, with the run's counts.

``collect_and_analyze`` runs collection for every marketplace and, only if
all succeed, one analysis over the collected source tables.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapak import MARKETPLACES, SOURCE_COLUMNS
from lapak.operators import collection as col
from lapak.operators import pages
from lapak.plans.analyze import AnalysisRun, analyze_catalog, run_counts
from lapak.session import materialize, new_version_dir, publish
from lapak.sources import delimited
from lapak.sources.listings import marketplace_of, normalize_listings, require_columns, scan_sources


@dataclass
class CollectionRun:
    marketplace: str
    source_table: DataFrame
    links: DataFrame
    quarantined: DataFrame
    counts: DataFrame


def write_link_lists(links: DataFrame) -> str:
    """Each marketplace's link list, sorted, one link per line, in a new folder."""
    path = new_version_dir(links.sparkSession, "link_lists")
    links.select("marketplace", "link").orderBy("marketplace", "link").write.partitionBy("marketplace").text(path)
    return path


def migrate_legacy(rows: DataFrame) -> DataFrame:
    """Rewrite legacy source files as canonical, deduplicated pipe-delimited tables."""
    legacy = rows.where(F.col("file_name").startswith("legacy_export"))
    migrated = publish(col.migrate_source(normalize_listings(legacy)), "migrated_sources")
    if migrated.limit(1).count():
        delimited.write_delimited(migrated, SOURCE_COLUMNS, table="migrated_sources_text",
                                  split_by="file_name", order=["position"])
    return migrated


def collection_state(rows: DataFrame, marketplace: str) -> DataFrame:
    """The marketplace's stored sequence of source rows (its own files only)."""
    return col.stored_sequence(normalize_listings(rows)).where(F.col("marketplace") == marketplace)


def collect_marketplace(snapshots: DataFrame, link_lines: DataFrame, rows: DataFrame, marketplace: str,
                        stored: DataFrame | None = None, migrate: bool = True,
                        table: str = "source_tables") -> CollectionRun:
    """One collection run for ``marketplace``.

    ``stored`` is the stored sequence to start from (by default the
    marketplace's source files in ``rows``). ``table`` names what the new source
    table is published as.
    """
    own = rows.where(marketplace_of("file_name") == marketplace)
    require_columns(own.where(F.col("file_name").endswith(".csv")))
    if migrate and marketplace == "pasar_b":
        migrate_legacy(rows)
    if stored is None:
        stored = collection_state(rows, marketplace)
    before = publish(col.upsert_listings(stored), "source_tables_before")

    snaps = snapshots.where(F.col("marketplace") == marketplace)
    parsed = publish(pages.parse_pages(snaps), "parsed_pages")

    known = materialize(col.scan_links(link_lines.where(F.col("marketplace") == marketplace)))
    found = materialize(pages.discover_links(parsed))
    merged = publish(col.merge_links(known, found), "merged_links")
    write_link_lists(merged)

    frontier = materialize(col.detail_frontier(found, before))
    extracted = publish(pages.extract_listings(parsed), "extracted")
    quarantined = publish(pages.quarantine_pages(extracted), "quarantined_pages")
    wanted = extracted.join(frontier, ["marketplace", "link"], "left_semi")
    after = publish(col.upsert_listings(stored, col.incoming_sequence(wanted)), table)

    # Counts are taken from what is stored, so a repeated stage can't double them.
    counts = publish(run_counts(
        snapshots.sparkSession, found=found.count(), known=known.count(), added=merged.where("is_new").count(),
        stored=before.count(), retries=col.retry_links(before).count(), frontier=frontier.count(), errors=quarantined.count(),
    ).select(F.lit(marketplace).alias("marketplace"), "*"), "collection_runs")
    return CollectionRun(marketplace, after, merged, quarantined, counts)


def collection_counts(snapshots: DataFrame, link_lines: DataFrame, rows: DataFrame) -> DataFrame:
    """Per marketplace: links found, known, added and stored, retries, frontier and page errors."""
    normalized = normalize_listings(rows)
    before = materialize(col.upsert_listings(col.stored_sequence(normalized)))
    parsed = publish(pages.parse_pages(snapshots), "parsed_pages")
    found = materialize(pages.discover_links(parsed))
    known = col.scan_links(link_lines)
    merged = col.merge_links(known, found)
    frontier = col.detail_frontier(found, before)
    errors = pages.quarantine_pages(pages.extract_listings(parsed))

    def per_market(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("marketplace").agg(F.count(F.lit(1)).alias(name))

    markets = snapshots.sparkSession.createDataFrame([(m,) for m in MARKETPLACES], "marketplace string")
    out = markets
    for df, name in [(found, "found"), (known, "known"), (merged.where("is_new"), "added"), (before, "stored"),
                     (col.retry_links(before), "retries"), (frontier, "frontier"), (errors, "errors")]:
        out = out.join(per_market(df, name), "marketplace", "left")
    return out.select("marketplace", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                       for c in ("found", "known", "added", "stored", "retries", "frontier", "errors")])


def source_tables_as_rows(tables: DataFrame) -> DataFrame:
    """Collected source tables as source rows: one file per marketplace, lines in position order."""
    return tables.select(
        F.concat(F.col("marketplace"), F.lit("_ads.csv")).alias("file_name"),
        F.col("position").alias("line_no"), *SOURCE_COLUMNS,
    )


def collect_and_analyze(snapshots: DataFrame, link_lines: DataFrame, rows: DataFrame, catalog: DataFrame,
                        phone_labels: DataFrame, phrases: DataFrame) -> AnalysisRun:
    """Collect every marketplace, then analyze only if every collection succeeded.

    Each marketplace's new source table is staged first. Only when all are
    there are they published together, as one version: if a marketplace
    fails, the source tables stay what they were, for all of them.
    """
    runs, failures = [], []
    for m in MARKETPLACES:
        try:
            runs.append(collect_marketplace(snapshots, link_lines, rows, m, table="staged_source_tables"))
        except Exception as err:  # a failed marketplace blocks the analysis below
            failures.append((m, err))
    if failures:
        names = ", ".join(m for m, _ in failures)
        raise RuntimeError(f"collection failed for {names}; analysis not started") from failures[0][1]
    tables = publish(reduce(DataFrame.unionByName, [run.source_table for run in runs]), "source_tables")
    cleaned = scan_sources(source_tables_as_rows(tables))
    return analyze_catalog(catalog, cleaned, phone_labels, phrases)


def as_stored(table: DataFrame) -> DataFrame:
    """A source table (marketplace, position, link, values) as a stored sequence for the next upsert."""
    return table.select(
        "marketplace", "link", *col.VALUE_COLUMNS,
        F.struct(F.lit(0).alias("stage"), F.lit("").alias("f"), F.col("position").alias("n"),
                 F.lit(None).cast("timestamp").alias("t"), F.lit(None).cast("bigint").alias("s")).alias("_order"),
    )


def settle_collection(snapshots: DataFrame, link_lines: DataFrame, rows: DataFrame) -> DataFrame:
    """Replay collection run by run over snapshots in fetch order until nothing changes.

    Pages are parsed and extracted once. Run k sees the snapshots fetched
    before the end of the k-th calendar month of fetches; after the last
    month, runs over all snapshots repeat until the source tables are
    unchanged. Each run starts from the previous run's tables: links found
    so far minus stored links, plus stored links with incomplete details,
    form the frontier, and the extracted listings of frontier links are
    upserted. Output: the final source tables of both marketplaces with
    the number of runs that changed them.
    """
    parsed = publish(pages.parse_pages(snapshots), "parsed_pages")
    found_at = materialize(pages.page_links(parsed))
    extracted = publish(pages.extract_listings(parsed), "extracted")
    months = [r["m"] for r in snapshots.select(F.date_trunc("month", "fetched_at").alias("m")).distinct()
              .orderBy("m").collect()]
    table = materialize(col.upsert_listings(col.stored_sequence(normalize_listings(rows))))
    changed_runs = 0
    for k in itertools.count():
        if k < len(months):
            cutoff = F.add_months(F.lit(months[k]), 1)
            found = found_at.where(F.col("fetched_at") < cutoff)
            seen = extracted.where(F.col("fetched_at") < cutoff)
        else:
            found, seen = found_at, extracted
        frontier = col.detail_frontier(found.select("marketplace", "link").distinct(), table)
        incoming = col.incoming_sequence(seen.join(frontier, ["marketplace", "link"], "left_semi"))
        new_table = materialize(col.upsert_listings(as_stored(table), incoming))
        changed = new_table.exceptAll(table).limit(1).count() > 0
        table = new_table
        changed_runs += int(changed)
        if not changed and k >= len(months):
            break
    return table.withColumn("runs", F.lit(changed_runs).cast("int"))
