"""Ready-to-run jobs over a folder of tables.

Each job takes a ``SparkSession`` and the folder that holds the Parquet
tables (``<folder>/<table>.parquet``), runs one piece of the catalog's data
work over the whole tables and returns the result as a DataFrame. Jobs that
publish (a new catalog version, a link list, an export) write under the
session's shared storage folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapak.functions.phones import phone_type as phone_type_of
from lapak.functions.times import parse_event_time
from lapak.functions.urls import with_canonical
from lapak.operators import catalog as cat
from lapak.operators import bulk_search, classifier, collection, insights, labels, market, pages, profiles, rating, search, text_index
from lapak.plans import analyze as analyze_plan
from lapak.plans import collect as collect_plan
from lapak.session import new_version_dir, publish
from lapak.sources import exports, imports
from lapak.streaming import streams
from lapak.sources import tables
from lapak.sources.files import DatasetNotFoundError
from lapak.sources.listings import normalize_listings as _normalize
from lapak.sources.listings import scan_sources as _scan


def _cleaned(spark: SparkSession, folder: str) -> DataFrame:
    return _scan(tables.listing_rows(spark, folder))


# ------------------------------------------------------------------ catalog

def conform_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Stored catalog rows upgraded to the nine catalog columns."""
    return cat.conform_catalog(tables.catalog_rows(spark, folder))


def known_links(spark: SparkSession, folder: str) -> DataFrame:
    """Listing identities already in the catalog."""
    return cat.known_links(tables.catalog_rows(spark, folder))


def scan_sources(spark: SparkSession, folder: str) -> DataFrame:
    """All source files as one table of cleaned rows."""
    return _cleaned(spark, folder)


def normalize_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows with canonical links; market_a prices unavailable."""
    return _normalize(tables.listing_rows(spark, folder))


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """First source row per link, by file name and line order."""
    return cat.dedup_keep_first(_cleaned(spark, folder))


def new_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows for links the catalog does not hold yet."""
    return cat.new_listings(_cleaned(spark, folder), tables.catalog_rows(spark, folder))


def latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Last non-blank price per link, in scan order."""
    return cat.latest_prices(_cleaned(spark, folder))


def refresh_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Blank catalog prices filled from the latest source prices."""
    out = cat.refresh_prices(tables.catalog_rows(spark, folder), _cleaned(spark, folder))
    return out.select("seq", F.coalesce("link", F.lit("")).alias("link"), "price", "updated")


def sort_chronological(spark: SparkSession, folder: str) -> DataFrame:
    """Position of every stored row in collection-time order."""
    return cat.sort_chronological(tables.catalog_rows(spark, folder))


def order_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the stored catalog is already in time order."""
    return cat.order_check(tables.catalog_rows(spark, folder))


def append_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Combined order of stored and new rows; written as a new catalog version when anything is new."""
    out = cat.append_catalog(tables.catalog_rows(spark, folder), _cleaned(spark, folder))
    if out.where(F.col("origin") == "new").limit(1).count():
        out = publish(out, "appended_catalog")
    new = F.col("origin") == "new"
    return out.select("position", "origin", "seq", F.when(new, F.col("source")).alias("source"), "line_no", "link")


# ------------------------------------------------------------------- search

def search_catalog(spark: SparkSession, folder: str, source=None, condition_rating=None,
                   query="cracked", limit=50, offset=0) -> DataFrame:
    """One catalog search call (by default: 'cracked', first 50 matches)."""
    out = search.search_catalog(tables.catalog_rows(spark, folder), source, condition_rating, query, limit, offset)
    return out.select("position", "seq", "link", "title", "source", "condition_rating", "total", "has_more")


def search_text_index(spark: SparkSession, folder: str, source=None, condition_rating=None,
                      query="cracked", limit=50, offset=0, index: str | None = None) -> DataFrame:
    """The same search through a stored text index: give the path of an ``index``, or a new one is written."""
    if index is None:
        index = new_version_dir(spark, "text_index")
        text_index.write_text_index(tables.catalog_rows(spark, folder), index)
    out = text_index.search_index(spark, index, source, condition_rating, query, limit, offset)
    return out.select("position", "seq", "link", "title", "source", "condition_rating", "total", "has_more")


def serve_search_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored search request answered against the catalog."""
    return bulk_search.answer_requests(tables.search_requests(spark, folder), tables.catalog_rows(spark, folder))


def listing_by_link(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog lookups for every link that appears in the source rows."""
    links = tables.listing_rows(spark, folder).where(F.col("link").isNotNull()).select("link")
    return search.listing_by_link(tables.catalog_rows(spark, folder), links)


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Filter values offered for source and condition rating."""
    return search.distinct_values(tables.catalog_rows(spark, folder))


def catalog_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of the catalog."""
    try:
        catalog = tables.catalog_rows(spark, folder)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            raise DatasetNotFoundError(f"no catalog in {folder}") from err
        raise
    return search.catalog_metadata(cat.conform_catalog(catalog))


# ------------------------------------------------------------------- labels

def _registry(spark: SparkSession, folder: str) -> DataFrame:
    return labels.label_registry(tables.phone_labels(spark, folder))


def label_registry(spark: SparkSession, folder: str) -> DataFrame:
    """The stored label registry, one spelling per key."""
    return _registry(spark, folder)


def label_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Matching key of every label in use."""
    used = tables.phone_labels(spark, folder).select("label").unionByName(
        tables.catalog_rows(spark, folder).where(F.col("phone_type").isNotNull()).select(F.col("phone_type").alias("label"))
    )
    return labels.label_keys(used)


def extract_phone_types(spark: SparkSession, folder: str) -> DataFrame:
    """Phone type recognized in every distinct source title."""
    return labels.extract_phone_types(tables.listing_rows(spark, folder))


def backfill_phone_types(spark: SparkSession, folder: str) -> DataFrame:
    """Repaired stored phone types."""
    fixed, _ = labels.backfill_phone_types(tables.catalog_rows(spark, folder), _registry(spark, folder))
    return fixed.select("seq", "phone_type", "changed")


def _grown_registry(spark: SparkSession, folder: str):
    catalog = tables.catalog_rows(spark, folder)
    fresh = cat.new_listings(_cleaned(spark, folder), catalog)
    props = labels.catalog_proposals(catalog)
    grown = labels.grow_registry(_registry(spark, folder), labels.catalog_candidates(props),
                                 labels.new_row_candidates(fresh))
    return grown, fresh


def grow_label_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Registry grown by stored and new listings."""
    grown, _ = _grown_registry(spark, folder)
    return grown


def resolve_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Registered phone type of each new listing."""
    grown, fresh = _grown_registry(spark, folder)
    proposed = fresh.select("link", phone_type_of(F.col("title")).alias("proposed"))
    return labels.resolve(proposed, "proposed", grown).select("link", "phone_type")


def phone_type_condition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Listings and distinct links per repaired phone type and rating."""
    return insights.phone_type_condition_counts(tables.catalog_rows(spark, folder), _registry(spark, folder))


def price_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Typical asking price per repaired phone type and condition rating."""
    return market.price_by_model(tables.catalog_rows(spark, folder), _cleaned(spark, folder), _registry(spark, folder))


def listing_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each catalog listing's page is still online."""
    return market.listing_availability(tables.catalog_rows(spark, folder), tables.page_snapshots(spark, folder))


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each listing's asking prices over time, one row per period."""
    return market.price_history(_normalize(tables.listing_rows(spark, folder), "arrived_at"))


def price_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Typical asking price of each phone model, month by month."""
    return market.price_trend(_normalize(tables.listing_rows(spark, folder), "arrived_at"))


def compare_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Each available listing's asking price against those of the same model and condition."""
    return market.compare_offers(tables.catalog_rows(spark, folder), _cleaned(spark, folder), _registry(spark, folder),
                                 tables.page_snapshots(spark, folder))


# ------------------------------------------------------------------- rating

def _phrases(spark: SparkSession, folder: str) -> DataFrame:
    return tables.condition_phrases(spark, folder)


def rate_by_rubric(spark: SparkSession, folder: str) -> DataFrame:
    """Rubric rating of each new listing."""
    fresh = cat.new_listings(_cleaned(spark, folder), tables.catalog_rows(spark, folder))
    return rating.rate_by_rubric(fresh, _phrases(spark, folder)).select("link", "condition_rating", "condition_reason")


def rating_batches(spark: SparkSession, folder: str) -> DataFrame:
    """New listings cut into rater batches of 20."""
    fresh = cat.new_listings(_cleaned(spark, folder), tables.catalog_rows(spark, folder))
    return rating.rating_batches(fresh)


def rating_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """One rater prompt per batch."""
    fresh = cat.new_listings(_cleaned(spark, folder), tables.catalog_rows(spark, folder))
    return rating.rating_prompts(rating.rating_batches(fresh)).select("batch_no", "prompt", "row_count")


def parse_rating_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ratings from stored rater replies."""
    return rating.parse_rating_responses(tables.rating_exchanges(spark, folder))


def attach_ratings(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Ratings of the batches that rated every row, stored before use; ``strict`` then raises if any batch failed."""
    accepted, failures = rating.attach_ratings(tables.rating_exchanges(spark, folder))
    stored = publish(accepted, "accepted_ratings")
    if strict:
        rating.require_complete(failures)
    return stored


def rating_batch_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Rater batches that cannot be used, with the row ids left unrated."""
    _, failures = rating.attach_ratings(tables.rating_exchanges(spark, folder))
    return failures


def rate_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """New listings rated in batches by a user-supplied rater (here: the rubric as a batch rater)."""
    fresh = cat.new_listings(_cleaned(spark, folder), tables.catalog_rows(spark, folder))
    return rating.rate_conditions(fresh, rating.rubric_rater(_phrases(spark, folder)))


def rubric_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ratings against rubric ratings of the same descriptions."""
    return insights.rubric_agreement(tables.catalog_rows(spark, folder), _phrases(spark, folder))


# --------------------------------------------------------------- collection

def canonical_id_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical market_a form of every distinct raw source link."""
    return collection.canonical_urls(tables.listing_rows(spark, folder), "market_a")


def canonical_path_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical pasar_b form of every distinct raw source link."""
    return collection.canonical_urls(tables.listing_rows(spark, folder), "pasar_b")


def scan_links(spark: SparkSession, folder: str) -> DataFrame:
    """Stored link lists as sets of canonical links."""
    return collection.scan_links(tables.link_files(spark, folder))


def discover_links(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical item links on stored search pages."""
    return pages.discover_links(tables.page_snapshots(spark, folder))


def merge_links(spark: SparkSession, folder: str) -> DataFrame:
    """Stored link lists merged with discovered links; the new lists are written."""
    merged = collection.merge_links(scan_links(spark, folder), discover_links(spark, folder))
    merged = publish(merged, "merged_links")
    collect_plan.write_link_lists(merged)
    return merged


def dedup_keep_last(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and canonical link, the last row's values at the first row's position."""
    return collection.dedup_keep_last(_normalize(tables.listing_rows(spark, folder)))


def migrate_source(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy source files rewritten as canonical, deduplicated tables."""
    return collect_plan.migrate_legacy(tables.listing_rows(spark, folder))


def _source_table(spark: SparkSession, folder: str) -> DataFrame:
    return collection.upsert_listings(collection.stored_sequence(_normalize(tables.listing_rows(spark, folder))))


def _extracted(spark: SparkSession, folder: str) -> DataFrame:
    return pages.extract_listings(tables.page_snapshots(spark, folder))


def upsert_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Source tables after applying every extracted listing; written as a new version."""
    stored = collection.stored_sequence(_normalize(tables.listing_rows(spark, folder)))
    incoming = collection.incoming_sequence(_extracted(spark, folder))
    return publish(collection.upsert_listings(stored, incoming), "source_tables")


def incomplete_details(spark: SparkSession, folder: str) -> DataFrame:
    """market_a links to fetch again for a blank title or description."""
    return collection.incomplete_details(_source_table(spark, folder))


def truncated_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """pasar_b links to fetch again for a blank or cut-off description."""
    return collection.truncated_descriptions(_source_table(spark, folder))


def detail_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """Detail pages to fetch: new links plus incomplete stored ones."""
    return collection.detail_frontier(discover_links(spark, folder), _source_table(spark, folder))


def collect_by_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Newest listings of the marketplaces in the profile table; pages without one are stored with the reason."""
    snapshots, settings = (tables.read_table(spark, folder, name) for name in ("profile_snapshots", "marketplace_profiles"))
    found = profiles.profile_pages(snapshots, settings)
    publish(found.where("error is not null"), "rejected_profile_pages")
    return publish(profiles.collect_by_profile(found, snapshots, settings), "profile_listings")


def import_source_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw delimited files as listing rows, stored for later runs; a rejected file is a row with its missing columns."""
    return publish(imports.import_files(tables.read_table(spark, folder, "source_files")), "imported_listings")


# -------------------------------------------------------------------- pages

def extract_listings(spark: SparkSession, folder: str) -> DataFrame:
    """One listing row or error per stored detail page."""
    return _extracted(spark, folder).drop("fetched_at")


def _extracted_for(spark: SparkSession, folder: str, marketplace: str) -> DataFrame:
    snaps = tables.page_snapshots(spark, folder).where(
        (F.col("marketplace") == marketplace) & (F.col("http_status") == 200) & F.col("html").isNotNull())
    return pages.extract_listings(snaps).select(
        "snapshot_id", "link", "title", "price", "description", "timestamp", "error")


def extract_listings_market_a(spark: SparkSession, folder: str) -> DataFrame:
    """Title and full description of each stored market_a detail page."""
    return _extracted_for(spark, folder, "market_a")


def extract_listings_pasar_b(spark: SparkSession, folder: str) -> DataFrame:
    """Title, price and full description of each stored pasar_b detail page."""
    return _extracted_for(spark, folder, "pasar_b")


def quarantine_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Detail pages that yield no listing, written apart with their error."""
    return publish(pages.quarantine_pages(_extracted(spark, folder)), "quarantined_pages")


def stamp_collected_at(spark: SparkSession, folder: str) -> DataFrame:
    """Collection timestamp text of every snapshot."""
    return pages.stamp_pages(tables.page_snapshots(spark, folder))


def parse_event_times(spark: SparkSession, folder: str) -> DataFrame:
    """UTC instant of every distinct timestamp text in the sources."""
    ts = tables.listing_rows(spark, folder).select("timestamp").where(F.col("timestamp").isNotNull()).distinct()
    return ts.select("timestamp", parse_event_time(F.col("timestamp")).alias("event_time"))


# -------------------------------------------------------------- run reports

def analysis_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counts one analysis run reports."""
    return analyze_plan.analysis_counts(tables.catalog_rows(spark, folder), _cleaned(spark, folder),
                                        _registry(spark, folder))


def collection_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counts one collection run reports, per marketplace."""
    return collect_plan.collection_counts(tables.page_snapshots(spark, folder), tables.link_files(spark, folder),
                                          tables.listing_rows(spark, folder))


# ------------------------------------------------------------------- plans

def analyze_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One incremental analysis run; the published catalog."""
    run = analyze_plan.analyze_catalog(tables.catalog_rows(spark, folder), _cleaned(spark, folder),
                                       tables.phone_labels(spark, folder), _phrases(spark, folder))
    return run.catalog.drop("run")


def analyze_with_rater(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog after as many runs as it takes until a rater that sometimes fails has nothing left to add.

    The rater's answers are the stored replies, one after the other.
    """
    return analyze_plan.analyze_with_rater(
        tables.catalog_rows(spark, folder), _cleaned(spark, folder), tables.phone_labels(spark, folder),
        rating.replaying(tables.rating_exchanges(spark, folder)))


def analyze_imported_files(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog after a run over the source files, and one more once raw files were imported.

    The second run starts from what the first one published. Files that can't
    be imported are stored in ``rejected_files``.
    """
    analyze_catalog(spark, folder)
    imported = import_source_files(spark, folder)
    publish(imports.rejected_files(imported), "rejected_files")
    cleaned = _cleaned(spark, folder).unionByName(imports.imported_sources(imported))
    return analyze_plan.continue_analysis(spark, cleaned, _phrases(spark, folder)).catalog


def collect_marketplace(spark: SparkSession, folder: str, marketplace: str = "pasar_b") -> DataFrame:
    """One collection run for one marketplace; its source table afterwards."""
    run = collect_plan.collect_marketplace(tables.page_snapshots(spark, folder), tables.link_files(spark, folder),
                                           tables.listing_rows(spark, folder), marketplace)
    return run.source_table


def collect_and_analyze(spark: SparkSession, folder: str) -> DataFrame:
    """Collection for both marketplaces, then analysis; the published catalog."""
    run = collect_plan.collect_and_analyze(
        tables.page_snapshots(spark, folder), tables.link_files(spark, folder), tables.listing_rows(spark, folder),
        tables.catalog_rows(spark, folder), tables.phone_labels(spark, folder), _phrases(spark, folder))
    return run.catalog.drop("run")


def settle_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Where blank prices settle when the analysis repeats."""
    return analyze_plan.settle_prices(tables.catalog_rows(spark, folder), _cleaned(spark, folder))


def settle_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Source tables after replaying collection run by run until they stop changing."""
    return collect_plan.settle_collection(tables.page_snapshots(spark, folder), tables.link_files(spark, folder),
                                          tables.listing_rows(spark, folder))


# ------------------------------------------------------------------- export

def delimited_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Source files written as pipe-delimited text and read back by header name."""
    return exports.delimited_round_trip(tables.listing_rows(spark, folder))


def export_catalog_grid(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog as a spreadsheet grid, header first."""
    return exports.export_grid(tables.catalog_rows(spark, folder))


def export_catalog_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog exported as pipe-delimited text and read back."""
    return exports.export_delimited(tables.catalog_rows(spark, folder))


# ------------------------------------------------------------------ reports

def listings_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog listings per UTC day and marketplace."""
    return insights.listings_per_day(tables.catalog_rows(spark, folder))


def approx_distinct_links_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and estimated distinct links per source file."""
    return insights.approx_distinct_links_per_source(tables.listing_rows(spark, folder))


def approx_popular_queries(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent search terms."""
    return insights.popular_queries(tables.search_requests(spark, folder))


def duplicate_content_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Links sharing the same title and description."""
    return insights.duplicate_content_listings(tables.catalog_rows(spark, folder))


def near_duplicate_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of nearly identical descriptions across links and marketplaces."""
    catalog = tables.catalog_rows(spark, folder).select(
        "link", F.when(F.col("source").startswith("market_a"), "market_a").otherwise("pasar_b").alias("marketplace"),
        "description")
    fresh = cat.new_listings(_cleaned(spark, folder), tables.catalog_rows(spark, folder)).select(
        "link", F.when(F.col("source").startswith("market_a"), "market_a").otherwise("pasar_b").alias("marketplace"),
        "description")
    return insights.near_duplicate_listings(catalog.unionByName(fresh))


def learn_condition_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings from a classifier trained on the catalog: held-out rows and new listings."""
    catalog = tables.catalog_rows(spark, folder)
    model, held = classifier.train_condition_model(catalog)
    report = spark.createDataFrame([(model.accuracy, model.majority_share)], "accuracy double, majority_share double")
    publish(report, "condition_model_accuracy")
    fresh = cat.new_listings(_cleaned(spark, folder), catalog)
    new = classifier.rate_with_model(model, fresh)
    held_out = held.select(F.lit("held_out").alias("origin"), F.col("seq").cast("bigint").alias("seq"), "link",
                           F.col("predicted").alias("condition_rating"))
    return held_out.unionByName(new.select(F.lit("new").alias("origin"), F.lit(None).cast("bigint").alias("seq"), "link",
                                           "condition_rating"))


# ---------------------------------------------------------------- streaming

def extract_listings_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Latest listing per link from page snapshots read as a stream."""
    state, checkpoint = streams.stream_state(spark, "extract_listings", folder)
    schema = tables.page_snapshots(spark, folder).schema
    streams.extract_listings_stream(spark, folder, "page_snapshots.parquet", schema, state, checkpoint)
    return streams.latest_listings(spark, state)


def search_request_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Search requests read as a stream, each answered once."""
    state, checkpoint = streams.stream_state(spark, "search_requests", folder)
    schema = tables.search_requests(spark, folder).schema
    streams.search_request_stream(spark, folder, "search_requests.parquet", schema,
                                  tables.catalog_rows(spark, folder), state, checkpoint)
    return streams.answered_requests(spark, state)


def analyze_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Incremental analysis over source rows read as a stream; the resulting catalog."""
    state, checkpoint = streams.stream_state(spark, "analysis", folder)
    schema = tables.listing_rows(spark, folder).schema
    catalog = tables.catalog_rows(spark, folder)
    streams.analyze_stream(spark, folder, "listing_rows.parquet", schema, catalog,
                           tables.phone_labels(spark, folder), _phrases(spark, folder), state, checkpoint)
    return streams.streamed_catalog(spark, catalog, tables.phone_labels(spark, folder), state)


# ------------------------------------------------------------------ flagship

def earliest_good_listings(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The earliest ``k`` distinct listings the rubric rates Good, with their phone model.

    Source rows are cleaned, given their marketplace's canonical link (rows
    without one are dropped), reduced to the first row per link, typed and
    rated, then the top ``k`` by collection time (undated last, then scan
    order) are returned with their position.
    """
    cleaned = _cleaned(spark, folder)
    market = F.when(F.col("source").startswith("market_a"), F.lit("market_a")).otherwise(F.lit("pasar_b"))
    canon = with_canonical(cleaned.withColumn("_market", market), "link", "_market").where(
        F.col("link").isNotNull()).drop("_market")
    first = cat.dedup_keep_first(canon)
    rated = rating.rate_by_rubric(first, _phrases(spark, folder)).where(F.col("condition_rating") == "Good")
    timed = rated.withColumn("event_time", parse_event_time(F.col("timestamp")))
    order = [F.col("event_time").asc_nulls_last(), F.col("source").asc(), F.col("line_no").asc()]
    top = timed.orderBy(*order).limit(k)
    # At most k rows remain, so numbering them in one task is cheap.
    pos = F.row_number().over(Window.orderBy(*order)) - 1
    return top.select(pos.cast("bigint").alias("position"), "link", phone_type_of(F.col("title")).alias("phone_type"),
                      "condition_reason", "timestamp", "event_time", "source", "line_no")
