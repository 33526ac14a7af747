"""Structured Streaming jobs: page extraction, incremental analysis, search.

Each stream reads files arriving in a folder and processes every
micro-batch with ``foreachBatch``. A batch's output goes to a fresh
attempt folder (``batch_id=<n>/attempt=<id>``); once it is complete, a
commit marker names that attempt. Readers see committed attempts only,
and a batch replayed after a crash finds its marker and is skipped, or,
if it never committed, writes a new attempt. With the stream checkpoint
this loses and repeats nothing, and nothing is ever deleted. The result
tables are views over the committed batch outputs.

No watermark is used: deduplication has no time bound and rows with an
invalid time must survive, so late rows are never dropped.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapak import CATALOG_COLUMNS, SOURCE_COLUMNS
from lapak.functions.phones import phone_type
from lapak.functions.text import clean
from lapak.operators import bulk_search, pages, rating
from lapak.operators import catalog as cat
from lapak.operators import labels as lab
from lapak.session import storage_root
from lapak.sources.listings import require_columns


def file_stream(spark: SparkSession, folder: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """Parquet files of a table arriving in ``folder``, as a stream.

    ``name`` is a file name or pattern, or the name of a folder of part files.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    files = spark._jvm.org.apache.hadoop.fs
    table = files.Path(f"{folder}/{name}")
    found = table.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(table)
    if found and found[0].isDirectory():
        return reader.parquet(f"{folder}/{name}")
    return reader.option("pathGlobFilter", name).parquet(folder)


def run_until_caught_up(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (stream.writeStream.foreachBatch(handle).trigger(availableNow=True)
             .option("checkpointLocation", checkpoint).start())
    query.awaitTermination()


def _commits(spark: SparkSession, folder: str) -> DataFrame:
    try:
        return spark.read.schema("attempt string, batch_id bigint").parquet(f"{folder}/_commits")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], "attempt string, batch_id bigint")


def batch_committed(spark: SparkSession, folder: str, batch_id: int) -> bool:
    return _commits(spark, folder).where(F.col("batch_id") == batch_id).limit(1).count() > 0


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's output once: a new attempt folder, then its commit marker."""
    spark = df.sparkSession
    if batch_committed(spark, folder, batch_id):
        return
    attempt = uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(f"{folder}/batch_id={batch_id}/attempt={attempt}")
    marker = spark.createDataFrame([(attempt,)], "attempt string")
    marker.write.mode("errorifexists").parquet(f"{folder}/_commits/batch_id={batch_id}/attempt={attempt}")


def read_batches(spark: SparkSession, folder: str, schema: str, before: int | None = None) -> DataFrame:
    """Committed batch outputs under ``folder`` (optionally only batches before ``before``)."""
    try:
        df = spark.read.schema(f"{schema}, batch_id bigint, attempt string").parquet(folder)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], f"{schema}, batch_id bigint")
    committed = df.join(_commits(spark, folder), ["batch_id", "attempt"], "left_semi").drop("attempt")
    return committed if before is None else committed.where(F.col("batch_id") < before)


# ------------------------------------------------------------- page snapshots

EXTRACT_SCHEMA = ("snapshot_id bigint, marketplace string, link string, title string, price string, "
                  "description string, timestamp string, error string, fetched_at timestamp")


def extract_listings_stream(spark: SparkSession, folder: str, pattern: str, schema, state: str,
                            checkpoint: str, max_files: int | None = None) -> None:
    """Extract listings from page snapshots as they arrive.

    Good rows go to ``<state>/extracted``, failed pages to
    ``<state>/quarantine``; ``latest_listings`` reads the result.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        extracted = pages.extract_listings(batch).select(*[c.split()[0] for c in EXTRACT_SCHEMA.split(", ")])
        write_batch(pages.extracted_rows(extracted), f"{state}/extracted", batch_id)
        write_batch(pages.quarantine_pages(extracted), f"{state}/quarantine", batch_id)

    run_until_caught_up(file_stream(spark, folder, pattern, schema, max_files), handle, checkpoint)


def latest_listings(spark: SparkSession, state: str) -> DataFrame:
    """Per (marketplace, link), the listing from the newest snapshot, whatever the arrival order."""
    rows = read_batches(spark, f"{state}/extracted", EXTRACT_SCHEMA)
    latest = rows.groupBy("marketplace", "link").agg(
        F.max_by(F.struct("snapshot_id", "title", "price", "description", "timestamp"),
                 F.struct("fetched_at", "snapshot_id")).alias("r"))
    return latest.select("marketplace", "link", "r.snapshot_id", "r.title", "r.price", "r.description",
                         "r.timestamp")


# ------------------------------------------------------------------- search

ANSWER_SCHEMA = "request_id bigint, valid boolean, total bigint, has_more boolean, position bigint, link string"


def search_request_stream(spark: SparkSession, folder: str, pattern: str, schema, catalog: DataFrame, state: str,
                          checkpoint: str, max_files: int | None = None) -> None:
    """Answer search requests as they arrive; answers go to ``<state>/answers``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(bulk_search.answer_requests(batch, catalog), f"{state}/answers", batch_id)

    run_until_caught_up(file_stream(spark, folder, pattern, schema, max_files), handle, checkpoint)


def answered_requests(spark: SparkSession, state: str) -> DataFrame:
    return read_batches(spark, f"{state}/answers", ANSWER_SCHEMA).drop("batch_id")


# ------------------------------------------------------------------ analysis

ADDED_SCHEMA = "source string, line_no bigint, " + ", ".join(f"{c} string" for c in CATALOG_COLUMNS if c != "source")


def analyze_stream(spark: SparkSession, folder: str, pattern: str, schema, catalog: DataFrame,
                   phone_labels: DataFrame, phrases: DataFrame, state: str, checkpoint: str,
                   max_files: int | None = None) -> None:
    """Incremental analysis over source rows arriving as a stream.

    Each micro-batch adds the new links it brings (phone type from the
    registry grown in order of first appearance, rubric rating) to
    ``<state>/added``. A link already in the stored catalog or added by an
    earlier batch is never rated again.
    """
    stored = cat.conform_catalog(catalog)
    registry = lab.label_registry(phone_labels)
    rubric = rating.Rubric(phrases)
    stored_cands = lab.catalog_candidates(lab.catalog_proposals(stored))

    def handle(batch: DataFrame, batch_id: int) -> None:
        src = batch.where(F.col("file_name").endswith(".csv"))
        require_columns(src)
        cleaned = src.select(F.col("file_name").alias("source"), F.col("line_no").cast("bigint"),
                             *[clean(c).alias(c) for c in SOURCE_COLUMNS])
        added = read_batches(spark, f"{state}/added", ADDED_SCHEMA, before=batch_id)
        known = stored.select("link").unionByName(added.select("link"))
        fresh = cat.new_listings(cleaned, known).withColumn("_proposed", phone_type(F.col("title")))
        earlier = added.select(
            F.struct(F.lit(2).alias("p"), F.col("batch_id").alias("a"), F.col("source").alias("b"),
                     F.col("line_no").alias("c")).alias("order"), F.col("phone_type").alias("label"))
        now = fresh.select(
            F.struct(F.lit(3).alias("p"), F.lit(batch_id).cast("bigint").alias("a"), F.col("source").alias("b"),
                     F.col("line_no").alias("c")).alias("order"),
            F.when(clean("_proposed") == "", F.lit("Unknown")).otherwise(clean("_proposed")).alias("label"))
        grown = lab.grow_registry(registry, stored_cands, earlier, now)
        typed = lab.resolve(fresh, "_proposed", grown).drop("_proposed")
        rated = rubric.apply(typed)
        write_batch(rated.select("source", "line_no", *[c for c in CATALOG_COLUMNS if c != "source"]),
                    f"{state}/added", batch_id)
        # The batch's last known price per link, for repairing stored rows.
        write_batch(cat.latest_price_rows(cleaned), f"{state}/prices", batch_id)

    run_until_caught_up(file_stream(spark, folder, pattern, schema, max_files), handle, checkpoint)


PRICE_SCHEMA = "link string, source string, line_no bigint, price string"


def streamed_catalog(spark: SparkSession, catalog: DataFrame, phone_labels: DataFrame, state: str) -> DataFrame:
    """The stored catalog, repaired, plus every streamed addition, in catalog order.

    Stored rows get the same repairs as in a batch run: blank phone types
    from the title, labels respelled to the registry, blank prices filled
    from the latest price seen in the streamed sources. Additions keep their
    arrival order among themselves: batch, then file name, then line.
    """
    stored = cat.conform_catalog(catalog)
    fixed, _ = lab.backfill_phone_types(stored, lab.label_registry(phone_labels))
    prices = read_batches(spark, f"{state}/prices", PRICE_SCHEMA).drop("batch_id")
    latest = prices.groupBy("link").agg(F.max(F.struct("source", "line_no", "price")).alias("r")).select(
        "link", F.col("r.price").alias("price"))
    repaired = cat.fill_prices(fixed, latest)
    added = read_batches(spark, f"{state}/added", ADDED_SCHEMA)
    arrival = F.concat(F.lpad(F.col("batch_id").cast("string"), 20, "0"), F.lit("/"), F.col("source"))
    new_rows = added.select("line_no", *CATALOG_COLUMNS, arrival.alias("arrival"))
    of_stored, of_new = cat.catalog_order(repaired, new_rows, "arrival")
    columns = ["position", *CATALOG_COLUMNS]
    return cat.at_positions(repaired, of_stored).select(columns).unionByName(cat.at_positions(new_rows, of_new).select(columns))


def stream_state(spark: SparkSession, name: str, folder: str) -> tuple[str, str]:
    """The (state folder, checkpoint folder) of a job over ``folder``: the same ones at each start, so it resumes."""
    base = f"{storage_root(spark)}/streams/{name}/{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
    return f"{base}/state", f"{base}/checkpoint"
