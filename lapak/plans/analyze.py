"""Incremental analysis: repair stored rows, enrich new ones, publish the catalog.

One run, in order:

1. upgrade the stored catalog to the nine columns (a catalog without a
   link column is refused before anything is rated);
2. find new listings (first source row of each link the catalog lacks);
3. grow the label registry (registry, then catalog, then new rows) and
   save it before the catalog;
4. give new rows their phone type and a condition rating (the rubric by
   default, or a user-supplied batch rater);
5. work out, on narrow rows, each stored row's repairs (blank phone types
   from the title, other labels respelled to the registry, blank prices from
   the sources) and every row's position in time order;
6. publish the catalog, stored rows first on time ties, as a new version,
   and the run counts. Full rows meet their repairs in a single join.

Stored ratings never change, and a second run over the same sources adds
nothing: every new link is in the published catalog. A run can start from the
version that the last one published (``published_catalog``), also when that
was another process.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapak import CATALOG_COLUMNS
from lapak.functions.phones import phone_type
from lapak.functions.text import blank, clean
from lapak.operators import catalog as cat
from lapak.operators import labels as lab
from lapak.operators import rating
from lapak.session import latest_version, materialize, publish

#: Gives new listings their condition_rating and condition_reason; those it leaves out wait for the next run.
Rate = Callable[[DataFrame], DataFrame]


@dataclass
class AnalysisRun:
    catalog: DataFrame
    registry: DataFrame
    counts: DataFrame
    new_listings: DataFrame


@dataclass
class Sources:
    """What a run takes from the source rows: each link's first row and latest price, and the number of rows."""

    first: DataFrame
    prices: DataFrame
    rows: int


def read_sources(cleaned: DataFrame) -> Sources:
    return Sources(cat.dedup_keep_first(cleaned), cat.latest_prices(cleaned), cleaned.count())


def run_counts(spark, **counts: int) -> DataFrame:
    """A one-row DataFrame of named counts.

    They are constants of the plan: a local list would be read by Python workers
    of its own, which then stay beside those of the other steps.
    """
    return spark.range(0, 1, numPartitions=1).select(*[F.lit(int(n)).cast("bigint").alias(name) for name, n in counts.items()])


def analysis_counts(catalog: DataFrame, cleaned: DataFrame, registry: DataFrame, batch_size: int = 20) -> DataFrame:
    """source_rows, known_links, new_rows, backfilled, repriced and batches of one run."""
    stored = cat.conform_catalog(catalog)
    fixed, _ = lab.backfill_phone_types(stored, registry)
    priced = cat.refresh_prices(stored, cleaned)
    new_rows = cat.new_listings(cleaned, stored).count()
    return run_counts(
        catalog.sparkSession,
        source_rows=cleaned.count(),
        known_links=cat.known_links(stored).count(),
        new_rows=new_rows,
        backfilled=fixed.where("changed").count(),
        repriced=priced.where("updated").count(),
        batches=-(-new_rows // batch_size),
    )


def _repairs(stored: DataFrame, latest_prices: DataFrame, registry: DataFrame, positions: DataFrame) -> DataFrame:
    """Per stored row: seq, position, the repaired phone_type, and the latest price where its own is blank."""
    old = clean("phone_type")
    labels = stored.select("seq", old.alias("old_label"), F.when(old == "", phone_type(F.col("title"))).otherwise(old).alias("proposed"))
    typed = lab.resolve(labels, "proposed", registry).select(
        "seq", "phone_type", (F.col("phone_type") != F.col("old_label")).alias("relabelled"))
    unpriced = stored.where(blank("price")).select("seq", clean("link").alias("link"))
    prices = unpriced.join(latest_prices, "link").select("seq", F.col("price").alias("latest_price"))
    return typed.join(prices, "seq", "left").join(positions, "seq")


def run_analysis(catalog: DataFrame, sources: Sources, registry: DataFrame, rate: Rate, run: int = 1,
                 batch_size: int = 20) -> AnalysisRun:
    """One analysis run over source rows, as ``read_sources`` gives them.

    ``catalog`` may have a ``run`` column, which tells the run that added each
    row; without one its rows count as added by run 0. ``registry`` has the
    columns of ``label_registry``. The run counts come from the stored tables.
    """
    spark = catalog.sparkSession
    added_by = F.col("run") if "run" in catalog.columns else F.lit(0)
    stored = cat.conform_catalog(catalog.withColumn("run", added_by.cast("int")), keep=["seq", "run"])

    known = materialize(cat.known_links(stored))
    # New listings are read once and kept: several steps below use them.
    fresh = publish(sources.first.join(known, "link", "left_anti").withColumn(
        "proposed", phone_type(F.col("title"))), "new_listings")
    grown = lab.grow_registry(registry, lab.catalog_candidates(lab.catalog_proposals(stored)),
                              lab.new_row_candidates(fresh, F.col("proposed")))
    # The registry is saved before the catalog: a spare label is harmless,
    # a catalog label missing from the registry is not.
    grown = publish(grown, "label_registry")
    typed = lab.resolve(fresh.select("link", "proposed"), "proposed", grown).select("link", "phone_type")
    rated = publish(rate(fresh.drop("proposed")).join(typed, "link"), "rated_listings")

    of_stored, of_new = cat.catalog_order(stored, rated)
    repairs = _repairs(stored, sources.prices, grown, of_stored)
    repriced = F.col("latest_price").isNotNull()
    kept = stored.drop("phone_type").join(repairs.hint("shuffle_hash"), "seq").withColumn(
        "price", F.coalesce("latest_price", "price")).select(
        "position", *CATALOG_COLUMNS, "run", "relabelled", repriced.alias("repriced"))
    no = F.lit(False)
    out = publish(kept.unionByName(cat.at_positions(rated, of_new).select(
        "position", *CATALOG_COLUMNS, F.lit(run).cast("int").alias("run"), no.alias("relabelled"), no.alias("repriced"))), "catalog")

    counted = out.agg(F.count_if("relabelled").alias("backfilled"), F.count_if("repriced").alias("repriced")).first()
    counts = publish(run_counts(
        spark, run=run, source_rows=sources.rows, known_links=known.count(), new_rows=rated.count(),
        backfilled=counted["backfilled"], repriced=counted["repriced"], batches=-(-fresh.count() // batch_size),
    ), "analysis_runs")
    return AnalysisRun(out.drop("relabelled", "repriced"), grown, counts, fresh.drop("proposed"))


def analyze_catalog(catalog: DataFrame, cleaned: DataFrame, phone_labels: DataFrame, phrases: DataFrame,
                    rater: rating.Rater | None = None, batch_size: int = 20, run: int = 1) -> AnalysisRun:
    """One incremental analysis run, rated by the rubric or by a user's ``rater``.

    If the rater leaves batches incomplete, the run publishes all others and
    then raises an error that names them.
    """
    registry = lab.label_registry(phone_labels)
    if rater is None:
        return run_analysis(catalog, read_sources(cleaned), registry, lambda rows: rating.rate_by_rubric(rows, phrases), run, batch_size)
    failures = []

    def rate(rows: DataFrame) -> DataFrame:
        ratings, failed = rating.rate_batches(rows, rating.asking(rater), batch_size)
        failures.append(failed)
        return rows.join(ratings, "link")

    done = run_analysis(catalog, read_sources(cleaned), registry, rate, run, batch_size)
    rating.require_complete(failures[0])
    return done


def published_catalog(spark: SparkSession) -> DataFrame | None:
    """The catalog that the last analysis run published, to start the next run from; None before the first."""
    latest = latest_version(spark, "catalog")
    return None if latest is None else latest.withColumnRenamed("position", "seq").drop("relabelled", "repriced")


# ------------------------------------------------------------ runs that continue

def analyze_with_rater(catalog: DataFrame, cleaned: DataFrame, phone_labels: DataFrame, ask: rating.Ask,
                       batch_size: int = 20, most_runs: int | None = None) -> DataFrame:
    """Repeat the analysis with a rater that may fail, until a run adds no listing; the last catalog.

    Every run starts from the catalog last published and asks only for
    listings that have no published rating yet: those of complete batches join
    the catalog, the others wait for the next run. ``rater_ledger`` keeps, run
    by run, how many calls were made, so that numbering goes on, and
    ``failed_batches`` names the batches each run could not use, with their
    listings. ``most_runs`` ends earlier; ``continue_with_rater`` takes up from
    there, in this process or another one.
    """
    return _runs_with_rater(catalog, cleaned, lab.label_registry(phone_labels), ask, batch_size, most_runs, 1, 0)


def continue_with_rater(spark: SparkSession, cleaned: DataFrame, ask: rating.Ask, batch_size: int = 20,
                        most_runs: int | None = None) -> DataFrame:
    """Go on from the newest published catalog, label registry and rater ledger."""
    catalog, registry, ledger = published_catalog(spark), latest_version(spark, "label_registry"), latest_version(spark, "rater_ledger")
    if catalog is None or registry is None or ledger is None:
        raise FileNotFoundError("no analysis with a rater was published yet")
    last = ledger.first()
    return _runs_with_rater(catalog, cleaned, registry, ask, batch_size, most_runs, last["run"] + 1, last["next_call"])


def _runs_with_rater(catalog, cleaned, registry, ask, batch_size, most_runs, run, call) -> DataFrame:
    spark, first = catalog.sparkSession, run
    # The source rows are read for the first run alone: later ones start from the listings that it found new.
    sources = read_sources(cleaned)
    sources.prices = materialize(sources.prices)
    while True:
        calls = 0

        def rate(rows: DataFrame) -> DataFrame:
            nonlocal calls
            calls = -(-rows.count() // batch_size)
            ratings, failed = rating.rate_batches(rows, ask, batch_size, call)
            publish(failed.withColumn("run", F.lit(run)), "failed_batches")
            return rows.join(ratings, "link")

        done = run_analysis(catalog, sources, registry, rate, run, batch_size)
        sources.first = done.new_listings
        added = done.counts.first()["new_rows"]
        call += calls
        publish(run_counts(spark, run=run, next_call=call, added=added).withColumn("run", F.col("run").cast("int")), "rater_ledger")
        if not added or most_runs and run - first + 1 >= most_runs:
            return done.catalog
        catalog, registry, run = published_catalog(spark), done.registry, run + 1


def continue_analysis(spark: SparkSession, cleaned: DataFrame, phrases: DataFrame) -> AnalysisRun:
    """One run with the rubric that starts from the newest published catalog and label registry."""
    catalog, registry, counts = (published_catalog(spark), *(latest_version(spark, t) for t in ("label_registry", "analysis_runs")))
    if catalog is None or registry is None or counts is None:
        raise FileNotFoundError("no catalog was published yet")
    return run_analysis(catalog, read_sources(cleaned), registry, lambda rows: rating.rate_by_rubric(rows, phrases), counts.first()["run"] + 1)


def settle_prices(catalog: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Repeat price filling and appending until a round changes nothing.

    Each round fills blank prices from the latest source prices, then adds
    the first source row of each link not yet in the catalog. Output: one
    row per stripped link with the price of its earliest row and the number
    of rounds that changed anything. Each round's state is checkpointed, so
    the loop's lineage stays one round long.
    """
    # A blank link is a key like any other here.
    prices = materialize(cleaned.where("price <> ''").groupBy(F.col("link").alias("key")).agg(
        F.max(F.struct("source", "line_no", "price")).alias("r")).select("key", F.col("r.price").alias("_p")))
    first = materialize(cat.dedup_keep_first(cleaned))
    state = catalog.select(
        clean("link").alias("key"), F.coalesce("price", F.lit("")).alias("price"),
        F.struct(F.lit(0).alias("o"), F.col("seq").cast("bigint").alias("seq"), F.lit("").alias("source"),
                 F.lit(0).cast("bigint").alias("line_no")).alias("order"),
    )
    state = materialize(state)
    rounds = 0
    while True:
        joined = state.join(prices, "key", "left")
        fill = (clean("price") == "") & F.col("_p").isNotNull()
        filled = joined.select("key", F.when(fill, F.col("_p")).otherwise(F.col("price")).alias("price"), "order",
                               fill.alias("_filled"))
        filled = materialize(filled)
        n_filled = filled.where("_filled").count()
        added = first.join(state.select("key").distinct(), first["link"] == F.col("key"), "left_anti").select(
            F.col("link").alias("key"), "price",
            F.struct(F.lit(1).alias("o"), F.lit(0).cast("bigint").alias("seq"), F.col("source"),
                     F.col("line_no")).alias("order"),
        )
        added = materialize(added)
        n_added = added.count()
        if n_filled == 0 and n_added == 0:
            break
        rounds += 1
        state = materialize(filled.drop("_filled").unionByName(added))
    earliest = state.groupBy("key").agg(F.min(F.struct("order", "price")).alias("e"))
    return earliest.select(F.col("key").alias("link"), F.coalesce("e.price", F.lit("")).alias("price"),
                           F.lit(rounds).cast("int").alias("rounds"))
