"""Asking prices per model and over time, and which listings are still online."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapak.functions.phones import phone_type
from lapak.functions.text import WS_CLASS, clean
from lapak.functions.times import parse_event_time, utc_day
from lapak.functions.urls import with_canonical
from lapak.operators import catalog as cat
from lapak.operators import labels as lab
from lapak.operators.joins import join_uneven
from lapak.session import materialize
from lapak.sources.listings import marketplace_of


def price_amount(price: Column | str) -> Column:
    """A price text's amount in rupiah: ``Rp 5.000.000`` or ``Rp12,5jt`` (millions); null for any other text."""
    text = F.lower(F.regexp_replace(price, f"[{WS_CLASS}]+", ""))
    whole = F.regexp_extract(text, r"^rp([0-9]{1,3}(?:\.[0-9]{3})+|[0-9]+)$", 1)
    millions = F.regexp_extract(text, r"^rp([0-9]+(?:,[0-9]+)?)jt$", 1)
    return F.when(whole != "", F.regexp_replace(whole, r"\.", "").cast("double")).when(
        millions != "", (F.regexp_replace(millions, ",", ".").try_cast("decimal(30,9)") * 1_000_000).cast("double"))


def price_by_model(catalog: DataFrame, cleaned: DataFrame, registry: DataFrame) -> DataFrame:
    """Listings, priced listings, and lowest, median and highest amount per repaired phone type and rating.

    The median is exact. It is found from counts per amount, which are
    combined before the shuffle: a popular model costs as many rows as it has
    different prices.
    """
    types, _ = lab.backfill_phone_types(catalog, registry)
    prices = cat.refresh_prices(catalog.select("seq", "link", "price"), cleaned)
    rows = types.select("seq", "phone_type", clean("condition_rating").alias("condition_rating")).join(
        prices.select("seq", price_amount(F.col("price")).alias("amount")), "seq")
    return rows.groupBy("phone_type", "condition_rating").agg(
        F.count(F.lit(1)).alias("listings"), F.count("amount").alias("priced"), F.min("amount").alias("lowest"),
        F.median("amount").alias("median"), F.max("amount").alias("highest"))


def price_trend(normalized: DataFrame) -> DataFrame:
    """Typical asking price per phone model and month, with the change from the month before.

    ``normalized`` has normalized source rows with ``arrived_at``, which
    stands in for a missing collection time. A link counts once a month, with
    the last amount it showed then. Output: month, phone_type, listings,
    median (exact) and change, null if the month before has none.
    """
    at = F.coalesce(parse_event_time(F.col("timestamp")), F.col("arrived_at"))
    seen = normalized.select("link", at.alias("at"), "file_name", "line_no", "title", price_amount(F.col("price")).alias("amount"))
    last = seen.where("amount is not null").groupBy("link", F.trunc(utc_day("at"), "month").alias("month")).agg(
        F.max(F.struct("at", "file_name", "line_no", "title", "amount")).alias("last"))
    models = last.select("month", phone_type(F.col("last.title")).alias("phone_type"), F.col("last.amount").alias("amount"))
    months = models.groupBy("month", "phone_type").agg(F.count(F.lit(1)).alias("listings"), F.median("amount").alias("median"))
    before = months.select(F.add_months("month", 1).alias("month"), "phone_type", F.col("median").alias("before"))
    return months.join(before, ["month", "phone_type"], "left").select(
        "month", "phone_type", "listings", "median", (F.col("median") - F.col("before")).alias("change"))


def compare_offers(catalog: DataFrame, cleaned: DataFrame, registry: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each available listing's asking price next to those of its peers: same phone model and condition.

    Listings whose page is gone, without an item link or without an amount
    take no part. Output: seq, link, phone_type, condition_rating, amount,
    peers, median (exact), discount (1 - amount / median) and price_rank
    (equal amounts share one).

    Peers are counted per amount first: a popular model costs as many rows as
    it has different prices, and listings meet their peers' figures by a join
    that splits popular prices.
    """
    types, _ = lab.backfill_phone_types(catalog, registry)
    prices = cat.refresh_prices(catalog.select("seq", "link", "price"), cleaned)
    listed = with_canonical(
        types.select("seq", marketplace_of(F.coalesce("source", F.lit(""))).alias("marketplace"), "link", "phone_type",
                     clean("condition_rating").alias("condition_rating")), "link", "marketplace")
    gone = listing_availability(catalog, snapshots).where("state = 'gone'").select("marketplace", "link")
    offers = listed.where("link is not null").join(gone, ["marketplace", "link"], "left_anti").join(
        prices.select("seq", price_amount(F.col("price")).alias("amount")), "seq").where("amount is not null")
    offers = materialize(offers.select("seq", "link", F.struct("phone_type", "condition_rating").alias("model"), "amount",
                                       F.struct("phone_type", "condition_rating", "amount").alias("price")))
    by_price = offers.groupBy("model", "amount", "price").agg(F.count(F.lit(1)).alias("n"))
    cheaper = Window.partitionBy("model").orderBy("amount").rowsBetween(Window.unboundedPreceding, -1)
    medians = offers.groupBy("model").agg(F.count(F.lit(1)).alias("peers"), F.median("amount").alias("median"))
    ranks = by_price.withColumn("price_rank", F.coalesce(F.sum("n").over(cheaper), F.lit(0)) + 1).join(medians, "model")
    return join_uneven(offers, ranks.select("price", "n", "peers", "median", "price_rank"), "price", "n", ["seq"]).select(
        "seq", "link", "model.*", "amount", "peers", "median",
        F.when(F.col("median") != 0, 1 - F.col("amount") / F.col("median")).alias("discount"), "price_rank")


def listing_availability(catalog: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per catalog link: online, gone or unchecked, by the newest check of its page.

    A fetch with status 200 or 404 is a check; failed fetches say nothing. A
    listing that comes back is online again.
    """
    listed = with_canonical(catalog.select(marketplace_of(F.coalesce("source", F.lit(""))).alias("marketplace"), "link"),
                            "link", "marketplace").where("link is not null").distinct()
    pages = snapshots.where("page_kind = 'detail' and http_status in (200, 404)").select(
        "marketplace", F.col("url").alias("link"), "fetched_at", "snapshot_id", "http_status")
    checks = with_canonical(pages, "link", "marketplace").where("link is not null").groupBy("marketplace", "link").agg(
        F.max(F.struct("fetched_at", "snapshot_id", "http_status")).alias("last"),
        F.max(F.when(F.col("http_status") == 200, F.col("fetched_at"))).alias("last_online"))
    state = F.when(F.col("last").isNull(), "unchecked").when(F.col("last.http_status") == 200, "online").otherwise("gone")
    return listed.join(checks, ["marketplace", "link"], "left").select(
        "marketplace", "link", state.alias("state"), F.col("last.fetched_at").alias("checked_at"), "last_online")


def price_history(normalized: DataFrame) -> DataFrame:
    """One row per period in which a listing was seen at the same amount.

    ``normalized`` has normalized source rows with ``arrived_at``, which
    stands in for a missing collection time. Rows without an amount neither
    start nor end a period. Output: link, period_no, amount, valid_from,
    valid_to (start of the next period), sightings and change.

    Rows are compared with the one before within a link's day. Days are then
    chained by one row each, so a listing with very many sightings is spread
    over as many tasks as it has days.
    """
    seen = normalized.select(
        "link", F.coalesce(parse_event_time(F.col("timestamp")), F.col("arrived_at")).alias("at"), "file_name", "line_no",
        price_amount(F.col("price")).alias("amount")).where("amount is not null").withColumn("day", utc_day("at"))
    in_day = Window.partitionBy("link", "day").orderBy("at", "file_name", "line_no")
    steps = seen.withColumn("step", (F.col("amount") != F.lag("amount").over(in_day)).cast("int")).withColumn(
        "steps", F.coalesce(F.sum("step").over(in_day.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)))
    # A day's runs of equal amounts; the same run may go on the next day.
    runs = steps.groupBy("link", "day", "steps").agg(
        F.first("amount").alias("amount"), F.min("at").alias("valid_from"), F.count(F.lit(1)).alias("sightings"))
    by_day = Window.partitionBy("link").orderBy("day")
    days = runs.groupBy("link", "day").agg(
        F.min_by("amount", "steps").alias("opening"), F.max_by("amount", "steps").alias("closing"),
        F.max("steps").alias("more")).withColumn(
        "opens", F.coalesce((F.col("opening") != F.lag("closing").over(by_day)).cast("int"), F.lit(1))).withColumn(
        "upto", F.sum(F.col("opens") + F.col("more")).over(by_day))
    periods = runs.join(days.select("link", "day", (F.col("upto") - F.col("more")).alias("first_no")), ["link", "day"]).groupBy(
        "link", (F.col("first_no") + F.col("steps")).alias("no")).agg(
        F.first("amount").alias("amount"), F.min("valid_from").alias("valid_from"), F.sum("sightings").alias("sightings"))
    # Each period tells its neighbours when it starts and what its amount is.
    offers = F.array(*(
        F.struct((F.col("no") + step).alias("period_no"), F.lit(step).alias("step"), "amount", "valid_from", "sightings")
        for step in (-1, 0, 1)))

    def of(column: str, step: int) -> Column:
        return F.max(F.when(F.col("step") == step, F.col(column)))

    return periods.select("link", F.inline(offers)).groupBy("link", "period_no").agg(
        of("amount", 0).alias("amount"), of("valid_from", 0).alias("valid_from"), of("valid_from", -1).alias("valid_to"),
        of("sightings", 0).alias("sightings"), (of("amount", 0) - of("amount", 1)).alias("change")).where("amount is not null")
