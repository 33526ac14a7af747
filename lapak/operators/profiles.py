"""Listings of marketplaces that are described by a settings row only.

A profile gives a marketplace's base URL, the path of its item pages, how
links are made canonical, and the ``data-f`` fields that hold a listing's
title, price and description. A new marketplace is a new row.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapak.functions.times import stamp_collected_at
from lapak.functions.urls import drop_params, resolve_columns
from lapak.operators.pages import Rule, Selector, parse_page

FIELDS = ("title", "price", "description")


def profile_pages(snapshots: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every snapshot's canonical item link, or the reason why it yields no listing.

    Columns: snapshot_id, marketplace, url, fetched_at, link and error
    ('no_profile', 'fetch_failed' or 'bad_link'). Reads no page's markup.
    """
    known = snapshots.select(
        "snapshot_id", "marketplace", "url", "fetched_at",
        (F.col("html").isNotNull() & F.col("http_status").eqNullSafe(200)).alias("fetched")).join(
        profiles.select("marketplace", "base_url", "item_path", "link_rule"), "marketplace", "left")
    path = drop_params(F.col("_r_path"))
    item = F.substring_index(F.substr(path, F.length("item_path") + 1), "/", 1)
    link = F.when(path.startswith(F.col("item_path")) & (item != ""), F.when(
        F.col("link_rule") == "id", F.concat("base_url", "item_path", item, F.lit("/"))).otherwise(
        F.concat("_r_scheme", F.lit("://"), "_r_auth", path)))
    error = F.when(F.col("base_url").isNull(), "no_profile").when(~F.col("fetched"), "fetch_failed").when(
        F.col("link").isNull(), "bad_link")
    return resolve_columns(known, "url", "base_url").withColumn("link", link).select(
        "snapshot_id", "marketplace", "url", "fetched_at", "link", error.alias("error"))


@functools.lru_cache(maxsize=1000)
def _rules(*fields: tuple[str, ...]) -> tuple[Rule, ...]:
    return tuple(Rule(role, Selector(attr="data-f", value=name), priority)
                 for role, names in zip(FIELDS, fields) for priority, name in enumerate(names))


def _read_fields(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each field's first text that isn't blank, by the profile's order of names, then the page's."""
    for pdf in batches:
        found = []
        for html, *fields in zip(pdf.pop("html"), *(pdf.pop(f"{role}_fields") for role in FIELDS)):
            texts = sorted((prio, at, role, text) for role, prio, at, text, _ in parse_page(
                html, _rules(*(() if names is None else tuple(names) for names in fields))) if text)
            found.append({role: text for _, _, role, text in reversed(texts)})
        for role in FIELDS:
            pdf[role] = pd.Series([texts.get(role, "") for texts in found], index=pdf.index, dtype="object")
        yield pdf


def collect_by_profile(pages: DataFrame, snapshots: DataFrame, profiles: DataFrame) -> DataFrame:
    """The newest listing of each (marketplace, link) among ``pages``, as ``profile_pages`` gives them.

    Only the newest snapshot of a link is parsed. A marketplace without price
    fields shows no prices: 'NaN'.
    """
    newest = pages.where("error is null").groupBy("marketplace", "link").agg(
        F.max(F.struct("fetched_at", "snapshot_id")).alias("last")).select("link", "last.snapshot_id")
    parsed = snapshots.select("snapshot_id", "marketplace", "fetched_at", "html").join(newest, "snapshot_id").join(
        profiles.select("marketplace", *(f"{role}_fields" for role in FIELDS)), "marketplace").select(
        "marketplace", "link", "snapshot_id", "fetched_at", F.col("price_fields").isNotNull().alias("priced"), "html",
        *(f"{role}_fields" for role in FIELDS)).mapInPandas(
        _read_fields, "marketplace string, link string, snapshot_id long, fetched_at timestamp, priced boolean, "
                      "title string, price string, description string")
    return parsed.select("marketplace", "link", "snapshot_id", "title",
                         F.when(F.col("priced"), F.col("price")).otherwise("NaN").alias("price"), "description",
                         stamp_collected_at("fetched_at").alias("timestamp"))
