"""Phone-type labels: registry, matching keys, growth, resolution and repair.

A label's key folds away differences of case, width and separators
(``label_key``). The registry is an ordered list of spellings with one
spelling per key: the first one ever seen. New spellings are appended in
order of first appearance, with priority registry file, then stored
catalog rows (by seq), then new listings (by scan order).

The registry is a vocabulary of phone models, so it stays small next to
the catalog; joins against it are planned by Spark, which broadcasts it
while its measured size is under the broadcast threshold and falls back
to a shuffle join beyond that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapak.functions.phones import UNKNOWN, phone_type
from lapak.functions.text import blank, clean, label_key
from lapak.operators.joins import join_uneven
from lapak.operators.ordering import with_position


class BlankLabelError(ValueError):
    """A registry label is blank."""


def label_keys(labels: DataFrame, column: str = "label") -> DataFrame:
    """Each distinct label with its matching key."""
    return labels.select(F.col(column).alias("label")).distinct().select("label", label_key("label").alias("label_key"))


def label_registry(phone_labels: DataFrame) -> DataFrame:
    """The stored registry, collapsed to the first spelling per key.

    Output: ordinal (dense among kept labels, from 0), label (stripped),
    label_key. A blank label is an error.
    """
    if phone_labels.where(blank("label")).limit(1).count():
        raise BlankLabelError("the phone-type label registry holds a blank label")
    keyed = phone_labels.select(
        F.col("ordinal").cast("bigint").alias("o"), clean("label").alias("label")
    ).withColumn("label_key", label_key("label"))
    first = keyed.groupBy("label_key").agg(F.min(F.struct("o", "label")).alias("f"))
    ranked = with_position(
        first.select("label_key", F.col("f.o").alias("o"), F.col("f.label").alias("label")),
        [F.col("o").asc(), F.col("label_key").asc()],
        name="ordinal",
    )
    return ranked.select(F.col("ordinal").cast("int").alias("ordinal"), "label", "label_key")


def _candidate(df: DataFrame, priority: int, a, b, c, label) -> DataFrame:
    """A label candidate with its appearance order (priority, a, b, c)."""
    lab = clean(label)
    lab = F.when(lab == "", F.lit(UNKNOWN)).otherwise(lab)
    return df.select(
        F.struct(
            F.lit(priority).alias("p"), a.cast("bigint").alias("a"),
            b.cast("string").alias("b"), c.cast("bigint").alias("c"),
        ).alias("order"),
        lab.alias("label"),
    )


def registry_candidates(registry: DataFrame) -> DataFrame:
    return _candidate(registry, 0, F.col("ordinal"), F.lit(""), F.lit(0), F.col("label"))


def catalog_proposals(catalog: DataFrame) -> DataFrame:
    """Each stored row's proposed label: blank labels come from the title."""
    old = clean("phone_type")
    proposed = F.when(old == "", phone_type(F.col("title"))).otherwise(old)
    return catalog.select(F.col("seq"), F.coalesce(F.col("phone_type"), F.lit("")).alias("phone_type"),
                          F.coalesce(F.col("title"), F.lit("")).alias("title"),
                          old.alias("old"), proposed.alias("proposed"))


def grow_registry(registry: DataFrame, *candidates: DataFrame) -> DataFrame:
    """The registry extended by candidate spellings in order of first appearance.

    ``candidates`` are (order struct, label) frames from ``_candidate``.
    Existing labels keep their ordinal and spelling.
    """
    allc = registry_candidates(registry)
    for c in candidates:
        allc = allc.unionByName(c)
    # First appearance per spelling (combined map-side), then keys for the
    # distinct spellings only, then first appearance per key.
    spellings = allc.groupBy("label").agg(F.min("order").alias("order"))
    keyed = spellings.withColumn("label_key", label_key("label"))
    first = keyed.groupBy("label_key").agg(F.min(F.struct("order", "label")).alias("f"))
    flat = first.select("label_key", F.col("f.order").alias("order"), F.col("f.label").alias("label"))
    ranked = with_position(flat, [F.col("order").asc(), F.col("label_key").asc()], name="ordinal")
    return ranked.select(F.col("ordinal").cast("int").alias("ordinal"), "label", "label_key")


def catalog_candidates(proposals: DataFrame) -> DataFrame:
    return _candidate(proposals, 1, F.col("seq"), F.lit(""), F.lit(0), F.col("proposed"))


def new_row_candidates(new_rows: DataFrame, proposed: Column | None = None) -> DataFrame:
    """Labels of new listings in scan order: ``proposed``, or else the phone type in the title."""
    label = phone_type(F.col("title")) if proposed is None else proposed
    return _candidate(new_rows, 2, F.lit(0), F.col("source"), F.col("line_no"), label)


def resolve(df: DataFrame, proposed_col: str, registry: DataFrame, out: str = "phone_type") -> DataFrame:
    """Replace ``proposed_col`` by the registered spelling of its key.

    Keys are computed once per distinct proposed spelling. Popular phone
    models hold a large share of the rows, so rows meet the table of
    spellings through ``join_uneven``.
    """
    lab = clean(proposed_col)
    lab = F.when(lab == "", F.lit(UNKNOWN)).otherwise(lab)
    rows = df.withColumn("_spelling", lab)
    spellings = rows.groupBy("_spelling").agg(F.count(F.lit(1)).alias("_n")).withColumn("_key", label_key("_spelling"))
    reg = registry.select(F.col("label_key").alias("_key"), F.col("label").alias("_label"))
    spelled = spellings.join(reg, "_key", "left").select("_spelling", "_n", "_label")
    spread = ["seq"] if "seq" in df.columns else ["link"]
    return join_uneven(rows, spelled, "_spelling", "_n", spread).withColumn(out, F.col("_label")).drop("_spelling", "_label")


def backfill_phone_types(catalog: DataFrame, registry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repaired stored labels and the registry grown by the catalog's proposals.

    Returns (rows with seq, phone_type, changed, plus the catalog's other
    columns untouched, grown registry). A blank label is taken from the
    title; any other, 'Unknown' included, is only respelled.
    """
    props = catalog_proposals(catalog)
    grown = grow_registry(registry, catalog_candidates(props))
    fixed = resolve(catalog.withColumn("_old", clean("phone_type")).withColumn(
        "_proposed", F.when(F.col("_old") == "", phone_type(F.col("title"))).otherwise(F.col("_old"))
    ), "_proposed", grown)
    fixed = fixed.withColumn("changed", F.col("phone_type") != F.col("_old")).drop("_old", "_proposed")
    return fixed, grown


def extract_phone_types(titles: DataFrame, column: str = "title") -> DataFrame:
    """Per distinct title (null as ''), the recognized phone type."""
    t = titles.select(F.coalesce(F.col(column), F.lit("")).alias("title")).distinct()
    return t.select("title", phone_type(F.col("title")).alias("phone_type"))
