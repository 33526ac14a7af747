"""Mixing sources to target weights by capped water-filling.

Each source gets a share of the mix by its weight, but never more than
``max_epochs`` times its own words; what a capped source can't take goes to
the others by weight, until none is above its cap. Documents are then taken
as often as their source's target asks: every document the whole number of
times, and a seeded draw of documents once more for the fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapak.llm.words import broadcast_if_small, word_count
from lapak.session import materialize

# A ticket's upper bits name its slice: 4096 slices over the range of a long.
_SLICE_SHIFT = 52
_LAST_SLICE = (1 << 63 - _SLICE_SHIFT) - 1


def _ticket(seed: int) -> Column:
    """A document's place in its source's seeded draw."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   max_epochs: float = 2.0) -> DataFrame:
    """Target words per source from (source, source_size), one row per source.

    Sources take ``weights`` in turn, ordered by code point with null last.
    With sources sorted by cap over weight, the capped ones come first: a
    source is capped if the words left over by those before it, dealt by
    weight, would fill it.
    """
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          ((F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
                           % len(weights) + 1).cast("int"))
    # These windows hold one row per source, not per document.
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(0, Window.unboundedFollowing)
    everywhere = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("cap", F.lit(float(max_epochs)) * F.col("source_size"))
        .withColumn("total", F.lit(float(share)) * F.sum("source_size").over(everywhere))
        .withColumn("per_weight", (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                    / F.sum("weight").over(onward))
        .withColumn("open", F.col("per_weight") * F.col("weight") < F.col("cap"))
        .withColumn("level", F.first(F.when(F.col("open"), F.col("per_weight")), ignorenulls=True).over(
            by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .select("source", "source_size",
                F.when(F.col("level").isNull(), F.col("cap"))
                .otherwise(F.least("cap", F.col("level") * F.col("weight"))).alias("target"))
    )


def _draws(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: its target, the whole repetitions, and the ticket below which documents come once more.

    ``all_more`` tells that all of them do.

    The cut is found in two steps, so that no source is ever sorted whole:
    sums over slices of the ticket range give the slice that holds it, and
    only that slice's documents are ordered.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    plans = targets.withColumn("whole", whole.cast("int")).withColumn(
        "wanted", F.col("target") - F.col("whole") * F.col("source_size"))
    slice_of = F.shiftright("ticket", _SLICE_SHIFT)
    running = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    slices = sized.groupBy("source", slice_of.alias("slice")).agg(F.sum("size").alias("words")).withColumn(
        "upto", F.sum("words").over(running))
    edges = (
        slices.alias("s").join(plans.alias("p"), F.col("s.source").eqNullSafe(F.col("p.source")))
        .where(F.col("upto") > F.col("wanted")).groupBy("s.source")
        .agg(F.min(F.struct("slice", (F.col("upto") - F.col("words")).alias("base"), "wanted")).alias("edge"))
        .select("source", "edge.*")
    )
    in_order = Window.partitionBy("source").orderBy("ticket")
    cuts = (
        sized.alias("d").join(edges.alias("e"), F.col("d.source").eqNullSafe(F.col("e.source"))
                              & (F.shiftright("d.ticket", _SLICE_SHIFT) == F.col("e.slice")))
        .select("d.source", "ticket", "size", "base", "wanted")
        .withColumn("upto", F.col("base") + F.sum("size").over(in_order))
        .where(F.col("upto") - F.col("size") / 2 > F.col("wanted"))
        .groupBy("source").agg(F.min("ticket").alias("cut"))
    )
    # No document of the edge slice is past the cut: the next slice starts there, unless it was the last one.
    after = edges.select("source", (F.col("slice") == _LAST_SLICE).alias("at_end"),
                         F.when(F.col("slice") < _LAST_SLICE, F.shiftleft(F.col("slice") + 1, _SLICE_SHIFT)).alias("after"))
    return (
        plans.alias("p").join(cuts.alias("c"), F.col("p.source").eqNullSafe(F.col("c.source")), "left")
        .join(after.alias("a"), F.col("p.source").eqNullSafe(F.col("a.source")), "left")
        .select("p.source", "p.source_size", "p.target", "p.whole", F.coalesce("cut", "after").alias("cut"),
                F.coalesce(F.col("cut").isNull() & F.col("at_end"), F.lit(False)).alias("all_more"))
    )


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """Decide how often the mix takes each document.

    Reads ``doc_id``, ``text`` and ``source``. Returns one row per row of
    ``documents``: ``document`` (a struct of all its columns, so that no name
    can clash), size (words), source_size, target (words, of its source) and
    copies. A null text has no words; a null source is a source of its own.
    Equal rows draw the same ticket and come or stay together. An empty
    table gives no rows. The draw depends on the seed and the rows alone.
    """
    sized = materialize(documents.select("source", word_count(F.col("text")).alias("size"),
                                         _ticket(seed).alias("ticket")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    draws = materialize(_draws(sized, source_targets(sizes, weights, share, max_epochs)))
    rows = documents.select(F.struct(*documents.columns).alias("document"), word_count(F.col("text")).alias("size"),
                            F.col("source").alias("of"), _ticket(seed).alias("ticket"))
    once_more = (F.col("all_more") | (F.col("ticket") < F.col("cut"))).cast("int")
    return rows.join(broadcast_if_small(draws), F.col("of").eqNullSafe(F.col("source"))).select(
        "document", "size", "source_size", "target", (F.col("whole") + F.coalesce(once_more, F.lit(0))).alias("copies"))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as many times as ``copies`` says."""
    return mixed.where("copies > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")
