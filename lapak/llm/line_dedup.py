"""Repeated passages removed line by line, found by winnowing over line hashes.

A window is a line with as many of the next ones, or of the ones before it,
as it takes to hold ``min_words`` words. The smallest line hash of each
window is its fingerprint. A passage of that many words that occurs twice has
its windows in common, and so their fingerprints: none is missed, and only
windows whose fingerprint occurs at two places are compared in full. The
windows that look ahead reach from a passage's first line towards its end,
and those that look back from its last line towards its start, so together
they cover all of it. Windows that match an earlier place are joined with
their neighbours to the longest repeated run, which is deleted; the first
place keeps its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lapak.llm.words import BLANKS, word_count
from lapak.session import materialize

_DOC = ["doc", "content"]


def _windows(documents: DataFrame, min_words: int) -> DataFrame:
    """One row per window: first and last line, the line before it, fingerprint, its place, and a hash of all lines."""
    lines = (
        documents.select(F.col("doc_id").alias("doc"), F.xxhash64("text").alias("content"),
                         F.posexplode(F.split("text", "\n", -1)).alias("line", "words"))
        .select(*_DOC, "line", F.xxhash64(F.trim(F.col("words"), F.lit(BLANKS))).alias("hash"),
                word_count(F.col("words")).alias("n"))
        .where("n > 0")
        # Rows that repeat an id with the same text are one document here.
        .repartition(*_DOC).dropDuplicates([*_DOC, "line"])
    )
    in_order = Window.partitionBy(*_DOC).orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    ahead = Window.partitionBy(*_DOC).orderBy("start").rangeBetween(0, min_words - 1)
    back = Window.partitionBy(*_DOC).orderBy("end").rangeBetween(1 - min_words, 0)

    def window(over: WindowSpec) -> Column:
        least = F.min(F.struct("hash", "line")).over(over)
        return F.struct(F.min("line").over(over).alias("line"), F.max("line").over(over).alias("last"),
                        F.min("before").over(over).alias("before"), least["hash"].alias("fingerprint"),
                        least["line"].alias("at"), F.xxhash64(F.collect_list("hash").over(over)).alias("all_lines"))

    return (
        lines.withColumn("start", F.coalesce(F.sum("n").over(in_order), F.lit(0)))
        .withColumn("before", F.coalesce(F.max("line").over(in_order), F.lit(-1)))
        .withColumn("end", F.col("start") + F.col("n"))
        .select(*_DOC, F.array_compact(F.array(
            F.when(F.sum("n").over(ahead) >= min_words, window(ahead)),
            # One that is long enough without its last line; any other is also a window that looks ahead.
            F.when(F.sum("n").over(back) - F.col("n") >= min_words, window(back)))).alias("windows"))
        .select(*_DOC, F.inline("windows"))
    )


def repeated_runs(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Runs of lines that occur at an earlier place: doc, content, first and last line number.

    Places are ordered by doc_id (null first), content and line number.
    """
    windows = materialize(_windows(documents, min_words))
    places = F.struct(*_DOC, "at")
    shared = windows.groupBy("fingerprint").agg(F.min(places).alias("a"), F.max(places).alias("b")).where(
        ~F.col("a").eqNullSafe(F.col("b"))).select("fingerprint")
    candidates = windows.join(shared, "fingerprint", "left_semi")
    place = F.struct(*_DOC, "line")
    first = candidates.groupBy("fingerprint", "all_lines").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
    later = candidates.join(first.where("n > 1"), ["fingerprint", "all_lines"]).where(
        ~place.eqNullSafe(F.col("first"))).select(*_DOC, "line", "last", "before")
    # Windows that overlap, or touch but for blank lines, make one run.
    in_order = Window.partitionBy(*_DOC).orderBy("line", "last")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    return (
        later.withColumn("opens", F.coalesce((F.col("before") > F.max("last").over(before)).cast("int"), F.lit(1)))
        .withColumn("run", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*_DOC, "run").agg(F.min("line").alias("first"), F.max("last").alias("last"))
        .select(*_DOC, "first", "last")
    )


def drop_repeated_lines(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Delete every run of lines of ``min_words`` words or more that an earlier place holds too, to its end.

    Reads ``doc_id`` and ``text``. Returns one row per row of ``documents``:
    ``document`` (a struct of all its columns, so that no name can clash),
    text (what is left; null for a null text), n_lines and removed_lines.
    Lines are compared without the white space around them; blank lines
    neither count nor break a run, and go with the run around them. Lines at
    the same place of equal rows are the same lines, so equal rows get equal
    results. An empty table gives no rows.
    """
    runs = repeated_runs(documents, min_words).groupBy(*_DOC).agg(
        F.collect_list(F.struct("first", "last")).alias("runs"))
    rows = documents.select(F.struct(*documents.columns).alias("document"), F.col("doc_id").alias("id"),
                            F.xxhash64("text").alias("hash"), F.split("text", "\n", -1).alias("lines"))
    left = F.when(F.col("runs").isNull(), F.col("lines")).otherwise(F.filter("lines", lambda line, i: ~F.exists(
        "runs", lambda run: (i >= run["first"]) & (i <= run["last"]))))
    return (
        rows.join(runs, F.col("id").eqNullSafe(F.col("doc")) & (F.col("hash") == F.col("content")), "left")
        .select("document", F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"), left.alias("left"))
        .select("document", F.array_join("left", "\n").alias("text"), "n_lines",
                (F.col("n_lines") - F.greatest(F.size("left"), F.lit(0))).alias("removed_lines"))
    )
