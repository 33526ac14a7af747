"""Headed delimited text: the sources' and exports' interchange format.

Writing: UTF-8, a header line, '|' between cells, cells quoted (with
doubled quotes) when they hold the delimiter, a quote or a line break,
no trimming, '' written as an empty cell, LF between records. Line breaks
inside cells (CRLF included) are kept as they are.

Reading: the delimiter is a pipe when the file's first line holds one,
else a comma. Columns are bound by header name, never by position: one
CSV scan per distinct header, then ``unionByName``. A byte-order mark on
the header is dropped, quoted multi-line cells are read whole, and an
empty or missing cell reads as ''.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapak.session import materialize, new_version_dir

BOM = "﻿"

WRITE_OPTIONS = {
    "header": "true",
    "sep": "|",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}


def write_delimited(df: DataFrame, columns: list[str], path: str | None = None, table: str = "delimited",
                    split_by: str | None = None, order: list[str] | None = None, parts: int | None = None) -> str:
    """Write ``columns`` of ``df`` as headed pipe-delimited text to a new folder.

    With ``split_by``, each value of that column becomes its own folder
    (``<split_by>=<value>``) holding one file, rows in ``order``. Without
    it, rows are range-sorted by ``order`` and written as ordered parts, about
    ``parts`` of them if that is given.
    Returns the folder; Spark writes ``_SUCCESS`` there once all parts are
    complete.
    """
    spark = df.sparkSession
    path = path or new_version_dir(spark, table)
    if split_by:
        out = df.select(split_by, *columns).repartition(split_by)
        if order:
            out = out.sortWithinPartitions(split_by, *order)
        out.write.mode("errorifexists").options(**WRITE_OPTIONS).partitionBy(split_by).csv(path)
    else:
        out = df.select(*(order or []), *columns)
        if order and parts:
            out = out.repartitionByRange(parts, *order).sortWithinPartitions(*order)
        elif order:
            out = out.orderBy(*order)
        out.select(*columns).write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)
    return path


def first_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file, first line) of every text file under ``path``, split at LF only.

    The first line lies in the split that starts at offset 0, and within a
    split lines keep file order; one text scan gives every header. A header
    that ends in CR marks a file with CRLF record ends.
    """
    lines = spark.read.option("recursiveFileLookup", "false").option("lineSep", "\n").text(path).select(
        # The metadata path is a URI ('%' written as '%25'); readers take the plain path.
        F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("mid"),
        "value",
    )
    return lines.where(F.col("block") == 0).groupBy("file").agg(F.min_by("value", "mid").alias("header"))


def _scans(spark: SparkSession, path: str) -> list[DataFrame]:
    """One scan per header layout, each over all files that share it."""
    heads = first_lines(spark, path).withColumn("header", F.regexp_replace("header", f"^{BOM}", ""))
    heads = heads.withColumn("sep", F.when(F.col("header").contains("|"), F.lit("|")).otherwise(F.lit(",")))
    heads = heads.withColumn("line_sep", F.when(F.col("header").endswith("\r"), F.lit("\r\n")).otherwise(F.lit("\n")))
    heads = heads.withColumn("header", F.regexp_replace("header", "\r$", ""))
    groups = heads.groupBy("sep", "line_sep", "header").agg(F.collect_list("file").alias("files")).collect()
    if not groups:
        raise FileNotFoundError(f"no delimited files under {path}")
    scans = []
    for g in groups:
        raw = spark.read.options(**READ_OPTIONS).option("sep", g["sep"]).option("lineSep", g["line_sep"]).csv(g["files"])
        scans.append(raw.toDF(*[c.lstrip(BOM) for c in raw.columns]))
    return scans


def _numbered(scans: list[DataFrame], *columns: Callable[[DataFrame], Column]) -> DataFrame:
    """The scans as one table, with ``file`` and ``row_in_file`` (0-based).

    A multi-line file is never split, so its records arrive in order in one
    task; the index is the record's ``monotonically_increasing_id`` minus the
    file's smallest one.
    """
    out = materialize(reduce(DataFrame.unionByName, [raw.select(
        F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("_mid"),
        *[column(raw) for column in columns]) for raw in scans]))
    firsts = out.groupBy("file").agg(F.min("_mid").alias("_first"))
    return out.join(firsts, "file").withColumn("row_in_file", F.col("_mid") - F.col("_first")).drop("_mid", "_first")


def _cell(raw: DataFrame, name: str, absent: Column) -> Column:
    return F.coalesce(F.col(f"`{name}`"), F.lit("")) if name in raw.columns else absent


def read_delimited(spark: SparkSession, path: str, columns: list[str], missing_as_null: bool = False) -> DataFrame:
    """Read every delimited file under ``path`` by header name.

    Adds ``file`` (the file's path) and ``row_in_file`` (0-based record
    index in the file). Empty cells read as ''; a column a file lacks is ''
    too, or null with ``missing_as_null``.
    """
    absent = F.lit(None).cast("string") if missing_as_null else F.lit("")
    return _numbered(_scans(spark, path), *[lambda raw, c=c: _cell(raw, c, absent).alias(c) for c in columns])


def read_table_as_it_is(spark: SparkSession, path: str) -> DataFrame:
    """A table stored in several delimited part files, whatever its columns: position, columns, cells.

    ``position`` counts from 0 in file-name order and runs on from part to
    part; it is a file's first position, from one row per file, plus the
    record's place in the file. ``columns`` holds the header's names, and
    ``cells`` the values in the same order, empty ones as ''.
    """
    rows = _numbered(
        _scans(spark, path), lambda raw: F.array(*map(F.lit, raw.columns)).alias("columns"),
        lambda raw: F.array(*[_cell(raw, c, F.lit("")) for c in raw.columns]).alias("cells"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("file").agg(F.count(F.lit(1)).alias("n")).select(
        "file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return rows.join(starts, "file").select((F.col("start") + F.col("row_in_file")).alias("position"), "columns", "cells")
