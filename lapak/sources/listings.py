"""Source listing rows: the per-marketplace delimited files, as one table.

The stored form is one row per data line of a source file, with
``file_name`` and a 1-based ``line_no`` giving file order. Every value is a
string and a missing cell is null; the jobs below turn that into the
cleaned form the analysis uses (``''`` for missing, Unicode-stripped) or the
canonical form collection uses (canonical link, cells unstripped).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapak import SOURCE_COLUMNS
from lapak.functions.text import clean
from lapak.functions.urls import with_canonical
from lapak.functions.sqltext import sql_clean

REQUIRED_SOURCE_COLUMNS = ["link", "title", "price", "description"]


class MissingColumnsError(ValueError):
    """A source file lacks columns every source must have."""


def marketplace_of(file_name) -> Column:
    """market_a for files named 'market_a…', pasar_b for all others."""
    f = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.when(f.startswith("market_a"), F.lit("market_a")).otherwise(F.lit("pasar_b"))


def source_file_check(rows: DataFrame, required=REQUIRED_SOURCE_COLUMNS, file_col: str = "file_name") -> tuple[int, list]:
    """(number of files, [(file, sorted missing columns)] for the first bad file, if any), in one job.

    A column the file lacked is null on every one of its rows, so one
    aggregation per file finds the required columns that never hold a value.
    """
    present = [F.max(F.col(c).isNotNull()).alias(c) for c in required if c in rows.columns]
    absent_everywhere = [c for c in required if c not in rows.columns]
    per_file = rows.groupBy(file_col).agg(F.count(F.lit(1)).alias("_rows"), *present)
    missing = F.array_sort(
        F.filter(
            F.array(*[F.when(~F.col(c), F.lit(c)) for c in required if c in rows.columns],
                    *[F.lit(c) for c in absent_everywhere]),
            lambda x: x.isNotNull(),
        )
    )
    summary = per_file.select(file_col, missing.alias("missing")).agg(
        F.count(F.lit(1)).alias("files"),
        F.min(F.when(F.size("missing") > 0, F.struct(file_col, "missing"))).alias("bad"),
    ).first()
    bad = summary["bad"]
    return summary["files"], ([(bad[file_col], list(bad["missing"]))] if bad else [])


def require_columns(rows: DataFrame, required=REQUIRED_SOURCE_COLUMNS, file_col: str = "file_name",
                    require_files: bool = False) -> None:
    """Fail when a file lacks a required column (naming the file and the sorted missing columns).

    With ``require_files``, also fail when there is no file at all.
    """
    files, bad = source_file_check(rows, required, file_col)
    if require_files and files == 0:
        raise FileNotFoundError("no source files ending in .csv")
    if bad:
        name, missing = bad[0]
        raise MissingColumnsError(f"{name} is missing required columns: {', '.join(missing)}")


def scan_sources(rows: DataFrame) -> DataFrame:
    """All source files as one table of cleaned rows.

    Only files whose name ends in '.csv' are sources. ``source`` is the file
    name; the five listing columns are stripped of Unicode whitespace with
    null as ''. No row is dropped. Fails when there is no source file or one
    lacks a required column.
    """
    src = rows.where(F.col("file_name").endswith(".csv"))
    require_columns(src, require_files=True)
    return src.select(
        F.col("file_name").alias("source"),
        F.col("line_no").cast("bigint").alias("line_no"),
        *[clean(c).alias(c) if c in rows.columns else F.lit("").alias(c) for c in SOURCE_COLUMNS],
    )



def normalize_listings(rows: DataFrame, *keep: str) -> DataFrame:
    """Each row with its marketplace's canonical link; rows without one dropped.

    Cells stay unstripped (null as ''); market_a never shows a price, so its
    price is 'NaN' even when a file holds one. ``keep`` names further columns
    to carry along.
    """
    market = marketplace_of("file_name")
    staged = with_canonical(rows.withColumn("_market", market), "link", "_market", out="_canonical")
    out = staged.select(
        "file_name",
        F.col("line_no").cast("bigint").alias("line_no"),
        F.col("_canonical").alias("link"),
        F.coalesce("title", F.lit("")).alias("title"),
        F.when(F.col("_market") == "market_a", F.lit("NaN")).otherwise(F.coalesce("price", F.lit(""))).alias("price"),
        F.coalesce("description", F.lit("")).alias("description"),
        F.coalesce("timestamp", F.lit("")).alias("timestamp"),
        *keep,
    )
    return out.where(F.col("link").isNotNull())


# Reference SQL (DuckDB): cleaned rows of every '.csv' source file.
SCAN_SOURCES_SQL = f"""
SELECT file_name AS source, line_no,
       {sql_clean('link')} AS link, {sql_clean('title')} AS title, {sql_clean('price')} AS price,
       {sql_clean('description')} AS description, {sql_clean('"timestamp"')} AS "timestamp"
FROM listing_rows
WHERE suffix(file_name, '.csv')
"""
