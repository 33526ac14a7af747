"""Raw delimited files, held as one text per file, as listing rows.

A file's first line decides its delimiter: a pipe if it holds one, else a
comma. Its text is cut into records and these into cells by patterns that
know quoted cells, all on the JVM; cells are bound to columns by the names
in the header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapak import SOURCE_COLUMNS
from lapak.functions.text import clean
from lapak.sources.listings import REQUIRED_SOURCE_COLUMNS


def _cell(separator: str) -> str:
    """A cell: quoted, with quotes inside written twice, or anything up to the next separator or line feed."""
    return rf'(?:"(?:[^"]++|"")*+"?+)?+[^{separator}\n]*+'


def _records(text: Column, separator: str) -> Column:
    cell = _cell(separator)
    found = F.regexp_extract_all(text, F.lit(f"{cell}(?:[{separator}]{cell})*+"), F.lit(0))
    return F.filter(found, lambda record: ~record.isin("", "\r"))


def _cells(record: Column, separator: str) -> Column:
    # With a separator in front, each cell follows one.
    raw = F.regexp_extract_all(F.concat(F.lit(separator), F.regexp_replace(record, "\r$", "")),
                               F.lit(f"[{separator}]({_cell(separator)})"), F.lit(1))
    return F.transform(raw, lambda cell: F.when(cell.startswith('"'), F.replace(
        F.regexp_replace(cell, r'^"((?:[^"]++|"")*+)"?+', "$1"), F.lit('""'), F.lit('"'))).otherwise(cell))


def import_files(files: DataFrame) -> DataFrame:
    """Listing rows of every file in ``files`` (file_name, content) whose name ends in '.csv'.

    Output: source, record_no (from 1 in each file), the five listing columns
    without white space around them, and error. Cells and columns that a file
    lacks are ''; repeated records are kept. A file without a link, title,
    price or description column gives one row: record_no 0, and the missing
    names as its error.
    """
    text = F.regexp_replace(F.coalesce("content", F.lit("")), "^\ufeff", "")
    piped = F.col("piped")

    def either(cut, of: Column) -> Column:
        return F.when(piped, cut(of, "|")).otherwise(cut(of, ","))

    read = files.where(F.col("file_name").endswith(".csv")).select("file_name", text.alias("text")).withColumn(
        "piped", F.substring_index("text", "\n", 1).contains("|")).select(
        "file_name", "piped", either(_records, F.col("text")).alias("records")).withColumn(
        "header", F.coalesce(either(_cells, F.get("records", F.lit(0))), F.array().cast("array<string>")))
    missing = F.array_except(F.array(*map(F.lit, sorted(REQUIRED_SOURCE_COLUMNS))), F.col("header"))
    checked = read.withColumn("error", F.when(F.size(missing) > 0, F.array_join(missing, ", ")))
    rejected = F.array(F.lit(None).cast("string"))
    rows = checked.select("file_name", "piped", "header", "error", F.posexplode(
        F.when(F.col("error").isNull(), F.slice("records", 2, F.greatest(F.size("records"), F.lit(1)))).otherwise(rejected)
    ).alias("at", "record")).withColumn("cells", either(_cells, F.col("record")))

    def value(name: str) -> Column:
        at = F.array_position("header", F.lit(name)).cast("int")
        return F.when(F.col("error").isNull(), clean(F.when(at > 0, F.get("cells", at - 1)))).alias(name)

    number = F.when(F.col("error").isNull(), F.col("at") + 1).otherwise(0).cast("long")
    return rows.select(F.col("file_name").alias("source"), number.alias("record_no"), *map(value, SOURCE_COLUMNS), "error")


def imported_sources(imported: DataFrame) -> DataFrame:
    """The accepted rows of ``import_files`` as source rows, in the form of ``scan_sources``."""
    return imported.where("error is null").select("source", F.col("record_no").alias("line_no"), *SOURCE_COLUMNS)


def rejected_files(imported: DataFrame) -> DataFrame:
    """Files that were set aside, with the names of their missing columns."""
    return imported.where("error is not null").select(F.col("source").alias("file_name"), F.col("error").alias("missing_columns"))
