"""Exports: delimited text round trips and the spreadsheet grid.

Every export goes to a new folder, never over a table the job reads, and
Spark's committer writes ``_SUCCESS`` only after all parts are complete, so
a reader can tell a finished export from a partial one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapak import CATALOG_COLUMNS, SOURCE_COLUMNS
from lapak.operators.catalog import conform_catalog
from lapak.operators.ordering import with_group_position, with_position
from lapak.session import new_version_dir
from lapak.sources.delimited import read_delimited, write_delimited


class EmptyTableError(ValueError):
    """An export of a table with no rows was requested."""


def _decode_path_part(c):
    """A folder-name value taken from a file URI: URI-decoded, then partition-unescaped."""
    once = F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))
    return F.url_decode(F.replace(once, F.lit("+"), F.lit("%2B")))


def delimited_round_trip(rows: DataFrame) -> DataFrame:
    """Write each source file as pipe-delimited text and read it back by header name.

    The read-back cells equal the stored ones (null reads as ''); the line
    number is recovered from the record's place in its file.
    """
    path = write_delimited(rows, SOURCE_COLUMNS, table="source_text", split_by="file_name", order=["line_no"])
    back = read_delimited(rows.sparkSession, path, SOURCE_COLUMNS)
    back = back.withColumn("file_name", _decode_path_part(F.regexp_extract("file", r"file_name=([^/]*)/[^/]*$", 1)))
    # The k-th record of a file is the k-th row by line number (copies of a
    # line are identical, so their order among themselves does not matter).
    index = with_group_position(rows.select("file_name", "line_no"), ["file_name"], [F.col("line_no").asc()],
                                name="row_in_file")
    return back.join(index, ["file_name", "row_in_file"]).select("file_name", "line_no", *SOURCE_COLUMNS)


def export_delimited(catalog: DataFrame) -> DataFrame:
    """Write the catalog as headed pipe-delimited text in seq order and read it back.

    Output: line (1-based data line across the ordered parts) and the nine
    cells, each equal to the conformed catalog value.
    """
    conformed = conform_catalog(catalog)
    path = write_delimited(conformed, CATALOG_COLUMNS, table="catalog_export", order=["seq"])
    back = read_delimited(catalog.sparkSession, path, CATALOG_COLUMNS)
    ordered = with_position(back, [F.col("file").asc(), F.col("row_in_file").asc()], name="line")
    return ordered.select((F.col("line") + 1).alias("line"), *CATALOG_COLUMNS)


def export_grid(catalog: DataFrame) -> DataFrame:
    """The catalog as ordered rows of raw strings, header first, written in overwrite mode.

    The target is a fresh version folder this call creates, so overwriting
    it never removes anything that existed before.

    Output: row_no (0 for the header, then 1..N in seq order), cells, and
    the data row and cell counts on every row. An empty table is an error.
    """
    spark = catalog.sparkSession
    conformed = conform_catalog(catalog)
    n = conformed.count()
    if n == 0:
        raise EmptyTableError("the table to export has no rows")
    data = with_position(conformed.select("seq", F.array(*CATALOG_COLUMNS).alias("cells")), [F.col("seq").asc()],
                         name="row_no")
    data = data.select((F.col("row_no") + 1).alias("row_no"), "cells")
    header = spark.createDataFrame([(0, CATALOG_COLUMNS)], "row_no bigint, cells array<string>")
    grid = header.unionByName(data).select(
        "row_no", "cells", F.lit(n).cast("bigint").alias("data_rows"), F.lit(9 * n).cast("bigint").alias("cell_count"))
    target = new_version_dir(spark, "catalog_grid")
    grid.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# Reference SQL (DuckDB): what each export reads back.
DELIMITED_ROUND_TRIP_SQL = """
SELECT file_name, line_no, coalesce(link, '') AS link, coalesce(title, '') AS title, coalesce(price, '') AS price,
       coalesce(description, '') AS description, coalesce("timestamp", '') AS "timestamp"
FROM listing_rows
"""

EXPORT_CATALOG_DELIMITED_SQL = """
SELECT row_number() OVER (ORDER BY seq) AS line,
       coalesce(link, '') AS link, coalesce(title, '') AS title, coalesce(price, '') AS price,
       coalesce(description, '') AS description, coalesce("timestamp", '') AS "timestamp",
       coalesce(source, '') AS source, coalesce(phone_type, '') AS phone_type,
       coalesce(condition_rating, '') AS condition_rating, coalesce(condition_reason, '') AS condition_reason
FROM catalog_rows
"""

EXPORT_CATALOG_GRID_SQL = """
WITH n AS (SELECT count(*) AS n FROM catalog_rows),
rows AS (
  SELECT 0 AS row_no, ['link', 'title', 'price', 'description', 'timestamp', 'source', 'phone_type',
                       'condition_rating', 'condition_reason'] AS cells
  UNION ALL
  SELECT row_number() OVER (ORDER BY seq),
         [coalesce(link, ''), coalesce(title, ''), coalesce(price, ''), coalesce(description, ''),
          coalesce("timestamp", ''), coalesce(source, ''), coalesce(phone_type, ''),
          coalesce(condition_rating, ''), coalesce(condition_reason, '')]
  FROM catalog_rows)
SELECT row_no, cells, n.n AS data_rows, 9 * n.n AS cell_count FROM rows, n
"""
