"""Reading and writing the catalog's files as they sit on disk.

* source files: a folder of delimited ``*.csv`` files (pipe or comma,
  any header order), read by header name into listing rows
  (``file_name``, ``line_no`` and the cells; a column a file lacks is null);
* the catalog file: the pipe-delimited catalog, read as it is;
* link lists: text files, one link per line, per marketplace;
* the label registry: a JSON document ``{"description": ..., "labels": [...]}``.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapak import CATALOG_COLUMNS, SOURCE_COLUMNS
from lapak.functions.text import blank
from lapak.session import new_version_dir
from lapak.sources.delimited import read_delimited, read_table_as_it_is

_NAME = r"([^/]*)$"


def _file_name(path_col) -> F.Column:
    """The file's own name from a file URI (percent-decoded)."""
    return F.url_decode(F.replace(F.regexp_extract(path_col, _NAME, 1), F.lit("+"), F.lit("%2B")))


def read_source_files(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Every source file in ``folder`` (not recursive) as listing rows.

    Columns are bound by header name, one scan per distinct header; a
    column a file lacks is null on all its rows (``require_columns``
    reports it). ``line_no`` is the 1-based record number in the file.
    """
    path = f"{folder.rstrip('/')}/{pattern}"
    rows = read_delimited(spark, path, SOURCE_COLUMNS, missing_as_null=True)
    return rows.select(
        _file_name(F.col("file")).alias("file_name"), (F.col("row_in_file") + 1).alias("line_no"), *SOURCE_COLUMNS,
    )


class DatasetNotFoundError(FileNotFoundError):
    """The catalog to read does not exist."""


def scan_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The stored catalog as it is: position, columns and cells of every record, over all its part files."""
    try:
        return read_table_as_it_is(spark, path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or isinstance(err, FileNotFoundError):
            raise DatasetNotFoundError(f"no catalog at {path}") from err
        raise


def read_catalog_file(spark: SparkSession, path: str) -> DataFrame:
    """The stored catalog as a table: ``seq``, the nine catalog columns, then any others that it has.

    A column that the catalog lacks is ''. All its parts have one header.
    """
    rows = scan_catalog(spark, path)
    first = rows.select("columns").first()
    found = first["columns"] if first else []
    names = [*CATALOG_COLUMNS, *(c for c in found if c not in (*CATALOG_COLUMNS, "seq"))]
    return rows.select(F.col("position").alias("seq"), *[
        (F.get("cells", F.lit(found.index(c))) if c in found else F.lit("")).alias(c) for c in names])


def read_link_lists(spark: SparkSession, folder: str) -> DataFrame:
    """(marketplace, line) from a folder of ``marketplace=<name>`` link-list text files.

    A missing folder is an empty set of links.
    """
    try:
        return spark.read.text(folder).select("marketplace", F.col("value").alias("line"))
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], "marketplace string, line string")
        raise


def read_label_registry(spark: SparkSession, path: str) -> DataFrame:
    """(ordinal, label) from a registry JSON document; a missing file is an empty registry.

    ``labels`` must be an array of non-blank strings.
    """
    try:
        doc = spark.read.option("multiLine", "true").schema("description string, labels array<string>").json(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], "ordinal int, label string")
        raise
    labels = doc.select(F.posexplode_outer("labels").alias("ordinal", "label"))
    if labels.where(F.col("label").isNull() | blank("label")).limit(1).count():
        raise ValueError(f"{path}: labels must be non-blank strings")
    return labels.where(F.col("ordinal").isNotNull()).select(F.col("ordinal").cast("int"), "label")


def write_label_registry(registry: DataFrame, description: str = "Phone type labels, first spelling per key.",
                         path: str | None = None) -> str:
    """Write the registry as one JSON document ``{description, labels}`` in ordinal order, to a new folder.

    The registry is a vocabulary of phone models; gathering its labels into
    one array is bounded by that vocabulary.
    """
    spark = registry.sparkSession
    path = path or new_version_dir(spark, "label_registry_json")
    doc = registry.agg(F.transform(F.sort_array(F.collect_list(F.struct("ordinal", "label"))),
                                   lambda x: x["label"]).alias("labels"))
    doc.select(F.lit(description).alias("description"), "labels").coalesce(1).write.json(path)
    return path


def registry_document(labels: list[str], description: str) -> str:
    """The registry JSON text for a list of labels (for small registries built in code)."""
    return json.dumps({"description": description, "labels": labels}, ensure_ascii=False, indent=2)
