"""Named Parquet tables in a folder: ``<folder>/<name>.parquet``.

The loaders project the columns each job needs, so scans read only those
columns (the Parquet reader prunes the rest).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def listing_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listing_rows")


def catalog_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalog_rows")


def page_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "page_snapshots")


def link_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "link_files")


def phone_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "phone_labels")


def condition_phrases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "condition_phrases")


def rating_exchanges(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rating_exchanges")


def search_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "search_requests")
