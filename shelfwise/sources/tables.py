"""Readers for the stored tables of a catalogue folder.

A folder holds one Parquet dataset per table (``<root>/<name>.parquet``).
Readers only build lazy scans: filters and projections applied later reach
the Parquet reader as pushed filters and a pruned read schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise import schemas
from shelfwise.session import share_package


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(table_path(root, name))


def read_books_raw(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows exported by earlier crawls: seq plus nine text columns."""
    return read_table(spark, root, "books_raw").select(*schemas.BOOKS_RAW.fieldNames())


def read_listing_pages(spark: SparkSession, root: str) -> DataFrame:
    """Stored fetches of listing pages; repeated fetch rows are copies."""
    return read_table(spark, root, "listing_pages").select(*schemas.LISTING_PAGES.fieldNames())


def read_tags(spark: SparkSession, root: str) -> DataFrame:
    """The crawl's tag list with its crawl order."""
    return read_table(spark, root, "tags").select("tag", "tag_rank")


def read_csv_exports(spark: SparkSession, root: str) -> DataFrame:
    """CSV export files stored as rows of (file_id, path, kind, written_at, body)."""
    return read_table(spark, root, "csv_exports").select(*schemas.CSV_EXPORTS.fieldNames())
