"""Named queries over stored CSV export files, and the report export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import crawls, reports
from shelfwise.plans.books import clean_books
from shelfwise.session import materialize, scratch_path
from shelfwise.sources import csv_exports, csv_files
from shelfwise.sources.tables import read_books_raw, read_csv_exports


def ingest_raw_csv_exports(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the valid raw export files: file_id, line and nine texts."""
    rows, _ = csv_exports.raw_export_rows(read_csv_exports(spark, root))
    return rows


def ingest_clean_csv_exports(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the valid clean export files, typed as the book table."""
    rows, _ = csv_exports.clean_export_rows(read_csv_exports(spark, root))
    return rows


def analysis_reports(books: DataFrame) -> dict[str, DataFrame]:
    """The five exported analysis reports, by export name."""
    return {
        "cat_count": reports.category_counts(books),
        "cat_rating": reports.category_rating_stats(books),
        "rating_dist": reports.rating_bands(books),
        "year_stat": reports.yearly_stats(books),
        "top_popular": reports.top_popular(books).drop("rank"),
    }


def export_reports(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the five reports as single headed CSV files below ``out_dir``
    (a fresh folder under the checkpoint folder when not given) and return
    (report, rows) read back from the files."""
    out_dir = out_dir or scratch_path(spark, "reports")
    return csv_files.export_reports(spark, analysis_reports(clean_books(spark, root)), out_dir)


def export_records(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine) of the raw export files.  The rows have their place in
    the files as ``seq`` and are written first, so that each file is split once."""
    rows, bad = csv_exports.raw_export_records(read_csv_exports(spark, root))
    return materialize(crawls.ordered_exports(rows), "export-rows"), bad


def compare_crawls(spark: SparkSession, root: str) -> DataFrame:
    """Books that the exported crawl has anew, no longer has, or has with other ratings or votes."""
    return crawls.compare_crawls(read_books_raw(spark, root), export_records(spark, root)[0])


def csv_export_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """(file_id, path, kind, reason) of every stored export file, raw or
    clean, that fails validation."""
    exports_df = read_csv_exports(spark, root)
    _, raw_bad = csv_exports.raw_export_rows(exports_df)
    _, clean_bad = csv_exports.clean_export_rows(exports_df)
    return raw_bad.withColumn("kind", F.lit("raw")).unionByName(
        clean_bad.withColumn("kind", F.lit("clean"))
    ).select("file_id", "path", "kind", "reason")
