"""Multi-output jobs: collection, cleaning, analysis, chart data, end to end.

Each job writes its outputs below ``out_dir`` (a fresh folder under the
session's checkpoint folder when not given) and returns a small summary
DataFrame of what it wrote.  Stage boundaries are written tables: the raw
table after collection, the clean table after cleaning.  Later stages read
those tables back, so every report reuses one materialized input instead of
re-running the stages before it, and a lost executor only repeats work
since the last written table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.operators import cleaning, copies, crawls, listing, profile, reports
from shelfwise.plans.exports import analysis_reports, export_records
from shelfwise.plans.incremental import extend_book_history
from shelfwise.plans.pages import QUOTA_TARGET, parsed_fetches
from shelfwise.plans.pages import collect_books_from_pages as collected_rows
from shelfwise.session import materialize, scratch_path
from shelfwise.sources import csv_files
from shelfwise.sources.large_csv import read_large_csv
from shelfwise.sources.tables import read_books_raw


def _summary(name_col: str, tables: dict[str, DataFrame]) -> DataFrame:
    """(name, rows) per table."""
    parts = [df.agg(F.lit(name).alias(name_col), F.count(F.lit(1)).alias("rows")) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def run_collection(spark: SparkSession, root: str, out_dir: str, target: int = QUOTA_TARGET) -> DataFrame:
    """Stored pages -> raw book table.

    Writes ``raw_csv`` (headed UTF-8 CSV in seq order, overwriting) and
    ``page_yield`` (CSV); returns the raw rows read back from the CSV.
    """
    c = listing.Collection(parsed_fetches(spark, root, materialize=False), target,
                           materialize=materialize, reuse_items=True)
    raw_path = f"{out_dir}/raw_csv"
    csv_files.write_books_csv(c.raw_rows().orderBy("seq"), raw_path, schemas.RAW_TEXT_COLUMNS)
    csv_files.write_books_csv(c.page_yield, f"{out_dir}/page_yield")
    return csv_files.read_raw_csv(spark, raw_path)


def run_cleaning(spark: SparkSession, raw: DataFrame, out_dir: str, with_reports: bool = True) -> DataFrame:
    """Raw rows -> clean table, quarantine and cleaning reports.

    The per-row rule outcomes are written once (``flags``); the clean table
    (``books``), the quarantine next to it (``rejected``), the funnel, the
    ten-row preview and the column profile all derive from that table.
    Without ``with_reports`` only the clean table and the quarantine are
    written.  Returns the clean table read back.
    """
    flags_path = f"{out_dir}/flags"
    cleaning.cleaning_flags(raw).write.mode("overwrite").parquet(flags_path)
    flags = spark.read.parquet(flags_path)
    books_path = f"{out_dir}/books"
    cleaning.clean_from_flags(flags).write.mode("overwrite").parquet(books_path)
    cleaning.rejected_from_flags(flags).write.mode("overwrite").parquet(f"{out_dir}/rejected")
    books = spark.read.parquet(books_path)
    if not with_reports:
        return books
    csv_files.write_books_csv(cleaning.funnel_from_flags(flags).coalesce(1), f"{out_dir}/funnel")
    csv_files.write_books_csv(reports.preview_books(books).coalesce(1), f"{out_dir}/preview")
    csv_files.write_books_csv(profile.profile_columns(books).coalesce(1), f"{out_dir}/profile")
    return books


def run_analysis(spark: SparkSession, books: DataFrame, out_dir: str) -> DataFrame:
    """The five exported reports plus the two printed rankings.

    Returns (report, rows, exported).
    """
    exported = analysis_reports(books)
    written = csv_files.export_reports(spark, exported, f"{out_dir}/reports").withColumn(
        "exported", F.lit(True)
    )
    printed = _summary("report", {
        "top_rated": reports.top_rated(books),
        "top_authors": reports.top_authors(books),
    }).withColumn("exported", F.lit(False))
    return written.unionByName(printed)


def chart_tables(books: DataFrame) -> dict[str, DataFrame]:
    """The table behind each of the six charts (and the mean line of the
    histogram)."""
    return {
        "category_count": reports.category_counts(books),
        "category_avg_rating": reports.category_mean_rating(books),
        "rating_hist": reports.rating_histogram(books),
        "rating_hist_mean": reports.catalog_totals(books),
        "rating_pie": reports.rating_band_shares(books),
        "year_trend": reports.yearly_trend(books),
        "top_popular": reports.top_popular_titles(books),
    }


def run_charts(spark: SparkSession, books: DataFrame, out_dir: str) -> DataFrame:
    """Writes each chart table as one headed CSV; returns (chart, rows)."""
    tables = chart_tables(books)
    for name, df in tables.items():
        csv_files.write_books_csv(df.coalesce(1), f"{out_dir}/charts/{name}")
    return _summary("chart", {n: spark.read.options(**csv_files.READ_OPTIONS).csv(f"{out_dir}/charts/{n}")
                              for n in tables})


def _clean_table(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    return run_cleaning(spark, read_books_raw(spark, root), out_dir)


def analyse_book_reports(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw rows of ``root``, then export the analysis reports."""
    out_dir = out_dir or scratch_path(spark, "analysis")
    return run_analysis(spark, _clean_table(spark, root, out_dir), out_dir)


def chart_data_tables(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw rows of ``root``, then write the chart tables."""
    out_dir = out_dir or scratch_path(spark, "charts")
    return run_charts(spark, _clean_table(spark, root, out_dir), out_dir)


def books_end_to_end(spark: SparkSession, root: str, out_dir: str | None = None,
                     source: str = "pages", raw_csv: str | None = None) -> DataFrame:
    """Collection (from stored pages, or from raw CSV files at ``raw_csv``),
    cleaning, every report and every chart table in one job.

    Returns (stage, name, rows) for everything written.
    """
    out_dir = out_dir or scratch_path(spark, "end-to-end")
    if source == "pages":
        raw = run_collection(spark, root, f"{out_dir}/collect")
    elif source == "csv":
        if not raw_csv:
            raise ValueError("source='csv' needs raw_csv, a path of raw CSV files")
        raw = csv_files.read_raw_csv(spark, raw_csv)
    else:
        raise ValueError(f"unknown source {source!r}")
    books = run_cleaning(spark, raw, f"{out_dir}/clean")
    analysis = run_analysis(spark, books, out_dir).select(
        F.lit("analysis").alias("stage"), F.col("report").alias("name"), "rows"
    )
    charts = run_charts(spark, books, out_dir).select(
        F.lit("charts").alias("stage"), F.col("chart").alias("name"), "rows"
    )
    counts = _summary("name", {"raw": raw, "books": books}).select(
        F.lit("tables").alias("stage"), "name", "rows"
    )
    return counts.unionByName(analysis).unionByName(charts)


def clean_raw_books(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The cleaning job over ``root``'s raw rows: writes the clean table, the
    quarantine next to it, the funnel, the preview and the profile below
    ``out_dir`` and returns the clean table as written."""
    out_dir = out_dir or scratch_path(spark, "clean")
    return run_cleaning(spark, read_books_raw(spark, root), out_dir)


def rejected_books(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The cleaning job, returning the quarantine table it wrote next to the
    clean table."""
    out_dir = out_dir or scratch_path(spark, "clean")
    run_cleaning(spark, read_books_raw(spark, root), out_dir, with_reports=False)
    return spark.read.parquet(f"{out_dir}/rejected")


def collect_books_from_pages(spark: SparkSession, root: str, out_dir: str | None = None,
                             target: int = QUOTA_TARGET) -> DataFrame:
    """The collection job over ``root``'s stored pages: writes the raw table
    as headed CSV and the page yield log below ``out_dir`` and returns the
    raw rows read back from the CSV."""
    out_dir = out_dir or scratch_path(spark, "collect")
    return run_collection(spark, root, out_dir, target)


def consolidate_book_sources(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One clean catalogue from the raw table, the export files and the stored pages.

    Writes ``catalogue``, overwriting, and ``quarantine``, the export files that
    could not be read, each with the reason.  Returns the catalogue as written.
    """
    out_dir = out_dir or scratch_path(spark, "consolidated")
    files, bad = export_records(spark, root)
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    pages = materialize(collected_rows(spark, root), "collected-rows")
    catalogue = crawls.consolidate({"table": read_books_raw(spark, root), "files": files, "pages": pages})
    catalogue.write.mode("overwrite").parquet(f"{out_dir}/catalogue")
    return spark.read.parquet(f"{out_dir}/catalogue")


def clean_large_csv(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Cleans one raw CSV file that several tasks read together.

    Writes ``books``, overwriting, and returns it: the clean columns and
    ``line``, the record each book was found in.
    """
    out_dir = out_dir or scratch_path(spark, "large-csv")
    raw = materialize(read_large_csv(spark, path, schemas.RAW_TEXT_COLUMNS).withColumnRenamed("line", "seq"), "csv-rows")
    cleaning.clean_books(raw).withColumnRenamed("seq", "line").write.mode("overwrite").parquet(f"{out_dir}/books")
    return spark.read.parquet(f"{out_dir}/books")


def merge_book_copies(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One complete record per book from all its raw rows.

    Writes ``merged``, overwriting, and returns it.
    """
    out_dir = out_dir or scratch_path(spark, "merged-copies")
    copies.merge_book_copies(read_books_raw(spark, root)).write.mode("overwrite").parquet(f"{out_dir}/merged")
    return spark.read.parquet(f"{out_dir}/merged")


def track_book_history(spark: SparkSession, root: str, history_dir: str | None = None) -> DataFrame:
    """How each book's rating and votes changed over all crawls.

    Extends the history stored at ``history_dir`` by the rows it hasn't seen.
    """
    return extend_book_history(spark, history_dir or scratch_path(spark, "book-history"), read_books_raw(spark, root))
