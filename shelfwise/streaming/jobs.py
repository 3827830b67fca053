"""Named streaming queries over a catalogue folder.

Each reads its table as a stream (``books_raw`` or ``listing_pages``), runs
the streaming job until it has caught up with everything stored, and returns
the current state of its output.  Logs and checkpoints go to fresh folders
below ``out_dir`` (by default under the session's checkpoint folder); run
the same job again on the same folders and it resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise import schemas
from shelfwise.session import scratch_path
from shelfwise.streaming import books_stream, logs, pages_stream


def run_book_stream(spark: SparkSession, root: str, out_dir: str | None = None,
                    max_files_per_trigger: int | None = None) -> str:
    """Run the raw-row logging stream over ``root``'s books_raw; returns out_dir."""
    out_dir = out_dir or scratch_path(spark, "book-stream")
    stream = logs.table_stream(spark, root, "books_raw", schemas.BOOKS_RAW, max_files_per_trigger)
    logs.run_until_caught_up(books_stream.start_book_log(stream, out_dir, f"{out_dir}/_checkpoint"))
    return out_dir


def run_page_stream(spark: SparkSession, root: str, out_dir: str | None = None,
                    max_files_per_trigger: int | None = None, hourly: bool = False) -> str:
    """Run the page parsing stream (and optionally the hourly yield)."""
    out_dir = out_dir or scratch_path(spark, "page-stream")
    stream = logs.table_stream(spark, root, "listing_pages", schemas.LISTING_PAGES, max_files_per_trigger)
    logs.run_until_caught_up(pages_stream.start_page_log(stream, out_dir, f"{out_dir}/_checkpoint"))
    if hourly:
        logs.run_until_caught_up(
            pages_stream.start_hourly_yield(spark, out_dir, f"{out_dir}/_checkpoint_hourly")
        )
    return out_dir


def stream_dedup_books(spark: SparkSession, root: str) -> DataFrame:
    """Streaming: the first raw row per book once every stored row has arrived."""
    return books_stream.deduplicated(spark, run_book_stream(spark, root))


def stream_clean_books(spark: SparkSession, root: str) -> DataFrame:
    """Streaming: the clean table, upserted per micro-batch."""
    return books_stream.clean(spark, run_book_stream(spark, root))


def stream_clean_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Streaming: the rows the cleaning drops, upserted per micro-batch."""
    return books_stream.quarantine(spark, run_book_stream(spark, root))


def stream_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Streaming: clean books per category over the rows seen so far."""
    return books_stream.category_counts(spark, run_book_stream(spark, root))


def stream_extract_items(spark: SparkSession, root: str) -> DataFrame:
    """Streaming: the items table, each stored fetch parsed once."""
    return pages_stream.items(spark, run_page_stream(spark, root))


def stream_collect_books(spark: SparkSession, root: str) -> DataFrame:
    """Streaming: the raw book table collected from the pages seen so far."""
    return pages_stream.collected(spark, run_page_stream(spark, root))


def stream_hourly_page_yield(spark: SparkSession, root: str) -> DataFrame:
    """Streaming: fetches, failures and items per hour of fetch time."""
    return pages_stream.hourly_yield(spark, run_page_stream(spark, root, hourly=True))
