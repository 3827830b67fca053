"""Streaming jobs: arrival in any order, restart from the checkpoint, and
results equal to the batch queries once every row has arrived."""

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from shelfwise.plans import books, pages
from shelfwise.streaming import books_stream, jobs, pages_stream
from helpers import ODD


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _split(table, order, n, dest, name):
    """Write the rows of a stored table into n parquet files, in the given
    order, named <name>-<i>.parquet (an arrival order made up for the test)."""
    for i in range(n):
        duckdb.sql(
            f"COPY (SELECT * EXCLUDE (_r) FROM (SELECT *, row_number() OVER (ORDER BY {order}) AS _r "
            f"FROM read_parquet('{ODD}/{table}.parquet')) WHERE _r % {n} = {i}) "
            f"TO '{dest}/{name}-{i}.parquet' (FORMAT parquet)"
        )


@pytest.fixture(scope="module")
def book_source():
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staged = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Arrival order by a hash of seq, so earlier copies of a book often
    # arrive after later ones.
    _split("books_raw", "hash(seq)", 4, staged, "books_raw")
    return src, staged


def test_book_stream_restart_matches_batch(spark, book_source):
    src, staged = book_source
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i in (0, 1):
        os.rename(f"{staged}/books_raw-{i}.parquet", f"{src}/books_raw-{i}.parquet")
    jobs.run_book_stream(spark, src, out, max_files_per_trigger=1)
    partial = books_stream.deduplicated(spark, out).count()
    for i in (2, 3):
        os.rename(f"{staged}/books_raw-{i}.parquet", f"{src}/books_raw-{i}.parquet")
    jobs.run_book_stream(spark, src, out, max_files_per_trigger=1)
    jobs.run_book_stream(spark, src, out, max_files_per_trigger=1)
    assert partial > 0
    assert books_stream.raw_rows(spark, out).count() == books.raw_rows(spark, ODD).count()
    assert _rows(books_stream.deduplicated(spark, out)) == _rows(books.dedup_first_book(spark, ODD))
    assert _rows(books_stream.clean(spark, out)) == _rows(books.clean_raw_books(spark, ODD))
    assert _rows(books_stream.quarantine(spark, out)) == _rows(books.rejected_books(spark, ODD))
    assert _rows(books_stream.category_counts(spark, out)) == _rows(books.category_counts(spark, ODD))


def test_page_stream_restart_matches_batch(spark):
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staged = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Arrival in fetched_at order; consecutive repeated rows of a fetch land
    # in different files.
    _split("listing_pages", "fetched_at, fetch_id", 3, staged, "listing_pages")
    os.rename(f"{staged}/listing_pages-0.parquet", f"{src}/listing_pages-0.parquet")
    jobs.run_page_stream(spark, src, out, max_files_per_trigger=1, hourly=True)
    for i in (1, 2):
        os.rename(f"{staged}/listing_pages-{i}.parquet", f"{src}/listing_pages-{i}.parquet")
    jobs.run_page_stream(spark, src, out, max_files_per_trigger=1, hourly=True)
    assert _rows(pages_stream.items(spark, out)) == _rows(pages.extract_listing_items(spark, ODD))
    assert _rows(pages_stream.collected(spark, out)) == _rows(pages.collect_books_from_pages(spark, ODD))
    parsed = pages.parsed_fetches(spark, ODD, materialize=False)
    want = parsed.groupBy(F.date_trunc("hour", "fetched_at").alias("hour")).agg(
        F.count(F.lit(1)), F.count_if("failed"), F.coalesce(F.sum("n_items"), F.lit(0)).cast("bigint")
    )
    assert _rows(pages_stream.hourly_yield(spark, out)) == _rows(want)
