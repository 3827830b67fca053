"""Incremental jobs: merge a new crawl batch, resume or refresh a collection,
extend the history of ratings and votes.

They keep their durable state as Parquet tables in a folder given by the
caller and append to them; only a refreshed collection is replaced.  Spark's file commit protocol makes an
append all-or-nothing, so a job stopped midway leaves the state as it was
after the last finished run, and a re-run picks up from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from shelfwise import schemas
from shelfwise.operators import cleaning, copies, listing
from shelfwise.session import materialize
from shelfwise.streaming import logs

HISTORY = StructType([
    StructField("book_key", StringType()), StructField("from_seq", LongType()), StructField("until_seq", LongType()),
    StructField("rating", DoubleType()), StructField("rating_people", LongType()), StructField("sightings", LongType()),
    StructField("votes_change", LongType()), StructField("last_seq", LongType()),
])


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def append_first_seen(spark: SparkSession, table_path: str, batch: DataFrame) -> DataFrame:
    """Merge raw rows ``batch`` into the raw table at ``table_path``.

    A batch row is added only when its book key (url, else title; NA tokens
    as NULL, rows with neither sharing one key) is in neither the table nor
    an earlier batch row (by seq).  Existing rows never change, so merging
    the same batch again adds nothing.  Both sides of the anti join hold one
    row per key, so a heavily repeated book does not skew it.
    """
    batch = cleaning.nulls_for_na_tokens(batch.select(*schemas.BOOKS_RAW.fieldNames()))
    firsts = cleaning.dedup_first(batch).withColumn("_k", cleaning.book_key())
    existing = _read_or_none(spark, table_path)
    if existing is None:
        new_rows = firsts
    else:
        keys = existing.select(cleaning.book_key().alias("_ek")).distinct()
        new_rows = firsts.join(keys, firsts["_k"].eqNullSafe(keys["_ek"]), "left_anti")
    new_rows.drop("_k").write.mode("append").parquet(table_path)
    return spark.read.parquet(table_path)


def collect_incremental(spark: SparkSession, pages: DataFrame, state_dir: str,
                        target: int = 5200) -> DataFrame:
    """Collection that can stop and resume without redoing finished work.

    The durable progress record is the table of parsed fetches in
    ``state_dir/parsed``: a run parses only fetches whose id is not in it
    yet and appends them in one commit.  The raw rows are then derived from
    all parsed fetches, which gives the same rows and seq as a single run
    over all pages.
    """
    parsed_path = f"{state_dir.rstrip('/')}/parsed"
    fresh = pages
    done = _read_or_none(spark, parsed_path)
    if done is not None:
        fresh = pages.join(done.select("fetch_id"), "fetch_id", "left_anti")
    listing.distinct_parsed(listing.parse_fetches(fresh)).write.mode("append").parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    return listing.Collection(parsed, target, materialize=materialize, reuse_items=True).raw_rows()


def refresh_collected_books(spark: SparkSession, pages: DataFrame, state_dir: str, target: int = 5200) -> DataFrame:
    """Brings the collected raw table up to date with all fetches in ``pages``.

    Fetches that an earlier run has parsed are not parsed again.  A page counts
    with its latest successful fetch, so books that only older fetches of it held
    leave the table.  Replaces ``state_dir/books`` and returns it.
    """
    path = f"{state_dir.rstrip('/')}/books"
    collect_incremental(spark, pages, state_dir, target).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _latest_periods(spark: SparkSession, path: str) -> tuple[int, DataFrame]:
    """Number of the last finished run, and the latest period of each book after it."""
    latest = logs.read_log(spark, f"{path}/latest", HISTORY)
    run = latest.agg(F.max(logs.BATCH_COL)).first()[0]
    run = -1 if run is None else run
    return run, latest.filter(F.col(logs.BATCH_COL) == run).drop(logs.BATCH_COL)


def extend_book_history(spark: SparkSession, path: str, raw: DataFrame) -> DataFrame:
    """Extends the history of ratings and votes at ``path`` by raw rows of a later crawl.

    Only rows with a higher seq than any seen before count, so adding the same
    rows again changes nothing.  Finished periods are appended and never read
    again; a run's cost follows its own rows and the number of books.
    """
    run, latest = _latest_periods(spark, path)
    seen_upto = latest.agg(F.max("last_seq")).first()[0]
    rows = copies.sightings(raw)
    if seen_upto is not None:
        rows = copies.reopened(latest).unionByName(rows.filter(F.col("seq") > seen_upto))
    found = materialize(copies.periods(rows), "periods")
    # The latest periods are written last: they tell that the run is finished.
    logs.write_batch(found.filter("until_seq is not null"), f"{path}/finished", run + 1)
    logs.write_batch(found.filter("until_seq is null"), f"{path}/latest", run + 1)
    return book_history(spark, path)


def book_history(spark: SparkSession, path: str) -> DataFrame:
    """(book_key, from_seq, until_seq, rating, rating_people, sightings, votes_change) as stored at ``path``."""
    run, latest = _latest_periods(spark, path)
    finished = logs.read_log(spark, f"{path}/finished", HISTORY).filter(F.col(logs.BATCH_COL) <= run).drop(logs.BATCH_COL)
    return finished.unionByName(latest).drop("last_seq")
