"""Named queries over stored listing pages.

``root`` is a folder holding ``listing_pages.parquet`` and ``tags.parquet``.
Queries that use the parsed fetches more than once write them to a table
below the checkpoint folder first, so the HTML of each fetch is parsed
exactly once per run and a lost executor never forces a re-parse from the
raw pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import text
from shelfwise.operators import contributors, listing
from shelfwise.session import materialize as write_and_read
from shelfwise.sources.tables import read_listing_pages, read_tags

DEFAULT_BASE_URL = "https://books.example.org"
QUOTA_TARGET = 5200


def parsed_fetches(spark: SparkSession, root: str, materialize: bool = True) -> DataFrame:
    """Distinct stored fetches with their parsed items, written once below
    the checkpoint folder when ``materialize``."""
    parsed = listing.distinct_parsed(listing.parse_fetches(read_listing_pages(spark, root)))
    return write_and_read(parsed, "parsed-fetches") if materialize else parsed


def _item_texts(spark: SparkSession, root: str) -> DataFrame:
    parsed = parsed_fetches(spark, root, materialize=False)
    return parsed.select("fetch_id", F.posexplode("items").alias("position", "item")).select(
        "fetch_id", F.col("position").cast("int").alias("position"), "item.*"
    )


def extract_listing_items(spark: SparkSession, root: str) -> DataFrame:
    """One row per book item of every distinct stored fetch."""
    return listing.extract_listing_items(read_listing_pages(spark, root))


def split_publication(spark: SparkSession, root: str) -> DataFrame:
    """(fetch_id, position, pub_text, author, publisher, pub_date, price)."""
    items = _item_texts(spark, root)
    parts = listing.split_publication(F.col("pub_text"))
    return items.select("fetch_id", "position", "pub_text", *[v.alias(k) for k, v in parts.items()])


def extract_vote_count(spark: SparkSession, root: str) -> DataFrame:
    """(fetch_id, position, votes_text, rating_people)."""
    items = _item_texts(spark, root)
    return items.select(
        "fetch_id", "position", "votes_text",
        text.votes_text_digits("votes_text").alias("rating_people"),
    )


def _collection(spark: SparkSession, root: str, target: int = QUOTA_TARGET,
                reuse_items: bool = False) -> listing.Collection:
    """The collection over parsed fetches.  The representative fetch per
    page is written once (parsing happens in that same pass);
    ``reuse_items`` also stores the flagged items for outputs that read
    them more than once."""
    return listing.Collection(parsed_fetches(spark, root, materialize=False), target,
                              materialize=write_and_read, reuse_items=reuse_items)


def cut_after_empty_pages(spark: SparkSession, root: str) -> DataFrame:
    """Per tag, the non-empty pages kept before two empty pages in a row."""
    parsed = parsed_fetches(spark, root, materialize=False)
    return listing.cut_after_empty_pages(listing.page_log(listing.page_fetches(parsed)))


def apply_tag_quota(spark: SparkSession, root: str, target: int = QUOTA_TARGET) -> DataFrame:
    """Per crawled tag: new items, rows collected before it and whether it is kept."""
    return _collection(spark, root, target).quota


def page_yield(spark: SparkSession, root: str) -> DataFrame:
    """Per kept page in crawl order: items seen, items new to the crawl and the running total."""
    return _collection(spark, root).page_yield


def collect_books_from_pages(spark: SparkSession, root: str, target: int = QUOTA_TARGET) -> DataFrame:
    """The raw book table a sequential crawl of the stored pages collects."""
    return _collection(spark, root, target, reuse_items=True).raw_rows()


def page_fetch_health(spark: SparkSession, root: str) -> DataFrame:
    """Per tag: stored, failed and empty pages, items, kept pages and last kept page."""
    return listing.page_fetch_health(parsed_fetches(spark, root))


def listing_frontier(spark: SparkSession, root: str, base_url: str = DEFAULT_BASE_URL,
                     pages: int = 50, page_size: int = 20) -> DataFrame:
    """Every listing page address to fetch, per tag and page."""
    return listing.listing_frontier(read_tags(spark, root), base_url, pages, page_size)


def plan_next_fetches(spark: SparkSession, root: str, base_url: str = DEFAULT_BASE_URL, page_size: int = 20) -> DataFrame:
    """Failed, missing and next pages of every tag, for the crawl to go on with."""
    return listing.plan_next_fetches(read_tags(spark, root), parsed_fetches(spark, root), base_url, page_size)


def list_book_contributors(spark: SparkSession, root: str) -> DataFrame:
    """Every author and translator of every listed book, co-authors included."""
    return contributors.list_contributors(listing.parse_fetches(read_listing_pages(spark, root)))
