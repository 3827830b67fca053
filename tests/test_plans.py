"""Physical plans keep the properties that make the queries scale.

* Python runs only where Spark has no built-in: the HTML helper (page
  queries), the CSV record splitter (export ingest) and the per-partition
  author summaries.
* No query plans a cross join.
* Top-k per group limits rows before its shuffle (partial WindowGroupLimit).
* Deduplication never shuffles rows by book key: the key is aggregated with
  partial aggregation and rows are joined back on seq.
"""

import re

import pytest

from shelfwise.plans import books, exports, pages
from helpers import SF01

PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|MapInPandas|MapInArrow|FlatMapGroupsInPandas")
CROSS_JOINS = re.compile(r"CartesianProduct|BroadcastNestedLoopJoin")

BOOK_QUERIES = [
    "clean_raw_books", "dedup_first_book", "keep_valid_ratings", "coerce_votes", "extract_year",
    "extract_price", "clean_titles", "keep_min_votes", "category_counts", "category_rating_stats",
    "category_mean_rating", "rating_bands", "rating_band_shares", "rating_histogram",
    "catalog_totals", "yearly_stats", "yearly_trend", "category_year_stats", "cleaning_funnel",
    "cleaning_funnel_by_tag", "rejected_books", "top_popular", "top_popular_titles", "top_rated",
    "top_authors", "top_popular_by_tag", "top_authors_by_tag", "preview_books", "profile_columns",
    "approx_profile_columns", "approx_rating_quantiles", "approx_distinct_authors_by_tag",
    "duplicate_groups", "tag_overlap", "raw_field_quality", "price_stats_by_tag",
    "publisher_counts", "author_tag_spread", "title_terms_by_tag", "rank_correlations", "group_same_books",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BOOK_QUERIES)
def test_book_queries_stay_in_the_jvm(spark, name):
    plan = _plan(getattr(books, name)(spark, SF01))
    assert not PYTHON_NODES.search(plan), name
    assert not CROSS_JOINS.search(plan), name


@pytest.mark.parametrize("name", ["top_popular_by_tag", "top_authors_by_tag"])
def test_top_k_per_group_limits_before_shuffle(spark, name):
    plan = _plan(getattr(books, name)(spark, SF01))
    assert "WindowGroupLimit" in plan


def test_dedup_aggregates_the_key_and_joins_on_seq(spark):
    plan = _plan(books.dedup_first_book(spark, SF01))
    assert "partial_min(seq" in plan
    assert not re.search(r"Window \[", plan)


def test_python_only_in_the_html_helper(spark):
    plan = _plan(pages.extract_listing_items(spark, SF01))
    assert "ArrowEvalPython" in plan and "extract_items" in plan
    assert not CROSS_JOINS.search(plan)
    scan_side = plan.split("ArrowEvalPython")[1]
    assert "html" in scan_side


def test_python_only_in_the_csv_splitter(spark):
    plan = _plan(exports.ingest_raw_csv_exports(spark, SF01))
    assert len(PYTHON_NODES.findall(plan)) == 1 and not CROSS_JOINS.search(plan)


def test_scan_prunes_columns(spark):
    plan = _plan(books.category_counts(spark, SF01))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    # Category counts never need author, publisher, date or price.
    for read in schemas:
        for unused in ("author", "publisher", "pub_date", "price"):
            assert unused not in read
