"""Book queries against DuckDB statements of the same rules.

Each query runs over the sf0.01 tables and over the small odd tables (nulls,
repeated rows and repeated keys) and must return the same rows as its SQL.
"""

import pytest

from shelfwise.plans import book_sql, books
from helpers import ODD, SF01, assert_same_rows, duck, rows_of_duck, rows_of_spark

QUERIES = [
    "clean_raw_books", "dedup_first_book", "keep_valid_ratings", "coerce_votes",
    "extract_year", "extract_price", "clean_titles", "keep_min_votes",
    "category_counts", "category_rating_stats", "category_mean_rating",
    "rating_bands", "rating_band_shares", "rating_histogram", "catalog_totals",
    "yearly_stats", "yearly_trend", "category_year_stats", "cleaning_funnel",
    "cleaning_funnel_by_tag", "rejected_books", "top_popular",
    "top_popular_titles", "top_rated", "top_authors", "top_authors_by_tag",
    "top_popular_by_tag", "preview_books", "duplicate_groups", "tag_overlap",
    "raw_field_quality", "profile_columns", "price_stats_by_tag",
    "publisher_counts", "author_tag_spread", "title_terms_by_tag", "rank_correlations",
]

# Queries whose row order is part of the result.
ORDERED = {
    "category_counts", "category_rating_stats", "category_mean_rating",
    "rating_bands", "rating_band_shares", "rating_histogram", "yearly_stats",
    "yearly_trend", "cleaning_funnel", "top_popular", "top_popular_titles",
    "top_rated", "top_authors", "preview_books", "publisher_counts", "author_tag_spread",
}


@pytest.fixture(scope="module", params=[SF01, ODD], ids=["sf0.01", "odd"])
def root(request):
    return request.param


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql(spark, root, name):
    got = rows_of_spark(getattr(books, name)(spark, root))
    want = rows_of_duck(duck(root), getattr(book_sql, name.upper() + "_SQL"))
    assert_same_rows(got, want, ordered=name in ORDERED)
