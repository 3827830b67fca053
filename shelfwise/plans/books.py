"""Named queries over the raw book rows of a catalogue folder.

Each query takes ``(spark, root)``, where ``root`` is a folder holding
``books_raw.parquet``, and returns a lazy DataFrame.  Queries over clean
books run the full cleaning first; Catalyst prunes whatever columns a report
does not use, down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import audit, cleaning, correlation, profile, reports, works
from shelfwise.sources.tables import read_books_raw
from shelfwise.sources.views import run_on_books


def raw_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows with NA tokens as NULL."""
    return read_books_raw(spark, root).transform(cleaning.nulls_for_na_tokens)


def clean_books(spark: SparkSession, root: str) -> DataFrame:
    """The clean book table (seq plus the eight clean columns)."""
    return cleaning.clean_books(read_books_raw(spark, root))


# -- cleaning steps, each over every raw row ---------------------------------

def dedup_first_book(spark: SparkSession, root: str) -> DataFrame:
    """First raw row per book key (URL, else title), NA tokens as NULL."""
    return cleaning.dedup_first(raw_rows(spark, root))


def keep_valid_ratings(spark: SparkSession, root: str) -> DataFrame:
    """(seq, rating) of raw rows whose rating is a number in [0, 10]."""
    return cleaning.keep_valid_ratings(raw_rows(spark, root)).select("seq", "rating")


def coerce_votes(spark: SparkSession, root: str) -> DataFrame:
    """(seq, rating_people) as whole numbers, 0 when unreadable."""
    return cleaning.coerce_votes(raw_rows(spark, root)).select("seq", "rating_people")


def extract_year(spark: SparkSession, root: str) -> DataFrame:
    """(seq, pub_year) from the free-form date text."""
    return cleaning.extract_year(raw_rows(spark, root)).select("seq", "pub_year")


def extract_price(spark: SparkSession, root: str) -> DataFrame:
    """(seq, price) from the price text."""
    return cleaning.extract_price(raw_rows(spark, root)).select("seq", "price")


def clean_titles(spark: SparkSession, root: str) -> DataFrame:
    """(seq, title) stripped, rows with a blank title dropped."""
    return cleaning.clean_titles(raw_rows(spark, root)).select("seq", "title")


def keep_min_votes(spark: SparkSession, root: str) -> DataFrame:
    """(seq, rating_people) of raw rows with at least ten votes."""
    return cleaning.keep_min_votes(cleaning.coerce_votes(raw_rows(spark, root))).select(
        "seq", "rating_people"
    )


def clean_raw_books(spark: SparkSession, root: str) -> DataFrame:
    """The typed book table every report reads."""
    return clean_books(spark, root)


def cleaning_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Rows left after each cleaning step (raw, deduplicated, rated, titled, final) and rows lost at each."""
    return cleaning.cleaning_funnel(read_books_raw(spark, root))


def cleaning_funnel_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """The cleaning funnel per raw tag, deduplication staying global across tags."""
    return cleaning.cleaning_funnel_by_tag(read_books_raw(spark, root))


def rejected_books(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row the cleaning drops, with the first rule that dropped it."""
    return cleaning.rejected_books(read_books_raw(spark, root))


# -- reports over clean books ------------------------------------------------

def category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clean books per category, most first."""
    return reports.category_counts(clean_books(spark, root))


def category_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean, highest and lowest rating per category, rounded half up to two places."""
    return reports.category_rating_stats(clean_books(spark, root))


def category_mean_rating(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded mean rating per non-NULL category, for the category chart."""
    return reports.category_mean_rating(clean_books(spark, root))


def rating_bands(spark: SparkSession, root: str) -> DataFrame:
    """Clean books per rating band (top band includes 10), bands with books only."""
    return reports.rating_bands(clean_books(spark, root))


def rating_band_shares(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of clean books in five half-open rating bands, for the pie chart."""
    return reports.rating_band_shares(clean_books(spark, root))


def rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Thirty equal-width bins between the lowest and highest rating, empty bins included."""
    return reports.rating_histogram(clean_books(spark, root))


def catalog_totals(spark: SparkSession, root: str) -> DataFrame:
    """Number of clean books and their overall mean rating."""
    return reports.catalog_totals(clean_books(spark, root))


def yearly_stats(spark: SparkSession, root: str) -> DataFrame:
    """Books and rounded mean rating per publication year, 1990 to 2026."""
    return reports.yearly_stats(clean_books(spark, root))


def yearly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Titled books and unrounded mean rating per year 1990 to 2026, for the trend chart."""
    return reports.yearly_trend(clean_books(spark, root))


def category_year_stats(spark: SparkSession, root: str) -> DataFrame:
    """Books and rounded mean rating per category and publication year, 1990 to 2026."""
    return reports.category_year_stats(clean_books(spark, root))


def top_popular(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most-voted clean books."""
    return reports.top_popular(clean_books(spark, root))


def top_popular_titles(spark: SparkSession, root: str) -> DataFrame:
    """Titles and votes of the fifteen most-voted books, for the bar chart."""
    return reports.top_popular_titles(clean_books(spark, root))


def top_rated(spark: SparkSession, root: str) -> DataFrame:
    """The twenty best-rated books among those rated at least 9 with at least 1000 votes."""
    return reports.top_rated(clean_books(spark, root))


def top_authors(spark: SparkSession, root: str) -> DataFrame:
    """The twenty authors with the most clean books."""
    return reports.top_authors(clean_books(spark, root))


def top_popular_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most-voted clean books within each category."""
    return reports.top_popular_by_tag(clean_books(spark, root))


def top_authors_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most prolific authors within each category."""
    return reports.top_authors_by_tag(clean_books(spark, root))


def price_stats_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """Priced books and exact price summary per category."""
    return reports.price_stats_by_tag(clean_books(spark, root))


def preview_books(spark: SparkSession, root: str) -> DataFrame:
    """The first ten clean rows in input order."""
    return reports.preview_books(clean_books(spark, root))


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per clean column: counts and top value, or mean, deviation, quartiles and range."""
    return profile.profile_columns(clean_books(spark, root))


def approx_profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """The column profile with sketched quartiles and distinct counts, for very large tables."""
    return profile.approx_profile_columns(clean_books(spark, root))


def approx_rating_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketched quartiles and 90th percentile of rating per category."""
    return profile.approx_rating_quantiles(clean_books(spark, root))


def approx_distinct_authors_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of distinct authors per category."""
    return profile.approx_distinct_authors_by_tag(clean_books(spark, root))


def approx_top_authors(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most prolific authors from bounded-memory summaries, with estimated counts."""
    return profile.approx_top_authors(clean_books(spark, root))


def publisher_counts(spark: SparkSession, root: str) -> DataFrame:
    """Books and mean rating of publishers with at least three books."""
    return reports.publisher_counts(clean_books(spark, root))


def title_terms_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """Titles with each word, per category and in all, for word clouds and keywords."""
    return reports.title_terms_by_tag(clean_books(spark, root))


def rank_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Whether price, year, rating and votes rise together, by rank."""
    return correlation.rank_correlations(clean_books(spark, root), ["price", "pub_year", "rating", "rating_people"])


def group_same_books(spark: SparkSession, root: str) -> DataFrame:
    """Which clean books are the same work under other addresses or without one."""
    return works.group_same_books(cleaning.clean_books(read_books_raw(spark, root), "url"))


# -- audits of the raw rows --------------------------------------------------

def raw_field_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per raw column: NULLs, NA tokens, blank texts and distinct usable values."""
    return profile.raw_field_quality(read_books_raw(spark, root))


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Books that occur more than once in the raw rows, with copies, tags and first row."""
    return audit.duplicate_groups(raw_rows(spark, root))


def tag_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Books listed under each pair of categories before deduplication."""
    return audit.tag_overlap(raw_rows(spark, root))


def author_tag_spread(spark: SparkSession, root: str) -> DataFrame:
    """Authors listed under several categories, before deduplication."""
    return audit.author_tag_spread(raw_rows(spark, root))


# -- ad-hoc SQL ----------------------------------------------------------------

DEFAULT_BOOKS_SQL = (
    "SELECT tag, COUNT(*) AS book_count, ROUND(AVG(rating), 2) AS avg_rating "
    "FROM books GROUP BY tag ORDER BY book_count DESC, tag"
)


def query_books(spark: SparkSession, root: str, sql: str = DEFAULT_BOOKS_SQL) -> DataFrame:
    """Expose the clean table as the temporary view ``books`` and run ``sql``."""
    return run_on_books(clean_books(spark, root), sql)

