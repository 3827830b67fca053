"""Property tests on generated raw rows.

The rows are made up for the test from small pools of awkward values
(padding, NA tokens, full-width digits, thousands separators, repeated
URLs and titles), so duplicates and every cleaning rule occur often.  The
Spark cleaning is compared with a plain-Python statement of the same rules,
and the reports with invariants they must keep.
"""

import math
import re

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfwise import schemas
from shelfwise.functions.text import NA_TOKENS
from shelfwise.operators import cleaning, reports

TAGS = [None, "科幻", "诗歌", "data science", " 诗歌"]
TITLES = [None, "", "NaN", "   ", "　Tide\t", "Tide", "Stone", "Salt & Stone", "NULL", "\x1cX\x1f"]
URLS = [None, "", "N/A", "https://books.example.org/subject/1/", "https://books.example.org/subject/1",
        "http://books.example.org/subject/1/", "https://books.example.org/subject/2/"]
RATINGS = [None, "", "8.5", " 9.0 ", "10", "10.0", "0", "-0.1", "11.5", "8.5d", "unrated", "暂无", "NaN",
           "7", "6.0", "5.9", "9.95", "1e1", ".5"]
VOTES = [None, "", "12", "9", "10", "12.7", "1e3", "1,234", "inf", "少于10", "99999999999999999999", " 15 ", "-20"]
# Date and price texts with the year and the amount that a reader would take from them.
YEARS = {
    None: None, "2012-8": 2012, "1998年5月": 1998, "9787201912345": 2019, "1887-5": None,
    "２０１１-３": None, "March 2015": 2015, "不详": None, "2036-10": 2036,
}
AMOUNTS = {
    None: None, "39.50元": 39.5, "CNY 1,280.00": 1280.0, "39.": 39.0, ".5": 5.0, "-3": 3.0,
    "３９元": 39.0, "free": None, "NT$ 218": 218.0, "USD 5.60": 5.6, "39元": 39.0,
}
DATES, PRICES = list(YEARS), list(AMOUNTS)

ROW = st.tuples(
    st.sampled_from(TAGS), st.sampled_from(TITLES), st.sampled_from(["A", " A ", "未知", None, "", "B"]),
    st.sampled_from(["P", None]), st.sampled_from(DATES), st.sampled_from(PRICES),
    st.sampled_from(RATINGS), st.sampled_from(VOTES), st.sampled_from(URLS),
)
ROWS = st.lists(ROW, min_size=1, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _na(v):
    return None if v is None or v in NA_TOKENS else v


def _number(t):
    if t is None:
        return None
    s = t.strip()
    return float(s) if NUMBER.fullmatch(s) else None


def _votes(t):
    d = _number(t)
    if d is None or math.isinf(d):
        return 0
    v = math.trunc(d)
    return v if -2 ** 63 <= v < 2 ** 63 else 0


def python_clean(rows):
    """The cleaning rules, row by row in plain Python."""
    raw = [(seq,) + tuple(_na(v) for v in r) for seq, r in enumerate(rows)]
    seen, out = set(), []
    for row in raw:
        seq, tag, title, author, publisher, pub_date, price, rating, votes, url = row
        key = url if url is not None else title
        if key in seen:
            continue
        seen.add(key)
        r = _number(rating)
        if r is None or not (0 <= r <= 10):
            continue
        t = title.strip() if title is not None else None
        if t == "":
            continue
        v = _votes(votes)
        if v < 10:
            continue
        out.append((seq, tag, t, author, publisher, YEARS[pub_date], AMOUNTS[price], r, v))
    return out


def _raw_df(spark, rows, partitions=None):
    df = spark.createDataFrame([(i,) + r for i, r in enumerate(rows)], schemas.BOOKS_RAW)
    return df.repartition(partitions) if partitions else df


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


@SETTINGS
@given(rows=ROWS)
def test_cleaning_matches_python_rules(spark, rows):
    got = _sorted(cleaning.clean_books(_raw_df(spark, rows)))
    assert got == sorted(python_clean(rows), key=repr)


@SETTINGS
@given(rows=ROWS, parts=st.integers(1, 5))
def test_results_do_not_depend_on_partitioning(spark, rows, parts):
    one = cleaning.clean_books(_raw_df(spark, rows))
    many = cleaning.clean_books(_raw_df(spark, rows, parts))
    assert _sorted(one) == _sorted(many)
    assert _sorted(reports.category_rating_stats(one)) == _sorted(reports.category_rating_stats(many))
    assert _sorted(cleaning.rejected_books(_raw_df(spark, rows, parts))) == _sorted(
        cleaning.rejected_books(_raw_df(spark, rows)))


@SETTINGS
@given(rows=ROWS)
def test_dedup_is_idempotent_and_funnel_never_rises(spark, rows):
    raw = cleaning.nulls_for_na_tokens(_raw_df(spark, rows))
    once = cleaning.dedup_first(raw)
    assert _sorted(cleaning.dedup_first(once)) == _sorted(once)
    funnel = [r.rows for r in cleaning.cleaning_funnel(_raw_df(spark, rows)).orderBy("step").collect()]
    assert funnel[0] == len(rows)
    assert all(a >= b for a, b in zip(funnel, funnel[1:]))
    assert funnel[-1] == len(python_clean(rows))
    rejected = cleaning.rejected_books(_raw_df(spark, rows)).count()
    assert rejected + funnel[-1] == len(rows)


@SETTINGS
@given(rows=ROWS)
def test_report_sums(spark, rows):
    books = cleaning.clean_books(_raw_df(spark, rows))
    n = books.count()
    assert sum(r.cnt for r in reports.rating_bands(books).collect()) == n
    assert sum(r.book_count for r in reports.category_counts(books).collect()) == n
    shares = reports.rating_band_shares(books).collect()
    assert len(shares) == 5
    assert sum(r.cnt for r in shares) == books.filter("rating < 10").count()
    if n:
        hist = reports.rating_histogram(books).collect()
        ratings = [r.rating for r in books.collect()]
        counts, edges = np.histogram(ratings, bins=30)
        assert [r.cnt for r in hist] == counts.tolist()
        assert [r.bin_lo for r in hist] == pytest.approx(edges[:-1].tolist(), rel=1e-12, abs=1e-12)


@pytest.mark.parametrize("ratings,mean", [([8.0, 8.1, 8.1, 8.1], 8.08), ([8.2, 8.3], 8.25), ([9.0], 9.0)])
def test_half_up_rounding(spark, ratings, mean):
    books = spark.createDataFrame([(i, "t", r) for i, r in enumerate(ratings)], "seq bigint, tag string, rating double")
    assert reports.category_rating_stats(books).first().avg_rating == mean


def test_histogram_single_value(spark):
    books = spark.createDataFrame([(i, 8.0) for i in range(5)], "seq bigint, rating double")
    hist = reports.rating_histogram(books).collect()
    assert hist[0].bin_lo == 7.5 and hist[-1].bin_hi == pytest.approx(8.5)
    assert [r.bin for r in hist if r.cnt] == [15] and hist[15].cnt == 5


def test_hot_book_holding_a_third_of_rows(spark):
    # Made-up rows: one promoted URL holds a third of all rows, spread over
    # many partitions, with the first copy invalid and later copies valid.
    rows = []
    for i in range(3000):
        if i % 3 == 0:
            rows.append(("科幻", f"Promo {i}", "A", "P", "2012-8", "39元", "x" if i == 0 else "9.1", "50",
                         "https://books.example.org/subject/1/"))
        else:
            rows.append((TAGS[i % 4 + 1], f"Book {i % 700}", "B", "P", DATES[i % 9], PRICES[i % 10],
                         RATINGS[i % 19], VOTES[i % 13], None if i % 5 else f"https://books.example.org/subject/{i}/"))
    got = _sorted(cleaning.clean_books(_raw_df(spark, rows, 12)))
    assert got == sorted(python_clean(rows), key=repr)
    assert not any(r[2] and r[2].startswith("Promo") for r in got)
