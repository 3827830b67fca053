"""Single-value cases of the text rules, one table per rule."""

import pytest

from shelfwise.functions import text
from shelfwise.operators import cleaning, reports


def _one(spark, value, expr):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(expr(df["v"])).first()[0]


@pytest.mark.parametrize("value,ok", [
    ("0", True), ("10", True), ("8.5", True), (" 8.5 ", True), ("1e1", True),
    ("-0.1", False), ("10.1", False), ("unrated", False), ("8.5d", False), ("NaN", False),
    ("inf", False), ("", False), (None, False), ("暂无", False),
])
def test_valid_ratings(spark, value, ok):
    df = spark.createDataFrame([(1, value)], "seq bigint, rating string")
    assert cleaning.keep_valid_ratings(cleaning.nulls_for_na_tokens(df, ["rating"])).count() == int(ok)


@pytest.mark.parametrize("value,votes", [
    ("12", 12), ("12.7", 12), ("1e3", 1000), ("1,234", 0), (None, 0), ("inf", 0),
    ("少于10", 0), ("99999999999999999999", 0), (" 15 ", 15),
])
def test_vote_counts(spark, value, votes):
    assert _one(spark, value, text.vote_count) == votes


@pytest.mark.parametrize("value,year", [
    ("2012-8", 2012), ("1998年5月", 1998), ("9787201912345", 2019), ("1887-5", None),
    ("２０１１-３", None), ("March 2015", 2015), ("不详", None), (None, None),
])
def test_years(spark, value, year):
    assert _one(spark, value, text.year_from_text) == year


@pytest.mark.parametrize("value,price", [
    ("39.50元", 39.5), ("CNY 1,280.00", 1280.0), ("39.", 39.0), (".5", 5.0), ("-3", 3.0),
    ("３９元", 39.0), ("free", None), (None, None),
])
def test_prices(spark, value, price):
    assert _one(spark, value, text.price_from_text) == price


@pytest.mark.parametrize("value,title", [
    ("　T\t", "T"), ("  a  b  ", "a  b"), ("\x1cX\x1f", "X"), ("   ", ""), (None, None),
])
def test_title_strip(spark, value, title):
    assert _one(spark, value, text.ustrip) == title


@pytest.mark.parametrize("value,name", [
    ("A", "A"), ("  A ", "A"), ("未知", None), (" 未知 ", None), ("", None), (None, None), ("[美] A", "[美] A"),
])
def test_author_names(spark, value, name):
    assert _one(spark, value, text.author_name) == name


@pytest.mark.parametrize("token", list(text.NA_TOKENS))
def test_na_tokens_become_null(spark, token):
    assert _one(spark, token, text.na_to_null) is None


def test_bands(spark):
    books = spark.createDataFrame([(i, r) for i, r in enumerate([5.9, 6.0, 9.0, 10.0])], "seq bigint, rating double")
    assert {r.rating_range: r.cnt for r in reports.rating_bands(books).collect()} == {
        "6.0以下": 1, "6.0-6.9": 1, "9.0-10.0": 2}
    shares = {r.rating_range: r.cnt for r in reports.rating_band_shares(books).collect()}
    assert shares == {"6.0以下": 1, "6.0-6.9": 1, "7.0-7.9": 0, "8.0-8.9": 0, "9.0-10.0": 1}


def test_first_row_per_key(spark):
    # (url, title) in seq order: rows 0, 2 and 4 are first for their keys.
    rows = [("u1", "a"), ("u1", "b"), (None, "a"), ("", "a"), (None, None), (None, None)]
    df = spark.createDataFrame([(i, u, t) for i, (u, t) in enumerate(rows)], "seq bigint, url string, title string")
    kept = cleaning.dedup_first(cleaning.nulls_for_na_tokens(df, ["url", "title"]))
    assert sorted(r.seq for r in kept.collect()) == [0, 2, 4]
