"""Values that are longer, larger or finer than usual come through unchanged."""

import os
import subprocess
import sys
import time

import pytest

from shelfwise import schemas
from shelfwise.functions import csv_records, html_items, text
from shelfwise.operators import cleaning, profile, reports
from shelfwise.sources import csv_files, views
from shelfwise.streaming import jobs as streams
from tests.helpers import SF01


def test_csv_fields_of_any_length_and_lone_returns():
    long = "x" * 200_000
    ok, reason, rows = csv_records.split_records(f'a,b\r\n{long},one\rtwo\n"3\r\n4",5\n', ["a", "b"])
    assert (ok, reason) == (True, None)
    assert rows == [[long, "one\rtwo"], ["3\r\n4", "5"]]


def test_only_the_mean_is_rounded(spark):
    books = spark.createDataFrame([("t", 8.00495, 2001)], "tag string, rating double, pub_year int")
    assert reports.category_rating_stats(books).first().avg_rating == 8.0
    assert reports.catalog_totals(books).first().mean_rating == 8.00495
    assert reports.yearly_stats(books).first().avg_rating == 8.0


def test_long_prices_and_large_counts(spark):
    row = (1, "t", "Title", "A", "P", "2012", "9" * 25, "8.0", "9007199254740993", "https://books.example.org/1")
    books = cleaning.clean_books(spark.createDataFrame([row], schemas.BOOKS_RAW))
    assert books.first().rating_people == 9007199254740993
    found = {r.column_name: r for r in profile.profile_columns(books).collect()}
    assert found["price"].mean == pytest.approx(1e25) and found["price"].p50 == pytest.approx(1e25)


def test_seq_beyond_double_precision_survives_csv(spark, tmp_path):
    books = spark.createDataFrame([(2**53 + 1, "t", "T", "A", "P", 2001, 1.5, 8.0, 12)],
                                  "seq long, tag string, title string, author string, publisher string, pub_year int, price double, rating double, rating_people long")
    csv_files.write_books_csv(books, str(tmp_path / "books"))
    assert csv_files.read_books_csv(spark, str(tmp_path / "books")).first().seq == 2**53 + 1


def test_truncated_numbers(spark):
    texts = ["12.7", "-3.9", "9007199254740993", "1e3", ".5", "1,234", None, "9" * 30, " 15 "]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(text.truncated_number("t"))
    assert [r[0] for r in df.collect()] == [12, -3, 9007199254740993, 1000, 0, None, None, None, 15]


def test_profiles_have_a_row_for_every_column(spark):
    columns = "tag string, title string, author string, publisher string, pub_year int, price double, rating double, rating_people long"
    for rows in ([], [("t", "T", None, None, None, None, 8.0, 12)]):
        found = {r.column_name: r for r in profile.profile_columns(spark.createDataFrame(rows, columns)).collect()}
        assert len(found) == 8 and found["author"]["count"] == 0 and found["price"].p50 is None
    quality = profile.raw_field_quality(spark.createDataFrame([], schemas.BOOKS_RAW)).collect()
    assert len(quality) == 9 and all(r.rows == 0 for r in quality)


def test_quartiles_interpolate(spark):
    values = spark.createDataFrame([("k", float(x)) for x in (1, 2, 3, 4)] + [("one", 7.0)], "key string, x double")
    found = {r.key: r.q for r in profile.exact_quantiles(values, [0.25, 0.5, 1.0]).collect()}
    assert found == {"k": [1.75, 2.5, 4.0], "one": [7.0, 7.0, 7.0]}


def test_stray_quotes_and_unfinished_tags():
    item = '<li class="subject-item"><h2><a title="5" disc" href="/b">x</a></h2><span class="rating_nums">8.1</span></li>'
    assert html_items.listing_items(f"<ul>{item}</ul>") == [("5", "/b", "", "8.1", "")]
    start = time.perf_counter()
    html_items.listing_items(f"<ul>{item}</ul><a " + 'b="c" <d ' * 12_000)
    assert time.perf_counter() - start < 1


def test_any_sql_on_the_clean_table(spark):
    books = spark.createDataFrame([("a", 8.0), ("a", 9.0), ("b", 7.0)], "tag string, rating double")
    rows = views.run_on_books(books, "SELECT tag, max(rating) AS best FROM books GROUP BY tag ORDER BY tag").collect()
    assert [tuple(r) for r in rows] == [("a", 9.0), ("b", 7.0)]


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    raw = spark.read.parquet(f"{SF01}/books_raw.parquet").limit(300)
    raw.repartition(3).write.parquet(str(tmp_path / "books_raw.parquet"))
    assert streams.stream_dedup_books(spark, str(tmp_path)).count() == cleaning.dedup_first(
        cleaning.nulls_for_na_tokens(spark.read.parquet(str(tmp_path / "books_raw.parquet")))).count() > 0


def test_workers_get_the_package_without_a_python_path(tmp_path):
    home = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    code = (
        f"import sys; sys.path.insert(0, {home!r})\n"
        "from shelfwise.session import local_session\nfrom shelfwise.plans import exports, pages\n"
        f"spark = local_session(cores='2', checkpoint_dir={str(tmp_path / 'checkpoints')!r})\n"
        f"print('ROWS', pages.extract_listing_items(spark, {SF01!r}).count() > 0, exports.ingest_raw_csv_exports(spark, {SF01!r}).count() > 0)\n"
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert "ROWS True True" in done.stdout, done.stderr[-2000:]
