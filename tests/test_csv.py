"""CSV export ingest, quarantine, file round trips and report export."""

import csv
import io
import os
import tempfile

import duckdb
import pytest

from shelfwise.functions.csv_records import split_records
from shelfwise.functions.text import NA_TOKENS
from shelfwise.plans import books, exports, jobs
from shelfwise.sources import csv_exports, csv_files
from helpers import ODD, SF01

RAW_HEADER = "tag,title,author,publisher,pub_date,price,rating,rating_people,url"


def _brute_force_raw(root):
    rows = duckdb.sql(
        f"SELECT file_id, path, body FROM read_parquet('{root}/csv_exports.parquet') WHERE kind = 'raw'"
    ).fetchall()
    out = []
    for fid, path, body in sorted(rows, key=lambda r: r[1]):
        recs = list(csv.reader(io.StringIO(body.lstrip("﻿"), newline="")))
        for i, r in enumerate(recs[1:], start=1):
            out.append((fid, i) + tuple(None if v in NA_TOKENS else v for v in r))
    return out


@pytest.mark.parametrize("root", [SF01, ODD], ids=["sf0.01", "odd"])
def test_raw_ingest_matches_csv_module(spark, root):
    got = [tuple(r) for r in exports.ingest_raw_csv_exports(spark, root).collect()]
    assert got == _brute_force_raw(root)


def test_clean_ingest_types(spark):
    rows = exports.ingest_clean_csv_exports(spark, SF01).collect()
    assert rows and all(r.pub_year is None or isinstance(r.pub_year, int) for r in rows)
    assert all(r.line >= 1 for r in rows)


def _exports_df(spark, bodies):
    from datetime import datetime
    return spark.createDataFrame(
        [(i, f"exports/{k}/f{i}.csv", k, datetime(2026, 3, 1), b) for i, (k, b) in enumerate(bodies)],
        "file_id bigint, path string, kind string, written_at timestamp, body string",
    )


def test_quarantine_reasons(spark):
    # Made-up export files: one good, one with a wrong header, one with a
    # short record and one with an unterminated quote.
    good = "﻿" + RAW_HEADER + '\r\nt,"a ""q"", b\nc",x,p,2012,9元,8.5,12,u1\r\nt,NA,,p,d,pr,r,v,\n'
    bad_header = "tag,title\nt,x\n"
    short = RAW_HEADER + "\nt,x,a\n"
    broken = RAW_HEADER + '\nt,"open,a,p,d,pr,r,v,u\n'
    df = _exports_df(spark, [("raw", good), ("raw", bad_header), ("raw", short), ("raw", broken), ("clean", good)])
    rows, bad = csv_exports.raw_export_rows(df)
    got = rows.collect()
    assert [(r.file_id, r.line) for r in got] == [(0, 1), (0, 2)]
    assert got[0].title == 'a "q", b\nc'
    assert got[1].title is None and got[1].author is None and got[1].url is None
    reasons = {r.file_id: r.reason for r in bad.collect()}
    assert set(reasons) == {1, 2, 3}
    assert reasons[1].startswith("unexpected header")
    assert "fields" in reasons[2]


def test_split_records_cases():
    assert split_records("﻿a,b\r\n1,2\n", ["a", "b"]) == (True, None, [["1", "2"]])
    assert split_records("a,b\n", ["a", "b"]) == (True, None, [])
    assert split_records("", ["a"])[0] is False
    assert split_records(None, ["a"])[0] is False


def test_clean_ingest_whole_numbers(spark):
    body = "tag,title,author,publisher,pub_year,price,rating,rating_people\nt,x,a,p,1999.0,3.5,8.1,12\nt,y,a,p,1999.5,free,,12.7\n"
    rows, bad = csv_exports.clean_export_rows(_exports_df(spark, [("clean", body)]))
    r = rows.orderBy("line").collect()
    assert (r[0].pub_year, r[0].price, r[0].rating, r[0].rating_people) == (1999, 3.5, 8.1, 12)
    assert (r[1].pub_year, r[1].price, r[1].rating, r[1].rating_people) == (None, None, None, None)
    assert bad.count() == 0


def test_books_csv_round_trip(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "books")
    clean = books.clean_books(spark, ODD)
    # Made-up rows with quotes, commas, line breaks, padding, an empty string
    # and Chinese text.
    extra = spark.createDataFrame([
        (10 ** 9, "t", ' say "hi", ok ', "", None, None, 1.5, 8.0, 12),
        (10 ** 9 + 1, "t", "line1\nline2\r\nx", "  ", "中文", 1999, None, 10.0, 10),
    ], clean.schema)
    src = clean.unionByName(extra)
    csv_files.write_books_csv(src, out)
    csv_files.write_books_csv(src, out)
    back = csv_files.read_books_csv(spark, out)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, src.collect()))


def test_raw_csv_round_trip_keeps_order(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "raw")
    raw = books.raw_rows(spark, ODD)
    csv_files.write_books_csv(raw.orderBy("seq").drop("seq"), out)
    back = csv_files.read_raw_csv(spark, out)
    want = [tuple(r)[1:] for r in raw.orderBy("seq").collect()]
    got = [tuple(r)[1:] for r in back.orderBy("seq").collect()]
    assert got == want
    assert [r.seq for r in back.orderBy("seq").collect()] == list(range(len(want)))


def test_export_reports_counts_match(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = {r.report: r.rows for r in exports.export_reports(spark, SF01, out).collect()}
    again = {r.report: r.rows for r in exports.export_reports(spark, SF01, out).collect()}
    assert got == again
    assert got["cat_count"] == books.category_counts(spark, SF01).count()
    assert got["top_popular"] == 20
    for name in got:
        files = [f for f in os.listdir(os.path.join(out, name)) if f.endswith(".csv")]
        assert len(files) == 1


def test_analysis_and_charts(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    summary = {r.report: (r.rows, r.exported) for r in jobs.analyse_book_reports(spark, SF01, out).collect()}
    assert summary["top_rated"][1] is False and summary["cat_rating"][1] is True
    charts = {r.chart: r.rows for r in jobs.chart_data_tables(spark, SF01, out).collect()}
    assert charts["rating_hist"] == 30 and charts["rating_pie"] == 5 and charts["top_popular"] == 15


def test_collection_job_csv_keeps_rows_and_seq(spark):
    from shelfwise.plans import pages
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    back = jobs.run_collection(spark, ODD, out)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, pages.collect_books_from_pages(spark, ODD).collect()))


def test_end_to_end_from_raw_csv(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw_csv = os.path.join(out, "raw_in")
    csv_files.write_books_csv(books.raw_rows(spark, ODD).orderBy("seq").drop("seq"), raw_csv)
    summary = {(r.stage, r.name): r.rows for r in jobs.books_end_to_end(spark, ODD, out, source="csv", raw_csv=raw_csv).collect()}
    assert summary[("tables", "books")] == books.clean_raw_books(spark, ODD).count()
    assert summary[("analysis", "cat_count")] == books.category_counts(spark, ODD).count()


def test_cleaning_job_writes_clean_table_and_quarantine(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    written = jobs.clean_raw_books(spark, ODD, out)
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, books.clean_raw_books(spark, ODD).collect()))
    rejected = spark.read.parquet(os.path.join(out, "rejected"))
    assert sorted(map(tuple, rejected.collect()), key=repr) == sorted(
        map(tuple, books.rejected_books(spark, ODD).collect()), key=repr)
    for name in ("funnel", "preview", "profile"):
        assert spark.read.options(**csv_files.READ_OPTIONS).csv(os.path.join(out, name)).count() > 0
