"""One CSV file read in parts, wherever it is cut, against the csv module."""

import csv
import io

import pytest

from shelfwise.plans import jobs
from shelfwise.schemas import RAW_TEXT_COLUMNS
from shelfwise.sources.large_csv import read_large_csv

# Made-up fields: quotes, commas, line breaks of every kind, padding and Chinese text.
ROWS = [["a", "b", "c"], ["", "x,y", 'say ""'], ["line\r\nbreak\n\n", '"', "\n"], ["  padded ", "中文", "é\rz"], ['","', '"\n"', "last"]]


@pytest.fixture
def parts_of(spark):
    kept = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}

    def cut(size):
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))
        spark.conf.set("spark.sql.files.openCostInBytes", "0")

    yield cut
    for key, value in kept.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("size", [1, 5, 17, 10_000])
def test_records_of_a_file_cut_anywhere(spark, tmp_path, parts_of, size, end):
    out = io.StringIO(newline="")
    csv.writer(out, lineterminator=end).writerows([["one", "two", "three"], *ROWS])
    (tmp_path / "all.csv").write_bytes(("﻿" + out.getvalue()).encode())
    parts_of(size)
    found = read_large_csv(spark, str(tmp_path / "all.csv"), ["one", "two", "three"]).collect()
    assert sorted(map(tuple, found)) == [(i, *(x or None for x in row)) for i, row in enumerate(ROWS, 1)]


def test_cleaned_records(spark, tmp_path):
    book = ["tag", ' A "title"\r\nin two lines ', "a", "p", "2001-2", "3元", "8.5", "12", "u"]
    out = io.StringIO(newline="")
    csv.writer(out, lineterminator="\r\n").writerows([RAW_TEXT_COLUMNS, book, book, [*book[:6], "bad", "12", "v"], [*book[:-1], "w"]])
    (tmp_path / "raw.csv").write_bytes(("﻿" + out.getvalue()).encode())
    rows = jobs.clean_large_csv(spark, str(tmp_path / "raw.csv"), str(tmp_path / "out")).collect()
    clean = ("tag", 'A "title"\r\nin two lines', "a", "p", 2001, 3.0, 8.5, 12)
    assert sorted(map(tuple, rows)) == [(1, *clean), (4, *clean)]
