"""Merged copies, histories, contributors and publications of books.

Rows, pages and publication lines that a test builds itself are made up for it.
"""

import os
import random
import re

import pytest

from helpers import ODD, SF01, assert_same_rows, duck, rows_of_duck, rows_of_spark
from shelfwise.functions.text import NA_TOKENS, WHITESPACE_CHARS
from shelfwise.operators import contributors, copies
from shelfwise.plans import book_sql, books, incremental, jobs, pages, publishing
from shelfwise.schemas import BOOKS, BOOKS_RAW, LISTING_ITEMS
from shelfwise.sources.tables import read_books_raw, read_listing_pages

ROOTS = pytest.mark.parametrize("root", [SF01, ODD], ids=["sf0.01", "odd"])


def found(df):
    return sorted(map(str, df.collect()))


@ROOTS
@pytest.mark.parametrize("name", ["merge_book_copies", "track_book_history"])
def test_matches_sql(spark, root, name):
    got = getattr(jobs, name)(spark, root)
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck(root), getattr(book_sql, name.upper() + "_SQL")))


def test_merged_books_cover_the_clean_table(spark):
    merged = {r.book_key: (r.rating, r.rating_people) for r in jobs.merge_book_copies(spark, SF01).collect()}
    clean = books.clean_books(spark, SF01).join(books.raw_rows(spark, SF01).select("seq", "url", "title").toDF("seq", "url", "raw_title"), "seq")
    for r in clean.filter("url is not null or raw_title is not null").collect():
        assert merged[r.url if r.url is not None else r.raw_title] == (r.rating, r.rating_people)


def made_up_sightings(spark, n=400):
    draw = random.Random(3)
    rows = [(seq, "t", "T", None, None, None, None, draw.choice(["8.0", "8.5", "x"]), draw.choice(["20", "21", "3"]), draw.choice("ab"))
            for seq in range(n)]
    return spark.createDataFrame(draw.sample(rows, n), BOOKS_RAW)


def test_history_across_blocks(spark):
    rows = copies.sightings(made_up_sightings(spark))
    whole = found(copies.periods(rows))
    assert len(whole) > 50
    assert found(copies.periods(rows, block=7)) == whole == found(copies.periods(rows, block=1))


def test_history_extended_crawl_by_crawl(spark, tmp_path):
    raw = made_up_sightings(spark)
    at_once = found(incremental.extend_book_history(spark, f"{tmp_path}/once", raw))
    path = f"{tmp_path}/steps"
    for upto in (0, 100, 101, 250, 250, 400, 400):
        history = incremental.extend_book_history(spark, path, raw.filter(f"seq < {upto}"))
    assert found(history) == at_once
    # What a run left that stopped before its end doesn't count.
    history.limit(3).selectExpr("*", "1L as last_seq").write.parquet(f"{path}/finished/batch_id=99")
    assert found(incremental.book_history(spark, path)) == at_once


def people_of(line):
    """(name, role, country) of a publication line, read part by part."""
    parts, i = [p.strip(WHITESPACE_CHARS) for p in line.split("/")], 0
    while i < len(parts) - 1:
        taken = 0
        if re.fullmatch("[0-9]{4}", parts[i]):
            while taken < 2 and i + taken + 1 < len(parts) - 1 and re.fullmatch("[0-9]{1,2}", parts[i + taken + 1]):
                taken += 1
        parts[i:i + taken + 1] = ["/".join(parts[i:i + taken + 1])]
        i += 1
    for i, part in enumerate(parts):
        if i and i >= len(parts) - 3:
            continue
        role = "translator" if part.endswith("译") else "author"
        country = None
        for opening, closing in ("[]", "()", "（）"):
            if part.startswith(opening) and closing in part:
                country, part = part[1:].split(closing, 1)
        name = part.removesuffix("译").strip(WHITESPACE_CHARS)
        if name not in ("", "未知"):
            yield name, role, country or None


def contributors_of(items):
    people = {}
    for url, title, line in items:
        key = next((k for k in (url, title) if k not in NA_TOKENS), None)
        if key is not None:
            for name, role, country in people_of(line):
                people.setdefault((key, name, role), set()).add(country)
    return {k: min(v - {None}, default=None) for k, v in people.items()}


@ROOTS
def test_contributors(spark, root):
    items = [(i.url, i.title, i.pub_text) for r in pages.parsed_fetches(spark, root).collect() for i in r["items"]]
    assert {tuple(r)[:3]: r.country for r in pages.list_book_contributors(spark, root).collect()} == contributors_of(items)


def test_contributors_of_odd_lines(spark):
    lines = [
        "", "/", "A", "A/2012/8", "A/P/2012/8/3/9.00", "A/B译/C 译/P/2012/12/1/9.00元", "[英] A / （美）B译 / P / 2012-8 / 9",
        "A/P/2012/8", "A/B/2012/123/4/5", "2012/8/3/4/5/6", "2012/2013/8/7/6", "未知/[法]/译/[日]译/P/1/2", "(英A/[]B/P/1/2", "　A\t/B/C/D/E",
        "[英]A/[美]A/P/1/2", "A/12012/8/P/1/2", "A/2012/8 /P/1/2",
    ]
    items = [(f"u{i}", "t", line) for i, line in enumerate(lines)] + [("", "NaN", "A/B"), ("N/A", "title", "A/P/1/2"), ("u2", "", "[x]A")]
    parsed = spark.createDataFrame([([(t, u, p, "", "") for u, t, p in items],), ([],)], f"items {LISTING_ITEMS.simpleString()}")
    got = {tuple(r)[:3]: r.country for r in contributors.list_contributors(parsed).collect()}
    assert got == contributors_of(items)
    assert got["u5", "C", "translator"] is None and got["u6", "B", "translator"] == "美" and got["u14", "A", "author"] == "美"


def files_below(path):
    return {os.path.join(folder, f): os.stat(os.path.join(folder, f)).st_mtime_ns for folder, _, names in os.walk(path) for f in names}


def test_publications(spark, tmp_path):
    def rows(*books_):
        return spark.createDataFrame([(seq, tag, "t", None, None, year, price, 8.0, 20) for seq, tag, year, price in books_], BOOKS)

    path = str(tmp_path)
    first = [(1, "a/b", 2001, None), (2, "a/b", 2001, 3.0), (3, None, None, 1.0), (4, "A", 2001, 1.0), (5, "a", None, 1.0), (6, "007", 2001, 1.0), (7, "7", 2001, 1.0)]
    # A title and an author that change places, a row that moves, and a tag that goes.
    second = [(1, "a/b", 2001, 3.0), (2, "a/b", 2001, None), (3, None, None, 1.0), (5, "a", 1999, 1.0), (6, "007", 2001, 1.0), (7, "7", 2001, 1.0), (8, "a ", 1999, 1.0)]

    def publish(books_):
        return {tuple(r)[:2]: tuple(r)[2:] for r in publishing.publish_books(spark, rows(*books_), path).collect()}

    assert set(publish(first).values()) == {(2, 0, "new"), (1, 0, "new")}
    assert found(publishing.published_books(spark, path)) == found(rows(*first))
    before = files_below(path)
    assert publish(second) == {
        ("a/b", 2001): (2, 2, "changed"), (None, None): (1, 1, "same"), ("a", 1999): (1, 0, "new"),
        ("007", 2001): (1, 1, "same"), ("7", 2001): (1, 1, "same"), ("a ", 1999): (1, 0, "new")}
    assert found(publishing.published_books(spark, path)) == found(rows(*second))
    assert before.items() <= files_below(path).items()
    assert {status for *_, status in publish(second).values()} == {"same"}
    assert publish([]) == {} and publishing.published_books(spark, path).count() == 0


def test_publication_reads_one_division(spark, tmp_path):
    table = books.clean_books(spark, ODD)
    publishing.publish_books(spark, table, str(tmp_path))
    published = publishing.published_books(spark, str(tmp_path))
    assert found(published) == found(table)
    tag, year = table.filter("tag is not null and pub_year is not null").select("tag", "pub_year").first()
    part = published.where((published.tag == tag) & (published.pub_year == year))
    assert found(part) == found(table.where((table.tag == tag) & (table.pub_year == year)))
    assert len(part.inputFiles()) < len(published.inputFiles()) or "PartitionFilters: [isnotnull(tag" in part._jdf.queryExecution().toString()


def test_refreshed_collection(spark, tmp_path):
    stored = read_listing_pages(spark, ODD)
    early = stored.filter("fetch_id % 3 > 0")
    incremental.refresh_collected_books(spark, early, str(tmp_path))
    runs = [found(incremental.refresh_collected_books(spark, stored, str(tmp_path))) for _ in range(2)]
    assert runs[0] == runs[1] == found(pages.collect_books_from_pages(spark, ODD))
