"""Works, comparison and merging of crawls, and pages to fetch next, against plain restatements.

Rows and pages that a test builds itself are made up for it.
"""

import random
import re
from collections import Counter

import pytest

from helpers import ODD, SF01
from shelfwise.functions.text import NA_TOKENS, WHITESPACE_CHARS
from shelfwise.operators import cleaning, correlation, crawls, listing, works
from shelfwise.plans import books, exports, jobs, pages
from shelfwise.schemas import RAW_TEXT_COLUMNS

ROOTS = pytest.mark.parametrize("root", [SF01, ODD], ids=["sf0.01", "odd"])


def works_of(rows):
    """work_seq and copies of rows (seq, url, title, author), by joining sets."""
    parent = {r[0]: r[0] for r in rows}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    first = {}
    for seq, url, title, author in rows:
        author = author and author.strip(WHITESPACE_CHARS)
        keys = [url is not None and ("url", re.sub("^https?://", "", url).rstrip("/")),
                title is not None and author not in (None, "", "未知") and ("title", title, author)]
        for key in filter(None, keys):
            a, b = top(first.setdefault(key, seq)), top(seq)
            parent[max(a, b)] = min(a, b)
    sizes = Counter(map(top, parent))
    return {seq: (top(seq), sizes[top(seq)]) for seq in parent}


@ROOTS
def test_same_works(spark, root):
    raw = {r.seq: r.url for r in books.raw_rows(spark, root).select("seq", "url").collect()}
    rows = [(r.seq, raw[r.seq], r.title, r.author) for r in books.clean_books(spark, root).collect()]
    found = {r.seq: (r.work_seq, r.copies) for r in books.group_same_books(spark, root).collect()}
    assert found == works_of(rows)


def test_long_chains_of_works(spark):
    # Every book shares its address with one neighbour and its title with the other.
    chain = [(i, f"http{'s' * (i % 2)}://x/{i // 2}{'/' * (i % 3)}", f"t{(i + 1) // 2}", " a ") for i in range(300)]
    random.Random(1).shuffle(chain)
    rows = chain + [(1000 + i, None, "t", "未知") for i in range(3)] + [(2000 + i, None, None, "b") for i in range(3)] + [
        (3000, "HTTP://x/1", "T1", "a"), (3001, "http://", None, None), (3002, "https:///", None, None)]
    found = {r.seq: (r.work_seq, r.copies) for r in works.group_same_books(
        spark.createDataFrame(rows, "seq long, url string, title string, author string")).collect()}
    assert found == works_of(rows)
    assert found[299] == (0, 300)


def test_rank_correlation_of_few_and_equal_values(spark):
    table = spark.createDataFrame([(1.0, 5, None), (2.0, 5, 1.0), (2.0, 5, None)], "a double, b int, c double")
    assert [tuple(r) for r in correlation.rank_correlations(table, ["a", "b", "c"]).collect()] == [
        ("a", "b", 3, None), ("a", "c", 1, None), ("b", "c", 1, None)]
    rising = spark.createDataFrame([(float(i), i ** 3, -i) for i in range(50)], "a double, b long, c int")
    assert sorted(r.correlation for r in correlation.rank_correlations(rising, ["a", "b", "c"]).collect()) == [-1, -1, 1]


def test_compared_crawls(spark):
    def row(seq, url, title="t", rating="8.0", votes="20"):
        return (seq, "tag", title, "a", "p", "2001", "3", rating, votes, url)

    ddl = "seq long, " + ", ".join(f"{c} string" for c in RAW_TEXT_COLUMNS)
    old = [row(1, "same"), row(2, "rating"), row(3, "votes"), row(4, "gone"), row(5, None, None), row(6, "late", rating="99"), row(7, None, "N/A")]
    new = [row(1, "same", "other title"), row(2, "rating", rating="8.1"), row(3, "votes", votes="21"), row(5, None, None), row(6, "late"), row(8, "new")]
    found = {r.book_key: tuple(r)[1:] for r in crawls.compare_crawls(spark.createDataFrame(old, ddl), spark.createDataFrame(new, ddl)).collect()}
    assert found == {
        "same": ("same", 8.0, 8.0, 20, 20), "rating": ("changed", 8.0, 8.1, 20, 20), "votes": ("changed", 8.0, 8.0, 20, 21),
        "gone": ("gone", 8.0, None, 20, None), None: ("same", 8.0, 8.0, 20, 20), "late": ("new", None, 8.0, None, 20), "new": ("new", None, 8.0, None, 20)}


def export_rows(spark, root):
    """Rows of the raw export files in order of path, file and line."""
    paths = {r.file_id: r.path for r in spark.read.parquet(f"{root}/csv_exports.parquet").select("file_id", "path").collect()}
    rows = [r.asDict() for r in exports.ingest_raw_csv_exports(spark, root).collect()]
    return sorted(rows, key=lambda r: (paths[r["file_id"]].encode(), r["file_id"], r["line"]))


def first_rows(rows):
    """The first row of each book, by its address or title as stored."""
    first = {}
    for row in rows:
        row = {c: None if row[c] in NA_TOKENS else row[c] for c in RAW_TEXT_COLUMNS} | {"source": row.get("source")}
        first.setdefault(row["url"] if row["url"] is not None else row["title"], row)
    return first


@ROOTS
def test_crawls_of_stored_files(spark, root):
    # Cleaning has tests of its own; here it is applied to first rows picked one by one.
    ddl = "seq long, " + ", ".join(f"{c} string" for c in RAW_TEXT_COLUMNS)

    def cleaned(rows):
        firsts = list(first_rows(rows).items())
        table = spark.createDataFrame([(i, *(r[c] for c in RAW_TEXT_COLUMNS)) for i, (_, r) in enumerate(firsts)], ddl)
        return {firsts[r.seq][0]: (firsts[r.seq][1]["source"], *tuple(r)[1:]) for r in cleaning.clean_rows(table).collect()}

    raw = [r.asDict() for r in spark.read.parquet(f"{root}/books_raw.parquet").orderBy("seq").collect()]
    files = export_rows(spark, root)
    old, new = cleaned(raw), cleaned(files)
    found = {r.book_key: r for r in exports.compare_crawls(spark, root).collect()}
    assert set(found) == set(old) | set(new)
    for key, r in found.items():
        a, b = old.get(key), new.get(key)
        status = "new" if a is None else "gone" if b is None else "same" if a[-2:] == b[-2:] else "changed"
        assert (r.status, r.old_rating, r.old_votes, r.new_rating, r.new_votes) == (status, *(a or (None,) * 2)[-2:], *(b or (None,) * 2)[-2:])

    crawled = [r.asDict() for r in pages.collect_books_from_pages(spark, root).orderBy("seq").collect()]
    everything = [r | {"source": s} for s, rows in (("table", raw), ("files", files), ("pages", crawled)) for r in rows]
    merged = {r.book_key: tuple(r)[1:] for r in jobs.consolidate_book_sources(spark, root).collect()}
    assert merged == cleaned(everything)


def test_consolidating_again_changes_nothing(spark, tmp_path):
    runs = [sorted(map(str, jobs.consolidate_book_sources(spark, ODD, str(tmp_path)).collect())) for _ in range(2)]
    assert runs[0] == runs[1]
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine")
    assert quarantine.filter("reason is null").count() == 0


def next_pages(tags, fetches):
    """(tag, page, reason) by walking each tag's pages; fetches are (tag, page, items or None)."""
    out = set()
    for tag in tags:
        items = {}
        for t, page, n in fetches:
            if t == tag:
                items.setdefault(page, []).append(n)
        last, end, empty = max(items, default=-1), None, 0
        for page in sorted(items):
            known = [n for n in items[page] if n is not None]
            if known:
                empty = 0 if max(known) else empty + 1
                if empty == 2:
                    end = page
                    break
        for page in range(last + 1 if end is None else end):
            if not any(n is not None for n in items.get(page, [])):
                out.add((tag, page, "failed" if page in items else "missing"))
        if end is None:
            out.add((tag, last + 1, "next"))
    return out


@ROOTS
def test_next_fetches(spark, root):
    tags = [r.tag for r in spark.read.parquet(f"{root}/tags.parquet").collect()]
    fetches = [(r.tag, r.page, r.n_items) for r in pages.parsed_fetches(spark, root).collect()]
    found = pages.plan_next_fetches(spark, root).collect()
    assert sorted((r.tag, r.page, r.reason) for r in found) == sorted(next_pages(tags, fetches))
    frontier = {(r.tag, r.page): r for r in pages.listing_frontier(spark, root).collect()}
    for r in found:
        if (r.tag, r.page) in frontier:
            assert (r.tag_rank, r.start, r.url) == tuple(frontier[r.tag, r.page][c] for c in ("tag_rank", "start", "url"))


def test_next_fetches_of_odd_tags(spark):
    draw = random.Random(4)
    fetches = [(t, draw.randrange(12), draw.choice([None, 0, 0, 3])) for t in "abcdefghij" for _ in range(draw.randrange(20))]
    fetches += [("far", 9000, 1), ("unlisted", 3, 1), ("only failed", 2, None), ("only failed", 2, None)]
    tags = [*"abcdefghij", "far", "only failed", "no pages"]
    found = listing.plan_next_fetches(
        spark.createDataFrame([(t, i) for i, t in enumerate(tags)], "tag string, tag_rank int"),
        spark.createDataFrame([(t, 7, p, n) for t, p, n in fetches], "tag string, tag_rank int, page int, n_items int"), "http://x").collect()
    assert sorted((r.tag, r.page, r.reason) for r in found) == sorted(next_pages(tags, fetches))
    assert {r.tag_rank for r in found if r.tag == "b"} <= {1}
