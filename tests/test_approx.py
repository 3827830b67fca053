"""Sketch-based queries stay within their stated error bounds of the exact
answers."""

import bisect
from collections import Counter

import pytest

from shelfwise.functions.text import WHITESPACE_CHARS
from shelfwise.operators import profile
from shelfwise.plans import books
from helpers import ODD, SF01

ROOTS = pytest.mark.parametrize("root", [SF01, ODD], ids=["sf0.01", "odd"])


def _names(rows):
    out = []
    for r in rows:
        a = (r.author or "").strip(WHITESPACE_CHARS)
        out.append(a if a and a != "未知" else None)
    return out


def _rank_ok(values, v, q, tol):
    """v occurs in values and one of its ranks is within tol*n of q*n."""
    s = sorted(values)
    n = len(s)
    lo, hi = bisect.bisect_left(s, v), bisect.bisect_right(s, v)
    if lo == hi:
        return False
    target = q * n
    return any(abs(r - target) <= tol * n + 1 for r in range(lo + 1, hi + 1))


@ROOTS
def test_distinct_authors_within_five_percent(spark, root):
    clean = books.clean_books(spark, root).collect()
    by_tag = {}
    for r, name in zip(clean, _names(clean)):
        by_tag.setdefault(r.tag, set())
        if name is not None:
            by_tag[r.tag].add(name)
    got = {r.tag: r.distinct_authors for r in books.approx_distinct_authors_by_tag(spark, root).collect()}
    assert set(got) == set(by_tag)
    for tag, names in by_tag.items():
        exact = len(names)
        assert (got[tag] == 0) if exact == 0 else abs(got[tag] - exact) <= 0.05 * exact


@ROOTS
def test_rating_quantiles_rank_error(spark, root):
    clean = books.clean_books(spark, root).collect()
    groups = {}
    for r in clean:
        groups.setdefault(r.tag, []).append(r.rating)
    for r in books.approx_rating_quantiles(spark, root).collect():
        vals = groups[r.tag]
        assert r.n == len(vals)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            assert _rank_ok(vals, v, q, 0.01)


def test_approx_profile_matches_exact_parts(spark):
    exact = {r.column_name: r for r in books.profile_columns(spark, SF01).collect()}
    approx = {r.column_name: r for r in books.approx_profile_columns(spark, SF01).collect()}
    clean = books.clean_books(spark, SF01).collect()
    assert set(exact) == set(approx)
    for name, e in exact.items():
        a = approx[name]
        assert (a["count"], a.top, a.freq, a["min"], a["max"]) == (e["count"], e.top, e.freq, e["min"], e["max"])
        if e.mean is not None:
            assert a.mean == pytest.approx(e.mean, rel=1e-9) and a.std == pytest.approx(e.std, rel=1e-9)
            vals = [float(getattr(r, name)) for r in clean if getattr(r, name) is not None]
            for q, v in ((0.25, a.p25), (0.5, a.p50), (0.75, a.p75)):
                assert _rank_ok(vals, v, q, 0.01)
        if e.unique is not None:
            assert abs(a.unique - e.unique) <= 0.05 * e.unique


def _check_top(got_rows, names, k, eps):
    true = Counter(n for n in names if n is not None)
    total = sum(true.values())
    kth = sorted(true.values(), reverse=True)[k - 1] if len(true) >= k else 0
    got = {r.author: r.cnt_estimate for r in got_rows}
    assert len(got_rows) <= k and [r.rank for r in got_rows] == list(range(1, len(got_rows) + 1))
    for name, est in got.items():
        assert true[name] <= est <= true[name] + eps * total
    for name, c in true.items():
        if c > kth + eps * total:
            assert name in got


@ROOTS
def test_top_authors_bounds(spark, root):
    clean = books.clean_books(spark, root).collect()
    _check_top(books.approx_top_authors(spark, root).collect(), _names(clean), 20, 0.001)


def test_top_authors_bounds_skewed_many_partitions(spark):
    # Made-up author names with Zipf-like counts: one name holds about a
    # third of the rows, and there are more names than the sketch keeps.
    rows = []
    for i in range(1, 3000):
        rows += [(f"author {i}",)] * max(1, 3000 // i)
    df = spark.createDataFrame(rows, "author string").repartition(16)
    got = profile.approx_top_authors(df, k=10, tracked=500).collect()
    _check_top(got, [r[0] for r in rows], 10, 3.5 / 500)
