"""Test data locations and comparison of Spark results with DuckDB results."""

import math
import os
from decimal import Decimal

import duckdb

DATA_ROOT = os.environ["TEST_DATA_DIR"]
SF001 = os.path.join(DATA_ROOT, "sf0.001")
SF01 = os.path.join(DATA_ROOT, "sf0.01")
ODD = os.path.join(DATA_ROOT, "odd")

TABLES = ("books_raw", "listing_pages", "tags", "csv_exports")


def duck(root):
    """A DuckDB connection with the stored tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same_rows(got, want, ordered=False, tol=1e-9):
    """Equal as multisets (or lists when ``ordered``), floats within ``tol``."""
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got = sorted(got, key=lambda r: _key([None if isinstance(v, float) else v for v in r]) + _key(r))
        want = sorted(want, key=lambda r: _key([None if isinstance(v, float) else v for v in r]) + _key(r))
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w), f"row {i}: width {len(g)} != {len(w)}"
        for j, (a, b) in enumerate(zip(g, w)):
            assert _close(a, b, tol), f"row {i} col {j}: {g} != {w}"
