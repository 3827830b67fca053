"""Rearranged texts against a plain restatement.  The texts are made up for the test."""

import hashlib
import re
from collections import Counter

import pytest

from shelfwise.llm import middle_filling

TEXTS = [None, "", "a", "é", "one two  three, four!", "日本語 text\nwith\r\nlines " * 40, "holds a <S> mark", "<P", "x" * 20_000,
         "many words, " * 9_000, *(f"document number {i} has its own cuts é{i}." for i in range(150))]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plainly(doc, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    n, hexed = len(units), hashlib.sha256(f"1:{doc}".encode()).hexdigest()
    h = [int(hexed[i : i + 8], 16) for i in range(0, 32, 8)]
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, low), (low, high), (high, n)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_plain_restatement(docs):
    found = {r.doc_id: tuple(r)[1:] for r in middle_filling.checked_round_trip(docs(TEXTS)).collect()}
    wanted = {i: (*(x := plainly(i, t))[:4], digest(x[4]), digest(t or "")) for i, t in enumerate(TEXTS)}
    assert found == wanted
    assert {r.doc_id: (r.form, r.text) for r in middle_filling.rearranged_texts(docs(TEXTS)).collect()} == {
        i: (x[1], x[4]) for i, t in enumerate(TEXTS) for x in [plainly(i, t)]}


def test_all_forms_occur():
    assert {plainly(i, t)[1] for i, t in enumerate(TEXTS)} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("rows", [[], [(1, "one text"), (1, "one text"), (1, "another text"), (None, "no id"), (None, None)]])
def test_repeated_rows_null_ids_and_empty_tables(spark, rows):
    table = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, place int")
    found = Counter((r.doc_id, r.restored_sha256) for r in middle_filling.checked_round_trip(table).collect())
    assert found == Counter((i, digest(t or "")) for i, t in rows)
