"""Repeated strings of bytes against a count of all of them.  The texts are made up for the test."""

import random
from collections import Counter

import numpy as np
import pytest

from shelfwise.llm import repeated_bytes
from shelfwise.llm.suffixes import agree, suffix_array

RANDOM = random.Random(7)


def noise(n):
    return "".join(RANDOM.choices("abcdefgh é日\n", k=n))


def plainly(texts, length):
    """Per text: bytes, those removed, runs removed and what is left."""
    raws = [(t or "").encode() for t in texts]
    seen = Counter(r[i : i + length] for r in raws for i in range(len(r) - length + 1))
    out = []
    for raw in raws:
        gone = np.zeros(len(raw) + 1, bool)
        for i in range(len(raw) - length + 1):
            if seen[raw[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = bytes(b for b, g in zip(raw, gone, strict=False) if not g)
        out.append((len(raw), len(raw) - len(kept), int(np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1)), kept))
    return out


PASSAGE, LONG = noise(600), noise(5000)
TEXTS = [
    None, "", "short", PASSAGE, noise(50) + PASSAGE + noise(80), PASSAGE[100:] + noise(500), noise(300) + PASSAGE[:350], LONG, LONG[:2500] + "x" + LONG[2500:],
    LONG, noise(900), "a" * 3000, "ab" * 900, "xyz" * 133 + "x", "xyz" * 133 + "xy", noise(700) + noise(10) * 60, (PASSAGE + noise(40)) * 3,
    *(noise(30) + PASSAGE[50:520] + noise(30) for _ in range(40)),
]


@pytest.mark.parametrize(("length", "sorted_bytes"), [(400, repeated_bytes.SORTED), (400, 4000), (150, 20_000)])
def test_equals_a_count_of_all_strings(docs, monkeypatch, length, sorted_bytes):
    monkeypatch.setattr(repeated_bytes, "SORTED", sorted_bytes)
    found = {r.doc_id: tuple(r)[1:] for r in repeated_bytes.without_repeated_strings(docs(TEXTS), length).collect()}
    wanted = dict(enumerate(plainly(TEXTS, length)))
    assert {i: (*f[:3], bytes(f[3])) for i, f in found.items()} == wanted


def test_repeated_rows_null_ids_and_empty_tables(spark):
    ddl = "doc_id long, text string, mark string"
    assert repeated_bytes.without_repeated_strings(spark.createDataFrame([], ddl)).count() == 0
    once, twice = noise(700), noise(700)
    rows = [(1, once, ""), (None, twice, ""), (None, twice, ""), (1, twice + once[:10], ""), (2, None, "")]
    found = repeated_bytes.without_repeated_strings(spark.createDataFrame(rows, ddl)).collect()
    wanted = plainly([r[1] for r in rows], repeated_bytes.LENGTH)
    assert Counter((r[0], *r[1:4], bytes(r[4])) for r in found) == Counter((r[0], *w) for r, w in zip(rows, wanted, strict=True))


def test_suffix_arrays():
    for _ in range(500):
        text = bytes(RANDOM.choices(range(1, RANDOM.choice([2, 3, 200])), k=RANDOM.randint(0, 60)))
        order = sorted(range(len(text)), key=lambda i: text[i:])
        data, length = np.frombuffer(text, np.uint8), RANDOM.randint(1, 6)
        assert suffix_array(data).tolist() == order
        order = [i for i in order if i + length <= len(text)]
        same = [a >= 0 and text[a : a + length] == text[b : b + length] for a, b in zip([-1, *order], order, strict=False)]
        assert agree(data, np.array(order, np.int64), length).tolist() == same
