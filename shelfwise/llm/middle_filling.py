"""Rearranges documents so that a model learns to fill in a missing middle.

A document is cut at two of its units (runs of letters, or other characters)
into prefix, middle and suffix, and written with the middle last.  No task
puts a whole text together: documents are dealt out as pieces of a bounded
number of units, one shuffle brings the pieces of a document together in the
order of the output, and a digest follows them as they stream by.  Sorting the
same rows once more, by the places that the marks in the output give them,
restores the original.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm.repeats import text_batches
from shelfwise.llm.streams import arrow_schema, map_groups, row_batches
from shelfwise.session import share_package
from shelfwise.sources.tables import read_table

#: What opens each section of the output, in the order of the original text.
PREFIX, MIDDLE, SUFFIX = MARKS = (b"<P>", b"<M>", b"<S>")
#: Forms of the output: as it was, prefix first, suffix first.
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
SECTIONS = {PREFIX_FIRST: (PREFIX, SUFFIX, MIDDLE), SUFFIX_FIRST: (SUFFIX, PREFIX, MIDDLE)}
#: Units of a piece.
PIECE = 4096
#: Hundredths of the documents that are rearranged, and of those with the suffix first.
REARRANGED, SUFFIX_LEADS = 90, 20

KEYS = "doc_id {kind}, text_key long"
FACTS = "n long, form string, prefix_chars long, middle_chars long"


def unit_starts(raw: bytes) -> np.ndarray:
    """Where each unit of a UTF-8 text begins, and where the last one ends."""
    data = np.frombuffer(raw, np.uint8)
    letter = ((data | 32) - np.uint8(97)) < 26
    begins = (data & 0xC0) != 0x80
    begins[1:] &= ~(letter[1:] & letter[:-1])
    return np.append(np.flatnonzero(begins), len(raw))


def _characters(raw: bytes) -> int:
    return int(np.count_nonzero((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80))


def cut_text(raw: bytes, name: str) -> tuple[tuple, list[bytes]]:
    """The facts (n, form, prefix_chars, middle_chars) and the pieces of the output.

    ``name`` decides, by its SHA-256, where the text is cut and which form it takes.
    """
    at = unit_starts(raw)
    n = len(at) - 1
    one, two, whether, which = struct.unpack(">4I", hashlib.sha256(name.encode()).digest()[:16])
    low, high = sorted((one % (n + 1), two % (n + 1)))

    def pieces(first: int, last: int, mark: bytes = b"") -> list[bytes]:
        cuts = [*range(first, last, PIECE), last] if last > first else [first, first]
        out = [raw[at[a] : at[b]] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        return [mark + out[0], *out[1:]]

    if not raw or whether % 100 >= REARRANGED or any(mark in raw for mark in MARKS):
        return (n, PLAIN, None, None), pieces(0, n)
    form = SUFFIX_FIRST if which % 100 < SUFFIX_LEADS else PREFIX_FIRST
    bounds = {PREFIX: (0, low), MIDDLE: (low, high), SUFFIX: (high, n)}
    facts = n, form, _characters(raw[: at[low]]), _characters(raw[at[low] : at[high]])
    return facts, [piece for mark in SECTIONS[form] for piece in pieces(*bounds[mark], mark)]


def output_pieces(docs: DataFrame, seed: int = 1) -> DataFrame:
    """(doc_id, text_key, place, body, n, form, prefix_chars, middle_chars): the
    pieces of each rearranged text of (doc_id, text), in the order of the output.

    The facts stand with the first piece only.  ``text_key`` keeps different
    texts with one id apart.  A null text counts as empty and has one empty piece.
    """
    share_package(docs.sparkSession)
    keys = KEYS.format(kind=docs.schema["doc_id"].dataType.simpleString())
    ddl = f"{keys}, place long, body binary, {FACTS}"
    schema = arrow_schema(ddl)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in text_batches(batches):
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                raw = (text or "").encode()
                key = int.from_bytes(hashlib.blake2b(raw, digest_size=8).digest(), "big", signed=True)
                facts, pieces = cut_text(raw, f"{seed}:{'' if doc is None else doc}")
                for place, body in enumerate(pieces):
                    yield doc, key, place, body, *(facts if not place else (None,) * 4)

    cut = docs.select("doc_id", "text").mapInArrow(lambda batches: row_batches(rows(batches), schema), ddl)
    return cut.repartition("doc_id", "text_key").sortWithinPartitions("doc_id", "text_key", "place")


def _once(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Each place once; equal rows of the input repeat all of theirs."""
    for _, same in groupby(rows, key=itemgetter(2)):
        first = next(same)
        yield 1 + sum(1 for _ in same), *first[2:]


def rearranged_texts(docs: DataFrame, seed: int = 1) -> DataFrame:
    """(doc_id, form, text): every text of (doc_id, text) as it is given to training."""

    def join(documents: Iterator[tuple]) -> Iterator[tuple]:
        for (doc, _), rows in documents:
            pieces = list(_once(rows))
            copies, form = pieces[0][0], pieces[0][4]
            yield from [(doc, form, b"".join(p[2] for p in pieces).decode())] * copies

    return map_groups(output_pieces(docs, seed), join, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, form string, text string")


def checked_round_trip(docs: DataFrame, seed: int = 1) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256)
    for each row of (doc_id, text).

    The second digest is of the text rebuilt from the output and its form alone.
    Rows with a null id are cut alike; equal rows stay as many as they were.
    """
    keys = KEYS.format(kind=docs.schema["doc_id"].dataType.simpleString())

    def follow(documents: Iterator[tuple]) -> Iterator[tuple]:
        """Digests the output and tells where each of its pieces belongs."""
        for key, rows in documents:
            digest, section, facts, copies = hashlib.sha256(), 0, None, 0
            for found, place, body, *told in _once(rows):
                if not place:
                    facts, copies = told, found
                digest.update(body)
                if facts[1] != PLAIN and body[:3] in MARKS:
                    section, body = MARKS.index(body[:3]), body[3:]
                yield *key, section, place, body, *(None,) * 6
            yield *key, -1, 0, None, *facts, digest.hexdigest(), copies

    def restore(documents: Iterator[tuple]) -> Iterator[tuple]:
        for (doc, _), rows in documents:
            *_, n, form, prefix, middle, output, copies = next(rows)
            digest = hashlib.sha256()
            for row in rows:
                digest.update(row[4])
            yield from [(doc, n, form, prefix, middle, output, digest.hexdigest())] * copies

    followed = map_groups(output_pieces(docs, seed), follow,
                          f"{keys}, section long, place long, body binary, {FACTS}, output_sha256 string, copies long")
    # Every piece is still in the task of its document, so this needs no shuffle.
    return map_groups(followed.sortWithinPartitions("doc_id", "text_key", "section", "place"), restore,
                      f"{keys.split(',')[0]}, {FACTS}, output_sha256 string, restored_sha256 string")


def document_middles(spark: SparkSession, root: str) -> DataFrame:
    """How every document is rearranged, with digests of the output and of what it restores to."""
    return checked_round_trip(read_table(spark, root, "documents"))
