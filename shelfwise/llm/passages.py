"""Removes passages that an earlier document already has.

A window is a fixed number of consecutive words.  A word goes if it lies in a
window that also starts in a document with a smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.repeats import GATHERED, bucket_bits, passes, repeat_filter, split_buckets, text_batches
from shelfwise.llm.words import hash_runs, hash_words, mixed
from shelfwise.session import materialize
from shelfwise.sources.tables import read_table

#: Words of a window, and of the shorter runs inside it of which one stands for it.
WINDOW, PART = 13, 5
#: Windows that a task compares at a time.
COMPARED = 1 << 20
#: The packed columns of windows.
WINDOWS = (("starts", np.int32), ("hashes", np.uint64), ("ids", np.int64))


def window_marks(hashes: np.ndarray, window: int, part: int) -> np.ndarray:
    """For each window, the smallest hash of the shorter runs inside it, mixed again.

    Equal windows have equal marks, and neighbouring windows mostly share
    theirs, so a text has far fewer marks than windows.  The smallest hashes are
    mostly low numbers; mixed, they spread evenly over buckets and filter.
    """
    marks, width, wanted = hash_runs(hashes, part), 1, window - part + 1
    if len(marks) < wanted:
        return marks[:0]
    while width < wanted:
        step = min(width, wanted - width)
        marks, width = np.minimum(marks[:-step], marks[step:]), width + step
    return mixed(marks)


def _distinct_marks(window: int, part: int):
    def marks(texts: pa.Array) -> Iterator[np.ndarray]:
        words = hash_words(texts)
        for low, high in zip(words.first[:-1], words.first[1:], strict=True):
            if high - low >= window:
                yield np.unique(window_marks(words.hashes[low:high], window, part))

    return marks


def bounded_groups(rows: DataFrame, most: int) -> DataFrame:
    """Adds ``part`` to rows of windows (bucket, starts, hashes, ids), so that each
    bucket and part has about ``most`` windows, whatever the corpus.

    Equal windows get the same part.  One mark may stand for very many different
    windows, around a phrase that most documents have, so large buckets are cut
    by the windows' own hashes.
    """
    sizes = rows.groupBy("bucket").agg(F.ceil(F.sum(F.octet_length("starts")) / (4 * most)).alias("parts")).filter("parts > 1")
    # One number for each large bucket: bounded by the number of buckets.
    parts = {r.bucket: r.parts for r in sizes.collect()}
    if not parts:
        return rows.withColumn("part", F.lit(0))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                starts, hashes, ids = (np.frombuffer(row[c], kind) for c, kind in WINDOWS)
                of = (hashes % np.uint64(parts.get(row["bucket"], 1))).astype(np.int32)
                order = np.argsort(of, kind="stable")
                cuts = [0, *(np.flatnonzero(np.diff(of[order])) + 1), len(of)]
                slices = [order[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                yield pa.record_batch([
                    pa.array([row["bucket"]] * len(slices), pa.int32()),
                    *(pa.array([x[s].tobytes() for s in slices], pa.binary()) for x in (starts, hashes, ids)),
                    pa.array([int(of[s[0]]) for s in slices], pa.int32()),
                ], names=["bucket", "starts", "hashes", "ids", "part"])

    return rows.mapInArrow(cut, "bucket int, starts binary, hashes binary, ids binary, part int")


def repeated_windows(docs: DataFrame, window: int = WINDOW, part: int = PART) -> DataFrame:
    """(doc_id, starts): the windows of (doc_id, text) that also start in a
    document with a smaller id, as 32-bit word positions.

    A document may have several rows.  Within a task only the smallest id of
    a window goes on to be compared with other tasks, so a passage that very
    many documents share stays small on its way through the shuffle.
    """
    if not 0 < part <= window:
        raise ValueError("part must be from 1 to window")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    bits = bucket_bits(docs)
    repeats = repeat_filter(docs, _distinct_marks(window, part))

    def settle(hashes: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sorts by window and id; tells which rows have a smaller id before them."""
        order = np.lexsort((starts, ids, hashes))
        hashes, ids = hashes[order], ids[order]
        first = np.ones(len(hashes), dtype=bool)
        first[1:] = hashes[1:] != hashes[:-1]
        return order, ids > ids[np.flatnonzero(first)][np.cumsum(first) - 1]

    def by_document(ids: np.ndarray, starts: np.ndarray) -> tuple[list[int], list[bytes]]:
        order = np.argsort(ids, kind="stable")
        ids, starts = ids[order], starts[order]
        cuts = [0, *(np.flatnonzero(np.diff(ids)) + 1), len(ids)] if len(ids) else [0]
        return [int(ids[a]) for a in cuts[:-1]], [starts[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def packed() -> pa.RecordBatch:
            hashes, ids, starts, marks = map(np.concatenate, zip(*held, strict=True))
            order, later = settle(hashes, ids, starts)
            done, found = by_document(ids[order][later], starts[order][later])
            # Windows go by their mark, so neighbours stay together, in their own order.
            rest = np.sort(order[~later])
            rest = rest[np.argsort(marks[rest] >> np.uint64(64 - bits), kind="stable")]
            hashes, ids, starts = hashes[rest], ids[rest], starts[rest]
            parts = list(split_buckets(marks[rest], bits))
            return pa.record_batch([
                pa.array([-1] * len(done) + [b for b, _ in parts], pa.int32()),
                pa.array(done + [None] * len(parts), pa.int64()),
                pa.array(found + [starts[s].tobytes() for _, s in parts], pa.binary()),
                pa.array([None] * len(done) + [hashes[s].tobytes() for _, s in parts], pa.binary()),
                pa.array([None] * len(done) + [ids[s].tobytes() for _, s in parts], pa.binary()),
            ], names=["bucket", "doc_id", "starts", "hashes", "ids"])

        count, bitmap = 0, repeats.value
        for batch in text_batches(batches):
            words = hash_words(batch.column("text"))
            for doc, low, high in zip(batch.column("doc_id").to_pylist(), words.first[:-1], words.first[1:], strict=True):
                if high - low >= window:
                    own = words.hashes[low:high]
                    marks = window_marks(own, window, part)
                    starts = np.flatnonzero(passes(bitmap[0], marks)).astype(np.int32)
                    if len(starts):
                        held.append((hash_runs(own, window)[starts], np.full(len(starts), doc, np.int64), starts, marks[starts]))
                        count += len(starts)
            if count >= GATHERED // 2:
                yield packed()
                held, count = [], 0
        if count:
            yield packed()

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        starts, hashes, ids = (np.concatenate([np.frombuffer(x, kind) for x in part[c]]) for c, kind in WINDOWS)
        order, later = settle(hashes, ids, starts)
        return pd.DataFrame(dict(zip(("doc_id", "starts"), by_document(ids[order][later], starts[order][later]), strict=True)))

    rows = materialize(docs.mapInArrow(gather, "bucket int, doc_id long, starts binary, hashes binary, ids binary"), "windows")
    repeats.destroy()
    across = rows.filter("bucket >= 0").select("bucket", "starts", "hashes", "ids")
    return rows.filter("bucket < 0").select("doc_id", "starts").union(
        bounded_groups(across, COMPARED).groupBy("bucket", "part").applyInPandas(compare, "doc_id long, starts binary"))


def covered(starts: list[bytes], words: int, window: int) -> np.ndarray:
    """Which words lie in one of the windows."""
    steps = np.zeros(words + 1, dtype=np.int64)
    for some in starts:
        at = np.frombuffer(some, np.int32)
        np.add.at(steps, at, 1)
        np.add.at(steps, at + window, -1)
    return np.cumsum(steps[:-1]) > 0


def without_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Adds ``n_words``, ``n_removed`` and ``kept`` to rows with doc_id and text.

    ``kept`` is what is left of the text, its words joined by one space.  A
    null text has no words.  Rows with the same id don't count as earlier
    than each other; rows with a null id keep all their words.  Columns of
    the input with these names are replaced.
    """
    found = repeated_windows(docs, window).groupBy(F.col("doc_id").alias("_of")).agg(F.collect_list("starts").alias("_starts"))

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def remove(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        out: list[tuple[int, int, str]] = []
        for text, some in zip(texts, starts, strict=True):
            words = kept = (text or "").encode().split()
            if some is not None:
                kept = [w for w, gone in zip(words, covered(some, len(words), window).tolist(), strict=True) if not gone]
            out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])

    # Called deterministic, it would run once more for a filter on what it returns.
    remove = remove.asNondeterministic()
    # The other columns travel in one, so that their names can't clash with those above.
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("_row"))
    others = [f"_row.`{c}`" for c in docs.columns if c not in ("n_words", "n_removed", "kept")]
    return rows.join(found, F.col("doc_id").cast("long") == F.col("_of"), "left").select(
        "_row", remove("text", "_starts").alias("_left")).select(*others, "_left.*")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words, those removed, and a digest of what is left."""
    return without_repeated_passages(read_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
