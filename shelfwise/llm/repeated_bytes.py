"""Removes strings of bytes that occur more than once in a corpus.

A byte goes if it lies in a string of fixed length that also starts anywhere
else, in another document or in the same one.

Most text occurs once, and a filter rules it out first: of a repeated string
every short part is repeated too.  What is left is dealt to tasks by the
smallest hash inside each string, so equal strings always meet.  There, suffixes
are sorted by a difference cover, and neighbours that agree for the whole
length are the repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.repeats import passes, repeat_filter, text_batches
from shelfwise.llm.suffixes import agree, eight_bytes, suffix_array
from shelfwise.llm.words import mixed
from shelfwise.session import materialize
from shelfwise.sources.tables import read_table

#: Bytes of a string, of the parts that must all be repeated, and of what is hashed in them.
LENGTH, PART, HASHED = 400, 100, 32
#: Bytes looked at together, and bytes of text that one group of a task sorts.
BLOCK, SORTED = 1 << 21, 1 << 22
_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)

ROW = "doc_id {kind}, text_key long, start long, last long, mark long, body binary, settled boolean"


class Block(NamedTuple):
    """A stretch of the texts of a column, which lie behind each other."""

    data: np.ndarray  #: its bytes, with those of the strings that begin at its end
    at: int  #: where it begins
    bounds: np.ndarray  #: where each text begins, and the last one ends


def blocks(texts: pa.Array, length: int) -> Iterator[Block]:
    column = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    for at in range(0, len(raw) - length + 1, BLOCK):
        yield Block(raw[at : at + BLOCK + length - 1], at, bounds - bounds[0])


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = np.minimum(values[:-step], values[step:]), done + step
    return values


def part_marks(block: Block, part: int) -> np.ndarray:
    """The smallest hash inside the part that starts at each byte."""
    words = eight_bytes(block.data)
    count = len(block.data) - HASHED + 1
    hashes = sum(words[8 * i : 8 * i + count] * np.uint64(f) for i, f in enumerate(_FACTORS))
    return smallest(mixed(hashes), part - HASHED + 1)


def whole_parts(block: Block, part: int, length: int, count: int) -> np.ndarray:
    """Which parts lie within one text that is long enough for a string."""
    begin, end = block.bounds[:-1], block.bounds[1:]
    fits = end - begin >= length
    steps = np.zeros(count + 1, np.int64)
    np.add.at(steps, np.clip(begin[fits] - block.at, 0, count), 1)
    np.add.at(steps, np.clip(end[fits] - part + 1 - block.at, 0, count), -1)
    return np.cumsum(steps[:-1]) > 0


def series(*columns: np.ndarray) -> np.ndarray:
    """Where series of equal neighbours begin, and where the last one ends."""
    if not len(columns[0]):
        return np.zeros(1, np.int64)
    return np.concatenate([[0], np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1, [len(columns[0])]])


def _filter_marks(length: int, part: int):
    def marks(texts: pa.Array) -> Iterator[np.ndarray]:
        for block in blocks(texts, length):
            found = part_marks(block, part)
            whole = whole_parts(block, part, length, len(found))
            cuts = series(found, whole)
            first, lengths = cuts[:-1][whole[cuts[:-1]]], np.diff(cuts)[whole[cuts[:-1]]]
            # A mark that lasts for longer than its part is wide stands there twice.
            yield np.repeat(mixed(found[first]), 1 + (lengths > part - HASHED + 1))

    return marks


def repeated_candidates(docs: DataFrame, length: int, part: int) -> DataFrame:
    """Stretches of (doc_id, text) whose strings may occur again, by the smallest hash in them."""
    repeats = repeat_filter(docs, _filter_marks(length, part))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, BLOCK):
            for block in blocks(batch.column("text"), length):
                found = part_marks(block, part)
                whole = whole_parts(block, part, length, len(found))
                cuts = series(found)
                known = np.repeat(passes(repeats.value[0], mixed(found[cuts[:-1]])), np.diff(cuts)) & whole
                missing = np.concatenate([[0], np.cumsum(~known)])
                wide = length - part + 1
                strings = missing[wide:] == missing[:-wide]
                if not strings.any():
                    continue
                marks = smallest(found, wide)
                cuts = series(strings, marks)
                low, high = cuts[:-1][strings[cuts[:-1]]], cuts[1:][strings[cuts[:-1]]]
                of = np.searchsorted(block.bounds, low + block.at, side="right") - 1
                texts = {i: (batch.column("text")[i].as_py() or "").encode() for i in set(of.tolist())}
                keys = {i: int.from_bytes(hashlib.blake2b(x, digest_size=8).digest(), "big", signed=True) for i, x in texts.items()}
                start = low + block.at - block.bounds[of]
                yield pa.record_batch([
                    batch.column("doc_id").take(pa.array(of)), pa.array([keys[i] for i in of.tolist()], pa.int64()),
                    pa.array(start), pa.array(start + high - low - 1), pa.array(marks[low].view(np.int64)),
                    pa.array([block.data[a : b + length - 1].tobytes() for a, b in zip(low, high, strict=True)], pa.binary()),
                    pa.array(np.zeros(len(low), bool))], names=["doc_id", "text_key", "start", "last", "mark", "body", "settled"])

    found = materialize(docs.select("doc_id", "text").mapInArrow(find, ROW.format(kind=kind)), "candidates")
    repeats.destroy()
    return found


def settle(part: pd.DataFrame, length: int) -> pd.DataFrame:
    """Finds the strings that occur more than once among the bodies of ``part``.

    Rows without a body tell where repeated strings start.  Where ``part`` holds
    only some of the bodies that must meet, rows with one go on to meet the
    others: one string for all equal ones, ``settled`` if it is known to be repeated.
    """
    codes, bodies = pd.factorize(part["body"])
    copies = np.bincount(codes) > 1
    known = copies | (np.bincount(codes, part["settled"]) > 0)
    sizes = np.array([len(b) for b in bodies])
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(bodies), np.uint8)
    of = np.repeat(np.arange(len(bodies)), sizes)
    order = suffix_array(data.astype(np.int64) + 1)
    order = order[order + length <= ends[of[order]]]
    alike = agree(data, order, length)
    cuts = np.append(np.flatnonzero(~alike), len(order))
    repeated, leads = np.zeros(len(data), bool), np.zeros(len(data), bool)
    repeated[order] = np.repeat(np.diff(cuts) > 1, np.diff(cuts))
    leads[np.minimum.reduceat(order, cuts[:-1])] = True
    repeated |= known[of]
    valid = np.arange(len(data)) + length <= ends[of]

    def rows(wanted: np.ndarray, flags: np.ndarray) -> tuple[np.ndarray, ...]:
        """The series of wanted strings: their body, first and last one."""
        edges = series(wanted, of, flags)
        first = edges[:-1][wanted[edges[:-1]]]
        return of[first], first, edges[1:][wanted[edges[:-1]]] - 1

    begins = ends - sizes
    open_ = part[~part["settled"].to_numpy(bool)].assign(code=codes[~part["settled"].to_numpy(bool)])
    body, first, last = rows(valid & repeated, valid)
    found = open_.merge(pd.DataFrame({"code": body, "a": first - begins[body], "b": last - begins[body]}), on="code")
    found = found.assign(last=found["start"] + found["b"], start=found["start"] + found["a"], body=None)
    if part["whole"].iloc[0]:
        return found[NAMES]
    body, first, last = rows(valid & leads, repeated)
    kept = part.iloc[np.unique(codes, return_index=True)[1][body]]
    kept = kept.assign(start=kept["start"] + first - begins[body], last=kept["start"] + last - begins[body], settled=repeated[first],
                       body=[data[a : b + length].tobytes() for a, b in zip(first, last, strict=True)])
    return pd.concat([found[NAMES], kept[NAMES]])


NAMES = [c.split()[0] for c in ROW.split(", ")]


def repeated_strings(docs: DataFrame, length: int = LENGTH, part: int = PART) -> DataFrame:
    """(doc_id, text_key, start, last): where strings of ``length`` bytes start that
    occur more than once in (doc_id, text), from the first to the last of each series.

    Strings with one mark can be so many that no task should sort them all.
    They are dealt out at random first, and of equal ones in a task one goes on,
    until few enough are left.
    """
    if not HASHED <= part <= length:
        raise ValueError(f"part must be from {HASHED} to length")
    rows = repeated_candidates(docs, length, part)
    kind = rows.schema["doc_id"].dataType.simpleString()
    done, before = rows.limit(0), None
    while True:
        marks = materialize(rows.groupBy("mark").agg(F.sum(F.octet_length("body")).alias("bytes")), "marks")
        total, large = marks.agg(F.sum("bytes"), F.sum(F.when(F.col("bytes") > SORTED, F.col("bytes")))).first()
        if not total:
            break
        # Rare marks that don't get fewer are strings that differ, and are sorted as they are.
        spread = bool(large) and (before is None or large < 0.9 * before)
        before = large
        groups = -(-total // SORTED) * 2
        cuts = marks.filter(F.col("bytes") > SORTED).select(F.col("mark").alias("_mark"), F.ceil(2 * F.col("bytes") / SORTED).alias("_cuts"))
        dealt = rows.withColumn("whole", F.lit(True)).withColumn("_group", F.pmod(F.xxhash64("mark"), F.lit(groups)))
        if spread:
            salt = F.pmod(F.xxhash64("doc_id", "text_key", "start"), F.col("_cuts"))
            dealt = rows.join(cuts, F.col("mark") == F.col("_mark"), "left").withColumn("whole", F.col("_cuts").isNull()).withColumn(
                "_group", F.when(F.col("whole"), F.pmod(F.xxhash64("mark"), F.lit(groups))).otherwise(-1 - F.pmod(F.xxhash64("mark", salt), F.lit(groups))))
        out = materialize(dealt.select(*NAMES, "whole", "_group").groupBy("_group").applyInPandas(
            lambda part: settle(part, length), ROW.format(kind=kind)), "settled")
        done = done.union(out.filter("body is null"))
        rows = out.filter("body is not null")
        if not spread:
            break
    return done.select("doc_id", "text_key", "start", "last")


def without_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for each row of (doc_id, text).

    ``kept`` holds the bytes that are left, ``n_spans`` counts the runs that are
    gone.  A null text has no bytes.  Rows are places of their own, so equal
    rows are repeats of each other, whatever their ids.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    found = repeated_strings(docs, length).groupBy(F.col("doc_id").alias("_of"), "text_key").agg(
        F.collect_set(F.struct("start", "last")).alias("found"))
    gone = found.groupBy("_of").agg(F.collect_list(F.struct("text_key", "found")).alias("_gone"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            rows = []
            for text, gone in zip(batch.column("text").to_pylist(), batch.column("_gone").to_pylist(), strict=True):
                raw, left, spans = (text or "").encode(), None, 0
                if gone:
                    key = int.from_bytes(hashlib.blake2b(raw, digest_size=8).digest(), "big", signed=True)
                    steps = np.zeros(len(raw) + 1, np.int64)
                    for string in (s for g in gone if g["text_key"] == key for s in g["found"]):
                        steps[string["start"]] += 1
                        steps[string["last"] + length] -= 1
                    keep = np.cumsum(steps[:-1]) == 0
                    spans = int(np.count_nonzero(np.diff(np.concatenate([[True], keep]).astype(np.int8)) < 0))
                    left = np.frombuffer(raw, np.uint8)[keep].tobytes()
                left = raw if left is None else left
                rows.append((len(raw), len(raw) - len(left), spans, left))
            columns = zip(*rows, strict=True)
            yield pa.record_batch([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, (*[pa.int64()] * 3, pa.binary()), strict=True))],
                                  names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(gone, F.col("doc_id").eqNullSafe(F.col("_of")), "left").select("doc_id", "text", "_gone").mapInArrow(
        remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Size of every document, what is removed of it, and a digest of the rest."""
    return without_repeated_strings(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
