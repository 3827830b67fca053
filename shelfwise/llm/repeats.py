"""A filter of bounded size that finds what occurs in more than one document.

Most word runs of a corpus occur once.  Work that only concerns repeated ones
(near copies, shared passages) first builds this filter from all documents
and then looks at what passes.  It never misses a repeated run; a run that
occurs once passes now and then, more often the fuller the filter is, which
costs time and never changes a result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.slices import return_memory
from shelfwise.session import share_package

#: Bits of the filter as a power of two: 2**27 bits are 16 MiB, whatever the corpus.
FILTER_BITS = 27
#: Hashes a task gathers before it hands them on.
GATHERED = 1 << 21
#: The least number of buckets that hashes are dealt into, as a power of two.
#: A task holds one bucket at a time, so many small ones take little memory.
BUCKET_BITS = 10


def bucket_bits(df: DataFrame) -> int:
    """Buckets grow with the cluster's own number of shuffle partitions."""
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(FILTER_BITS - 3, max(BUCKET_BITS, partitions.bit_length()))


def text_batches(batches: Iterator[pa.RecordBatch], most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cuts batches of (doc_id, text) so that each has about ``most`` bytes of text."""
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            if high > low:
                yield batch.slice(low, high - low)
        batch = sizes = part = None
    return_memory()


def split_buckets(hashes: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """The buckets, by their top bits, of hashes that are in bucket order."""
    if len(hashes):
        bucket = (hashes >> np.uint64(64 - bits)).astype(np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1), len(hashes)]
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            yield int(bucket[low]), slice(low, high)


def shortened(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The 32 bits after those that name the bucket.

    Two marks that differ only further on count as repeated, which a filter
    may do, and half the bytes go through the shuffle.
    """
    return ((hashes << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)


def repeat_filter(docs: DataFrame, marks: Callable[[pa.Array], Iterator[np.ndarray]],
                  levels: tuple[int, ...] = (2,)) -> Broadcast:
    """For each of ``levels``, a bitmap of the marks that so many of ``docs`` (doc_id, text) have.

    ``marks`` gives the 64-bit marks of each text of an Arrow column, distinct
    ones if repeats within a text are not to count.  A task
    sends each mark once for many documents, with the highest level it has
    reached there, so one that a third of all documents share is no larger than
    others.  Level 2 misses no mark; higher ones may miss some that are spread
    thinly over the tasks.
    """
    share_package(docs.sparkSession)
    bits = bucket_bits(docs)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def packed() -> pa.RecordBatch:
            hashes, found = np.unique(np.concatenate(held), return_counts=True)
            reached = np.array([1, *levels])[np.searchsorted(levels, found, side="right")]
            rows = [(b, shortened(own[s], bits).tobytes(), level) for level in (1, *levels)
                    for own in (hashes[reached == level],) for b, s in split_buckets(own, bits)]
            buckets, blobs, least = zip(*rows, strict=True)
            return pa.record_batch([pa.array(buckets, pa.int32()), pa.array(blobs, pa.binary()), pa.array(least, pa.int32())],
                                   names=["bucket", "hashes", "documents"])

        count = 0
        for batch in text_batches(batches):
            for own in marks(batch.column("text")):
                held.append(own)
                count += len(own)
            if count >= GATHERED:
                yield packed()
                held, count = [], 0
        if count:
            yield packed()

    def mark_bits(part: pd.DataFrame) -> pd.DataFrame:
        seen = np.concatenate([np.repeat(np.frombuffer(x, np.uint32), n) for x, n in zip(part["hashes"], part["documents"], strict=True)])
        seen.sort()
        fields = np.zeros((len(levels), 1 << (FILTER_BITS - bits)), dtype=np.uint8)
        for field, level in zip(fields, levels, strict=True):
            found = seen[level - 1 :][seen[level - 1 :] == seen[: max(0, len(seen) - level + 1)]]
            field[found >> np.uint32(32 + bits - FILTER_BITS)] = 1
        return pd.DataFrame({"bucket": part["bucket"].iloc[:1], "bits": [np.packbits(fields, axis=1).tobytes()]})

    rows = (
        docs.select("doc_id", "text").mapInArrow(gather, "bucket int, hashes binary, documents int")
        .groupBy("bucket").applyInPandas(mark_bits, "bucket int, bits binary")
    )
    whole = np.zeros((len(levels), 1 << (FILTER_BITS - 3)), dtype=np.uint8)
    width = whole.shape[1] >> bits
    # All bits at once: their number is fixed, and one job computes all buckets side by side.
    for row in rows.toArrow().to_pylist():
        whole[:, row["bucket"] * width : (row["bucket"] + 1) * width] = np.frombuffer(row["bits"], np.uint8).reshape(len(levels), -1)
    return docs.sparkSession.sparkContext.broadcast(whole)


def passes(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash is set in the filter."""
    slot = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (bitmap[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1 == 1
