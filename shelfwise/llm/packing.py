"""Best-fit packing of tokenised documents into sequences of fixed capacity.

Documents longer than a sequence are cut into full sequences and one shorter
first piece.  Pieces then go, longest first, into the smallest gap that holds
them.  Lengths are whole numbers up to the capacity, so both the sorted
pieces and the sorted gaps are runs of equal values: one round matches a whole
run of pieces with the run of gaps that succeeds it, a piece's rank in its run
decides which of the gaps it gets, the gaps shrink, and rounds repeat until no
piece is left.  Only run lengths, at most one per possible length, reach the
driver; ranks and places are worked out where the rows are.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm.numbering import number_in_groups
from shelfwise.llm.remembered import Remembered
from shelfwise.llm.repeats import text_batches
from shelfwise.session import materialize, share_package
from shelfwise.sources.tables import read_table

#: Where byte-level vocabularies cut a text; no token spans two of these parts.
PARTS = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+").findall


@lru_cache(maxsize=1)
def _unlike_letters_and_digits():
    """Two searches for characters that the pattern above sorts differently from
    the tokenizer: numerals that are not digits, and control characters that
    Python counts as white space.  All characters beyond the basic plane count
    too; in one class with the others they would make the search slow."""
    odd = "".join(re.escape(c) for c in map(chr, range(0x10000)) if unicodedata.category(c) in ("No", "Nl"))
    return re.compile(f"[\x1c-\x1f{odd}]").search, re.compile("[\U00010000-\U0010ffff]").search


def byte_ranks(tokenizer: str) -> dict[bytes, int]:
    """The bytes of each token of a byte-level vocabulary, with its id as its rank.

    The vocabulary writes printable bytes as themselves and the others as the
    characters from 256 on, in their order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    stored = json.loads(tokenizer)
    special = {token["content"] for token in stored["added_tokens"]}
    return {bytes(byte_of[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}


class TokenBytes(Remembered):
    """Maps a part of a text to its token ids, as little-endian 32-bit integers."""

    def __init__(self, tokenizer: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        # A text that holds one of these is not cut into parts.
        added = [re.escape(token["content"]) for token in json.loads(tokenizer)["added_tokens"]]
        self.holds_added = re.compile("|".join(added)).search if added else lambda text: None
        # A part is short, and merging it by rank alone takes a third of the time.
        self.parts = tiktoken.Encoding("parts", pat_str=r"(?s).+", mergeable_ranks=byte_ranks(tokenizer), special_tokens={})

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, part: str) -> bytes:
        return self.keep(part, np.array(self.parts.encode_ordinary(part), "<u4").tobytes())

    def encode(self, text: str) -> bytes:
        if self.holds_added(text) or any(search(text) for search in _unlike_letters_and_digits()):
            return self.whole(text)
        return b"".join(map(self.__getitem__, PARTS(text)))


@lru_cache(maxsize=1)
def _token_bytes(tokenizer: str) -> TokenBytes:
    return TokenBytes(tokenizer)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of each piece of (doc_id, text).

    ``tokenizer`` is the JSON text of a byte-level vocabulary.  Each document
    ends with ``end_id``; a null text has that id alone.
    """
    share_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = _token_bytes(shared.value), np.array([end_id], "<u4").tobytes()
        for batch in text_batches(batches):
            rows: list[tuple[int, int, int, int, int]] = []
            for i, text in enumerate(batch.column("text").to_pylist()):
                ids = tokens.encode(text or "") + end
                total, start, piece = len(ids) // 4, 0, 0
                while start < total:
                    stop = start + (total % capacity or capacity) if not piece else start + capacity
                    rows.append((i, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                    start, piece = stop, piece + 1
            of, *columns = np.array(rows, dtype=np.int64).T
            yield pa.record_batch([batch.column("doc_id").take(pa.array(of)), *map(pa.array, columns)],
                                  names=["doc_id", "piece", "start", "length", "ids_crc32"])
        tokens.clear()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece long, start long, length long, ids_crc32 long")


def match_runs(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Rounds of best fit over runs; one row for each match of a run of pieces
    with a run of gaps: length, first rank, first sequence, pieces a sequence
    takes, and where the first of them starts."""
    gaps: list[tuple[int, int, int]] = []  # (gap, first sequence, sequences), smallest gap first
    opened, rounds = 0, []
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect_left(gaps, (length,))
            if at < len(gaps):
                gap, first, sequences = gaps.pop(at)
            else:
                gap, first = capacity, opened
                sequences = -(-left // (gap // length))
                opened += sequences
            each = min(gap // length, left)
            filled = min(sequences, left // each)
            rounds.append((length, rank, first, each, capacity - gap))
            left, rank = left - filled * each, rank + filled * each
            if gap > each * length:
                insort(gaps, (gap - each * length, first, filled))
            if sequences > filled:
                insort(gaps, (gap, first + filled, sequences - filled))
    return np.array(rounds, dtype=np.int64).reshape(-1, 5)


def best_fit(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    ``order`` names columns that tell the rows apart.  An empty table stays empty.
    """
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"lengths must be from 1 to {capacity}")
    length, rank, first, each, offset = match_runs(counts, capacity).T

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        of, own = lengths.to_numpy(), ranks.to_numpy()
        # Matches are sorted by falling length, then by rank.
        low, high = np.searchsorted(-length, -of, side="left"), np.searchsorted(-length, -of, side="right")
        while (open_ := low < high - 1).any():
            middle = (low + high) // 2
            up = open_ & (rank[middle % len(rank)] <= own)
            low, high = np.where(up, middle, low), np.where(open_ & ~up, middle, high)
        within = own - rank[low]
        return pd.DataFrame({"sequence_id": first[low] + within // each[low], "offset": offset[low] + within % each[low] * of})

    ranked = number_in_groups(pieces, "length", order, "_rank")
    return ranked.withColumn("_place", place("length", "_rank")).select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Where each piece of each document of (doc_id, text) goes."""
    pieces = materialize(token_pieces(docs, tokenizer, capacity, end_id), "pieces")
    return best_fit(pieces, capacity, ["doc_id", "piece", "ids_crc32"])


def byte_vocabulary(tokenizers: str | None = None) -> str:
    """The byte-level vocabulary in ``tokenizers``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document in sequences of at most 1,024 tokens."""
    return pack_documents(read_table(spark, root, "documents"), byte_vocabulary(tokenizers))
