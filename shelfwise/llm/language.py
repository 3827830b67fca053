"""Language identification with language-bitmask n-gram filters.

Each language keeps its typical letter n-grams in a Bloom filter.  The
filters are sliced by bit: one table, whose every slot holds a bit for each
language, so a look-up returns all languages that contain an n-gram at once.
A text goes to the language whose n-grams it has most of, after the hits that
a filter as full as that one gives by chance are taken off.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.repeats import text_batches
from shelfwise.llm.words import mixed
from shelfwise.session import materialize, share_package
from shelfwise.sources.tables import read_table

#: Documents of each language to learn from, at most; the first by a hash of the id.
LEARN_FROM = 1000
#: Slots of the filters, as a power of two, and languages that one word of a slot has bits for.
SLOT_BITS, WORD_BITS = 20, 64
#: An n-gram is typical of a language if it makes up at least this share of its
#: n-grams, and at least this part of what it makes up where it is most frequent.
LEAST_SHARE, LEAST_PART = 1e-5, 0.5
UNKNOWN = "und"
#: Characters judged at a time; bounds memory.
JUDGED = 1 << 20


class Filters(NamedTuple):
    languages: list[str]
    slots: np.ndarray  #: bitmasks of languages: a row for every 64 of them, a column for each slot
    chance: np.ndarray  #: of each language, the part of unrelated n-grams that hit by chance


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), dtype=bool, count=sys.maxunicode + 1)


def letter_grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of all letter n-grams of the texts, in lower case, and the
    text that each belongs to.

    N-grams have four places; the second and third are letters, and anything
    that is no letter counts as one and the same word end.
    """
    lowered = [(t or "").lower() for t in texts]
    codes = np.frombuffer(("\n\n" + "\n\n".join(lowered) + "\n\n").encode("utf-32-le", "surrogatepass"), dtype="<u4")
    codes = np.where(_letters()[codes], codes, 0).astype(np.uint32)
    inner = np.flatnonzero((codes[1:-2] != 0) & ((codes[2:-1] != 0) | (codes[:-3] == 0)))
    a, b, c, d = (codes[i : len(codes) - 3 + i][inner] for i in range(4))
    hashes = (a * np.uint32(0x9E3779B1) + b) * np.uint32(0x85EBCA6B)
    hashes = (hashes ^ (hashes >> np.uint32(15))) + np.where(c != 0, c * np.uint32(0xC2B2AE35) + d * np.uint32(0x27D4EB2F), 0).astype(np.uint32)
    hashes = (hashes ^ (hashes >> np.uint32(13))) * np.uint32(0x165667B1)
    ends = np.cumsum([len(t) + 2 for t in lowered]) + 1
    return hashes ^ (hashes >> np.uint32(16)), np.searchsorted(ends, inner + 1, side="left")


def _slots(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    wide = mixed(grams.astype(np.uint64))
    low = np.uint64((1 << SLOT_BITS) - 1)
    return (wide & low).astype(np.int64), ((wide >> np.uint64(32)) & low).astype(np.int64)


def learn_filters(labelled: DataFrame, most: int = LEARN_FROM) -> Filters:
    """Filters from rows of (doc_id, text, lang) whose lang is not null.

    At most ``most`` documents of each language are read, chosen by a hash of
    their id.  Every language that has letters in them is learned.
    """
    share_package(labelled.sparkSession)
    ranked = labelled.select("doc_id", "lang").filter("lang is not null").withColumn(
        "n", F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")))
    chosen = ranked.filter(F.col("n") <= most).select("doc_id").distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            langs = batch.column("lang").dictionary_encode()
            grams, of = letter_grams(batch.column("text").to_pylist())
            keys, counts = np.unique((langs.indices.to_numpy()[of].astype(np.uint64) << np.uint64(32)) | grams, return_counts=True)
            yield pa.record_batch([langs.dictionary.take(pa.array((keys >> np.uint64(32)).astype(np.int64))),
                                   pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(counts)],
                                  names=["lang", "gram", "n"])

    # At most `most` ids of each language: small enough to send everywhere.
    texts = labelled.filter("lang is not null").join(F.broadcast(chosen), "doc_id", "left_semi").select("text", "lang")
    grams = materialize(texts.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")), "grams")
    total = grams.groupBy("lang").agg(F.sum("n").alias("total"))
    languages = sorted(row["lang"] for row in total.collect())
    # Only typical n-grams come to the driver: at most 1 / LEAST_SHARE for each language.
    shares = grams.join(F.broadcast(total), "lang").select("lang", "gram", (F.col("n") / F.col("total")).alias("share")).filter(F.col("share") >= LEAST_SHARE)
    typical = dict(iter(shares.withColumn("most", F.max("share").over(Window.partitionBy("gram"))).filter(
        F.col("share") >= LEAST_PART * F.col("most")).select("lang", "gram").toPandas().groupby("lang")["gram"]))
    slots = np.zeros((-(-len(languages) // WORD_BITS), 1 << SLOT_BITS), dtype=np.uint64)
    full = np.zeros(len(languages))
    for number, lang in enumerate(languages):
        word, bit = divmod(number, WORD_BITS)
        for at in _slots(typical[lang].to_numpy().astype(np.uint32)) if lang in typical else ():
            slots[word, at] |= np.uint64(1 << bit)
        full[number] = np.mean((slots[word] >> np.uint64(bit)) & np.uint64(1))
    return Filters(languages, slots, full**2)


def judge(filters: Filters, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """The language of each text and how much of the text is typical of it."""
    if not filters.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    grams, of = letter_grams(texts)
    total = np.bincount(of, minlength=len(texts))
    one, two = _slots(grams)
    counts = np.zeros((len(filters.languages), len(texts)), dtype=np.int64)
    for word, slots in enumerate(filters.slots):
        hits = slots[one] & slots[two]
        for bit, number in enumerate(range(word * WORD_BITS, min((word + 1) * WORD_BITS, len(counts)))):
            counts[number] = np.bincount(of[(hits >> np.uint64(bit)) & np.uint64(1) == 1], minlength=len(texts))
    chance = filters.chance[:, None]
    corrected = np.clip((counts - chance * total) / (1 - chance) / np.maximum(total, 1), 0, 1)
    best = corrected.argmax(axis=0)
    return [filters.languages[b] if n else UNKNOWN for b, n in zip(best, total, strict=True)], corrected.max(axis=0) * (total > 0)


def language_of(spark: SparkSession, text: Column, filters: Filters) -> Column:
    """A struct of ``lang_pred`` and ``score`` (0 to 1) for a text column.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if nothing was learned.
    """
    shared = spark.sparkContext.broadcast(filters)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        part = np.cumsum([len(t or "") for t in texts]) // JUDGED
        found = [judge(shared.value, texts[part == p].tolist()) for p in np.unique(part)]
        return pd.DataFrame({"lang_pred": [x for langs, _ in found for x in langs], "score": np.concatenate([np.zeros(0), *(s for _, s in found)])})

    return predict(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, by a checksum of the id, is kept for measuring."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from those not held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    filters = learn_filters(docs.filter(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), language_of(spark, F.col("text"), filters).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score")
