"""Stable shards by jump consistent hashing.

A row's shard follows from its key and the number of shards alone: there is
no ring table to keep, and adding a shard moves only the rows that the new
shard takes in, about one in ``shards + 1``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.numbering import number_in_groups
from shelfwise.sources.tables import read_table

#: Multiplier of the hash's own 64-bit linear congruential generator.
MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0 to ``shards - 1``, of each 64-bit key.

    Every key jumps upwards through the shard counts at which it would have
    moved; the last count it reaches below ``shards`` is its shard.
    """
    state = keys.astype(np.int64).view(np.uint64).copy()
    shard = np.zeros(len(state), dtype=np.int64)
    moving = np.arange(len(state))
    landing = np.zeros(len(state), dtype=np.int64)
    while len(moving):
        shard[moving] = landing[moving]
        state[moving] = state[moving] * MULTIPLIER + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1.0
        landing[moving] = ((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        moving = moving[landing[moving] < shards]
    return shard.astype(np.int32)


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key of any type; a null key has a fixed shard of its own."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    @F.pandas_udf("int")
    def jump(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy(), shards))

    return jump(F.xxhash64(key))


def write_shards(rows: DataFrame, key: str, shards: int, path: str) -> None:
    """Writes ``rows`` as Parquet with one folder ``shard=<n>`` for each shard.

    A column of the rows that is itself called ``shard`` is replaced.  Tasks
    write into every folder they have rows for, so a shard never has to fit
    into one task.
    """
    rows.withColumn("shard", shard_of(F.col(key), shards)).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """Every document's shard and its place there, and its shard if there were one more.

    ``size`` is the text's bytes plus eight for the id.  A null text has no
    bytes.  ``slot`` counts from 0 within a shard.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = read_table(spark, root, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), shards).alias("shard"),
        shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
    return number_in_groups(sized, "shard", ["doc_id", "text_crc32"], "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
