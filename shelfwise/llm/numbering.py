"""Gapless numbers inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Blocks a group is cut into.  A group of a billion rows has blocks of a quarter million.
BLOCKS = 4096


def number_in_groups(df: DataFrame, group: str, order: list[str], out: str, blocks: int = BLOCKS) -> DataFrame:
    """Adds ``out``: a number from 0 without gaps inside each value of ``group``.

    Rows are dealt into blocks by a hash of the ``order`` columns, numbered
    within their block, and moved up by the rows of the blocks before it, so
    no task sees a whole group.  Equal rows get different numbers.
    """
    dealt = df.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy(group, "_block").count().select(
        F.col(group).alias("_group"), F.col("_block").alias("_of"),
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(group, "_block").orderBy(*order)
    same: Column = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_block") == F.col("_of"))
    return (
        dealt.join(offsets, same)
        .withColumn(out, (F.col("_offset") + F.row_number().over(within) - 1).cast("long"))
        .drop("_block", "_group", "_of", "_offset")
    )
