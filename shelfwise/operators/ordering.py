"""Order-dependent calculations without a window over a whole group.

A crawl has few tags and a tag can hold a large share of all pages, so a
window partitioned by tag would put that share into one task.  These helpers
cut the order into blocks (for example 4096 pages of one tag), do the
row-level work inside each block with a bounded window, and stitch blocks
together through a per-block summary that is orders of magnitude smaller
than the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Pages per block.  A block of pages with up to 20 items each stays far
# below what one task can sort in memory.
PAGE_BLOCK = 4096


def page_block(page: str = "page", size: int = PAGE_BLOCK) -> Column:
    return F.floor(F.col(page) / F.lit(size)).cast("long")


def running_total(df: DataFrame, block_cols: list[str], order_cols: list[str],
                  value: str, out: str) -> DataFrame:
    """Inclusive running sum of ``value`` in the global order
    (block_cols..., order_cols...).

    Block offsets come from a summary with one row per block, ranked in a
    single small window; row sums run in a window per block.
    """
    sums = df.groupBy(*block_cols).agg(F.sum(value).alias("_block_sum"))
    before = Window.orderBy(*block_cols).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*block_cols, F.coalesce(F.sum("_block_sum").over(before), F.lit(0)).alias("_block_off"))
    within = Window.partitionBy(*block_cols).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        df.join(offsets, block_cols)
        .withColumn(out, (F.col("_block_off") + F.sum(value).over(within)).cast("bigint"))
        .drop("_block_off")
    )


def sequence_number(df: DataFrame, block_cols: list[str], order_cols: list[str], out: str) -> DataFrame:
    """0-based rank of each row in the global order (block_cols..., order_cols...)."""
    counted = df.withColumn("_one", F.lit(1))
    return running_total(counted, block_cols, order_cols, "_one", out).withColumn(
        out, F.col(out) - 1
    ).drop("_one")


def placed_values(counts: DataFrame) -> DataFrame:
    """Adds ``since``, ``upto`` and ``total`` to distinct numbers (key, x, n):
    how many rows of the key come before x, come before or are x, and are there.

    Numbers are summed up in blocks of neighbouring ones, so no task holds or
    sorts all of them.
    """
    counts = counts.withColumn("block", F.floor(F.asinh("x") * 1000))
    before = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = counts.groupBy("key", "block").agg(F.sum("n").alias("rows")).select(
        "key", "block", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("below"),
        F.sum("rows").over(Window.partitionBy("key")).alias("total"))
    within = Window.partitionBy("key", "block").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    return (
        counts.join(blocks, ["key", "block"])
        .withColumn("upto", F.col("below") + F.sum("n").over(within))
        .withColumn("since", F.col("upto") - F.col("n"))
        .drop("block", "below")
    )
