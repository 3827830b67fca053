"""Rank correlation of numeric columns."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.ordering import placed_values


def rank_correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_a, column_b, books, correlation): Spearman's rho for each pair of ``columns``.

    Only rows with both values count for a pair.  Equal values share the mean
    of their ranks.  NULL where a column has fewer than two different values.

    Rows are counted by their pair of values first, so a value that very many
    rows share is one row from then on.  Twice the distance of a rank from
    the middle is a whole number, which makes the sums exact.
    """
    pairs = list(combinations(columns, 2))
    values = F.array(*(F.struct(F.lit(i).alias("pair"), F.col(a).cast("double").alias("a"), F.col(b).cast("double").alias("b"))
                       for i, (a, b) in enumerate(pairs)))
    both = df.select(F.explode(values).alias("v")).select("v.*").filter("a is not null and b is not null")
    counts = both.groupBy("pair", "a", "b").agg(F.count("*").alias("n"))
    sides = counts.select("n", F.explode(F.array(*(
        F.struct(F.struct("pair", F.lit(side).alias("side")).alias("key"), F.col(side).alias("x")) for side in "ab"))).alias("v"))
    placed = placed_values(sides.groupBy("v.key", "v.x").agg(F.sum("n").alias("n"))).select(
        "key", "x", (F.col("since") + F.col("upto") - F.col("total")).cast("decimal(19,0)").alias("off"))
    found = counts
    for side in "ab":
        found = found.join(placed.filter(F.col("key.side") == side).select(
            F.col("key.pair").alias("pair"), F.col("x").alias(side), F.col("off").alias(f"off_{side}")), ["pair", side])

    def total(one: str, two: str):
        product = (F.col(one) * F.col(two)).cast("decimal(38,0)")
        return F.sum((product * F.col("n")).cast("decimal(38,0)")).cast("double")

    spread = F.sqrt(total("off_a", "off_a") * total("off_b", "off_b"))
    found = found.groupBy("pair").agg(F.sum("n").alias("books"), (total("off_a", "off_b") / F.nullif(spread, F.lit(0.0))).alias("rho"))
    names = df.sparkSession.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "pair int, column_a string, column_b string")
    return names.join(found, "pair", "left").select(
        "column_a", "column_b", F.coalesce("books", F.lit(0)).cast("bigint").alias("books"),
        F.when(F.col("rho").isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "rho"))).alias("correlation"))
