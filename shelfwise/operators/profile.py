"""Column profiles of the clean table and quality counts of the raw table.

Text columns are profiled from one distributed value count per
(column, value); numeric columns from one aggregate pass.  Nothing is
collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.functions import text
from shelfwise.operators import ordering

TEXT_COLUMNS = ("tag", "title", "author", "publisher")
NUMERIC_COLUMNS = ("pub_year", "price", "rating", "rating_people")
QUANTILES = (0.25, 0.5, 0.75)

PROFILE_COLUMNS = [
    "column_name", "count", "unique", "top", "freq", "mean", "std", "min",
    "p25", "p50", "p75", "max",
]


def _long_values(df: DataFrame, columns) -> DataFrame:
    """(column_name, value) for every non-NULL value of the given columns."""
    pairs = ", ".join(f"'{c}', cast(`{c}` as string)" for c in columns)
    return df.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, value)").filter(
        F.col("value").isNotNull()
    )


def _every_column(profile: DataFrame, columns) -> DataFrame:
    """One row for each column, also for those without any value."""
    names = profile.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(profile, "column_name", "left")


def _text_profile(books: DataFrame, columns, approx_unique: bool) -> DataFrame:
    counts = _long_values(books, columns).groupBy("column_name", "value").agg(F.count("*").alias("n"))
    # The most frequent value, ties to the smallest: the minimum of
    # (-count, value) in struct order.
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value")))
    unique = F.approx_count_distinct("value", 0.01) if approx_unique else F.count("*")
    found = counts.groupBy("column_name").agg(F.sum("n").alias("count"), unique.alias("unique"), best.alias("best"))
    numbers = ("mean", "std", "min", "p25", "p50", "p75", "max")
    return _every_column(found, columns).select(
        "column_name",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.coalesce("unique", F.lit(0)).cast("bigint").alias("unique"),
        F.col("best.value").alias("top"),
        (-F.col("best.neg")).cast("bigint").alias("freq"),
        *(F.lit(None).cast("double").alias(k) for k in numbers),
    )


def exact_quantiles(values: DataFrame, quantiles) -> DataFrame:
    """(key, q) from rows of (key, x): linearly interpolated order statistics."""
    placed = ordering.placed_values(values.groupBy("key", "x").agg(F.count("*").alias("n")))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("since") <= rank) & (rank < F.col("upto")), F.col("x")))

    found = []
    for q in quantiles:
        rank = F.lit(q) * (F.col("total") - 1)
        low, high = at(F.floor(rank)), at(F.ceil(rank))
        found.append(low + (high - low) * F.max(rank - F.floor(rank)))
    return placed.groupBy("key").agg(F.array(*found).alias("q"))


def _numeric_profile(books: DataFrame, columns, approx: bool) -> DataFrame:
    """Counts, moments and quartiles of the numeric columns, one row each."""
    pairs = ", ".join(f"'{c}', cast(`{c}` as double)" for c in columns)
    values = books.selectExpr(f"stack({len(columns)}, {pairs}) as (key, x)").filter("x is not null")
    sketch = [F.percentile_approx("x", list(QUANTILES), 10000).alias("q")] if approx else []
    found = values.groupBy("key").agg(
        F.count("*").alias("count"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"), F.max("x").alias("max"), *sketch)
    if not approx:
        found = found.join(exact_quantiles(values, QUANTILES), "key")
    return _every_column(found.withColumnRenamed("key", "column_name"), columns).select(
        "column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.lit(None).cast("bigint").alias("unique"), F.lit(None).cast("string").alias("top"), F.lit(None).cast("bigint").alias("freq"),
        "mean", "std", "min", *(F.col("q")[i].alias(f"p{round(100 * p)}") for i, p in enumerate(QUANTILES)), "max",
    )


def profile_columns(books: DataFrame) -> DataFrame:
    """One row per clean column: counts and top value for text columns;
    mean, sample standard deviation, min, interpolated quartiles and max for
    numeric ones.  NULLs are ignored.  Quartiles are exact (linear
    interpolation between order statistics)."""
    return _text_profile(books, TEXT_COLUMNS, False).unionByName(
        _numeric_profile(books, NUMERIC_COLUMNS, False)
    ).select(*PROFILE_COLUMNS)


def approx_profile_columns(books: DataFrame) -> DataFrame:
    """As ``profile_columns`` for very large tables: quartiles from a
    fixed-size quantile sketch (rank error 1e-4 of the count) and distinct
    counts from HyperLogLog++ (about 1% relative error).  Counts, top value,
    mean, deviation, min and max stay exact."""
    return _text_profile(books, TEXT_COLUMNS, True).unionByName(
        _numeric_profile(books, NUMERIC_COLUMNS, True)
    ).select(*PROFILE_COLUMNS)


def approx_rating_quantiles(books: DataFrame, accuracy: int = 10000) -> DataFrame:
    """(tag, n, p25, p50, p75, p90) per tag from a quantile sketch.

    Each returned value is a rating of the group whose rank is within
    n / accuracy of the target rank.
    """
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75, 0.9], accuracy)
    return books.groupBy("tag").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "tag", "n",
        *[F.col("q")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75", "p90"))],
    )


def approx_distinct_authors_by_tag(books: DataFrame, rsd: float = 0.01, unknown: str = text.UNKNOWN_AUTHOR) -> DataFrame:
    """(tag, distinct_authors) from HyperLogLog++; tags with books but no
    usable author name get 0."""
    name = text.author_name("author", unknown)
    return books.groupBy("tag").agg(
        F.approx_count_distinct(name, rsd).cast("bigint").alias("distinct_authors")
    )


def approx_top_authors(books: DataFrame, k: int = 20, tracked: int = 10_000, unknown: str = text.UNKNOWN_AUTHOR) -> DataFrame:
    """(rank, author, cnt_estimate): the k most prolific authors in bounded memory.

    A sketch keeps about ``tracked`` names.  Estimates are never too low, and
    too high by less than 3.5 / ``tracked`` of all rows.
    """
    names = books.select(text.author_name("author", unknown).alias("author")).filter("author is not null")
    sketch = names.agg(F.expr(f"approx_top_k(author, {k}, {tracked})").alias("top"))
    order = [F.desc("cnt_estimate"), F.asc("author")]
    return sketch.select(F.inline("top").alias("author", "cnt_estimate")).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "author", F.col("cnt_estimate").cast("bigint"))


def raw_field_quality(raw: DataFrame) -> DataFrame:
    """Per raw column: rows, NULLs, NA tokens, blank texts and distinct
    values that are none of these.  Reads the raw values as stored."""
    cols = schemas.RAW_TEXT_COLUMNS
    pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
    long = raw.selectExpr(f"stack({len(cols)}, {pairs}) as (column_name, v)")
    na = text.is_na_word("v")
    blank = text.is_blank("v")
    usable = F.when(~na & ~blank, F.col("v"))
    counts = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("v").isNull()).alias("nulls"),
        F.count_if(na).alias("na_tokens"),
        F.count_if(blank).alias("blank"),
        F.count_distinct(usable).alias("distinct_values"),
    )
    return _every_column(counts, cols).fillna(0)

