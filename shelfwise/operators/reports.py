"""Reports over the clean book table.

Every report is a grouped aggregate (partial aggregation on the map side,
then one shuffle of at most one row per group and map task) or a top-k
(``TakeOrderedAndProject`` for a global top-k, ``WindowGroupLimit`` before
the shuffle for top-k per group).  Report outputs are bounded by the number
of groups or by k, so ranking them afterwards touches only small data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import stats, text
from shelfwise.operators.profile import exact_quantiles

# Rating band labels, lowest band first: "below 6.0", then 6.0-6.9 up to
# 9.0-10.0.
BAND_LABELS = ("6.0以下", "6.0-6.9", "7.0-7.9", "8.0-8.9", "9.0-10.0")
# Lower edges of the bands above the first.
BAND_EDGES = (6.0, 7.0, 8.0, 9.0)


def category_counts(books: DataFrame) -> DataFrame:
    """(tag, book_count), count descending then tag; a NULL tag is a group."""
    return (
        books.groupBy("tag").agg(F.count(F.lit(1)).alias("book_count"))
        .orderBy(F.desc("book_count"), F.asc_nulls_first("tag"))
    )


def category_rating_stats(books: DataFrame, digits: int = 2) -> DataFrame:
    """(tag, avg_rating, max_rating, min_rating), each rounded half up."""
    return (
        books.groupBy("tag").agg(
            stats.half_up_mean("rating", digits).alias("avg_rating"),
            F.round(F.max("rating"), digits).alias("max_rating"),
            F.round(F.min("rating"), digits).alias("min_rating"),
        )
        .orderBy(F.desc("avg_rating"), F.asc_nulls_first("tag"))
    )


def category_mean_rating(books: DataFrame) -> DataFrame:
    """(tag, avg_rating) unrounded, for the category chart; NULL tag left out."""
    return (
        books.filter(F.col("tag").isNotNull())
        .groupBy("tag").agg(stats.exact_mean("rating").alias("avg_rating"))
        .orderBy(F.desc("avg_rating"), F.asc("tag"))
    )


def _band_label_closed_top(rating: Column) -> Column:
    """Band label where 10.0 is in the top band and anything below 6 (or
    NULL) in the bottom band."""
    expr = F.lit(BAND_LABELS[0])
    for edge, label in zip(BAND_EDGES, BAND_LABELS[1:]):
        expr = F.when(rating >= edge, F.lit(label)).otherwise(expr)
    return expr


def rating_bands(books: DataFrame) -> DataFrame:
    """(rating_range, cnt) for bands that have books; label descending as text."""
    return (
        books.groupBy(_band_label_closed_top(F.col("rating")).alias("rating_range"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy(F.desc("rating_range"))
    )


def rating_band_shares(books: DataFrame, edges=(0.0, 6.0, 7.0, 8.0, 9.0, 10.0)) -> DataFrame:
    """(band_order, rating_range, cnt, pct) over half-open bands [a, b).

    Always one row per band, zero-filled; a rating equal to the last edge is
    in no band and not in the total.  The band table is built from the
    ``edges`` parameter, so it is tiny and broadcast.
    """
    spark = books.sparkSession
    n = len(edges) - 1
    band = F.lit(None).cast("int")
    for i in reversed(range(n)):
        band = F.when((F.col("rating") >= edges[i]) & (F.col("rating") < edges[i + 1]), F.lit(i)).otherwise(band)
    counts = books.groupBy(band.alias("band_order")).agg(F.count(F.lit(1)).alias("cnt"))
    labels = spark.createDataFrame(list(enumerate(BAND_LABELS[:n])), "band_order int, rating_range string")
    total = F.sum("cnt").over(Window.partitionBy(F.lit(0)))
    return (
        F.broadcast(labels).join(counts, "band_order", "left")
        .withColumn("cnt", F.coalesce(F.col("cnt"), F.lit(0)).cast("bigint"))
        .withColumn("pct", F.when(total > 0, F.col("cnt") * 100.0 / total))
        .select("band_order", "rating_range", "cnt", "pct")
        .orderBy("band_order")
    )


def rating_histogram(books: DataFrame, bins: int = 30) -> DataFrame:
    """(bin, bin_lo, bin_hi, cnt) for ``bins`` equal-width bins over [min, max].

    Edge i = lo + i * ((hi - lo) / bins); bins are half-open except the last,
    which also holds the maximum; when lo == hi the range widens by 0.5 each
    way.  Ratings are first counted per distinct value (a map-side-combined
    aggregate); everything after that works on that small table: lo and hi
    come from a window over the distinct values, and the bin grid is
    exploded from a one-row global aggregate, so all bins appear even when
    empty and no join needs a cross product.  The first bin guess is
    corrected against the actual edges, so a value on an edge lands in the
    bin that the edge opens.
    """
    values = books.filter(F.col("rating").isNotNull()).groupBy("rating").agg(
        F.count(F.lit(1)).alias("n")
    )

    def widened(lo0: Column, hi0: Column) -> tuple[Column, Column]:
        same = lo0 == hi0
        return F.when(same, lo0 - 0.5).otherwise(lo0), F.when(same, hi0 + 0.5).otherwise(hi0)

    def edge(i: Column) -> Column:
        return F.col("lo") + i.cast("double") * ((F.col("hi") - F.col("lo")) / F.lit(float(bins)))

    everything = Window.partitionBy()
    lo, hi = widened(F.min("rating").over(everything), F.max("rating").over(everything))
    x = F.col("rating")
    guess = F.least(F.floor((x - F.col("lo")) / (F.col("hi") - F.col("lo")) * F.lit(bins)).cast("int"), F.lit(bins - 1))
    counts = (
        values.select("rating", "n", lo.alias("lo"), hi.alias("hi"))
        .withColumn("g", F.greatest(guess, F.lit(0)))
        .withColumn(
            "bin",
            F.when(x < edge(F.col("g")), F.col("g") - 1)
            .when((F.col("g") < bins - 1) & (x >= edge(F.col("g") + 1)), F.col("g") + 1)
            .otherwise(F.col("g")),
        )
        .groupBy("bin").agg(F.sum("n").alias("cnt"))
    )
    lo_all, hi_all = widened(F.min("rating"), F.max("rating"))
    grid = values.agg(lo_all.alias("lo"), hi_all.alias("hi")).select(
        "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")
    )
    return (
        grid.join(F.broadcast(counts), "bin", "left")
        .select(
            F.col("bin").cast("int").alias("bin"),
            edge(F.col("bin")).alias("bin_lo"),
            edge(F.col("bin") + 1).alias("bin_hi"),
            F.coalesce(F.col("cnt"), F.lit(0)).cast("bigint").alias("cnt"),
        )
        .orderBy("bin")
    )


def catalog_totals(books: DataFrame) -> DataFrame:
    """One row: record_count and the unrounded mean rating over all books."""
    return books.agg(
        F.count(F.lit(1)).alias("record_count"),
        stats.exact_mean("rating").alias("mean_rating"),
    )


def _year_range(books: DataFrame, first: int, last: int) -> DataFrame:
    return books.filter(F.col("pub_year").between(first, last))


def yearly_stats(books: DataFrame, first: int = 1990, last: int = 2026, digits: int = 2) -> DataFrame:
    """(pub_year, cnt, avg_rating) for years in [first, last]; mean rounded half up."""
    return (
        _year_range(books, first, last).groupBy("pub_year").agg(
            F.count(F.lit(1)).alias("cnt"),
            stats.half_up_mean("rating", digits).alias("avg_rating"),
        )
        .orderBy("pub_year")
    )


def yearly_trend(books: DataFrame, first: int = 1990, last: int = 2026) -> DataFrame:
    """(pub_year, cnt, avg_rating): titled books and the unrounded mean, per year."""
    return (
        _year_range(books, first, last).groupBy("pub_year").agg(
            F.count("title").alias("cnt"),
            stats.exact_mean("rating").alias("avg_rating"),
        )
        .orderBy("pub_year")
    )


def category_year_stats(books: DataFrame, first: int = 1990, last: int = 2026, digits: int = 2) -> DataFrame:
    """(tag, pub_year, cnt, avg_rating) for years in [first, last]."""
    return (
        _year_range(books, first, last).groupBy("tag", "pub_year").agg(
            F.count(F.lit(1)).alias("cnt"),
            stats.half_up_mean("rating", digits).alias("avg_rating"),
        )
        .orderBy(F.asc_nulls_first("tag"), "pub_year")
    )


def _ranked(df: DataFrame, order: list[Column], k: int, columns: list[str]) -> DataFrame:
    """Global top-k with rank 1..k.  The limit runs first (a top-k per map
    task, then a merge of at most k rows each); the rank is numbered over
    those k rows only."""
    top = df.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *columns
    )


def top_popular(books: DataFrame, k: int = 20) -> DataFrame:
    """The k most-voted books: (rank, title, author, rating, rating_people)."""
    order = [F.desc("rating_people"), F.asc("seq")]
    return _ranked(books, order, k, ["title", "author", "rating", "rating_people"])


def top_popular_titles(books: DataFrame, k: int = 15) -> DataFrame:
    """(rank, title, rating_people) of the k most-voted books, for the bar chart."""
    order = [F.desc("rating_people"), F.asc("seq")]
    return _ranked(books, order, k, ["title", "rating_people"])


def top_rated(books: DataFrame, k: int = 20, min_rating: float = 9.0, min_votes: int = 1000) -> DataFrame:
    """Best-rated books with rating >= min_rating and votes >= min_votes."""
    order = [F.desc("rating"), F.desc("rating_people"), F.asc("seq")]
    eligible = books.filter((F.col("rating") >= min_rating) & (F.col("rating_people") >= min_votes))
    return _ranked(eligible, order, k, ["title", "author", "rating", "rating_people"])


def author_counts(books: DataFrame, by: list[str] | None = None, unknown: str = text.UNKNOWN_AUTHOR) -> DataFrame:
    """Books per stripped author name (NULL, blank and ``unknown`` dropped)."""
    by = by or []
    named = books.select(*by, text.author_name("author", unknown).alias("author"))
    return named.filter(F.col("author").isNotNull()).groupBy(*by, "author").agg(
        F.count(F.lit(1)).alias("cnt")
    )


def top_authors(books: DataFrame, k: int = 20, unknown: str = text.UNKNOWN_AUTHOR) -> DataFrame:
    """(rank, author, cnt): the k authors with the most books, ties by name."""
    order = [F.desc("cnt"), F.asc("author")]
    return _ranked(author_counts(books, unknown=unknown), order, k, ["author", "cnt"])


def _top_per_group(df: DataFrame, group: str, order: list[Column], k: int, columns: list[str]) -> DataFrame:
    """Top-k within each group.  ``row_number() <= k`` lets Spark insert a
    partial WindowGroupLimit before the shuffle, so a hot group sends at
    most k rows per map task."""
    w = Window.partitionBy(group).orderBy(*order)
    return (
        df.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select(group, "rank", *columns)
    )


def top_popular_by_tag(books: DataFrame, k: int = 20) -> DataFrame:
    """(tag, rank, title, author, rating, rating_people) per tag."""
    order = [F.desc("rating_people"), F.asc("seq")]
    return _top_per_group(books, "tag", order, k, ["title", "author", "rating", "rating_people"])


def top_authors_by_tag(books: DataFrame, k: int = 20, unknown: str = text.UNKNOWN_AUTHOR) -> DataFrame:
    """(tag, rank, author, cnt): the k most prolific authors per tag."""
    order = [F.desc("cnt"), F.asc("author")]
    return _top_per_group(author_counts(books, ["tag"], unknown), "tag", order, k, ["author", "cnt"])


def preview_books(books: DataFrame, n: int = 10) -> DataFrame:
    """The first n clean rows in input order."""
    return books.orderBy("seq").limit(n)


def price_stats_by_tag(books: DataFrame) -> DataFrame:
    """(tag, books, priced, min_price, median_price, mean_price, max_price)
    per tag, a NULL tag its own group.

    ``priced`` counts books whose price text gave a number; the median is
    exact (linear interpolation between order statistics) and
    the mean is not rounded.  Price statistics are NULL for a tag with no
    priced book.
    """
    stats_by_tag = books.groupBy("tag").agg(
        F.count(F.lit(1)).alias("books"),
        F.count("price").alias("priced"),
        F.min("price").alias("min_price"),
        F.avg("price").alias("mean_price"),
        F.max("price").alias("max_price"),
    )
    # A NULL tag is a group like others, so groups go by a key that is never NULL.
    key = F.concat(F.col("tag").isNull().cast("string"), F.coalesce("tag", F.lit("")))
    median = exact_quantiles(books.filter("price is not null").select(key.alias("key"), F.col("price").alias("x")), [0.5])
    return stats_by_tag.join(median, key == F.col("key"), "left").select(
        "tag", "books", "priced", "min_price", F.col("q")[0].alias("median_price"), "mean_price", "max_price")


def publisher_counts(books: DataFrame, min_books: int = 3) -> DataFrame:
    """(publisher, book_count, avg_rating) for publishers with at least ``min_books`` books, most first.

    Names are only stripped of white space; missing and blank ones are left out.
    """
    named = books.select(F.nullif(text.ustrip("publisher"), F.lit("")).alias("publisher"), "rating").filter("publisher is not null")
    return (
        named.groupBy("publisher").agg(F.count(F.lit(1)).alias("book_count"), stats.half_up_mean("rating").alias("avg_rating"))
        .filter(F.col("book_count") >= min_books).orderBy(F.desc("book_count"), "publisher")
    )


def title_terms(title: str = "title") -> Column:
    """The distinct words of a title: runs of ASCII letters in lower case, and
    every two neighbouring characters of a run of Chinese ones."""
    words = F.transform(F.regexp_extract_all(title, F.lit("[A-Za-z]+"), F.lit(0)), F.lower)
    # Looking ahead takes nothing, so the next pair begins one character later.
    pairs = F.regexp_extract_all(title, F.lit(r"(?=([\x{4E00}-\x{9FFF}]{2}))"), F.lit(1))
    return F.array_distinct(F.concat(words, pairs))


def title_terms_by_tag(books: DataFrame) -> DataFrame:
    """(tag, term, tag_books, all_books): titles with each term, within the
    category and in the whole catalogue.  A NULL tag is a category of its own."""
    found = books.select("tag", F.explode(title_terms()).alias("term")).groupBy("tag", "term").agg(F.count(F.lit(1)).alias("tag_books"))
    # A term has at most one row for each category by now.
    return found.withColumn("all_books", F.sum("tag_books").over(Window.partitionBy("term")))
