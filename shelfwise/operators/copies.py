"""What all raw rows of a book tell together: one merged record, and its history.

A promoted book can hold a large share of all rows.  Merging needs only
aggregates that Spark combines where the rows are read; the history cuts a
book's rows into blocks of seq, so that no task sorts all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import text
from shelfwise.operators import cleaning
from shelfwise.session import materialize

#: A task sorts at most this many rows of one book.
SEQ_BLOCK = 1 << 18


def keyed_rows(raw: DataFrame) -> DataFrame:
    """Raw rows, NA tokens as NULL, with ``book_key``; those with neither an address nor a title go."""
    named = F.col("url").isNotNull() | ~text.is_blank("title")
    return cleaning.nulls_for_na_tokens(raw).filter(named).withColumn("book_key", cleaning.book_key())


def _first(value: Column, usable: Column | None = None) -> Column:
    """The value of the first row by seq that has a usable one."""
    usable = value.isNotNull() if usable is None else usable
    return F.min(F.when(usable, F.struct("seq", value.alias("value"))))["value"]


def merge_book_copies(raw: DataFrame, min_votes: int = 10) -> DataFrame:
    """One complete record per book: each field from the first row where it is usable.

    (book_key, title, author, publisher, pub_year, price, rating,
    rating_people, tags, copies).  Books without any valid rating, or never with
    ``min_votes`` votes, are dropped.  ``tags`` are all categories that list the
    book, in text order.
    """
    rating, votes = text.rating_value("rating"), text.vote_count("rating_people")
    return (
        keyed_rows(raw).groupBy("book_key").agg(
            _first(F.nullif(text.ustrip("title"), F.lit(""))).alias("title"),
            _first(text.author_name("author")).alias("author"),
            _first(F.nullif(text.ustrip("publisher"), F.lit(""))).alias("publisher"),
            _first(text.year_from_text("pub_date")).alias("pub_year"),
            _first(text.price_from_text("price")).alias("price"),
            _first(rating, rating.between(0.0, 10.0)).alias("rating"),
            _first(votes, votes >= min_votes).alias("rating_people"),
            F.array_sort(F.collect_set("tag")).alias("tags"),
            F.count("*").alias("copies"),
        )
        .filter("rating is not null and rating_people is not null")
    )


def sightings(raw: DataFrame) -> DataFrame:
    """Valid ratings and votes of every raw row, as ``periods`` reads them."""
    rows = keyed_rows(raw).transform(cleaning.keep_valid_ratings).transform(cleaning.coerce_votes).transform(cleaning.keep_min_votes)
    return rows.select("book_key", "seq", F.struct("rating", "rating_people").alias("seen"), F.lit(1).cast("long").alias("n"),
                       F.lit(None).cast("long").alias("change"), F.col("seq").alias("last_seq"))


def reopened(periods_: DataFrame) -> DataFrame:
    """Latest periods as if each were one row, so that later sightings can go on from them."""
    return periods_.select("book_key", F.col("from_seq").alias("seq"), F.struct("rating", "rating_people").alias("seen"),
                           F.col("sightings").alias("n"), F.col("votes_change").alias("change"), "last_seq")


def periods(rows: DataFrame, block: int = SEQ_BLOCK) -> DataFrame:
    """(book_key, from_seq, until_seq, rating, rating_people, sightings,
    votes_change, last_seq): times in which a book's rating and votes stayed the same.

    ``until_seq`` is NULL for a book's latest period, ``votes_change`` for its
    first.  ``last_seq`` is where the book was last seen at all.
    """
    place = ["book_key", "block"]
    within = Window.partitionBy(*place).orderBy("seq")
    across = Window.partitionBy("book_key").orderBy("block")
    earlier_rows = (Window.unboundedPreceding, -1)

    rows = rows.withColumn("block", F.floor(F.col("seq") / block))
    blocks = rows.groupBy(*place).agg(F.sum("n").alias("n"), F.max_by("seen", "seq").alias("seen"), F.max("last_seq").alias("last_seq")).select(
        *place, F.coalesce(F.sum("n").over(across.rowsBetween(*earlier_rows)), F.lit(0)).alias("before_block"),
        F.lag("seen").over(across).alias("seen_before"), F.sum("n").over(Window.partitionBy("book_key")).alias("total"),
        F.max("last_seq").over(Window.partitionBy("book_key")).alias("last_seq"))
    placed = rows.drop("last_seq").join(blocks, place).select(
        *place, "seq", "seen", "change", "total", "last_seq",
        (F.col("before_block") + F.coalesce(F.sum("n").over(within.rowsBetween(*earlier_rows)), F.lit(0))).alias("before"),
        F.coalesce(F.lag("seen").over(within), "seen_before").alias("previous"))
    starts = materialize(placed.filter("previous is null or previous <> seen"), "period-starts")

    start = F.struct("seq", "before")
    nexts = starts.groupBy(*place).agg(F.min(start).alias("start")).select(*place, F.lead("start").over(across).alias("next_block"))
    found = starts.join(nexts, place).withColumn("next", F.coalesce(F.lead(start).over(within), "next_block"))
    return found.select(
        "book_key", F.col("seq").alias("from_seq"), F.col("next.seq").alias("until_seq"), "seen.rating", "seen.rating_people",
        (F.coalesce("next.before", "total") - F.col("before")).alias("sightings"),
        F.coalesce(F.col("seen.rating_people") - F.col("previous.rating_people"), "change").alias("votes_change"), "last_seq")
