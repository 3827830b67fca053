"""Audits of duplicated books and of books shared between categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import text
from shelfwise.operators.cleaning import book_key


def duplicate_groups(raw: DataFrame) -> DataFrame:
    """(book_key, copies, tags, first_seq, first_tag) for keys with two or
    more raw rows.  Input has NA tokens as NULL.

    One grouped aggregate: counts, the set of tags (bounded by the number
    of tags) and the first (seq, tag) pair all combine on the map side, so a
    heavily repeated book costs one row per map task.
    """
    first = F.min(F.struct(F.col("seq").alias("seq"), F.col("tag").alias("tag")))
    return (
        raw.groupBy(book_key().alias("book_key")).agg(
            F.count(F.lit(1)).alias("copies"),
            F.size(F.collect_set("tag")).cast("bigint").alias("tags"),
            first.alias("first"),
        )
        .filter(F.col("copies") >= 2)
        .select("book_key", "copies", "tags",
                F.col("first.seq").alias("first_seq"), F.col("first.tag").alias("first_tag"))
    )


def tag_overlap(raw: DataFrame) -> DataFrame:
    """(tag_a, tag_b, shared): distinct book keys listed under both tags.

    Each book is reduced to the sorted set of its tags (at most the number
    of tags, whatever the number of copies); the sets are counted, and only
    each distinct set is expanded into its tag pairs.  No join or pair
    expansion ever runs per book or per row.
    """
    keyed = raw.filter(F.col("tag").isNotNull()).select(book_key().alias("k"), "tag").filter(
        F.col("k").isNotNull()
    )
    tag_sets = keyed.groupBy("k").agg(F.array_sort(F.collect_set("tag")).alias("tags"))
    set_counts = tag_sets.filter(F.size("tags") >= 2).groupBy("tags").agg(
        F.count(F.lit(1)).alias("books")
    )
    pairs = set_counts.select(
        "books",
        F.explode(F.expr(
            "flatten(transform(tags, (a, i) -> transform(slice(tags, i + 2, size(tags)), "
            "b -> named_struct('tag_a', a, 'tag_b', b))))"
        )).alias("pair"),
    )
    return pairs.groupBy(F.col("pair.tag_a").alias("tag_a"), F.col("pair.tag_b").alias("tag_b")).agg(
        F.sum("books").cast("bigint").alias("shared")
    )


def author_tag_spread(raw: DataFrame) -> DataFrame:
    """(author, tag_count): authors found under at least two categories, most first.

    Every raw row counts, also those that the cleaning drops.
    """
    named = raw.select(text.author_name("author").alias("author"), "tag").filter("author is not null and tag is not null")
    return (
        named.distinct().groupBy("author").agg(F.count(F.lit(1)).alias("tag_count"))
        .filter("tag_count >= 2").orderBy(F.desc("tag_count"), "author")
    )
