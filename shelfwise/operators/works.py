"""Books that are the same work under different addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import text
from shelfwise.operators.components import component_labels
from shelfwise.session import materialize


def work_keys() -> Column:
    """What ties a book to others: its address without scheme and closing
    slashes, and its title together with its author.  Each is NULL without them."""
    address = F.regexp_replace(F.regexp_replace("url", r"\Ahttps?://", ""), r"/+\z", "")
    author = text.author_name("author")
    return F.array(
        F.struct(address.alias("a"), F.lit(None).cast("string").alias("b")),
        F.struct(F.when(author.isNotNull(), F.col("title")).alias("a"), author.alias("b")),
    )


def group_same_books(books: DataFrame) -> DataFrame:
    """(seq, work_seq, copies) for each of (seq, url, title, author).

    A book is tied to the first book with the same key, never to each of
    them, so a title that very many books share costs one tie for each.
    Ties chain: whatever they reach is one work, named by its smallest seq.
    """
    books = materialize(books.select("seq", F.explode(work_keys()).alias("key")), "work-keys")
    keys = books.filter("key.a is not null")
    shared = keys.groupBy("key").agg(F.min("seq").alias("first"), F.count("*").alias("n")).filter("n > 1")
    ties = keys.join(shared, "key").filter("seq <> first").select(F.col("seq").alias("a"), F.col("first").alias("b"))
    tied = component_labels(ties)
    works = books.select("seq").distinct().join(tied.withColumnRenamed("node", "seq"), "seq", "left").select(
        "seq", F.coalesce("component", "seq").alias("work_seq"))
    works = materialize(works, "works")
    copies = works.groupBy("work_seq").agg(F.count("*").alias("copies"))
    return works.join(copies, "work_seq").select("seq", "work_seq", "copies")
