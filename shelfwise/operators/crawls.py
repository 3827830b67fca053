"""Raw rows of several crawls: put in one order, compared and merged."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.operators import cleaning


def ordered_exports(rows: DataFrame) -> DataFrame:
    """Rows of export files (path, file_id, line and the raw texts), with that order as ``seq``."""
    return rows.select(F.struct("path", "file_id", "line").alias("seq"), *schemas.RAW_TEXT_COLUMNS)


def compare_crawls(old: DataFrame, new: DataFrame) -> DataFrame:
    """(book_key, status, old_rating, new_rating, old_votes, new_votes) for two
    tables of raw rows, each cleaned on its own.

    Books are ``new``, ``gone``, ``changed`` in rating or votes, or the ``same``.
    Rows with neither address nor title share the key NULL, which matches itself.
    """
    def side(raw: DataFrame, name: str) -> DataFrame:
        return cleaning.keyed_books(raw).select(
            F.col("book_key").alias(f"{name}_key"), F.col("rating").alias(f"{name}_rating"), F.col("rating_people").alias(f"{name}_votes"))

    # Every clean book has a rating, so a missing one tells a missing book.
    status = (
        F.when(F.col("old_rating").isNull(), "new").when(F.col("new_rating").isNull(), "gone")
        .when((F.col("old_rating") != F.col("new_rating")) | (F.col("old_votes") != F.col("new_votes")), "changed").otherwise("same"))
    both = side(old, "old").join(side(new, "new"), F.col("old_key").eqNullSafe(F.col("new_key")), "full")
    return both.select(F.coalesce("old_key", "new_key").alias("book_key"), status.alias("status"),
                       "old_rating", "new_rating", "old_votes", "new_votes")


def consolidate(sources: dict[str, DataFrame]) -> DataFrame:
    """One clean catalogue from raw rows of several sources, earlier sources first.

    (book_key, source, and the clean columns.)  The first row of a book decides,
    also where a later source has a better one.
    """
    def ranked(rank: int, name: str) -> DataFrame:
        rows = sources[name]
        # One type of order for all: a number, or the place in an export file.
        place = ("seq.path", "seq.file_id", "seq.line") if rows.schema["seq"].dataType.typeName() == "struct" else (F.lit(""), F.lit(0), "seq")
        path, file_id, line = (F.col(c) if isinstance(c, str) else c for c in place)
        seq = F.struct(F.lit(rank).alias("source"), path.alias("path"), file_id.cast("long").alias("file_id"), line.cast("long").alias("line"))
        return rows.select(seq.alias("seq"), *schemas.RAW_TEXT_COLUMNS, F.lit(name).alias("source"))

    rows = reduce(DataFrame.unionByName, (ranked(i, name) for i, name in enumerate(sources)))
    return cleaning.keyed_books(rows, "source").select("book_key", "source", *schemas.CLEAN_COLUMNS)
