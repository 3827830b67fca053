"""SQL access to the clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def run_on_books(books: DataFrame, sql: str, view: str = "books") -> DataFrame:
    """Register ``books`` as the temporary view ``view`` and run ``sql`` on it.

    The view is session-scoped and lazy: the SQL is planned together with the
    cleaning that produced ``books``, so filters in the statement still reach
    the Parquet scan.
    """
    books.createOrReplaceTempView(view)
    return books.sparkSession.sql(sql)
