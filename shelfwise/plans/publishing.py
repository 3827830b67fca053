"""The clean table published for SQL users, divided by category and year.

Each publication writes only the divisions whose rows changed, into a folder of
its own, and then a list that says where every division now lies.  Readers go by
the latest list: they never see half a publication, and files of unchanged
divisions are neither read nor written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from shelfwise import schemas
from shelfwise.session import materialize
from shelfwise.streaming import logs

DIVISION = ["tag", "pub_year"]

#: Where a division lies (``stored_in``), how many books it has, and two sums of
#: hashes that tell whether its rows are still the same.  Divisions that have no
#: books any more stay listed with 0.
LISTED = StructType([
    StructField("tag", StringType()), StructField("pub_year", IntegerType()), StructField("books", LongType()),
    StructField("hashes", StringType()), StructField("stored_in", LongType()),
])


def _latest(spark: SparkSession, path: str) -> tuple[int, DataFrame]:
    """Number and list of the latest publication; -1 and no rows before the first."""
    lists = logs.read_log(spark, f"{path}/divisions", LISTED)
    last = lists.agg(F.max(logs.BATCH_COL)).first()[0]
    last = -1 if last is None else last
    return last, lists.filter(F.col(logs.BATCH_COL) == last).drop(logs.BATCH_COL)


def _divisions(books: DataFrame) -> DataFrame:
    """(tag, pub_year, books, hashes) of each division."""
    # A hash passes over NULL, so which columns are NULL is hashed as well.
    values = [F.col(c) for c in books.columns] + [F.col(c).isNull() for c in books.columns]
    sums = [F.sum(F.xxhash64(F.lit(i), *values).cast("decimal(20,0)")).cast("string") for i in (0, 1)]
    return books.groupBy(*DIVISION).agg(F.count("*").alias("books"), F.concat_ws(":", *sums).alias("hashes"))


def _same_division(a: DataFrame, b: DataFrame):
    return a["tag"].eqNullSafe(b["tag"]) & a["pub_year"].eqNullSafe(b["pub_year"])


def publish_books(spark: SparkSession, books: DataFrame, path: str) -> DataFrame:
    """Publishes ``books`` (seq and the clean columns) at ``path`` in place of what was there.

    Returns (tag, pub_year, books, books_before, status) for every division that
    has books now; its status is ``new``, ``changed`` or ``same``.
    """
    books = materialize(books.select(*schemas.BOOKS.fieldNames()), "books-to-publish")
    last, before = _latest(spark, path)
    now = _divisions(books)
    before = before.select(*DIVISION, F.col("books").alias("books_before"), F.col("hashes").alias("hashes_before"), "stored_in")
    status = F.when(F.col("books_before") == 0, "new").when(
        (F.col("books") == F.col("books_before")) & (F.col("hashes") == F.col("hashes_before")), "same").otherwise("changed")
    both = now.join(before, _same_division(now, before), "full").select(
        *[F.coalesce(now[c], before[c]).alias(c) for c in DIVISION], "hashes", "hashes_before", "stored_in",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("books", "books_before")]).withColumn("status", status)
    stored_in = F.when(F.col("status") == "same", F.col("stored_in")).otherwise(F.lit(last + 1)).cast("long")
    compared = materialize(both.withColumn("stored_in", stored_in), "divisions")

    changed = compared.filter("status <> 'same'")
    rows = books.join(changed, _same_division(books, changed), "left_semi")
    # Brings a division together in few files, but cuts up one that is too large for a task.
    rows = spark.sql("select /*+ rebalance(tag, pub_year) */ * from {rows}", rows=rows)
    rows.write.mode("overwrite").partitionBy(*DIVISION).parquet(f"{path}/books/{logs.BATCH_COL}={last + 1}")
    logs.write_batch(compared.select(*LISTED.fieldNames()), f"{path}/divisions", last + 1)
    return compared.filter("books > 0").select(*DIVISION, "books", "books_before", "status")


def published_books(spark: SparkSession, path: str) -> DataFrame:
    """The latest publication; a filter on category and year reads only that division's files."""
    _, listed = _latest(spark, path)
    stored = logs.read_log(spark, f"{path}/books", schemas.BOOKS)
    here = _same_division(stored, listed) & (stored[logs.BATCH_COL] == listed["stored_in"])
    return stored.join(listed, here, "left_semi").select(*schemas.BOOKS.fieldNames())
