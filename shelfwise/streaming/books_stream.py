"""Streaming deduplication and cleaning of raw book rows.

Rows may arrive in any seq order, so a row that looked first can lose that
place when an earlier copy of its book arrives later.  Each micro-batch
appends to three logs (``batch_id=<n>`` folders, replaced on replay):

* ``raw_log``: every raw row, NA tokens as NULL;
* ``firsts_log``: the first row per book key within the batch;
* ``status_log``: the upserts of the clean table and the quarantine, keyed
  by seq: one entry for every row of the batch (clean, or the first rule
  that drops it) and one ``duplicate`` entry for every earlier first row
  that a row of this batch displaced;
* ``counts_log``: per tag, the change in clean books those upserts make.

A row's current status is its latest entry; a row is demoted at most once,
so the status log holds at most two entries per row.  A batch reads only
the firsts-log entries of the keys it touches (at most one per key and
earlier batch), never all rows of a book, so a heavily repeated book costs
the same as any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from shelfwise import schemas
from shelfwise.operators import cleaning
from shelfwise.streaming import logs

RAW_COLUMNS = schemas.BOOKS_RAW.fieldNames()
STATUS = StructType(
    list(schemas.BOOKS_RAW.fields)
    + [StructField("reason", StringType(), True), StructField("_demoted", BooleanType(), True)]
)
COUNT_DELTAS = StructType([StructField("tag", StringType(), True), StructField("delta", LongType(), True)])


def _first_rows(raw: DataFrame) -> DataFrame:
    """Smallest-seq row per book key, in one map-side-combined aggregate."""
    row = F.struct(*[F.col(c) for c in RAW_COLUMNS])
    return raw.groupBy(cleaning.book_key().alias("_k")).agg(F.min(row).alias("r")).select("r.*")


def _keyed(df: DataFrame) -> DataFrame:
    return df.withColumn("_k", cleaning.book_key())


def _statuses(spark: SparkSession, raw: DataFrame, firsts_log: str, batch_id: int) -> DataFrame:
    """Status upserts of one batch (see the module notes)."""
    batch_first = _keyed(_first_rows(raw))
    touched = batch_first.select("_k")
    earlier = _keyed(logs.earlier_batches(spark, firsts_log, schemas.BOOKS_RAW, batch_id).drop(logs.BATCH_COL))
    earlier = earlier.join(touched, earlier["_k"].eqNullSafe(touched["_k"]), "left_semi")
    prev_first = _keyed(_first_rows(earlier.drop("_k")))
    b, p = batch_first.alias("b"), prev_first.alias("p")
    winners = b.join(p, F.col("b._k").eqNullSafe(F.col("p._k")), "left").select(
        F.col("b._k").alias("_k"),
        F.least(F.col("b.seq"), F.col("p.seq")).alias("_first"),
    )
    rows = _keyed(raw).alias("r").join(winners.alias("w"), F.col("r._k").eqNullSafe(F.col("w._k")))
    new_rows = cleaning.rule_flags(
        rows.select(*[F.col(f"r.{c}") for c in RAW_COLUMNS], (F.col("r.seq") == F.col("w._first")).alias("is_first"))
    ).select(*RAW_COLUMNS, cleaning.reject_reason().alias("reason"), F.lit(False).alias("_demoted"))
    demoted = (
        prev_first.alias("p").join(winners.alias("w"), F.col("p._k").eqNullSafe(F.col("w._k")))
        .filter(F.col("w._first") < F.col("p.seq"))
        .select(*[F.col(f"p.{c}") for c in RAW_COLUMNS], F.lit(cleaning.REJECT_REASONS[0]).alias("reason"),
                F.lit(True).alias("_demoted"))
    )
    return new_rows.unionByName(demoted)


def _count_deltas(statuses: DataFrame) -> DataFrame:
    """Per tag, the change in clean books a batch's status upserts make.

    A new clean row adds one.  A demoted row was its book's first row until
    this batch, so it was clean exactly when it passes the row-level rules;
    then it subtracts one.
    """
    demoted = F.col("reason") == cleaning.REJECT_REASONS[0]
    checked = cleaning.rule_flags(statuses.withColumn("is_first", F.lit(True)))
    was_clean = F.col("rating_ok") & F.col("title_ok") & F.col("votes_ok")
    delta = F.when(F.col("reason").isNull(), F.lit(1)).when(demoted & F.col("_demoted") & was_clean, F.lit(-1))
    return (
        checked.withColumn("_d", delta).filter(F.col("_d").isNotNull())
        .groupBy("tag").agg(F.sum("_d").cast("bigint").alias("delta"))
    )


def start_book_log(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Start the logging and upsert query over a stream of raw rows."""
    raw_log, firsts_log = f"{out_dir}/raw_log", f"{out_dir}/firsts_log"
    status_log, counts_log = f"{out_dir}/status_log", f"{out_dir}/counts_log"

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        raw = cleaning.nulls_for_na_tokens(batch.select(*RAW_COLUMNS)).persist()
        logs.write_batch(raw, raw_log, batch_id)
        logs.write_batch(_statuses(spark, raw, firsts_log, batch_id), status_log, batch_id)
        written = spark.read.parquet(f"{status_log}/{logs.BATCH_COL}={batch_id}")
        logs.write_batch(_count_deltas(written), counts_log, batch_id)
        logs.write_batch(_first_rows(raw), firsts_log, batch_id)
        raw.unpersist()

    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def deduplicated(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current first row per book (the smallest seq seen so far)."""
    log = logs.read_log(spark, f"{out_dir}/firsts_log", schemas.BOOKS_RAW).drop(logs.BATCH_COL)
    return _first_rows(log)


def raw_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return logs.read_log(spark, f"{out_dir}/raw_log", schemas.BOOKS_RAW).drop(logs.BATCH_COL)


def current_status(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest status entry per raw row: raw values plus reason (NULL = clean)."""
    log = logs.read_log(spark, f"{out_dir}/status_log", STATUS)
    latest = F.max_by(F.struct(*[F.col(c) for c in STATUS.fieldNames()]), logs.BATCH_COL)
    return log.groupBy("seq").agg(latest.alias("s")).select("s.*")


def clean(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean table: rows whose current status is clean."""
    return cleaning.clean_columns(current_status(spark, out_dir).filter(F.col("reason").isNull()))


def quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows the cleaning drops, with the first rule that drops them."""
    return current_status(spark, out_dir).filter(F.col("reason").isNotNull()).select(
        "seq", "reason", "tag", "title", "rating", "rating_people", "url"
    )


def category_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Clean books per category: the sum of the per-batch deltas, one small
    row per tag and batch, so the count never re-reads the clean table."""
    log = logs.read_log(spark, f"{out_dir}/counts_log", COUNT_DELTAS)
    return (
        log.groupBy("tag").agg(F.sum("delta").cast("bigint").alias("book_count"))
        .filter(F.col("book_count") > 0)
        .orderBy(F.desc("book_count"), F.asc_nulls_first("tag"))
    )
