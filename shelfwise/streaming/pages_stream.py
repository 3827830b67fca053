"""Streaming extraction and collection from listing pages as they are stored.

The page query parses each newly arrived fetch exactly once: per
micro-batch it drops fetch ids already committed to the parsed log (copies
of a page row can arrive in different batches) and appends the parsed
fetches and their items.  Late rows need no special care: collection
ordering comes from (tag_rank, page, position), never from arrival.

The hourly yield is a stateful streaming aggregation over the parsed log,
read back as a stream: one state row per hour, updated in place as late
fetches arrive, written out as an update log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from shelfwise import schemas
from shelfwise.operators import listing
from shelfwise.session import materialize
from shelfwise.streaming import logs

PARSED = StructType([
    StructField("fetch_id", schemas.LISTING_PAGES["fetch_id"].dataType, True),
    StructField("tag", schemas.LISTING_PAGES["tag"].dataType, True),
    StructField("tag_rank", schemas.LISTING_PAGES["tag_rank"].dataType, True),
    StructField("page", schemas.LISTING_PAGES["page"].dataType, True),
    StructField("fetched_at", schemas.LISTING_PAGES["fetched_at"].dataType, True),
    StructField("failed", BooleanType(), True),
    StructField("items", schemas.LISTING_ITEMS, True),
    StructField("n_items", IntegerType(), True),
])

ITEMS = StructType(
    [StructField(c, schemas.LISTING_PAGES[c].dataType, True) for c in ("fetch_id", "tag", "tag_rank", "page")]
    + [StructField("position", IntegerType(), True)]
    + [StructField(c, schemas.BOOKS_RAW[c].dataType, True)
       for c in ("title", "author", "publisher", "pub_date", "price", "rating", "rating_people", "url")]
)

HOURLY = StructType([
    StructField("hour", schemas.LISTING_PAGES["fetched_at"].dataType, True),
    StructField("fetches", schemas.BOOKS_RAW["seq"].dataType, True),
    StructField("failed", schemas.BOOKS_RAW["seq"].dataType, True),
    StructField("items", schemas.BOOKS_RAW["seq"].dataType, True),
])


def start_page_log(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Start the query that parses arriving fetches into the parsed log and
    appends their items to the items table."""
    parsed_log, items_log = f"{out_dir}/parsed_log", f"{out_dir}/items"

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*schemas.LISTING_PAGES.fieldNames())
        done = logs.earlier_batches(spark, parsed_log, PARSED, batch_id).select("fetch_id")
        fresh = rows.join(done, "fetch_id", "left_anti")
        parsed = listing.distinct_parsed(listing.parse_fetches(fresh)).select(*PARSED.fieldNames())
        logs.write_batch(parsed, parsed_log, batch_id)
        committed = spark.read.parquet(f"{parsed_log}/{logs.BATCH_COL}={batch_id}")
        logs.write_batch(listing.explode_items(committed), items_log, batch_id)

    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def parsed(spark: SparkSession, out_dir: str) -> DataFrame:
    return logs.read_log(spark, f"{out_dir}/parsed_log", PARSED).drop(logs.BATCH_COL)


def items(spark: SparkSession, out_dir: str) -> DataFrame:
    """The items table: every item of every fetch seen so far, once."""
    return logs.read_log(spark, f"{out_dir}/items", ITEMS).drop(logs.BATCH_COL)


def collected(spark: SparkSession, out_dir: str, target: int = 5200) -> DataFrame:
    """Raw book rows a sequential crawl of the pages seen so far collects."""
    return listing.Collection(parsed(spark, out_dir), target, materialize=materialize, reuse_items=True).raw_rows()


def start_hourly_yield(spark: SparkSession, out_dir: str, checkpoint: str, available_now: bool = True):
    """Stateful per-hour aggregation over the parsed log read as a stream.

    Each fetch is in the parsed log once, so the state is one row per hour;
    no watermark is set, so fetches that arrive hours late still update
    their own hour.  Changed hours are appended to the hourly log.
    """
    source = logs.folder_stream(spark, f"{out_dir}/parsed_log", StructType(
        list(PARSED.fields) + [StructField(logs.BATCH_COL, schemas.BOOKS_RAW["seq"].dataType, True)]
    ))
    # Whole hours since the epoch are hours in UTC, whatever the session's time zone.
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("fetched_at") / 3600) * 3600)
    hourly = source.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if("failed").alias("failed"),
        F.coalesce(F.sum("n_items"), F.lit(0)).cast("bigint").alias("items"),
    )
    hourly_log = f"{out_dir}/hourly_log"

    def sink(batch: DataFrame, batch_id: int) -> None:
        logs.write_batch(batch, hourly_log, batch_id)

    writer = hourly.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def hourly_yield(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest value per hour from the hourly update log."""
    log = logs.read_log(spark, f"{out_dir}/hourly_log", HOURLY)
    latest = F.max_by(F.struct("fetches", "failed", "items"), logs.BATCH_COL)
    return log.groupBy("hour").agg(latest.alias("v")).select("hour", "v.fetches", "v.failed", "v.items")
