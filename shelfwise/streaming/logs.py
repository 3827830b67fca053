"""Append-only batch logs written by streaming sinks, and stream sources.

A micro-batch sink writes its output to ``<log>/batch_id=<n>`` with
overwrite.  When a query restarts, Spark replays an uncommitted batch with
the same id and the same input, so the replay replaces exactly what the
failed attempt may have left: the log never holds a batch twice.  Readers
see the log as one partitioned Parquet table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

BATCH_COL = "batch_id"


def write_batch(df: DataFrame, log: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{log.rstrip('/')}/{BATCH_COL}={batch_id}")


def read_log(spark: SparkSession, log: str, schema: StructType) -> DataFrame:
    """All committed batches of a log, with ``batch_id``; empty before any."""
    full = StructType(list(schema.fields) + [StructField(BATCH_COL, LongType(), True)])
    try:
        return spark.read.schema(full).parquet(log)
    except AnalysisException:
        return spark.createDataFrame([], full)


def earlier_batches(spark: SparkSession, log: str, schema: StructType, batch_id: int) -> DataFrame:
    """Batches committed before ``batch_id`` (a replayed batch ignores its
    own earlier attempt)."""
    return read_log(spark, log, schema).filter(F.col(BATCH_COL) < batch_id)


def table_stream(spark: SparkSession, root: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table read as a stream of its files: those in the folder
    ``<root>/<name>.parquet``, or else the files ``<root>/<name>*.parquet``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}.parquet")
    files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if files.exists(path) and files.getFileStatus(path).isDirectory():
        return folder_stream(spark, path.toString(), schema, max_files_per_trigger)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", f"{name}*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(root)


def folder_stream(spark: SparkSession, folder: str, schema: StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Every Parquet file arriving in ``folder``, as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run_until_caught_up(query) -> None:
    """Wait for an available-now query to finish and surface its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
