"""CSV files on any Hadoop-compatible path: the raw and clean book tables
and the exported reports.

The dialect matches the collector's files: UTF-8, header line, fields quoted
with '"' and quotes doubled, line breaks allowed inside quotes.  Reads always
use an explicit schema (all text) and convert types with the same rules as
the cleaning, never by inference.  Leading and trailing spaces are kept,
an empty string is written as ``""`` and NULL as an empty field, so a write
and a read give back the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfwise import schemas
from shelfwise.functions import text
from shelfwise.operators import ordering
from shelfwise.sources.csv_exports import whole_number

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# The reader turns both an empty field and a quoted empty field into NULL.
# A quoted empty field is read as this marker instead (two private-use
# characters no book text holds) and turned back into "".
EMPTY_MARKER = "\ue000\ue001"
READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST", "emptyValue": EMPTY_MARKER}


def _text_schema(columns) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def write_books_csv(df: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Overwrite ``path`` with the rows as headed CSV in a fixed column order.

    The output is a folder of part files, one per partition, so large
    tables are written in parallel.
    """
    columns = columns or df.columns
    df.select(*columns).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Headed CSV as text columns, plus the file and the record position.

    Multi-line parsing keeps each file in one task, so
    ``monotonically_increasing_id`` grows in file order within a file.
    """
    df = spark.read.schema(_text_schema(columns)).options(**READ_OPTIONS).csv(path)
    return (
        df.withColumns({c: F.when(F.col(c) == EMPTY_MARKER, F.lit("")).otherwise(F.col(c)) for c in columns})
        .withColumn("_file", F.col("_metadata.file_path"))
        .withColumn("_pos", F.monotonically_increasing_id())
    )


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw CSV files (the nine raw columns) as raw rows with ``seq``.

    NA tokens become NULL; seq numbers rows in (file path, position) order.
    """
    df = read_csv_text(spark, path, schemas.RAW_TEXT_COLUMNS).transform(
        lambda d: d.withColumns({c: text.na_to_null(c) for c in schemas.RAW_TEXT_COLUMNS})
    )
    return ordering.sequence_number(df, ["_file"], ["_pos"], "seq").select(
        *schemas.BOOKS_RAW.fieldNames()
    )


def read_books_csv(spark: SparkSession, path: str, with_seq: bool = False) -> DataFrame:
    """Clean CSV files as the typed book table.

    Years written as ``1999.0`` read as 1999; values that are not numbers
    read as NULL.  ``with_seq`` numbers rows in (file path, position) order;
    a table that carries its own ``seq`` column keeps it.
    """
    has_seq = "seq" in _header_columns(spark, path)
    columns = (["seq"] if has_seq else []) + schemas.CLEAN_COLUMNS
    df = read_csv_text(spark, path, columns)
    typed = df.select(
        *([whole_number(F.col("seq")).alias("seq")] if has_seq else []),
        "tag", "title", "author", "publisher",
        whole_number(F.col("pub_year")).try_cast("int").alias("pub_year"),
        text.parse_number("price").alias("price"),
        text.parse_number("rating").alias("rating"),
        whole_number(F.col("rating_people")).alias("rating_people"),
        "_file", "_pos",
    )
    if with_seq and not has_seq:
        typed = ordering.sequence_number(typed, ["_file"], ["_pos"], "seq")
    keep = (["seq"] if (has_seq or with_seq) else []) + schemas.CLEAN_COLUMNS
    return typed.select(*keep)


def _header_columns(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header of the first file under ``path``."""
    first = spark.read.options(**READ_OPTIONS).csv(path).limit(0)
    return [c.lstrip("﻿") for c in first.columns]


def export_reports(spark: SparkSession, reports: dict[str, DataFrame], root: str) -> DataFrame:
    """Overwrite one headed single-file CSV per report below ``root``.

    Reports are small by construction (one row per category, band, year or
    top-k rank), so each is coalesced to one partition.  Returns
    (report, rows): data rows read back from each written file.
    """
    counts = []
    for name, df in reports.items():
        target = f"{root.rstrip('/')}/{name}"
        df.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(target)
        back = spark.read.options(**READ_OPTIONS).csv(target)
        counts.append(back.agg(F.lit(name).alias("report"), F.count(F.lit(1)).alias("rows")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
