"""CSV export files stored as rows of a table: parse, validate, quarantine.

Each stored file is split into records by a small Arrow-batched helper;
everything after that (NA tokens, types, line numbers, ordering) is Spark
expressions.  Invalid files go to a quarantine DataFrame with a reason
instead of failing the job.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type

from shelfwise import schemas
from shelfwise.functions import csv_records, text
from shelfwise.functions.slices import map_texts

RAW_HEADER = list(schemas.RAW_TEXT_COLUMNS)
CLEAN_HEADER = list(schemas.CLEAN_COLUMNS)


def _splitter(header: list[str]):
    """The record splitter as an Arrow UDF.

    Marked non-deterministic only so that the optimizer never copies the
    call into a pushed-down filter: each file body is split exactly once.
    Only a few files are held as Python objects at a time.
    """
    @arrow_udf(schemas.CSV_PARSE)
    def split(bodies: pa.Array) -> pa.Array:
        names = schemas.CSV_PARSE.fieldNames()
        return map_texts(bodies, lambda body: dict(zip(names, csv_records.split_records(body, header), strict=True)),
                         to_arrow_type(schemas.CSV_PARSE))
    return split.asNondeterministic()


def parse_exports(exports: DataFrame, kind: str, header: list[str]) -> DataFrame:
    """(file_id, path, ok, reason, records) for the files of one kind."""
    split = _splitter(header)
    return exports.filter(F.col("kind") == kind).select(
        "file_id", "path", split("body").alias("p")
    ).select("file_id", "path", "p.ok", "p.reason", "p.records")


def quarantine(parsed: DataFrame) -> DataFrame:
    """(file_id, path, reason) of the files that failed validation."""
    return parsed.filter(~F.col("ok")).select("file_id", "path", "reason")


def _records(parsed: DataFrame, header: list[str]) -> DataFrame:
    rows = parsed.filter(F.col("ok")).select(
        "file_id", "path", F.posexplode("records").alias("i", "r")
    )
    return rows.select(
        "file_id", "path", (F.col("i") + 1).cast("bigint").alias("line"),
        *[text.na_to_null(F.col("r")[j]).alias(c) for j, c in enumerate(header)],
    )


def raw_export_records(exports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine) for the raw export files.

    rows: path, file_id, line, then the nine raw text columns exactly as
    written, NULL for empty or NA-token fields, in no order.
    """
    parsed = parse_exports(exports, "raw", RAW_HEADER)
    return _records(parsed, RAW_HEADER), quarantine(parsed)


def raw_export_rows(exports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The same without the path, in order of path and line."""
    rows, bad = raw_export_records(exports)
    return rows.orderBy("path", "line").drop("path"), bad


def whole_number(c: Column) -> Column:
    """A plain number with no fractional part as a bigint, else NULL."""
    d = text.parse_number(c)
    return F.when(d == F.floor(d), text.truncated_number(c))


def clean_export_rows(exports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine) for the clean export files, typed.

    pub_year and rating_people must be whole numbers (``1999.0`` reads as
    1999); price and rating are doubles; unreadable values are NULL.
    """
    parsed = parse_exports(exports, "clean", CLEAN_HEADER)
    rows = _records(parsed, CLEAN_HEADER).select(
        "file_id", "path", "line", "tag", "title", "author", "publisher",
        whole_number(F.col("pub_year")).try_cast("int").alias("pub_year"),
        text.parse_number("price").alias("price"),
        text.parse_number("rating").alias("rating"),
        whole_number(F.col("rating_people")).alias("rating_people"),
    )
    return rows.orderBy("path", "line").drop("path"), quarantine(parsed)
