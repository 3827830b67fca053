"""Declared schemas of the input and output tables.

Types are declared once here and never inferred from data: inference costs
an extra pass over the input and silently changes types when a column
happens to hold, say, ``1999.0``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Column order of a raw row as the collector exports it.
RAW_TEXT_COLUMNS = [
    "tag", "title", "author", "publisher", "pub_date", "price", "rating",
    "rating_people", "url",
]

# Column order of the clean book table.
CLEAN_COLUMNS = [
    "tag", "title", "author", "publisher", "pub_year", "price", "rating",
    "rating_people",
]

TAGS = StructType([
    StructField("tag", StringType(), False),
    StructField("tag_rank", IntegerType(), False),
])

LISTING_PAGES = StructType([
    StructField("fetch_id", LongType(), False),
    StructField("tag", StringType(), False),
    StructField("tag_rank", IntegerType(), False),
    StructField("page", IntegerType(), False),
    StructField("fetched_at", TimestampType(), False),
    StructField("html", StringType(), True),
])

BOOKS_RAW = StructType(
    [StructField("seq", LongType(), False)]
    + [StructField(c, StringType(), True) for c in RAW_TEXT_COLUMNS]
)

# The raw CSV file layout: the raw columns without seq.
RAW_CSV = StructType([StructField(c, StringType(), True) for c in RAW_TEXT_COLUMNS])

BOOKS = StructType([
    StructField("seq", LongType(), True),
    StructField("tag", StringType(), True),
    StructField("title", StringType(), True),
    StructField("author", StringType(), True),
    StructField("publisher", StringType(), True),
    StructField("pub_year", IntegerType(), True),
    StructField("price", DoubleType(), True),
    StructField("rating", DoubleType(), True),
    StructField("rating_people", LongType(), True),
])

CSV_EXPORTS = StructType([
    StructField("file_id", LongType(), False),
    StructField("path", StringType(), False),
    StructField("kind", StringType(), False),
    StructField("written_at", TimestampType(), False),
    StructField("body", StringType(), False),
])

# One extracted listing item, as the HTML helper returns it (texts only).
LISTING_ITEM = StructType([
    StructField("title", StringType(), False),
    StructField("url", StringType(), False),
    StructField("pub_text", StringType(), False),
    StructField("rating", StringType(), False),
    StructField("votes_text", StringType(), False),
])
LISTING_ITEMS = ArrayType(LISTING_ITEM, containsNull=False)

# A parsed CSV body.
CSV_PARSE = StructType([
    StructField("ok", BooleanType(), False),
    StructField("reason", StringType(), True),
    StructField("records", ArrayType(ArrayType(StringType(), True), True), True),
])
