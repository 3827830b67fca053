"""Reads one CSV file in many tasks, line breaks inside quotes included.

Spark cuts a text file anywhere and hands out its lines.  Whether a line begins a
record depends on how many quotes stand before it: if their number is odd, the
line lies inside a quoted field.  Each part of the file counts its own quotes,
running sums over the few parts tell what came before each, and only lines of
records that span several are brought together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.session import share_package

#: ``quotes`` stand before a line in its part, ``own`` in it; ``even`` and ``odd``
#: records begin before it in the part, if the quotes before the part are even or odd.
COUNTED = "file string, part long, at long, value string, own long, quotes long, even long, odd long"
FIELDS = {"quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n", "mode": "PERMISSIVE",
          "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def count_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the running counts to the lines (file, part, value) of each part."""
    here, at, quotes, even, odd = None, 0, 0, 0, 0
    for batch in batches:
        places = list(zip(batch.column("file").to_pylist(), batch.column("part").to_pylist(), strict=True))
        cuts = [0, *(i for i in range(1, len(places)) if places[i] != places[i - 1]), len(places)]
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            if low == high:
                continue
            if places[low] != here:
                here, at, quotes, even, odd = places[low], 0, 0, 0, 0
            lines = batch.slice(low, high - low)
            own = pc.count_substring(lines.column("value"), '"').to_numpy(zero_copy_only=False).astype(np.int64)
            before = quotes + np.cumsum(own) - own
            begins = before % 2 == 0
            counts = [start + np.cumsum(x) - x for start, x in ((even, begins.astype(np.int64)), (odd, (~begins).astype(np.int64)))]
            numbers = (np.arange(at, at + len(own)), own, before, *counts)
            yield pa.record_batch([lines.column("file"), lines.column("part"), pa.array(numbers[0]), lines.column("value"), *map(pa.array, numbers[1:])],
                                  names=[c.split()[0] for c in COUNTED.split(", ")])
            at, quotes = at + len(own), quotes + int(own.sum())
            even, odd = even + int(begins.sum()), odd + int((~begins).sum())


def read_large_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """(line, and ``columns`` as text) of a headed CSV file in UTF-8.

    ``line`` is the number of the record after the header, from 1.  Records end
    with a line feed outside quotes, after a carriage return or not.  Fields hold
    what was written, quotes and line breaks included; empty ones are NULL.
    """
    share_package(spark)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"), "value")
    counted = lines.mapInArrow(count_quotes, COUNTED)
    # One row for each part of the file.
    begins = (F.col("quotes") % 2 == 0).cast("long")
    parts = counted.groupBy("file", "part").agg(F.sum("own").alias("all"), F.sum(begins).alias("if_even"), F.sum(1 - begins).alias("if_odd"))
    before = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("inside", F.coalesce(F.sum("all").over(before), F.lit(0)) % 2 == 1).withColumn(
        "records", F.coalesce(F.sum(F.when(F.col("inside"), F.col("if_odd")).otherwise(F.col("if_even"))).over(before), F.lit(0)))
    starts = (F.col("quotes") % 2 == 1) == F.col("inside")
    placed = counted.join(parts.select("file", "part", "inside", "records"), ["file", "part"]).select(
        "file", "part", "at", "value", starts.alias("starts"), (starts == (F.col("own") % 2 == 0)).alias("ends"),
        (F.col("records") + F.when(F.col("inside"), F.col("odd")).otherwise(F.col("even")) + starts.cast("long") - 1).alias("line"))
    whole = placed.filter("starts and ends").select("line", "value")
    pieces = F.array_sort(F.collect_list(F.struct("part", "at", "value")))
    spanning = placed.filter("not (starts and ends)").groupBy("file", "line").agg(pieces.alias("lines")).select(
        "line", F.array_join(F.transform("lines", lambda x: x["value"]), "\n").alias("value"))
    record = F.regexp_replace("value", r"\r\z", "")
    fields = F.from_csv(record, ", ".join(f"`{c}` string" for c in columns), FIELDS)
    return whole.union(spanning).filter("line > 0").select("line", fields.alias("fields")).select("line", "fields.*")
