"""Groups of rows that stream through a task in order, and are never held whole."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Bytes of rows that a task hands on together.
HANDED_ON = 1 << 22


def grouped_rows(batches: Iterator[pa.RecordBatch], keys: int = 2) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """The rows of each group, as they come; the first columns tell groups apart."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    return groupby(rows, key=itemgetter(*range(keys)))


def row_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as batches of bounded size."""
    held, size = [], 0

    def packed() -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)

    for row in rows:
        held.append(row)
        size += 100 + sum(len(x) for x in row if isinstance(x, bytes | str))
        if size > HANDED_ON:
            yield packed()
            held, size = [], 0
    if held:
        yield packed()


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_groups(df: DataFrame, work: Callable[[Iterator[tuple]], Iterator[tuple]], ddl: str, keys: int = 2) -> DataFrame:
    """``work`` turns the streamed groups of each task into rows.

    ``df`` must be sorted by its first ``keys`` columns within each partition,
    and hold each group in one of them.
    """
    schema = arrow_schema(ddl)
    return df.mapInArrow(lambda batches: row_batches(work(grouped_rows(batches, keys)), schema), ddl)
