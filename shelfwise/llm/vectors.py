"""What the vector operators share: which vectors count, and numpy views of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import share_package


def usable(embedding: str = "embedding") -> Column:
    """Vectors without null or non-finite components that are not all zero."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    column = F.col(embedding)
    return F.coalesce(F.forall(column, finite) & F.exists(column, lambda x: x != 0), F.lit(False))


def by_length(vectors: DataFrame) -> list[tuple[DataFrame, int]]:
    """The usable vectors of each length present, and that length; one empty
    table of length 0 if there are none."""
    share_package(vectors.sparkSession)
    good = vectors.filter(usable())
    lengths = sorted(row["n"] for row in good.select(F.size("embedding").alias("n")).distinct().collect())
    return [(good.filter(F.size("embedding") == length), length) for length in lengths or [0]]


def sample_matrix(vectors: DataFrame, id_column: str, most: int) -> np.ndarray:
    """At most ``most`` vectors, the first by a hash of the id, in double precision."""
    rows = vectors.orderBy(F.xxhash64(id_column), id_column).limit(most).select("embedding").toArrow()
    return matrix(rows.column("embedding").combine_chunks())


def matrix(column: pa.Array) -> np.ndarray:
    """Equally long vectors of an Arrow column as rows, in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))
