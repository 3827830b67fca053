"""Near-duplicate vectors by PCA-ordered tiled comparison.

Vectors are turned so that their leading components vary most, and sorted
into tiles by these.  Two tiles are compared only if their boxes come near
enough.  Inside, products are summed a few components at a time: what the
remaining ones can still add is at most the product of the suffix norms, and
a pair whose cosine can no longer reach the threshold is given up.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from operator import mul
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.components import spanning_stars
from shelfwise.llm.vectors import by_length, sample_matrix, usable
from shelfwise.operators.components import component_labels
from shelfwise.session import materialize
from shelfwise.sources.tables import read_table

#: Vectors that the rotation and the tile borders are fitted on, at most.  Any
#: rotation gives the same links; a fitting one gives up sooner.
FITTED_ON = 20_000
#: Vectors of a tile, about, and rows of it compared at a time.
TILE, ROWS = 16384, 128
#: Cosines this close to the threshold are worked out without rounding.
ROUNDING = 1e-12
#: Leading components that tile boxes bound.
BOXED = 8


def units(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def principal_axes(sample: np.ndarray) -> np.ndarray:
    """An orthogonal matrix whose columns are the principal axes, widest first."""
    _, axes = np.linalg.eigh(np.cov(units(sample), rowvar=False).reshape(sample.shape[1], -1))
    return axes[:, ::-1]


def tile_borders(turned: np.ndarray, levels: int) -> np.ndarray:
    """Medians that halve the sample again and again, by one leading component
    after the other; node i has the children 2i + 1 and 2i + 2."""
    borders = np.zeros((1 << levels) - 1)
    members = [turned]
    for level in range(levels):
        axis, split = level % min(BOXED, turned.shape[1]), []
        for at, part in enumerate(members, (1 << level) - 1):
            borders[at] = np.median(part[:, axis]) if len(part) else 0.0
            above = part[:, axis] > borders[at]
            split += [part[~above], part[above]]
        members = split
    return borders


def tile_of(turned: np.ndarray, borders: np.ndarray) -> np.ndarray:
    node = np.zeros(len(turned), dtype=np.int64)
    for level in range((len(borders) + 1).bit_length() - 1):
        node = 2 * node + 1 + (turned[:, level % min(BOXED, turned.shape[1])] > borders[node])
    return node - len(borders)


class Vectors(NamedTuple):
    """Vectors of one tile: as they were, as unit vectors, and turned in single precision."""

    raw: np.ndarray
    unit: np.ndarray
    turned: np.ndarray

    def rows(self, at: slice) -> Vectors:
        return Vectors(*(x[at] for x in self))


def reaches(a: np.ndarray, b: np.ndarray, threshold: Fraction) -> bool:
    """Whether the cosine of two vectors is at least ``threshold``, without rounding."""
    one, two = ([Fraction(float(x)) for x in v] for v in (a, b))
    dot, squares = sum(map(mul, one, two)), sum(x * x for x in one) * sum(x * x for x in two)
    return dot * abs(dot) >= threshold * abs(threshold) * squares


def linked(a: Vectors, b: Vectors, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of ``a`` and ``b`` with cosine >= ``threshold``.

    Leading components come first; pairs that the rest can't lift to the
    threshold are given up.  What is left is decided on the vectors as they were.
    """
    width = a.turned.shape[1]
    done = min(width, BOXED)
    total = a.turned[:, :done] @ b.turned[:, :done].T
    slack = 1e-5  # more than single precision can take off a bound
    rest = [np.sqrt((x[:, done:] ** 2).sum(axis=1)) for x in (a.turned, b.turned)]
    i, j = np.nonzero(total + rest[0][:, None] * rest[1] >= threshold - slack)
    if len(i) * 20 > total.size:  # most pairs are near: one product for all is quicker
        product = a.unit @ b.unit.T
        i, j = np.nonzero(product >= threshold - ROUNDING)
        cosine = product[i, j]
    else:
        sums = total[i, j]
        while done < width and len(i):
            upto = min(width, 2 * done)
            sums = sums + np.einsum("ij,ij->i", a.turned[i, done:upto], b.turned[j, done:upto])
            done = upto
            left = [np.sqrt((x[:, done:] ** 2).sum(axis=1)) for x in (a.turned, b.turned)]
            near = sums + left[0][i] * left[1][j] >= threshold - slack
            i, j, sums = i[near], j[near], sums[near]
        cosine = np.einsum("ij,ij->i", a.unit[i], b.unit[j])
    links = cosine >= threshold
    # Rounding must not decide, so that equal pairs get equal answers in any order.
    for at in np.flatnonzero(np.abs(cosine - threshold) <= ROUNDING):
        links[at] = reaches(a.raw[i[at]], b.raw[j[at]], Fraction(repr(threshold)))
    return i[links], j[links]


def linked_classes(good: DataFrame, length: int, threshold: float, tile: int) -> DataFrame:
    """(embedding, rep, copies, links, component) of each different one among usable vectors of one length."""
    classes = materialize(good.groupBy("embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")), "classes")
    number = classes.count()
    sample = sample_matrix(classes, "rep", FITTED_ON) if number else np.zeros((0, max(length, 1)))
    axes = principal_axes(sample) if len(sample) > 1 else np.eye(max(length, 1))
    borders = tile_borders(units(sample) @ axes, max(0, (number // tile).bit_length())) if number else np.zeros(0)

    kind = np.float32 if classes.schema["embedding"].dataType.elementType.typeName() == "float" else np.float64

    def deal(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                raw = np.stack(part["embedding"].to_numpy()).astype(kind)
                turned = units(raw.astype(np.float64)) @ axes
                yield pd.DataFrame({"rep": part["rep"], "copies": part["copies"], "tile": tile_of(turned, borders),
                                    "raw": [v.tobytes() for v in raw], "vector": [v.tobytes() for v in turned.astype(np.float32)]})

    dealt = materialize(classes.mapInPandas(deal, "rep long, copies long, tile long, raw binary, vector binary"), "tiles")
    # Vectors that the borders could not part are cut up by their id.
    counts = dealt.groupBy("tile").count().select("tile", F.ceil(F.col("count") / (2 * tile)).alias("cuts"))

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        values = np.frombuffer(b"".join(part["vector"]), np.float32).reshape(len(part), -1)
        box = values[:, :BOXED].astype(np.float64)
        return pd.DataFrame({"tile": [f"{part['tile'].iloc[0]}.{part['cut'].iloc[0]}"], "low": [box.min(axis=0)], "high": [box.max(axis=0)],
                             "reps": [part["rep"].to_numpy(np.int64).tobytes()], "copies": [part["copies"].to_numpy(np.int64).tobytes()],
                             "raws": [b"".join(part["raw"])], "vectors": [values.tobytes()]})

    packed = materialize(
        dealt.join(counts, "tile").withColumn("cut", F.pmod(F.xxhash64("rep"), "cuts")).groupBy("tile", "cut")
        .applyInPandas(pack, "tile string, low array<double>, high array<double>, reps binary, copies binary, raws binary, vectors binary"), "packed")
    boxes = packed.select("tile", "low", "high").orderBy("tile").toPandas()
    names = boxes["tile"].to_numpy()
    low, high = (np.stack(boxes[c].to_numpy()) if len(boxes) else np.zeros((0, 1)) for c in ("low", "high"))
    reach = 2 - 2 * threshold + 1e-5  # squared distance of unit vectors at the threshold

    def near_tiles(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for i in part["id"]:
                gap = np.maximum(0, np.maximum(low[i:] - high[i], low[i] - high[i:]))
                others = i + np.flatnonzero((gap**2).sum(axis=1) <= reach)
                yield pd.DataFrame({"a": names[i], "b": names[others]})

    def compare(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.itertuples(index=False):
                ids, copies = ([np.frombuffer(x, np.int64) for x in pair] for pair in ((row.reps_a, row.reps_b), (row.copies_a, row.copies_b)))
                a, b = (Vectors(raw := np.frombuffer(raws, kind).reshape(len(r), -1), units(raw.astype(np.float64)), np.frombuffer(turned, np.float32).reshape(len(r), -1))
                        for raws, turned, r in zip((row.raws_a, row.raws_b), (row.vectors_a, row.vectors_b), ids, strict=True))
                own, links, stars = row.a == row.b, [np.zeros(len(r), np.int64) for r in ids], []
                for at in range(0, len(ids[0]), ROWS):
                    i, j = linked(a.rows(slice(at, at + ROWS)), b, threshold)
                    i = i + at
                    if own:
                        i, j = i[i != j], j[i != j]
                    np.add.at(links[0], i, copies[1][j])
                    if not own:
                        np.add.at(links[1], j, copies[0][i])
                    stars.append(spanning_stars(ids[0][i], ids[1][j]))
                nodes, roots = spanning_stars(*map(np.concatenate, zip(*stars, strict=True)))
                both = pd.concat([pd.Series(n, index=r) for n, r in zip(links[: 2 - own], ids, strict=False)])
                yield pd.DataFrame({"rep": nodes, "root": roots, "links": both.loc[nodes].to_numpy()})

    def side(name: str) -> DataFrame:
        return packed.select(F.col("tile").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in ("reps", "copies", "raws", "vectors")))

    pairs = good.sparkSession.range(len(names)).mapInPandas(near_tiles, "a string, b string")
    found = materialize(
        pairs.join(side("a"), "a").join(side("b"), "b").mapInPandas(compare, "rep long, root long, links long"), "links")
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    components = component_labels(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    return classes.select("embedding", "rep", "copies").join(links, "rep", "left").join(
        components.withColumnRenamed("node", "rep"), "rep", "left")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, tile: int = TILE) -> DataFrame:
    """(vec_id, n_links, component_id) for each row of (vec_id, embedding).

    Two vectors of equal length are linked if their cosine is at least
    ``threshold``.  ``n_links`` counts the other rows linked with a row,
    ``component_id`` is the smallest id reachable by links.  Vectors that are
    null, zero, or hold null or non-finite components link with nothing.
    Equal vectors are compared once, for all their rows.
    """
    vectors = vectors.select("vec_id", "embedding")
    of_class = reduce(DataFrame.unionByName, [linked_classes(good, length, threshold, tile) for good, length in by_length(vectors)])
    return vectors.withColumn("_usable", usable()).join(
        of_class.withColumnRenamed("embedding", "_same"), F.col("_usable") & (F.col("embedding") == F.col("_same")), "left").select(
        "vec_id",
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "rep", "vec_id").alias("component_id"))


def duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and component of every embedding; the first of each component is kept."""
    return near_duplicate_vectors(read_table(spark, root, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
