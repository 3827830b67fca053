"""Approximate nearest neighbours with an inverted multi-index.

Both halves of a vector are quantised on their own, so a few centroids for
each half make a fine grid of cells.  A search walks the pairs of centroids by
their summed distance from the query, using a heap, until the cells it has
passed hold enough entries, and ranks these by their true distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.vectors import by_length, sample_matrix
from shelfwise.session import materialize
from shelfwise.sources.tables import read_table

#: Vectors that the centroids are fitted on, at most; every vector is indexed.
FITTED_ON = 20_000
#: Centroids for each half, and rounds of fitting them.
CENTROIDS, ROUNDS = 32, 12
#: The part of true neighbours that searches are to reach, what that takes being
#: measured on so many of the fitted vectors, and the fewest entries a search ranks.
RECALL, MEASURED_ON, FEWEST = 0.96, 200, 1000
#: Entries of one group that a task ranks at a time, and queries it ranks them for, about.
ENTRIES, QUERIES = 100_000, 10_000


def distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two matrices."""
    return np.maximum((x * x).sum(axis=1)[:, None] - 2 * x @ centres.T + (centres * centres).sum(axis=1), 0)


def fit_centroids(sample: np.ndarray, number: int = CENTROIDS, rounds: int = ROUNDS) -> np.ndarray:
    """K-means from evenly spaced rows; a centroid that loses all rows stays."""
    rows = np.unique(sample, axis=0)
    centres = rows[np.linspace(0, len(rows) - 1, min(number, len(rows))).astype(int)]
    for _ in range(rounds):
        nearest = distances(sample, centres).argmin(axis=1)
        for c in np.unique(nearest):
            centres[c] = sample[nearest == c].mean(axis=0)
    return centres


def walk_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, enough: int) -> list[tuple[int, int]]:
    """Cells by rising sum of the two distances, until they hold ``enough`` entries."""
    one, two = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, seen, cells, held = [(first[one[0]] + second[two[0]], 0, 0)], {(0, 0)}, [], 0
    while heap and held < enough:
        _, i, j = heappop(heap)
        if size := sizes[one[i], two[j]]:
            cells.append((int(one[i]), int(two[j])))
            held += size
        for at in ((i + 1, j), (i, j + 1)):
            if at[0] < len(one) and at[1] < len(two) and at not in seen:
                seen.add(at)
                heappush(heap, (first[one[at[0]]] + second[two[at[1]]], *at))
    return cells


def needed_part(sample: np.ndarray, centres: list[np.ndarray], k: int, recall: float) -> float:
    """The part of all entries that a search must pass to reach ``recall``.

    Compares every vector of the sample with some of them to find true
    neighbours, and looks how far along the walk their cells come.
    """
    half = sample.shape[1] // 2
    near = [distances(x, c) for x, c in zip((sample[:, :half], sample[:, half:]), centres, strict=True)]
    cell = near[0].argmin(axis=1) * len(centres[1]) + near[1].argmin(axis=1)
    sizes, parts = np.bincount(cell, minlength=len(centres[0]) * len(centres[1])), []
    for query in np.unique(np.linspace(0, len(sample) - 1, MEASURED_ON).astype(int)):
        away = distances(sample[query : query + 1], sample)[0]
        away[query] = np.inf
        walk = np.argsort((near[0][query][:, None] + near[1][query]).ravel(), kind="stable")
        passed = np.empty(len(walk))
        passed[walk] = np.cumsum(sizes[walk])
        parts.append(passed[cell[np.argsort(away, kind="stable")[:k]]] / len(sample))
    return float(np.quantile(np.concatenate(parts), recall))


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 10, recall: float = RECALL) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest other vectors found for
    each row of (vec_id, embedding) that ``queries`` selects.

    Searches pass as much of the index as it takes to find ``recall`` of the
    true neighbours: little where vectors form clusters, most of it where they
    don't.  ``score`` is the Euclidean distance in double precision; ties go to the
    smaller id.  Only vectors of equal length are neighbours.  Vectors that are
    null, zero, or hold null or non-finite components take no part.
    """
    parts = by_length(vectors.select("vec_id", "embedding", queries.alias("_asks")))
    return reduce(DataFrame.unionByName, [_neighbours(good, length, k, recall) for good, length in parts])


def _neighbours(good: DataFrame, length: int, k: int, recall: float) -> DataFrame:
    """The neighbours among usable vectors of one length."""
    sample = sample_matrix(good, "vec_id", FITTED_ON)
    half = length // 2
    centres = [fit_centroids(sample[:, s]) if len(sample) else np.zeros((1, 1)) for s in (slice(0, half), slice(half, None))]

    def deal(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                values = np.stack(part["embedding"].to_numpy()).astype(np.float64)
                yield pd.DataFrame({"vec_id": part["vec_id"], "asks": part["_asks"].fillna(False).astype(bool), "vector": [v.tobytes() for v in values],
                                    "one": distances(values[:, :half], centres[0]).argmin(axis=1), "two": distances(values[:, half:], centres[1]).argmin(axis=1)})

    index = materialize(good.mapInPandas(deal, "vec_id long, asks boolean, vector binary, one int, two int"), "index")
    sizes = np.zeros((len(centres[0]), len(centres[1])), dtype=np.int64)
    for row in index.groupBy("one", "two").count().collect():
        sizes[row["one"], row["two"]] = row["count"]
    enough = max(FEWEST, int(needed_part(sample, centres, k, recall) * sizes.sum())) if len(sample) else 0
    # A group of cells with very many entries is cut up, and so are the queries; each
    # cut meets each block of queries.
    cuts = np.maximum(1, -(-sizes.sum(axis=1) // ENTRIES))
    blocks = max(1, -(-index.filter("asks").count() // QUERIES))

    def route(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            out: list[tuple[int, bytes, int, int, list[int]]] = []
            for query, raw in zip(part["vec_id"], part["vector"], strict=True):
                value = np.frombuffer(raw, np.float64)[None]
                cells = walk_cells(distances(value[:, :half], centres[0])[0], distances(value[:, half:], centres[1])[0], sizes, enough)
                for one in sorted({c[0] for c in cells}):
                    out += [(query, raw, one, cut, [c[1] for c in cells if c[0] == one]) for cut in range(cuts[one])]
            yield pd.DataFrame(out, columns=["query_id", "vector", "one", "cut", "cells"])

    def rank(queries: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(entries) and len(queries):
            entries = entries.sort_values("two", kind="stable")
            cell, ids = entries["two"].to_numpy(), entries["vec_id"].to_numpy()
            values = np.frombuffer(b"".join(entries["vector"]), np.float64).reshape(len(ids), -1)
            for query in queries.itertuples(index=False):
                at = np.concatenate([np.arange(*np.searchsorted(cell, [c, c + 1])) for c in query.cells])
                at = at[ids[at] != query.query_id]
                score = np.sqrt(((values[at] - np.frombuffer(query.vector, np.float64)) ** 2).sum(axis=1))
                best = np.lexsort((ids[at], score))[:k]
                found.append(pd.DataFrame({"query_id": query.query_id, "vec_id": ids[at][best], "score": score[best]}))
        return pd.concat(found)

    routed = index.filter("asks").select("vec_id", "vector").mapInPandas(route, "query_id long, vector binary, one int, cut int, cells array<int>").withColumn(
        "block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
    cut_of = F.pmod(F.xxhash64("vec_id"), F.array(*(F.lit(int(c)) for c in cuts))[F.col("one")]).cast("int")
    entries = index.select("vec_id", "vector", "one", "two", cut_of.alias("cut"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    found = routed.groupBy("one", "cut", "block").cogroup(entries.groupBy("one", "cut", "block")).applyInPandas(rank, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
