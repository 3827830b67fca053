"""Joins documents whose word shingles overlap, by Jaccard similarity.

A document is the set of its runs of five words.  The tokens of a set are
hashed into groups, and the counts of the groups make a point.  Two sets share
at most the sum of the smaller counts, so points in an R-tree rule out most
pairs, node by node and then one by one; what is left is compared exactly.

Two facts keep the trees small.  A document can only have a partner if three
quarters of its shingles occur elsewhere, and a pair that is similar enough
shares a shingle among the first few of either, in any order that holds for all
sets.  Shingles that many documents have come last, so there is one small tree
for each of the rare ones, and documents already known to belong together are
not compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.repeats import passes, repeat_filter, text_batches
from shelfwise.llm.words import hash_runs, hash_words, mixed
from shelfwise.operators.components import component_labels
from shelfwise.session import materialize
from shelfwise.sources.tables import read_table

#: Words of a shingle, and the least similarity in hundredths.
SHINGLE, SIMILAR = 5, 75
#: Groups that tokens are hashed into, points of a tree node, and documents of a
#: tree; a shingle that more documents share gets several trees.
GROUPS, NODE, TREE = 256, 32, 2048
#: Documents that make a shingle a frequent one, which is looked up last.
FREQUENT = 16
#: Shingles of a document that tell whether a pair has been met before.
LEADS = 16
#: Steps from a document to the smallest one that it is known to belong to.
STEPS_UP = 2
#: Pairs whose counts are compared at a time.
COMPARED = 1 << 15
#: Counts are kept in a byte each; this one stands for all that are too large.
MANY = 255


def shingle_set(hashes: np.ndarray, shingle: int = SHINGLE) -> np.ndarray:
    """The distinct runs of ``shingle`` words, ascending; all words as one run if there are fewer."""
    return np.unique(hash_runs(hashes, min(shingle, len(hashes)))) if len(hashes) else hashes


def _sets(shingle: int):
    def sets(texts: pa.Array) -> Iterator[np.ndarray]:
        words = hash_words(texts, fold_case=True)
        for low, high in zip(words.first[:-1], words.first[1:], strict=True):
            yield shingle_set(words.hashes[low:high], shingle)

    return sets


def counted(groups: pd.Series, sizes: np.ndarray) -> np.ndarray:
    """Group counts as rows.  No count of a set exceeds the set's size, so that
    stands for counts that a byte can't hold."""
    points = np.frombuffer(b"".join(groups), np.uint8).reshape(-1, GROUPS)
    return np.where(points == MANY, np.maximum(sizes, MANY)[:, None], points).astype(np.int32)


def leaf_pairs(groups: pd.Series, sizes: np.ndarray, known: np.ndarray, tree: np.ndarray, similar: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs that may be similar, for trees of one node, all compared together.

    ``tree`` numbers the tree of each row, in ascending order.
    """
    out = [(tree[:0], tree[:0])]
    for step in range(1, min(NODE, len(tree))):
        near = np.flatnonzero((tree[step:] == tree[:-step]) & (known[step:] != known[:-step]))
        for at in range(0, len(near), COMPARED):
            i = near[at : at + COMPARED]
            j = i + step
            shared = np.minimum(counted(groups.iloc[i], sizes[i]), counted(groups.iloc[j], sizes[j])).sum(axis=1, dtype=np.int64)
            fits = shared * (100 + similar) >= similar * (sizes[i] + sizes[j])
            out.append((i[fits], j[fits]))
    return tuple(map(np.concatenate, zip(*out, strict=True)))


def near_pairs(points: np.ndarray, sizes: np.ndarray, known: np.ndarray, side: np.ndarray, similar: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs that may be similar, found in an R-tree over the group counts.

    Pairs with equal ``known`` are left out, and so are pairs on the same
    ``side`` if there are two sides.
    """
    order = np.argsort(sizes, kind="stable")
    cuts = np.arange(0, len(order), NODE)
    corner = np.maximum.reduceat(points[order], cuts, axis=0)
    least, most = sizes[order][cuts], np.maximum.reduceat(sizes[order], cuts)
    labels = known[order]
    low, high = np.minimum.reduceat(labels, cuts), np.maximum.reduceat(labels, cuts)
    crossed = side.min() != side.max()
    out: list[tuple[np.ndarray, np.ndarray]] = [(order[:0], order[:0])]
    for node, at in enumerate(cuts):
        # Sizes rise from node to node, so later ones get too large to match.
        bound = np.minimum(corner[node], corner[node:]).sum(axis=1, dtype=np.int64)
        open_ = (bound * (100 + similar) >= similar * (least[node] + least[node:])) & (100 * most[node] >= similar * least[node:])
        open_ &= ~((low[node:] == high[node:]) & (low[node] == high[node]) & (low[node:] == low[node]))
        own = order[at : at + NODE]
        for other in node + np.flatnonzero(open_):
            theirs = order[cuts[other] : cuts[other] + NODE]
            shared = np.minimum(points[own][:, None], points[theirs][None]).sum(axis=2, dtype=np.int64)
            fits = (shared * (100 + similar) >= similar * (sizes[own][:, None] + sizes[theirs])) & (known[own][:, None] != known[theirs])
            if crossed:
                fits &= side[own][:, None] != side[theirs]
            i, j = np.nonzero(np.triu(fits, 1) if other == node else fits)
            out.append((own[i], theirs[j]))
    return tuple(map(np.concatenate, zip(*out, strict=True)))


def first_met(token: np.ndarray, leads: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Which of the index pairs have no smaller shingle in common than ``token`` among their leads.

    Near copies share most of their shingles and would be found by each of them.
    At the smallest one a pair always counts as met for the first time.
    """
    out = [np.zeros(0, bool)]
    for at in range(0, len(i), COMPARED):
        one, two = leads[i[at : at + COMPARED]], leads[j[at : at + COMPARED]]
        shared = (one[:, :, None] == two[:, None]).any(axis=2) & (one < token[at : at + COMPARED, None])
        out.append(~shared.any(axis=1))
    return np.concatenate(out)


def similar_pairs(pairs: DataFrame, sets: DataFrame, similar: int) -> DataFrame:
    """Those of the pairs (a, b) whose sets are similar enough, by comparing the sets."""

    @F.pandas_udf("boolean")
    def alike(one: pd.DataFrame, two: pd.DataFrame) -> pd.Series:
        keep = []
        for n, x, m, y in zip(one["n_shingles"], one["shingles"], two["n_shingles"], two["shingles"], strict=True):
            both = np.frombuffer(x + y, np.uint64).copy()
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            keep.append(100 * shared >= similar * (n + m - shared))
        return pd.Series(keep, dtype=bool)

    # Written first, so that Spark joins by what the pairs really take.
    pairs = materialize(pairs.select("a", "b"), "pairs")
    ends = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("doc_id"))
    met = ends.join(sets.select("doc_id", F.struct("n_shingles", "shingles").alias("own")), "doc_id")
    two = met.groupBy("a", "b").agg(F.min("own").alias("one"), F.max("own").alias("two"))
    return two.filter(alike("one", "two")).select("a", "b")


def may_be_similar(one: Column, two: Column, similar: int) -> Column:
    """Whether the group counts of two sets leave room for enough shared tokens."""

    @F.pandas_udf("boolean")
    def room(a: pd.DataFrame, b: pd.DataFrame) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype=bool)
        sizes = [x["n_shingles"].to_numpy() for x in (a, b)]
        points = [counted(x["groups"], n) for x, n in zip((a, b), sizes, strict=True)]
        return pd.Series(np.minimum(*points).sum(axis=1, dtype=np.int64) * (100 + similar) >= similar * (sizes[0] + sizes[1]))

    return room(one, two)


def highest_known(ties: DataFrame) -> DataFrame:
    """(doc_id, known): a smaller document that each ``b`` of the links (a, b) belongs to.

    Every b has one a, which is smaller.  Each step goes twice as far up, so
    that nearly all documents of a group get the same one; where a longer
    chain leaves several, pairs among them are only compared once more.
    """
    known = ties.select(F.col("b").alias("doc_id"), F.col("a").alias("known"))
    for _ in range(STEPS_UP):
        above = known.select(F.col("doc_id").alias("known"), F.col("known").alias("above"))
        known = known.join(above, "known", "left").select("doc_id", F.coalesce("above", "known").alias("known"))
    return known


def near_copies(docs: DataFrame, shingle: int = SHINGLE, similar: int = SIMILAR) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of (doc_id, text).

    Documents are linked if their sets of shingles have a Jaccard similarity of
    at least ``similar`` hundredths; A to Z count as a to z.  ``component_id``
    is the smallest id reachable by links.  A text that is null or has no words
    has an empty set and no links.  Documents with the same set are compared
    once.  Rows with the same id count as one document.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    repeats = repeat_filter(docs, _sets(shingle), levels=(2, FREQUENT))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            rows = []
            for own in _sets(shingle)(batch.column("text")):
                needed = -(-similar * len(own) // 100)
                elsewhere = own[passes(repeats.value[0], own)]
                if not len(own) or len(elsewhere) < needed:
                    rows.append((len(own), None, None, None, None))
                    continue
                groups = np.bincount((mixed(own) % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS)
                first = elsewhere[np.argsort(passes(repeats.value[1], elsewhere), kind="stable")][: len(elsewhere) - needed + 1]
                digest = np.array([own.sum(dtype=np.uint64), np.bitwise_xor.reduce(mixed(own))]).tobytes()
                # A shingle found nowhere else can't be shared, so sets go without them.
                rows.append((len(own), digest, elsewhere.tobytes(), np.minimum(groups, MANY).astype(np.uint8).tobytes(), first.view(np.int64)))
            kinds = (pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.int64()))
            yield pa.record_batch([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True))],
                                  names=["doc_id", "n_shingles", "digest", "shingles", "groups", "first"])

    all_docs = materialize(docs.mapInArrow(
        describe, "doc_id long, n_shingles long, digest binary, shingles binary, groups binary, first array<long>"), "shingles")
    repeats.destroy()
    shared = all_docs.filter("digest is not null")
    classes = materialize(shared.groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("rep")), "same-sets")
    sets = materialize(shared.join(classes.select(F.col("rep").alias("doc_id")).distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "sets")

    # First tie every document to the smallest one that it shares a shingle with.
    members = sets.select("doc_id", F.explode("first").alias("token"))
    smallest = members.groupBy("token").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).filter("n > 1")
    members = materialize(members.join(smallest, "token"), "members")
    tied = members.filter("a < doc_id").groupBy(F.col("doc_id").alias("b")).agg(F.min("a").alias("a")).select("a", "b")
    points = sets.select("doc_id", F.struct("n_shingles", "groups").alias("point"))
    tied = tied.join(points.select(F.col("doc_id").alias("a"), F.col("point").alias("one")), "a").join(
        points.select(F.col("doc_id").alias("b"), F.col("point").alias("two")), "b").filter(may_be_similar("one", "two", similar))
    ties = materialize(similar_pairs(tied, sets, similar), "ties")
    known = highest_known(ties)

    # Then compare what shares a shingle but isn't known to belong together.
    labelled = members.join(known, "doc_id", "left").select("token", "doc_id", F.coalesce("known", "doc_id").alias("known"))
    # Shingles with the same documents give the same pairs; one of them is enough.
    members_hashed = (F.bit_xor(F.xxhash64("doc_id", F.lit(i))).alias(f"hash_{i}") for i in range(2))
    open_ = labelled.groupBy("token").agg(F.min("known").alias("low"), F.max("known").alias("high"), F.count("*").alias("n"), *members_hashed).filter(
        "low < high").groupBy("n", "hash_0", "hash_1").agg(F.min("token").alias("token")).select(
        "token", F.ceil(F.col("n") / TREE).cast("int").alias("cuts"))
    labelled = materialize(labelled.join(open_, "token"), "open-members")
    # Filled up with the largest number, which is smaller than no shingle.
    lowest = F.slice(F.concat(F.array_sort(F.collect_list("token")), F.array_repeat(F.lit((1 << 63) - 1), LEADS)), 1, LEADS)
    leads = labelled.groupBy("doc_id").agg(lowest.alias("leads"))
    cut = F.pmod(F.xxhash64("doc_id"), F.col("cuts")).cast("int")
    spread = labelled.withColumn("side", cut).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1))).select(
        "token", "doc_id", "known", "side", F.least("side", "other").alias("one"), F.greatest("side", "other").alias("two"))
    trees = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def search(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["token", "one", "two"], kind="stable")
        keys = part[["token", "one", "two"]].to_numpy()
        cuts = np.array([0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(part)])
        ids, sizes, labels, sides = (part[c].to_numpy() for c in ("doc_id", "n_shingles", "known", "side"))
        tokens, leads = keys[:, 0], np.stack(part["leads"])
        found = []

        def add(i: np.ndarray, j: np.ndarray) -> None:
            new = first_met(tokens[i], leads, i, j)
            found.append(np.sort(np.stack([ids[i[new]], ids[j[new]]], axis=1), axis=1))

        members = np.diff(cuts)
        small = np.flatnonzero(np.repeat(members <= NODE, members))
        i, j = leaf_pairs(part["groups"].iloc[small], sizes[small], labels[small], np.repeat(np.arange(len(members)), members)[small], similar)
        add(small[i], small[j])
        large = members > NODE
        for low, high in zip(cuts[:-1][large], cuts[1:][large], strict=True):
            i, j = near_pairs(counted(part["groups"].iloc[low:high], sizes[low:high]), sizes[low:high], labels[low:high], sides[low:high], similar)
            add(low + i, low + j)
        pairs = np.unique(np.concatenate(found), axis=0)
        return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    candidates = spread.join(sets.select("doc_id", "n_shingles", "groups").join(leads, "doc_id"), "doc_id").groupBy(
        F.pmod(F.xxhash64("token", "one", "two"), F.lit(trees))).applyInPandas(search, "a long, b long").distinct()
    components = component_labels(ties.union(similar_pairs(candidates, sets, similar)))

    joined = shared.select("doc_id", "n_shingles", "digest").join(classes, ["digest", "n_shingles"]).join(
        components.withColumnRenamed("node", "rep"), "rep", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "rep").alias("component_id"))
    return joined.union(all_docs.filter("digest is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies(read_table(spark, root, "documents"))
