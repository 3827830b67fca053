"""From raw documents to packed training sequences.

Documents in no known language go, one of each group of near copies stays,
passages that an earlier document has are cut, personal data and what gives it
away is replaced, and the rest is packed into sequences of equal capacity.
Each stage reads what the one before it has written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import language, near_copies, packing, passages, private_terms
from shelfwise.session import materialize
from shelfwise.sources.tables import read_table

#: The part of a text that must be typical of its language.  Clean texts of a few
#: words, boilerplate among them, have a quarter or more.
LEAST_TYPICAL = 0.1


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with another text, and its length where they carry one."""
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else changed


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters and those in none of the labelled languages.

    Without any labelled document nothing is known, and all stay.
    """
    filters = language.learn_filters(docs)
    if not filters.languages:
        return docs
    return docs.filter(language.language_of(spark, F.col("text"), filters)["score"] >= LEAST_TYPICAL)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies.

    Of rows with the same id and text one stays.  A document without an id gets
    one made from its text, from 2 ** 62 up, so that later stages treat it like
    any other.
    """
    made = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    named = docs.withColumn("doc_id", F.coalesce("doc_id", made))
    kept = near_copies.near_copies(named).filter("doc_id = component_id").select("doc_id")
    # Only texts whose id is repeated need comparing.
    repeated = materialize(named.groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated-ids")
    rows = named.join(kept, "doc_id", "left_semi")
    once = rows.join(repeated, "doc_id", "left_anti")
    return once.unionByName(rows.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has; a document of which nothing is left goes."""
    # The columns of the documents travel in one, apart from those of the operator.
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("document"))
    left = passages.without_repeated_passages(rows).filter("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    return _with_text(left.select(F.col("document").withField("text", text).alias("document")).select("document.*"), F.col("text"))


def replace_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data, and words that reveal it, in every text."""
    clean = private_terms.sanitised(docs, private_terms.private_spans(docs))
    return _with_text(clean, F.col("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens go in sequences of 1,024."""
    return packing.pack_documents(docs, packing.byte_vocabulary())


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("passages", cut_repeated_passages),
    ("private_data", replace_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
