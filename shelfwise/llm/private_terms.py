"""Finds personal data, and the words that would give it away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.
Removing them is not enough if a word stands in the same documents as an address
again and again and hardly anywhere else: who knows the word then knows the address.
How much a word reveals is measured over the whole corpus, as the part of an
entity's information content that is gained by seeing the word.  Words above
one threshold are generalised, words above a higher one removed.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.session import materialize
from shelfwise.sources.tables import read_table

_MAIL = "A-Za-z0-9._%+-"
#: Kinds of personal data in their order, and their patterns.  A match can only
#: begin where a run of its characters does, or where the last match ended;
#: saying so keeps the search linear on texts without spaces.
PATTERNS = {
    "email": rf"(?:\G|(?<![{_MAIL}]))[{_MAIL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Every match of these patterns holds a match of this one.
HINT = r"@|[0-9]\.[0-9]|\+[0-9]|[0-9](?:[\x20-]?[0-9]){13}"
TERM = "term"
ORDER = [*PATTERNS, TERM]
#: Characters before and after an entity that tell one of its surroundings from another.
CONTEXT = 60
#: Different surroundings that an entity must have where a word stands with it for
#: the word to be judged, and the parts of the entity's information from which it is generalised or removed.
SURROUNDINGS, GENERALISE, REMOVE = 3, 0.9, 0.98
WORD = r"[\p{L}\p{M}]+"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits, every second from the right doubled, sum to a multiple of ten."""
    backwards = F.reverse(_digits(value))

    def add(total: Column, at: Column) -> Column:
        digit = F.substring(backwards, at, F.lit(1)).cast("int") * F.when(at % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(backwards)), F.lit(0), add) % 10 == 0


def _holds(kind: Column, value: Column) -> Column:
    """Whether a match is what its pattern looks for."""
    count = F.length(_digits(value))
    return (
        F.when(kind == "ip", F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255))
        .when(kind == "card", count.between(14, 19) & F.when(count.between(14, 19), _luhn(value)).otherwise(False))
        .when(kind == "phone", count.between(10, 15))
        .otherwise(True)
    )


def _matches(text: Column, pattern: Column) -> Column:
    """Each match with the length of the text since the last one, and what surrounds it:
    one character more than the context, which shows whether a word was cut there."""
    gaps = F.split(text, pattern, -1)
    return F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda value, i: F.struct(
        i.alias("n"), value.alias("value"), F.char_length(F.get(gaps, i)).alias("gap"),
        F.right(F.get(gaps, i), F.lit(CONTEXT + 1)).alias("before"), F.left(F.get(gaps, i + 1), F.lit(CONTEXT + 1)).alias("after")))


def _placed(matches: DataFrame) -> DataFrame:
    """Adds start and end, in characters, to rows of (doc_id, text_hash, kind, match)."""
    row = Window.partitionBy("doc_id", "text_hash", "kind").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    length = F.char_length("value")
    return matches.select("doc_id", "text_hash", "kind", "match.*").distinct().withColumn(
        "end", F.sum(F.col("gap") + length).over(row)).withColumn("start", F.col("end") - length)


def base_spans(docs: DataFrame) -> DataFrame:
    """Personal data in rows of (doc_id, text): (doc_id, text_hash, kind, start, end, value, before, after)."""
    hinted = docs.filter(F.col("text").rlike(HINT)).select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    kinds = F.array(*(F.struct(F.lit(k).alias("kind"), _matches(F.col("text"), F.lit(p)).alias("found")) for k, p in PATTERNS.items()))
    found = hinted.select("doc_id", "text_hash", F.explode(kinds).alias("of")).select(
        "doc_id", "text_hash", "of.kind", F.explode("of.found").alias("match"))
    return _placed(found).filter(_holds(F.col("kind"), F.col("value"))).drop("n", "gap")


def _nearby(side: str, edge: str) -> Column:
    """A side of an entity's context without the word that its far edge cuts."""
    return F.when(F.char_length(side) > CONTEXT, F.regexp_replace(side, edge, "")).otherwise(F.col(side))


def revealing_terms(docs: DataFrame, entities: DataFrame) -> DataFrame:
    """(term, revealed): words that give an entity away, and how much of it.

    With n documents, of which d hold the entity, t the word and b both,
    log(n b / (d t)) / log(n / d) is the part of the entity's information that
    the word carries.  Words inside e-mail addresses don't count.  A document
    that holds both is one surrounding, and so is each context of the entity
    with the word in it; those with equal contexts, as in copies, are the same.
    """
    total = docs.select("doc_id").count()
    outside = docs.withColumn("text", F.when(F.contains("text", F.lit("@")), F.regexp_replace("text", PATTERNS["email"], " ")).otherwise(F.col("text")))
    named = entities.select("doc_id", F.concat_ws(":", "kind", "value").alias("entity"), F.xxhash64("before", "after").alias("around"), "before", "after")
    holding = materialize(
        named.groupBy("entity").agg(F.count_distinct("doc_id").alias("having"), F.count_distinct("around").alias("around"))
        .filter(F.col("around") >= SURROUNDINGS).select("entity", "having"), "holding")
    held = materialize(named.join(holding, "entity").groupBy("doc_id", "entity", "having").agg(F.min("around").alias("around")), "held")
    words = materialize(document_terms(outside.join(held.select("doc_id").distinct(), "doc_id", "left_semi")), "words")
    # As b is at most d, a word in more than d (n / d) ** (1 - GENERALISE) documents
    # can't reveal enough of the entity.  Most words are in more already here.
    most = F.col("having") * F.pow(F.lit(float(total)) / F.col("having"), F.lit(1 - GENERALISE)) * (1 + 1e-9)
    widest = held.agg(F.max(most)).first()[0] or 0.0
    rare = words.groupBy("term").agg(F.count("*").alias("seen")).filter(F.col("seen") <= widest)
    whole = words.join(rare, "term").join(held.withColumn("most", most).withColumnRenamed("doc_id", "_of"), (F.col("doc_id") == F.col("_of")) & (F.col("seen") <= F.col("most"))).select(
        "entity", "term", "around", F.lit(1).alias("documents"))
    near = F.concat_ws(" ", _nearby("before", r"^[\p{L}\p{M}]+"), _nearby("after", r"[\p{L}\p{M}]+$"))
    beside = named.join(holding, "entity", "left_semi").select("entity", F.explode(_words(near)).alias("term"), "around", F.lit(0).alias("documents"))
    together = materialize(
        whole.union(beside).groupBy("entity", "term", "around").agg(F.sum("documents").alias("documents"))
        .groupBy("entity", "term").agg(F.count("*").alias("around"), F.sum("documents").alias("both"))
        .filter((F.col("around") >= SURROUNDINGS) & (F.col("both") > 0)), "together")
    spread = documents_with_terms(outside).join(together.select("term").distinct(), "term")
    n = F.lit(float(total))
    revealed = F.when(F.col("having") < n, F.log(n * F.col("both") / (F.col("having") * F.col("within"))) / F.log(n / F.col("having")))
    return together.join(holding, "entity").join(spread, "term").groupBy("term").agg(F.max(revealed).alias("revealed")).filter(
        F.col("revealed") >= GENERALISE)


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))


def document_terms(docs: DataFrame) -> DataFrame:
    """Which words each document holds, once each."""
    return docs.select("doc_id", F.explode(_words(F.col("text"))).alias("term")).distinct()


def documents_with_terms(docs: DataFrame) -> DataFrame:
    """(term, within): in how many documents each word stands.

    Words are distinct within a text, so tasks add up before anything is
    shuffled.  Only documents with several rows need their words compared.
    """
    several = materialize(docs.groupBy(F.col("doc_id").alias("_of")).count().filter("count > 1").select("_of"), "several-rows")
    same = F.col("doc_id") == F.col("_of")
    once = docs.join(several, same, "left_anti").select(F.explode(_words(F.col("text"))).alias("term"))
    return once.union(document_terms(docs.join(several, same, "left_semi")).select("term")).groupBy("term").agg(F.count("*").alias("within"))


def private_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, kind, start, end, action) of all that must go from rows of (doc_id, text).

    Start and end count characters.  A null text has no spans.  Equal rows
    with the same id count once; ``text_hash`` keeps different texts with one
    id apart.
    """
    docs = docs.select("doc_id", "text")
    entities = materialize(base_spans(docs), "entities")
    found = entities.select("doc_id", "text_hash", "kind", "start", "end", F.lit("generalise").alias("action"))
    terms = materialize(revealing_terms(docs, entities), "terms")
    if terms.isEmpty():
        return found
    hashed = docs.withColumn("text_hash", F.xxhash64("text"))
    held = hashed.select(F.col("doc_id").alias("_of"), F.col("text_hash").alias("_hash"), F.explode(_words(F.col("text"))).alias("term")).join(
        terms, "term", "left_semi").groupBy("_of", "_hash").agg(F.array_join(F.array_sort(F.collect_set("term")), "|").alias("terms"))
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{M}])(?:"), "terms", F.lit(r")(?![\p{L}\p{M}])"))
    matches = hashed.join(held, _same_text()).select(
        "doc_id", "text_hash", F.lit(TERM).alias("kind"), F.explode(_matches(F.col("text"), pattern)).alias("match"))
    revealing = _placed(matches).withColumn("term", F.lower("value")).join(terms, "term").select(
        "doc_id", "text_hash", "kind", "start", "end", F.when(F.col("revealed") >= REMOVE, "remove").otherwise("generalise").alias("action"))
    return found.union(revealing)


def _same_text() -> Column:
    return F.col("doc_id").eqNullSafe(F.col("_of")) & (F.col("text_hash") == F.col("_hash"))


def sanitised(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with every span of its text replaced by its kind in brackets, or removed.

    Spans that overlap are replaced together, under the kind of the first.
    """
    of = Window.partitionBy("doc_id", "text_hash").orderBy("start", F.desc("end"), "kind")
    apart = F.coalesce(F.col("start") >= F.max("end").over(of.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    islands = spans.withColumn("apart", apart.cast("int")).withColumn("island", F.sum("apart").over(of.rowsBetween(Window.unboundedPreceding, 0)))
    merged = islands.groupBy("doc_id", "text_hash", "island").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min(F.struct("start", "kind", "action")).alias("first"))
    label = F.when(F.col("first.action") == "remove", "").otherwise(F.concat(F.lit("["), F.upper("first.kind"), F.lit("]")))
    since = F.coalesce(F.lag("end").over(Window.partitionBy("doc_id", "text_hash").orderBy("island")), F.lit(0))
    cuts = merged.select("doc_id", "text_hash", "start", "end", label.alias("label"), since.alias("since")).groupBy(
        F.col("doc_id").alias("_of"), F.col("text_hash").alias("_hash")).agg(
        F.array_sort(F.collect_list(F.struct("start", "end", "label", "since"))).alias("_cuts"))
    pieces = F.transform("_cuts", lambda c: F.concat(F.substring("text", c["since"].cast("int") + 1, (c["start"] - c["since"]).cast("int")), c["label"]))
    tail = F.substring("text", F.element_at("_cuts", -1)["end"].cast("int") + 1, F.char_length("text"))
    text = F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(F.concat(F.array_join(pieces, ""), tail))
    # The other columns travel in one, so that their names can't clash with those above.
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"), F.struct(*docs.columns).alias("_row"))
    return rows.join(cuts, _same_text(), "left").select(F.col("_row").withField("text", text).alias("_row")).select("_row.*")


def document_private_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    rank = F.array_position(F.array(*map(F.lit, ORDER)), F.col("kind"))
    one = F.struct("start", rank.alias("rank"), "kind", "end")
    listed = private_spans(docs).groupBy(F.col("doc_id").alias("_of"), F.col("text_hash").alias("_hash")).agg(
        *(F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in PATTERNS), F.array_sort(F.collect_list(one)).alias("all"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.coalesce(joined(F.filter("all", lambda s: s["kind"] != TERM)), F.lit(""))
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash")).join(listed, _same_text(), "left").select(
        "doc_id", *(F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in PATTERNS),
        F.sha2(base.cast("binary"), 256).alias("base_sha256"), F.coalesce(joined(F.col("all")), F.lit("")).alias("spans"))
