"""Cleaning of raw book rows into the typed book table.

The steps run in a fixed order: NA tokens to NULL, first row per book,
valid ratings, vote counts, year, price, titles, minimum votes.  Deduplication
comes before every validity filter, so a book whose first copy is invalid is
lost even when a later copy is valid.

Skew: one promoted book can hold a large share of all rows.  "First row per
book" is therefore computed as ``min(seq)`` per book key, an aggregate that
Spark combines on the map side, and joined back on ``seq``, which is unique
and evenly spread.  No step groups, sorts or joins rows on the book key
itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.functions import text

ORDER_COL = "seq"


def nulls_for_na_tokens(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace whole-field NA tokens and empty strings by NULL."""
    columns = schemas.RAW_TEXT_COLUMNS if columns is None else columns
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: text.na_to_null(c) for c in present})


def book_key(url: str = "url", title: str = "title") -> Column:
    """Book identity: the URL, else the title as stored (one key space)."""
    return F.coalesce(F.col(url), F.col(title))


def first_seqs(raw: DataFrame, order: str = ORDER_COL, key: str = "url", fallback: str = "title") -> DataFrame:
    """One row per book key: the smallest ``order`` value among its rows.

    The key is ``key``, else ``fallback`` (one key space).  Input must
    already have NA tokens as NULL; rows with neither form one group.
    ``order`` must be unique per row.
    """
    return raw.groupBy(book_key(key, fallback).alias("_book_key")).agg(
        F.min(order).alias(order)
    ).select(order)


def dedup_first(raw: DataFrame, order: str = ORDER_COL, key: str = "url", fallback: str = "title") -> DataFrame:
    """Keep the first row (smallest ``order``) per book key, values unchanged."""
    return raw.join(first_seqs(raw, order, key, fallback), order, "left_semi")


def flag_first(raw: DataFrame, order: str = ORDER_COL, name: str = "is_first",
               key: str = "url", fallback: str = "title") -> DataFrame:
    """Add a boolean column telling whether the row is its book's first row."""
    firsts = first_seqs(raw, order, key, fallback).withColumn(name, F.lit(True))
    return raw.join(firsts, order, "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def keep_valid_ratings(df: DataFrame, lo: float = 0.0, hi: float = 10.0) -> DataFrame:
    """Keep rows whose rating reads as a number in [lo, hi]; rating becomes double."""
    value = text.rating_value("rating")
    return df.withColumn("rating", value).filter(F.col("rating").between(lo, hi))


def coerce_votes(df: DataFrame) -> DataFrame:
    """Vote text to a whole number, 0 when unreadable."""
    return df.withColumn("rating_people", text.vote_count("rating_people"))


def extract_year(df: DataFrame, source: str = "pub_date", target: str = "pub_year") -> DataFrame:
    """Publication year from free-form date text."""
    return df.withColumn(target, text.year_from_text(source))


def extract_price(df: DataFrame, col: str = "price") -> DataFrame:
    """Numeric price from price text, dropping currency and sign."""
    return df.withColumn(col, text.price_from_text(col))


def clean_titles(df: DataFrame, drop_null: bool = False) -> DataFrame:
    """Strip titles; drop rows left empty.  NULL titles stay unless ``drop_null``."""
    out = df.withColumn("title", text.ustrip("title"))
    keep = F.col("title") != ""
    keep = keep if drop_null else (F.col("title").isNull() | keep)
    return out.filter(keep)


def keep_min_votes(df: DataFrame, minimum: int = 10) -> DataFrame:
    """Drop rows with fewer than ``minimum`` votes (votes already coerced)."""
    return df.filter(F.col("rating_people") >= minimum)


def clean_rows(firsts: DataFrame, *others: str) -> DataFrame:
    """The row-level rules, applied to rows already deduplicated: valid
    ratings, votes, year, price, titles, minimum votes; then the clean
    columns and those of ``others``."""
    return (
        firsts.transform(keep_valid_ratings)
        .transform(coerce_votes)
        .transform(extract_year)
        .transform(extract_price)
        .transform(clean_titles)
        .transform(keep_min_votes)
        .select(ORDER_COL, *schemas.CLEAN_COLUMNS, *others)
    )


def clean_books(raw: DataFrame, *others: str) -> DataFrame:
    """Raw rows (seq + nine text columns) to the clean book table.

    Output: seq, tag, title, author, publisher, pub_year, price, rating,
    rating_people.  tag, author and publisher are kept as they are, and so
    are the columns named in ``others``.  ``seq`` may be of any type that can
    be ordered, for rows that have no single number.
    """
    return clean_rows(dedup_first(nulls_for_na_tokens(raw)), *others)


def keyed_books(raw: DataFrame, *others: str) -> DataFrame:
    """The clean book table with ``book_key``, the URL or title each book was found by."""
    keyed = nulls_for_na_tokens(raw).withColumn("book_key", book_key())
    return clean_books(keyed, "book_key", *others)


# Reasons a raw row leaves the cleaning, in rule order.
REJECT_REASONS = ("duplicate", "bad_rating", "blank_title", "few_votes")


def rule_flags(df: DataFrame, min_votes: int = 10) -> DataFrame:
    """Add rating_ok, title_ok and votes_ok, the row-level rules, to raw rows
    that already have NA tokens as NULL."""
    return df.withColumns({
        "rating_ok": F.coalesce(text.rating_value("rating").between(0.0, 10.0), F.lit(False)),
        "title_ok": F.col("title").isNull() | (text.ustrip("title") != ""),
        "votes_ok": text.vote_count("rating_people") >= min_votes,
    })


def cleaning_flags(raw: DataFrame, min_votes: int = 10) -> DataFrame:
    """Every raw row (NA tokens as NULL) with one boolean per cleaning rule.

    is_first, rating_ok, title_ok and votes_ok are evaluated independently;
    a row is clean when all four hold.
    """
    return rule_flags(flag_first(raw.transform(nulls_for_na_tokens)), min_votes)


def reject_reason() -> Column:
    """The first rule a flagged row fails, NULL for a clean row."""
    return (
        F.when(~F.col("is_first"), F.lit(REJECT_REASONS[0]))
        .when(~F.col("rating_ok"), F.lit(REJECT_REASONS[1]))
        .when(~F.col("title_ok"), F.lit(REJECT_REASONS[2]))
        .when(~F.col("votes_ok"), F.lit(REJECT_REASONS[3]))
    )


def clean_columns(df: DataFrame) -> DataFrame:
    """The clean columns of raw rows that pass every rule."""
    return df.select(
        ORDER_COL, "tag", text.ustrip("title").alias("title"), "author", "publisher",
        text.year_from_text("pub_date").alias("pub_year"),
        text.price_from_text("price").alias("price"),
        text.rating_value("rating").alias("rating"),
        text.vote_count("rating_people").alias("rating_people"),
    )


def _stage_conditions() -> list[tuple[str, Column]]:
    first = F.col("is_first")
    rated = first & F.col("rating_ok")
    titled = rated & F.col("title_ok")
    final = titled & F.col("votes_ok")
    return [("raw", F.lit(True)), ("deduplicated", first), ("rated", rated),
            ("titled", titled), ("final", final)]


def cleaning_funnel(raw: DataFrame, min_votes: int = 10) -> DataFrame:
    """Rows left after each cleaning step and rows lost at each.

    One pass over the flags with conditional counts, then five rows
    (step, stage, rows, removed).
    """
    return funnel_from_flags(cleaning_flags(raw, min_votes))


def cleaning_funnel_by_tag(raw: DataFrame, min_votes: int = 10) -> DataFrame:
    """Funnel counts per raw tag; deduplication stays global across tags."""
    stages = _stage_conditions()
    return cleaning_flags(raw, min_votes).groupBy("tag").agg(
        *[F.count_if(cond).alias(name) for name, cond in stages]
    )


def rejected_books(raw: DataFrame, min_votes: int = 10) -> DataFrame:
    """Every raw row the cleaning drops, with the first rule that dropped it."""
    return rejected_from_flags(cleaning_flags(raw, min_votes))


def clean_from_flags(flags: DataFrame) -> DataFrame:
    """The clean table from ``cleaning_flags`` output: rows passing every
    rule, converted as the cleaning chain converts them."""
    kept = flags.filter(F.col("is_first") & F.col("rating_ok") & F.col("title_ok") & F.col("votes_ok"))
    return clean_columns(kept)


def rejected_from_flags(flags: DataFrame) -> DataFrame:
    """Quarantine rows from ``cleaning_flags`` output (see ``rejected_books``)."""
    return (
        flags.withColumn("reason", reject_reason()).filter(F.col("reason").isNotNull())
        .select("seq", "reason", "tag", "title", "rating", "rating_people", "url")
    )


def funnel_from_flags(flags: DataFrame) -> DataFrame:
    """Cleaning funnel rows from ``cleaning_flags`` output."""
    stages = _stage_conditions()
    counts = flags.agg(*[F.count_if(cond).alias(name) for name, cond in stages])
    parts = []
    for i, (name, _) in enumerate(stages):
        prev = stages[i - 1][0] if i else name
        parts.append(f"{i}, '{name}', `{name}`, `{prev}` - `{name}`")
    return counts.selectExpr(
        f"stack({len(stages)}, {', '.join(parts)}) as (step, stage, rows, removed)"
    ).select(
        F.col("step").cast("int"), "stage", F.col("rows").cast("bigint"),
        F.col("removed").cast("bigint"),
    )
