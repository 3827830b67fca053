"""From stored listing pages to raw book rows, the way a sequential crawl
would have collected them.

Flow: parsed fetches (items per stored row, the only Python step, run where
the pages are scanned) -> distinct fetches -> one representative fetch per
page -> page log -> pages kept by the
stop rule -> items of kept pages -> first item per book in crawl order ->
whole tags up to the quota -> seq.

Parsed fetches are the durable unit: every later step is cheap and
deterministic given them, which is what the incremental and streaming
collectors build on.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type

from shelfwise import schemas
from shelfwise.functions import html_items, text
from shelfwise.functions.slices import map_texts
from shelfwise.operators import ordering

ITEM_TEXT_COLUMNS = ["title", "author", "publisher", "pub_date", "price", "rating", "rating_people", "url"]
RAW_OUTPUT_COLUMNS = ["seq"] + schemas.RAW_TEXT_COLUMNS


@arrow_udf(schemas.LISTING_ITEMS)
def extract_items(html: pa.Array) -> pa.Array:
    """Arrow-batched: one list of item structs per page (empty for no html).

    Identical page texts in one batch (stored copies of a fetch) are parsed
    once, and only a few pages are held as Python objects at a time.  Marked
    non-deterministic below only so that the optimizer never copies the call
    into a pushed-down filter: each page is parsed exactly once.
    """
    fields = schemas.LISTING_ITEM.fieldNames()
    return map_texts(html, lambda page: [dict(zip(fields, item)) for item in html_items.listing_items(page)],
                     to_arrow_type(schemas.LISTING_ITEMS))


extract_items = extract_items.asNondeterministic()


def is_failed(html: str = "html") -> Column:
    """A fetch failed when it stored no html."""
    return F.col(html).isNull() | (F.col(html) == "")


def parse_fetches(pages: DataFrame) -> DataFrame:
    """(fetch_id, tag, tag_rank, page, fetched_at, failed, items, n_items)
    for every stored row.

    HTML is parsed in the tasks that scan it and dropped right away, so no
    shuffle ever moves page bodies; copies of a fetch (rare) are parsed
    like any row and removed afterwards from the much smaller parsed rows
    (``distinct_parsed``).
    """
    failed = is_failed()
    items = F.when(failed, F.array().cast(schemas.LISTING_ITEMS)).otherwise(extract_items("html"))
    return (
        pages.select(*schemas.LISTING_PAGES.fieldNames())
        .select("fetch_id", "tag", "tag_rank", "page", "fetched_at", failed.alias("failed"), items.alias("items"))
        .withColumn("n_items", F.when(~F.col("failed"), F.size("items")))
    )


def distinct_parsed(parsed: DataFrame) -> DataFrame:
    """One parsed row per fetch_id (copies of a stored fetch parse alike)."""
    return parsed.dropDuplicates(["fetch_id"])


def split_publication(pub: Column) -> dict[str, Column]:
    """author, publisher, pub_date and price from a slash-separated line.

    Parts are counted from the end: publisher is the third part from the
    end, date the second, price the last; the author is the first.  With
    three parts the publisher repeats the author; with two the date does.
    """
    parts = F.transform(F.split(pub, "/"), lambda p: text.ustrip(p))
    n = F.size(parts)
    empty = F.lit("")
    return {
        "author": F.element_at(parts, 1),
        "publisher": F.when(n >= 3, F.element_at(parts, -3)).otherwise(empty),
        "pub_date": F.when(n >= 2, F.element_at(parts, -2)).otherwise(empty),
        "price": F.when(n >= 2, F.element_at(parts, -1)).otherwise(empty),
    }


def explode_items(parsed: DataFrame) -> DataFrame:
    """One row per item: fetch, tag, page, position and the nine raw texts."""
    exploded = parsed.select(
        "fetch_id", "tag", "tag_rank", "page",
        F.posexplode("items").alias("position", "item"),
    )
    pub = split_publication(F.col("item.pub_text"))
    return exploded.select(
        "fetch_id", "tag", "tag_rank", "page",
        F.col("position").cast("int").alias("position"),
        F.col("item.title").alias("title"),
        pub["author"].alias("author"),
        pub["publisher"].alias("publisher"),
        pub["pub_date"].alias("pub_date"),
        pub["price"].alias("price"),
        F.col("item.rating").alias("rating"),
        text.votes_text_digits(F.col("item.votes_text")).alias("rating_people"),
        F.col("item.url").alias("url"),
    )


def extract_listing_items(pages: DataFrame) -> DataFrame:
    """Every book item of every distinct stored fetch."""
    return explode_items(distinct_parsed(parse_fetches(pages)))


def page_fetches(parsed: DataFrame) -> DataFrame:
    """One representative fetch per (tag, page): the latest successful one,
    else the latest failed one.  Partitions of this window hold the fetches
    of one page only."""
    w = Window.partitionBy("tag", "page").orderBy(
        F.col("failed").asc(), F.col("fetched_at").desc(), F.col("fetch_id").desc()
    )
    return parsed.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def page_log(parsed_pages: DataFrame) -> DataFrame:
    """(tag, tag_rank, page, n_items); n_items NULL for a failed page."""
    return parsed_pages.select("tag", "tag_rank", "page", "n_items")


def cut_after_empty_pages(log: DataFrame, streak: int = 2) -> DataFrame:
    """Pages a sequential crawl uses before ``streak`` empty pages in a row.

    Failed pages (n_items NULL) neither extend nor reset a streak, so they
    are removed first.  Every remaining page is numbered by how many
    non-empty pages of its tag come at or before it (a blocked running
    total); empty pages with the same number form one uninterrupted run.
    The ``streak``-th page of a run is where the crawl stops; taking it with
    ``row_number() == streak`` lets Spark keep only ``streak`` rows per run
    before the shuffle, however long a tag stays empty.  One row per kept
    non-empty page before the stop, (tag, tag_rank, page, n_items).
    """
    seen, stops = _crawl_stops(log, streak)
    # One row per tag: bounded by the tag list.
    return (
        seen.filter(~F.col("_empty"))
        .join(F.broadcast(stops), "tag", "left")
        .filter(F.col("_stop").isNull() | (F.col("page") < F.col("_stop")))
        .select("tag", "tag_rank", "page", "n_items")
    )


def _crawl_stops(log: DataFrame, streak: int) -> tuple[DataFrame, DataFrame]:
    """The fetched pages, and (tag, _stop): the page at which each ended tag ends."""
    if streak < 1:
        raise ValueError("streak must be at least 1")
    seen = log.filter(F.col("n_items").isNotNull()).withColumns({
        "_empty": F.col("n_items") == 0,
        "_full": (F.col("n_items") > 0).cast("long"),
        "_blk": ordering.page_block(),
    })
    numbered = ordering.running_total(seen, ["tag", "_blk"], ["page"], "_full", "_run")
    in_run = Window.partitionBy("tag", "_run").orderBy("page")
    stops = (
        numbered.filter(F.col("_empty"))
        .withColumn("_i", F.row_number().over(in_run))
        .filter(F.col("_i") == streak)
        .groupBy("tag").agg(F.min("page").alias("_stop"))
    )
    return seen, stops


def kept_items(parsed_pages: DataFrame, kept_pages: DataFrame) -> DataFrame:
    """Items of kept pages with fields NULL for empty/NA-token values."""
    pages = parsed_pages.join(kept_pages.select("tag", "page"), ["tag", "page"], "left_semi")
    items = explode_items(pages)
    return items.withColumns({c: text.na_to_null(c) for c in ITEM_TEXT_COLUMNS})


def flag_new_items(items: DataFrame) -> DataFrame:
    """Add ``is_new``: the item is the first in crawl order (tag_rank, page,
    position) with its book key (url, else title; NULL titles share a key).

    The first position per key is a map-side-combined minimum; it is joined
    back on the position itself, which is unique, so a book repeated on
    every page never concentrates in one task.
    """
    key = F.coalesce(F.col("url"), F.col("title"))
    pos = F.struct(F.col("tag_rank").alias("tag_rank"), F.col("page").alias("page"), F.col("position").alias("position"))
    firsts = items.groupBy(key.alias("_k")).agg(F.min(pos).alias("_p")).select(
        F.col("_p.tag_rank").alias("tag_rank"), F.col("_p.page").alias("page"),
        F.col("_p.position").alias("position"), F.lit(True).alias("is_new"),
    )
    return items.join(firsts, ["tag_rank", "page", "position"], "left").withColumn(
        "is_new", F.coalesce(F.col("is_new"), F.lit(False))
    )


def apply_tag_quota(new_per_tag: DataFrame, target: int = 5200) -> DataFrame:
    """(tag, tag_rank, new_items, running_before, kept) per crawled tag.

    Whole tags are kept in tag_rank order while the rows kept from earlier
    tags are below ``target``; the check happens only after a whole tag.
    One row per tag, so the window runs over the tag list only.
    """
    before = Window.orderBy("tag_rank", "tag").rowsBetween(Window.unboundedPreceding, -1)
    return (
        new_per_tag.withColumn("running_before", F.coalesce(F.sum("new_items").over(before), F.lit(0)).cast("bigint"))
        .withColumn("kept", F.col("running_before") < F.lit(target))
        .select("tag", "tag_rank", F.col("new_items").cast("bigint"), "running_before", "kept")
    )


def tag_yield(flagged: DataFrame) -> DataFrame:
    """(tag, tag_rank, new_items) for every tag with a kept page.

    Kept pages are never empty, so every one of them has items in
    ``flagged`` and the tags come from the items alone.
    """
    return flagged.groupBy("tag", "tag_rank").agg(F.count_if("is_new").alias("new_items"))


def page_yield(flagged: DataFrame) -> DataFrame:
    """(tag, page, seen, new, running_total) per kept page in crawl order.

    Kept pages are never empty, so the pages come from the items alone.
    """
    per_page = flagged.groupBy("tag", "tag_rank", "page").agg(
        F.count(F.lit(1)).cast("bigint").alias("seen"), F.count_if("is_new").cast("bigint").alias("new")
    ).withColumn("_blk", ordering.page_block())
    return ordering.running_total(per_page, ["tag_rank", "_blk"], ["page"], "new", "running_total").select(
        "tag", "page", "seen", "new", "running_total"
    )


class Collection:
    """Every intermediate table of one collection run, built lazily from
    parsed fetches."""

    def __init__(self, parsed: DataFrame, target: int = 5200, materialize=None, reuse_items: bool = False):
        """``materialize(df, name)``, when given, stores the representative
        fetch of each page once, so the stop rule and the item steps read one
        table instead of re-running the per-page selection in each branch;
        with ``reuse_items`` it also stores the flagged items, for outputs
        that read them more than once."""
        self.parsed_pages = page_fetches(parsed)
        if materialize is not None:
            self.parsed_pages = materialize(self.parsed_pages, "parsed-pages")
        self.log = page_log(self.parsed_pages)
        self.kept_pages = cut_after_empty_pages(self.log)
        self.items = kept_items(self.parsed_pages, self.kept_pages)
        self.flagged = flag_new_items(self.items)
        if materialize is not None and reuse_items:
            self.flagged = materialize(self.flagged, "flagged-items")
        self.quota = apply_tag_quota(tag_yield(self.flagged), target)
        self.page_yield = page_yield(self.flagged)

    def raw_rows(self) -> DataFrame:
        """The raw book table: first item per book, kept tags, seq in crawl order."""
        kept_tags = self.quota.filter("kept").select("tag")
        rows = self.flagged.filter("is_new").join(F.broadcast(kept_tags), "tag", "left_semi")
        rows = rows.withColumn("_blk", ordering.page_block())
        return ordering.sequence_number(rows, ["tag_rank", "_blk"], ["page", "position"], "seq").select(
            *RAW_OUTPUT_COLUMNS
        )


def page_fetch_health(parsed: DataFrame) -> DataFrame:
    """Per tag: stored pages, failed and empty pages, items, kept pages and
    the last kept page."""
    c = Collection(parsed)
    per_tag = c.parsed_pages.groupBy("tag").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("failed")).alias("failed"),
        F.count_if(F.col("n_items") == 0).alias("empty"),
        F.coalesce(F.sum("n_items"), F.lit(0)).cast("bigint").alias("items"),
    )
    kept = c.kept_pages.groupBy("tag").agg(
        F.count(F.lit(1)).alias("kept_pages"), F.max("page").alias("last_page")
    )
    return per_tag.join(kept, "tag", "left").select(
        "tag", "pages", "failed", "empty", "items",
        F.coalesce("kept_pages", F.lit(0)).cast("bigint").alias("kept_pages"),
        F.col("last_page").cast("int"),
    )


def _with_address(pages: DataFrame, base_url: str, page_size: int, *others: str) -> DataFrame:
    """(tag, tag_rank, page, start, url) of pages to fetch, and the columns of ``others``."""
    start = (F.col("page") * F.lit(page_size)).cast("int")
    url = F.concat(
        F.lit(base_url.rstrip("/") + "/tag/"), text.percent_encode_path("tag"),
        F.lit("?start="), start.cast("string"), F.lit("&type=T"),
    )
    return pages.select("tag", "tag_rank", F.col("page").cast("int"), start.alias("start"), url.alias("url"), *others)


def listing_frontier(tags: DataFrame, base_url: str, pages: int = 50, page_size: int = 20) -> DataFrame:
    """(tag, tag_rank, page, start, url) for every tag and page 0..pages-1."""
    page = F.explode(F.sequence(F.lit(0), F.lit(pages - 1))).alias("page")
    return _with_address(tags.select("tag", "tag_rank", page), base_url, page_size)


def plan_next_fetches(tags: DataFrame, parsed: DataFrame, base_url: str, page_size: int = 20, streak: int = 2) -> DataFrame:
    """(tag, tag_rank, page, start, url, reason): what a continued crawl must fetch.

    A page is fetched when any of its stored fetches (``parsed``) succeeded, and
    empty when none of those has items.  A tag ends at the ``streak``-th empty
    page in a row, pages that aren't fetched left aside.  Up to there, or to its
    last stored page, pages are missing or have only failed; a tag without an
    end also has a next page.
    """
    log = parsed.groupBy("tag", "page").agg(F.first("tag_rank").alias("tag_rank"), F.max("n_items").alias("n_items"))
    _, stops = _crawl_stops(log, streak)
    last = log.groupBy("tag").agg(F.max("page").alias("_last"))
    bounds = tags.select("tag", "tag_rank").distinct().join(last, "tag", "left").join(stops, "tag", "left")
    # Pages are counted out block by block, so no row holds all of a tag's numbers.
    end = F.coalesce(F.least(F.col("_last"), F.col("_stop") - 1), F.lit(-1))
    blocks = bounds.withColumn("_end", end).filter("_end >= 0").withColumn(
        "_blk", F.explode(F.sequence(F.lit(0).cast("long"), ordering.page_block("_end"))))
    first = F.col("_blk") * ordering.PAGE_BLOCK
    due = blocks.repartition("tag", "_blk").select("tag", "tag_rank", F.explode(F.sequence(
        first, F.least(first + ordering.PAGE_BLOCK - 1, F.col("_end").cast("long")))).alias("page"))
    stored = log.select("tag", "page", F.col("n_items").isNotNull().alias("_fetched"))
    open_ = due.join(stored, ["tag", "page"], "left").filter(~F.coalesce("_fetched", F.lit(False))).select(
        "tag", "tag_rank", "page", F.when(F.col("_fetched").isNull(), "missing").otherwise("failed").alias("reason"))
    ahead = bounds.filter("_stop is null").select(
        "tag", "tag_rank", (F.coalesce("_last", F.lit(-1)) + 1).cast("long").alias("page"), F.lit("next").alias("reason"))
    return _with_address(open_.union(ahead), base_url, page_size, "reason")
