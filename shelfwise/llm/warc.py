"""Web archives: writes pages as WARC records and reads archives back in parallel.

Archives are plain files that Spark writes and splits like any text.  Each
task that reads a part of one finds every place where a record could begin,
also inside payloads that happen to hold the same bytes, and works out from
the header there where the next record would begin.  Starting from the head
of each file, pointer jumping doubles the records known to be reached until
none are added; whatever is never reached was part of a payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.session import materialize, scratch_path, share_package
from shelfwise.sources.tables import read_table

MAGIC, END = "WARC/1.1\r\n", "\r\n\r\n"
PAGE_URN = "urn:page:"
CANDIDATE = ("file string, part long, at long, size long, page_id long, type string, refers_to long, "
             "span long, payload_bytes long, payload_digest string")


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32: ten hex digits are eight base32 digits."""
    hexed = F.sha1(payload.cast("binary"))
    parts = (F.lpad(F.conv(F.substring(hexed, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31))
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Writes one record for each row of (page_id, url, html), a null id or html as empty.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the largest id is stored in full and the others refer to it.
    """
    payload = F.coalesce("html", F.lit(""))
    digested = pages.select("page_id", payload_digest(payload).alias("digest"), F.octet_length(payload).alias("bytes"))
    shared = materialize(
        digested.filter(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
        .filter("n > 1").select(F.col("digest").alias("_digest"), "stored"), "shared-payloads")
    length = F.octet_length(payload)
    rows = pages.select("page_id", "url", payload.alias("html"), length.alias("bytes"), payload_digest(payload).alias("digest")).join(
        shared, (F.col("digest") == F.col("_digest")) & (F.col("bytes") >= least_bytes), "left")
    revisit = F.col("stored").isNotNull() & ~F.col("stored").eqNullSafe(F.col("page_id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit(END))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    record = F.concat(
        F.lit(MAGIC + "WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"\r\nWARC-Record-ID: <{PAGE_URN}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Refers-To: <{PAGE_URN}"), F.col("stored"), F.lit(
            ">\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "), F.octet_length(block), F.lit(END), block)
    rows.select(record.alias("record")).write.option("lineSep", END).text(path)


def _parts(spark: SparkSession, path: str) -> DataFrame:
    """What lies between possible record heads, in file order within each split."""
    return spark.read.option("lineSep", MAGIC).text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"))


def _positions(batch: pa.RecordBatch, at: dict) -> Iterator[tuple[str, int, int, bytes]]:
    for file, part, value in zip(*(batch.column(c).to_pylist() for c in ("file", "part")), batch.column("value").cast(pa.binary()).to_pylist(), strict=True):
        here = at.get((file, part), 0)
        at[file, part] = here + len(value) + len(MAGIC)
        yield file, part, here, value


_HEAD = re.compile(rb"(?:[^\r\n]+\r\n)+\r\n")
_FIELD = re.compile(rb"([^\r\n:]+): *([^\r\n]*)\r\n")


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _number(digits: bytes | None) -> int | None:
    """Digits as a number of 64 bits, None if they are none."""
    number = int(digits) if digits and len(digits) <= 20 and re.fullmatch(rb"-?\d+", digits) else None
    return number if number is not None and -(1 << 63) <= number < 1 << 63 else None


NOTHING = (None,) * 6


def _candidate(value: bytes) -> tuple:
    """Page, type, page referred to, bytes from here to the next record, and the
    payload's size and digest if all of it lies before the next possible head.

    Nothing where no record can begin, whatever else stands there.
    """
    head = _HEAD.match(value)
    fields = {k.lower(): v for k, v in _FIELD.findall(head[0])} if head else {}
    ids = [re.fullmatch(rb"<%b(-?\d+)?>" % PAGE_URN.encode(), fields.get(k, b"")) for k in (b"warc-record-id", b"warc-refers-to")]
    length = _number(fields.get(b"content-length"))
    page, stored = (_number(x[1]) if x else None for x in ids)
    if not ids[0] or (ids[0][1] and page is None) or length is None or not 0 <= length < 1 << 62:
        return NOTHING
    end = head.end() + length
    kind = fields.get(b"warc-type", b"").decode(errors="replace")
    http = value.find(END.encode(), head.end())
    if kind == "revisit":
        told = dict(_FIELD.findall(value[head.end() : http + 2])) if http >= 0 else {}
        size, digest = _number(told.get(b"Content-Length")), fields.get(b"warc-payload-digest")
        if size is None or digest is None:
            return NOTHING
        return page, kind, stored, end + len(END), size, digest.decode(errors="replace").removeprefix("sha1:")
    payload = value[http + len(END) : end] if end <= len(value) else None
    return page, kind, None, end + len(END), *((len(payload), _digest(payload)) if payload is not None else (None, None))


def reached_records(links: DataFrame) -> DataFrame:
    """(file, at) of the records that a chain of (file, at, next) from position 0 reaches."""
    jumps, known = links.select("file", "at", "next"), 0
    reached = links.filter("at = 0").select("file", "at")
    while True:
        ahead = reached.join(jumps, ["file", "at"]).select("file", F.col("next").alias("at")).join(links.select("file", "at"), ["file", "at"], "left_semi")
        reached = materialize(reached.union(ahead).distinct(), "reached")
        if (now := reached.count()) == known:
            return reached
        known = now
        farther = jumps.select("file", F.col("at").alias("_from"), F.col("next").alias("at")).join(jumps, ["file", "at"])
        jumps = materialize(farther.select("file", F.col("_from").alias("at"), "next"), "jumps")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of every record.

    The digest of a stored payload is taken from the bytes read.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at: dict = {}
        for batch in batches:
            rows = [(file, part, here, len(value), *_candidate(value)) for file, part, here, value in _positions(batch, at)]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=names) if rows else empty

    names = [c.split()[0] for c in CANDIDATE.split(", ")]
    kinds = [pa.string() if c.endswith("string") else pa.int64() for c in CANDIDATE.split(", ")]
    empty = pa.record_batch([pa.array([], k) for k in kinds], names=names)
    share_package(spark)
    found = materialize(_parts(spark, path).mapInArrow(scan, CANDIDATE), "candidates")
    # Where each split begins among what the splits before it have read.
    before = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = found.groupBy("file", "part").agg(F.sum(F.col("size") + len(MAGIC)).alias("n")).select(
        "file", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    # A record begins with the magic that ended the part before it.
    placed = materialize(found.join(starts, ["file", "part"]).withColumn("within", F.col("at")).withColumn(
        "at", F.col("base") + F.col("at") - len(MAGIC)), "placed")
    links = placed.filter("span is not null").select("file", "at", (F.col("at") + len(MAGIC) + F.col("span")).alias("next"))
    records = placed.join(reached_records(links), ["file", "at"])
    columns = ("page_id", "payload_bytes", "payload_digest", F.col("type").alias("record_type"), "refers_to")
    cut = records.filter("payload_digest is null").select("file", F.col("at").alias("record"), "page_id", "type", "refers_to", "span")
    if cut.isEmpty():
        return records.select(*columns)
    return records.filter("payload_digest is not null").select(*columns).union(_rejoined(spark, path, placed, cut).select(*columns))


def _rejoined(spark: SparkSession, path: str, placed: DataFrame, cut: DataFrame) -> DataFrame:
    """Records whose payload holds what looks like a record head, put together again."""
    order = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    marked = placed.select("file", "part", "within", "at").join(cut.withColumn("at", F.col("record")), ["file", "at"], "left").withColumn(
        "owner", F.last(F.when(F.col("record").isNotNull(), F.struct("record", "page_id", "type", "refers_to", "span")), ignorenulls=True).over(order))
    inside = marked.filter(F.col("at") < F.col("owner.record") + len(MAGIC) + F.col("owner.span")).select(
        "file", "part", "within", "at", "owner.*")

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at: dict = {}
        for batch in batches:
            rows = list(_positions(batch, at))
            yield pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.int64(), pa.int64(), pa.binary()))],
                                  names=["file", "part", "within", "value"])

    values = _parts(spark, path).mapInArrow(again, "file string, part long, within long, value binary")
    whole = values.join(inside, ["file", "part", "within"]).groupBy("file", "record", "page_id", "type", "refers_to", "span").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", F.col("value").cast("string").alias("value")))), lambda x: x["value"]), MAGIC).alias("text"))
    # Both heads end with an empty line; the record itself ends with one too.
    block = F.substring_index("text", END, 1)
    rest = F.substring(F.col("text").cast("binary"), F.octet_length(block) + 1 + len(END), F.col("span") - F.octet_length(block) - 2 * len(END))
    http = F.octet_length(F.substring_index(rest.cast("string"), END, 1))
    payload = F.substring(rest, http + 1 + len(END), F.octet_length(rest) - http - len(END))
    return whole.withColumn("payload_bytes", F.octet_length(payload).cast("long")).withColumn("payload_digest", payload_digest(payload))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page, written to archives below the checkpoint folder and read back."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, root, "pages"), path)
    return read_archives(spark, path)
