"""Write pages as WARC archives that hold each distinct payload once, and read them back.

Headers are shuffled by payload digest to find the page whose record keeps the
payload; the other pages of that digest become revisit records that refer to
it.  The records are written by Spark's own text writer, so archives go to any
store Spark can write, and a retried task leaves no half-written record.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.session import work_dir

VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload string"
)


def payload_digest(payload: Column) -> Column:
    """Base32 SHA-1, as WARC digests are written."""
    digest = F.sha1(payload)
    letters = []
    for i in range(0, 40, 5):  # 20 bits of the digest are four letters
        bits = F.conv(F.substring(digest, i + 1, 5), 16, 10).cast("int")
        letters += [F.substring(F.lit(BASE32), F.shiftright(bits, s).bitwiseAND(31) + 1, F.lit(1)) for s in (15, 10, 5, 0)]
    return F.concat(*letters)


def _lines(*headers: tuple[str, Column | str]) -> Column:
    """Header lines; a header whose value is NULL is left out."""
    parts = []
    for name, value in headers:
        value = F.lit(value) if isinstance(value, str) else value
        parts.append(F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")))
    return F.concat(*parts)


def mark_revisits(pages: DataFrame) -> DataFrame:
    """Add payload, digest, record type and the page a revisit refers to.

    Of equal payloads the one with the largest ``page_id`` is kept; rows that
    share that id and payload are all responses.  NULL html is an empty payload.

    Only headers are shuffled to find repeated digests.  These are stored, so
    Spark knows their size when it joins them to the pages: few are broadcast, and
    with many the pages of a very frequent payload are split over several tasks.
    """
    spark, path = pages.sparkSession, work_dir(pages.sparkSession, "repeated-payloads")
    payload = F.coalesce(F.col("html"), F.lit(""))
    headers = pages.select(
        "page_id", "url", payload.alias("payload"), F.octet_length(payload).cast("long").alias("payload_bytes"), payload_digest(payload).alias("payload_digest")
    )
    repeated = headers.groupBy("payload_digest").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated.select("payload_digest", "original").write.parquet(path)
    originals = spark.read.parquet(path)
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    return headers.join(originals, "payload_digest", "left").select(
        *headers.columns,
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("original")).alias("refers_to"),
    )


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per page to gzipped archives in the new folder ``path``.

    Each archive is compressed as a whole, not record by record, so it is read from its start.
    ``date`` is the capture time given to all records.
    """
    marked = mark_revisits(pages)
    one_line = F.regexp_replace("url", r"[\r\n]", "")
    kept = F.when(F.col("record_type") == "response", F.col("payload")).otherwise("")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), _lines(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", F.col("payload_bytes").cast("string"))), F.lit("\r\n"))
    block = F.concat(http, kept)
    urn = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    head = _lines(
        ("WARC-Type", F.col("record_type")),
        ("WARC-Record-ID", F.coalesce(urn(F.col("page_id")), F.lit("<urn:page:>"))),
        ("WARC-Target-URI", one_line),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        ("WARC-Refers-To", urn(F.col("refers_to"))),
        ("WARC-Profile", F.when(F.col("record_type") == "revisit", REVISIT_PROFILE)),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", F.octet_length(block).cast("string")),
    )
    record = F.concat(F.lit(f"{VERSION}\r\n"), head, F.lit("\r\n"), block)
    # Two line ends close a record.
    marked.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def _headers(lines: Iterator[bytes]) -> dict[bytes, bytes]:
    found = {}
    for line in lines:
        line = line.rstrip(b"\r")
        if not line:
            return found
        name, _, value = line.partition(b":")
        found[name.lower()] = value.strip()
    raise ValueError("an archive ends inside a record's headers")


def _page(urn: bytes | None) -> int | None:
    number = (urn or b"").strip(b"<>").rpartition(b":")[2]
    return int(number) if number else None


def _records(lines: Iterator[bytes]) -> Iterator[tuple]:
    """Parse records from the lines of whole archives, checking each payload's digest."""
    for line in lines:
        if not line.strip():
            continue
        if line.rstrip(b"\r") != VERSION.encode():
            raise ValueError(f"not the start of a record: {line[:60]!r}")
        head = _headers(lines)
        left, block = int(head[b"content-length"]), []
        while left > 0:
            block.append(next(lines))
            left -= len(block[-1]) + 1
        data = b"\n".join([*block, b""])[: int(head[b"content-length"])]
        http, _, payload = data.partition(b"\r\n\r\n")
        length = int(_headers(iter([*http.split(b"\n"), b""]))[b"content-length"])
        kind, digest = head[b"warc-type"].decode(), head[b"warc-payload-digest"].decode().removeprefix("sha1:")
        if kind == "response" and (len(payload) != length or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
            raise ValueError(f"record {head[b'warc-record-id'].decode()} is damaged")
        url = head.get(b"warc-target-uri")
        yield (
            _page(head[b"warc-record-id"]), None if url is None else url.decode(), kind, length, digest,
            _page(head.get(b"warc-refers-to")), payload.decode() if kind == "response" else None,
        )


def _parse(batches: Iterator[pa.RecordBatch], schema: pa.Schema, batch_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    lines = (value.as_buffer().to_pybytes() for batch in batches for value in batch.column(0).cast(pa.large_binary()))
    rows, held = [], 0
    for row in _records(lines):
        rows.append(row)
        held += 200 + len(row[-1] or "")
        if held >= batch_bytes:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
            rows, held = [], 0
    if rows:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record, in ``RECORD_SCHEMA``; a damaged record stops the read.

    Gzipped archives are read from start to end by one task each, line by line,
    so memory follows the largest record and not the archive.
    """
    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.string()),
    ])
    return spark.read.option("lineSep", "\n").text(path).mapInArrow(lambda batches: _parse(batches, schema), RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give revisit records the payload of the response they refer to."""
    originals = (
        records.where("record_type = 'response'")
        .select(F.col("page_id").alias("__page"), F.col("payload_digest").alias("__digest"), F.col("payload").alias("__payload"))
        .dropDuplicates(["__page", "__digest"])
    )
    found = (F.col("refers_to") == F.col("__page")) & (F.col("payload_digest") == F.col("__digest"))
    return records.join(originals, found, "left").withColumn("payload", F.coalesce("payload", "__payload")).drop("__page", "__digest", "__payload")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and return what the archives say of each."""
    path = work_dir(spark, "warc")
    write_archives(spark.read.parquet(os.path.join(tables_dir, "pages.parquet")), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
