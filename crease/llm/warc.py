"""WARC archives of web pages: writing them, and assembling captures from their records.

A capture is three records. The response (or, where an equal payload is stored already, a revisit
that refers to it) is written together with its request and a metadata record, both of which name
it in ``WARC-Concurrent-To``. Reading joins them back through these identifiers, in any order and
from any file, into one nested row per capture.

Spark's text writer writes the archives: a record is text and a record separator is its line end.
Files are cut by size: pages of like size go together, and the larger they are, the fewer to a file.
A file is unpacked and parsed as a stream, so that a task holds little more than its packed bytes.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.corpus import read_table, stored
from crease.workspace import work_folder

# The most bytes of pages in one archive, unless a single page has more, and the sizes up to which pages go together.
ARCHIVE_BYTES = 1 << 26
PAGE_SIZES = (1 << 16, 1 << 20, 1 << 24, 1 << 31)
# Payload bytes and records that a task hands over at once.
BYTES_AT_ONCE, RECORDS_AT_ONCE = 1 << 24, 1_000
CRLF = "\r\n"
BASE32_HEX, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE_DATE = "2024-01-01T00:00:00Z"
RECORD_SCHEMA = (
    "type string, record_id string, concurrent_to string, refers_to string, target_uri string, date string, "
    "payload_digest string, http_headers map<string,string>, fields map<string,string>, payload binary"
)


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of ``payload`` in upper-case base32, 20 bits of the hexadecimal digest at a time."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*groups)), BASE32_HEX, BASE32)


def _record(kind: str, record_id: Column, headers: list[tuple[str, Column]], block: Column) -> Column:
    """One WARC record without the separator that follows it; headers with a null value are left out."""
    lines = [F.lit(f"WARC/1.1{CRLF}WARC-Type: {kind}{CRLF}WARC-Record-ID: "), record_id, F.lit(f"{CRLF}WARC-Date: {CAPTURE_DATE}{CRLF}")]
    lines += [F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(CRLF)), F.lit("")) for name, value in headers]
    return F.concat(*lines, F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(CRLF * 2), block)


def write_captures(pages: DataFrame, folder: str, page: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write a request, a response or revisit, and a metadata record per row of ``pages``.

    Of rows with equal payloads the one with the largest page id is the response and the others
    revisit it. A null payload is an empty one; a null address is left out. Rows that repeat both
    the page id and the payload are one capture, archived twice under one identifier.

    Payloads that repeat are listed in a small table of their own, ``<folder>.repeats``. Spark reads it
    into every task while it is small, and the page texts then stay where they are.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    named = pages.select(
        F.col(page).cast("string").alias("page"),
        F.col(page).alias("order"),
        F.regexp_replace(F.col(url), r"[\r\n]", "").alias("uri"),
        payload.alias("payload"),
        payload_digest(payload).alias("digest"),
        F.octet_length(payload).cast("string").alias("bytes"),
    )
    original = named.groupBy(F.col("digest").alias("of")).agg(F.max("order").alias("first"), F.count("*").alias("n")).where("n > 1")
    original.write.parquet(f"{folder}.repeats")
    original = pages.sparkSession.read.parquet(f"{folder}.repeats")
    joined = named.join(original, named["digest"] == original["of"], "left")

    def identifier(kind: str, order: str) -> Column:
        """A name-based UUID: the same for the same page and payload, whichever task writes it."""
        name = F.sha1(F.concat_ws("|", F.lit(kind), F.coalesce(F.col(order).cast("string"), F.lit("")), F.col("digest")))
        return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*$", "$1-$2-5$3-8$4-$5"), F.lit(">"))

    revisit = F.col("first").isNotNull() & ~F.col("order").eqNullSafe(F.col("first"))
    own = F.when(revisit, identifier("revisit", "order")).otherwise(identifier("response", "order"))
    uri = ("WARC-Target-URI", F.col("uri"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "), F.col("bytes"), F.lit(CRLF * 2))
    digest = ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")))
    response_type = ("Content-Type", F.lit("application/http; msgtype=response"))
    refers = ("WARC-Refers-To", identifier("response", "first"))
    response = F.when(revisit, _record("revisit", own, [uri, digest, response_type, refers, ("WARC-Profile", F.lit(REVISIT_PROFILE))], http))
    response = response.otherwise(_record("response", own, [uri, digest, response_type], F.concat(http, F.col("payload"))))
    beside = [uri, ("WARC-Concurrent-To", own)]
    get = F.concat(F.lit("GET "), F.coalesce("uri", F.lit("/")), F.lit(f" HTTP/1.1{CRLF * 2}"))
    request = _record("request", identifier("request", "order"), [*beside, ("Content-Type", F.lit("application/http; msgtype=request"))], get)
    about = F.coalesce(F.concat(F.lit("page-id: "), F.col("page"), F.lit(CRLF)), F.lit(""))
    metadata = _record("metadata", identifier("metadata", "order"), [*beside, ("Content-Type", F.lit("application/warc-fields"))], about)
    group = F.coalesce(*[F.when(F.octet_length("payload") <= size, F.lit(size)) for size in PAGE_SIZES])
    record = F.concat_ws(CRLF * 2, request, response, metadata)
    sizes = [row["size"] for row in named.select(group.alias("size")).distinct().collect()]
    for size in sorted(sizes) or PAGE_SIZES[:1]:
        options = {"lineSep": CRLF * 2, "compression": "gzip", "maxRecordsPerFile": max(1, ARCHIVE_BYTES // size)}
        joined.where(group == size).select(record).write.mode("append").options(**options).text(folder)


def _header_map(lines: list[str]) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines) if v}


def parse_archive(content: bytes) -> Iterator[tuple]:
    """The records of one WARC file, compressed with gzip or not, in the order of ``RECORD_SCHEMA``."""
    stream = io.BytesIO(content)
    if content[:2] == b"\x1f\x8b":
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        lines = []
        while (line := stream.readline()).strip():
            lines.append(line.decode("utf-8", "replace"))
        head = _header_map(lines)
        block = stream.read(int(head["content-length"]))
        http, fields = {}, {}
        if head.get("content-type", "").startswith("application/http"):
            top, _, block = block.partition(b"\r\n\r\n")
            http = _header_map(top.decode("utf-8", "replace").split(CRLF)[1:])
        elif head.get("content-type") == "application/warc-fields":
            fields = _header_map(block.decode("utf-8", "replace").split(CRLF))
        names = ("warc-type", "warc-record-id", "warc-concurrent-to", "warc-refers-to", "warc-target-uri", "warc-date", "warc-payload-digest")
        yield (*map(head.get, names), http, fields, block)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the WARC files in ``folder``."""
    names = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                for row in parse_archive(content):
                    rows.append(row)
                    size += len(row[-1])
                    if size >= BYTES_AT_ONCE or len(rows) >= RECORDS_AT_ONCE:
                        yield pd.DataFrame(rows, columns=names)
                        rows, size = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=names)

    return spark.read.format("binaryFile").load(folder).select("content").mapInPandas(parse, RECORD_SCHEMA)


def assemble_captures(records: DataFrame, payloads: bool = True) -> DataFrame:
    """One row per capture: its response or revisit, with the request and metadata that name it.

    ``capture_id``, ``record_type``, ``target_uri``, ``refers_to``, and the nested ``response``,
    ``request`` and ``metadata``; the last two are null where no such record was written. Records
    that were archived twice under one identifier give one capture. ``response`` has the payload
    as it was read, with its length and digest worked out from it; all three are null for a revisit,
    whose payload is that of the response it refers to. Without ``payloads`` only length and digest
    are worked out, where the record is read, and no payload is moved.
    """
    payload = F.when(F.col("type") == "response", F.col("payload"))
    main = F.struct(
        "type",
        "target_uri",
        "refers_to",
        payload_digest(payload).alias("payload_digest"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        *[payload.alias("payload")] * payloads,
        "http_headers",
    )
    of_response = F.col("type").isin("response", "revisit")
    keyed = records.where(of_response | F.col("type").isin("request", "metadata")).select(
        F.when(of_response, F.col("record_id")).otherwise(F.col("concurrent_to")).alias("capture_id"),
        F.when(of_response, main).alias("response"),
        F.when(F.col("type") == "request", F.struct("record_id", "target_uri", "http_headers")).alias("request"),
        F.when(F.col("type") == "metadata", F.struct("record_id", "fields")).alias("metadata"),
    )
    found = [F.first(name, ignorenulls=True).alias(name) for name in ("response", "request", "metadata")]
    captures = keyed.groupBy("capture_id").agg(*found).where("response IS NOT NULL")
    top = [F.col("response.type").alias("record_type"), "response.target_uri", "response.refers_to"]
    return captures.select("capture_id", *top, "response", "request", "metadata")


def archived_pages(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Archive every page in a new folder, read the archive back and list its captures by page.

    ``refers_to`` is the page whose response a revisit refers to, and takes its length and digest from.
    """
    folder = work_folder(spark, f"warc/{uuid.uuid4().hex}", out)
    write_captures(read_table(spark, location, "pages"), folder)
    page = F.col("metadata.fields")["page-id"].cast("long").alias("page_id")
    read = ["capture_id", "record_type", "refers_to", page, "response.payload_bytes", "response.payload_digest"]
    captures = stored(assemble_captures(read_records(spark, folder), payloads=False).select(*read))
    original = [F.col("page_id").alias("original"), F.col("payload_bytes").alias("bytes"), F.col("payload_digest").alias("digest")]
    responses = captures.where("record_type = 'response'").select(F.col("capture_id").alias("of"), *original)
    joined = captures.join(responses, captures["refers_to"] == responses["of"], "left")
    payload = [F.coalesce("payload_bytes", "bytes").alias("payload_bytes"), F.coalesce("payload_digest", "digest").alias("payload_digest")]
    return joined.select("page_id", *payload, "record_type", F.col("original").alias("refers_to"))
