"""Archive web pages as WARC records that share equal payloads.

An archive is a folder of two tables. ``payloads`` holds the bytes of each different payload
once, under their SHA-256 digest. ``headers`` holds the exact header of every record and the
digest of its payload. Reading joins the two and checks all payloads against their digests.
Records can also be written to and read from plain ``.warc.gz`` files.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songlab.session import new_run_dir

LINE = "\r\n"
#: Parts in which the largest id of equal payloads is looked for, so that no task sees all copies of one.
PARTS = 256
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes of records that the reader of files hands on at a time.
READ_BYTES = 1 << 24


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest as WARC headers have it: in base32, where four digits stand for five of hex."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def header_field(header: Column, name: str) -> Column:
    """The value of a field of a record's header, or null."""
    value = F.regexp_extract(header, rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(value != "", value)


def record_name(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def named_page(name: Column) -> Column:
    """The page id in a record's name, or null."""
    return F.regexp_extract(name, r"^<urn:page:(.*)>$", 1).try_cast("long")


def largest_ids(rows: DataFrame) -> DataFrame:
    """Rows (id, digest, ...) with ``newest``, the largest id with their digest. One digest may have most rows."""
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS)))
    parts = dealt.groupBy("digest", "part").agg(F.max("id").alias("newest"))
    newest = parts.groupBy("digest").agg(F.max("newest").alias("newest"))
    return dealt.join(parts.select("digest", "part").join(newest, "digest"), ["digest", "part"]).drop("part")


def record_headers(pages: DataFrame, min_bytes: int, written_at: Column) -> DataFrame:
    """(header, digest) of every page (id, url, size, sha1, digest)."""
    original = F.col("id").eqNullSafe(F.col("newest")) | (F.col("size") < min_bytes)
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), F.col("size").cast("string"), F.lit(LINE * 2))
    address = F.regexp_replace(F.coalesce("url", F.lit("urn:none")), r"[\r\n]", " ")
    fields = [
        ("WARC-Type", F.when(original, "response").otherwise("revisit")),
        ("WARC-Record-ID", record_name(F.col("id"))),
        ("WARC-Target-URI", address),
        ("WARC-Date", F.date_format(written_at, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        ("WARC-Refers-To", F.when(~original, record_name(F.col("newest")))),
        ("WARC-Profile", F.when(~original, REVISIT)),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", (F.length(http) + F.when(original, F.col("size")).otherwise(0)).cast("string")),
    ]
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields]
    return largest_ids(pages).select(F.concat(F.concat_ws(LINE, F.lit("WARC/1.1"), *lines), F.lit(LINE * 2), http).alias("header"), "digest")


def archive_pages(
    pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html", min_bytes: int = 0,
    written_at: Column | None = None,
) -> None:
    """Write a record for every page into a new archive at ``path``, with the page in UTF-8 as its payload.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the largest id is a response and
    the others revisit it. Smaller ones are all responses, as are repeated rows with that largest id. Null and
    empty pages have an empty payload. A null id is smaller than all others; a null URL becomes ``urn:none``.
    ``written_at`` is the time in the headers, the current one by default. Other columns are left out. An
    empty table gives an empty archive.
    """
    payload = F.coalesce(F.col(html).cast("binary"), F.lit(b""))
    digest = F.sha2(payload, 256)
    slim = pages.select(
        F.col(page_id).alias("id"), F.col(url).alias("url"), F.octet_length(payload).alias("size"), base32_sha1(payload).alias("sha1"), digest.alias("digest")
    )
    record_headers(slim, min_bytes, F.current_timestamp() if written_at is None else written_at).write.parquet(f"{path}/headers")
    # Copies meet as one row of each task.
    pages.select(digest.alias("digest"), payload.alias("payload")).dropDuplicates(["digest"]).write.option("compression", "zstd").parquet(f"{path}/payloads")


def archived_records(spark: SparkSession, path: str) -> DataFrame:
    """(header, payload, payload_bytes, payload_digest, intact) of every record of an archive.

    Revisits come with the payload that they refer to. ``intact`` says whether the stored bytes still have the
    digest under which they were filed; it is false where they are missing.
    """
    payloads = spark.read.schema("digest string, payload binary").parquet(f"{path}/payloads").select(
        F.col("digest").alias("stored"), "payload",
        F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest"),
        (F.sha2("payload", 256) == F.col("digest")).alias("checked"),
    )
    headers = spark.read.schema("header string, digest string").parquet(f"{path}/headers")
    return headers.join(payloads, F.col("digest") == F.col("stored"), "left").select(
        "header", "payload", "payload_bytes", "payload_digest", F.coalesce("checked", F.lit(False)).alias("intact")
    )


def write_warc_files(records: DataFrame, path: str) -> None:
    """Write records (header, payload) as ``.gz`` files in WARC format. Revisits have no payload there."""
    payload = F.when(header_field(F.col("header"), "WARC-Type") == "revisit", F.lit(b"")).otherwise(F.coalesce("payload", F.lit(b"")))
    whole = F.concat(F.col("header").cast("binary"), payload).cast("string").alias("value")
    records.select(whole).write.option("lineSep", LINE * 2).option("compression", "gzip").text(path)


def records_of_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(header, payload) of every record, from the lines of whole files in order.

    At most one record and one batch of lines are held at a time.
    """
    data, found, size = bytearray(), [], 0

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([h for h, _ in found], pa.string()), pa.array([p for _, p in found], pa.binary())], ["header", "payload"])

    for batch in batches:
        data += b"".join(line + b"\n" for line in batch["value"].cast(pa.binary()).to_pylist())
        at = 0
        while (end := data.find(b"\r\n\r\n", at)) >= 0:
            block = end + 4
            length = int(re.search(rb"(?i)\r\nContent-Length:\s*(\d+)", data[at:block])[1])
            if len(data) < block + length + 4:
                break
            http = re.search(rb"(?i)\r\nContent-Type:\s*application/http", data[at:block])
            inner = data.find(b"\r\n\r\n", block, block + length) if http else -1
            payload = inner + 4 if inner >= 0 else block
            found.append((data[at:payload].decode("utf-8", "replace"), bytes(data[payload : block + length])))
            size += length
            at = block + length + 4
            if size > READ_BYTES:
                yield rows()
                found, size = [], 0
        del data[:at]
    yield rows()


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """(header, payload) of every record in the ``.gz`` WARC files at ``path``, bytes as they are.

    ``header`` ends with the blank line before the payload, and holds the HTTP header too where there is one.
    """
    lines = spark.read.option("lineSep", "\n").option("pathGlobFilter", "*.gz").text(path)
    return lines.mapInArrow(records_of_lines, "header string, payload binary")


def archive_web_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every stored page, read the archive back, and list what its records say."""
    path = new_run_dir(spark, "page-archive")
    archive_pages(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return archived_records(spark, path).select(
        named_page(header_field(F.col("header"), "WARC-Record-ID")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        header_field(F.col("header"), "WARC-Type").alias("record_type"),
        named_page(header_field(F.col("header"), "WARC-Refers-To")).alias("refers_to"),
        "intact",
    )
