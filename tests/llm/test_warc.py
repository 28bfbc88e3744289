"""Archives and WARC files give back every record byte by byte."""

from __future__ import annotations

import base64
import hashlib

from pyspark.sql import functions as F

from songlab.llm.warc import archive_pages, archive_web_pages, archived_records, header_field, read_warc_files, write_warc_files
from tests.conftest import folder

PAGES = [
    (1, "http://a.example/1", "<p>same</p>"), (2, "http://a.example/2", "<p>same</p>"), (3, None, "<p>same</p>"), (4, "http://b.example/\r\nX: 1", "é\r\n\r\nWARC/1.1\r\n\r\n"),
    (5, "http://b.example/5", None), (6, "http://b.example/6", ""), (7, "", "tail\r\n"), (None, "http://c.example", "x" * 300_000), (8, "http://c.example", "x" * 300_000),
]


def pages(spark, rows=PAGES):
    return spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("other"))


def summary(spark, path):
    name = lambda field: header_field(F.col("header"), field)
    return {
        r[0]: tuple(r[1:])
        for r in archived_records(spark, path).select(
            name("WARC-Record-ID"), name("WARC-Type"), name("WARC-Refers-To"), F.col("payload").cast("string"), "payload_digest", "intact"
        ).collect()
    }


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_equal_payloads_are_stored_once_and_restored_for_all(spark, tmp_path):
    archive_pages(pages(spark), str(tmp_path / "a"))
    newest = {}
    for page_id, _, html in PAGES:
        newest[html or ""] = max(newest.get(html or "", -1), page_id or 0)
    rows = summary(spark, str(tmp_path / "a"))
    assert len(rows) == len(PAGES)
    for page_id, _, html in PAGES:
        last = newest[html or ""]
        kind, refers_to, payload, sha1, intact = rows[f"<urn:page:{page_id or ''}>"]
        assert (kind, refers_to) == (("response", None) if page_id == last else ("revisit", f"<urn:page:{last}>"))
        assert (payload, sha1, intact) == (html or "", digest(html), True)
    assert spark.read.parquet(str(tmp_path / "a/payloads")).count() == len(newest)


def test_small_payloads_are_all_responses(spark, tmp_path):
    archive_pages(pages(spark), str(tmp_path / "a"), min_bytes=12)
    assert [k for k, v in summary(spark, str(tmp_path / "a")).items() if v[0] == "revisit"] == ["<urn:page:>"]


def test_changed_payloads_are_noticed(spark, tmp_path):
    archive_pages(pages(spark), str(tmp_path / "a"))
    damaged = spark.read.parquet(str(tmp_path / "a/payloads")).withColumn("payload", F.when(F.length("payload") < 20, F.col("payload")).otherwise(F.lit(b"lost")))
    damaged.write.parquet(str(tmp_path / "b/payloads"))
    spark.read.parquet(str(tmp_path / "a/headers")).write.parquet(str(tmp_path / "b/headers"))
    assert {k for k, v in summary(spark, str(tmp_path / "b")).items() if not v[-1]} == {"<urn:page:>", "<urn:page:8>"}


def test_files_round_trip(spark, tmp_path):
    archive_pages(pages(spark), str(tmp_path / "a"))
    records = archived_records(spark, str(tmp_path / "a"))
    write_warc_files(records, str(tmp_path / "files"))
    revisit = header_field(F.col("header"), "WARC-Type") == "revisit"
    wanted = {(r[0], bytes(r[1])) for r in records.select("header", F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))).collect()}
    back = [(r[0], bytes(r[1])) for r in read_warc_files(spark, str(tmp_path / "files")).collect()]
    assert len(back) == len(PAGES) and set(back) == wanted


def test_stored_pages(spark):
    stored = {r["page_id"]: r["html"] for r in spark.read.parquet(folder("sf0.01") + "/pages.parquet").collect()}
    rows = archive_web_pages(spark, folder("sf0.01")).collect()
    last = {}
    for page_id, html in sorted(stored.items()):
        last[html] = page_id
    assert {(r[0], r[1], r[2], r[3], r[4]) for r in rows} == {
        (i, len((h or "").encode()), digest(h), "response" if last[h] == i else "revisit", None if last[h] == i else last[h]) for i, h in stored.items()
    }


def test_no_pages(spark, tmp_path):
    archive_pages(pages(spark, []), str(tmp_path / "a"))
    assert summary(spark, str(tmp_path / "a")) == {}
