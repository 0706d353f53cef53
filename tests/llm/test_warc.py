"""WARC archives: exact round trips, revisits, pushed filters, and files other readers can open."""

from __future__ import annotations

import gzip
import hashlib

from gridpulse.llm.warc import SCHEMA, archive_pages, read_warc

LONG = "<p>ünï</p>\r\n\r\n" * 200
ROWS = [(1, LONG), (5, LONG), (3, LONG), (2, "short"), (4, "short"), (6, None), (7, ""), (8, "x" * 300_000), (None, LONG), (9, "WARC/1.1\r\n\r\n" * 100)]


def archive(spark, folder, rows=ROWS):
    pages = spark.createDataFrame([(i, f"http://made.up/{i}", html, "r") for i, html in rows], "page_id long, url string, html string, record_type string")
    archive_pages(pages.repartition(3), f"file://{folder}")
    return f"file://{folder}"


def test_payloads_come_back_and_copies_refer_to_the_largest_id(spark, tmp_path):
    path = archive(spark, tmp_path / "a")
    found = {r.record_id.removeprefix("urn:page:"): r for r in read_warc(spark, path).collect()}
    assert len(found) == len(ROWS)
    for page, html in ROWS:
        row, data = found[str(page or "")], (html or "").encode()
        assert row.payload_digest == "sha1:" + hashlib.sha1(data).hexdigest()
        assert row.payload_length == str(len(data))
        if html == LONG and page != 5:
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", "urn:page:5", b"")
        else:
            assert (row.record_type, row.refers_to, row.payload) == ("response", None, data)


def test_filters_reach_the_source(spark, tmp_path):
    path = archive(spark, tmp_path / "b")
    some = read_warc(spark, path, SCHEMA.removesuffix(", payload binary")).where("record_type = 'revisit'")
    assert "record_type" in some._jdf.queryExecution().executedPlan().toString()
    assert some.count() == 3
    assert read_warc(spark, path).where("target_uri IN ('http://made.up/2', 'http://made.up/8')").count() == 2


def test_records_are_plain_gzip_members(spark, tmp_path):
    archive(spark, tmp_path / "c")
    records = b"".join(gzip.decompress(path.read_bytes()) for path in (tmp_path / "c").glob("*.warc.gz"))
    assert records.count(b"WARC-Record-ID: <urn:page:") == len(ROWS)


def test_empty_table(spark, tmp_path):
    assert read_warc(spark, archive(spark, tmp_path / "d", ROWS[:0])).count() == 0
