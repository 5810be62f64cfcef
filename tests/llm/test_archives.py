import hashlib

import pytest
from pyspark.sql import functions as F

from streamlens.llm import warc
from streamlens.llm.storage import new_folder, spread


def test_chunked_framing():
    for size in (0, 1, 8192, 8193, 50_000):
        assert warc.unchunked(warc.chunked(b"\r\n" * size)) == b"\r\n" * size
    with pytest.raises(ValueError):
        warc.unchunked(warc.chunked(b"abc" * 9000)[:9000])


@pytest.mark.parametrize("segment_bytes", [700, 1 << 20])
def test_pages_come_back_whole(spark, monkeypatch, segment_bytes):
    monkeypatch.setattr(warc, "FILE_BYTES", 3000)  # so segments of one page lie in several archives
    long = "<p>é🙂</p>\r\n\r\n" * 4000
    html = [None, "", "short", "short", "x" * 1000, "x" * 1000, long, long, "x" * 1000, long + "!"]
    pages = spark.createDataFrame([(i - 3, None if i == 4 else f"http://a.example/ {i}", t, "own") for i, t in enumerate(html)],
                                  "page_id long, url string, html string, payload string").repartition(2)
    archives = warc.write_archives(pages, "page_id", "url", "html", new_folder(spark, "test"), segment_bytes)
    rows = {r.page: r for r in warc.read_pages(archives).withColumns(
        {"page": warc.named_page(F.col("record_id")), "first": warc.named_page(F.col("refers_to"))}).collect()}
    assert sorted(rows) == [i - 3 for i in range(len(html))]
    for i, text in enumerate(html):
        row, payload = rows[i - 3], (text or "").encode()
        kept = max(j for j, other in enumerate(html) if other == text)
        revisit = len(payload) >= 1000 and kept != i
        assert (row.type, row.first) == (("revisit", kept - 3) if revisit else ("response", None))
        assert row.payload_digest == f"sha1:{hashlib.sha1(payload).hexdigest()}"
        assert row.http_length == len(payload) if revisit else bytes(row.payload) == payload


def test_a_missing_segment_is_noticed():
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + warc.chunked(b"page")
    parts = [{"segment": 1, "block": block[:30]}, {"segment": 2, "block": block[30:]}]
    assert warc.joined_payload(parts, len(block)) == b"page"
    assert warc.joined_payload(parts[:1], -1) is None and warc.joined_payload(parts[1:], len(block)) is None
    assert warc.joined_payload(parts, len(block) + 1) is None


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_pages(warc.write_archives(pages, "page_id", "url", "html", new_folder(spark, "test"))).count() == 0


def test_files_of_a_list_are_read_by_many_tasks(spark):
    files = spark.range(40).select(F.format_string("file-%d", "id").alias("file"))
    tasks = spread(files).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 15 and max(t["count"] for t in tasks) <= 4
