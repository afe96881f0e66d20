"""WARC archives: a round trip against grouping in plain Python."""

import gzip
import hashlib
from pathlib import Path

import pytest

from usage_analytics.llm import warc
from usage_analytics.session import fresh_dir

BREAKS = "a\r\n\r\nWARC/1.1\r\n\r\n" * 90 + "\r\n"


def test_round_trip(spark):
    long = "é" * 600
    rows = [
        (1, "http://a.example/x y", long, 1), (2, None, long, 2), (3, "u", long, 3), (4, "u", "short", 4), (5, "u", "short", 5),
        (6, "http://b.example/\r\nX: 1", None, 6), (7, "u", BREAKS, 7), (8, "u", BREAKS, 8), (9, "u", "\r\n", 9), (9, "u", "z" * 999, 9), (10, "u", "z" * 300_000, 0),
    ]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, payload_digest int")
    path = fresh_dir(spark, "archives")
    warc.write_archives(pages.repartition(3), path)
    found = sorted(warc.read_archives(spark, path).collect(), key=lambda r: (r.page_id, r.payload_bytes))
    largest = {}
    for i, _, page, _ in rows:
        if len((page or "").encode()) >= 1000:
            largest[page] = max(i, largest.get(page, 0))
    want = []
    for i, _, page, _ in sorted(rows, key=lambda r: (r[0], len(r[2] or ""))):
        body, original = (page or "").encode(), largest.get(page, i)
        want.append((i, "response" if original == i else "revisit", None if original == i else original, len(body), hashlib.sha1(body).hexdigest()))
    assert [(r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in found] == want
    assert found[0].url == "http://a.example/x%20y" and found[1].url is None
    stored = b"".join(gzip.decompress(p.read_bytes()) for p in Path(path.removeprefix("file:")).glob("part-*"))
    assert stored.count(long.encode()) == 1


def test_archive_cut_short(spark, tmp_path):
    """Whatever is missing at the end, no record is lost without an error."""
    path = fresh_dir(spark, "archives")
    pages = spark.createDataFrame([(i, "u", f"page {i} " * 300) for i in range(6)], "page_id bigint, url string, html string")
    warc.write_archives(pages.coalesce(1), path)
    whole = b"".join(gzip.decompress(p.read_bytes()) for p in Path(path.removeprefix("file:")).glob("part-*"))
    for i, cut in enumerate((40, 2500, 2800)):
        (tmp_path / str(i)).mkdir()
        (tmp_path / str(i) / "cut.gz").write_bytes(gzip.compress(whole[:-cut]))
        with pytest.raises(Exception, match="an archive is damaged"):
            warc.read_archives(spark, str(tmp_path / str(i))).collect()


def test_payloads_of_other_pages_are_not_shuffled(spark):
    rows = [(i, "u", "same " * 300 if i < 5 else f"page {i} " * 300) for i in range(400)]
    resolved = warc.resolve_revisits(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    assert resolved.where("refers_to = 4 AND payload IS NULL").count() == 4
    assert resolved.where("refers_to IS NULL AND payload IS NOT NULL").count() == 396
    plan = resolved._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in plan and "BroadcastExchange" in plan


def test_empty_table(spark):
    path = fresh_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), path)
    assert warc.read_archives(spark, path).count() == 0
