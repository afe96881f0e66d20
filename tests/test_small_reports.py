"""Reports on a few lines written for these tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import gzip

from pyspark.sql import functions as F

from usage_analytics.operators import log_events, logs, ratings
from usage_analytics.plans import text_files

LINE = '{} - - [{}/Jun/2026:10:00:00 +0000] "{}" {} 5'


def _log(spark, *rows):
    return spark.createDataFrame([(LINE.format(*r), "f", n) for n, r in enumerate(rows)], "line string, source_file string, line_no bigint")


def test_status_by_url_class(spark):
    requests = ["GET /", "GET /A.HTML?x=1.js HTTP/1.0", "GET /a_b.gif#t", "GET /x.js", "GET /bin/q.cgi?a", "GET", "GET /file.txt"]
    found = logs.status_by_url_class(_log(spark, *[("h", 15, r, 404) for r in requests]))
    assert {tuple(r) for r in found.collect()} == {("html", "4xx", 2), ("images", "4xx", 1), ("scripts", "4xx", 1), ("cgi", "4xx", 1), ("other", "4xx", 2)}


def test_host_retention(spark):
    found = log_events.host_retention(_log(spark, *[(h, d, "GET /", 200) for h, d in (("a", 15), ("a", 15), ("b", 15), ("a", 17), ("c", 17))]))
    first, third = dt.date(2026, 6, 15), dt.date(2026, 6, 17)
    assert {tuple(r) for r in found.collect()} == {(first, 0, 2, 1.0), (first, 2, 1, 0.5), (third, 0, 1, 1.0)}


def test_older_ratings_count_less(spark):
    rows = [(1, 1, 5.0, 0), (2, 1, 2.0, 86_400 * 365), (3, 2, 4.0, None)]
    latest = spark.createDataFrame(rows, "user_id int, item_id int, rating float, s bigint").withColumn("rated_at", F.timestamp_seconds("s"))
    row, = ratings.rating_time_decay_stats(latest).collect()
    assert (row.item_id, row.ratings, row.decayed_mean) == (1, 2, 3.0)


def test_weekday_in_any_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [r.weekday if "weekday" in r else r[0] for r in logs.day_of_week_profile(_log(spark, ("h", 15, "GET /", 200))).collect()] == [1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_text_folders(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"One two\r\ntwo\n")
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress(b"TWO\n"))
    assert {tuple(r) for r in text_files.word_counts(spark, str(tmp_path)).collect()} == {("one", 1), ("two", 3)}
