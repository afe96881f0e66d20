"""Raw text files in, text files out, and the shape of the physical plans."""

from __future__ import annotations

import gzip
import os

from pyspark.sql import functions as F

from usage_analytics.operators import logs, words
from usage_analytics.session import fresh_dir
from usage_analytics.sources.tables import read_lines


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_text_files_with_gzip_and_crlf(spark):
    folder = _local(fresh_dir(spark, "text-in"))
    os.makedirs(folder)
    # Made-up log lines: one plain file with CRLF endings, one gzip file.
    with open(f"{folder}/a.log", "w", newline="") as f:
        f.write('h1 - - [15/Jun/2026:10:00:00 +0000] "GET /A HTTP/1.0" 200 5\r\n')
        f.write('h2 - - [15/Jun/2026:10:00:01 +0000] "GET /b HTTP/1.0" 404 -\r\n')
    with gzip.open(f"{folder}/b.log.gz", "wt") as f:
        f.write('h1 - - [15/Jun/2026:10:00:02 +0000] "GET /a HTTP/1.0" 200 7\n')
    lines = read_lines(spark, folder)
    assert lines.count() == 3
    assert sorted(tuple(r) for r in logs.top_urls(lines).collect()) == [("/a", 2), ("/b", 1)]
    assert sorted(tuple(r) for r in logs.status_counts(lines).collect()) == [(200, 2), (404, 1)]


def test_word_counts_round_trip(spark):
    folder = _local(fresh_dir(spark, "corpus-in"))
    os.makedirs(folder)
    with open(f"{folder}/doc.txt", "w") as f:
        f.write("Hello, hello HELLO!\n\n   \na  b\n")
    counts = words.word_counts(read_lines(spark, folder))
    assert sorted(tuple(r) for r in counts.collect()) == [("", 2), ("a", 1), ("b", 1), ("hello", 3)]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_plans(spark, sf001):
    log = spark.read.parquet(f"{sf001}/access_log.parquet")
    for df in (logs.top_urls(log), logs.top_hosts(log), logs.peak_hours(log)):
        plan = _plan(df)
        assert "TakeOrderedAndProject" in plan
        assert "partial_count" in plan
        assert "Python" not in plan and "ArrowEval" not in plan
        assert "ReadSchema: struct<line:string>" in plan


def test_per_group_top_k_limits_before_shuffle(spark, sf001):
    plan = _plan(logs.top_urls_per_day(spark.read.parquet(f"{sf001}/access_log.parquet")))
    assert "WindowGroupLimit" in plan


def test_word_count_plan_stays_in_the_jvm(spark, sf001):
    plan = _plan(words.word_counts(spark.read.parquet(f"{sf001}/corpus_lines.parquet")))
    assert "Python" not in plan
    assert "partial_count" in plan
    assert "ReadSchema: struct<line:string>" in plan


def test_registered_jobs_scan_without_extra_stages(spark, sf001):
    from usage_analytics.plans import logs as log_jobs

    for job in (log_jobs.top_urls, log_jobs.status_counts, log_jobs.host_counts):
        plan = _plan(job(spark, sf001))
        assert "Python" not in plan and "MapInArrow" not in plan and "RoundRobin" not in plan


def test_word_index_reads_one_shelf(spark, tmp_path):
    corpus = spark.createDataFrame([("a", 2, "The cat, the dog"), ("a", 1, "the end"), ("b", 1, "Cat")], "source_file string, line_no bigint, line string")
    path = str(tmp_path / "index")
    words.write_word_index(words.word_index(corpus), path)
    found = words.look_up(spark.read.parquet(path), "the")
    assert [tuple(row) for row in found.collect()] == [("the", "a", [1, 2])]
    assert "PartitionFilters: [isnotnull(shelf" in found._jdf.queryExecution().toString()
