"""Write-side jobs: reruns, stops, re-deliveries and batch order change nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from usage_analytics.plans import ingest, merge, words
from usage_analytics.session import fresh_dir
from usage_analytics.sources.tables import read_table


def test_ingest_rerun_and_resume(spark, odd):
    raw = read_table(spark, odd, "access_log")
    out = fresh_dir(spark, "ingest-test")
    # A first run that stopped after part of the input, then two full runs.
    half = raw.where(F.pmod(F.xxhash64("source_file"), F.lit(2)) == 0)
    ingest.ingest_access_log(half, out)
    table, quarantine = ingest.ingest_access_log(raw, out)
    first = table.toPandas()
    table, quarantine = ingest.ingest_access_log(raw, out)
    assert_same(table.toPandas(), first)
    assert_same(first, duck(odd, "ingest_access_log"))
    q = quarantine.toPandas()
    assert len(q) + len(first) == raw.select("source_file", "line_no").distinct().count()
    assert all(len(f) > 0 for f in q.failed)


LINE = 'h - - [15/Jun/2026:{}:00:00 +0000] "GET /a HTTP/1.0" 200 5'


def test_loads_of_one_day_add_up(spark):
    """Two halves of one day, a repeated load, and a feed without any bad line; all rows are made up."""
    schema = "line string, source_file string, line_no bigint, received_at timestamp"
    hours = [spark.createDataFrame([(LINE.format(h), "f", n, None)], schema) for n, h in enumerate((10, 11))]
    out = fresh_dir(spark, "ingest-test")
    for part in (*hours, hours[0], hours[0].union(hours[1])):
        table, quarantine = ingest.ingest_access_log(part, out)
    assert sorted(r.hour for r in table.collect()) == ["10", "11"]
    assert quarantine.count() == 0
    bad, rejected = ingest.ingest_access_log(spark.createDataFrame([("", "f", 1, None)], schema), fresh_dir(spark, "ingest-test"))
    assert (bad.count(), rejected.count()) == (0, 1)


def test_loads_read_back_their_own_file_groups(spark):
    """A load looks for earlier positions in the partitions of its files only."""
    out = fresh_dir(spark, "ingest-test")
    rows = [(LINE.format(10), f"web/log.202606{day}-10", 1, None) for day in (15, 16)]
    ingest.ingest_access_log(spark.createDataFrame(rows, "line string, source_file string, line_no bigint, received_at timestamp"), out)
    seen = ingest.loaded_positions(spark, out, ingest.LOG_SCHEMA, "day", ["20260616"])
    assert [r.source_file for r in seen.collect()] == ["web/log.20260616-10"]
    assert "day#" in seen._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: ")[1].split("PushedFilters")[0]


def test_small_batch_leaves_other_buckets(spark):
    table = merge.word_table(spark, fresh_dir(spark, "merge-test"))
    schema = "line string, source_file string, line_no bigint"
    merge.merge_words(table, spark.createDataFrame([(" ".join(f"w{i}" for i in range(500)), "a", 1)], schema), 0)
    before, files = table.versions(), set(table.snapshot().inputFiles())
    merge.merge_words(table, spark.createDataFrame([("w7 w7 w8", "b", 1)], schema), 1)
    after = table.versions()
    changed = {b for b in after if after[b] != before.get(b)}
    assert len(before) == table.buckets and 1 <= len(changed) <= 2
    assert {f for f in files if int(f.split("bucket=")[1].split("/")[0]) not in changed} <= set(table.snapshot().inputFiles())
    counts = {r.word: (r.n, r.files) for r in table.snapshot().collect()}
    assert (len(counts), counts["w7"], counts["w8"], counts["w9"]) == (500, (3, 2), (2, 2), (1, 1))


def test_rating_times_out_of_range(spark):
    feed = spark.createDataFrame([("1::2::3::1700000000000000", "f", 1), ("1::3::3::1700000000", "f", 2)], "line string, source_file string, line_no bigint")
    out = fresh_dir(spark, "ingest-ratings-test")
    ingest.ingest_ratings(feed.limit(1), out)
    table, _ = ingest.ingest_ratings(feed, out)
    assert sorted((r.item_id, r.rated_at is None) for r in table.collect()) == [(2, True), (3, False)]


def test_ingest_ratings_rerun(spark, odd):
    raw = read_table(spark, odd, "rating_lines")
    out = fresh_dir(spark, "ingest-ratings-test")
    ingest.ingest_ratings(raw, out)
    table, quarantine = ingest.ingest_ratings(raw, out)
    assert_same(table.toPandas(), duck(odd, "ingest_ratings"))
    assert {x for f in quarantine.toPandas().failed for x in f} <= {"field_count", "user_id", "item_id", "rating"}


@pytest.mark.parametrize(
    "make, merge_fn, source, name",
    [
        (merge.host_table, merge.merge_hosts, "access_log", "host_first_last_seen"),
        (merge.hourly_table, merge.merge_hourly, "access_log", "merge_hourly_counts"),
        (merge.word_table, merge.merge_words, "corpus_lines", "merge_word_counts"),
    ],
)
def test_merge_any_order_with_redelivery(spark, odd, make, merge_fn, source, name):
    rows = read_table(spark, odd, source)
    part = F.pmod(F.xxhash64("source_file"), F.lit(3))
    table = make(spark, fresh_dir(spark, "merge-test"))
    # Batches arrive out of order, one batch is delivered twice, one batch is merged twice.
    merge_fn(table, rows.where(part == 2), 0)
    merge_fn(table, rows.where(part == 0), 1)
    merge_fn(table, rows.where(part == 0), 1)
    merge_fn(table, rows.where(part != 1), 2)
    merge_fn(table, rows.where(part == 1), 3)
    assert_same(table.snapshot().toPandas(), duck(odd, name))


def test_latest_ratings_upsert(spark, odd):
    rows = read_table(spark, odd, "rating_lines")
    table = merge.latest_table(spark, fresh_dir(spark, "latest-test"))
    part = F.pmod(F.xxhash64("source_file"), F.lit(2))
    merge.merge_latest(table, rows.where(part == 1), 0)
    merge.merge_latest(table, rows, 1)
    assert_same(merge.latest_view(table.snapshot()).toPandas(), duck(odd, "latest_ratings"))


def test_word_counts_folder_must_be_new(spark, odd):
    out = fresh_dir(spark, "words-out")
    words.write_word_counts(spark, odd, out)
    with pytest.raises(Exception):
        words.write_word_counts(spark, odd, out)
    back = spark.read.text(out).toPandas().rename(columns={"value": "value"})
    assert_same(back, duck(odd, "word_count_lines"))


def test_merge_writes_few_files_per_group(spark):
    path = fresh_dir(spark, "merge-test")
    rows = spark.range(4000).selectExpr("'a b' AS line", "concat('file', id % 200) AS source_file", "id AS line_no")
    merge.merge_words(merge.word_table(spark, path), rows.repartition(8), 0)
    for part in ("positions", "pairs"):
        written = spark.read.parquet(f"{path}/{part}").select("group", F.input_file_name().alias("file")).distinct()
        assert written.groupBy("group").count().agg(F.max("count")).first()[0] == 1


def test_positions_are_compared_for_known_files_only(spark):
    """A batch of new files is merged as it is; lines delivered again with a known file don't count twice."""
    table = merge.word_table(spark, fresh_dir(spark, "merge-test"))
    compared = []
    for number, rows in enumerate(([("a b", "f", 1)], [("a", "g", 1)], [("a b", "f", 1), ("b", "f", 2), ("b", "h", 1)])):
        merge.merge_words(table, spark.createDataFrame(rows, "line string, source_file string, line_no bigint"), number)
        compared.append(table.seen_files)
    assert compared == [False, False, True]
    assert {r.word: (r.n, r.files) for r in table.snapshot().collect()} == {"a": (2, 2), "b": (3, 2)}
