"""Streaming jobs on small made-up files: restarts neither lose nor double rows; late rows drop."""

from __future__ import annotations

import datetime as dt

from usage_analytics.session import fresh_dir
from usage_analytics.sources.tables import ACCESS_LOG_SCHEMA
from usage_analytics.streaming import counts, lateness


def _line(host, stamp, status=200, url="/a"):
    return f'{host} - - [{stamp} +0000] "GET {url} HTTP/1.0" {status} 10'


def _write(spark, rows, folder):
    spark.createDataFrame(rows, ACCESS_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_status_counts_survive_restart(spark):
    work = fresh_dir(spark, "stream-test")
    src, ck, out = f"{work}/in", f"{work}/ck", f"{work}/out"
    t = dt.datetime(2026, 6, 15, 1, 0)
    _write(spark, [(_line("a", "15/Jun/2026:00:00:00"), "f1", 1, t), ("", "f1", 2, t)], src)
    counts.status_counts_stream(spark, src, ck, out, max_files=1).awaitTermination()
    _write(spark, [(_line("b", "15/Jun/2026:00:01:00", 404), "f2", 1, t), (_line("b", "x", 200), "f2", 2, None)], src)
    counts.status_counts_stream(spark, src, ck, out, max_files=1).awaitTermination()
    # A third run with nothing new changes nothing.
    counts.status_counts_stream(spark, src, ck, out, max_files=1).awaitTermination()
    got = sorted(tuple(r) for r in counts.status_counts_result(spark, out).collect())
    assert got == [(200, 2), (404, 1)]


def test_late_rows_are_dropped_per_arrival(spark):
    work = fresh_dir(spark, "late-test")
    src, ck, out = f"{work}/in", f"{work}/ck", f"{work}/out"
    t0 = dt.datetime(2026, 6, 15, 12, 0)
    first = [(_line("a", "15/Jun/2026:10:00:00"), "f1", 1, t0), (_line("a", "15/Jun/2026:07:59:59"), "f1", 2, t0)]
    # Arrives later: 07:59:59 is before 10:00 - 2h, 08:00:00 sits exactly on the watermark and is kept.
    later = t0 + dt.timedelta(minutes=5)
    second = [(_line("a", "15/Jun/2026:07:59:59"), "f2", 1, later), (_line("a", "15/Jun/2026:08:00:00"), "f2", 2, later)]
    _write(spark, first, src)
    lateness.hourly_counts_stream(spark, src, ck, out, max_files=1).awaitTermination()
    _write(spark, second, src)
    lateness.hourly_counts_stream(spark, src, ck, out, max_files=1).awaitTermination()
    got = {r["hour_start"].hour: (r["n"], r["dropped"]) for r in lateness.hourly_counts_result(spark, out).collect()}
    assert got == {10: (1, 0), 7: (1, 1), 8: (1, 0)}


def test_rate_alert_emitted_once(spark):
    work = fresh_dir(spark, "alert-test")
    src, ck, out = f"{work}/in", f"{work}/ck", f"{work}/out"
    t0 = dt.datetime(2026, 6, 15, 12, 0)
    burst = [(_line("bot", f"15/Jun/2026:10:00:{s:02d}"), "f1", s + 1, t0) for s in range(3)]
    more = [(_line("bot", "15/Jun/2026:10:00:59"), "f2", 1, t0 + dt.timedelta(minutes=1))]
    _write(spark, burst, src)
    lateness.rate_alerts_stream(spark, src, ck, out, threshold=2, max_files=1).awaitTermination()
    _write(spark, more, src)
    lateness.rate_alerts_stream(spark, src, ck, out, threshold=2, max_files=1).awaitTermination()
    final = [(r["host"], r["n"]) for r in lateness.rate_alerts_result(spark, out, threshold=2).collect()]
    emitted = [(r["host"], r["n"]) for r in lateness.emitted_alerts(spark, out).collect()]
    assert final == [("bot", 4)]
    assert emitted == [("bot", 3)]


def test_snapshot_keeps_results(spark):
    from usage_analytics.streaming import sinks

    work = fresh_dir(spark, "snapshot-test")
    src, ck, out = f"{work}/in", f"{work}/ck", f"{work}/out"
    t = dt.datetime(2026, 6, 15, 1, 0)
    _write(spark, [(_line("a", "15/Jun/2026:00:00:00"), "f1", 1, t)], src)
    counts.status_counts_stream(spark, src, ck, out, max_files=1).awaitTermination()
    assert sinks.snapshot(spark, out, counts.STATUS_SCHEMA, ["status"]) is not None
    _write(spark, [(_line("b", "15/Jun/2026:00:01:00", 404), "f2", 1, t), (_line("c", "x"), "f2", 2, t)], src)
    counts.status_counts_stream(spark, src, ck, out, max_files=1).awaitTermination()
    got = sorted(tuple(r) for r in counts.status_counts_result(spark, out).collect())
    assert got == [(200, 2), (404, 1)]
    work2 = fresh_dir(spark, "late-snapshot")
    src2, ck2, out2 = f"{work2}/in", f"{work2}/ck", f"{work2}/out"
    _write(spark, [(_line("a", "15/Jun/2026:10:00:00"), "f1", 1, t)], src2)
    lateness.hourly_counts_stream(spark, src2, ck2, out2, max_files=1).awaitTermination()
    sinks.snapshot(spark, f"{out2}/counts", lateness.HOURLY_SCHEMA, ["hour_start"], additive=True)
    _write(spark, [(_line("a", "15/Jun/2026:10:30:00"), "f2", 1, t + dt.timedelta(minutes=1))], src2)
    lateness.hourly_counts_stream(spark, src2, ck2, out2, max_files=1).awaitTermination()
    got = [(r["hour_start"].hour, r["n"], r["dropped"]) for r in lateness.hourly_counts_result(spark, out2).collect()]
    assert got == [(10, 2, 0)]


def test_hours_are_appended_once_when_they_close(spark):
    work = fresh_dir(spark, "closed-hours")
    src, ck, out = f"{work}/in", f"{work}/ck", f"{work}/out"
    t0 = dt.datetime(2026, 6, 15, 12, 0)
    batches = [["10:00:00", "10:59:00"], ["10:59:59", "11:20:00"], ["11:30:00"], ["10:58:00", "13:00:00"]]
    appended = []
    for i, times in enumerate(batches):
        rows = [(_line("a", f"15/Jun/2026:{t}"), f"f{i}", n, t0 + dt.timedelta(days=i)) for n, t in enumerate(times)]
        _write(spark, rows, src)
        lateness.hourly_counts_stream(spark, src, ck, out, delay_seconds=1800, max_files=1).awaitTermination()
        log = spark.read.schema(f"{lateness.HOURLY_SCHEMA}, epoch int").parquet(f"{out}/counts")
        appended.append(sorted((r["hour_start"].hour, r["n"]) for r in log.where("n > 0").collect()))
    # Half an hour late is allowed: 10 o'clock closes at 11:30, 11 o'clock at 12:30.
    assert appended == [[], [], [(10, 3)], [(10, 3), (11, 2)]]
    got = sorted((r["hour_start"].hour, r["n"], r["dropped"]) for r in lateness.hourly_counts_result(spark, out).collect())
    assert got == [(10, 3, 1), (11, 2, 0), (13, 1, 0)]
