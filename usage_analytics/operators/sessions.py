"""Visits: each host's requests split wherever more than ``gap`` passes without one.

Scale design. A row-level window ordered by time over each host would put a
hot host (a proxy sending a third of all lines) into one task. Instead lines
are summarised per (host, time bucket) with buckets exactly ``gap`` wide:
inside one bucket two lines are always less than ``gap`` apart, so a visit can
only begin at the first line of a bucket, and whether it does depends only on
the last line of the host's previous non-empty bucket. The per-line work is a
map-side combined aggregate; the window runs over one summary row per
(host, bucket), which is bounded by the time span, not by the traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usage_analytics.operators.log_events import timed_lines


def _bucketed(lines: DataFrame, gap_seconds: int) -> DataFrame:
    """Distinct timed lines summarised per (host, bucket, url): the only pass over line-level data."""
    bucket = F.floor(F.unix_seconds("event_time") / gap_seconds)
    return lines.groupBy("host", bucket.alias("bucket"), "url").agg(
        F.min("event_time").alias("first_t"),
        F.max("event_time").alias("last_t"),
        F.count(F.lit(1)).alias("requests"),
        F.min(F.struct("event_time", "source_file", "line_no")).alias("entry"),
    )


def _bucket_sessions(per_url: DataFrame, gap_seconds: int) -> DataFrame:
    """One row per (host, bucket) with the start time of the visit it belongs to."""
    buckets = per_url.groupBy("host", "bucket").agg(
        F.min("first_t").alias("first_t"),
        F.max("last_t").alias("last_t"),
        F.sum("requests").alias("requests"),
        F.min(F.struct(F.col("entry.event_time"), F.col("entry.source_file"), F.col("entry.line_no"), "url")).alias(
            "entry"
        ),
    )
    w = Window.partitionBy("host").orderBy("bucket")
    prev_last = F.lag("last_t").over(w)
    starts = buckets.withColumn(
        "start_here",
        F.when(
            prev_last.isNull() | (F.unix_seconds("first_t") - F.unix_seconds(prev_last) > gap_seconds),
            F.col("first_t"),
        ),
    )
    # Visit starts grow with the bucket, so the running maximum is the latest start so far.
    return starts.withColumn(
        "session_start", F.max("start_here").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )


def host_sessions(access_log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per visit: host, first and last UTC time, lines and distinct URL paths.

    The (host, bucket, url) summaries are joined once with their bucket's visit
    start; aggregates then yield end, lines and distinct URLs per visit.
    """
    gap = gap_minutes * 60
    per_url = _bucketed(timed_lines(access_log, "url"), gap)
    visit_of_bucket = _bucket_sessions(per_url, gap).select("host", "bucket", "session_start")
    # Two plain aggregates instead of a distinct count: first per (visit, url), then per visit,
    # where each non-NULL url is then counted once.
    by_url = (
        per_url.join(visit_of_bucket, ["host", "bucket"])
        .groupBy("host", "session_start", "url")
        .agg(F.max("last_t").alias("last_t"), F.sum("requests").alias("requests"))
    )
    return by_url.groupBy("host", "session_start").agg(
        F.max("last_t").alias("session_end"),
        F.sum("requests").alias("requests"),
        F.count("url").alias("urls"),
    )


def session_summary(access_log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per UTC day of visit start: visits, hosts, mean length in seconds, mean lines, one-line visits."""
    gap = gap_minutes * 60
    buckets = _bucket_sessions(_bucketed(timed_lines(access_log, "url"), gap), gap)
    sessions = buckets.groupBy("host", "session_start").agg(
        F.max("last_t").alias("session_end"), F.sum("requests").alias("requests")
    )
    day = F.date_from_unix_date(F.floor(F.unix_seconds("session_start") / 86400).cast("int"))
    return sessions.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct("host").alias("hosts"),
        F.avg(F.unix_seconds("session_end") - F.unix_seconds("session_start")).cast("double").alias("mean_seconds"),
        F.avg("requests").cast("double").alias("mean_requests"),
        F.count(F.when(F.col("requests") == 1, 1)).alias("single_request"),
    )


def entry_pages(access_log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """How many visits start at each URL path (earliest line, ties by file and line number)."""
    gap = gap_minutes * 60
    buckets = _bucket_sessions(_bucketed(timed_lines(access_log, "url"), gap), gap)
    entries = buckets.groupBy("host", "session_start").agg(F.min("entry").alias("entry"))
    return (
        entries.select(F.col("entry.url").alias("url"))
        .where(F.col("url").isNotNull())
        .groupBy("url")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )


def session_url_paths(access_log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """The URL path of every request of each visit, numbered from 1 by time, file and line number."""
    return visit_steps(timed_lines(access_log, "url"), gap_minutes)


def visit_steps(lines: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """The numbered URL paths of each visit, from distinct timed lines with their url.

    Lines are numbered within their (host, bucket) and moved on by the requests in the visit's
    earlier buckets, so a visit that never pauses is not numbered by one task. ``lines`` is read
    three times; a caller with a large log writes it first.
    """
    gap = gap_minutes * 60
    per_url = _bucketed(lines, gap)
    sizes = per_url.where(F.col("url").isNotNull()).groupBy("host", "bucket").agg(F.sum("requests").alias("n"))
    earlier = Window.partitionBy("host", "session_start").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = _bucket_sessions(per_url, gap).select("host", "bucket", "session_start").join(sizes, ["host", "bucket"])
    offsets = buckets.select("host", "bucket", "session_start", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    lines = lines.where(F.col("url").isNotNull()).withColumn("bucket", F.floor(F.unix_seconds("event_time") / gap))
    order = Window.partitionBy("host", "bucket").orderBy("event_time", "source_file", "line_no")
    steps = lines.withColumn("place", F.row_number().over(order)).join(offsets, ["host", "bucket"])
    return steps.select("host", "session_start", (F.col("before") + F.col("place")).cast("bigint").alias("step"), "event_time", "url")
