"""Event-time reports: UTC times from the bracketed stamp, one count per file position.

Re-delivered copies share (source_file, line_no). Deduplication runs after the
needed fields have been parsed, so only the key and a few short columns are
shuffled, and it is combined map-side like any aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usage_analytics.functions import logfields as lf
from usage_analytics.functions.parsing import with_parsed
from usage_analytics.operators.ranking import count_by

POSITION = ["source_file", "line_no"]


def dedupe_log_lines(access_log: DataFrame) -> DataFrame:
    """One row per distinct (source_file, line_no).

    Rows sharing a file position are whole copies, so a hash ``distinct`` over
    the row is the same as keeping one row per position, without the sort a
    keep-first aggregate over strings needs.
    """
    return access_log.select("source_file", "line_no", "line", "received_at").distinct()


def timed_lines(access_log: DataFrame, *extra: str, distinct: bool = True) -> DataFrame:
    """host, event_time (UTC) and the requested extra fields of every line that has both.

    ``extra`` may name 'url', 'status' or 'line'. With ``distinct`` each file
    position counts once.
    """
    fields = {"host": lf.host("line"), "event_time": lf.event_time("line")}
    if "url" in extra:
        fields["url"] = lf.url("line")
    if "status" in extra:
        fields["status"] = lf.status("line")
    df = with_parsed(access_log, **fields).select(*POSITION, *fields, *(["line"] if "line" in extra else []))
    if distinct:
        # Copies of a position are whole-row copies, so their parsed fields agree too.
        df = df.distinct()
    return df.where(F.col("host").isNotNull() & F.col("event_time").isNotNull())


def host_minute_counts(access_log: DataFrame) -> DataFrame:
    """Distinct lines per host and UTC minute of event time."""
    df = timed_lines(access_log).select("host", lf.utc_floor("event_time", 60).alias("minute"))
    return count_by(df, "host", "minute")


def ddos_suspects(access_log: DataFrame, threshold: int = 100) -> DataFrame:
    """Hosts with more than ``threshold`` lines in some UTC minute."""
    hot = host_minute_counts(access_log).where(F.col("n") > threshold)
    return hot.groupBy("host").agg(
        F.count(F.lit(1)).alias("minutes"),
        F.max("n").alias("peak"),
        F.min("minute").alias("first_minute"),
    )


def new_hosts_per_day(access_log: DataFrame) -> DataFrame:
    """Distinct hosts per UTC day and how many of them were seen for the first time."""
    host_days = timed_lines(access_log, distinct=False).select(
        "host", lf.utc_date("event_time").alias("day")
    ).distinct()
    first = host_days.groupBy("host").agg(F.min("day").alias("first_day"))
    joined = host_days.join(first, "host")
    out = joined.groupBy("day").agg(
        F.count(F.lit(1)).alias("hosts"),
        F.count(F.when(F.col("day") == F.col("first_day"), 1)).alias("new_hosts"),
    )
    return out.select("day", "hosts", "new_hosts", (F.col("hosts") - F.col("new_hosts")).alias("returning"))


def host_retention(access_log: DataFrame) -> DataFrame:
    """How many of the hosts first seen on a day have requests again so many days later."""
    host_days = timed_lines(access_log, distinct=False).select("host", lf.utc_date("event_time").alias("day")).distinct()
    first = host_days.groupBy("host").agg(F.min("day").alias("first_day"))
    later = host_days.join(first, "host").groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(F.count(F.lit(1)).alias("hosts"))
    sizes = first.groupBy("first_day").agg(F.count(F.lit(1)).alias("all_hosts"))
    return later.join(sizes, "first_day").select("first_day", "days_later", "hosts", (F.col("hosts") / F.col("all_hosts")).alias("share"))


def hourly_event_counts(access_log: DataFrame) -> DataFrame:
    """Lines per UTC hour of event time, repeated rows counted, no zero hours."""
    df = access_log.select(lf.utc_floor(lf.event_time("line"), 3600).alias("hour_start"))
    return count_by(df.where(F.col("hour_start").isNotNull()), "hour_start")


def _hour_series(counts: DataFrame) -> DataFrame:
    """Every hour between the first and last counted hour, zero-filled."""
    bounds = counts.agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    hours = bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    )
    return hours.join(counts, "hour_start", "left").select(
        "hour_start", F.coalesce("n", F.lit(0).cast("bigint")).alias("n")
    )


def hourly_traffic_change(access_log: DataFrame) -> DataFrame:
    """Lines per UTC hour, empty hours included, with the change from the hour before.

    The previous hour is found by an equi-join on ``hour_start - 1 hour``
    rather than an unpartitioned window, so no single task sees the series.
    """
    series = _hour_series(hourly_event_counts(access_log))
    prev = series.select(
        (F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("hour_start"), F.col("n").alias("prev_n")
    )
    out = series.join(prev, "hour_start", "left")
    return out.select("hour_start", "n", "prev_n", (F.col("n") - F.col("prev_n")).alias("change"))


def traffic_forecast(access_log: DataFrame) -> DataFrame:
    """Expected and highest lines in each of the 168 hours after the log, from the same UTC hours of past weeks."""
    counts = hourly_event_counts(access_log)
    # Hours a whole number of weeks apart share their weekday and hour of day.
    slot = F.pmod(F.floor(F.unix_seconds("hour_start") / 3600), F.lit(168)).alias("slot")
    past = _hour_series(counts).groupBy(slot).agg(
        F.avg("n").cast("double").alias("expected"), F.max("n").alias("highest"), F.count(F.lit(1)).alias("weeks")
    )
    latest = counts.agg(F.max("hour_start").alias("latest")).where(F.col("latest").isNotNull())
    ahead = latest.select(F.explode(F.sequence(F.lit(1), F.lit(168))).alias("ahead"), "latest")
    coming = ahead.select(F.timestamp_seconds(F.unix_seconds("latest") + F.col("ahead") * 3600).alias("hour_start"))
    return coming.select("hour_start", slot).join(past, "slot", "left").select(
        "hour_start", "expected", "highest", F.coalesce("weeks", F.lit(0).cast("bigint")).alias("weeks")
    )


def traffic_anomaly_hours(access_log: DataFrame, z_limit: float = 3.0) -> DataFrame:
    """UTC hours whose count is more than ``z_limit`` standard deviations from its hour-of-day mean."""
    series = _hour_series(hourly_event_counts(access_log)).withColumn("hod", lf.utc_hour_of_day("hour_start"))
    stats = series.groupBy("hod").agg(F.avg("n").alias("mean"), F.stddev_pop("n").alias("sd"))
    scored = series.join(F.broadcast(stats), "hod").withColumn(
        "z", F.when(F.col("sd") != 0, (F.col("n") - F.col("mean")) / F.col("sd"))
    )
    return scored.where(F.abs("z") > z_limit).select(
        "hour_start", "n", F.col("mean").cast("double"), F.col("sd").cast("double"), F.col("z").cast("double")
    )


def file_hour(source_file: str = "source_file"):
    """The UTC hour encoded as 'YYYYMMDD-HH' at the end of a log file name."""
    pattern = r"([0-9]{4})([0-9]{2})([0-9]{2})-([0-9]{2})$"

    def part(i: int):
        return F.regexp_extract(F.col(source_file), pattern, i).try_cast("int")

    return F.try_make_timestamp(part(1), part(2), part(3), part(4), F.lit(0), F.lit(0), F.lit("UTC"))


def late_log_lines(access_log: DataFrame, slack_hours: int = 1) -> DataFrame:
    """Distinct lines stamped more than ``slack_hours`` before their file was opened."""
    df = access_log.select(*POSITION, lf.event_time("line").alias("event_time")).distinct()
    df = df.withColumn("file_hour", file_hour()).where(
        F.col("event_time").isNotNull()
        & (F.col("event_time") < F.col("file_hour") - F.expr(f"INTERVAL {int(slack_hours)} HOUR"))
    )
    return df.select(
        *POSITION, "event_time", "file_hour",
        (F.unix_seconds("file_hour") - F.unix_seconds("event_time")).alias("lateness_seconds"),
    )
