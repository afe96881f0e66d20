"""Access-log jobs over ``<data_dir>/access_log.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from usage_analytics.operators import log_events, logs, navigation, sessions, sketches
from usage_analytics.session import fresh_dir, stored
from usage_analytics.sources.tables import read_table


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log")


def log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.log_table(_log(spark, data_dir))


def log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.log_rejects(_log(spark, data_dir))


def url_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.url_counts(_log(spark, data_dir))


def host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.host_counts(_log(spark, data_dir))


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.hourly_counts(_log(spark, data_dir))


def top_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.top_urls(_log(spark, data_dir))


def top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.top_hosts(_log(spark, data_dir))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.peak_hours(_log(spark, data_dir))


def quiet_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.quiet_hours(_log(spark, data_dir))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.status_counts(_log(spark, data_dir))


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.report_lines(_log(spark, data_dir))


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.hour_of_day_profile(_log(spark, data_dir))


def day_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.day_of_week_profile(_log(spark, data_dir))


def daily_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.daily_status_counts(_log(spark, data_dir))


def error_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.error_rate_by_hour(_log(spark, data_dir))


def top_failing_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.top_failing_urls(_log(spark, data_dir))


def bytes_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.bytes_by_url(_log(spark, data_dir))


def top_urls_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.top_urls_per_day(_log(spark, data_dir))


def referrer_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.referrer_hosts(_log(spark, data_dir))


def url_directory_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.url_directory_rollup(_log(spark, data_dir))


def status_class_by_day_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.status_class_by_day_cube(_log(spark, data_dir))


def dedupe_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_events.dedupe_log_lines(_log(spark, data_dir))


def host_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_events.host_minute_counts(_log(spark, data_dir))


def ddos_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_events.ddos_suspects(_log(spark, data_dir))


def new_hosts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_events.new_hosts_per_day(_log(spark, data_dir))


def hourly_traffic_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_events.hourly_traffic_change(_log(spark, data_dir))


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_events.traffic_forecast(_log(spark, data_dir))


def traffic_anomaly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_events.traffic_anomaly_hours(_log(spark, data_dir))


def late_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_events.late_log_lines(_log(spark, data_dir))


def host_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.host_sessions(_log(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_summary(_log(spark, data_dir))


def entry_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.entry_pages(_log(spark, data_dir))


def session_url_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_url_paths(_log(spark, data_dir))


def approx_distinct_hosts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_hosts_per_day(_log(spark, data_dir))


def approx_top_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_top_urls(_log(spark, data_dir))


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_size_quantiles(_log(spark, data_dir))


def status_by_url_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.status_by_url_class(_log(spark, data_dir))


def host_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_events.host_retention(_log(spark, data_dir))


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return navigation.broken_links(_log(spark, data_dir))


def concurrent_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return navigation.concurrent_visits(sessions.host_sessions(_log(spark, data_dir)))


def url_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every URL path; the parsed lines and the steps of all visits are written once to the work folder."""
    lines = stored(log_events.timed_lines(_log(spark, data_dir), "url"), "timed-lines")
    steps = stored(sessions.visit_steps(lines).select("host", "session_start", "step", "url"), "visit-steps")
    return navigation.importance(steps.select("url").distinct(), navigation.moves(steps))


def write_host_sketches(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Store the daily host sketches of the access log in a new folder."""
    sketches.daily_host_sketches(_log(spark, data_dir)).write.parquet(out_path)


def active_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct hosts of the last day, week and month at every date, from stored daily sketches."""
    stored = fresh_dir(spark, "host-sketches")
    write_host_sketches(spark, data_dir, stored)
    return sketches.active_hosts(spark.read.schema("day date, hosts binary").parquet(stored))
