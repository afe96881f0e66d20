"""Event-time counts over an arriving log with a per-arrival lateness rule.

A row's watermark is the greatest event time among rows that arrived strictly
earlier, minus the allowed delay; a row whose event time is before its
watermark is late and dropped. Spark's built-in watermark advances only
between micro-batches and also drops rows that sit exactly on it, so the rule
is applied in ``foreachBatch`` instead:

* the micro-batch is reduced to one row per arrival time with its largest
  event time;
* a running maximum over earlier arrivals of the batch (within each day, and
  over the days before), combined with the largest event time of all earlier
  batches, gives each arrival its watermark;
* hourly counts are appended once their hour can no longer change, and only
  the hours still open are carried to the next batch; minute counts are
  written as additive deltas.

Every write is keyed by the epoch id, so a replayed batch replaces its own
earlier output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import WindowSpec

from usage_analytics.functions import logfields as lf
from usage_analytics.sources import epochs
from usage_analytics.sources.tables import ACCESS_LOG_SCHEMA
from usage_analytics.streaming.counts import read_files
from usage_analytics.streaming.sinks import read_changelog

HOURLY_SCHEMA = "hour_start timestamp, n bigint, dropped bigint"
ALERT_SCHEMA = "host string, minute timestamp, n bigint"


def _seconds(count: int) -> Column:
    return F.expr(f"INTERVAL {int(count)} SECONDS")


def mark_late(batch: DataFrame, state_dir: str, epoch_id: int, delay_seconds: int) -> DataFrame:
    """Rows of one micro-batch with ``late`` set by the per-arrival watermark; records the new maximum."""
    spark = batch.sparkSession
    rows = batch.where(F.col("received_at").isNotNull()).select(
        "received_at", "line", lf.event_time("line").alias("event_time")
    ).where(F.col("event_time").isNotNull())
    prior = epochs.read_batch(spark, f"{state_dir}/max_event", "epoch", epoch_id - 1, "max_event timestamp")
    prior_max = prior.select(F.max("max_event")).scalar()
    arrivals = rows.groupBy("received_at").agg(F.max("event_time").alias("arrival_max")).withColumn(
        "day", F.floor(F.unix_seconds("received_at") / 86400)
    )

    def before(window: WindowSpec) -> Column:
        return F.max("arrival_max").over(window.rowsBetween(Window.unboundedPreceding, -1))

    # Only this window, over one row per day, is not partitioned.
    days = arrivals.groupBy("day").agg(F.max("arrival_max").alias("arrival_max"))
    days = days.select("day", before(Window.orderBy("day")).alias("earlier_days"))
    same_day = arrivals.withColumn("same_day", before(Window.partitionBy("day").orderBy("received_at")))
    marks = same_day.join(days, "day").select(
        "received_at",
        (F.greatest(prior_max, F.col("earlier_days"), F.col("same_day")) - _seconds(delay_seconds)).alias("watermark"),
    )
    marked = rows.join(marks, "received_at").withColumn(
        "late", F.coalesce(F.col("event_time") < F.col("watermark"), F.lit(False))
    )
    new_max = rows.agg(F.max("event_time").alias("m")).select(F.greatest(prior_max, F.col("m")).alias("max_event"))
    epochs.write_batch(new_max, f"{state_dir}/max_event", "epoch", epoch_id)
    return marked


def _start(
    spark: SparkSession, source_dir: str, checkpoint_dir: str, handler: Callable[[DataFrame, int], None],
    name: str, max_files: int | None,
) -> StreamingQuery:
    log = read_files(spark, source_dir, ACCESS_LOG_SCHEMA, max_files)
    return (
        log.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .queryName(name)
        .start()
    )


def hourly_counts_stream(
    spark: SparkSession, source_dir: str, checkpoint_dir: str, out_dir: str,
    delay_seconds: int = 7200, max_files: int | None = None,
) -> StreamingQuery:
    """Kept and late lines per UTC event-time hour.

    ``<out>/counts`` gets an hour's kept lines once, when the watermark has passed its end, and
    late lines as they come. ``<out>/open`` carries the hours that can still change.
    """

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        marked = mark_late(batch, out_dir, epoch_id, delay_seconds)
        arrived = marked.groupBy(lf.utc_floor("event_time", 3600).alias("hour_start")).agg(
            F.count(F.when(~F.col("late"), 1)).alias("n"),
            F.count(F.when(F.col("late"), 1)).alias("dropped"),
        )
        carried = epochs.read_batch(spark, f"{out_dir}/open", "epoch", epoch_id - 1, HOURLY_SCHEMA)
        newest = epochs.read_batch(spark, f"{out_dir}/max_event", "epoch", epoch_id, "max_event timestamp")
        watermark = newest.select(F.max("max_event") - _seconds(delay_seconds)).scalar()
        closed = F.coalesce(F.col("hour_start") + _seconds(3600) <= watermark, F.lit(False))
        hours = _summed_hours(arrived.unionByName(carried)).withColumn("closed", closed).persist()
        still_open = hours.where(~F.col("closed")).select("hour_start", "n", F.lit(0).cast("bigint").alias("dropped"))
        final = hours.select("hour_start", F.when(F.col("closed"), F.col("n")).otherwise(0).alias("n"), "dropped")
        # The counts come last: readers take the open hours of the newest epoch that has counts.
        epochs.write_batch(still_open, f"{out_dir}/open", "epoch", epoch_id)
        epochs.write_batch(final.where("n > 0 or dropped > 0"), f"{out_dir}/counts", "epoch", epoch_id)
        hours.unpersist()
        batch.unpersist()

    return _start(spark, source_dir, checkpoint_dir, handle, "hourly_counts", max_files)


def _summed_hours(hours: DataFrame) -> DataFrame:
    return hours.groupBy("hour_start").agg(F.sum("n").alias("n"), F.sum("dropped").alias("dropped"))


def hourly_counts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every hour so far: those appended when they closed and those still open."""
    done = epochs.committed_ids(spark, f"{out_dir}/counts", "epoch")
    still_open = epochs.read_batch(spark, f"{out_dir}/open", "epoch", done[-1] if done else -1, HOURLY_SCHEMA)
    appended = read_changelog(spark, f"{out_dir}/counts", HOURLY_SCHEMA).drop("epoch")
    return _summed_hours(appended.unionByName(still_open))


def rate_alerts_stream(
    spark: SparkSession, source_dir: str, checkpoint_dir: str, out_dir: str,
    threshold: int = 100, delay_seconds: int = 7200, max_files: int | None = None,
) -> StreamingQuery:
    """Kept lines per (host, UTC minute) as deltas; an alert row is emitted once, in the batch that crosses the threshold."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        marked = mark_late(batch, out_dir, epoch_id, delay_seconds).where(~F.col("late"))
        deltas = marked.select(lf.host("line").alias("host"), lf.utc_floor("event_time", 60).alias("minute")).where(
            F.col("host").isNotNull()
        ).groupBy("host", "minute").agg(F.count(F.lit(1)).alias("n"))
        deltas = deltas.persist()
        # Only minutes that can still grow are carried from epoch to epoch.
        carried = epochs.read_batch(spark, f"{out_dir}/open", "epoch", epoch_id - 1, ALERT_SCHEMA)
        newest = epochs.read_batch(spark, f"{out_dir}/max_event", "epoch", epoch_id, "max_event timestamp")
        watermark = newest.select(F.max("max_event") - _seconds(delay_seconds)).scalar()
        both = carried.withColumn("before", F.col("n")).unionByName(deltas.withColumn("before", F.lit(0).cast("bigint")))
        now = both.groupBy("host", "minute").agg(F.sum("n").alias("n"), F.sum("before").alias("before")).persist()
        closed = F.coalesce(F.col("minute") + _seconds(60) <= watermark, F.lit(False))
        alerts = now.where((F.col("n") > threshold) & (F.col("before") <= threshold)).select("host", "minute", "n")
        epochs.write_batch(now.where(~closed).select("host", "minute", "n"), f"{out_dir}/open", "epoch", epoch_id)
        epochs.write_batch(deltas, f"{out_dir}/counts", "epoch", epoch_id)
        epochs.write_batch(alerts, f"{out_dir}/alerts", "epoch", epoch_id)
        now.unpersist()
        deltas.unpersist()
        batch.unpersist()

    return _start(spark, source_dir, checkpoint_dir, handle, "rate_alerts", max_files)


def rate_alerts_result(spark: SparkSession, out_dir: str, threshold: int = 100) -> DataFrame:
    """Every (host, minute) whose kept lines exceed the threshold, with the final count."""
    deltas = epochs.read_batches(spark, f"{out_dir}/counts", "epoch", ALERT_SCHEMA)
    totals = deltas.groupBy("host", "minute").agg(F.sum("n").alias("n"))
    return totals.where(F.col("n") > threshold)


def emitted_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alert log: one row per alert, as emitted."""
    return epochs.read_batches(spark, f"{out_dir}/alerts", "epoch", ALERT_SCHEMA)
