"""Epoch-keyed changelog sinks for streaming queries.

Each micro-batch writes its rows to ``<sink>/epoch=<id>`` with overwrite. A
micro-batch that Spark replays after a restart has the same id and the same
rows, so it replaces its own earlier attempt: the sink is exactly-once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usage_analytics.sources import epochs


def changelog(sink_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends each micro-batch as one epoch."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        epochs.write_batch(batch, sink_dir, "epoch", epoch_id)

    return write


def read_changelog(spark: SparkSession, sink_dir: str, schema: str) -> DataFrame:
    """The changelog rows still needed: the newest snapshot (as epoch S) plus the epochs after S."""
    snaps = epochs.committed_ids(spark, sink_dir, "snapshot")
    if not snaps:
        return epochs.read_batches(spark, sink_dir, "epoch", schema)
    last = snaps[-1]
    later = epochs.read_batches(spark, sink_dir, "epoch", schema).where(F.col("epoch") > last)
    snap = spark.read.schema(schema).parquet(f"{sink_dir}/snapshot={last}").withColumn(
        "epoch", F.lit(last).cast("bigint")
    )
    return snap.unionByName(later)


def _latest(log: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in log.columns if c not in keys and c != "epoch"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "epoch").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def _summed(log: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in log.columns if c not in keys and c != "epoch"]
    return log.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in values])


def latest_values(spark: SparkSession, sink_dir: str, schema: str, keys: list[str]) -> DataFrame:
    """Current table of an update-mode changelog: each key's row from its latest epoch."""
    return _latest(read_changelog(spark, sink_dir, schema), keys)


def summed_values(spark: SparkSession, sink_dir: str, schema: str, keys: list[str]) -> DataFrame:
    """Current table of a changelog of additive deltas: the per-key sums."""
    return _summed(read_changelog(spark, sink_dir, schema), keys)


def snapshot(spark: SparkSession, sink_dir: str, schema: str, keys: list[str], additive: bool = False) -> int | None:
    """Write the current table as ``<sink>/snapshot=<S>`` (S = newest committed epoch); return S.

    Later reads start from it and skip every epoch up to S. Safe to run while
    the stream writes: epochs after S are still read from the log.
    """
    ids = epochs.committed_ids(spark, sink_dir, "epoch")
    if not ids:
        return None
    upto = ids[-1]
    log = read_changelog(spark, sink_dir, schema).where(F.col("epoch") <= upto)
    table = _summed(log, keys) if additive else _latest(log, keys)
    epochs.write_batch(table, sink_dir, "snapshot", upto)
    return upto
