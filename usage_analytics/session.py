"""Session settings and the shared work folder used for written intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Whether Spark deletes the shuffle files of a query as soon as it has ended.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "usage-analytics", **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for (AQE on, UTC, no web UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names as its checkpoint directory.

    Written intermediate tables and streaming checkpoints go below it, so that
    they survive the loss of an executor. It must be set by whoever owns the
    session (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "No checkpoint directory is set: configure spark.checkpoint.dir or call "
            "SparkContext.setCheckpointDir with a folder that every executor can reach"
        )
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path below the work folder (not created yet)."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the session's shared work folder and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs its running tasks only. What was shuffled to compute the table isn't needed any
    more once it is written, and is deleted at once: a job of many steps takes the disk of its largest one.
    """
    spark, path = df.sparkSession, fresh_dir(df.sparkSession, label)
    before = spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)
