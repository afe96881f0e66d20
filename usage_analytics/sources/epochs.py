"""Idempotent table writes keyed by a batch or epoch id.

A job writes each batch into ``<table>/<key>=<id>`` with overwrite, so a
batch that is retried after a failure replaces its own earlier attempt and
never doubles a row. Readers see a batch only once Spark's job commit has
published it (the ``_SUCCESS`` marker).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def committed_ids(spark: SparkSession, table: str, key: str) -> list[int]:
    """Ids of the batches of ``table`` whose write was committed, found by one search for their markers."""
    fs, hpath = _fs(spark, f"{table}/{key}=*/_SUCCESS")
    paths = "\n".join(str(found.getPath().getParent().getName()) for found in fs.globStatus(hpath) or [])
    return sorted(int(name.split("=", 1)[1]) for name in paths.split())


def newest_id(spark: SparkSession, table: str, key: str, below: int | None = None) -> int | None:
    """The last committed batch of ``table`` (below ``below`` if given); older ones aren't looked at."""
    if not exists(spark, table):
        return None
    fs, hpath = _fs(spark, table)
    names = [found.getPath().getName() for found in fs.listStatus(hpath)]
    ids = sorted((int(n.split("=", 1)[1]) for n in names if n.startswith(f"{key}=")), reverse=True)
    return next((i for i in ids if (below is None or i < below) and exists(spark, f"{table}/{key}={i}/_SUCCESS")), None)


def write_batch(
    df: DataFrame, table: str, key: str, batch_id: int, partition_by: list[str] | None = None
) -> None:
    """Write (or rewrite) one batch of a table, optionally partitioned inside the batch."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table}/{key}={int(batch_id)}")


def read_batches(spark: SparkSession, table: str, key: str, schema: str, below: int | None = None) -> DataFrame:
    """All committed batches (optionally only ids below ``below``) with the id as column ``key``."""
    ids = [i for i in committed_ids(spark, table, key) if below is None or i < below]
    if not ids:
        return spark.createDataFrame([], f"{schema}, {key} bigint")
    paths = [f"{table}/{key}={i}" for i in ids]
    return spark.read.option("basePath", table).schema(f"{schema}, {key} bigint").parquet(*paths)


def read_batch(spark: SparkSession, table: str, key: str, batch_id: int, schema: str) -> DataFrame:
    """The rows of one batch; none if it was not committed."""
    path = f"{table}/{key}={batch_id}"
    if not exists(spark, f"{path}/_SUCCESS"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
