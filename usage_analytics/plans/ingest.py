"""Loading raw feeds into parsed tables with a quarantine for bad lines.

Each load appends one folder of its own with three kinds of rows: parsed ones (log rows by day),
rejected ones, and the bare file positions of both, partitioned by groups of files. A load reads
back the positions of its own groups only and leaves out what an earlier load has written. So
loading the same rows again, in full or in part, adds nothing twice, no load touches the rows of
another, and its cost doesn't grow with the age of the table. Readers see a load only once Spark has
committed it, so one that stopped midway is simply run again.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usage_analytics.functions import logfields as lf
from usage_analytics.operators import ratings as r
from usage_analytics.session import fresh_dir
from usage_analytics.sources.epochs import read_batches
from usage_analytics.sources.tables import log_file_day, read_numbered_lines, read_table

POSITION = ["source_file", "line_no"]
LOG_COLUMNS = ["source_file", "line_no", "host", "url", "day", "hour", "status", "size", "received_at"]
RATING_COLUMNS = ["source_file", "line_no", "user_id", "item_id", "rating", "rated_at"]


def parse_access_log(raw: DataFrame, distinct: bool = True) -> DataFrame:
    """Distinct file positions with parsed fields, the list of failed fields, and ``kind``.

    Rows that are known to be distinct need no shuffle for it (``distinct=False``).
    """
    rows = raw.select(*POSITION, "line", "received_at")
    rows = rows.distinct() if distinct else rows
    parsed = rows.select(
        *POSITION, "line", "received_at",
        lf.host("line").alias("host"),
        lf.url("line").alias("url"),
        lf.hour_key("line").alias("hour_key"),
        lf.status("line").alias("status"),
        lf.size_bytes("line").alias("size"),
    )
    failed = F.filter(
        F.array(
            F.when(F.col("host").isNull(), F.lit("host")),
            F.when(F.coalesce(F.col("url"), F.lit("")) == "", F.lit("url")),
            F.when(F.col("hour_key").isNull(), F.lit("hour_key")),
            F.when(F.col("status").isNull(), F.lit("status")),
        ),
        lambda f: f.isNotNull(),
    )
    return parsed.select(
        "*",
        lf.day_of_hour_key("hour_key").alias("day"),
        lf.hour_of_hour_key("hour_key").alias("hour"),
        failed.alias("failed"),
    ).withColumn("kind", F.when(F.size("failed") == 0, "parsed").otherwise("quarantine"))


QUARANTINE = "line string, failed array<string>, kind string"
LOG_SCHEMA = f"source_file string, line_no bigint, host string, url string, hour string, status int, size bigint, received_at timestamp, {QUARANTINE}, day string"
RATING_SCHEMA = f"source_file string, line_no bigint, user_id int, item_id int, rating float, rated_at timestamp, {QUARANTINE}, part string"


def loaded_positions(spark: SparkSession, out_path: str, schema: str, shelf: str, groups: list[str]) -> DataFrame:
    """File positions that earlier loads have written, for the given groups of files only."""
    table = read_batches(spark, out_path, "load", schema)
    return table.where((F.col("kind") == "position") & F.col(shelf).isin(groups)).select(*POSITION)


def _append(raw: DataFrame, rows: DataFrame, out_path: str, schema: str, shelf: str) -> DataFrame:
    """Add the rows whose file position is new as one load, and return all committed loads.

    ``shelf`` names the column that divides each kind of rows: days or a constant for the rows
    themselves, groups of files for their positions.
    """
    spark = rows.sparkSession
    # A group is a day or one of a few hash buckets, so the list is short.
    groups = [g for g, in raw.select(log_file_day()).distinct().collect()]
    loaded = loaded_positions(spark, out_path, schema, shelf, groups)
    new = rows if loaded.isEmpty() else rows.join(loaded, POSITION, "left_anti")
    bare = F.col("bare")
    column = {c: F.when(~bare, F.col(c)) for c in rows.columns} | {c: F.col(c) for c in POSITION}
    column["kind"] = F.when(bare, "position").otherwise(F.col("kind"))
    column[shelf] = F.when(bare, log_file_day()).otherwise(F.col(shelf))
    both = new.withColumn("bare", F.explode(F.array(F.lit(False), F.lit(True)))).select(*[c.alias(name) for name, c in column.items()])
    # Rebalancing gives each partition few files, and splits a hot day over several tasks.
    both.hint("rebalance", "kind", shelf).write.partitionBy("kind", shelf).parquet(f"{out_path}/load={time.time_ns()}")
    return read_batches(spark, out_path, "load", schema)


def ingest_access_log(raw: DataFrame, out_path: str, distinct: bool = True) -> tuple[DataFrame, DataFrame]:
    """Load raw lines into the table at ``out_path``; return its parsed rows and its quarantine.

    Safe to run again, and with any mix of new and already loaded rows.
    """
    rows = parse_access_log(raw, distinct).select(*LOG_COLUMNS, "line", "failed", "kind")
    table = _append(raw, rows, out_path, LOG_SCHEMA, "day")
    quarantine = table.where("kind = 'quarantine'").select(*POSITION, "line", "failed")
    return table.where("kind = 'parsed'").select(*LOG_COLUMNS), quarantine


def ingest_log_files(spark: SparkSession, path: str | list[str], out_path: str) -> tuple[DataFrame, DataFrame]:
    """Load folders of raw log text files, plain or compressed, into the table at ``out_path``.

    Every line gets its file and line number. Files that arrive later are added by another call,
    with the same folder or with the new files alone; rows already loaded stay as they are.
    """
    raw = read_numbered_lines(spark, path).withColumn("received_at", F.lit(None).cast("timestamp"))
    table, quarantine = ingest_access_log(raw, out_path, distinct=False)
    return table.drop("received_at"), quarantine


def parse_rating_feed(raw: DataFrame) -> DataFrame:
    """Distinct file positions with parsed rating fields, rejection reasons and ``kind``."""
    rows = raw.select(*POSITION, "line").distinct()
    parsed = r.parse_ratings(rows)
    reasons = F.when(F.col("field_count") != 4, F.array(F.lit("field_count"))).otherwise(
        F.filter(
            F.array(
                F.when(F.col("user_id").isNull(), F.lit("user_id")),
                F.when(F.col("item_id").isNull(), F.lit("item_id")),
                F.when(F.col("rating").isNull(), F.lit("rating")),
            ),
            lambda x: x.isNotNull(),
        )
    )
    return parsed.select("*", reasons.alias("failed")).withColumn(
        "kind", F.when(F.size("failed") == 0, "parsed").otherwise("quarantine")
    )


def ingest_ratings(raw: DataFrame, out_path: str) -> tuple[DataFrame, DataFrame]:
    """Load rating feed lines into the table at ``out_path``; return its ratings and its quarantine."""
    rows = parse_rating_feed(raw).select(*RATING_COLUMNS, "line", "failed", "kind", F.lit("all").alias("part"))
    table = _append(raw, rows, out_path, RATING_SCHEMA, "part")
    quarantine = table.where("kind = 'quarantine'").select(*POSITION, "line", "failed")
    return table.where("kind = 'parsed'").select(*RATING_COLUMNS), quarantine


def ingest_access_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the access log into a fresh table below the work folder and return the parsed rows."""
    table, _ = ingest_access_log(read_table(spark, data_dir, "access_log"), fresh_dir(spark, "access-log-table"))
    return table


def ingest_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rating feed into a fresh table below the work folder and return the parsed rows."""
    table, _ = ingest_ratings(read_table(spark, data_dir, "rating_lines"), fresh_dir(spark, "ratings-table"))
    return table
