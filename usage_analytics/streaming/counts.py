"""Running counts over arriving files: statuses, URL paths, words and item ratings.

The aggregation state (one running total per key) lives in Spark's state
store; update mode emits the new totals of the keys a micro-batch touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from usage_analytics.functions import logfields as lf
from usage_analytics.functions import words as wf
from usage_analytics.operators import ratings as r
from usage_analytics.sources.tables import ACCESS_LOG_SCHEMA, LINES_SCHEMA
from usage_analytics.streaming.sinks import changelog, latest_values

STATUS_SCHEMA = "status int, n bigint"
URL_SCHEMA = "url string, n bigint"
WORD_SCHEMA = "word string, n bigint"
ITEM_SCHEMA = "item_id int, n bigint, total double"


def read_files(spark: SparkSession, source_dir: str, schema, max_files: int | None = None) -> DataFrame:
    """A stream of the parquet files arriving in ``source_dir`` (oldest first)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def _run(counts: DataFrame, checkpoint_dir: str, sink_dir: str, name: str) -> StreamingQuery:
    return (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(changelog(sink_dir))
        .trigger(availableNow=True)
        .queryName(name)
        .start()
    )


def status_counts_stream(
    spark: SparkSession, source_dir: str, checkpoint_dir: str, sink_dir: str, max_files: int | None = None
) -> StreamingQuery:
    """Keep lines per HTTP status current; processes what has arrived, then stops."""
    log = read_files(spark, source_dir, ACCESS_LOG_SCHEMA, max_files)
    counts = log.select(lf.status("line").alias("status")).where(F.col("status").isNotNull()).groupBy("status").count()
    return _run(counts.withColumnRenamed("count", "n"), checkpoint_dir, sink_dir, "status_counts")


def status_counts_result(spark: SparkSession, sink_dir: str) -> DataFrame:
    return latest_values(spark, sink_dir, STATUS_SCHEMA, ["status"]).orderBy(F.desc("n"), "status")


def url_counts_stream(
    spark: SparkSession, source_dir: str, checkpoint_dir: str, sink_dir: str, max_files: int | None = None
) -> StreamingQuery:
    """Keep complete per-URL counts current."""
    log = read_files(spark, source_dir, ACCESS_LOG_SCHEMA, max_files)
    counts = log.select(lf.url("line").alias("url")).where(F.col("url").isNotNull()).groupBy("url").count()
    return _run(counts.withColumnRenamed("count", "n"), checkpoint_dir, sink_dir, "url_counts")


def top_urls_result(spark: SparkSession, sink_dir: str, k: int = 10) -> DataFrame:
    """The current top k of the running URL counts."""
    return latest_values(spark, sink_dir, URL_SCHEMA, ["url"]).orderBy(F.desc("n"), F.asc("url")).limit(k)


def word_counts_stream(
    spark: SparkSession, source_dir: str, checkpoint_dir: str, sink_dir: str, max_files: int | None = None
) -> StreamingQuery:
    """Keep normalised word counts of the arriving corpus files current."""
    corpus = read_files(spark, source_dir, LINES_SCHEMA, max_files)
    counts = corpus.select(F.explode(wf.words("line")).alias("word")).groupBy("word").count()
    return _run(counts.withColumnRenamed("count", "n"), checkpoint_dir, sink_dir, "word_counts")


def word_counts_result(spark: SparkSession, sink_dir: str) -> DataFrame:
    return latest_values(spark, sink_dir, WORD_SCHEMA, ["word"])


def item_rating_stats_stream(
    spark: SparkSession, source_dir: str, checkpoint_dir: str, sink_dir: str, max_files: int | None = None
) -> StreamingQuery:
    """Keep per-item rating counts and sums of the arriving feed current; malformed lines are skipped."""
    feed = read_files(spark, source_dir, LINES_SCHEMA, max_files)
    ratings = r.load_ratings(feed)
    stats = ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("double")).alias("total")
    )
    return _run(stats, checkpoint_dir, sink_dir, "item_rating_stats")


def item_rating_stats_result(spark: SparkSession, sink_dir: str) -> DataFrame:
    stats = latest_values(spark, sink_dir, ITEM_SCHEMA, ["item_id"])
    return stats.select("item_id", "n", (F.col("total") / F.col("n")).cast("double").alias("mean_rating"))
