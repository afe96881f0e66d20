"""Reports straight from folders of raw text files, plain or gzip-compressed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usage_analytics.operators import logs, words
from usage_analytics.sources.tables import read_lines


def top_urls(spark: SparkSession, path: str) -> DataFrame:
    """The ten most requested URL paths of the log files below ``path``."""
    return logs.top_urls(read_lines(spark, path).select("line"))


def word_counts(spark: SparkSession, path: str) -> DataFrame:
    """The count of every normalised word in the text files below ``path``."""
    return words.word_counts(read_lines(spark, path).select("line"))


def text_file_reports(spark: SparkSession, log_path: str, corpus_path: str) -> DataFrame:
    """Both reports as rows of job, key and n."""
    urls = top_urls(spark, log_path).select(F.lit("top_urls").alias("job"), F.col("url").alias("key"), "n")
    return urls.union(word_counts(spark, corpus_path).select(F.lit("word_counts").alias("job"), F.col("word").alias("key"), "n"))
