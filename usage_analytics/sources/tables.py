"""Reading the raw input tables and raw text files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usage_analytics.session import fresh_dir, stored

ACCESS_LOG_SCHEMA = T.StructType(
    [
        T.StructField("line", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
LINES_SCHEMA = T.StructType(
    [
        T.StructField("line", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
)
ITEM_LINES_SCHEMA = T.StructType([T.StructField("line", T.StringType())])
NEW_USER_RATINGS_SCHEMA = T.StructType(
    [T.StructField("item_id", T.LongType()), T.StructField("rating", T.FloatType())]
)

SCHEMAS = {
    "access_log": ACCESS_LOG_SCHEMA,
    "corpus_lines": LINES_SCHEMA,
    "rating_lines": LINES_SCHEMA,
    "item_lines": ITEM_LINES_SCHEMA,
    "new_user_ratings": NEW_USER_RATINGS_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; known tables are read with their fixed schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Raw text files (directories, globs, gzip) as one row per line.

    Returns ``line`` plus ``source_file``; Spark's text reader splits on
    \\n, \\r\\n or \\r, so no line keeps its break.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.text(paths).select(
        F.col("value").alias("line"), F.input_file_name().alias("source_file")
    )


def read_numbered_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Raw text files as ``line``, ``source_file`` and ``line_no``, the 1-based number of the line in its file.

    Spark reads a large file in several parts. The lines are written once to the work folder with
    their part and their place in it; the line counts of a file's earlier parts then give each part
    its first number, so the numbers don't depend on how files are cut. Blank lines count. A file
    keeps its name when it is compressed later: ``source_file`` has no .gz, .bz2 or .zst ending.
    """
    paths = [path] if isinstance(path, str) else list(path)
    lines = spark.read.text(paths).select(
        F.col("value").alias("line"),
        F.regexp_replace("_metadata.file_path", r"\.(gz|bz2|zst)$", "").alias("source_file"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("place"),
    )
    written = fresh_dir(spark, "numbered-lines")
    lines.write.parquet(written)
    lines = spark.read.schema(lines.schema).parquet(written)
    parts = lines.groupBy("source_file", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("source_file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # Written, so that Spark knows how small the table is and doesn't shuffle the lines to join it.
    parts = stored(parts.select("source_file", "part", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "file-parts")
    line_no = F.col("before") + F.col("place") - F.col("first") + 1
    return lines.join(parts, ["source_file", "part"]).select("line", "source_file", line_no.alias("line_no"))


def hashed_group(source_file: str = "source_file", buckets: int = 64) -> Column:
    """A group of files: a hash bucket of the file name."""
    return F.pmod(F.xxhash64(F.col(source_file)), F.lit(buckets)).cast("string")


def log_file_day(source_file: str = "source_file") -> Column:
    """A group of log files named '...YYYYMMDD-HH': the day they were opened; a hash bucket for other names."""
    day = F.regexp_extract(F.col(source_file), r"([0-9]{8})-[0-9]{2}$", 1)
    return F.when(day != "", day).otherwise(hashed_group(source_file))
