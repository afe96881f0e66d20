"""Text sinks: keyed counts written as '(key,n)' part files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def count_line(key: str | Column, n: str | Column) -> Column:
    """'(<key>,<n>)' with n in plain decimal digits."""
    key = F.col(key) if isinstance(key, str) else key
    n = F.col(n) if isinstance(n, str) else n
    return F.concat(F.lit("("), key, F.lit(","), n.cast("string"), F.lit(")"))


def write_text(df: DataFrame, path: str, column: str = "value") -> None:
    """Write one text line per row as part files into a new folder; fails if it exists."""
    df.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read back text part files as rows of ``value``."""
    return spark.read.text(path)
