"""Adding fields parsed from text lines to a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_parsed(df: DataFrame, **fields: Column) -> DataFrame:
    """``df`` with further columns, each computed once per row.

    Spark moves a filter on plain computed columns below their computation, and so parses every line
    once for the filter and once more for the result. It doesn't look into generated rows.
    """
    parsed = F.struct(*[value.alias(name) for name, value in fields.items()])
    return df.withColumn("parsed", parsed).select(*df.columns, F.inline(F.array("parsed")))
