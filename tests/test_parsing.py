"""Lines are parsed once, whatever is filtered afterwards."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from usage_analytics.functions import ratings as rf
from usage_analytics.operators import ratings
from usage_analytics.operators.log_events import timed_lines
from usage_analytics.plans import merge
from usage_analytics.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_rating_lines_are_split_once(spark, sf001):
    lines = read_table(spark, sf001, "rating_lines")
    for df in (ratings.load_ratings(lines), ratings.ingested_ratings(lines)):
        assert _plan(df).count(", ::, -1)") == 1


def test_hours_are_parsed_once(spark, sf001):
    assert _plan(merge.hour_lines(read_table(spark, sf001, "access_log"))).count("gettimestamp(") == 1


def test_log_times_are_parsed_once(spark, sf001):
    assert _plan(timed_lines(read_table(spark, sf001, "access_log"), "url")).count("gettimestamp(") == 1


@pytest.mark.parametrize("text, whole, number", [
    ("7", 7, 7.0), ("-7", -7, -7.0), ("+7", 7, 7.0), ("007", 7, 7.0), (" 7\t", 7, 7.0), ("7.5", None, 7.5), ("", None, None),
    ("\x017", None, None), (" 7", None, None), ("2147483648", None, 2147483648.0), ("16777217", 16777217, 16777216.0), ("1e99", None, None),
])
def test_numbers_however_written(spark, text, whole, number):
    row = spark.createDataFrame([(text,)], "t string").select(rf.parse_int(F.col("t")), rf.parse_float(F.col("t"))).first()
    assert tuple(row) == (whole, number)
