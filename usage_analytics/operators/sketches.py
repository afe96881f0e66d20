"""Bounded-memory summaries: distinct-count, heavy-hitter, frequency and quantile sketches.

* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``).
* Heavy hitters use Spark's frequent-items sketch (``approx_top_k``), partly
  aggregated in every task.
* Word frequencies use a count-min sketch expressed as a DataFrame aggregate
  over (row, cell): at most ``depth * width`` groups, so the sketch is the one
  side that may be broadcast — its size is fixed by the parameters, not the data.
* Quantiles use Spark's Greenwald-Khanna based ``percentile_approx``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usage_analytics.functions import logfields as lf


def approx_top_urls(access_log: DataFrame, support: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """URL paths holding at least ``support`` of the requests, with estimated counts.

    No more than 1 / support paths can hold that share, so as many are asked for. Each task
    keeps ``tracked`` counters at most; estimates never fall below the true count.
    """
    urls = access_log.select(lf.url("line").alias("url")).where(F.col("url").isNotNull())
    top = urls.agg(F.call_function("approx_top_k", F.col("url"), F.lit(math.ceil(1 / support)), F.lit(tracked)).alias("top"), F.count(F.lit(1)).alias("total"))
    found = top.select(F.explode("top").alias("t"), "total").where(F.col("t.count") >= support * F.col("total"))
    return found.select(F.col("t.item").alias("url"), F.col("t.count").alias("estimate"))


# ---------------------------------------------------------------- count-min


def count_min(keys: DataFrame, column: str, width: int = 8192, depth: int = 5) -> DataFrame:
    """Count-min estimate for every distinct value of ``column`` (never below the true count).

    With ``width`` w and ``depth`` d a value is over-estimated by more than
    ``T * c / w`` with probability at most ``c ** -d`` (T = rows).
    """
    cells = F.array(
        *[F.struct(F.lit(i).alias("row"), F.pmod(F.xxhash64(F.lit(i), F.col(column)), F.lit(width)).alias("cell"))
          for i in range(depth)]
    )
    sketch = (
        keys.select(F.explode(cells).alias("c"))
        .groupBy(F.col("c.row").alias("row"), F.col("c.cell").alias("cell"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    values = keys.select(column).distinct()
    probes = values.select(column, F.explode(cells).alias("c")).select(
        column, F.col("c.row").alias("row"), F.col("c.cell").alias("cell")
    )
    # The sketch has at most depth * width rows whatever the input size.
    return probes.join(F.broadcast(sketch), ["row", "cell"]).groupBy(column).agg(F.min("n").alias("estimate"))


# ---------------------------------------------------------------- distinct counts and quantiles


def approx_distinct_hosts_per_day(access_log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct hosts per UTC day of event time."""
    df = access_log.select(
        lf.host("line").alias("host"), lf.utc_date(lf.event_time("line")).alias("day")
    ).where(F.col("host").isNotNull() & F.col("day").isNotNull())
    return df.groupBy("day").agg(F.approx_count_distinct("host", rsd).cast("double").alias("hosts"))


def daily_host_sketches(access_log: DataFrame, lg_k: int = 14) -> DataFrame:
    """One mergeable HyperLogLog sketch of the hosts of every UTC date; a sketch takes some 2^lg_k bytes at most."""
    rows = access_log.select(lf.host("line").alias("host"), lf.utc_date(lf.event_time("line")).alias("day"))
    return rows.where("host IS NOT NULL AND day IS NOT NULL").groupBy("day").agg(F.hll_sketch_agg("host", lg_k).alias("hosts"))


def active_hosts(sketches: DataFrame, lengths: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Estimated distinct hosts of the last ``lengths`` days up to every date that has a sketch."""
    ranges = sketches.select("day", "hosts", F.explode(F.lit(list(lengths))).alias("days"))
    ranges = ranges.select("hosts", "days", F.explode(F.sequence("day", F.date_add("day", F.col("days") - 1))).alias("day"))
    merged = ranges.join(sketches.select("day"), "day", "left_semi").groupBy("day", "days").agg(F.hll_union_agg("hosts").alias("hosts"))
    return merged.select("day", F.col("days").cast("int").alias("days"), F.hll_sketch_estimate("hosts").cast("double").alias("hosts"))


def approx_size_quantiles(access_log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of numeric response sizes per status."""
    df = access_log.select(lf.status("line").alias("status"), lf.size_bytes("line").alias("size")).where(
        F.col("status").isNotNull() & F.col("size").isNotNull()
    )
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    agg = df.groupBy("status").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "status", "n",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )
