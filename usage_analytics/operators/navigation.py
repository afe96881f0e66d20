"""How visitors move through the site: the importance of pages, links that lead nowhere, visits at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usage_analytics.functions import logfields as lf


def moves(steps: DataFrame) -> DataFrame:
    """How often visitors went from one URL path to another as their next step; staying doesn't count.

    Steps meet their successors in a join on visit and number, so a visit of any length is spread
    over all tasks.
    """
    visit = ["host", "session_start", "step"]
    following = steps.select("host", "session_start", (F.col("step") - 1).alias("step"), F.col("url").alias("target"))
    pairs = steps.select(*visit, F.col("url").alias("page")).join(following, visit).where("page != target")
    return pairs.groupBy("page", "target").agg(F.count(F.lit(1)).alias("n"))


def importance(pages: DataFrame, links: DataFrame, damping: float = 0.85, precision: float = 1e-5, rounds: int = 4) -> DataFrame:
    """The share of a random visitor's time that each page gets.

    The visitor follows a link with probability ``damping``, by how often the link is used, and else
    goes to any page; so does one whom no link leads on. ``pages`` has a url each, ``links`` page,
    target and n. What flows on from page to page is added up until no page gains more than
    ``precision`` of what it has; ``rounds`` steps are written at a time. Where no link leads on, all
    pages gain alike, so scaling the sums to 1 at the end accounts for it.
    """
    totals = links.groupBy("page").agg(F.sum("n").alias("total"))
    shares = links.join(totals, "page").select("page", F.col("target").alias("url"), (F.col("n") / F.col("total") * damping).alias("share")).checkpoint()
    state = pages.select("url", F.lit(1.0).alias("score"), F.lit(1.0).alias("gain")).checkpoint()
    while not state.isEmpty():
        for _ in range(rounds):
            flow = shares.join(state.select(F.col("url").alias("page"), "gain"), "page").groupBy("url").agg(F.sum(F.col("share") * F.col("gain")).alias("flow"))
            gain = F.coalesce("flow", F.lit(0.0))
            state = state.join(flow, "url", "left").select("url", (F.col("score") + gain).alias("score"), gain.alias("gain"))
        state = state.checkpoint()
        if state.agg(F.max(F.col("gain") / F.col("score"))).first()[0] <= precision:
            break
    return state.select("url", (F.col("score") / state.agg(F.sum("score")).scalar()).alias("importance"))


def broken_links(access_log: DataFrame) -> DataFrame:
    """Pages whose links led to a missing page (404), with the target as requested and how often."""
    part = lambda i: F.regexp_extract("line", lf.LINKED_REQUEST_PATTERN, i)
    found = access_log.where(F.col("line").rlike(lf.LINKED_REQUEST_PATTERN)).select(
        part(1).alias("request"), part(2).alias("status"), part(4).alias("page")
    ).where("status = '404' AND page NOT IN ('', '-')")
    targets = found.select("page", F.get(F.split("request", " "), 1).alias("target")).where("target != ''")
    return targets.groupBy("page", "target").agg(F.count(F.lit(1)).alias("n"))


def concurrent_visits(sessions: DataFrame) -> DataFrame:
    """Per UTC hour: visits open in it, the most open in one second, and the first such second.

    Visits are summed up by the second in which they begin or end before a window adds them up, so
    an hour has at most 3,601 rows however many visits it has.
    """
    start, end = F.unix_seconds("session_start"), F.unix_seconds("session_end")
    hours = sessions.select(start.alias("start"), end.alias("end"), F.explode(F.sequence(F.floor(start / 3600), F.floor(end / 3600))).alias("hour"))
    opens = F.struct(F.greatest("start", F.col("hour") * 3600).alias("second"), F.lit(1).alias("change"))
    closes = F.struct((F.col("end") + 1).alias("second"), F.lit(-1).alias("change"))
    events = hours.select("hour", F.explode(F.array(opens, closes)).alias("event")).select("hour", "event.*")
    changes = events.groupBy("hour", "second").agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("opened"))
    so_far = F.sum("change").over(Window.partitionBy("hour").orderBy("second"))
    inside = F.col("second") < (F.col("hour") + 1) * 3600
    peaks = changes.withColumn("open", so_far).groupBy("hour").agg(
        F.sum("opened").alias("visits"), F.max(F.when(inside, F.struct("open", (-F.col("second")).alias("second")))).alias("peak")
    )
    return peaks.select(
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "visits", F.col("peak.open").alias("peak"),
        F.timestamp_seconds(-F.col("peak.second")).alias("peak_at"),
    )
