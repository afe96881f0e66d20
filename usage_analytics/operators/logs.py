"""Access-log reports over raw Common Log Format lines.

Every report parses only the fields it needs, aggregates with map-side
combining, and (for top-k reports) finishes with ``TakeOrderedAndProject``.
Counting by the raw text key first and deriving calendar facts from the few
resulting keys keeps the expensive per-row work to one regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usage_analytics.functions import logfields as lf
from usage_analytics.operators.ranking import count_by, top_k, top_k_per_group

FIELDS = ("host", "url", "hour_key", "status")


def _check(df: DataFrame, column: str, on_error: str) -> DataFrame:
    """Drop rows whose field is NULL, or fail the job on the first one."""
    if on_error == "drop":
        return df.where(F.col(column).isNotNull())
    if on_error == "fail":
        return df.withColumn(
            column,
            F.when(F.col(column).isNotNull(), F.col(column)).otherwise(
                F.raise_error(F.concat(F.lit(f"malformed log line, no {column}: "), F.col("line")))
            ),
        )
    raise ValueError("on_error must be 'drop' or 'fail'")


def log_table(access_log: DataFrame) -> DataFrame:
    """One row per log row: the line and its host, request, url, hour_key and status.

    Each field is NULL where its rule finds nothing; fields are independent.
    """
    return access_log.select(
        F.col("line").alias("value"),
        lf.host("line").alias("host"),
        lf.request("line").alias("request"),
        lf.url("line").alias("url"),
        lf.hour_key("line").alias("hour_key"),
        lf.status("line").alias("status"),
    )


def log_rejects(access_log: DataFrame) -> DataFrame:
    """One row per log row and field that cannot be extracted (url '' counts as failed)."""
    failed = F.array(
        F.when(lf.host("line").isNull(), F.lit("host")),
        F.when(F.coalesce(lf.url("line"), F.lit("")) == "", F.lit("url")),
        F.when(lf.hour_key("line").isNull(), F.lit("hour_key")),
        F.when(lf.status("line").isNull(), F.lit("status")),
    )
    return access_log.select(
        F.col("line").alias("value"),
        F.explode(F.filter(failed, lambda f: f.isNotNull())).alias("field"),
    )


# ---------------------------------------------------------------- full counts


def url_counts(access_log: DataFrame, on_error: str = "drop") -> DataFrame:
    """Lines per URL path ('' included); lines without a request are left out."""
    df = access_log.select("line", lf.url("line").alias("url"))
    return count_by(_check(df, "url", on_error), "url")


def host_counts(access_log: DataFrame, on_error: str = "drop") -> DataFrame:
    """Lines per host (case kept); blank lines are left out."""
    df = access_log.select("line", lf.host("line").alias("host"))
    return count_by(_check(df, "host", on_error), "host")


def hour_key_counts(access_log: DataFrame, on_error: str = "drop") -> DataFrame:
    """Lines per logged 'dd/Mon/yyyy:HH' key."""
    df = access_log.select("line", lf.hour_key("line").alias("hour_key"))
    return count_by(_check(df, "hour_key", on_error), "hour_key")


def _split_hour_key(df: DataFrame) -> DataFrame:
    return df.select(
        lf.day_of_hour_key("hour_key").alias("day"),
        lf.hour_of_hour_key("hour_key").alias("hour"),
        "n",
    )


def hourly_counts(access_log: DataFrame) -> DataFrame:
    """Lines per logged calendar hour, busiest first (ties by hour key)."""
    counts = hour_key_counts(access_log).orderBy(F.desc("n"), "hour_key")
    return _split_hour_key(counts)


def status_counts(access_log: DataFrame, on_error: str = "drop") -> DataFrame:
    """Lines per HTTP status, most frequent first, ties by status."""
    df = access_log.select("line", lf.status("line").alias("status"))
    return count_by(_check(df, "status", on_error), "status").orderBy(F.desc("n"), "status")


# ---------------------------------------------------------------- top-k reports


def top_urls(access_log: DataFrame, k: int = 10, on_error: str = "drop") -> DataFrame:
    """The k most requested URL paths, ties by URL ascending."""
    return top_k(url_counts(access_log, on_error), k, [F.desc("n"), F.asc("url")])


def top_hosts(access_log: DataFrame, k: int = 5, on_error: str = "drop") -> DataFrame:
    """The k hosts with the most lines, ties by host ascending."""
    return top_k(host_counts(access_log, on_error), k, [F.desc("n"), F.asc("host")])


def peak_hours(access_log: DataFrame, k: int = 5, on_error: str = "drop") -> DataFrame:
    """The k logged calendar hours with the most lines."""
    counts = hour_key_counts(access_log, on_error)
    return _split_hour_key(top_k(counts, k, [F.desc("n"), F.asc("hour_key")]))


def quiet_hours(access_log: DataFrame, k: int = 5, on_error: str = "drop") -> DataFrame:
    """The k logged calendar hours with traffic but the fewest lines."""
    counts = hour_key_counts(access_log, on_error)
    return _split_hour_key(top_k(counts, k, [F.asc("n"), F.asc("hour_key")]))


def top_failing_urls(access_log: DataFrame, k: int = 10, status: int = 404) -> DataFrame:
    """The k URL paths most often answered with the given status."""
    df = access_log.select(lf.url("line").alias("url"), lf.status("line").alias("status"))
    df = df.where(F.col("url").isNotNull() & (F.col("status") == status))
    return top_k(count_by(df, "url"), k, [F.desc("n"), F.asc("url")])


def top_urls_per_day(access_log: DataFrame, k: int = 3) -> DataFrame:
    """The k most requested URL paths of each logged day, numbered 1..k."""
    df = access_log.select(
        lf.day_of_hour_key(lf.hour_key("line")).alias("day"), lf.url("line").alias("url")
    ).where(F.col("day").isNotNull() & F.col("url").isNotNull())
    ranked = top_k_per_group(count_by(df, "day", "url"), ["day"], [F.desc("n"), F.asc("url")], k)
    return ranked.select("day", F.col("pos").cast("int"), "url", "n")


# ---------------------------------------------------------------- reports as text


def report_lines(access_log: DataFrame) -> DataFrame:
    """The five classic reports rendered as the text lines they print, numbered per report.

    Each report scans the log with its own pattern only and counts its keys in every task.
    """
    def counts(report: str, key: Column) -> DataFrame:
        keys = access_log.select(key.cast("string").alias("key")).where(F.col("key").isNotNull())
        return count_by(keys, "key").withColumn("report", F.lit(report))

    busiest = [F.desc("n"), F.asc("key")]
    every_status = Window.partitionBy("report").orderBy(F.desc("n"), F.col("key").cast("int"))
    ranked = [
        top_k_per_group(counts("top_urls", lf.url("line")), ["report"], busiest, 10),
        top_k_per_group(counts("top_hosts", lf.host("line")), ["report"], busiest, 5),
        top_k_per_group(counts("peak_hours", lf.hour_key("line")), ["report"], busiest, 5),
        top_k_per_group(counts("quiet_hours", lf.hour_key("line")), ["report"], [F.asc("n"), F.asc("key")], 5),
        counts("status_counts", lf.status("line")).withColumn("pos", F.row_number().over(every_status)),
    ]
    out = ranked[0]
    for part in ranked[1:]:
        out = out.unionByName(part)
    day = lf.day_of_hour_key("key")
    hour = lf.hour_of_hour_key("key")
    line = (
        F.when(F.col("report").isin("top_urls", "top_hosts"), F.concat_ws(" ", "key", F.col("n").cast("string")))
        .when(F.col("report") == "status_counts", F.concat_ws(" - ", "key", F.col("n").cast("string")))
        .otherwise(F.concat(F.lit("Day : "), day, F.lit(" hour : "), hour))
    )
    return out.select("report", F.col("pos").cast("int"), line.alias("line"))


# ---------------------------------------------------------------- calendar profiles


def hour_of_day_profile(access_log: DataFrame) -> DataFrame:
    """Lines per logged hour of day (as written) and the number of days with traffic then."""
    counts = _split_hour_key(hour_key_counts(access_log))
    return counts.groupBy("hour").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("days"))


def logged_date(day: str = "day"):
    """A real calendar date from 'dd/Mon/yyyy' with an exact English month, else NULL."""
    parts = F.split(F.col(day), "/")
    month = F.element_at(
        F.create_map(*[x for i, m in enumerate(lf.MONTHS) for x in (F.lit(m), F.lit(i + 1))]),
        F.get(parts, 1),
    )
    return F.try_make_timestamp_ntz(
        F.get(parts, 2).try_cast("int"), month, F.get(parts, 0).try_cast("int"), F.lit(0), F.lit(0), F.lit(0)
    ).cast("date")


def day_of_week_profile(access_log: DataFrame) -> DataFrame:
    """Lines per ISO weekday (1 = Monday) of the logged local date, and the dates seen."""
    days = count_by(
        access_log.select(lf.day_of_hour_key(lf.hour_key("line")).alias("day")).where(
            F.col("day").isNotNull()
        ),
        "day",
    )
    dated = days.select(logged_date("day").alias("date"), "n").where(F.col("date").isNotNull())
    weekday = ((F.dayofweek("date") + 5) % 7 + 1).cast("int")
    return dated.groupBy(weekday.alias("weekday")).agg(
        F.sum("n").alias("n"), F.countDistinct("date").alias("dates")
    )


def daily_status_counts(access_log: DataFrame) -> DataFrame:
    """Lines per logged day and status."""
    df = access_log.select(
        lf.day_of_hour_key(lf.hour_key("line")).alias("day"), lf.status("line").alias("status")
    ).where(F.col("day").isNotNull() & F.col("status").isNotNull())
    return count_by(df, "day", "status")


def error_rate_by_hour(access_log: DataFrame) -> DataFrame:
    """Requests, client and server errors and the error share per logged calendar hour."""
    df = access_log.select(lf.hour_key("line").alias("hour_key"), lf.status("line").alias("status"))
    df = df.where(F.col("hour_key").isNotNull() & F.col("status").isNotNull())
    agg = df.groupBy("hour_key").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("status") >= 400, 1)).alias("errors"),
        F.count(F.when(F.col("status") >= 500, 1)).alias("server_errors"),
    )
    return agg.select(
        lf.day_of_hour_key("hour_key").alias("day"),
        lf.hour_of_hour_key("hour_key").alias("hour"),
        "requests", "errors", "server_errors",
        (F.col("errors") / F.col("requests")).cast("double").alias("error_share"),
    )


def bytes_by_url(access_log: DataFrame) -> DataFrame:
    """Requests, total and largest response size per URL path ('-' and odd sizes are 0)."""
    size = lf.size_text("line")
    df = access_log.select(
        lf.url("line").alias("url"),
        size.alias("size_text"),
    ).where(F.col("url").isNotNull() & F.col("size_text").isNotNull())
    value = F.coalesce(
        F.when(F.col("size_text").rlike(r"^[0-9]+$"), F.col("size_text").try_cast("bigint")),
        F.lit(0).cast("bigint"),
    )
    return df.groupBy("url").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(value).alias("bytes"),
        F.max(value).alias("max_bytes"),
    )


def referrer_hosts(access_log: DataFrame) -> DataFrame:
    """Requests per referring site, from Combined Log Format lines with an absolute referrer.

    ``requests`` counts every such line (repeated rows included); ``urls`` the
    distinct URL paths those lines asked for.
    """
    df = access_log.select(
        lf.referrer_host(lf.referrer("line")).alias("referrer_host"),
        F.nullif(lf.url_of_request(lf.combined_request("line")), F.lit("")).alias("url"),
    ).where(F.col("referrer_host").isNotNull())
    return df.groupBy("referrer_host").agg(
        F.count(F.lit(1)).alias("requests"), F.countDistinct("url").alias("urls")
    )


#: File types by the end of the path; anything else is 'other'.
FILE_TYPES = {"html": r"(/|\.html?)$", "images": r"\.(gif|jpe?g|png|ico)$", "scripts": r"\.js$", "cgi": r"\.cgi$"}


def status_by_url_class(access_log: DataFrame) -> DataFrame:
    """Responses per file type of the requested path and status class ('2xx'), query strings left out."""
    path = F.lower(F.regexp_extract(lf.request("line"), "/[^ ?#]*", 0))
    file_type = F.coalesce(*[F.when(path.rlike(ending), name) for name, ending in FILE_TYPES.items()], F.lit("other"))
    status_class = F.concat(F.substring(F.lpad(lf.status("line").cast("string"), 3, "0"), 1, 1), F.lit("xx"))
    rows = access_log.where(lf.request("line").isNotNull() & lf.status("line").isNotNull())
    return count_by(rows.select(file_type.alias("file_type"), status_class.alias("status_class")), "file_type", "status_class")


# ---------------------------------------------------------------- rollups


def url_directory_rollup(access_log: DataFrame) -> DataFrame:
    """Lines under every directory prefix of the URL paths, plus a grand total row.

    URLs are counted first; only the distinct paths are expanded into their
    directory prefixes, so the expansion never touches the raw rows.
    """
    counts = url_counts(access_log.select("line"))
    parts = F.split(F.col("url"), "/")
    dirs = counts.where(F.size(parts) > 1).select(
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.size(parts) - 1),
                lambda i: F.struct(
                    F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/")).alias("directory"),
                    i.alias("depth"),
                ),
            )
        ).alias("d"),
        "n",
    )
    per_dir = dirs.groupBy(F.col("d.directory").alias("directory"), F.col("d.depth").alias("depth")).agg(
        F.sum("n").alias("n")
    )
    total = counts.agg(F.sum("n").alias("n")).select(
        F.lit(None).cast("string").alias("directory"), F.lit(0).alias("depth"),
        F.coalesce(F.col("n"), F.lit(0).cast("bigint")).alias("n"),
    )
    return per_dir.select("directory", F.col("depth").cast("int"), "n").unionByName(total)


def status_class_by_day_cube(access_log: DataFrame) -> DataFrame:
    """Lines by logged day and status class with every subtotal and the grand total.

    The cube expands the small (day, status) counts, not the raw rows.
    """
    base = daily_status_counts(access_log).select(
        "day",
        F.concat(F.substring(F.lpad(F.col("status").cast("string"), 3, "0"), 1, 1), F.lit("xx")).alias(
            "status_class"
        ),
        "n",
    )
    return base.cube("day", "status_class").agg(F.sum("n").alias("n"))
