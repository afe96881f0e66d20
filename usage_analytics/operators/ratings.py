"""Ratings and item catalog: parsing, rejects, profiles for a new user, upserts and statistics.

Parsing is a projection; everything else is an aggregate keyed by user, item
or (user, item). Per-pair "latest rating" uses a max over a struct, which
Spark combines map-side, so heavy raters and popular items never form a hot
partition. One-row values (the next user id, totals) enter other plans as
scalar subqueries rather than cross joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usage_analytics.functions import logfields as lf
from usage_analytics.functions import ratings as rf
from usage_analytics.functions.parsing import with_parsed
from usage_analytics.operators.ranking import numbered, top_k

POSITION = ["source_file", "line_no"]
RATING_COLUMNS = ["user_id", "item_id", "rating"]
#: Unix seconds of the years 1 to 9999; times outside are no times.
SECONDS = (-62_135_596_800, 253_402_300_799)


def parse_ratings(rating_lines: DataFrame) -> DataFrame:
    """Add parsed fields: field_count, user_id, item_id, rating and rated_at (whole Unix seconds)."""
    parts = F.col("parts")
    parsed = with_parsed(
        rating_lines.withColumn("parts", rf.fields("line")),
        field_count=F.size(parts),
        user_id=rf.parse_int(rf.field(parts, 1)),
        item_id=rf.parse_int(rf.field(parts, 2)),
        rating=rf.parse_float(rf.field(parts, 3)),
    )
    seconds = rf.parse_long(rf.field(parts, 4))
    return parsed.withColumn("rated_at", F.timestamp_seconds(F.when(seconds.between(*SECONDS), seconds))).drop("parts")


def _well_formed() -> Column:
    return (
        (F.col("field_count") == 4)
        & F.col("user_id").isNotNull()
        & F.col("item_id").isNotNull()
        & F.col("rating").isNotNull()
    )


def _good(rows: DataFrame, ok: Column, on_error: str) -> DataFrame:
    """The well-formed rows; with ``on_error='fail'`` the job ends at the first other one."""
    if on_error == "drop":
        return rows.where(ok)
    if on_error == "fail":
        bad = F.raise_error(F.concat(F.lit("malformed line: "), F.col("line"))).cast("boolean")
        return rows.where(F.when(ok, True).otherwise(bad))
    raise ValueError("on_error must be 'drop' or 'fail'")


def load_ratings(rating_lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Typed ratings of every well-formed line; repeated rows and pairs kept, no range check."""
    return _good(parse_ratings(rating_lines), _well_formed(), on_error).select(*RATING_COLUMNS)


def rating_rejects(rating_lines: DataFrame) -> DataFrame:
    """Malformed rating lines with the reason: 'field_count', or each field that does not parse."""
    parsed = parse_ratings(rating_lines)
    reasons = F.when(F.col("field_count") != 4, F.array(F.lit("field_count"))).otherwise(
        F.filter(
            F.array(
                F.when(F.col("user_id").isNull(), F.lit("user_id")),
                F.when(F.col("item_id").isNull(), F.lit("item_id")),
                F.when(F.col("rating").isNull(), F.lit("rating")),
            ),
            lambda r: r.isNotNull(),
        )
    )
    return parsed.select(F.col("line").alias("value"), F.explode(reasons).alias("field"))


def ingested_ratings(rating_lines: DataFrame, distinct: bool = True) -> DataFrame:
    """Well-formed rows with their rating time, one per file position (with ``distinct``)."""
    rows = rating_lines.select(*POSITION, "line")
    if distinct:
        rows = rows.distinct()
    return parse_ratings(rows).where(_well_formed()).select(*POSITION, *RATING_COLUMNS, "rated_at")


# ---------------------------------------------------------------- catalog


def parse_items(item_lines: DataFrame) -> DataFrame:
    """Add field_count, item_id, title (field 2 as written) and genres (field 3 split at '|')."""
    parts = rf.fields("line")
    return item_lines.select(
        "*",
        F.size(parts).alias("field_count"),
        rf.parse_int(rf.field(parts, 1)).alias("item_id"),
        rf.field(parts, 2).alias("title"),
        F.filter(F.split(F.coalesce(rf.field(parts, 3), F.lit("")), r"\|", -1), lambda g: g != "").alias("genres"),
    )


def _item_ok() -> Column:
    return (F.col("field_count") >= 2) & F.col("item_id").isNotNull()


def load_items(item_lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """One title per item id: the greatest of its catalog lines' titles."""
    items = _good(parse_items(item_lines), _item_ok(), on_error)
    return items.groupBy("item_id").agg(F.max("title").alias("title"))


def item_rejects(item_lines: DataFrame) -> DataFrame:
    """Catalog lines that give no item: too few fields or a non-integer id."""
    items = parse_items(item_lines)
    reason = F.when(F.col("field_count") < 2, F.lit("field_count")).otherwise(F.lit("item_id"))
    return items.where(~_item_ok()).select(F.col("line").alias("value"), reason.alias("field"))


def item_genres(item_lines: DataFrame) -> DataFrame:
    """Distinct (item_id, genre) pairs over all well-formed catalog lines."""
    items = parse_items(item_lines).where(_item_ok())
    return items.select("item_id", F.explode("genres").alias("genre")).distinct()


# ---------------------------------------------------------------- the new user


def next_user_id(ratings: DataFrame) -> DataFrame:
    """One row with the largest user id plus one; the job fails when there are no ratings."""
    top = ratings.agg(F.max("user_id").alias("m"))
    missing = F.raise_error(F.lit("no ratings to derive the new user id from")).cast("int")
    return top.select(F.coalesce((F.col("m") + 1).cast("int"), missing).alias("user_id"))


def _new_id(ratings: DataFrame) -> Column:
    return ratings.agg((F.max("user_id") + 1).cast("int")).scalar()


def given_profile(new_user_ratings: DataFrame, ratings: DataFrame) -> DataFrame:
    """The supplied (item_id, rating) pairs as rating rows of the new user."""
    profile = new_user_ratings.select(
        _new_id(ratings).alias("user_id"),
        F.col("item_id").cast("int").alias("item_id"),
        F.col("rating").cast("float").alias("rating"),
    )
    return profile.where(F.col("user_id").isNotNull())


def sample_ratings(ratings: DataFrame, fraction: float = 0.0001, seed: int = 42) -> DataFrame:
    """Rating rows kept when their reproducible draw u('pick') is below ``fraction``.

    Repeats of one (user, item) pair share the draw; the result does not
    depend on partitioning.
    """
    return ratings.where(rf.uniform(seed, "pick", "user_id", "item_id") < F.lit(fraction))


def sample_k_ratings(ratings: DataFrame, k: int = 100, seed: int = 42) -> DataFrame:
    """The k rating rows with the smallest draw u('pick'), ties by user, item and rating; all rows if there are fewer.

    Every task sends its own k best rows, so the sample doesn't depend on how the rows are spread.
    """
    draw = rf.uniform(seed, "pick", "user_id", "item_id")
    return top_k(ratings.select(*RATING_COLUMNS), k, [draw, F.col("user_id"), F.col("item_id"), F.col("rating")])


def sampled_profile(ratings: DataFrame, fraction: float = 0.0001, seed: int = 42) -> DataFrame:
    """The sampled items under the new user id, rated max(1, floor(5 u('rate'))): 1-4 stars, never 5."""
    sample = sample_ratings(ratings, fraction, seed)
    stars = F.greatest(F.lit(1), F.floor(F.lit(5) * rf.uniform(seed, "rate", "user_id", "item_id")))
    profile = sample.select(
        _new_id(ratings).alias("user_id"), "item_id", stars.cast("float").alias("rating")
    )
    return profile.where(F.col("user_id").isNotNull())


def add_profile(ratings: DataFrame, profile: DataFrame) -> DataFrame:
    """All ratings followed by the profile rows (UNION ALL)."""
    return ratings.select(*RATING_COLUMNS).unionByName(profile.select(*RATING_COLUMNS))


def attach_titles(rows: DataFrame, items: DataFrame) -> DataFrame:
    """Left lookup of the catalog title by item_id; NULL where the catalog lacks the id."""
    return rows.join(items.select("item_id", "title"), "item_id", "left")


# ---------------------------------------------------------------- upsert and statistics


def latest_ratings(rows: DataFrame) -> DataFrame:
    """Each (user, item) pair's latest rating and how many distinct rows it had.

    Latest = greatest rated_at (NULL below any time), then greatest
    source_file, then greatest line_no. ``rows`` are distinct file positions
    with user_id, item_id, rating and rated_at.
    """
    key = F.struct(
        F.col("rated_at").isNotNull().alias("timed"),
        F.coalesce(F.col("rated_at"), F.timestamp_seconds(F.lit(0))).alias("t"),
        "source_file", "line_no", "rating", "rated_at",
    )
    latest = rows.groupBy("user_id", "item_id").agg(
        F.max(key).alias("k"), F.count(F.lit(1)).alias("ratings_seen")
    )
    return latest.select(
        "user_id", "item_id", F.col("k.rating").alias("rating"), F.col("k.rated_at").alias("rated_at"),
        "ratings_seen",
    )


def item_rating_stats(latest: DataFrame) -> DataFrame:
    """Raters, mean, lowest and highest rating per item."""
    return latest.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("raters"),
        F.avg("rating").cast("double").alias("mean_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


def user_rating_stats(latest: DataFrame) -> DataFrame:
    """Items rated, mean rating and first and last rating time per user."""
    return latest.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.avg("rating").cast("double").alias("mean_rating"),
        F.min("rated_at").alias("first_at"),
        F.max("rated_at").alias("last_at"),
    )


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per distinct rating value and their share of all rows."""
    counts = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    return counts.select("rating", "n", (F.col("n") / total).cast("double").alias("share"))


def genre_rating_stats(latest: DataFrame, genres: DataFrame) -> DataFrame:
    """Ratings, distinct raters and mean rating per genre (a rating counts once per genre)."""
    joined = latest.select("user_id", "item_id", "rating").join(genres, "item_id")
    return joined.groupBy("genre").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.countDistinct("user_id").alias("raters"),
        F.avg("rating").cast("double").alias("mean_rating"),
    )


def popular_items(latest: DataFrame, items: DataFrame, k: int = 100) -> DataFrame:
    """The k items with the most raters (ties by id) with titles, numbered 1..k."""
    order = [F.desc("raters"), F.asc("item_id")]
    best = top_k(item_rating_stats(latest).select("item_id", "raters"), k, order)
    titled = attach_titles(best, items)
    return numbered(titled, order).select(F.col("pos").cast("int"), "item_id", "title", "raters")


def monthly_rating_counts(rows: DataFrame) -> DataFrame:
    """Ratings, users, mean rating and late-filed rows per UTC calendar month of rating time.

    A row is late when its feed file's 'YYYY-MM' is after the month it was rated in.
    """
    month = F.trunc(lf.utc_date("rated_at"), "month")
    file_month = F.regexp_extract(F.col("source_file"), r"([0-9]{4}-[0-9]{2})\.dat$", 1)
    timed = rows.where(F.col("rated_at").isNotNull()).select(
        month.alias("month"), "user_id", "rating", file_month.alias("file_month")
    )
    return timed.groupBy("month").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.countDistinct("user_id").alias("users"),
        F.avg("rating").cast("double").alias("mean_rating"),
        F.count(F.when(F.col("file_month") > F.date_format("month", "yyyy-MM"), 1)).alias("late"),
    )


def ratings_split(ratings: DataFrame, seed: int = 42, train_fraction: float = 0.8) -> DataFrame:
    """Label every row 'train' or 'test' by its pair's draw u('split'); a pair never straddles."""
    u = rf.uniform(seed, "split", "user_id", "item_id")
    return ratings.select(*RATING_COLUMNS, F.when(u < train_fraction, "train").otherwise("test").alias("part"))


def popularity_recommend(
    latest: DataFrame, items: DataFrame, new_user_ratings: DataFrame, ratings: DataFrame, k: int = 20
) -> DataFrame:
    """The k most widely rated items the new user has not rated, with titles."""
    stats = item_rating_stats(latest).select("item_id", "raters")
    seen = new_user_ratings.select(F.col("item_id").cast("int").alias("item_id"))
    order = [F.desc("raters"), F.asc("item_id")]
    best = top_k(stats.join(seen, "item_id", "left_anti"), k, order)
    ranked = numbered(attach_titles(best, items), order, "rank")
    return ranked.select(
        _new_id(ratings).alias("user_id"), F.col("rank").cast("int"), "item_id", "title", "raters"
    )


def rating_time_decay_stats(latest: DataFrame, half_life_days: float = 365.0) -> DataFrame:
    """Mean rating per item in which a rating counts half for every ``half_life_days`` before the item's newest."""
    timed = latest.where(F.col("rated_at").isNotNull())
    newest = timed.groupBy("item_id").agg(F.max("rated_at").alias("last_rated_at"))
    age = (F.unix_micros("last_rated_at") - F.unix_micros("rated_at")) / F.lit(86_400e6)
    weighted = timed.join(newest, "item_id").withColumn("weight", F.pow(F.lit(2.0), -age / F.lit(half_life_days)))
    return weighted.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.max("last_rated_at").alias("last_rated_at"),
        (F.sum(F.col("weight") * F.col("rating")) / F.sum("weight")).alias("decayed_mean"),
    )
