"""Rating and catalog jobs over ``rating_lines``, ``item_lines`` and ``new_user_ratings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from usage_analytics.operators import ratings as r
from usage_analytics.operators import similarity
from usage_analytics.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_lines")


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.load_ratings(_lines(spark, data_dir))


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.load_items(read_table(spark, data_dir, "item_lines"))


def _new_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "new_user_ratings")


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.latest_ratings(r.ingested_ratings(_lines(spark, data_dir)))


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ratings(spark, data_dir)


def rating_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.rating_rejects(_lines(spark, data_dir))


def load_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return _items(spark, data_dir)


def item_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.item_rejects(read_table(spark, data_dir, "item_lines"))


def next_user_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.next_user_id(_ratings(spark, data_dir))


def given_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.given_profile(_new_user(spark, data_dir), _ratings(spark, data_dir))


def sample_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.sample_ratings(_ratings(spark, data_dir))


def sample_k_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.sample_k_ratings(_ratings(spark, data_dir))


def sampled_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sampled profile (fraction 0.0001, seed 42); fails when the sample is empty."""
    profile = r.sampled_profile(_ratings(spark, data_dir))
    if profile.isEmpty():
        raise ValueError("the sampled profile is empty: raise the sampling fraction")
    return profile


def add_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = _ratings(spark, data_dir)
    return r.add_profile(ratings, r.given_profile(_new_user(spark, data_dir), ratings))


def attach_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    profile = r.given_profile(_new_user(spark, data_dir), _ratings(spark, data_dir))
    return r.attach_titles(profile, _items(spark, data_dir)).select("user_id", "item_id", "rating", "title")


def rating_time_decay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.rating_time_decay_stats(_latest(spark, data_dir))


def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.item_rating_stats(_latest(spark, data_dir))


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.user_rating_stats(_latest(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.rating_histogram(_ratings(spark, data_dir))


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    genres = r.item_genres(read_table(spark, data_dir, "item_lines"))
    return r.genre_rating_stats(_latest(spark, data_dir), genres)


def popular_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.popular_items(_latest(spark, data_dir), _items(spark, data_dir))


def monthly_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.monthly_rating_counts(r.ingested_ratings(_lines(spark, data_dir)))


def ratings_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.ratings_split(_ratings(spark, data_dir))


def popularity_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.popularity_recommend(
        _latest(spark, data_dir), _items(spark, data_dir), _new_user(spark, data_dir), _ratings(spark, data_dir)
    )


def item_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.item_cooccurrence(_latest(spark, data_dir))


def approx_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.approx_similar_items(_latest(spark, data_dir))
