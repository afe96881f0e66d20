"""Factor-model jobs: fitting, recommendations for a new user, all-user scoring and evaluation."""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usage_analytics.operators import ratings as r
from usage_analytics.operators import recommend as rec
from usage_analytics.session import fresh_dir, stored
from usage_analytics.sources.tables import read_table


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.load_ratings(read_table(spark, data_dir, "rating_lines"))


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.load_items(read_table(spark, data_dir, "item_lines"))


def _written_factors(model: ALSModel) -> DataFrame:
    """Factors in the shared checkpoint folder: scoring reads them more than once, and nothing stays cached."""
    return rec.factors(model).checkpoint()


def fit_explicit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explicit factors (rank 15, 10 iterations, regularisation 0.01) as (side, id, features)."""
    return rec.factors(rec.fit(_ratings(spark, data_dir)))


def fit_implicit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implicit-feedback factors (rank 8, 10 iterations, regularisation 0.01, alpha 1.0)."""
    return rec.factors(rec.fit(_ratings(spark, data_dir), implicit=True))


def recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty best items of every rated user from the explicit model, rated items allowed."""
    ratings = _ratings(spark, data_dir)
    model_factors = _written_factors(rec.fit(ratings))
    return rec.recommend(model_factors, ratings.select("user_id"), k=20)


def _new_user_recommendations(ratings: DataFrame, profile: DataFrame, items: DataFrame, implicit: bool) -> DataFrame:
    """Fit on ratings plus the profile and rank items for the profile's user.

    ``ratings`` is cached while the profile is derived and the model fitted,
    then released.
    """
    try:
        model = rec.fit(r.add_profile(ratings, profile), implicit=implicit)
    finally:
        ratings.unpersist()
    model_factors = _written_factors(model)
    top = rec.recommend(model_factors, profile.select("user_id").distinct(), k=20)
    titled = r.attach_titles(top, items)
    return titled.select("user_id", "rank", "item_id", "title", "score")


def recommend_explicit(spark: SparkSession, data_dir: str, fraction: float = 0.0001, seed: int = 42) -> DataFrame:
    """A new user with a sampled, randomly rated profile; their twenty best items with titles.

    Fails before training when the sample is empty.
    """
    ratings = _ratings(spark, data_dir).persist()
    # The profile is small and reused; a reliable checkpoint computes it once.
    profile = r.sampled_profile(ratings, fraction, seed).checkpoint(eager=True)
    if profile.isEmpty():
        ratings.unpersist()
        raise ValueError("the sampled profile is empty: raise the sampling fraction")
    return _new_user_recommendations(ratings, profile, _items(spark, data_dir), False)


def recommend_implicit(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new user with the ten given ratings; their twenty best items from implicit factors."""
    ratings = _ratings(spark, data_dir).persist()
    profile = r.given_profile(read_table(spark, data_dir, "new_user_ratings"), ratings).checkpoint(eager=True)
    if profile.isEmpty():
        ratings.unpersist()
        raise ValueError("no ratings to derive the new user id from")
    return _new_user_recommendations(ratings, profile, _items(spark, data_dir), True)


def write_item_factors(ratings: DataFrame, out_path: str) -> None:
    """Fit implicit factors and store those of the items in a new folder, to serve new users from."""
    items = rec.factors(rec.fit(ratings, implicit=True)).where("side = 'item'")
    items.select("id", "features").write.parquet(out_path)


def serve_new_user(item_factors: DataFrame, profile: DataFrame, items: DataFrame) -> DataFrame:
    """Twenty titles for the user of ``profile``, from stored item factors and without a new fit."""
    user = rec.solve_user(item_factors, profile)
    if user is None:
        return profile.sparkSession.createDataFrame([], "user_id int, rank int, item_id int, title string, score float")
    titled = r.attach_titles(rec.recommend_from(item_factors, user), items)
    return titled.select(profile.select(F.max("user_id")).scalar().alias("user_id"), "rank", "item_id", "title", "score")


def recommend_new_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty titles for a user who joins after training."""
    ratings = _ratings(spark, data_dir)
    stored = fresh_dir(spark, "item-factors")
    write_item_factors(ratings, stored)
    profile = r.given_profile(read_table(spark, data_dir, "new_user_ratings"), ratings).checkpoint()
    return serve_new_user(spark.read.schema("id int, features array<float>").parquet(stored), profile, _items(spark, data_dir))


def recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unrated items for every user from the explicit model."""
    ratings = _ratings(spark, data_dir)
    model_factors = _written_factors(rec.fit(ratings))
    return rec.recommend_all_users(model_factors, ratings, k=10)


def recommend_users_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best users for every item from the explicit model."""
    model_factors = _written_factors(rec.fit(_ratings(spark, data_dir)))
    return rec.recommend_users_for_items(model_factors, k=10)


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most cosine-similar items of every item, from explicit item factors."""
    model_factors = _written_factors(rec.fit(_ratings(spark, data_dir)))
    return rec.similar_items(model_factors, k=10)


def _written_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reproducible 80/20 split in the work folder: fitting and judging read it several times."""
    return stored(r.ratings_split(_ratings(spark, data_dir), seed=42, train_fraction=0.8), "ratings-split")


def als_holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explicit-model RMSE on the reproducible 20% test split, with the mean-rating baseline."""
    return rec.holdout_rmse(_written_split(spark, data_dir))


def recommendation_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out items found by twenty recommendations of the explicit model, the implicit one and plain popularity."""
    split = _written_split(spark, data_dir)
    train = split.where(F.col("part") == "train").select("user_id", "item_id", "rating")
    return rec.recommendation_quality(split, {
        "explicit": _written_factors(rec.fit(train)),
        "implicit": _written_factors(rec.fit(train, implicit=True)),
        "popularity": rec.popularity_factors(train),
    })


def als_rank_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-fold cross-validated RMSE over ranks (8, 15) and regularisation (0.01, 0.1)."""
    return rec.rank_search(_ratings(spark, data_dir))


def recommendation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both recommendation jobs as text lines: 'Movie Id : <item_id> -> <title>', by rank."""
    line = F.concat(F.lit("Movie Id : "), F.col("item_id").cast("string"), F.lit(" -> "), F.coalesce("title", F.lit("")))
    reports = [
        job(spark, data_dir).select(F.lit(job.__name__).alias("report"), F.col("rank").alias("pos"), line.alias("line"))
        for job in (recommend_explicit, recommend_implicit)
    ]
    return reports[0].union(reports[1])
