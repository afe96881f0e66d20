"""Matrix factorisation (``pyspark.ml`` ALS) and blocked top-k scoring of its factors.

Training is Spark's distributed block ALS. Scoring many users against many
items is a product of two factor matrices; it is done block against block:
factors are hashed into blocks, every (left block, right block) pair meets in
one grouped task (an equi-join on the block ids, never a cartesian product of
rows), the task multiplies the two small matrices with NumPy in bounded
chunks and keeps its k best per row, and a final per-row top-k merges the
candidates of all blocks. Inside a task the right side is taken by falling
vector length: no product exceeds the product of the lengths, so a row is done
as soon as that bound is below its k-th score. Already-rated pairs are masked inside the task, so
excluding them needs no cap on candidates.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usage_analytics.functions import ratings as rf
from usage_analytics.operators.ranking import numbered, top_k, top_k_per_group
from usage_analytics.session import stored

EXPLICIT = {"rank": 15, "maxIter": 10, "regParam": 0.01}
IMPLICIT = {"rank": 8, "maxIter": 10, "regParam": 0.01, "alpha": 1.0}
#: Ratings in one of the blocks that training cuts the matrix into; a block is held by one task.
RATINGS_PER_BLOCK = 5_000_000
#: Factor rows of a scoring task: few on the left, so that many tasks share the work, and on the right,
#: which is copied to every left block, as many as a task can hold.
LEFT_ROWS, RIGHT_ROWS = 4096, 131_072
#: Right rows scored at a time.
STRETCH = 512


def als(implicit: bool = False, seed: int = 42, num_blocks: int | None = None, **params) -> ALS:
    """An ALS estimator with every setting explicit (Python defaults differ from the classic ones)."""
    settings = dict(IMPLICIT if implicit else EXPLICIT)
    settings.update(params)
    estimator = ALS(
        userCol="user_id", itemCol="item_id", ratingCol="rating", implicitPrefs=implicit,
        nonnegative=False, seed=seed, coldStartStrategy="nan", **settings,
    )
    if num_blocks:
        estimator = estimator.setNumUserBlocks(num_blocks).setNumItemBlocks(num_blocks)
    return estimator


def training_blocks(ratings: DataFrame) -> int:
    """Number of blocks so that one holds at most RATINGS_PER_BLOCK ratings."""
    return max(10, math.ceil(ratings.count() / RATINGS_PER_BLOCK))


def fit(ratings: DataFrame, implicit: bool = False, seed: int = 42, **params) -> ALSModel:
    """Fit explicit (stars) or implicit (confidence 1 + alpha |r|) factors; every row is an observation."""
    rows = ratings.select(
        F.col("user_id").cast("int"), F.col("item_id").cast("int"), F.col("rating").cast("float")
    )
    if "num_blocks" not in params:
        params["num_blocks"] = training_blocks(rows)
    return als(implicit, seed, **params).fit(rows)


def factors(model: ALSModel) -> DataFrame:
    """User and item factors as rows of (side, id, features)."""
    users = model.userFactors.select(F.lit("user").alias("side"), F.col("id").cast("int"), "features")
    items = model.itemFactors.select(F.lit("item").alias("side"), F.col("id").cast("int"), "features")
    return users.unionByName(items).select(
        "side", "id", F.col("features").cast("array<float>").alias("features")
    )


# ---------------------------------------------------------------- blocked top-k scoring

_FACTOR_ROWS = T.StructType(
    [
        T.StructField("lb", T.IntegerType()),
        T.StructField("rb", T.IntegerType()),
        T.StructField("side", T.StringType()),
        T.StructField("id", T.IntegerType()),
        T.StructField("features", T.ArrayType(T.FloatType())),
    ]
)
_SCORED = T.StructType(
    [
        T.StructField("left_id", T.IntegerType()),
        T.StructField("right_id", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
    ]
)


def _block(col: str, n: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(n)).cast("int")


def best_matches(
    left: np.ndarray, right: np.ndarray, right_ids: np.ndarray, k: int, masked: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Row, right id and product of each left row's k best right rows, and how many products were computed.

    ``masked`` has the left and right places of pairs that don't count. Equal products go to the smaller id.
    """
    length = np.linalg.norm(right, axis=1)
    order = np.argsort(-length, kind="stable")
    right, right_ids, length = right[order], right_ids[order], length[order]
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    mask_row, mask_col = masked[0], place[masked[1]]
    # Rounding can lift a product a little above the bound.
    reach = np.linalg.norm(left, axis=1) * (1 + 1e-9)
    last = np.full(len(left), -np.inf)
    rows, ids, scores, computed = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0), 0
    for low in range(0, len(right), STRETCH):
        active = np.flatnonzero(reach * length[low] >= last)
        if not len(active):
            break
        products = left[active] @ right[low:low + STRETCH].T
        computed += products.size
        inside = (mask_col >= low) & (mask_col < low + STRETCH)
        where = np.searchsorted(active, mask_row[inside])
        known = np.append(active, -1)[where] == mask_row[inside]
        products[where[known], mask_col[inside][known] - low] = -np.inf
        row, col = np.nonzero((products >= last[active][:, None]) & (products > -np.inf))
        rows, ids, scores = np.append(rows, active[row]), np.append(ids, right_ids[low + col]), np.append(scores, products[row, col])
        order = np.lexsort((ids, -scores, rows))
        rows, ids, scores = rows[order], ids[order], scores[order]
        number = np.arange(len(rows)) - np.searchsorted(rows, rows)
        rows, ids, scores, number = (a[number < k] for a in (rows, ids, scores, number))
        last[rows[number == k - 1]] = scores[number == k - 1]
    return rows, ids, scores, computed


def _score_blocks(k: int, exclude_self: bool, chunk: int):
    def run(key, frames: pd.DataFrame, masked: pd.DataFrame) -> pd.DataFrame:
        left, right = frames[frames["side"] == "L"], frames[frames["side"] == "R"]
        out = [pd.DataFrame({"left_id": [], "right_id": [], "score": []})]
        if not left.empty and not right.empty:
            left_ids, right_ids = left["id"].to_numpy(dtype=np.int64), right["id"].to_numpy(dtype=np.int64)
            matrix = np.vstack(right["features"].to_numpy()).astype(np.float64)
            pairs = masked[["left_id", "right_id"]]
            if exclude_self:
                pairs = pd.concat([pairs, pd.DataFrame({"left_id": left_ids, "right_id": left_ids})])
            # Places of the masked pairs, by row.
            row = pd.Index(left_ids).get_indexer(pairs["left_id"].to_numpy(dtype=np.int64))
            col = pd.Index(right_ids).get_indexer(pairs["right_id"].to_numpy(dtype=np.int64))
            order = np.argsort(row, kind="stable")
            order = order[(row[order] >= 0) & (col[order] >= 0)]
            row, col = row[order], col[order]
            for start in range(0, len(left_ids), chunk):
                part = np.vstack(left["features"].iloc[start:start + chunk].to_numpy()).astype(np.float64)
                low, high = np.searchsorted(row, [start, start + chunk])
                found, ids, scores, _ = best_matches(part, matrix, right_ids, k, (row[low:high] - start, col[low:high]))
                out.append(pd.DataFrame({"left_id": left_ids[start + found], "right_id": ids, "score": scores}))
        return pd.concat(out[1:] or out, ignore_index=True)

    return run


def blocked_top_k(
    left: DataFrame,
    right: DataFrame,
    k: int,
    exclude_pairs: DataFrame | None = None,
    exclude_self: bool = False,
    blocks: int = 8,
    chunk: int = 2048,
    right_blocks: int | None = None,
) -> DataFrame:
    """For every left row, the k right rows with the largest dot product.

    ``left`` and ``right`` have (id INT, features ARRAY<FLOAT>). Returns
    (left_id, rank, right_id, score) with rank 1..k by score descending, ties
    by right_id ascending. ``exclude_pairs`` (left_id, right_id) are never
    returned; ``exclude_self`` drops right_id == left_id. The left side is cut
    into ``blocks`` hash blocks and the right side into ``right_blocks``
    (default: the same); each left row is copied to every right block and
    vice versa, so choose more blocks for the larger side.
    """
    lblocks, rblocks = blocks, right_blocks or blocks
    lrows = left.select(
        _block("id", lblocks).alias("lb"), F.explode(F.sequence(F.lit(0), F.lit(rblocks - 1))).alias("rb"),
        F.lit("L").alias("side"), "id", "features",
    )
    rrows = right.select(
        F.explode(F.sequence(F.lit(0), F.lit(lblocks - 1))).alias("lb"), _block("id", rblocks).alias("rb"),
        F.lit("R").alias("side"), "id", "features",
    )
    grouped = lrows.unionByName(rrows).groupBy("lb", "rb")
    if exclude_pairs is None:
        exclude_pairs = left.sparkSession.createDataFrame([], "left_id int, right_id int")
    masks = exclude_pairs.select(
        _block("left_id", lblocks).alias("lb"), _block("right_id", rblocks).alias("rb"),
        F.col("left_id").cast("int"), F.col("right_id").cast("int"),
    ).groupBy("lb", "rb")
    scored = grouped.cogroup(masks).applyInPandas(_score_blocks(k, exclude_self, chunk), _SCORED)
    ranked = top_k_per_group(scored, ["left_id"], [F.desc("score"), F.asc("right_id")], k, pos="rank")
    return ranked.select("left_id", F.col("rank").cast("int"), "right_id", "score")


def blocks_for(df: DataFrame, rows_per_block: int = LEFT_ROWS) -> int:
    """Number of hash blocks so that a block holds about ``rows_per_block`` factor rows."""
    return max(1, math.ceil(df.count() / rows_per_block))


def _side(model_factors: DataFrame, side: str) -> DataFrame:
    return model_factors.where(F.col("side") == side).select("id", "features")


def recommend(
    model_factors: DataFrame, users: DataFrame, k: int = 20, blocks: int | None = None
) -> DataFrame:
    """The k best items by dot product for each given user present in the model (rated items allowed)."""
    chosen = _side(model_factors, "user").join(users.select(F.col("user_id").cast("int").alias("id")).distinct(), "id")
    items = _side(model_factors, "item")
    top = blocked_top_k(chosen, items, k, blocks=blocks or blocks_for(chosen), right_blocks=blocks or blocks_for(items, RIGHT_ROWS))
    return top.select(
        F.col("left_id").alias("user_id"), "rank", F.col("right_id").alias("item_id"),
        F.col("score").cast("float").alias("score"),
    )


def recommend_all_users(
    model_factors: DataFrame, ratings: DataFrame, k: int = 10, blocks: int | None = None
) -> DataFrame:
    """The k best items each user has not rated."""
    users, items = _side(model_factors, "user"), _side(model_factors, "item")
    rated = ratings.select(F.col("user_id").alias("left_id"), F.col("item_id").alias("right_id")).distinct()
    top = blocked_top_k(
        users, items, k, exclude_pairs=rated, blocks=blocks or blocks_for(users), right_blocks=blocks or blocks_for(items, RIGHT_ROWS)
    )
    return top.select(
        F.col("left_id").alias("user_id"), "rank", F.col("right_id").alias("item_id"),
        F.col("score").cast("float").alias("score"),
    )


def recommend_users_for_items(model_factors: DataFrame, k: int = 10, blocks: int | None = None) -> DataFrame:
    """The k users with the highest score for each item (raters included)."""
    users, items = _side(model_factors, "user"), _side(model_factors, "item")
    top = blocked_top_k(items, users, k, blocks=blocks or blocks_for(items), right_blocks=blocks or blocks_for(users, RIGHT_ROWS))
    return top.select(
        F.col("left_id").alias("item_id"), "rank", F.col("right_id").alias("user_id"),
        F.col("score").cast("float").alias("score"),
    )


def similar_items(model_factors: DataFrame, k: int = 10, blocks: int | None = None) -> DataFrame:
    """The k most cosine-similar other items of every item with a non-zero factor vector."""
    items = _side(model_factors, "item")
    norm = F.sqrt(F.aggregate(F.transform("features", lambda x: x.cast("double") * x), F.lit(0.0), lambda a, b: a + b))
    unit = items.select("id", norm.alias("norm"), "features").where(F.col("norm") > 0).select(
        "id", F.transform("features", lambda x: (x / F.col("norm")).cast("float")).alias("features")
    )
    top = blocked_top_k(unit, unit, k, exclude_self=True, blocks=blocks or blocks_for(unit), right_blocks=blocks or blocks_for(unit, RIGHT_ROWS))
    return top.select(
        F.col("left_id").alias("item_id"), "rank", F.col("right_id").alias("similar_id"),
        F.least(F.greatest(F.col("score"), F.lit(-1.0)), F.lit(1.0)).alias("similarity"),
    )


# ---------------------------------------------------------------- a new user without a new fit


def solve_user(items: DataFrame, profile: DataFrame, reg: float = IMPLICIT["regParam"], alpha: float = IMPLICIT["alpha"]) -> list[float] | None:
    """Factors of a user with the given item_id and rating rows that fit fixed implicit item factors best.

    They solve the same least squares as a step of training: every item counts once with preference
    0, and a rated one ``alpha`` |rating| more, with preference 1 if the rating is positive. All sums
    are taken in one aggregate; only the small equation system reaches the driver. None if no
    positively rated item is in the model. An item should be rated once; of several ratings one counts.
    """
    rated = profile.select(F.col("item_id").cast("int").alias("id"), F.col("rating").cast("double").alias("rating")).dropDuplicates(["id"])
    rows = items.join(rated, "id", "left").withColumn("more", alpha * F.abs(F.coalesce("rating", F.lit(0.0))))
    first = items.select(F.size("features")).first()
    if first is None:
        return None
    size = first[0]
    part = [F.col("features")[i].cast("double") for i in range(size)]
    liked = F.col("rating") > 0
    squares = [(i, j) for i in range(size) for j in range(i, size)]
    sums = rows.agg(
        F.count_if(liked), *[F.coalesce(F.sum(F.when(liked, (1 + F.col("more")) * part[i])), F.lit(0.0)) for i in range(size)],
        *[F.sum((1 + F.col("more")) * part[i] * part[j]) for i, j in squares],
    ).first()
    if not sums[0]:
        return None
    matrix = np.diag(np.full(size, reg * sums[0]))
    for (i, j), value in zip(squares, sums[1 + size:], strict=True):
        matrix[i, j] += value
        matrix[j, i] = matrix[i, j]
    return np.linalg.solve(matrix, np.array(sums[1:1 + size])).tolist()


def recommend_from(items: DataFrame, user: list[float], k: int = 20) -> DataFrame:
    """rank, item_id and score of the k items with the highest product with one user's factors."""
    products = F.zip_with("features", F.lit(user), lambda a, b: a.cast("double") * b)
    scored = items.select(F.col("id").alias("item_id"), F.aggregate(products, F.lit(0.0), lambda a, b: a + b).alias("score"))
    order = [F.desc("score"), F.asc("item_id")]
    best = numbered(top_k(scored, k, order), order, "rank")
    return best.select(F.col("rank").cast("int").alias("rank"), "item_id", F.col("score").cast("float").alias("score"))


# ---------------------------------------------------------------- evaluation


def holdout_rmse(split: DataFrame, implicit: bool = False, seed: int = 42, **params) -> DataFrame:
    """Fit on the 'train' rows; RMSE on the 'test' rows whose user and item were trained, and the mean baseline."""
    train = split.where(F.col("part") == "train").select("user_id", "item_id", "rating")
    test = split.where(F.col("part") == "test").select("user_id", "item_id", "rating")
    model = fit(train, implicit=implicit, seed=seed, **params)
    users = model.userFactors.select(F.col("id").alias("user_id"))
    items = model.itemFactors.select(F.col("id").alias("item_id"))
    known = test.join(users, "user_id", "left_semi").join(items, "item_id", "left_semi")
    mean = train.select(F.avg("rating")).scalar()
    scored = model.transform(known).select(
        F.col("rating").cast("double").alias("r"), F.col("prediction").cast("double").alias("p")
    )
    return scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg((F.col("r") - F.col("p")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.col("r") - mean) ** 2)).alias("baseline_rmse"),
    )


def popularity_factors(ratings: DataFrame) -> DataFrame:
    """Factors whose dot product is an item's number of distinct users, the same for every user.

    One 32-bit float doesn't hold large numbers exactly, so a second one has what the first one lacks.
    It is scaled up and its weight down, so that the lengths of the factors multiply to little more
    than the product, and scoring can stop soon after a user's best items.
    """
    pairs = ratings.select("user_id", "item_id").distinct()
    users = pairs.select(F.lit("user").alias("side"), F.col("user_id").alias("id"), F.array(F.lit(1.0), F.lit(1 / 256)).cast("array<float>").alias("features"))
    counts = pairs.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    near = F.col("n").cast("float").cast("double")
    parts = F.array(near, (F.col("n") - near) * 256).cast("array<float>")
    return users.distinct().union(counts.select(F.lit("item"), "item_id", parts))


def recommendation_quality(split: DataFrame, models: dict[str, DataFrame], k: int = 20) -> DataFrame:
    """Per model, given by its factors from the 'train' rows: how many 'test' items its k recommendations find.

    Only users with a train row and test items that occur in train rows count; precision and recall are means over them.
    """
    pairs = split.select("part", "user_id", "item_id").distinct()
    train = pairs.where(F.col("part") == "train").select("user_id", "item_id")
    test = pairs.where(F.col("part") == "test").select("user_id", "item_id")
    test = test.join(train.select("item_id"), "item_id", "left_semi").join(train.select("user_id"), "user_id", "left_semi")
    sizes = test.groupBy("user_id").agg(F.count(F.lit(1)).alias("wanted"))

    def judged(name: str, model_factors: DataFrame) -> DataFrame:
        found = recommend_all_users(model_factors, train, k).join(test, ["user_id", "item_id"], "left_semi")
        hits = found.groupBy("user_id").agg(F.count(F.lit(1)).alias("hits"))
        users = sizes.join(hits, "user_id", "left").select("wanted", F.coalesce("hits", F.lit(0)).alias("hits"))
        return users.agg(
            F.count(F.lit(1)).alias("users"), F.avg(F.col("hits") / k).alias("precision"), F.avg(F.col("hits") / F.col("wanted")).alias("recall")
        ).select(F.lit(name).alias("model"), "users", "precision", "recall")

    return reduce(DataFrame.union, [judged(name, model_factors) for name, model_factors in models.items()])


def rank_search(
    ratings: DataFrame,
    ranks: tuple[int, ...] = (8, 15),
    reg_params: tuple[float, ...] = (0.01, 0.1),
    folds: int = 3,
    seed: int = 42,
    max_iter: int = 10,
    num_blocks: int | None = None,
) -> DataFrame:
    """Cross-validated RMSE for every (rank, regParam); the best pair is flagged ``chosen``.

    Folds come from the reproducible per-pair draw u('fold'), so every rating
    of a (user, item) pair stays in one fold. The folds are written once and every fit reads
    its share of them, so no copy of the ratings is held in memory between fits.
    """
    from pyspark.ml.evaluation import RegressionEvaluator

    rows = stored(ratings.select(
        F.col("user_id").cast("int"), F.col("item_id").cast("int"), F.col("rating").cast("float"),
        F.floor(rf.uniform(seed, "fold", "user_id", "item_id") * folds).cast("int").alias("fold"),
    ), "folds")
    num_blocks = num_blocks or training_blocks(rows)
    estimator = ALS(
        userCol="user_id", itemCol="item_id", ratingCol="rating", maxIter=max_iter, seed=seed,
        coldStartStrategy="drop", nonnegative=False, numUserBlocks=num_blocks, numItemBlocks=num_blocks,
    )
    evaluator = RegressionEvaluator(metricName="rmse", labelCol="rating", predictionCol="prediction")

    def error(rank: int, reg_param: float, fold: int) -> float:
        model = estimator.copy({estimator.rank: rank, estimator.regParam: reg_param}).fit(rows.where(F.col("fold") != fold))
        return evaluator.evaluate(model.transform(rows.where(F.col("fold") == fold)))

    grid = [(rank, reg_param) for rank in ranks for reg_param in reg_params]
    errors = [float(np.mean([error(*pair, fold) for fold in range(folds)])) for pair in grid]
    best = int(np.argmin(errors))
    table = [(*pair, mean, i == best) for i, (pair, mean) in enumerate(zip(grid, errors, strict=True))]
    return ratings.sparkSession.createDataFrame(table, "rank int, reg_param double, cv_rmse double, chosen boolean")
