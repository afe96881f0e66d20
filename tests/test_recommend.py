"""Factor models and blocked top-k scoring."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import duck
from usage_analytics.operators import ratings as r
from usage_analytics.operators import recommend as rec
from usage_analytics.plans import ratings as ratings_plans
from usage_analytics.plans import recommend as plans
from usage_analytics.sources.tables import read_table


def _factors(spark, ids, dim, seed, ties=False):
    rng = np.random.default_rng(seed)
    mat = rng.normal(size=(len(ids), dim)).astype(np.float32)
    if ties:
        mat[1] = mat[0]
    return spark.createDataFrame(
        [(int(i), [float(x) for x in row]) for i, row in zip(ids, mat)], "id int, features array<float>"
    ), mat


def _brute(lmat, lids, rmat, rids, k, excluded=(), exclude_self=False):
    out = []
    scores = lmat.astype(np.float64) @ rmat.astype(np.float64).T
    for a, row in zip(lids, scores):
        cand = [(-s, b) for b, s in zip(rids, row) if (a, b) not in excluded and not (exclude_self and a == b)]
        cand.sort()
        out += [(a, rank + 1, b) for rank, (_, b) in enumerate(cand[:k])]
    return out


@pytest.mark.parametrize("blocks", [1, 3, 7])
def test_blocked_top_k_matches_brute_force(spark, blocks):
    lids, rids = list(range(40)), list(range(100, 190))
    left, lmat = _factors(spark, lids, 5, 1)
    right, rmat = _factors(spark, rids, 5, 2, ties=True)
    excluded = {(a, b) for a in lids for b in rids if (a * 7 + b) % 5 == 0}
    pairs = spark.createDataFrame(sorted(excluded), "left_id int, right_id int")
    got = rec.blocked_top_k(left, right, 6, exclude_pairs=pairs, blocks=blocks).orderBy("left_id", "rank").collect()
    assert [(g["left_id"], g["rank"], g["right_id"]) for g in got] == _brute(lmat, lids, rmat, rids, 6, excluded)


def test_blocked_top_k_self_exclusion_and_short_lists(spark):
    ids = [1, 2, 3]
    f, mat = _factors(spark, ids, 4, 3)
    got = rec.blocked_top_k(f, f, 10, exclude_self=True, blocks=2).orderBy("left_id", "rank").collect()
    assert [(g["left_id"], g["rank"], g["right_id"]) for g in got] == _brute(mat, ids, mat, ids, 10, exclude_self=True)


@pytest.fixture(scope="module")
def explicit(spark, sf001):
    from usage_analytics.sources.tables import read_table

    ratings = r.load_ratings(read_table(spark, sf001, "rating_lines")).persist()
    model = rec.fit(ratings)
    return ratings, rec.factors(model).persist()


def test_fit_explicit(explicit):
    ratings, factors = explicit
    fac = factors.toPandas()
    rat = ratings.toPandas()
    for side, col in (("user", "user_id"), ("item", "item_id")):
        ids = fac.loc[fac["side"] == side, "id"]
        assert ids.is_unique and set(ids) == set(rat[col])
    assert all(len(v) == 15 and np.isfinite(v).all() for v in fac["features"])
    u = {i: np.array(v) for i, v in zip(fac.loc[fac.side == "user", "id"], fac.loc[fac.side == "user", "features"])}
    it = {i: np.array(v) for i, v in zip(fac.loc[fac.side == "item", "id"], fac.loc[fac.side == "item", "features"])}
    pred = np.array([u[a] @ it[b] for a, b in zip(rat.user_id, rat.item_id)])
    assert np.sqrt(np.mean((pred - rat.rating) ** 2)) < rat.rating.std(ddof=0)


def test_recommend_all_users_excludes_rated(explicit):
    ratings, factors = explicit
    got = rec.recommend_all_users(factors, ratings, k=10).toPandas()
    fac = factors.toPandas()
    rat = ratings.toPandas()
    users = fac[fac.side == "user"]
    items = fac[fac.side == "item"]
    umat, imat = np.vstack(users.features), np.vstack(items.features)
    rated = set(zip(rat.user_id, rat.item_id))
    expect = _brute(umat, list(users.id), imat, list(items.id), 10, rated)
    assert sorted(zip(got.user_id, got["rank"], got.item_id)) == sorted(expect)


def test_similar_items_symmetric(explicit):
    _, factors = explicit
    got = rec.similar_items(factors, k=10).toPandas()
    assert got.groupby("item_id").size().max() == 10
    assert got.similarity.between(-1, 1).all()
    sims = {(a, b): s for a, b, s in zip(got.item_id, got.similar_id, got.similarity)}
    both = [(s, sims[(b, a)]) for (a, b), s in sims.items() if (b, a) in sims]
    assert both and all(abs(x - y) < 1e-6 for x, y in both)


def test_users_for_items(explicit):
    _, factors = explicit
    got = rec.recommend_users_for_items(factors, k=10).toPandas()
    assert (got.groupby("item_id").size() == 10).all()
    assert (got.sort_values(["item_id", "rank"]).groupby("item_id").score.diff().dropna() <= 1e-6).all()


def _check_new_user(spark, sf001, df):
    got = df.toPandas().sort_values("rank")
    nxt = duck(sf001, "next_user_id").user_id[0]
    items = duck(sf001, "load_items").set_index("item_id").title
    assert len(got) == 20 and got.item_id.is_unique and list(got["rank"]) == list(range(1, 21))
    assert (got.user_id == nxt).all()
    assert (np.diff(got.score.to_numpy()) <= 1e-6).all()
    for item, title in zip(got.item_id, got.title):
        assert title == items.get(item)


def test_recommend_explicit(spark, sf001):
    _check_new_user(spark, sf001, plans.recommend_explicit(spark, sf001))


def test_recommend_implicit(spark, sf001):
    _check_new_user(spark, sf001, plans.recommend_implicit(spark, sf001))


def test_implicit_prefers_rated_items(spark, sf001):
    from usage_analytics.sources.tables import read_table

    ratings = r.load_ratings(read_table(spark, sf001, "rating_lines"))
    fac = rec.factors(rec.fit(ratings, implicit=True)).toPandas()
    rat = ratings.toPandas()
    u = {i: np.array(v) for i, v in zip(fac.loc[fac.side == "user", "id"], fac.loc[fac.side == "user", "features"])}
    items = fac[fac.side == "item"]
    imat = np.vstack(items.features)
    iid = items.id.to_numpy()
    better = 0
    for user, group in rat.groupby("user_id"):
        scores = imat @ u[user]
        mask = np.isin(iid, group.item_id.unique())
        better += scores[mask].mean() > scores[~mask].mean()
    assert better > 0.5 * rat.user_id.nunique()


def test_planted_tastes(spark):
    # Made-up ratings: two user groups that love their own item group.
    rows = []
    for u in range(100):
        own = 0 if u < 50 else 1
        for i in range(60):
            if (u * 31 + i * 17) % 10 < 6:
                rows.append((u, i, 5.0 if i // 30 == own else 1.0))
    profile = [(100, i, 5.0) for i in range(10)]
    df = spark.createDataFrame(rows + profile, "user_id int, item_id int, rating float")
    factors = rec.factors(rec.fit(df, rank=4, regParam=0.1))
    top = rec.recommend(factors, spark.createDataFrame([(100,)], "user_id int"), k=20).toPandas()
    assert (top.item_id < 30).sum() >= 15


def test_holdout_rmse_counts(spark, sf001):
    got = plans.als_holdout_rmse(spark, sf001).first()
    split = duck(sf001, "ratings_split")
    train, test = split[split.part == "train"], split[split.part == "test"]
    known = test[test.user_id.isin(train.user_id) & test.item_id.isin(train.item_id)]
    assert got["n_test"] == len(known)
    base = np.sqrt(np.mean((known.rating - train.rating.mean()) ** 2))
    assert abs(got["baseline_rmse"] - base) < 1e-6
    assert np.isfinite(got["rmse"])


def test_blocked_top_k_uneven_blocks(spark):
    lids, rids = list(range(30)), list(range(500, 560))
    left, lmat = _factors(spark, lids, 4, 5)
    right, rmat = _factors(spark, rids, 4, 6)
    got = rec.blocked_top_k(left, right, 5, blocks=2, right_blocks=5).orderBy("left_id", "rank").collect()
    assert [(g["left_id"], g["rank"], g["right_id"]) for g in got] == _brute(lmat, lids, rmat, rids, 5)


def test_rank_search_chooses_the_smallest_error(spark):
    rows = [(u, i, float(1 + (u * i) % 5)) for u in range(1, 25) for i in range(1, 13) if (u + i) % 3]
    ratings = spark.createDataFrame(rows, "user_id int, item_id int, rating float")
    found = rec.rank_search(ratings, ranks=(1, 3), reg_params=(0.1,), folds=2, max_iter=2, num_blocks=2).collect()
    assert [(r["rank"], round(r["reg_param"], 6)) for r in found] == [(1, 0.1), (3, 0.1)]
    assert [r["cv_rmse"] for r in found if r["chosen"]] == [min(r["cv_rmse"] for r in found)]


def test_rank_search_takes_more_blocks_for_more_ratings(spark, monkeypatch):
    blocks, als = [], rec.ALS
    monkeypatch.setattr(rec, "RATINGS_PER_BLOCK", 10)
    monkeypatch.setattr(rec, "ALS", lambda **settings: blocks.append((settings["numUserBlocks"], settings["numItemBlocks"])) or als(**settings))
    ratings = spark.createDataFrame([(i % 12, i % 10, float(1 + i % 5)) for i in range(120)], "user_id int, item_id int, rating float")
    assert rec.rank_search(ratings, ranks=(1,), reg_params=(0.1,), folds=2, max_iter=1).count() == 1
    assert blocks == [(12, 12)]


def test_masked_pairs_are_never_returned(spark):
    """Pairs of unknown ids and repeated pairs do no harm, in any chunk."""
    rows = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(1, 8)], "id int, features array<float>")
    masks = spark.createDataFrame([(1, 7), (1, 7), (5, 6), (7, 7), (99, 1), (2, 99)], "left_id int, right_id int")
    top = rec.blocked_top_k(rows, rows, 1, exclude_pairs=masks, blocks=1, chunk=2).collect()
    assert {r["left_id"]: r["right_id"] for r in top} == {1: 6, 2: 7, 3: 7, 4: 7, 5: 7, 6: 7, 7: 6}


def test_recommendation_quality(spark, sf001):
    found = {row.model: row for row in plans.recommendation_quality(spark, sf001).collect()}
    rows = ratings_plans.ratings_split(spark, sf001).select("part", "user_id", "item_id").distinct().collect()
    train, test, raters = {}, {}, {}
    for row in rows:
        (train if row.part == "train" else test).setdefault(row.user_id, set()).add(row.item_id)
        if row.part == "train":
            raters[row.item_id] = raters.get(row.item_id, 0) + 1
    ranked, shares = sorted(raters, key=lambda item: (-raters[item], item)), []
    for user in train:
        wanted = test.get(user, set()) & raters.keys()
        if wanted:
            hits = len(wanted & set([item for item in ranked if item not in train[user]][:20]))
            shares.append((hits / 20, hits / len(wanted)))
    exact = found["popularity"]
    assert exact.users == len(shares) == found["explicit"].users == found["implicit"].users
    assert exact.precision == pytest.approx(sum(p for p, _ in shares) / len(shares))
    assert exact.recall == pytest.approx(sum(q for _, q in shares) / len(shares))
    assert found["implicit"].recall > 20 / len(raters)


def test_items_that_cannot_win_are_skipped():
    """A few long vectors hold all the best products, so most stretches are never multiplied."""
    draw = np.random.default_rng(8)
    left, right = draw.normal(size=(30, 6)), draw.normal(size=(20_000, 6)) * 0.01
    right[5000:5200] *= 500
    right[5001] = right[5000]
    ids = draw.permutation(20_000)
    masked = (np.repeat(np.arange(30), 50), np.tile(np.arange(5000, 5050), 30))
    rows, found, scores, computed = rec.best_matches(left, right, ids, 8, masked)
    products = left @ right.T
    products[masked] = -np.inf
    expected = [(i, ids[j]) for i, row in enumerate(products) for j in np.lexsort((ids, -row))[:8]]
    assert list(zip(rows, found)) == expected
    assert computed <= products.size / 20


def test_new_user_solves_the_training_equations(spark):
    draw = np.random.default_rng(9)
    factors = draw.normal(0, 0.5, (60, 8)).astype(np.float32)
    items = spark.createDataFrame([(i, [float(x) for x in row]) for i, row in enumerate(factors)], "id int, features array<float>")
    rated = {3: 5.0, 10: 2.5, 20: 0.0, 30: -1.0, 99: 4.0}
    user = rec.solve_user(items, spark.createDataFrame(list(rated.items()), "item_id int, rating double"))
    confidence = np.array([1 + abs(rated.get(i, 0)) for i in range(60)])
    preference = np.array([float(rated.get(i, 0) > 0) for i in range(60)])
    # Ridge regression as plain least squares: one more row for each factor.
    root = np.sqrt(confidence)[:, None]
    rows = np.vstack([factors * root, np.eye(8) * np.sqrt(0.01 * 2)])
    expected = np.linalg.lstsq(rows, np.append(preference * root[:, 0], np.zeros(8)), rcond=None)[0]
    assert user == pytest.approx(expected, rel=1e-6)
    best = rec.recommend_from(items, user, 5).orderBy("rank").collect()
    scores = factors.astype(np.float64) @ expected
    assert [b.item_id for b in best] == np.argsort(-scores)[:5].tolist()
    assert rec.solve_user(items, spark.createDataFrame([(99, 4.0), (1, 0.0)], "item_id int, rating double")) is None


def test_recommend_new_user(spark, sf001):
    rows = plans.recommend_new_user(spark, sf001).orderBy("rank").collect()
    assert [row["rank"] for row in rows] == list(range(1, 21))
    assert len({row.item_id for row in rows}) == 20
    assert {row.user_id for row in rows} == {duck(sf001, "next_user_id").user_id[0]}


def test_lines_that_no_model_can_use(spark):
    """A made-up rating beyond the range of FLOAT is a reject, and jobs can be told to stop at one."""
    lines = spark.createDataFrame([("1::2::1e999::4",), ("1::2::3::4",), ("1::3::4::4",), ("2::2::1::4",)], "line string")
    assert [x.field for x in r.rating_rejects(lines).collect()] == ["rating"]
    assert rec.factors(rec.fit(r.load_ratings(lines))).count() == 4
    with pytest.raises(Exception, match="malformed line: 1::2::1e999"):
        r.load_ratings(lines, on_error="fail").collect()
    with pytest.raises(Exception, match="malformed line: x"):
        r.load_items(spark.createDataFrame([("x",)], "line string"), on_error="fail").collect()


def test_split_is_read_from_its_own_files(spark, sf001):
    """Fitting and judging don't parse the rating lines again."""
    split = plans._written_split(spark, sf001)
    assert not any("rating_lines" in path for path in split.inputFiles())
    expected = r.ratings_split(r.load_ratings(read_table(spark, sf001, "rating_lines")))
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, expected.collect()))


def test_popular_items_end_the_search(spark):
    """Beyond a user's best items no product is computed, as the lengths of popularity factors tell the order."""
    ratings = spark.range(2000).selectExpr("int(id) AS item_id", "explode(sequence(0, int(id / 40))) AS user_id")
    found = rec.popularity_factors(ratings).where("side = 'item' OR id = 0").toPandas()
    user, items = (np.vstack(found.features[found.side == side]).astype(float) for side in ("user", "item"))
    ids = found.id[found.side == "item"].to_numpy()
    _, best, scores, computed = rec.best_matches(user, items, ids, 20, (np.zeros(0, dtype=int), np.zeros(0, dtype=int)))
    assert (best.tolist(), set(scores), computed) == (list(range(1960, 1980)), {50.0}, rec.STRETCH)
