"""Approximate queries hold their stated error bounds against exact counts."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tests.compare import duck
from usage_analytics.operators import similarity
from usage_analytics.plans import logs, ratings, words


def _exact(data_dir, sql):
    import duckdb

    con = duckdb.connect()
    for t in ("access_log", "corpus_lines", "rating_lines", "item_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.sql(sql).df()


def test_distinct_estimates(spark, sf001):
    est = words.approx_distinct_words(spark, sf001).first()
    exact = duck(sf001, "corpus_stats").iloc[0]
    assert abs(est["words"] - exact["words"]) <= 0.02 * exact["words"]
    assert est["tokens"] == exact["tokens"]
    per_day = logs.approx_distinct_hosts_per_day(spark, sf001).toPandas()
    truth = _exact(
        sf001,
        "SELECT CAST(event_time AS DATE) AS day, count(DISTINCT host) AS hosts FROM ("
        + open("usage_analytics/operators/sql/_log_fields.sql").read()
        + ") WHERE host IS NOT NULL AND event_time IS NOT NULL GROUP BY 1",
    )
    merged = per_day.assign(day=pd.to_datetime(per_day["day"])).merge(
        truth.assign(day=pd.to_datetime(truth["day"])), on="day", suffixes=("", "_exact")
    )
    assert len(merged) == len(truth) == len(per_day)
    assert ((merged["hosts"] - merged["hosts_exact"]).abs() <= 0.05 * merged["hosts_exact"]).all()


def test_size_quantiles(spark, sf001):
    got = logs.approx_size_quantiles(spark, sf001).toPandas().set_index("status")
    sizes = _exact(
        sf001,
        "SELECT status, CAST(size_text AS BIGINT) AS size FROM ("
        + open("usage_analytics/operators/sql/_log_fields.sql").read()
        + ") WHERE status IS NOT NULL AND regexp_full_match(size_text, '[0-9]+')",
    )
    for status, group in sizes.groupby("status"):
        values = group["size"].to_numpy()
        m = len(values)
        assert got.loc[status, "n"] == m
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got.loc[status, col]
            assert (values < v).sum() <= q * m + 0.01 * m
            assert (values <= v).sum() >= q * m - 0.01 * m


def test_similar_pairs_recall_and_precision(spark, sf001):
    got = ratings.approx_similar_items(spark, sf001).toPandas()
    truth = _exact(
        sf001,
        "WITH l AS (SELECT DISTINCT user_id, item_id FROM ("
        + "SELECT * FROM (" + duck_latest_sql() + "))), "
        "s AS (SELECT item_id, count(*) AS c FROM l GROUP BY 1), "
        "p AS (SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS common FROM l a JOIN l b "
        "ON a.user_id = b.user_id AND a.item_id < b.item_id GROUP BY 1, 2) "
        "SELECT item_a, item_b, common / (sa.c + sb.c - common) AS jaccard FROM p "
        "JOIN s sa ON sa.item_id = item_a JOIN s sb ON sb.item_id = item_b",
    )
    high = truth[truth["jaccard"] >= 0.6]
    found = set(zip(got["item_a"], got["item_b"]))
    if len(high):
        assert sum((a, b) in found for a, b in zip(high["item_a"], high["item_b"])) >= 0.9 * len(high)
    exact = {(a, b): j for a, b, j in zip(truth["item_a"], truth["item_b"], truth["jaccard"])}
    for a, b, j in zip(got["item_a"], got["item_b"], got["jaccard"]):
        assert j >= 0.3 and abs(exact[(a, b)] - j) < 1e-9


def duck_latest_sql():
    from usage_analytics.operators import sql

    return sql.load("latest_ratings")


def test_items_with_equal_raters(spark):
    """Made-up ratings: 30 items of one user, a near copy of a popular item, and a heavy rater over several blocks."""
    rows = [(1, i) for i in range(30)] + [(u, 100) for u in range(2, 22)] + [(u, 101) for u in range(2, 21)] + [(u, 102) for u in range(2, 22)]
    latest = spark.createDataFrame(rows, "user_id int, item_id int")
    raters = {}
    for user, item in rows:
        raters.setdefault(item, set()).add(user)
    pairs = [(a, b, raters[a], raters[b]) for a in raters for b in raters if a < b]
    found = [tuple(r) for r in similarity.approx_similar_items(latest).collect()]
    assert sorted(found) == [(a, b, len(x & y) / len(x | y)) for a, b, x, y in pairs if 2 * len(x & y) >= len(x | y)]
    counts = [tuple(r) for r in similarity.item_cooccurrence(latest, min_users=1, block_items=7).collect()]
    assert sorted(counts) == [(a, b, len(x & y)) for a, b, x, y in pairs if x & y]


def test_common_users_are_counted_in_stretches():
    draw = np.random.default_rng(5)
    ratings = np.unique(draw.integers(-3, 25, (300, 2)), axis=0).astype(np.int32)
    users, items = ratings[draw.permutation(len(ratings))].T
    raters = {i: set(users[items == i].tolist()) for i in set(items.tolist())}
    odd = items % 2 == 1
    for left, right, same in [((users, items),) * 2 + (True,), ((users[odd], items[odd]), (users[~odd], items[~odd]), False)]:
        found = list(similarity.common_users(left, right, same, 2, stretch=40))
        assert len(found) > 3
        counted = sorted((int(a), int(b), int(n)) for part in found for a, b, n in zip(*part, strict=True))
        pairs = [(a, b) for a in set(left[1].tolist()) for b in set(right[1].tolist()) if a < b or not same]
        assert counted == sorted((a, b, len(raters[a] & raters[b])) for a, b in pairs if len(raters[a] & raters[b]) > 1)
