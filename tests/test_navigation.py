"""Page importance, active hosts and the other reports on visitors, on small made-up logs."""

from __future__ import annotations

import numpy as np
import pytest

from usage_analytics.operators import navigation, ratings, sketches, words
from usage_analytics.operators.log_events import timed_lines
from usage_analytics.plans import logs
from usage_analytics.sources.tables import read_table


def test_importance_against_power_iteration(spark):
    draw = np.random.default_rng(4)
    n = 40
    counts = np.where(draw.random((n, n)) < 0.08, draw.integers(1, 30, (n, n)), 0)
    np.fill_diagonal(counts, 0)
    counts[:5] = 0
    links = [(f"/{i}", f"/{j}", int(counts[i, j])) for i, j in np.argwhere(counts)]
    pages = spark.createDataFrame([(f"/{i}",) for i in range(n)], "url string")
    found = {r.url: r.importance for r in navigation.importance(pages, spark.createDataFrame(links, "page string, target string, n bigint")).collect()}
    out = counts.sum(axis=1)
    follow = np.where(out[:, None] > 0, counts / np.maximum(out, 1)[:, None], 1 / n)
    rank = np.full(n, 1 / n)
    for _ in range(300):
        rank = 0.15 / n + 0.85 * rank @ follow
    assert [found[f"/{i}"] for i in range(n)] == pytest.approx(rank, rel=1e-3)
    assert navigation.importance(pages.limit(0), spark.createDataFrame([], "page string, target string, n bigint")).count() == 0


def test_moves_leave_out_repeats(spark):
    steps = spark.createDataFrame([("h", 1, i + 1, url) for i, url in enumerate("abbac")] + [("h", 2, 1, "a")], "host string, session_start int, step bigint, url string")
    assert {tuple(r) for r in navigation.moves(steps).collect()} == {("a", "b", 1), ("b", "a", 1), ("a", "c", 1)}


def test_active_hosts_of_any_range(spark, sf001):
    """Every range is within 5% of the exact number, and reading the stored sketches is enough."""
    found = {(r.day, r.days): r.hosts for r in logs.active_hosts(spark, sf001).collect()}
    seen = timed_lines(read_table(spark, sf001, "access_log")).selectExpr("date(event_time) AS day", "host").distinct().toPandas()
    days = sorted(set(seen.day))
    assert set(found) == {(d, n) for d in days for n in (1, 7, 30)}
    for (day, n), hosts in found.items():
        age = seen.day.map(lambda d, day=day: (day - d).days)
        assert hosts == pytest.approx(seen.host[(age >= 0) & (age < n)].nunique(), rel=0.05)
    assert sketches.active_hosts(spark.createDataFrame([], "day date, hosts binary")).count() == 0


def test_misspellings_against_all_pairs(spark):
    draw = np.random.default_rng(6)
    counts = {"".join(draw.choice(list("abc"), draw.integers(1, 6))): int(draw.choice([1, 2, 30, 400])) for _ in range(150)}

    def one_apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    expected = sorted((a, b, n, m) for a, n in counts.items() for b, m in counts.items() if m >= 10 * n and one_apart(a, b))
    df = spark.createDataFrame([*counts.items(), ("", 1), ("a1", 1)], "word string, n bigint")
    assert sorted(tuple(r) for r in words.likely_misspellings(df).collect()) == expected


def test_samples_of_exact_size(spark):
    rows = spark.range(500).selectExpr("int(id % 40) AS user_id", "int(id % 7) AS item_id", "float(id % 5) AS rating")
    small, large = (sorted(map(tuple, ratings.sample_k_ratings(df, k).collect())) for df, k in ((rows, 20), (rows.repartition(7), 33)))
    assert (len(small), len(large)) == (20, 33)
    assert all(small.count(r) <= large.count(r) for r in small)
    assert ratings.sample_k_ratings(rows, 1000).count() == 500
