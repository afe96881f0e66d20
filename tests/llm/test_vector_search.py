"""Top-k search against scoring every pair."""

import math

import numpy as np

from usage_analytics.llm import vector_search


def by_hand(rows, k):
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in (i for i in whole if i % 50 == 0):
        scored = sorted((-sum(map(int.__mul__, whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        out |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)}
    return out


def test_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "INDEX_BLOCK", 100)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 3)
    draw = np.random.default_rng(1)
    rows = [(i, draw.normal(0, 0.2, 16).tolist()) for i in range(400)]
    rows += [(i + 400, rows[i][1]) for i in range(60)]
    rows += [(600, None), (601, [None] * 16), (602, [float("nan")] * 16), (650, [float("inf")] + [0.0] * 15), (700, [0.0] * 16)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id bigint, embedding array<float>, score int")
    found = vector_search.top_k(df).collect()
    assert {tuple(r) for r in found} == by_hand(rows, 5)
    assert len(found) == len(by_hand(rows, 5))


def test_few_rows(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [0.5]), (1, [0.5]), (None, [1.0])], "vec_id bigint, embedding array<float>")
    assert [tuple(r) for r in vector_search.top_k(df).collect()] == [(0, 1, 1, 256 * 128)]
    assert vector_search.top_k(df.limit(0)).count() == 0


def test_segments_add_up():
    vectors = np.floor(np.random.default_rng(2).normal(0, 50, (20, 8))).astype(np.int64)
    segments = vector_search.ImpactIndex(vectors).segments
    added = np.zeros(vectors.shape)
    for row, dimension, value, _ in segments:
        added[row, dimension] += value
    assert (added == vectors).all()
    assert sum(len(row) for row, *_ in segments) == np.count_nonzero(vectors)
    bounds = [(np.abs(value).min(), np.abs(value).max()) for _, _, value, _ in segments]
    assert all(low > high for (low, _), (_, high) in zip(bounds, bounds[1:]))


def test_small_postings_are_skipped():
    """Few vectors have large components, so the many small ones needn't be read."""
    vectors = np.random.default_rng(3).integers(-4, 5, (5000, 16))
    vectors[::100, :4] = np.random.default_rng(4).integers(500, 1000, (50, 4))
    index, query = vector_search.ImpactIndex(vectors), np.array([5, 3, 9, 2] + [1] * 12)
    found = index.best(query, np.ones(5000, dtype=bool), 5)
    assert set(np.argsort(-(vectors @ query), kind="stable")[:5]) <= set(found)
    assert index.read < np.count_nonzero(vectors) / 100


def test_large_components_score_exactly():
    vectors = np.array([[2_560_000_001, 3], [2_560_000_001, 2], [-7, 1]])
    found = vector_search.best_in_block(vectors[:1], np.array([50]), vectors, np.array([1, 2, 3]), 2)
    assert found == [(50, 1, 2_560_000_001**2 + 9), (50, 2, 2_560_000_001**2 + 6)]
