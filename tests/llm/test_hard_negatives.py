"""Hard negatives against scoring every pair."""

import math

import numpy as np

from usage_analytics.llm import hard_negatives


def by_hand(rows, n_positives=5, n_negatives=10):
    whole = {i: ([math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for anchor in (i for i in whole if i % 100 == 0):
        vector, label = whole[anchor]
        scored = sorted((-sum(map(int.__mul__, vector, v)), i, other) for i, (v, other) in whole.items() if i != anchor and len(v) == len(vector))
        for p, positive, _ in [s for s in scored if s[2] == label][:n_positives]:
            fits = [(-n, i) for n, i, other in scored if other != label and 30 * -p <= 100 * -n <= 90 * -p][:n_negatives]
            out |= {(anchor, positive, rank, i, -p, n) for rank, (n, i) in enumerate(fits, 1)}
    return out


def made_up_vectors():
    draw = np.random.default_rng(5)
    middles = draw.normal(0, 0.3, (4, 12))
    rows = [(i, (middles[i % 4] + draw.normal(0, 0.15, 12)).tolist(), i % 4 if i % 7 else (i + 1) % 4) for i in range(700)]
    rows += [(i + 700, rows[i % 3][1], rows[i][2]) for i in range(150)]
    return rows + [(900, None, 1), (901, [None] * 12, 1), (902, [float("nan")] * 12, 2), (1000, [0.0] * 12, 1), (1100, [0.3] * 12, None), (1200, [0.5, 0.5], 1), (1201, [0.5, 0.4], 1), (1202, [0.3, 0.3], 2)]


def test_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "INDEX_BLOCK", 200)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 3)
    rows = made_up_vectors()
    df = spark.createDataFrame([(*r, 1) for r in rows + rows[:3]], "vec_id bigint, embedding array<float>, label int, rank int")
    found = [tuple(r) for r in hard_negatives.mine(df).collect()]
    assert len(found) == len(set(found)) > 100
    assert set(found) == by_hand(rows)


def test_without_anchors(spark):
    df = spark.createDataFrame([(1, [1.0], 0), (None, [1.0], 0)], "vec_id bigint, embedding array<float>, label int")
    assert hard_negatives.mine(df).count() == 0
    assert hard_negatives.mine(df.limit(0)).count() == 0


def test_reading_stops_early():
    """One vector stands out in every dimension, so the first step proves that it is the best."""
    vectors = np.random.default_rng(1).integers(-5, 5, (4000, 6))
    vectors[17] = [90, 90, 90, -90, -90, -90]
    lists = hard_negatives.SortedLists(vectors)
    found, = lists.best(np.array([3, 2, 1, -1, -2, -3]), np.ones(4000, dtype=bool), [(-math.inf, math.inf)], 1)
    assert found.tolist() == [17]
    assert lists.read == hard_negatives.FIRST_STEP * 6
