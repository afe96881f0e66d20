"""The quality classifier: interactions by hand, and accuracy on documents it never saw."""

import random
import zlib

import numpy as np
import pytest

from usage_analytics.llm import quality


@pytest.fixture(scope="module")
def tables(spark):
    """Invented prose, and junk made from it by shouting or repeating."""
    draw, docs, labels = random.Random(2), [], []
    for i in range(900):
        words = ["".join(draw.choices("aeinrst", k=draw.randint(2, 8))) for _ in range(draw.randint(5, 120))]
        good = draw.random() < 0.7
        if not good:
            words = [w.upper() + "!!" for w in words] if draw.random() < 0.5 else [w for w in words for _ in range(5)]
        docs.append((i, " ".join(words), None, "s"))
        labels.append((i, int(good)))
    return spark.createDataFrame(docs, "doc_id bigint, text string, n_chars bigint, score string"), spark.createDataFrame(labels, "doc_id bigint, quality int")


def test_held_out_accuracy(tables):
    docs, labels = tables
    found = quality.classify(docs, quality.train(docs, labels))
    truth = {r.doc_id: r.quality for r in labels.collect()}
    rows = found.collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    held = [r for r in rows if r.held_out]
    assert sum(r.predicted == truth[r.doc_id] for r in held) / len(held) > 0.97
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)


def test_pairs_in_linear_time():
    draw = np.random.default_rng(3)
    model = quality.Machine(0.5, draw.normal(size=20).astype(np.float32), draw.normal(size=(20, 3)).astype(np.float32))
    ids, values = np.array([2, 5, 7, 11], np.int32), np.array([0.5, 1.0, -2.0, 0.3], np.float32)
    want = 0.5 + (model.weights[ids] * values).sum()
    want += sum(model.vectors[i] @ model.vectors[j] * a * b for k, (i, a) in enumerate(zip(ids, values)) for j, b in zip(ids[:k], values[:k]))
    assert quality._margins(model, ids, values, np.array([0]))[0][0] == pytest.approx(want, rel=1e-4)


def test_odd_tables(spark, tables):
    docs, labels = tables
    odd = spark.createDataFrame([(1, None, None), (1, "", 0), (None, "x " * 60_000, None)], "doc_id bigint, text string, n_chars bigint")
    model = quality.train(docs, labels.limit(0))
    assert [r.score for r in quality.classify(odd, model).collect()] == [0.5] * 3
    assert quality.classify(odd.limit(0), model).count() == 0
    assert quality.keep_good(odd, model).columns == odd.columns
