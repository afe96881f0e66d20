"""Source mixing: weights, budgets and whole first passes."""

import math
from collections import Counter

import pytest

from usage_analytics.llm import mixing


@pytest.fixture(scope="module")
def docs(spark):
    sizes = {"big": 4000, "mid": 1000, "small": 300, None: 100}
    rows = [(i, s, "w " * (i % 7), "p") for s, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows, "doc_id bigint, source string, text string, pass string")


def tokens(rows):
    out = Counter()
    for r in rows:
        out[r.row.source] += len((r.row.text or "").split()) + 1
    return out


def test_repeat_limit(docs):
    whole = tokens(mixing.mix(docs, most_repeats=1.0 + 1e-9).collect())
    rows = mixing.mix(docs, most_repeats=2.5).collect()
    read = tokens(rows)
    assert read["big"] == whole["big"]
    assert read[None] / whole[None] == pytest.approx(2.5, abs=0.03)
    weights = {r.row.source: r.weight for r in rows}
    for source in whole:
        assert read[source] / sum(read.values()) == pytest.approx(weights[source], abs=0.003)
    first = Counter((r.row.source, r.row.doc_id) for r in rows if r["pass"] == 0)
    assert len(first) == docs.count() and set(first.values()) == {1}


def test_entropy(docs):
    read = tokens(mixing.mix(docs, entropy=0.95).collect())
    shares = [n / sum(read.values()) for n in read.values()]
    assert -sum(p * math.log(p) for p in shares) / math.log(4) == pytest.approx(0.95, abs=0.01)


def test_odd_tables(spark):
    schema = "doc_id bigint, source string, text string"
    assert mixing.mix(spark.createDataFrame([], schema), most_repeats=2).count() == 0
    odd = spark.createDataFrame([(1, "a", None), (1, "a", None), (None, None, "x " * 50_000)], schema)
    assert mixing.mix(odd, most_repeats=1.5).filter("pass = 0").count() == 3
    with pytest.raises(ValueError):
        mixing.mix(odd)
