"""Repeated passages against looking up every string."""

import hashlib

import numpy as np
import pytest

from usage_analytics.llm import repeated_text


def by_hand(rows, length):
    seen, out = set(), set()
    for doc_id, text in sorted(set(rows)):
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i:i + length] = True
            seen.add(data[i:i + length])
        n_spans = int(np.sum(gone & ~np.append(False, gone[:-1]))) if len(gone) else 0
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.add((doc_id, len(data), int(gone.sum()), n_spans, hashlib.sha256(kept).hexdigest()))
    return out


def made_up_texts(seed, n, passages, longest):
    draw = np.random.default_rng(seed)
    write = lambda size: "".join(draw.choice(list("abcdé \n"), size))
    shared = [write(int(draw.integers(20, longest))) for _ in range(passages)]
    texts = []
    for _ in range(n):
        parts = [write(int(draw.integers(0, 90))) if draw.random() < 0.5 else shared[draw.integers(passages)][int(draw.integers(0, 20)):] for _ in range(draw.integers(0, 6))]
        texts.append("".join(parts))
    return texts + texts[:5] + ["-" * 700, "ab" * 300, "", None, "x" * 99, "x" * 100, "x" * 101]


@pytest.mark.parametrize("length, most_runs", [(100, 16_384), (100, 2), (30, 16_384)])
def test_against_all_strings(spark, monkeypatch, length, most_runs):
    monkeypatch.setattr(repeated_text, "MOST_RUNS", most_runs)
    monkeypatch.setattr(repeated_text, "SEGMENT", 1024)
    monkeypatch.setattr(repeated_text, "SHARD", 7)
    rows = [(i * 3 % 1000, text) for i, text in enumerate(made_up_texts(length + most_runs, 150, 12, 400), 1)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, start int").repartition(5)
    found = [tuple(r) for r in repeated_text.drop_repeated_text(df, length).collect()]
    assert len(found) == len(rows)
    assert set(found) == by_hand(rows, length)


def test_few_rows(spark):
    df = spark.createDataFrame([(1, "a" * 50 + "b" * 60), (1, "a" * 50 + "b" * 60), (None, "a" * 200)], "doc_id bigint, text string")
    assert [r.n_removed for r in repeated_text.drop_repeated_text(df).collect()] == [0, 0]
    assert repeated_text.drop_repeated_text(df.limit(0)).count() == 0


def test_merged_places_follow_the_first_letters():
    draw = np.random.default_rng(3)
    shards = [np.append(draw.integers(2, 4, 60), 0).astype(np.uint16) for _ in range(3)]
    pairs = [repeated_text.transform(s) for s in shards]
    places = repeated_text.merge_transforms([t for _, t in pairs], 9)
    listed = [(bytes(s[i:i + 9].astype(np.uint8)), p) for s, (order, _), ps in zip(shards, pairs, places) for i, p in zip(order, ps) if i + 9 <= len(s)]
    listed.sort()
    assert all((a == b) == (p == q) and p <= q for (a, p), (b, q) in zip(listed, listed[1:]))
