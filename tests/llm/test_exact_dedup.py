"""Exact duplicates against grouping in plain Python."""

import hashlib
import random

import numpy as np
import pytest

from usage_analytics.llm import exact_dedup

SCHEMA = "doc_id bigint, text string, bucket string, hash string"


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    texts = [" ".join(draw.choices("ab", k=draw.randint(1, 4))) for _ in range(60)]
    rows = [(i, draw.choice(texts), "x", "y") for i in range(300)]
    return rows + [(400, None, None, None), (401, "", "", ""), (402, "same", "", ""), (403, "same ", "", ""), (404, "x" * 200_000, "", "")]


def test_against_grouping(spark, rows):
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(text or "", []).append(i)
    want = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = exact_dedup.exact_duplicates(df, capacity=4).collect()
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == want


def test_kept_rows(spark, rows):
    df = spark.createDataFrame([*rows, (402, "same", "", "")], SCHEMA)
    kept = exact_dedup.drop_exact_copies(df)
    assert kept.columns == df.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted({r[1] or "" for r in rows})


def test_null_ids_and_empty_table(spark):
    df = spark.createDataFrame([(None, "a"), (None, "a"), (1, "b"), (None, "b")], "doc_id bigint, text string")
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(df).collect()}
    assert found == {(None, None, 2, True), (1, 1, 2, True), (None, 1, 2, False)}
    assert exact_dedup.exact_duplicates(df.limit(0)).count() == 0
    assert sorted(r.text for r in exact_dedup.drop_exact_copies(df).collect()) == ["a", "b"]


def test_overfull_buckets_split():
    loads = np.array([0, 0, 9, 1, 1, 1, 1, 1])
    assert exact_dedup.split_buckets(loads, 4).tolist() == [0, 0, 2, 3, 4, 4, 4, 4]
    assert exact_dedup.split_buckets(loads, 100).tolist() == [0] * 8


def test_colliding_hashes_are_told_apart(spark):
    """Entries with one hash but different bytes stay separate entries."""
    entries = [(0, 7, "a", "ha", 1, 1), (0, 7, "b", "hb", 2, 1), (0, 7, "a", "ha", 5, 2), (0, 8, "c", "hc", 3, 1)]
    df = spark.createDataFrame(entries, exact_dedup.ENTRY).coalesce(1).sortWithinPartitions("hash")
    owned = df.mapInArrow(exact_dedup._own, exact_dedup.ENTRY.replace("text string, ", ""))
    assert sorted((r.text_sha256, r.keep_id, r.group_size) for r in owned.collect()) == [("ha", 5, 3), ("hb", 2, 1), ("hc", 3, 1)]
