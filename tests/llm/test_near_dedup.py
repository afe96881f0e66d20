"""Near duplicates against comparing all pairs."""

import random
from types import SimpleNamespace

import pytest

from usage_analytics.llm import near_dedup


def by_hand(rows):
    sets = []
    for _, text in rows:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(rows)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                label[max(root(i), root(j))] = min(root(i), root(j))
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[root(i)] = min(doc, least.get(root(i), doc))
    return {(doc, len(sets[i]), least[root(i)]) for i, (doc, _) in enumerate(rows)}


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(6)
    word = lambda: "".join(draw.choices("abcdefgh", k=4))
    passage = [word() for _ in range(60)]
    texts = []
    for _ in range(12):
        base = [word() for _ in range(draw.randint(30, 200))]
        for _ in range(12):
            copy = list(base)
            for _ in range(draw.randint(0, 5)):
                copy[draw.randrange(len(copy))] = word()
            texts.append(" ".join(copy[: len(copy) - draw.randint(0, 12)]))
    texts += [" ".join([*(word() for _ in range(40)), *passage]) for _ in range(40)]
    texts += ["One two", "one TWO", "one two three four five", "one", "", None, "  \n", "x y z " * 3000]
    ids = random.Random(7).sample(range(10_000), len(texts))
    return list(zip(ids, texts, strict=True))


@pytest.mark.parametrize("block", [near_dedup.BLOCK_SHINGLES, 400])
def test_against_all_pairs(spark, rows, block):
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id bigint, text string, vertex int").repartition(4)
    found = near_dedup.near_duplicates(df, block).collect()
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == by_hand(rows)


def test_one_of_each_group_stays(spark, rows):
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = near_dedup.drop_near_copies(df)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == {component for *_, component in by_hand(rows)}


def test_null_and_repeated_ids_and_empty_table(spark):
    same = "a b c d e f g"
    df = spark.createDataFrame([(1, same), (1, same), (None, same), (None, "p q r s t")], "doc_id bigint, text string")
    found = [(r.doc_id, r.component_id) for r in near_dedup.near_duplicates(df).collect()]
    assert sorted(found, key=str) == [(1, 1), (1, 1), (None, 1), (None, None)]
    assert near_dedup.near_duplicates(df.limit(0)).count() == 0


def test_common_passages_do_not_group_different_texts(spark, monkeypatch):
    """Nor when the table of common shingles is full and tells nothing."""
    draw = random.Random(8)
    word = lambda: "".join(draw.choices("abcdefgh", k=6))
    passages = [[word() for _ in range(9)] for _ in range(3)]
    texts = [" ".join([*(word() for _ in range(150)), *passages[i % 3], *passages[(i + 1) % 3]]) for i in range(120)]
    texts.append(texts[0] + " end")
    sizes, links = [], near_dedup._links
    monkeypatch.setattr(near_dedup, "commonness", lambda measured: near_dedup.np.zeros(near_dedup.COUNTERS, "uint8"))
    monkeypatch.setattr(near_dedup, "_links", lambda chosen, *rest: sizes.append(chosen.count()) or links(chosen, *rest))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {tuple(r) for r in near_dedup.near_duplicates(df).collect()} == by_hand(list(enumerate(texts)))
    assert sizes == [2]


def test_texts_of_mostly_common_passages_are_told_apart_by_the_rest(spark, monkeypatch):
    """Even if the first table of common shingles is full and tells nothing."""
    draw = random.Random(9)
    word = lambda: "".join(draw.choices("abcdefgh", k=6))
    passages = [[word() for _ in range(60)] for _ in range(3)]
    texts = [" ".join([*(word() for _ in range(100)), *passages[i % 3], *passages[(i + 1) % 3]]) for i in range(120)]
    texts.append(texts[0] + " end")
    sizes, links, tables, commonness = [], near_dedup._links, [], near_dedup.commonness

    def full_at_first(measured):
        tables.append(commonness(measured))
        return tables[-1] if len(tables) > 1 else near_dedup.np.zeros(near_dedup.COUNTERS, "uint8")

    monkeypatch.setattr(near_dedup, "commonness", full_at_first)
    monkeypatch.setattr(near_dedup, "_links", lambda chosen, *rest: sizes.append(chosen.count()) or links(chosen, *rest))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {tuple(r) for r in near_dedup.near_duplicates(df).collect()} == by_hand(list(enumerate(texts)))
    assert sizes[0] < 40


def test_a_task_reports_a_pair_once_for_all_its_parts():
    draw = random.Random(10)
    words = [str(draw.random()) for _ in range(400)]
    texts = [" ".join(words).encode(), " ".join([*words, "end"]).encode()]
    common = SimpleNamespace(value=near_dedup.np.zeros(near_dedup.COUNTERS, "uint8"))
    batch = near_dedup.pa.record_batch({"text": texts})
    posted = near_dedup.pa.Table.from_batches(near_dedup._post(common, 8, False)(iter([batch]))).sort_by("part")
    assert len(set(posted["part"].to_pylist())) == 8
    found = [row for met in near_dedup._match(False)(iter(posted.to_batches(max_chunksize=3))) for row in met.to_pylist()]
    first = [set(near_dedup.first_part(near_dedup.shingles(t), common.value, 0).tolist()) for t in texts]
    assert [row["shared"] for row in found] == [len(first[0] & first[1])]
