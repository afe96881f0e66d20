"""Words that can't decide a search are left out of finding texts."""

import math
import random

from usage_analytics.operators import search


def test_common_words_find_no_texts(spark):
    """Made-up texts: every one has 'the', and enough have 'rare' to fill the list."""
    corpus = spark.createDataFrame([(f"t{i:03}", 1, "the cat" + (" rare" if i % 10 == 0 else "")) for i in range(200)], "source_file string, line_no bigint, line string")
    queries = spark.createDataFrame([("rare the", "rare"), ("rare the", "the"), ("the", "the")], "query string, word string")
    parts = search.contributions(corpus, queries)
    assert {tuple(r) for r in search.deciding_words(queries, parts, 5).collect()} == {("rare the", "rare"), ("the", "the")}
    items = spark.createDataFrame([(1, "The Rare"), (2, "rare, the!"), (3, "unseen"), (4, "...")], "item_id int, title string")
    found = [(r.item_id, r.rank, r.source_file) for r in search.search_texts(corpus, items, 5).collect()]
    assert sorted(found) == [(i, n + 1, f"t{n * 10:03}") for i in (1, 2) for n in range(5)]


def test_blocks_find_the_same_texts_as_scoring_every_pair(spark, monkeypatch):
    """Made-up texts and titles, cut into many blocks; copies of texts give equal scores."""
    draw = random.Random(5)
    words = ["the", "of", *(f"w{i}" for i in range(12))]
    texts = {f"t{i:02}": draw.choices(words, [9, 6, *[1] * 12], k=draw.randint(3, 12)) for i in range(40)}
    texts |= {f"u{i:02}": texts[f"t{i:02}"] for i in range(40)}
    titles = {i: draw.sample(words, draw.randint(1, 4)) for i in range(30)}
    corpus = spark.createDataFrame([(name, 1, " ".join(text)) for name, text in texts.items()], "source_file string, line_no bigint, line string")
    items = spark.createDataFrame([(i, " ".join(title)) for i, title in titles.items()], "item_id int, title string")
    mean = sum(map(len, texts.values())) / len(texts)
    df = {word: sum(word in text for text in texts.values()) for word in words}

    def score(title, text):
        part = lambda w: math.log(1 + (len(texts) - df[w] + 0.5) / (df[w] + 0.5)) * 2.2 * text.count(w) / (text.count(w) + 1.2 * (0.25 + 0.75 * len(text) / mean))
        return round(sum(part(w) for w in title if w in text), 9)

    expected = set()
    for i, title in titles.items():
        ranked = sorted((-score(title, text), name) for name, text in texts.items() if score(title, text))[:5]
        expected |= {(i, n + 1, name) for n, (_, name) in enumerate(ranked)}
    monkeypatch.setattr(search, "BLOCK_POSTINGS", 100)
    monkeypatch.setattr(search, "BLOCK_QUERIES", 8)
    assert {(r.item_id, r.rank, r.source_file) for r in search.search_texts(corpus, items, 5).collect()} == expected
