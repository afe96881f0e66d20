"""Ranked search against the SQL that states it."""

from pathlib import Path

import duckdb
import numpy as np
import pytest

from usage_analytics.llm import jobs, lexical_search

SQL = Path(lexical_search.__file__).with_suffix(".sql").read_text()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_against_sql(spark, data_root, folder):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_root}/{folder}/{name}.parquet')")
    found = [tuple(r) for r in jobs.rank_documents(spark, f"{data_root}/{folder}").collect()]
    assert sorted(found) == sorted(con.sql(SQL).fetchall())


def test_several_passes_and_odd_rows(spark, monkeypatch):
    """Made-up texts in which many documents tie, with small tiles."""
    draw = np.random.default_rng(2)
    write = lambda n: " ".join(draw.choice(["One", "two", "THREE", "é4", "five"], n))
    docs = [(i, write(draw.integers(0, 9)), "x") for i in range(90)] + [(100, None, "x"), (101, "", "x"), (102, "...", "x"), (None, "two", "x")]
    items = [(i, write(3)) for i in range(9)] + [(3, "five"), (9, None), (None, "two")]
    docs = spark.createDataFrame(docs, "doc_id bigint, text string, score string").repartition(4)
    items = spark.createDataFrame(items, "item_id bigint, text string")
    whole = sorted(map(str, lexical_search.rank_documents(docs, items, 4).collect()))
    assert len(whole) == 10 * 4
    monkeypatch.setattr(lexical_search, "PASS_BYTES", 40)
    monkeypatch.setattr(lexical_search, "ITEM_TILE", 2)
    monkeypatch.setattr(lexical_search, "DOC_TILE", 3)
    monkeypatch.setattr(lexical_search, "MOST_IMPACT", 1 << 40)
    assert sorted(map(str, lexical_search.rank_documents(docs, items, 4).collect())) == whole
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0
