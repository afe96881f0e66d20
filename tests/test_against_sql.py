"""Every query that has a DuckDB statement must return the same rows as that statement.

Runs on the regular sf0.01 tables and on the small 'odd' copy that carries
NULLs, repeated rows and repeated keys. Where the statement ends by ordering its rows, their
order must be the same too.
"""

from __future__ import annotations

import re

import pytest

from tests.compare import assert_same, duck
from usage_analytics.operators import sql
from usage_analytics.plans import ingest, logs, merge, ratings, recommend, words

MODULES = [logs, words, ratings, recommend, ingest, merge]


def job(name):
    for candidate in (f"{name}_job", f"{name}_merged", name):
        for module in MODULES:
            if hasattr(module, candidate):
                return getattr(module, candidate)
    raise LookupError(name)


def _batch_names():
    """Queries with a batch job here; streaming queries are replayed from files in their own tests."""
    return [n for n in sql.names() if not n.startswith("stream_")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", _batch_names())
def test_matches_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    expected = duck(data_dir, name)
    try:
        got = job(name)(spark, data_dir).toPandas()
    except ValueError:
        # Jobs that need a non-empty input (a sampled profile) fail instead of returning nothing.
        assert expected.empty
        return
    assert_same(got, expected, ordered=bool(re.search(r"ORDER BY [^()]*$", sql.load(name))))
