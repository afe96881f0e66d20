"""Helpers to run the DuckDB statement of a query and compare it with the Spark result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

from usage_analytics.operators import sql

TABLES = ("access_log", "corpus_lines", "rating_lines", "item_lines", "new_user_ratings", "documents")


def duck(data_dir: str, name: str) -> pd.DataFrame:
    """Result of the query's SQL over the tables of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.sql(sql.load(name)).df()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((1, str(v)))
    return tuple(out)


def rows(pdf: pd.DataFrame, ordered: bool = False) -> list[tuple]:
    """Plain values of all rows, in their own order if ``ordered``, else sorted."""
    recs = [tuple(_norm(v) for v in r) for r in pdf.astype(object).itertuples(index=False, name=None)]
    return recs if ordered else sorted(recs, key=_sort_key)


def assert_same(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel: float = 1e-6, ordered: bool = False) -> None:
    assert list(spark_pdf.columns) == list(duck_pdf.columns), (list(spark_pdf.columns), list(duck_pdf.columns))
    a, b = rows(spark_pdf, ordered), rows(duck_pdf, ordered)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} expected"
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                assert u is not None and v is not None and math.isclose(u, v, rel_tol=rel, abs_tol=1e-9), (x, y)
            elif isinstance(u, dt.date) and isinstance(v, dt.date):
                as_date = (lambda d: d.date() if isinstance(d, dt.datetime) else d)
                if isinstance(u, dt.datetime) != isinstance(v, dt.datetime):
                    u, v = as_date(u), as_date(v)
                assert u == v, (x, y)
            else:
                assert u == v, (x, y)
