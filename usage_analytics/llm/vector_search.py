"""Exact top-k inner-product search, score at a time.

Vectors become whole numbers. An index block keeps each component that isn't 0 as a posting of
its vector and dimension, in segments by falling impact: the size of the component, quantised
to powers of two. For a query the segments are added up in that order. After each one, what is
still missing from a score is bounded by the length of the vector's unread part, so vectors that
can no longer reach the k-th best score drop out. Once only a few are left, the other segments are
skipped, and the scores of those few are computed in whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors per index block and queries per query block; together they bound a task's memory.
INDEX_BLOCK, QUERY_BLOCK = 8192, 8192
#: Reading stops when no more vectors than this, or than k, can be among the best.
FEW = 64


class ImpactIndex:
    """The postings of a block of vectors, by falling quantised impact."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        row, dimension = np.nonzero(vectors)
        value = vectors[row, dimension].astype(np.float64)
        impact = np.frexp(value)[1]
        #: Row, dimension and value of each segment's postings, and the lengths of all vectors' parts after it.
        self.segments, left = [], np.bincount(row, value * value, len(vectors))
        for level in np.unique(impact)[::-1]:
            own = impact == level
            left = left - np.bincount(row[own], value[own] ** 2, len(vectors))
            # Sums of squares that should be 0 can miss it by rounding.
            unread = np.sqrt(np.maximum(left, 0) + 1e-12 * left.max(initial=0)) if level > impact.min() else np.zeros(len(vectors))
            self.segments.append((row[own], dimension[own], value[own], unread))
        #: Postings read so far.
        self.read = 0

    def best(self, query: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
        """Allowed rows that can be among the query's k best, all of those included."""
        scores, length, possible = np.zeros(len(self.vectors)), np.linalg.norm(query.astype(np.float64)), allowed
        for row, dimension, value, unread in self.segments:
            if np.count_nonzero(possible) <= max(k, FEW):
                break
            self.read += len(row)
            scores += np.bincount(row, query[dimension] * value, len(scores))
            # Rounding grows with the terms of a sum, not with the sum.
            missing = length * unread + 1e-9 * length * np.abs(value).max() * self.vectors.shape[1]
            proven = np.where(allowed, scores - missing, -np.inf)
            possible = allowed & (scores + missing >= np.partition(proven, len(proven) - k)[len(proven) - k])
        return np.flatnonzero(possible)


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query_id, vec_id, score) of each query's k best of a block; ties go to the smaller id."""
    index, out = ImpactIndex(vectors), []
    for query, query_id in zip(queries, query_ids, strict=True):
        members = index.best(query, ids != query_id, min(k, len(ids)))
        exact = vectors[members] @ query
        out += [(int(query_id), int(ids[members[j]]), int(exact[j])) for j in np.lexsort((ids[members], -exact))[:k]]
    return out


def _matrix(column: pd.Series, size: int) -> np.ndarray:
    return np.array(column.tolist(), dtype=np.int64).reshape(len(column), size)


def _search(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        block = block.sort_values("vec_id")
        sizes, lengths = queries["vector"].map(len), block["vector"].map(len)
        for size in set(sizes) & set(lengths) if len(queries) and len(block) else ():
            q, b = queries[sizes == size], block[lengths == size]
            found += best_in_block(_matrix(q["vector"], size), q["vec_id"].to_numpy(), _matrix(b["vector"], size), b["vec_id"].to_numpy(), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    return search


def top_k(vectors: DataFrame, k: int = 5, query_every: int = 50, scale: int = 256) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k best vectors for every query.

    Queries are the rows whose vec_id is divisible by ``query_every``; all rows with another id
    are candidates. Components count as floor(scale * x). Vectors that are null or have null or
    non-finite components take no part; vectors of different lengths do not match. Ties go to
    the smaller vec_id. Rows that repeat an id and vector count once, so that no vector fills
    two ranks. Scores must fit into 64 bits. Without queries the result is empty.
    """
    component = lambda x: F.floor(x.cast("double") * scale)
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = (
        vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).filter(whole)
        .select(F.col("vec_id").cast("bigint").alias("vec_id"), F.transform("embedding", component).alias("vector"))
    )
    is_query = F.col("vec_id") % query_every == 0
    n_rows, n_queries = rows.agg(F.count("*"), F.count_if(is_query)).first()
    index_blocks, query_blocks = n_rows // INDEX_BLOCK + 1, n_queries // QUERY_BLOCK + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    queries = rows.filter(is_query).distinct().select("*", place(query_blocks).alias("q"), every(index_blocks).alias("b"))
    index = rows.distinct().select("*", place(index_blocks).alias("b"), every(query_blocks).alias("q"))
    found = queries.groupBy("q", "b").cogroup(index.groupBy("q", "b")).applyInPandas(_search(k), "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
