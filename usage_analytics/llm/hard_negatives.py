"""Hard negatives for contrastive training, mined with the threshold algorithm.

A block of vectors has one list per dimension, sorted by that component. For an anchor the lists
are read side by side from the end that raises its score: from the top where the anchor's own
component is positive, from the bottom where it is negative. Every vector met gets its exact score.
What no list has shown yet can't score more than the components just read would together; once
that threshold is strictly below the last score still wanted in every window, reading stops.

Anchors first find their positives, the best vectors of their own label. Each positive then opens a
window of scores, some way below its own, for vectors of other labels.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usage_analytics.llm.shared import stored

#: Vectors and anchors that meet in one task.
INDEX_BLOCK, ANCHOR_BLOCK = 8192, 4096
#: Entries read from every list in the first step; each step reads twice as many as the one before.
FIRST_STEP = 8

POSITIVES = "anchor_id bigint, positive_id bigint, positive_score bigint"
NEGATIVES = f"{POSITIVES}, negative_id bigint, negative_score bigint"


class SortedLists:
    """Vectors of whole numbers with the order of every dimension."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.order = vectors, np.argsort(vectors, axis=0, kind="stable")
        #: List entries read so far.
        self.read = 0

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[float, float]], k: int) -> list[np.ndarray]:
        """For each window (lowest and highest score) the allowed rows that can be among its k best.

        All rows that tie with the k-th are included.
        """
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        n, depth, step = len(self.vectors), 0, FIRST_STEP
        seen, scores = np.zeros(n, dtype=bool), np.zeros(n, dtype=np.int64)
        found = [np.zeros(0, dtype=np.int64) for _ in windows]
        while depth < n:
            end = min(n, depth + step)
            rows = np.append(self.order[n - end:n - depth, up], self.order[depth:end, down])
            self.read += len(rows)
            fresh = np.zeros(n, dtype=bool)
            # An anchor of zeros scores 0 with everything, and no list tells the rows apart.
            fresh[rows if len(rows) else slice(None)] = True
            fresh = np.flatnonzero(fresh & ~seen)
            seen[fresh] = True
            scores[fresh] = self.vectors[fresh] @ anchor
            threshold = self.vectors[self.order[n - end, up], up] @ anchor[up] + self.vectors[self.order[end - 1, down], down] @ anchor[down]
            fresh = fresh[allowed[fresh]]
            done = True
            for i, (low, high) in enumerate(windows):
                inside = np.append(found[i], fresh[(scores[fresh] >= low) & (scores[fresh] <= high)])
                last = low
                if len(inside) >= k:
                    last = np.partition(scores[inside], len(inside) - k)[len(inside) - k]
                    inside = inside[scores[inside] >= last]
                found[i] = inside
                done &= bool(threshold < last)
            if done or not len(rows):
                break
            depth, step = end, 2 * step
        return found


def window_below(score: int, lowest: int, highest: int) -> tuple[int, int]:
    """The whole scores from ``lowest`` to ``highest`` percent of ``score``."""
    return -(-lowest * score // 100), highest * score // 100


def _by_size(anchors: pd.DataFrame, block: pd.DataFrame) -> Iterable[tuple[pd.DataFrame, pd.DataFrame, SortedLists]]:
    """Anchors and vectors with the same number of dimensions."""
    if len(anchors) and len(block):
        sizes, lengths = anchors["vector"].map(len), block["vector"].map(len)
        for size in set(sizes) & set(lengths):
            rows = block[lengths == size]
            yield anchors[sizes == size], rows, SortedLists(np.array(rows["vector"].tolist(), dtype=np.int64).reshape(len(rows), size))


def _trim(rows: list[tuple], k: int) -> list[tuple]:
    """The k best of one list of (.., id, score), ties by id."""
    return sorted(rows, key=lambda r: (-r[-1], r[-2]))[:k]


def _find_positives(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def run(anchors: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        out = []
        for own, rows, _ in _by_size(anchors, block):
            for label, group in own.groupby("label"):
                same = rows[rows["label"] == label]
                if not len(same):
                    continue
                ids, lists = same["vec_id"].to_numpy(), SortedLists(np.array(same["vector"].tolist(), dtype=np.int64))
                for anchor_id, vector in zip(group["vec_id"], group["vector"], strict=True):
                    vector = np.asarray(vector, dtype=np.int64)
                    members, = lists.best(vector, ids != anchor_id, [(-math.inf, math.inf)], k)
                    out += _trim([(anchor_id, ids[m], int(lists.vectors[m] @ vector)) for m in members], k)
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score"])

    return run


def _find_negatives(k: int, lowest: int, highest: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def run(anchors: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        out = []
        for own, rows, lists in _by_size(anchors, block):
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            for anchor in own.itertuples():
                vector = np.asarray(anchor.vector, dtype=np.int64)
                # Of a negative score, more percent are less, so its window is empty.
                positives = [p for p in anchor.positives if p["positive_score"] >= 0]
                windows = [window_below(int(p["positive_score"]), lowest, highest) for p in positives]
                for p, members in zip(positives, lists.best(vector, labels != anchor.label, windows, k) if windows else [], strict=True):
                    head = (anchor.vec_id, p["positive_id"], p["positive_score"])
                    out += _trim([(*head, ids[m], int(lists.vectors[m] @ vector)) for m in members], k)
        return pd.DataFrame(out, columns=[c.split()[0] for c in NEGATIVES.split(", ")])

    return run


def mine(vectors: DataFrame, positives: int = 5, negatives: int = 10, anchor_every: int = 100, lowest: int = 30, highest: int = 90, scale: int = 256) -> DataFrame:
    """anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    Anchors are the rows whose vec_id is divisible by ``anchor_every``; their positives are the best
    ``positives`` other rows with the same label. For each positive the best ``negatives`` rows with
    another label are returned that score from ``lowest`` to ``highest`` percent of what it scores.
    Scores are inner products with the anchor, of components floor(scale * x); they must fit into 64
    bits. Ties go to the smaller vec_id. Rows with a null id or label, a null vector, or a component
    that is null or not finite take no part; vectors of different lengths don't match; whole repeated
    rows count once. Without anchors the result is empty.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(whole).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")
    ).distinct()
    is_anchor = F.col("vec_id") % anchor_every == 0
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if(is_anchor)).first()
    blocks, anchor_blocks = n_rows // INDEX_BLOCK + 1, n_anchors // ANCHOR_BLOCK + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    meet = lambda df: df.select("*", place(anchor_blocks).alias("a"), every(blocks).alias("b")).groupBy("a", "b")
    index = rows.select("*", place(blocks).alias("b"), every(anchor_blocks).alias("a")).groupBy("a", "b")
    anchors = rows.where(is_anchor)

    found = meet(anchors).cogroup(index).applyInPandas(_find_positives(positives), POSITIVES)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    nearest = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives)
    nearest = nearest.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    anchors = stored(anchors.join(nearest, "vec_id"), "anchors")

    found = meet(anchors).cogroup(index).applyInPandas(_find_negatives(negatives, lowest, highest), NEGATIVES)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
