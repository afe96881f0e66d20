"""A quality classifier: a factorisation machine over hashed words, structure figures and metadata.

A text's score is a bias, plus a weight per feature, plus the low-rank interaction of
every pair of its features. The pairs are never listed: their sum is half of the squared
sum of the feature vectors minus the sum of their squares, which takes linear time.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usage_analytics.llm.shared import text_of

WORD_BUCKETS = 1 << 15
MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
#: What is no mark, and a table that turns marks to '!' and white space to ' '.
LETTERS = bytes(set(range(256)) - set(MARKS))
MARKED = bytes.maketrans(MARKS + b"\t\n\r", b"!" * len(MARKS) + b"   ")
FIGURES = 12
#: Texts scored at once; bounds the memory of a task.
SLICE = 256


@dataclass(frozen=True)
class Machine:
    """A fitted model: bias, one weight and one vector per feature."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray


def figures(text: bytes, words: list[bytes], distinct: int, n_chars: float) -> list[float]:
    """Structure of a text and its recorded length, each figure between 0 and about 1."""
    size, count = max(1, len(text)), max(1, len(words))
    lines = text.split(b"\n")
    return [
        1.0 if words else 0.0,
        len(text.translate(None, LETTERS)) / size,
        sum(map(bytes.isupper, words)) / count,
        (text.translate(MARKED) + b" ").count(b"!! ") / count,
        words.count(b"|") / count,
        sum(map(bytes.__eq__, words, words[1:])) / count,
        distinct / count,
        len(set(lines)) / len(lines),
        sum(map(bytes.isdigit, words)) / count,
        min(2.0, size / count / 10),
        np.log1p(count) / 10,
        np.log1p(max(0.0, n_chars)) / 12,
    ]


def features(text: bytes, n_chars: float) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values: the structure figures, then the hashed distinct words at unit length."""
    words = text.split()
    distinct = set(words)
    hashed = np.unique(np.fromiter(map(zlib.crc32, distinct), np.int64, len(distinct)) % WORD_BUCKETS)
    ids = np.concatenate([np.arange(FIGURES), hashed + FIGURES]).astype(np.int32)
    values = np.full(len(ids), 1 / np.sqrt(max(1, len(hashed))), np.float32)
    values[:FIGURES] = figures(text, words, len(distinct), n_chars)
    return ids, values


def _margins(model: Machine, ids: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores before the logistic function, and the sum of the feature vectors of every text."""
    scaled = model.vectors[ids] * values[:, None]
    sums = np.add.reduceat(scaled, starts, axis=0)
    squares = np.add.reduceat((scaled * scaled).sum(axis=1), starts)
    linear = np.add.reduceat(model.weights[ids] * values, starts)
    return model.bias + linear + 0.5 * ((sums * sums).sum(axis=1) - squares), sums


def _joined(rows: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, values = (np.concatenate(part) for part in zip(*rows, strict=True))
    return ids, values, np.cumsum([0] + [len(i) for i, _ in rows[:-1]])


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rank: int = 4, epochs: int = 6, seed: int = 7) -> Machine:
    """Fit by stochastic gradient descent with per-feature step sizes.

    With fewer than two different labels the model is constant at their smoothed mean.
    """
    draw = np.random.default_rng(seed)
    size = FIGURES + WORD_BUCKETS
    rate = (labels.sum() + 0.5) / (len(labels) + 1)
    bias = float(np.log(rate / (1 - rate)))
    weights, vectors = np.zeros(size, np.float32), draw.normal(0, 0.05, (size, rank)).astype(np.float32)
    if len(set(labels.tolist())) < 2:
        return Machine(bias, weights, np.zeros_like(vectors))
    weight_steps, vector_steps = np.full(size, 1e-2, np.float32), np.full((size, rank), 1e-2, np.float32)
    for _ in range(epochs):
        order = draw.permutation(len(rows))
        for at in range(0, len(order), 32):
            batch = order[at : at + 32]
            ids, values, starts = _joined([rows[i] for i in batch])
            margin, sums = _margins(Machine(bias, weights, vectors), ids, values, starts)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[batch]).astype(np.float32)
            per_value = np.repeat(error, np.diff(np.append(starts, len(ids)))) * values
            pull = per_value[:, None] * (np.repeat(sums, np.diff(np.append(starts, len(ids))), axis=0) - vectors[ids] * values[:, None])
            order_ids = np.argsort(ids, kind="stable")
            used, first = np.unique(ids[order_ids], return_index=True)
            slope, slopes = np.add.reduceat(per_value[order_ids], first), np.add.reduceat(pull[order_ids], first, axis=0)
            slope = slope / len(batch) + 1e-5 * weights[used]
            slopes = slopes / len(batch) + 1e-4 * vectors[used]
            weight_steps[used] += slope**2
            vector_steps[used] += slopes**2
            weights[used] -= 0.2 * slope / np.sqrt(weight_steps[used])
            vectors[used] -= 0.05 * slopes / np.sqrt(vector_steps[used])
            bias -= 0.05 * float(error.mean())
    return Machine(bias, weights, vectors)


def _inputs(docs: DataFrame) -> DataFrame:
    length = F.col("n_chars").cast("double") if "n_chars" in docs.columns else F.lit(None).cast("double")
    return docs.select(F.col("doc_id"), text_of().cast("binary").alias("text"), F.coalesce(length, F.length(text_of()).cast("double")).alias("n_chars"))


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of the documents that never takes part in fitting, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", most_rows: int = 6000) -> Machine:
    """Fit on at most ``most_rows`` labelled documents, drawn by hash from those not held out.

    Rows without a label or text are left out of the fit.
    """
    drawn = (
        labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
        .select("doc_id", F.col(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    )

    def to_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [features(t, n) for t, n in zip(batch["text"], batch["n_chars"], strict=True)]
            yield pd.DataFrame({"label": batch["label"], "ids": [i.tobytes() for i, _ in rows], "values": [v.tobytes() for _, v in rows]})

    sample = _inputs(docs).join(F.broadcast(drawn), "doc_id").select("label", "text", "n_chars")
    found = sample.mapInPandas(to_features, "label double, ids binary, values binary").collect()
    found.sort(key=lambda r: (r["ids"], r["values"]))
    rows = [(np.frombuffer(r["ids"], np.int32), np.frombuffer(r["values"], np.float32)) for r in found]
    return fit(rows, np.array([r["label"] for r in found]))


def _scorer(model: Machine) -> Callable[[Iterator[tuple[pd.Series, pd.Series]]], Iterator[pd.Series]]:
    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, lengths in batches:
            scores = []
            for at in range(0, len(texts), SLICE):
                rows = [features(t, n) for t, n in zip(texts[at : at + SLICE], lengths[at : at + SLICE], strict=True)]
                margin, _ = _margins(model, *_joined(rows))
                scores.append(1 / (1 + np.exp(-np.clip(margin, -30, 30))))
            yield pd.Series(np.concatenate(scores) if scores else np.zeros(0), dtype="float64")

    return score


def score(model: Machine, text: Column, n_chars: Column) -> Column:
    """Probability (0 to 1) that a text, given as UTF-8 bytes, is good."""
    apply = F.pandas_udf(_scorer(model), "double")
    return apply(text, n_chars)


def classify(docs: DataFrame, model: Machine, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score and predicted for every row of ``docs``, whatever its id or text.

    Null texts count as empty and a null n_chars as the text's own length; every row gets a
    score. Equal texts of equal n_chars score alike, and repeated rows are scored each time.
    """
    scored = _inputs(docs).select("doc_id", held_out().alias("held_out"), score(model, F.col("text"), F.col("n_chars")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, model: Machine, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with all their columns."""
    length = F.col("n_chars").cast("double") if "n_chars" in docs.columns else F.lit(None).cast("double")
    length = F.coalesce(length, F.length(text_of()).cast("double"))
    rows = docs.select(F.struct("*").alias("_row"), score(model, text_of().cast("binary"), length).alias("_score"))
    return rows.filter(F.col("_score") >= threshold).select("_row.*")
