"""Ranked lexical search of all documents for a set of items, as blocked matrix products.

Items are cut into tiles with a compact vocabulary of their own. Documents become rows of term
impacts over that vocabulary, a few hundred at a time, and one matrix product scores a tile of
items against a tile of documents. All values are whole numbers: columns are grouped so that no
sum reaches 2**53, where float64 stops being exact, and the groups are added as integers.

Each task keeps the best documents of every item, with all that tie for the last place until ids
have decided, so what it sends on doesn't grow with its documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usage_analytics.llm.shared import stored, text_of

#: ASCII letters and digits, and every byte of a character beyond ASCII.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Bytes of item texts that one pass over the documents serves; the driver and every task hold them.
PASS_BYTES = 4 << 20
#: Items and documents in a tile.
ITEM_TILE, DOC_TILE = 64, 512
#: No term of a document has a larger impact.
MOST_IMPACT = 1_000_000

SCORES = "item int, doc_id bigint, score bigint"


def terms(text: bytes) -> list[bytes]:
    """The terms of a text in order; only A to Z are lower-cased."""
    return TERM.findall(text.lower())


def weight(n_docs: int, df: int) -> int:
    """How much a term counts that ``df`` of ``n_docs`` documents hold."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))


def _count(column: dict[bytes, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Documents holding each term; the last two rows are the documents with any term and all their terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(column) + 2, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                words = terms(text.as_py())
                if words:
                    found[[column[w] for w in column.keys() & set(words)]] += 1
                    found[-2:] += 1, len(words)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found), dtype=np.int32)), pa.array(found)], ["term", "n"])

    return run


class ItemTile:
    """A few items over the columns of their own terms, in groups whose scores stay exact."""

    def __init__(self, first: int, items: list[set[int]], weights: np.ndarray):
        self.first, self.size = first, len(items)
        columns = np.array(sorted(set().union(*items)), dtype=np.int64)
        matrix = np.array([np.isin(columns, list(item)) for item in items]).reshape(len(items), len(columns)) * weights[columns]
        group = np.cumsum(weights[columns]) * MOST_IMPACT >> 52
        self.groups = [(columns[group == g], matrix[:, group == g].astype(np.float64)) for g in np.unique(group)]

    def score(self, impacts: np.ndarray) -> np.ndarray:
        """Scores of every item and document."""
        scores = np.zeros((self.size, len(impacts)), dtype=np.int64)
        for columns, matrix in self.groups:
            scores += (matrix @ impacts[:, columns].T).astype(np.int64)
        return scores


def best(item: np.ndarray, doc_id: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best rows of each item, equal scores by document id."""
    order = np.lexsort((doc_id, -score, item))
    item, doc_id, score = item[order], doc_id[order], score[order]
    first = np.searchsorted(item, item)
    keep = np.arange(len(item)) - first < k
    return item[keep], doc_id[keep], score[keep]


def _search(column: dict[bytes, int], tiles: list[ItemTile], n_docs: int, n_terms: int, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_items = tiles[-1].first + tiles[-1].size
        top = tuple(np.zeros(0, dtype=np.int64) for _ in range(3))
        for batch in batches:
            for low in range(0, batch.num_rows, DOC_TILE):
                part = batch.slice(low, DOC_TILE)
                impacts = np.zeros((part.num_rows, len(column)))
                for row, text in enumerate(part["text"]):
                    words = terms(text.as_py())
                    counts = Counter(map(column.get, words))
                    counts.pop(None, None)
                    if counts:
                        length = 10 + 90 * len(words) * n_docs // n_terms
                        tf = np.fromiter(counts.values(), dtype=np.int64)
                        impacts[row, list(counts)] = 1_000_000_000 * tf // (1000 * tf + 8 * length)
                # An item that has k documents only needs those that reach its last one.
                last = np.ones(n_items, dtype=np.int64)
                full = np.flatnonzero(np.bincount(top[0], minlength=n_items) == k)
                last[full] = top[2][np.searchsorted(top[0], full, side="right") - 1]
                found, ids = [top], part["doc_id"].to_numpy(zero_copy_only=False)
                for tile in tiles:
                    scores = tile.score(impacts)
                    item, doc = np.nonzero(scores >= last[tile.first:tile.first + tile.size, None])
                    found.append((item + tile.first, ids[doc], scores[item, doc]))
                top = best(*map(np.concatenate, zip(*found, strict=True)), k)
        yield pa.RecordBatch.from_arrays([pa.array(top[0].astype(np.int32)), *map(pa.array, top[1:])], ["item", "doc_id", "score"])

    return run


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the k best documents for every item.

    A document's score sums, over the item's different terms, the term's weight times its impact in
    the document, which grows with its occurrences and shrinks with the document's length. Only
    scores above 0 count; equal ones are ranked by doc_id. Null texts have no terms. Rows that share
    an item_id, null included, are one item with the terms of all of them. Documents without a doc_id
    are left out; rows that repeat one are ranked one by one. Other columns are ignored.

    Items are served in passes over the documents, as many as ``PASS_BYTES`` asks for.
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint").alias("doc_id"), text_of().cast("binary").alias("text"))
    items = items.select("item_id", text_of().cast("binary").alias("text"))
    passes = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_BYTES + 1
    found = []
    for number in range(passes):
        wanted: dict[int | None, set[bytes]] = {}
        for item_id, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).toLocalIterator():
            wanted.setdefault(item_id, set()).update(terms(bytes(text)))
        column = {term: i for i, term in enumerate(sorted(set().union(*wanted.values())))}
        counted = texts.mapInArrow(_count(column), "term int, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
        df = dict(counted.toLocalIterator())
        n_docs, n_terms = df.get(len(column), 0), df.get(len(column) + 1, 0)
        if not column or not n_docs:
            continue
        weights = np.array([weight(n_docs, df[i]) for i in range(len(column))], dtype=np.int64)
        columns = [{column[t] for t in words} for words in wanted.values()]
        tiles = [ItemTile(i, columns[i:i + ITEM_TILE], weights) for i in range(0, len(columns), ITEM_TILE)]
        scored = texts.mapInArrow(_search(column, tiles, n_docs, n_terms, k), SCORES)
        rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
        ids = docs.sparkSession.createDataFrame(list(enumerate(wanted)), f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        ranked = scored.withColumn("rank", rank).where(F.col("rank") <= k).join(F.broadcast(ids), "item")
        found.append(stored(ranked.select("item_id", "rank", "doc_id", "score"), "ranked-documents"))
    if not found:
        return items.limit(0).select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("bigint").alias("doc_id"), F.lit(0).cast("bigint").alias("score"))
    return reduce(DataFrame.union, found)
