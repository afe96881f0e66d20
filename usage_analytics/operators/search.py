"""Best texts for many short queries at once, ranked by BM25.

Common words occur in nearly every text and say little, yet joining on them would pair every query
with every text. So each word's largest contribution to any score, and its k-th largest, are taken
first. The k-th largest of a query's best word is a score that k texts reach at least. Words that
can't reach it even together can't bring in a text by themselves: texts are found by the other
words, and only then scored by all of them. No text of the true top k is lost.

Even so, queries times texts grows faster than either. These pairs are never rows: a task holds the
postings of a block of texts and a block of queries, and gives the k best texts of its block for each.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usage_analytics.functions import words as wf
from usage_analytics.operators.ranking import count_by, top_k_per_group
from usage_analytics.session import stored

#: BM25's saturation of repeated words, and how much a text's length matters.
K1, B = 1.2, 0.75
#: Postings of a block of texts and queries of a block of queries; a task holds one of each.
BLOCK_POSTINGS, BLOCK_QUERIES = 4_000_000, 250_000
FOUND = "query bigint, block int, text int, score double"


def contributions(corpus: DataFrame, wanted: DataFrame) -> DataFrame:
    """What each wanted ``word`` adds to the score of each text holding it: word, source_file, part."""
    lines = corpus.select("source_file", "line_no", "line").distinct()
    counts = stored(count_by(lines.select("source_file", F.explode(wf.nonempty_words("line")).alias("word")), "source_file", "word"), "text-words")
    lengths = counts.groupBy("source_file").agg(F.sum("n").alias("length"))
    texts, mean = lengths.select(F.count(F.lit(1))).scalar(), lengths.select(F.avg("length")).scalar()
    found = counts.join(wanted.select("word").distinct(), "word", "left_semi")
    df = found.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    rarity = F.log(1 + (texts - F.col("df") + 0.5) / (F.col("df") + 0.5))
    part = rarity * (K1 + 1) * F.col("n") / (F.col("n") + K1 * (1 - B + B * F.col("length") / mean))
    return found.join(df, "word").join(lengths, "source_file").select("word", "source_file", part.alias("part"))


def deciding_words(queries: DataFrame, parts: DataFrame, k: int) -> DataFrame:
    """The rows (query, word) of ``queries`` without which no text can be among a query's k best."""
    best = parts.groupBy("word").agg(F.max("part").alias("best"))
    kth = top_k_per_group(parts, ["word"], [F.desc("part")], k).where(F.col("pos") == k).select("word", F.col("part").alias("kth"))
    rated = queries.join(best.join(kth, "word", "left"), "word")
    query = Window.partitionBy("query")
    together = F.sum("best").over(query.orderBy("best", "word"))
    # Scores are rounded, so what comes close counts as reached.
    reached = F.coalesce(F.max("kth").over(query), F.lit(0.0)) - 1e-6
    return rated.select("query", "word", (together >= reached).alias("decides")).where("decides").drop("decides")


def _best_in_block(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The k best texts of a block for each of many queries, equal scores by the texts' numbers."""

    def lists(table: pa.Table, name: str) -> tuple[pa.Array, np.ndarray]:
        column = table[name]
        ends = np.cumsum(pc.list_value_length(column).to_numpy())
        return pc.list_flatten(column), np.append(0, ends).astype(np.int64)

    def run(postings: pa.Table, queries: pa.Table) -> pa.Table:
        rows = []
        if len(postings) and len(queries):
            numbers, begins = lists(postings, "texts")
            texts, parts = (pc.struct_field(numbers, i).to_numpy() for i in range(2))
            best = np.maximum.reduceat(parts, begins[:-1])
            words, starts = lists(queries, "words")
            place = pc.index_in(pc.struct_field(words, 0), value_set=postings["word"].combine_chunks())
            place, decides = pc.fill_null(place, -1).to_numpy(), pc.struct_field(words, 1).to_numpy(zero_copy_only=False)
            total = np.zeros(texts.max() + 1)
            for query, low, high in zip(queries["query"].to_pylist(), starts[:-1], starts[1:], strict=True):
                own = place[low:high]
                finding, others = own[(own >= 0) & decides[low:high]], own[(own >= 0) & ~decides[low:high]]
                for word in finding:
                    total[texts[begins[word]:begins[word + 1]]] += parts[begins[word]:begins[word + 1]]
                found = np.flatnonzero(total)
                score = total[found]
                total[found] = 0
                if len(others) and len(found) > k:
                    near = score + best[others].sum() >= np.partition(score, -k)[-k] - 1e-6
                    found, score = found[near], score[near]
                for word in others:
                    there = texts[begins[word]:begins[word + 1]]
                    at = np.minimum(np.searchsorted(there, found), len(there) - 1)
                    score += np.where(there[at] == found, parts[begins[word] + at], 0)
                score = np.round(score, 9)
                if len(found) > k:
                    last = np.partition(score, -k)[-k]
                    above = np.flatnonzero(score > last)
                    chosen = np.append(above, np.flatnonzero(score == last)[:k - len(above)])
                    found, score = found[chosen], score[chosen]
                rows.append((np.full(len(found), query), found, score))
        query, text, score = map(np.concatenate, zip(*rows, strict=True)) if rows else np.zeros((3, 0))
        block = np.full(len(query), postings["block"][0].as_py() if len(postings) else 0, np.int32)
        return pa.table({"query": query.astype(np.int64), "block": block, "text": text.astype(np.int32), "score": score})

    return run


def search_texts(corpus: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """item_id, rank, source_file and score of the k texts that match the words of each title best.

    Titles with the same words are searched for once. Equal scores, after 9 decimals, are ranked by
    source_file.
    """
    words = F.array_sort(F.array_distinct(wf.nonempty_words(F.coalesce("title", F.lit("")))))
    titles = stored(items.select("item_id", F.array_join(words, " ").alias("line")).where("line != ''"), "titles")
    lines = stored(titles.select("line").distinct().withColumn("query", F.monotonically_increasing_id()), "queries")
    queries = lines.select("query", F.explode(F.split("line", " ")).alias("word"))
    parts = stored(contributions(corpus, queries), "word-parts")
    text_blocks, query_blocks = parts.count() // BLOCK_POSTINGS + 1, lines.count() // BLOCK_QUERIES + 1
    # Texts are numbered by name within their block.
    block = F.pmod(F.xxhash64("source_file"), F.lit(text_blocks)).cast("int")
    number = F.row_number().over(Window.partitionBy("block").orderBy("source_file"))
    texts = stored(parts.select("source_file").distinct().withColumn("block", block).withColumn("text", number), "texts")
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    posting = F.array_sort(F.collect_list(F.struct("text", "part"))).alias("texts")
    postings = parts.join(texts, "source_file").groupBy("block", "word").agg(posting).select("block", "word", "texts", every(query_blocks, "queries"))
    decided = queries.join(deciding_words(queries, parts, k).withColumn("decides", F.lit(True)), ["query", "word"], "left")
    asked = decided.groupBy("query").agg(F.collect_list(F.struct("word", F.coalesce("decides", F.lit(False)).alias("decides"))).alias("words"))
    asked = asked.select("query", "words", F.pmod(F.xxhash64("query"), F.lit(query_blocks)).cast("int").alias("queries"), every(text_blocks, "block"))
    found = postings.groupBy("block", "queries").cogroup(asked.groupBy("block", "queries")).applyInArrow(_best_in_block(k), FOUND)
    named = stored(found, "found-texts").join(texts, ["block", "text"]).select("query", "source_file", "score")
    ranked = top_k_per_group(named, ["query"], [F.desc("score"), F.asc("source_file")], k, pos="rank")
    return titles.join(lines, "line").join(ranked, "query").select("item_id", F.col("rank").cast("int").alias("rank"), "source_file", "score")
