"""Word statistics over corpus lines.

Tokenising and normalising are array expressions evaluated inside each row,
so every query is one scan, one ``explode`` and one map-side combined
aggregate. The empty word is a hot key (about one token in twenty); partial
aggregation folds it to one counter per task before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usage_analytics.functions import words as wf
from usage_analytics.operators import sketches
from usage_analytics.operators.ranking import count_by, numbered, top_k
from usage_analytics.sources.sinks import count_line

POSITION = ["source_file", "line_no"]
#: Folders of a written word index.
SHELVES = 64


def tokenize(corpus: DataFrame) -> DataFrame:
    """One row per token with its 1-based position in the line (empty tokens counted)."""
    exploded = corpus.select("source_file", "line_no", F.posexplode(wf.tokens("line")).alias("p", "token"))
    return exploded.select("source_file", "line_no", (F.col("p") + 1).cast("int").alias("pos"), "token")


def word_rows(corpus: DataFrame, *keep: str) -> DataFrame:
    """One row per token: the normalised ``word`` plus the requested input columns."""
    return corpus.select(*keep, F.explode(wf.words("line")).alias("word"))


def normalize_words(corpus: DataFrame) -> DataFrame:
    """Every distinct raw token with its normalised word."""
    toks = corpus.select(F.explode(wf.tokens("line")).alias("token")).distinct()
    return toks.select("token", wf.normalize("token").alias("word"))


def word_counts(corpus: DataFrame) -> DataFrame:
    """Tokens per normalised word, the empty word included."""
    return count_by(word_rows(corpus), "word")


def word_count_lines(corpus: DataFrame) -> DataFrame:
    """The word counts as '(word,n)' text lines."""
    return word_counts(corpus).select(count_line("word", "n").alias("value"))


def top_words(corpus: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent words, ties by word, numbered 1..k."""
    order = [F.desc("n"), F.asc("word")]
    best = top_k(word_counts(corpus), k, order)
    return numbered(best, order).select(F.col("pos").cast("int"), "word", "n")


def word_counts_by_file(corpus: DataFrame) -> DataFrame:
    """Tokens per (document, word)."""
    return count_by(word_rows(corpus, "source_file"), "source_file", "word")


def document_frequency(corpus: DataFrame) -> DataFrame:
    """Documents containing each non-empty word."""
    pairs = corpus.select("source_file", F.explode(wf.nonempty_words("line")).alias("word")).distinct()
    return pairs.groupBy("word").agg(F.count(F.lit(1)).alias("docs"))


def word_index(corpus: DataFrame) -> DataFrame:
    """Per non-empty word and document containing it: the numbers of the lines with that word, ascending."""
    places = corpus.select("source_file", F.col("line_no").cast("bigint").alias("line_no"), F.explode(wf.nonempty_words("line")).alias("word"))
    return places.groupBy("word", "source_file").agg(F.array_sort(F.collect_set("line_no")).alias("lines"))


def _shelf(word: Column) -> Column:
    return F.pmod(F.hash(word), F.lit(SHELVES))


def write_word_index(index: DataFrame, path: str) -> None:
    """Write the index to a new folder, dealt over SHELVES folders by word; common words may fill several files."""
    order = ["shelf", "word", "source_file"]
    dealt = index.withColumn("shelf", _shelf(F.col("word"))).repartitionByRange(*order).sortWithinPartitions(*order)
    dealt.write.partitionBy("shelf").parquet(path)


def look_up(index: DataFrame, word: str) -> DataFrame:
    """The documents and lines of one word in a written index, read from its shelf only."""
    return index.where((F.col("shelf") == _shelf(F.lit(word))) & (F.col("word") == word)).select("word", "source_file", "lines")


def tf_idf(corpus: DataFrame) -> DataFrame:
    """Term frequency times inverse document frequency per (document, non-empty word).

    Each file position counts once. The document count D is a scalar
    subquery, so the plan never gathers rows to the driver.
    """
    lines = corpus.select(*POSITION, "line").distinct()
    counts = count_by(
        lines.select("source_file", F.explode(wf.nonempty_words("line")).alias("word")), "source_file", "word"
    )
    doc_totals = counts.groupBy("source_file").agg(F.sum("n").alias("doc_tokens"))
    df = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    n_docs = doc_totals.select(F.count(F.lit(1))).scalar()
    out = counts.join(doc_totals, "source_file").join(df, "word")
    tf = F.col("n") / F.col("doc_tokens")
    idf = F.log(n_docs / F.col("df"))
    return out.select(
        "source_file", "word", tf.cast("double").alias("tf"), idf.cast("double").alias("idf"),
        (tf * idf).cast("double").alias("tf_idf"),
    )


def bigram_counts(corpus: DataFrame, min_n: int = 1) -> DataFrame:
    """Adjacent non-empty word pairs within a line, counted over all rows."""
    w = wf.nonempty_words("line")
    pairs = F.arrays_zip(F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, 2, F.size(w)))
    rows = corpus.select(F.explode(F.when(F.size(w) > 1, pairs)).alias("p")).select(
        F.col("p.0").alias("first"), F.col("p.1").alias("second")
    )
    counted = count_by(rows, "first", "second")
    return counted.where(F.col("n") >= min_n) if min_n > 1 else counted


def likely_misspellings(counts: DataFrame, min_ratio: float = 10) -> DataFrame:
    """Pairs of words one letter apart, the suggestion at least ``min_ratio`` times as frequent.

    ``counts`` has word and n; only words of the letters a to z take part. Words that differ in one
    letter are alike once that letter is blanked out, and a word with one letter too many turns into
    the other one without it. So equal texts find all pairs, and no text is shared by more than 26
    words or, as a word itself, by more than those with one letter added.
    """
    words = counts.where(F.col("word").rlike("^[a-z]+$")).select("word", "n").checkpoint()
    places = F.sequence(F.lit(1), F.length("word"))
    without = lambda blank: F.transform(places, lambda i: F.concat(F.substring(F.col("word"), F.lit(1), i - 1), F.lit(blank), F.substring(F.col("word"), i + 1, F.length("word"))))
    blanked = words.select("word", "n", F.explode(without("_")).alias("text"))
    shorter = words.select("word", "n", F.explode(F.array_distinct(without(""))).alias("text"))
    other = lambda df, text: df.select(F.col("word").alias("suggestion"), F.col("n").alias("suggestion_n"), F.col(text).alias("text"))
    frequent = F.col("suggestion_n") >= min_ratio * F.col("n")
    found = [
        blanked.join(other(blanked, "text"), "text").where(frequent & (F.col("word") != F.col("suggestion"))),
        shorter.join(other(words, "word"), "text").where(frequent),
        words.withColumn("text", F.col("word")).join(other(shorter, "text"), "text").where(frequent),
    ]
    return reduce(DataFrame.union, [df.select("word", "suggestion", "n", "suggestion_n") for df in found])


def source_token_shares(documents: DataFrame) -> DataFrame:
    """Documents, tokens and share of all tokens per source; tokens are separated by spaces and line feeds."""
    tokens = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), "[ \n]", -1), lambda t: t != ""))
    sources = documents.groupBy("source").agg(F.count(F.lit(1)).alias("documents"), F.sum(tokens).alias("tokens"))
    total = F.nullif(sources.agg(F.sum("tokens")).scalar(), F.lit(0))
    return sources.select("source", "documents", "tokens", (F.col("tokens") / total).alias("token_share"))


def corpus_stats(corpus: DataFrame) -> DataFrame:
    """Documents, lines, blank lines, tokens, distinct words and empty words of the corpus."""
    per_line = corpus.select(
        "source_file",
        wf.is_blank("line").alias("blank"),
        F.size(wf.words("line")).alias("tokens"),
        F.size(F.filter(wf.words("line"), lambda x: x == "")).alias("empty"),
    )
    distinct_words = word_rows(corpus).select("word").distinct().select(F.count(F.lit(1))).scalar()
    stats = per_line.agg(
        F.countDistinct("source_file").alias("docs"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("blank"), 1)).alias("blank_lines"),
        F.coalesce(F.sum("tokens"), F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce(F.sum("empty"), F.lit(0)).cast("bigint").alias("empty_words"),
    )
    return stats.select(
        "docs", "lines", "blank_lines", "tokens", distinct_words.cast("bigint").alias("words"), "empty_words"
    )


def approx_word_counts(corpus: DataFrame, width: int = 8192, depth: int = 5) -> DataFrame:
    """Count-min estimates (never below the truth) for every distinct word."""
    est = sketches.count_min(word_rows(corpus), "word", width=width, depth=depth)
    return est.select("word", F.col("estimate").cast("bigint"))


def approx_distinct_words(corpus: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct words and the exact token count."""
    return word_rows(corpus).agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("words"),
        F.count(F.lit(1)).alias("tokens"),
    )
