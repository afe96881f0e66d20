"""Corpus jobs over ``<data_dir>/corpus_lines.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usage_analytics.operators import ratings, search, words
from usage_analytics.session import fresh_dir
from usage_analytics.sources.sinks import read_text, write_text
from usage_analytics.sources.tables import read_table


def _corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_lines")


def write_word_counts(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write '(word,n)' text lines to a new folder; fails if the folder exists."""
    write_text(words.word_count_lines(_corpus(spark, data_dir)), out_path)


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts written as '(word,n)' text files in a new folder, read back as (word, n).

    Words hold only letters and digits, so the last comma always separates the count.
    """
    out = fresh_dir(spark, "word-counts")
    write_word_counts(spark, data_dir, out)
    text = read_text(spark, out).select(F.regexp_extract("value", r"^\((.*),([0-9]+)\)$", 1).alias("word"),
                                        F.regexp_extract("value", r"^\((.*),([0-9]+)\)$", 2).alias("n"))
    return text.select("word", F.col("n").cast("bigint").alias("n"))


def word_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The '(word,n)' lines, written as text part files and read back from them."""
    out = fresh_dir(spark, "word-count-lines")
    write_word_counts(spark, data_dir, out)
    return read_text(spark, out)


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.tokenize(_corpus(spark, data_dir))


def normalize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.normalize_words(_corpus(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.top_words(_corpus(spark, data_dir))


def word_counts_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.word_counts_by_file(_corpus(spark, data_dir))


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.document_frequency(_corpus(spark, data_dir))


def word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word index, written as a table in a new folder and read back."""
    out = fresh_dir(spark, "word-index")
    words.write_word_index(words.word_index(_corpus(spark, data_dir)), out)
    return spark.read.schema("word string, source_file string, lines array<bigint>, shelf int").parquet(out).drop("shelf")


def tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.tf_idf(_corpus(spark, data_dir))


def bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.bigram_counts(_corpus(spark, data_dir))


def likely_misspellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.likely_misspellings(words.word_counts(_corpus(spark, data_dir)))


def search_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten texts of the corpus that match the words of every catalog title best."""
    return search.search_texts(_corpus(spark, data_dir), ratings.load_items(read_table(spark, data_dir, "item_lines")))


def source_token_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.source_token_shares(read_table(spark, data_dir, "documents").select("source", "text"))


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.corpus_stats(_corpus(spark, data_dir))


def approx_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.approx_word_counts(_corpus(spark, data_dir))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.approx_distinct_words(_corpus(spark, data_dir))
