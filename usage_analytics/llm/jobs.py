"""The operators applied to the tables of a data folder: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usage_analytics.llm import (
    exact_dedup, html_text, lexical_search, licenses, mixing, near_dedup, personal_data, pieces, quality, repeated_text,
    vector_search, warc,
)
from usage_analytics.session import fresh_dir

#: No source is read more often than this.
MOST_REPEATS = 1.5


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stays among its exact copies."""
    return exact_dedup.exact_duplicates(table(spark, data_dir, "documents"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.find_personal_data(table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector."""
    return vector_search.top_k(table(spark, data_dir, "embeddings"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return pieces.encode_and_decode(table(spark, data_dir, "documents"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    return licenses.scan(table(spark, data_dir, "documents")).drop("detections")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of near copies that every document belongs to."""
    return near_dedup.near_duplicates(table(spark, data_dir, "documents"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order in which documents are read so that small sources gain weight."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix(docs, most_repeats=MOST_REPEATS)
    return mixed.select("row.doc_id", "row.source", "pass", "block", "draw", "weight")


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_text(table(spark, data_dir, "pages"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, from a model fitted on the labelled ones."""
    docs = table(spark, data_dir, "documents")
    return quality.classify(docs, quality.train(docs, table(spark, data_dir, "labels")))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, repeated payloads once, and list the records read back."""
    path = fresh_dir(spark, "archives")
    warc.write_archives(table(spark, data_dir, "pages"), path)
    records = warc.read_archives(spark, path)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", F.col("refers_to"))


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match every benchmark item best."""
    return lexical_search.rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def drop_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that occur earlier."""
    return repeated_text.drop_repeated_text(table(spark, data_dir, "documents"))
