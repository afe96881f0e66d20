"""From raw documents to token ids: quality filter, exact and near deduplication, source mixing, encoding.

Every stage reads what its predecessor kept, written as Parquet below the session's shared
work folder, so a restart or a lost executor never reaches further back than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usage_analytics.llm import exact_dedup, jobs, mixing, near_dedup, pieces, quality
from usage_analytics.llm.shared import stored


def quality_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good(docs, quality.train(docs, jobs.table(spark, sf_dir, "labels")))


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.drop_near_copies(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources until the sources have their target weights, and sort all by the mixed reading order."""
    return mixing.mix(docs, most_repeats=jobs.MOST_REPEATS).orderBy("pass", "block", "draw").select("row.*")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode what is left, and decode it again.

    ``docs`` has to come from files: shard and place, the numbers of a row's file and of the row
    in it, carry the mixed reading order on.
    """
    file = docs.metadataColumn("_metadata")
    shard = F.regexp_extract(file["file_name"], r"part-(\d+)", 1).cast("int").alias("shard")
    return pieces.encode_and_decode(docs, carried=[shard, file["row_index"].alias("place")])


STAGES = [
    ("quality classifier", quality_filter),
    ("exact dedup", exact_copies),
    ("n-gram Jaccard join", near_copies),
    ("source mixing", source_mix),
    ("SentencePiece encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
