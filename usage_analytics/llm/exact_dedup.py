"""Exact duplicates through an extendible-hash index written to shared files.

Every text gets a 64-bit hash. The leading bits of the hash name a slot of a
directory; buckets that hold more distinct hashes than their capacity are split
by doubling the directory, so a bucket always covers one contiguous range of
hashes. One task owns a bucket at a time: it walks the bucket's entries in hash
order, chains entries whose hashes collide, and merges only those whose bytes
are equal. In the finished index (one entry per distinct text) every document
finds its bucket through the directory, the chain by its hash and the entry by
the digest of its bytes.

Copies are merged once per Arrow batch before the exchange, so a text that
makes up a third of the corpus reaches its owner as one entry per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usage_analytics.llm.shared import look_up, stored, text_of

#: The directory never has more than 2**SLOT_BITS slots; beyond that, buckets just hold more entries.
SLOT_BITS = 16
ENTRY = "bucket int, hash bigint, text string, text_sha256 string, keep_id bigint, group_size bigint"


def _slot(key: Column) -> Column:
    return F.shiftrightunsigned(key, 64 - SLOT_BITS).cast("int")


def split_buckets(loads: np.ndarray, capacity: int) -> np.ndarray:
    """The bucket (its first slot) of every slot, after splitting buckets that hold more than ``capacity``.

    ``loads`` has the entries per slot of the finest directory. The directory starts
    with one bucket and doubles while any bucket is overfull; only overfull ones split.
    """
    slots = np.arange(len(loads))
    depth = np.zeros(len(loads), dtype=np.int64)
    finest = int(len(loads)).bit_length() - 1
    for level in range(finest):
        overfull = np.repeat(loads.reshape(1 << level, -1).sum(axis=1) > capacity, len(loads) >> level)
        depth[overfull & (depth == level)] = level + 1
    return (slots >> (finest - depth)) << (finest - depth)


def _merge(rows: pa.Table) -> pa.Table:
    """Merge entries whose hash and bytes are both equal."""
    keys = ["bucket", "hash", "text", "text_sha256"]
    merged = rows.group_by(keys, use_threads=False).aggregate([("keep_id", "max"), ("group_size", "sum")])
    return pa.table(
        [merged[c] for c in keys] + [merged["keep_id_max"], merged["group_size_sum"]], schema=rows.schema
    )


def _enter(buckets: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Find each text's bucket and merge the copies of a batch before they are sent to its owner."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            bucket = pa.array(buckets[rows["bucket"].to_numpy()], pa.int32())
            yield from _merge(rows.set_column(0, "bucket", bucket)).combine_chunks().to_batches()

    return run


def _own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge equal texts of hash-sorted entries; only the chain of the last hash waits for the next batch."""
    chain = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        rows = _merge(pa.concat_tables([chain, rows]) if chain else rows)
        hashes = rows["hash"].to_numpy()
        waits = hashes == batch["hash"][-1].as_py()
        chain = rows.filter(pa.array(waits)).combine_chunks()
        yield from _without_text(rows.filter(pa.array(~waits)))
    if chain:
        yield from _without_text(chain)


def _without_text(rows: pa.Table) -> list[pa.RecordBatch]:
    return rows.drop_columns(["text"]).combine_chunks().to_batches()


def build_directory(docs: DataFrame, capacity: int = 512) -> np.ndarray:
    """The bucket of every slot, split until no bucket has more than ``capacity`` distinct hashes."""
    hashes = docs.select(F.xxhash64(text_of()).alias("hash")).distinct()
    loads = np.zeros(1 << SLOT_BITS, dtype=np.int64)
    for slot, n in hashes.groupBy(_slot(F.col("hash")).alias("slot")).count().collect():
        loads[slot] = n
    return split_buckets(loads, capacity)


def build_index(docs: DataFrame, directory: np.ndarray) -> DataFrame:
    """One row per distinct text: bucket, hash, text_sha256, keep_id (its largest doc_id) and group_size."""
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_of().alias("text"))
    hashed = texts.withColumn("hash", F.xxhash64("text"))
    entries = hashed.select(
        _slot(F.col("hash")).alias("bucket"), "hash", "text", F.sha2("text", 256).alias("text_sha256"),
        F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"),
    ).mapInArrow(_enter(directory), ENTRY)
    owned = entries.repartition("bucket").sortWithinPartitions("bucket", "hash")
    return stored(owned.mapInArrow(_own, ENTRY.replace("text string, ", "")), "hash-index")


def exact_duplicates(docs: DataFrame, capacity: int = 512) -> DataFrame:
    """Look every document up in the index of distinct texts.

    Returns one row per input row: doc_id, keep_id, group_size, kept, text_sha256. Of equal
    texts the row with the largest doc_id stays. Null texts count as empty and equal each
    other. Rows that repeat both doc_id and text count as members of the group and get the same
    answer. A null doc_id stays only if its whole group has none. Empty tables give no rows;
    other columns are ignored.
    """
    directory = build_directory(docs, capacity)
    index = build_index(docs, directory)
    slots = docs.sparkSession.createDataFrame(pd.DataFrame({"slot": range(len(directory)), "bucket": directory}), "slot int, bucket int")
    text = text_of()
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64(text).alias("hash"), F.sha2(text, 256).alias("text_sha256"))
    placed = rows.withColumn("slot", _slot(F.col("hash"))).join(F.broadcast(slots), "slot").drop("slot")
    return look_up(placed, index, ["bucket", "hash", "text_sha256"], "group_size").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_copies(docs: DataFrame, capacity: int = 512) -> DataFrame:
    """The rows of ``docs``, with all their columns, that stay; of rows repeating doc_id and text one stays."""
    kept = build_index(docs, build_directory(docs, capacity)).select(F.struct("keep_id", "text_sha256").alias("_kept"))
    rows = docs.select(
        F.struct(F.col("doc_id").cast("bigint").alias("keep_id"), F.sha2(text_of(), 256).alias("text_sha256")).alias("_key"),
        F.struct("*").alias("_row"),
    )
    matched = rows.join(kept, F.col("_key").eqNullSafe(F.col("_kept")))
    return matched.dropDuplicates(["_key"]).select("_row.*")
