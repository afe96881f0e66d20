"""Upserting batches of newly delivered rows into running tables, idempotently.

State of one merged table lives in a folder with four parts:

* ``positions/batch=<id>/group=<g>`` — the (source_file, line_no) positions
  first merged by batch ``id``, partitioned by a group derived from the file
  name (the file's day for logs, a hash bucket otherwise); a row whose position
  is already there is skipped, so a re-delivered line never counts twice. A
  batch reads back only the groups its own files fall into, not all history;
* ``pairs/batch=<id>/group=<g>`` — (key, source_file) pairs first seen by the
  batch, for distinct-file counts, partitioned and read back like positions;
* ``snapshot/batch=<id>/bucket=<b>`` — the table itself, cut into buckets by a hash of
  its key. A batch reads and writes only the buckets its keys fall into: their last
  version combined with the batch's aggregates (sum, min, max);
* ``manifest/batch=<id>`` — for every bucket the batch that holds its last version.

Batches get increasing ids. A batch reads only state written by smaller ids,
and its manifest is written last, so a batch that failed midway is simply
merged again. All combining functions are commutative, so the final table does
not depend on which rows came in which batch or in what order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usage_analytics.functions import logfields as lf
from usage_analytics.functions import words as wf
from usage_analytics.functions.parsing import with_parsed
from usage_analytics.operators import ratings as r
from usage_analytics.operators.log_events import timed_lines
from usage_analytics.session import fresh_dir
from usage_analytics.sources import epochs
from usage_analytics.sources.tables import hashed_group, log_file_day, read_table

POSITION = ["source_file", "line_no"]
POSITION_SCHEMA = "source_file string, line_no bigint"


class MergedTable:
    """One running table and its merge state below ``state_dir``."""

    def __init__(
        self, spark: SparkSession, state_dir: str, keys: list[str], key_schema: str, snapshot_schema: str,
        group_of=hashed_group, buckets: int = 64,
    ):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.keys = keys
        self.key_schema = key_schema
        self.snapshot_schema = snapshot_schema
        self.group_of = group_of
        #: Must stay the same for the life of the table; a large table wants buckets of a few hundred MB.
        self.buckets = buckets
        self.groups: list[str] = []
        #: Whether an earlier batch has merged rows of a file that the current one brings.
        self.seen_files = True
        self.cached: list[DataFrame] = []

    def _hold(self, df: DataFrame) -> DataFrame:
        """Cache ``df`` until the batch is committed."""
        self.cached.append(df.persist())
        return self.cached[-1]

    def _path(self, part: str) -> str:
        return f"{self.state_dir}/{part}"

    def is_merged(self, batch_id: int) -> bool:
        return epochs.exists(self.spark, f"{self._path('manifest')}/batch={batch_id}/_SUCCESS")

    def versions(self, below: int | None = None) -> dict[int, int]:
        """The batch with the last version of every bucket, after all batches (below ``below`` if given)."""
        last = epochs.newest_id(self.spark, self._path("manifest"), "batch", below)
        if last is None:
            return {}
        return dict(epochs.read_batch(self.spark, self._path("manifest"), "batch", last, "bucket int, version bigint").collect())

    def _read(self, versions: dict[int, int]) -> DataFrame:
        if not versions:
            return self.spark.createDataFrame([], self.snapshot_schema)
        paths = [self._path(f"snapshot/batch={version}/bucket={bucket}") for bucket, version in versions.items()]
        return self.spark.read.schema(self.snapshot_schema).parquet(*paths)

    def snapshot(self) -> DataFrame:
        """The whole table after the last committed batch."""
        return self._read(self.versions())

    def new_rows(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Rows of the batch whose file position no earlier batch has merged (copies count once).

        Only the position groups of the batch's own files are read back; the
        group list is small (one value per day or hash bucket). The parsed rows are
        held until ``commit``, so a batch reads and parses its input once. Positions are only
        compared if one of its files came before, which is rare.
        """
        rows = self._hold(rows.distinct().withColumn("group", self.group_of()))
        self.groups = [r["group"] for r in rows.select("group").distinct().collect()]
        seen = epochs.read_batches(
            self.spark, self._path("positions"), "batch", f"{POSITION_SCHEMA}, group string", below=batch_id
        ).where(F.col("group").isin(self.groups))
        files = seen.select("source_file").distinct()
        self.seen_files = not files.join(rows.select("source_file").distinct(), "source_file", "left_semi").isEmpty()
        if not self.seen_files:
            return rows
        return self._hold(rows.join(seen.select(*POSITION), POSITION, "left_anti"))

    def new_pairs(self, pairs: DataFrame, batch_id: int) -> DataFrame:
        """(key, source_file) pairs that no earlier batch has seen, with their file's group.

        Only the groups that ``new_rows`` found for the batch are read back.
        """
        cols = [*self.keys, "source_file"]
        pairs = pairs.select(*cols).distinct().withColumn("group", self.group_of())
        if not self.seen_files:
            return self._hold(pairs)
        seen = epochs.read_batches(
            self.spark, self._path("pairs"), "batch", f"{self.key_schema}, source_file string, group string",
            below=batch_id,
        ).where(F.col("group").isin(self.groups))
        return self._hold(pairs.join(seen.select(*cols), cols, "left_anti"))

    def commit(self, batch_id: int, positions: DataFrame, pairs: DataFrame | None, delta: DataFrame, rules: dict[str, str]) -> None:
        """Combine the batch's aggregates with the buckets they fall into, and publish the new versions."""
        # Rebalancing gives each group few files, not one from every task.
        positions = positions.select(*POSITION, "group").hint("rebalance", "group")
        epochs.write_batch(positions, self._path("positions"), "batch", batch_id, partition_by=["group"])
        if pairs is not None:
            epochs.write_batch(pairs.hint("rebalance", "group"), self._path("pairs"), "batch", batch_id, partition_by=["group"])
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        delta = self._hold(delta)
        touched = [b for b, in delta.select(bucket).distinct().collect()]
        versions = self.versions(below=batch_id)
        merged = _combine(self._read({b: v for b, v in versions.items() if b in touched}), delta, self.keys, rules)
        merged = merged.withColumn("bucket", bucket).hint("rebalance", "bucket")
        epochs.write_batch(merged, self._path("snapshot"), "batch", batch_id, partition_by=["bucket"])
        versions |= dict.fromkeys(touched, batch_id)
        manifest = self.spark.createDataFrame(list(versions.items()), "bucket int, version bigint")
        epochs.write_batch(manifest.coalesce(1), self._path("manifest"), "batch", batch_id)
        while self.cached:
            self.cached.pop().unpersist()


def _combine(prev: DataFrame, delta: DataFrame, keys: list[str], rules: dict[str, str]) -> DataFrame:
    """Full outer join of the old table and a batch aggregate, combining each measure by its rule."""
    p = prev.select(*keys, *[F.col(c).alias(f"old_{c}") for c in rules])
    d = delta.select(*keys, *[F.col(c).alias(f"new_{c}") for c in rules])
    joined = p.join(d, keys, "full_outer")
    out = []
    for c, rule in rules.items():
        old, new = F.col(f"old_{c}"), F.col(f"new_{c}")
        if rule == "sum":
            expr = F.coalesce(old, F.lit(0)) + F.coalesce(new, F.lit(0))
        elif rule == "min":
            expr = F.least(old, new)
        elif rule == "max":
            expr = F.greatest(old, new)
        else:
            raise ValueError(rule)
        out.append(expr.alias(c))
    return joined.select(*keys, *out)


# ---------------------------------------------------------------- host dimension

HOST_SNAPSHOT = "host string, first_seen timestamp, last_seen timestamp, requests bigint, files bigint"


def host_table(spark: SparkSession, state_dir: str) -> MergedTable:
    return MergedTable(spark, state_dir, ["host"], "host string", HOST_SNAPSHOT, group_of=log_file_day)


def merge_hosts(table: MergedTable, batch: DataFrame, batch_id: int) -> None:
    """Upsert a batch of access-log rows into the host dimension."""
    if table.is_merged(batch_id):
        return
    rows = timed_lines(batch, distinct=False)
    new = table.new_rows(rows, batch_id)
    pairs = table.new_pairs(new.select("host", "source_file"), batch_id)
    delta = new.groupBy("host").agg(
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.count(F.lit(1)).alias("requests"),
    )
    files = pairs.groupBy("host").agg(F.count(F.lit(1)).alias("files"))
    delta = delta.join(files, "host", "full_outer")
    rules = {"first_seen": "min", "last_seen": "max", "requests": "sum", "files": "sum"}
    table.commit(batch_id, new, pairs, delta, rules)


# ---------------------------------------------------------------- per-server hourly counts

HOURLY_SNAPSHOT = "server string, hour_start timestamp, n bigint, files bigint"


def hourly_table(spark: SparkSession, state_dir: str) -> MergedTable:
    return MergedTable(
        spark, state_dir, ["server", "hour_start"], "server string, hour_start timestamp", HOURLY_SNAPSHOT,
        group_of=log_file_day,
    )


def hour_lines(batch: DataFrame) -> DataFrame:
    """File position and UTC hour of every access-log row that has a time."""
    rows = with_parsed(batch, event_time=lf.event_time("line")).where(F.col("event_time").isNotNull())
    return rows.select(*POSITION, lf.utc_floor("event_time", 3600).alias("hour_start"))


def merge_hourly(table: MergedTable, batch: DataFrame, batch_id: int) -> None:
    """Upsert a batch of access-log rows into per-server UTC hourly counts."""
    if table.is_merged(batch_id):
        return
    new = table.new_rows(hour_lines(batch), batch_id).withColumn("server", F.substring_index("source_file", "/", 1))
    pairs = table.new_pairs(new, batch_id)
    delta = new.groupBy("server", "hour_start").agg(F.count(F.lit(1)).alias("n")).join(
        pairs.groupBy("server", "hour_start").agg(F.count(F.lit(1)).alias("files")),
        ["server", "hour_start"], "full_outer",
    )
    table.commit(batch_id, new, pairs, delta, {"n": "sum", "files": "sum"})


# ---------------------------------------------------------------- running word counts

WORDS_SNAPSHOT = "word string, n bigint, files bigint"


def word_table(spark: SparkSession, state_dir: str) -> MergedTable:
    return MergedTable(spark, state_dir, ["word"], "word string", WORDS_SNAPSHOT)


def merge_words(table: MergedTable, batch: DataFrame, batch_id: int) -> None:
    """Upsert a batch of corpus lines into running word counts."""
    if table.is_merged(batch_id):
        return
    new = table.new_rows(batch.select(*POSITION, "line"), batch_id)
    tokens = new.select("source_file", F.explode(wf.words("line")).alias("word"))
    pairs = table.new_pairs(tokens, batch_id)
    delta = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n")).join(
        pairs.groupBy("word").agg(F.count(F.lit(1)).alias("files")), "word", "full_outer"
    )
    table.commit(batch_id, new, pairs, delta, {"n": "sum", "files": "sum"})


# ---------------------------------------------------------------- latest rating per pair

LATEST_SNAPSHOT = (
    "user_id int, item_id int, "
    "k struct<timed:boolean,t:timestamp,source_file:string,line_no:bigint,rating:float,rated_at:timestamp>, "
    "ratings_seen bigint"
)


def latest_table(spark: SparkSession, state_dir: str) -> MergedTable:
    return MergedTable(spark, state_dir, ["user_id", "item_id"], "user_id int, item_id int", LATEST_SNAPSHOT)


def merge_latest(table: MergedTable, batch: DataFrame, batch_id: int) -> None:
    """Upsert a batch of rating feed lines: newer ratings of a pair replace older ones."""
    if table.is_merged(batch_id):
        return
    rows = r.ingested_ratings(batch, distinct=False)
    new = table.new_rows(rows, batch_id)
    key = F.struct(
        F.col("rated_at").isNotNull().alias("timed"),
        F.coalesce(F.col("rated_at"), F.timestamp_seconds(F.lit(0))).alias("t"),
        "source_file", "line_no", "rating", "rated_at",
    )
    delta = new.groupBy("user_id", "item_id").agg(F.max(key).alias("k"), F.count(F.lit(1)).alias("ratings_seen"))
    table.commit(batch_id, new, None, delta, {"k": "max", "ratings_seen": "sum"})


def latest_view(snapshot: DataFrame) -> DataFrame:
    return snapshot.select(
        "user_id", "item_id", F.col("k.rating").alias("rating"), F.col("k.rated_at").alias("rated_at"), "ratings_seen"
    )


# ---------------------------------------------------------------- backfills


def backfill(
    table: MergedTable,
    rows: DataFrame,
    merge: Callable[[MergedTable, DataFrame, int], None],
    batches: int = 3,
    first_id: int = 0,
) -> DataFrame:
    """Merge a large input in ``batches`` bounded batches split by file; return the final table.

    Every batch scans the input for its own files, which costs less than to write all lines once more.
    """
    for i in range(batches):
        merge(table, rows.where(F.pmod(F.xxhash64("source_file"), F.lit(batches)) == i), first_id + i)
    return table.snapshot()


def host_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host dimension after merging the whole access log in batches."""
    table = host_table(spark, fresh_dir(spark, "host-dimension"))
    return backfill(table, read_table(spark, data_dir, "access_log"), merge_hosts)


def merge_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-server UTC hourly counts after merging the whole access log in batches."""
    table = hourly_table(spark, fresh_dir(spark, "hourly-counts"))
    return backfill(table, read_table(spark, data_dir, "access_log"), merge_hourly)


def merge_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word counts after merging the whole corpus in batches."""
    table = word_table(spark, fresh_dir(spark, "word-counts"))
    return backfill(table, read_table(spark, data_dir, "corpus_lines"), merge_words)


def latest_ratings_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest rating per (user, item) after upserting the whole feed in batches."""
    table = latest_table(spark, fresh_dir(spark, "latest-ratings"))
    return latest_view(backfill(table, read_table(spark, data_dir, "rating_lines"), merge_latest))
