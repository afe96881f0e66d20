"""Looking rows up in groups of very different sizes, and tables written between steps."""

import pytest
from pyspark.sql import functions as F

from usage_analytics import session
from usage_analytics.llm import shared
from usage_analytics.llm.shared import look_up


@pytest.fixture
def shuffled_joins(spark):
    """Joins as on large tables: through a shuffle whose partitions stay as they are."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_a_large_group_meets_in_many_tasks(spark, shuffled_joins):
    """Half of all rows are of one group, yet every task gets about an eighth of them."""
    key = F.when(F.col("doc_id") % 2 == 0, 0).otherwise(F.col("doc_id") % 701)
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id").withColumn("key", key)
    groups = rows.groupBy("key").agg(F.count("*").alias("size"), F.max("doc_id").alias("last"))
    found = look_up(rows, groups, ["key"], "size")
    assert found.columns.count("key") == 1
    assert sorted(map(tuple, found.select("doc_id", "last").collect())) == sorted(map(tuple, rows.join(groups, "key").select("doc_id", "last").collect()))
    tasks = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert len(tasks) == 8 and max(tasks) < 20_000 / 4


def test_no_rows(spark):
    rows = spark.createDataFrame([], "doc_id bigint, key int")
    assert look_up(rows, rows.groupBy("key").agg(F.count("*").alias("size")), ["key"], "size").count() == 0


def test_stored_tables_leave_no_shuffle_files(spark):
    """What was shuffled to compute a table is deleted once the table is written; the session's setting stays."""
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {str(name) for name in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in name}
    setting = spark.conf.get(session.CLEAN_UP)
    before = shuffled()
    table = shared.stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    assert not shuffled() - before
    assert sorted(table.collect())[0] == (0, 143) and spark.conf.get(session.CLEAN_UP) == setting
