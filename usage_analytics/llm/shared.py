"""Helpers shared by the operators: reading columns, joins with large groups, and tables written to the shared work folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usage_analytics.session import stored

__all__ = ["look_up", "stored", "text_of"]

#: A join group of ``look_up`` holds about one part in so many of all rows, at most.
SHARES = 1000


def text_of(name: str = "text") -> Column:
    """A text column in which null counts as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def look_up(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """Join every row to its group, however many rows one group has.

    ``groups`` has one row per distinct ``keys`` and in ``size`` its number of rows. A group with
    more than a thousandth of all rows is split by a hash of doc_id, so that its rows meet in many
    tasks. There are fewer than a thousand such groups, which bounds the broadcast that marks them.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    splits = F.ceil(F.col(size) * SHARES / F.lit(max(total, SHARES))).cast("int")
    large = groups.filter(splits > 1).select(*keys, splits.alias("_splits"))
    split = F.pmod(F.xxhash64("doc_id"), F.coalesce("_splits", F.lit(1))).cast("int")
    marked = rows.join(F.broadcast(large), keys, "left").withColumn("_split", split).drop("_splits")
    return marked.join(groups.withColumn("_split", F.explode(F.sequence(F.lit(0), splits - 1))), [*keys, "_split"]).drop("_split")
