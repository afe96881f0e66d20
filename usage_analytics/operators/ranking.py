"""Counting and ranking building blocks.

Counts are plain ``groupBy().count()`` so Spark combines them map-side before
the shuffle; a key holding a third of all rows costs one partial counter per
task, not a hot partition. Global top-k compiles to ``TakeOrderedAndProject``
(no range shuffle); per-group top-k to a window with ``WindowGroupLimit``,
which keeps only k rows per group before the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: str, name: str = "n") -> DataFrame:
    """Exact row count per key combination."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first k rows in the given total order."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    pos: str = "pos",
) -> DataFrame:
    """The first k rows of every group, numbered 1..k in ``pos``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(pos, F.row_number().over(w)).where(F.col(pos) <= k)


def numbered(df: DataFrame, order: Sequence[Column], pos: str = "pos") -> DataFrame:
    """Number the rows of a small, already limited result 1..n in the given order.

    Only for results bounded by a top-k limit: the window has no partition.
    """
    return df.withColumn(pos, F.row_number().over(Window.orderBy(*order)))
