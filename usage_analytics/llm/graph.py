"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usage_analytics.llm.shared import stored


def _pairs(node: str, parent: str) -> list:
    return [F.col(node).alias("node"), F.col(parent).alias("parent")]


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable) for every node of the edges (a, b).

    Alternates two steps until nothing changes: every node points its larger neighbours at its
    smallest one, then every node and its smaller neighbours point at the smallest of them.
    Both aggregate before they shuffle, so a hub with very many neighbours does no harm.
    """
    pairs = edges.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")).distinct()
    pairs, before = stored(pairs, "components"), None
    while True:
        state = tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "parent"))).first())
        if state == before or not state[0]:
            break
        before = state
        both = pairs.union(pairs.select(*_pairs("parent", "node")))
        lowest = both.groupBy("node").agg(F.min("parent").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = both.join(lowest, "node").filter("parent > node").select(*_pairs("parent", "low")).distinct()
        lowest = large.groupBy("node").agg(F.min("parent").alias("low"))
        star = F.explode(F.array(F.struct("node", F.col("low").alias("parent")), F.struct(*_pairs("parent", "low"))))
        small = large.join(lowest, "node").select(star.alias("pair")).select("pair.*").filter("node != parent").distinct()
        pairs = stored(small, "components")
    roots = pairs.select(*_pairs("parent", "parent")).distinct()
    return pairs.union(roots).select("node", F.col("parent").alias("component"))
