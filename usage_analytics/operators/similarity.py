"""Item pairs that share raters: exact co-occurrence counts and MinHash-LSH similar pairs.

Co-occurrence is a sparse matrix product (items x users x items), computed in cells: items are
hashed into blocks, and a cell has the ratings of two blocks. All common users of a pair meet in
one cell, so its count is final there and no partial counts are shuffled: what travels is each
rating once per block, not each user's pairs. A cell counts its pairs in bounded stretches of
items. Items with fewer raters than the threshold are pruned before.

Similar pairs by Jaccard index never compare all pairs: items are sketched by
``bands * rows`` MinHash values (one map-side combined ``min`` per hash),
items that agree on a whole band become candidates, and only candidates get
their exact Jaccard index. Items with the very same raters, of which there are
many with a single one, are compared as one item.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ratings in a block of items, and pairs counted at a time; they bound a task's memory.
BLOCK_RATINGS, STRETCH_PAIRS = 2_000_000, 4_000_000
#: Sides of a cell: its ratings of one block, of the other, or of the only one.
LEFT, RIGHT, BOTH = range(3)
#: Fewest blocks, so that small tables are spread over several tasks too.
LEAST_BLOCKS = 4
PACKED = "cell int, side int, users binary, items binary"
COMMON = "item_a int, item_b int, users bigint"


def _raters(latest: DataFrame) -> DataFrame:
    return latest.select(F.col("user_id").cast("int"), F.col("item_id").cast("int")).distinct()


def _deal(blocks: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Every block's ratings, packed, once for each cell that the block is part of."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            users, items, block = (batch[name].to_numpy() for name in ("user_id", "item_id", "block"))
            order, rows = np.lexsort((users, items, block)), []
            bounds = np.searchsorted(block[order], np.arange(blocks + 1))
            for own, (low, high) in enumerate(zip(bounds, bounds[1:], strict=False)):
                if high > low:
                    packed = users[order[low:high]].tobytes(), items[order[low:high]].tobytes()
                    for other in range(blocks):
                        large, small = max(own, other), min(own, other)
                        rows.append((large * (large + 1) // 2 + small, BOTH if own == other else LEFT if own < other else RIGHT, *packed))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), pa.int32(), pa.binary(), pa.binary()), strict=True)],
                    ["cell", "side", "users", "items"],
                )

    return run


def common_users(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray], same: bool, least: int, stretch: int = STRETCH_PAIRS
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of a left and a right item with at least so many common users, and their number.

    Both sides are users and items of distinct ratings. With ``same`` they are the same ratings, and
    each pair is counted once.
    """
    order = np.lexsort((left[0], left[1]))
    users, items = left[0][order], left[1][order]
    order = np.lexsort((right[1], right[0]))
    others, partners = right[0][order], right[1][order]
    low, high = np.searchsorted(others, users), np.searchsorted(others, users, side="right")
    if same:
        # A user's items are in order, so the partners of an item are those behind it.
        place = np.empty(len(users), np.int64)
        place[np.lexsort((items, users))] = np.arange(len(users))
        low = place + 1
    sizes = high - low
    ends = np.cumsum(sizes)
    # Stretches end where an item does, so that each count is whole.
    last = np.flatnonzero(np.append(items[1:] != items[:-1], True)) if len(items) else np.zeros(0, np.int64)
    done = start = 0
    while start < len(items):
        stop = last[max(np.searchsorted(ends[last], done + stretch, side="right") - 1, np.searchsorted(last, start))] + 1
        size = sizes[start:stop]
        entry = np.repeat(np.arange(start, stop), size)
        at = np.arange(len(entry)) - np.repeat(np.cumsum(size) - size, size) + low[entry]
        pairs = np.sort(items[entry].astype(np.int64) << 32 | (partners[at].astype(np.int64) + (1 << 31)))
        first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[:len(pairs)])
        count = np.diff(np.append(first, len(pairs)))
        found = pairs[first[count >= least]]
        yield found >> 32, (found & 0xFFFFFFFF) - (1 << 31), count[count >= least]
        done, start = ends[stop - 1], stop


def _count_cells(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The counts of every cell; its rows follow each other."""

    def counts(rows: list) -> Iterator[pa.RecordBatch]:
        same = rows[0][0] == BOTH
        unpack = lambda side: tuple(np.frombuffer(b"".join(r[i] for r in rows if r[0] == side), np.int32) for i in (1, 2))
        left = unpack(BOTH if same else LEFT)
        for a, b, n in common_users(left, left if same else unpack(RIGHT), same, least):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.minimum(a, b).astype(np.int32)), pa.array(np.maximum(a, b).astype(np.int32)), pa.array(n.astype(np.int64))],
                ["item_a", "item_b", "users"],
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, rows = None, []
        for batch in batches:
            for own, *row in zip(*(batch[name].to_pylist() for name in ("cell", "side", "users", "items")), strict=True):
                if own != cell and rows:
                    yield from counts(rows)
                    rows = []
                cell = own
                rows.append(row)
        if rows:
            yield from counts(rows)

    return run


def item_cooccurrence(latest: DataFrame, min_users: int = 2, block_items: int | None = None) -> DataFrame:
    """Pairs item_a < item_b rated by at least ``min_users`` common users, with that count.

    A block has about ``block_items`` items, or by default a bounded number of ratings.
    """
    pairs = _raters(latest).where("user_id IS NOT NULL AND item_id IS NOT NULL").checkpoint()
    popular = pairs.groupBy("item_id").agg(F.count(F.lit(1)).alias("raters")).where(F.col("raters") >= min_users)
    if block_items:
        blocks = max(1, math.ceil(popular.count() / block_items))
    else:
        blocks = max(LEAST_BLOCKS, math.ceil(pairs.count() / BLOCK_RATINGS))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks)).cast("int").alias("block")
    dealt = pairs.join(popular.select("item_id"), "item_id", "left_semi").select("user_id", "item_id", block).mapInArrow(_deal(blocks), PACKED)
    cells = dealt.repartitionById(blocks * (blocks + 1) // 2, F.col("cell")).sortWithinPartitions("cell")
    return cells.mapInArrow(_count_cells(min_users), COMMON)


def minhash_signatures(latest: DataFrame, hashes: int, seed: int = 42) -> DataFrame:
    """(item_id, size, sig array) where sig[h] = min over the item's raters of hash h."""
    pairs = _raters(latest)
    mins = [F.min(F.xxhash64(F.lit(seed), F.lit(h), F.col("user_id"))).alias(f"h{h}") for h in range(hashes)]
    sigs = pairs.groupBy("item_id").agg(F.count(F.lit(1)).alias("size"), *mins)
    return sigs.select("item_id", "size", F.array(*[F.col(f"h{h}") for h in range(hashes)]).alias("sig"))


def approx_similar_items(
    latest: DataFrame, bands: int = 20, rows: int = 3, min_jaccard: float = 0.5, seed: int = 42
) -> DataFrame:
    """Item pairs with Jaccard index of rater sets >= ``min_jaccard``, found by MinHash LSH.

    A pair with index J becomes a candidate with probability
    1 - (1 - J^rows)^bands (0.99 at J = 0.6 with the defaults, 0.02 at J = 0.1); every
    returned pair carries its exact index.
    """
    raters, user = _raters(latest), F.xxhash64("user_id")
    same = raters.groupBy("item_id").agg(F.struct(F.count(F.lit(1)), F.bit_xor(user), F.sum(user.cast("decimal(38,0)"))).alias("raters"))
    firsts = same.groupBy("raters").agg(F.min("item_id").alias("first"))
    # Every item with the first one that has the same raters and stands for all of them.
    groups = same.join(firsts, "raters").select("item_id", "first").checkpoint()
    pairs = raters.join(groups.where("item_id = first").select("item_id"), "item_id", "left_semi")
    sigs = minhash_signatures(pairs, bands * rows, seed)
    band_keys = sigs.select(
        "item_id",
        F.posexplode(
            F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.xxhash64(F.slice("sig", b * rows + 1, rows)))
        ).alias("band", "key"),
    )
    a = band_keys.select(F.col("item_id").alias("item_a"), "band", "key")
    b = band_keys.select(F.col("item_id").alias("item_b"), "band", "key")
    candidates = a.join(b, ["band", "key"]).where(F.col("item_a") < F.col("item_b")).select("item_a", "item_b").distinct()
    common = (
        candidates.join(pairs.withColumnRenamed("item_id", "item_a"), "item_a")
        .join(pairs.withColumnRenamed("item_id", "item_b"), ["item_b", "user_id"])
        .groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("common"))
    )
    sizes = sigs.select("item_id", "size")
    scored = common.join(sizes.withColumnRenamed("item_id", "item_a").withColumnRenamed("size", "size_a"), "item_a").join(
        sizes.withColumnRenamed("item_id", "item_b").withColumnRenamed("size", "size_b"), "item_b"
    )
    jaccard = F.col("common") / (F.col("size_a") + F.col("size_b") - F.col("common"))
    found = scored.select("item_a", "item_b", jaccard.cast("double").alias("jaccard")).where(F.col("jaccard") >= min_jaccard)
    equal = groups.where("item_id != first").select("first").distinct().select(F.col("first").alias("item_a"), F.col("first").alias("item_b"), F.lit(1.0).alias("jaccard"))
    members = lambda side: groups.select(F.col("first").alias(f"item_{side}"), F.col("item_id").alias(side))
    spread = found.union(equal).join(members("a"), "item_a").join(members("b"), "item_b")
    # Two groups give each pair once, a group with itself gives it in both directions.
    spread = spread.where("item_a != item_b OR a < b")
    return spread.select(F.least("a", "b").alias("item_a"), F.greatest("a", "b").alias("item_b"), "jaccard")
