"""Near duplicates by Jaccard similarity of word shingles, with filters under several token orders.

If two sets are at least 80 % alike, then under *any* order of all shingles their first
parts (a fifth and a little more) share some. Orders that put rare shingles first make such
meetings rare for unrelated texts, however many texts share a passage.

1. A fixed-size table estimates how common each shingle is; it only shapes the orders.
2. Under the first order, texts that share enough shingles of their first parts are joined
   to candidate groups. Shingles of many texts are only counted: similar texts share others too,
   unless such shingles make up much of a first part. Only texts with so many of them meet by them
   as well, under an order of their own; there a shingle links its texts to one of them, not to each other.
3. Within a group, a pair is compared in full only if its first parts meet under every
   order. A text that is already linked is not compared with its own group again.
4. Groups too large for one task are cut into blocks that share a few texts. Texts that did
   not join the group's main component there are then compared with every block.

Copies with equal shingle sets count as one text until the end.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usage_analytics.llm.graph import connected_components
from usage_analytics.llm.shared import look_up, stored, text_of

WORDS = 5
#: Two texts link when 100 * shared >= PERCENT * united.
PERCENT = 80
ORDERS = 3
COUNTERS, SEGMENT = 1 << 20, 1 << 12
#: Shingles compared in one task, and postings matched in one task.
BLOCK_SHINGLES, PART_POSTINGS = 2_000_000, 1_000_000
#: Size of the fixed bit set that says which documents are worth reading again.
DOC_BITS, DOC_CHUNK = 1 << 23, 1 << 15
SPREAD = np.uint64(0x9E3779B97F4A7C15)
SALTS = np.arange(1, ORDERS + 1, dtype=np.uint64) * SPREAD


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _WordHashes(dict):
    """64-bit hashes of recent words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 300_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word) - (1 << 63)
        return value


WORD_HASHES = _WordHashes()


def shingles(text: bytes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of five words; of all words together if there are fewer.

    ``bytes`` methods lower A-Z only and split at ASCII white space only, as wanted.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(WORD_HASHES.__getitem__, words), np.int64, len(words)).view(np.uint64)
    size = min(WORDS, len(words))
    count = len(words) - size + 1
    total = np.full(count, size, np.uint64)
    for i in range(size):
        total = total * SPREAD + hashes[i : i + count]
    return np.unique(_mix(total))


def least_shared(size: np.ndarray | int) -> np.ndarray | int:
    """How many shingles of their first parts two similar sets must share, by the size of the smaller one."""
    return 1 + size // 20


def first_part(tokens: np.ndarray, common: np.ndarray, order: int) -> np.ndarray:
    """The shingles that must meet those of any similar set, under one of the orders (rare first, ties by hash).

    A set may lack a fifth of another's shingles; so many and ``least_shared`` more are taken.
    """
    size = len(tokens) + (PERCENT * len(tokens) // -100) + least_shared(len(tokens))
    rank = (common[tokens % np.uint64(COUNTERS)].astype(np.uint64) << np.uint64(56)) | (_mix(tokens + SALTS[order]) >> np.uint64(8))
    return tokens[np.argpartition(rank, size - 1)[:size]] if size < len(tokens) else tokens


MEASURED = "doc_id bigint, text_key bigint, n_shingles bigint, vertex bigint, segment int, counts binary"


def _batch(schema: str, columns: list) -> pa.RecordBatch:
    """A record batch of the given schema; columns that are None are null throughout."""
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "boolean": pa.bool_()}
    fields = [field.split() for field in schema.split(", ")]
    rows = next(len(c) for c in columns if c is not None)
    arrays = [pa.nulls(rows, kinds[kind]) if c is None else pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields, strict=True)]
    return pa.record_batch(arrays, names=[name for name, _ in fields])


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and hash of every document's set, and at the end how often each hash class occurred."""
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            sets = [shingles(t) for t in part["text"].to_pylist()]
            counts += np.bincount((np.concatenate(sets) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
            yield _batch(MEASURED, [part["doc_id"], part["text_key"], [len(s) for s in sets], [_vertex(s) for s in sets], None, None])
    if counts.any():
        parts = [c.astype(np.uint32).tobytes() for c in counts.reshape(-1, SEGMENT)]
        yield _batch(MEASURED, [None, None, None, None, range(len(parts)), parts])


def _sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for segment, counts in zip(batch["segment"].to_pylist(), batch["counts"].to_pylist(), strict=True):
            totals[segment] = totals.get(segment, 0) + np.frombuffer(counts, np.uint32).astype(np.int64)
    levels = [np.minimum(255, 4 * np.log2(1 + t)).astype(np.uint8).tobytes() for t in totals.values()]
    yield pa.record_batch([pa.array(totals, pa.int32()), pa.array(levels, pa.binary())], names=["segment", "counts"])


def commonness(measured: DataFrame) -> np.ndarray:
    """How common the shingles of each hash class are, on a logarithmic scale: one byte per class, whatever the input."""
    counts = measured.filter("segment is not null").select("segment", "counts")
    common = np.zeros(COUNTERS, np.uint8)
    for segment, levels in counts.repartition("segment").mapInArrow(_sum, "segment int, counts binary").collect():
        common[segment * SEGMENT : (segment + 1) * SEGMENT] = np.frombuffer(levels, np.uint8)
    return common


#: A shingle shared by more sets than this links them to one of them instead of to each other.
FEW = 16
#: Sizes travel as whole eighths of powers of two; those of similar sets are no further apart.
LEVELS_APART = math.floor(8 * math.log2(100 / PERCENT)) + 1
POSTED = "part int, kind int, tokens binary, vertices binary, sizes binary"
#: Kinds of postings: plain ones, those of a shingle known to be in many sets, and how many of a set's shingles were left out as such.
PLAIN, HUB, LEFT_OUT = range(3)
MET = "a bigint, b bigint, shared bigint, least bigint, left_out bigint"
#: How numbers of the same pair from different parts become one.
TOTALS = {"shared": "sum", "least": "min", "left_out": "max"}
#: Pairs that a matching task holds before it sends them on.
HELD_PAIRS = 1_000_000


def _runs(tokens: np.ndarray, gaps: np.ndarray | bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Of sorted tokens: where each entry's run starts, and how long that run is; ``gaps`` start runs as well."""
    first = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1]) | gaps)
    lengths = np.diff(np.append(first, len(tokens)))
    return np.repeat(first, lengths), np.repeat(lengths, lengths)


def _levels(sizes: np.ndarray) -> np.ndarray:
    return np.minimum(255, 8 * np.log2(1 + sizes)).astype(np.uint8)


def _post(common, parts: int, stars: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The first parts of all sets, as postings (token, vertex, size) by part of the token space.

    A token that a batch holds more than FEW times is sent on once, as a hub. Its other sets are
    counted, or with ``stars`` sent as hubs of a token of their own that they share with it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            # Of each set only its size and first part are kept.
            sets: dict[int, tuple[int, np.ndarray]] = {}
            for text in batch["text"]:
                own = shingles(text.as_py())
                if len(own) and (vertex := _vertex(own)) not in sets:
                    sets[vertex] = len(own), first_part(own, common.value, 0).copy()
            if not sets:
                continue
            numbers, (counts, firsts) = np.fromiter(sets, np.int64, len(sets)), zip(*sets.values(), strict=True)
            lengths = [len(f) for f in firsts]
            tokens, vertices = np.concatenate(firsts), np.repeat(numbers, lengths)
            sizes = np.repeat(np.array(counts, np.uint32), lengths)
            del sets, firsts
            order = np.lexsort((vertices, tokens))
            tokens, vertices, sizes = tokens[order], vertices[order], sizes[order]
            start, length = _runs(tokens)
            hubs = length > FEW
            keep, rows = ~hubs | (start == np.arange(len(tokens))), []
            if stars:
                pivot = vertices[start]
                linked = np.unique(np.stack([vertices, pivot])[:, hubs & (vertices != pivot)], axis=1)
                pivots = np.unique(linked[1])
                # Tokens that stand for the pivots themselves.
                tokens = np.concatenate([tokens[keep], _mix(linked[1].view(np.uint64)), _mix(pivots.view(np.uint64))])
                vertices = np.concatenate([vertices[keep], linked[0], pivots])
                more = len(tokens) - np.count_nonzero(keep)
                hubs, sizes = np.append(hubs[keep], np.ones(more, bool)), np.append(sizes[keep], np.zeros(more, np.uint32))
            else:
                left, first, count = np.unique(vertices[hubs], return_index=True, return_counts=True)
                if len(left):
                    rows.append((number % parts, LEFT_OUT, count.astype(np.uint32).tobytes(), left.tobytes(), _levels(sizes[hubs][first]).tobytes()))
                tokens, vertices, hubs, sizes = tokens[keep], vertices[keep], hubs[keep], sizes[keep]
            # A part and 32 more bits tell tokens apart; the odd false meeting only costs a comparison.
            place = 2 * (_mix(tokens) % np.uint64(parts)).astype(np.int64) + hubs
            order = np.argsort(place, kind="stable")
            bounds = np.searchsorted(place[order], np.arange(2 * parts + 1))
            short = (tokens >> np.uint64(32)).astype(np.uint32)
            for at, (low, high) in enumerate(zip(bounds, bounds[1:], strict=False)):
                if high > low:
                    own = order[low:high]
                    rows.append((at // 2, HUB if at % 2 else PLAIN, short[own].tobytes(), vertices[own].tobytes(), _levels(sizes[own]).tobytes()))
            yield _batch(POSTED, list(zip(*rows, strict=True)))

    return run


def _by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    """The rows of one part after the other; they arrive sorted by part."""
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        for number, rows in batch.to_pandas().groupby("part"):
            if waiting and waiting[0]["part"].iloc[0] != number:
                yield pd.concat(waiting)
                waiting = []
            waiting.append(rows)
    if waiting:
        yield pd.concat(waiting)


def _match(stars: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What ``_match_part`` finds in all parts of a task, added up: similar sets meet in nearly every part."""
    match = _match_part(stars)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for part in _by_part(batches):
            found = pd.concat([found, match(part)]).groupby(["a", "b"], as_index=False).agg(TOTALS)
            if len(found) > HELD_PAIRS:
                yield _batch(MET, [found[name] for name in found])
                found = None
        if found is not None:
            yield _batch(MET, [found[name] for name in found])

    return run


def _match_part(stars: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Pairs of sets that share tokens of a part, with how many, and how many similar sets share at least.

    Sets whose sizes lie too far apart to be similar don't meet. The tokens of more than FEW sets give
    no pairs: each set is paired with itself and has their number, and the number from which on
    they could be all that it shares with a similar set. With ``stars`` they link their sets to one.
    """

    def smallest(levels: np.ndarray) -> np.ndarray:
        return np.maximum(0, np.exp2(levels / 8.0) - 1)

    def run(part: pd.DataFrame) -> pd.DataFrame:
        counted, part = part[part["kind"] == LEFT_OUT], part[part["kind"] != LEFT_OUT]
        tokens = np.frombuffer(b"".join(part["tokens"]), np.uint32)
        vertices = np.frombuffer(b"".join(part["vertices"]), np.int64)
        levels = np.frombuffer(b"".join(part["sizes"]), np.uint8).astype(np.int64)
        known = np.repeat(part["kind"].to_numpy() == HUB, [len(t) // 4 for t in part["tokens"]])
        order = np.lexsort((known, vertices, levels, tokens))
        tokens, vertices, levels, known = tokens[order], vertices[order], levels[order], known[order]
        found = []
        if len(tokens):
            starts = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1]))
            hubs = np.repeat(np.maximum.reduceat(known, starts), np.diff(np.append(starts, len(tokens))))
            new = np.append(True, (tokens[1:] != tokens[:-1]) | (vertices[1:] != vertices[:-1]))
            tokens, vertices, levels, known, hubs = tokens[new], vertices[new], levels[new], known[new], hubs[new]
            gaps = np.append(False, np.diff(levels) > LEVELS_APART) & ~hubs
            start, length = _runs(tokens, gaps)
            star = hubs | (length > FEW)
            least = least_shared(smallest(levels).astype(np.int64))  # rounded down
            if stars:
                pivots = vertices[start[star]]
                found.append((np.minimum(vertices[star], pivots), np.maximum(vertices[star], pivots), np.zeros(len(pivots), np.int64)))
            else:
                # What a posting sent on for a whole batch stands for is in its set's count as well.
                own = star & ~known
                found.append((vertices[own], vertices[own], least_shared((smallest(levels[own]) * PERCENT / 100).astype(np.int64))))
            entry = np.arange(len(tokens))
            for step in range(1, FEW):
                near = np.flatnonzero(~star & (entry + step < start + length))
                if not len(near):
                    break
                near = near[levels[near + step] - levels[near] <= LEVELS_APART]
                a, b = vertices[near], vertices[near + step]
                found.append((np.minimum(a, b), np.maximum(a, b), least[near]))
        a, b, least = (np.concatenate(c) for c in zip(*found, strict=True)) if found else np.zeros((3, 0), np.int64)
        pairs = pd.DataFrame({"a": a, "b": b, "least": least})
        pairs = (pairs[a != b] if stars else pairs).groupby(["a", "b"], as_index=False).agg(shared=("least", "size"), least=("least", "min"))
        left = np.frombuffer(b"".join(counted["vertices"]), np.int64)
        level = np.frombuffer(b"".join(counted["sizes"]), np.uint8)
        left_out = pd.DataFrame({
            "a": left, "b": left, "shared": 0, "least": least_shared((smallest(level) * PERCENT / 100).astype(np.int64)),
            "left_out": np.frombuffer(b"".join(counted["tokens"]), np.uint32).astype(np.int64),
        })
        return pd.concat([pairs.assign(left_out=0), left_out])[["a", "b", "shared", "least", "left_out"]]

    return run


def _meet(texts: DataFrame, common, parts: int, stars: bool) -> DataFrame:
    # As many tasks as run at once: more would only repeat the same pairs.
    tasks = min(parts, texts.sparkSession.sparkContext.defaultParallelism)
    posted = texts.select("text").mapInArrow(_post(common, parts, stars), POSTED)
    met = posted.repartitionById(tasks, F.col("part") % tasks).sortWithinPartitions("part").mapInArrow(_match(stars), MET)
    # Copies in several batches each leave out their common shingles, so the largest such number counts.
    return met.groupBy("a", "b").agg(F.sum("shared").alias("shared"), F.min("least").alias("least"), F.max("left_out").alias("left_out"))


def _candidate_links(texts: DataFrame, sets: DataFrame, common, parts: int) -> DataFrame:
    """Links (a, b) by which all similar sets reach each other."""
    met = stored(_meet(texts, common, parts, False), "met")
    hubs = met.filter("a = b").select(F.col("a").alias("vertex"), (F.col("shared") + F.col("left_out")).alias("hubs"), "least")
    side = lambda name: hubs.select(F.col("vertex").alias(name), F.col("hubs").alias(f"{name}_hubs"))
    pairs = met.filter("a != b").join(side("a"), "a", "left").join(side("b"), "b", "left")
    links = pairs.filter("shared + least(coalesce(a_hubs, 0), coalesce(b_hubs, 0)) >= least").select("a", "b")
    crowded = stored(sets.join(hubs.filter("hubs >= least"), "vertex", "left_semi").select("doc.*"), "crowded-sets")
    if crowded.isEmpty():
        return links
    wanted = texts.sparkSession.sparkContext.broadcast(_doc_bits(crowded))
    read = texts.withColumn("bit", _bit()).mapInArrow(_reread(wanted, bytes), "doc_id bigint, text_key bigint, text binary")
    read = stored(read, "crowded-texts")
    # A table of these texts alone is far less full, so their first parts hold rarer shingles than before.
    fresh = texts.sparkSession.sparkContext.broadcast(commonness(stored(read.mapInArrow(_measure, MEASURED), "crowded-counts")))
    return links.union(_meet(read, fresh, parts, True).filter("shared >= least").select("a", "b"))


def _vertex(tokens: np.ndarray) -> int:
    """One number for a whole set."""
    return xxhash.xxh3_64_intdigest(tokens.tobytes()) - (1 << 63)


def link_sets(sets: list[np.ndarray], common: np.ndarray) -> np.ndarray:
    """For every set the number of the first set of its component."""
    count = len(sets)
    by_size = np.argsort([len(s) for s in sets], kind="stable")
    sets = [sets[i] for i in by_size]
    sizes = np.array([len(s) for s in sets])
    parts = [[first_part(s, common, order) for s in sets] for order in range(ORDERS)]
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    codes, marked = codes.reshape(-1), np.zeros(len(values), bool)
    ends = np.append(0, np.cumsum(sizes))
    flat = [np.searchsorted(values, np.concatenate(p)) for p in parts]
    starts = [np.append(0, np.cumsum([len(s) for s in p])) for p in parts]
    label, waiting = np.full(count, -1), np.arange(count)
    while len(waiting):
        component, frontier = waiting[0], [waiting[0]]
        label[component] = component
        while frontier:
            one = frontier.pop()
            low = np.searchsorted(sizes, -(PERCENT * sizes[one] // -100))
            high = np.searchsorted(sizes, 100 * sizes[one] // PERCENT, side="right")
            near = low + np.flatnonzero(label[low:high] < 0)
            for order in range(ORDERS):
                if not len(near):
                    break
                first, begin = flat[order], starts[order]
                own = first[begin[one] : begin[one + 1]]
                marked[own] = True
                if len(near) * 4 > high - low:
                    stretch = marked[first[begin[low] : begin[high]]]
                    met = np.logical_or.reduceat(stretch, begin[low:high] - begin[low])
                    near = near[met[near - low]]
                else:
                    near = near[[marked[first[begin[i] : begin[i + 1]]].any() for i in near]]
                marked[own] = False
            if len(near):
                marked[codes[ends[one] : ends[one + 1]]] = True
                shared = np.array([np.count_nonzero(marked[codes[ends[i] : ends[i + 1]]]) for i in near])
                marked[codes[ends[one] : ends[one + 1]]] = False
                linked = near[100 * shared >= PERCENT * (sizes[one] + sizes[near] - shared)]
                label[linked] = component
                frontier += linked.tolist()
        waiting = waiting[label[waiting] < 0]
    out = np.empty(count, np.int64)
    out[by_size] = by_size[label]
    return out


def _link(common) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def link(task: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, block in task.groupby(["candidate", "block"], sort=False):
            vertices = block["vertex"].to_numpy()
            roots = link_sets([shingles(zlib.decompress(t)) for t in block["packed"]], common.value)
            found.append(pd.DataFrame({"a": vertices, "b": vertices[roots]}))
        return pd.concat(found)

    return link


def _pack(text: bytes) -> bytes:
    return zlib.compress(text, 1)


def _reread(wanted, pack: Callable[[bytes], bytes]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The texts of the documents whose bit is set, packed for the way to their task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = batch.filter(pa.array(wanted.value[batch["bit"].to_numpy()]))
            packed = pa.array([pack(t) for t in chosen["text"].to_pylist()], pa.binary())
            yield pa.record_batch([chosen["doc_id"], chosen["text_key"], packed], names=["doc_id", "text_key", "packed"])

    return run


def _bit() -> F.Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(DOC_BITS)).cast("int")


def _doc_bits(docs: DataFrame) -> np.ndarray:
    """A fixed-size set of bits in which every doc_id of ``docs`` is marked."""
    chunks = docs.select(_bit().alias("bit")).groupBy((F.col("bit") / DOC_CHUNK).cast("int").alias("chunk"))
    bits = np.zeros(DOC_BITS, bool)
    for chunk, bitmap in chunks.agg(F.bitmap_construct_agg((F.col("bit") % DOC_CHUNK).cast("bigint"))).collect():
        bits[chunk * DOC_CHUNK : (chunk + 1) * DOC_CHUNK] = np.unpackbits(np.frombuffer(bytes(bitmap), np.uint8), bitorder="little")
    return bits


def _links(chosen: DataFrame, texts: DataFrame, common, tasks: int, block_shingles: int) -> DataFrame:
    """Links (a, b) that connect all similar sets of the candidate groups.

    ``chosen`` has one document per set with its group, ``texts`` at least their packed texts.
    """
    kind = "a bigint, b bigint"
    sizes = chosen.groupBy("candidate").agg(F.sum("n_shingles").alias("total"), F.count("*").alias("texts"))
    blocks = F.ceil(F.col("total") / block_shingles).cast("int")
    large = stored(sizes.filter(F.col("total") > block_shingles).withColumn("blocks", blocks), "large-groups")
    same = (F.col("t.text_key") == F.col("c.text_key")) & F.col("t.doc_id").eqNullSafe(F.col("c.doc_id"))
    grouped = chosen.join(large, "candidate", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    placed = texts.alias("t").join(grouped.alias("c"), same).select("c.vertex", "candidate", "n_shingles", "blocks", "texts", "packed")
    own = F.pmod(F.xxhash64("vertex"), F.col("blocks")).cast("int")
    # About eight texts of a large group stand in each of its blocks and tie them together.
    everywhere = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("vertex", F.lit(1)), F.ceil(F.col("texts") / 8)) == 0)
    block = F.explode(F.when(everywhere, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own)))
    task = F.pmod(F.xxhash64("candidate", "block"), F.lit(tasks))
    rows = placed.withColumn("block", block).select("candidate", "block", "vertex", "packed", task.alias("task"))
    links = stored(rows.groupBy("task").applyInPandas(_link(common), kind), "links")
    if large.isEmpty():
        return links
    # Texts outside the main component of a large group still have to meet all of its blocks.
    labels = connected_components(links).withColumnRenamed("node", "vertex")
    spread = stored(
        placed.filter("blocks > 1").select("candidate", "vertex", "blocks", "packed", "n_shingles", own.alias("own"))
        .join(labels, "vertex", "left").withColumn("component", F.coalesce("component", "vertex")),
        "large-sets",
    )
    main = spread.groupBy("candidate", "component").count().groupBy("candidate").agg(F.max_by("component", "count").alias("main"))
    split = spread.join(main, "candidate")
    rest = split.filter("component != main")
    rest_blocks = rest.groupBy("candidate").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("rests"))
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.col(n) - 1)).alias(name)
    rest_own = F.pmod(F.xxhash64("vertex", F.lit(2)), F.col("rests")).cast("int")
    met = rest.join(rest_blocks, "candidate").select("candidate", "vertex", "packed", rest_own.alias("r"), every("blocks", "b"))
    against = split.join(rest_blocks, "candidate").select("candidate", "vertex", "packed", every("rests", "r"), F.col("own").alias("b"))
    pairs = met.union(against.select(met.columns)).select("candidate", F.struct("r", "b").alias("block"), "vertex", "packed")
    numbered = pairs.select("candidate", F.xxhash64("block.r", "block.b").alias("block"), "vertex", "packed")
    task = F.xxhash64("candidate", "block").alias("task")
    return links.union(numbered.select("*", task).groupBy("task").applyInPandas(_link(common), kind))


def near_duplicates(docs: DataFrame, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by links) for every row of ``docs``.

    Null and empty texts have no shingles and link with nothing. Texts of fewer than five words
    are one shingle and link only with equal word sequences. Rows that repeat an id each get a
    row; a row with a null doc_id takes part, and its component_id is null if it stands alone.
    Other columns are ignored.
    """
    context = docs.sparkSession.sparkContext
    text = text_of().cast("binary")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    measured = stored(texts.mapInArrow(_measure, MEASURED), "sets")
    common = context.broadcast(commonness(measured))
    own = measured.filter("segment is null").select("doc_id", "text_key", "n_shingles", "vertex")
    size = own.agg(F.sum("n_shingles")).first()[0] or 0
    parts = math.ceil(size * (100 - PERCENT + 5) / 100 / PART_POSTINGS) or 1
    sets = stored(
        own.groupBy("vertex").agg(
            F.max("n_shingles").alias("n_shingles"), F.min(F.struct("doc_id", "text_key")).alias("doc"),
            F.min("doc_id").alias("least"), F.count("*").alias("copies"),
        ),
        "distinct-sets",
    )
    candidates = connected_components(_candidate_links(texts, sets, common, parts))
    candidates = candidates.select(F.col("node").alias("vertex"), F.col("component").alias("candidate"))
    chosen = stored(sets.join(candidates, "vertex").select("vertex", "candidate", "n_shingles", "doc.*"), "chosen")
    wanted = context.broadcast(_doc_bits(chosen))
    read = texts.withColumn("bit", _bit()).mapInArrow(_reread(wanted, _pack), "doc_id bigint, text_key bigint, packed binary")
    total = chosen.agg(F.sum("n_shingles")).first()[0] or 0
    links = _links(chosen, read, common, math.ceil(total / BLOCK_SHINGLES * 4) + 8, block_shingles)
    component = stored(connected_components(links), "near-components").withColumnRenamed("node", "vertex")
    smallest = sets.join(component, "vertex", "left")
    smallest = smallest.select("vertex", F.coalesce("component", "vertex").alias("component"), "least", "copies")
    least = smallest.groupBy("component").agg(F.min("least").alias("component_id"))
    named = stored(smallest.join(least, "component").select("vertex", "component_id", "copies"), "named-sets")
    alone = F.col("n_shingles") == 0
    return look_up(own, named, ["vertex"], "copies").select("doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose doc_id is the smallest of its component."""
    first = near_duplicates(docs).filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    first = first.select(F.struct("doc_id").alias("_first")).distinct()
    rows = docs.select(F.struct(F.col("doc_id").cast("bigint").alias("doc_id")).alias("_key"), F.struct("*").alias("_row"))
    return rows.join(first, F.col("_key").eqNullSafe(F.col("_first")), "left_semi").select("_row.*")
