"""Bytes that repeat an earlier passage, found by merging Burrows-Wheeler transforms.

Two strings of ``length`` bytes can only be equal if the rarest gram in them is. Every start of
such a string is therefore filed under the gram with the smallest hash inside the string; starts
in a row with one gram form a run. Runs whose gram occurs nowhere else are done with. Of equal
runs only the first goes on, so copies cost one short row each and no text.

What is left are different runs around one gram: the edges of copied passages. Their texts meet in
the task that owns the gram, are cut into shards, and each shard gets its Burrows-Wheeler transform.
The transforms are merged by refining their interleave: suffixes are placed by their first letters,
then by twice as many, and so on, each time looking up the place that the suffix further on already
has. Suffixes that still share a place after ``length`` letters are one repeated string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usage_analytics.llm.shared import stored, text_of

#: Starts hashed at a time, texts in a shard, and shards merged at a time; they bound a task's memory.
SEGMENT, SHARD, SHARDS = 1 << 18, 1024, 8
#: Bytes of texts whose runs are found at a time; a longer text is taken alone.
SLICE = 1 << 22
#: A gram with more different runs than this is split up by the strings themselves.
MOST_RUNS = 16_384

_LETTERS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15

RUNS = "key bigint, run bigint, doc_id bigint, start bigint, n int, again boolean"
SPANS = "doc_id bigint, start bigint, n int"
TEXTS = "key bigint, split boolean, doc_id bigint, start bigint, text binary"
RESULT = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"


def _power(n: int) -> np.uint64:
    return np.uint64(pow(_BASE, n, 1 << 64))


def gram_hashes(data: np.ndarray, *sizes: int) -> list[np.ndarray]:
    """For each size the hashes of all grams of so many bytes, built from grams of half the size."""
    level, width, done = _LETTERS[data], 1, {size: (0, None) for size in sizes}
    while True:
        for size, (have, part) in done.items():
            if size & width:
                n = len(data) - have - width + 1
                done[size] = have + width, level[:n] if part is None else part[:n] * _power(width) + level[have:have + n]
        if 2 * width > max(sizes):
            return [part for _, part in done.values()]
        level, width = level[:len(level) - width] * _power(width) + level[width:], 2 * width


def _lowest(values: np.ndarray, window: int) -> np.ndarray:
    """The minimum of every ``window`` values in a row."""
    low, width = values, 1
    while 2 * width <= window:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    n = len(values) - window + 1
    return np.minimum(low[:n], low[window - width:window - width + n])


def find_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Key, hash, text number, first byte and number of starts of every run of the texts in ``data``.

    ``offsets`` has where each text begins and, last, where the last one ends.
    """
    gram, found = max(1, length // 4), []
    edges = np.zeros(len(data) + 1, dtype=np.int32)
    np.add.at(edges, np.maximum(offsets[:-1], offsets[1:] - length + 1), 1)
    np.add.at(edges, offsets[1:], -1)
    fits = np.cumsum(edges[:-1], dtype=np.int32) == 0
    place = np.uint64(2 * SEGMENT - 1)
    for low in range(0, len(data) - length + 1, SEGMENT):
        part = data[low:low + SEGMENT + length - 1]
        grams, whole = gram_hashes(part, gram, length)
        grams = (grams ^ (grams >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
        # The leftmost of the lowest grams, so that equal strings choose the same one.
        chosen = _lowest(grams & ~place | np.arange(len(grams), dtype=np.uint64), length - gram + 1) & place
        ok = fits[low:low + len(whole)]
        turn = chosen[1:] != chosen[:-1]
        first = np.flatnonzero(ok & np.append(True, turn | ~ok[:-1]))
        last = np.flatnonzero(ok & np.append(turn | ~ok[1:], True))
        run = whole[first] * _power(3) + whole[last] * _power(5) + (last - first).astype(np.uint64)
        found.append((grams[chosen[first]].view(np.int64), run.view(np.int64), first + low, last - first + 1))
    if not found:
        found = [(np.zeros(0, dtype=np.int64),) * 4]
    key, run, start, n = map(np.concatenate, zip(*found, strict=True))
    text = np.searchsorted(offsets, start, side="right") - 1
    return key, run, text, start - offsets[text], n


def _texts(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column, and where each text begins."""
    column = batch.column(name)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def _rows(columns: list, schema: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], [c.split()[0] for c in schema.split(", ")])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of about ``SLICE`` bytes of text."""
    for batch in batches:
        if batch.num_rows:
            part = _texts(batch, "text")[1][:-1] // SLICE
            first = np.flatnonzero(np.append(True, part[1:] != part[:-1])).tolist()
            for low, high in zip(first, [*first[1:], batch.num_rows], strict=True):
                yield batch.slice(low, high - low)


def _file_runs(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            key, same, text, start, n = find_runs(*_texts(batch, "text"), length)
            # A run that its own text has already had, counted among the earlier copies at once.
            mark = key * 31 + same * 17 + text * np.int64(0x2545F4914F6CDD1D)
            order = np.argsort(mark, kind="stable")
            again = np.zeros(len(mark), dtype=bool)
            again[order[1:]] = mark[order[1:]] == mark[order[:-1]]
            yield _rows([key, same, batch["doc_id"].to_numpy(zero_copy_only=False)[text], start, n.astype(np.int32), again], RUNS)

    return run


def _cut_texts(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The text of each wanted run; runs to be split give one text for each of their strings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, doc_id, runs in zip(batch["text"], batch["doc_id"].to_pylist(), batch["runs"], strict=True):
                data, out = text.as_buffer(), []
                for r in runs.as_py():
                    step = 1 if r["split"] else r["n"]
                    for at in range(r["start"], r["start"] + r["n"], step):
                        out.append((r["key"], r["split"], doc_id, at, data[at:at + step + length - 1].to_pybytes()))
                yield _rows(list(zip(*out, strict=True)), TEXTS)

    return run


# ---------------------------------------------------------------- transforms and their merge


def transform(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array and Burrows-Wheeler transform of letters that end with a 0 found nowhere else."""
    def ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(keys)
        keys = keys[order]
        rank = np.empty(len(keys), dtype=np.int64)
        rank[order] = np.append(0, np.cumsum(keys[1:] != keys[:-1]))
        return order, rank

    padded, known = np.append(data, np.zeros(7, dtype=data.dtype)).astype(np.int64), 7
    keys = np.zeros(len(data), dtype=np.int64)
    for i in range(known):
        keys = keys << 9 | padded[i:i + len(data)]
    order, rank = ranks(keys)
    while rank[order[-1]] < len(data) - 1:
        further = np.append(rank[known:], np.zeros(min(known, len(data)), dtype=np.int64))
        order, rank = ranks(rank << 32 | further)
        known *= 2
    return order, data[order - 1]


def interleave(keys: list[np.ndarray]) -> list[np.ndarray]:
    """The place of every entry of sorted lists in their merged order; equal entries share one."""
    heads = [np.append(True, k[1:] != k[:-1]) for k in keys]
    distinct = [k[h] for k, h in zip(keys, heads, strict=True)]
    merged = np.sort(np.concatenate(distinct), kind="stable")
    merged = merged[np.append(True, merged[1:] != merged[:-1])]
    return [np.searchsorted(merged, d)[np.cumsum(h) - 1] for d, h in zip(distinct, heads, strict=True)]


def merge_transforms(transforms: list[np.ndarray], length: int) -> list[np.ndarray]:
    """The place of each transform's suffixes among all suffixes, compared by their first ``length`` letters."""
    letters = [np.sort(t).astype(np.int64) for t in transforms]
    # Where the suffix without its first letter stands.
    jumps = {1: [np.argsort(t, kind="stable").astype(np.int32) for t in transforms]}

    def jump(n: int) -> list[np.ndarray]:
        if n not in jumps:
            near = max(j for j in jumps if j < n)
            jumps[n] = [b[a] for a, b in zip(jumps[near], jump(n - near), strict=True)]
        return jumps[n]

    known = min(7, length)
    keys = letters
    for i in range(1, known):
        keys = [k << 9 | x[j] for k, x, j in zip(keys, letters, jump(i), strict=True)]
    places = interleave(keys)
    while known < length:
        more = min(known, length - known)
        # Looking up the place after ``more`` letters covers ``known`` letters from there.
        places = interleave([p << 32 | p[j] for p, j in zip(places, jump(more), strict=True)])
        known += more
    return places


def repeated_starts(texts: list[bytes], order: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and start of every string that a text of lower ``order``, or the same one, has earlier."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    transforms, numbers, starts = [], [], []
    for low in range(0, len(texts), SHARD):
        part = sizes[low:low + SHARD]
        begins = np.cumsum(part + 1) - part - 1
        # Bytes become letters from 2; 1 ends a text and 0 the shard.
        data = np.ones(part.sum() + len(part) + 1, dtype=np.uint16)
        number = np.repeat(np.arange(len(part)), part + 1)
        inside = np.arange(len(number)) - begins[number] < part[number]
        data[:-1][inside] = np.frombuffer(b"".join(texts[low:low + SHARD]), dtype=np.uint8).astype(np.uint16) + 2
        data[-1] = 0
        suffixes, changed = transform(data)
        number = np.append(number, 0)[suffixes]
        transforms.append(changed)
        starts.append(np.where(suffixes < len(data) - 1, suffixes - begins[number], part[0]))
        numbers.append(number + low)
    place, number, start = map(np.concatenate, (merge_transforms(transforms, length), numbers, starts))
    whole = start + length <= sizes[number]
    place, number, start = place[whole], number[whole], start[whole]
    when = order[number] * (sizes.max(initial=0) + 1) + start
    first = np.full(place.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, place, when)
    later = when > first[place]
    return number[later], start[later]


def _compare(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Spans of repeated starts, for texts sorted by key; a key's texts are always compared together."""

    def spans(rows: pa.Table) -> pa.RecordBatch:
        doc_id, begin = rows["doc_id"].to_numpy(), rows["start"].to_numpy()
        sort = np.lexsort((begin, doc_id))
        order = np.empty(len(sort), dtype=np.int64)
        new = (doc_id[sort][1:] != doc_id[sort][:-1]) | (begin[sort][1:] != begin[sort][:-1])
        order[sort] = np.cumsum(np.append(0, new))
        number, start = repeated_starts(rows["text"].to_pylist(), order, length)
        sort = np.lexsort((start, number))
        number, start = number[sort], start[sort]
        first = np.flatnonzero(np.append(True, (number[1:] != number[:-1]) | (start[1:] != start[:-1] + 1))[:len(number)])
        n = np.diff(np.append(first, len(number)))
        return _rows([doc_id[number[first]], begin[number[first]] + start[first], n.astype(np.int32)], SPANS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            waiting = pa.concat_tables([waiting, rows]) if waiting else rows
            if len(waiting) >= SHARD * SHARDS:
                keys = waiting["key"].to_numpy()
                done = int(np.searchsorted(keys, keys[-1]))
                if done:
                    yield spans(waiting.slice(0, done))
                    waiting = waiting.slice(done)
        if waiting:
            yield spans(waiting)

    return run


# ---------------------------------------------------------------- the operator


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """doc_id, start and n: the n strings of ``length`` bytes from byte ``start`` on all occur earlier.

    Earlier means in a document with a smaller doc_id, or further to the front of the same one. A
    string is listed once; spans may touch.
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint").alias("doc_id"), text_of().cast("binary").alias("text"))
    runs = texts.mapInArrow(_file_runs(length), RUNS)
    # Written before they are joined, so that Spark can split up a gram that very many documents hold.
    shared = stored(runs.where(~F.col("again")).groupBy("key").count().where("count > 1").select("key", F.lit(True).alias("shared")), "shared-grams")
    runs = stored(runs.join(shared, "key", "left").where("again OR shared").drop("shared"), "runs")
    kinds = stored(runs.where(~F.col("again")).groupBy("key", "run").agg(F.min("doc_id").alias("first")), "run-kinds")
    sizes = stored(kinds.groupBy("key").agg(F.count("*").alias("kinds")), "gram-kinds")
    copy = F.col("again") | (F.col("doc_id") > F.col("first"))
    marked = runs.join(kinds, ["key", "run"], "left").withColumn("copy", copy).join(sizes, "key", "left").where("copy OR kinds > 1")
    marked = stored(marked.select("doc_id", "start", "n", "copy", F.when(~copy, F.col("key")).alias("key"), (F.col("kinds") > MOST_RUNS).alias("split")), "marked-runs")
    wanted = marked.where(~F.col("copy")).groupBy("doc_id").agg(F.collect_list(F.struct("key", "split", "start", "n")).alias("runs"))
    cut = stored(texts.join(wanted, "doc_id").mapInArrow(_cut_texts(length), TEXTS), "run-texts")
    compared = cut.where(~F.col("split")).repartition("key").sortWithinPartitions("key").mapInArrow(_compare(length), SPANS)
    split = cut.where("split").select("text", F.struct("doc_id", "start").alias("at"))
    earliest = split.groupBy("text").agg(F.min("at").alias("first"))
    single = split.join(earliest, "text").where("at > first").select("at.*", F.lit(1).alias("n"))
    return marked.where("copy").select("doc_id", "start", "n").union(compared).union(single)


def _remove(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, spans in zip(batch["doc_id"].to_pylist(), batch["text"], batch["spans"], strict=True):
                data, kept, at, removed, n_spans = text.as_buffer(), hashlib.sha256(), 0, 0, 0
                for span in sorted(spans.as_py() or [], key=lambda s: s["start"]):
                    start, end = span["start"], span["start"] + span["n"] + length - 1
                    if start > at or not n_spans:
                        kept.update(data[at:start])
                        n_spans += 1
                    removed += max(0, end - max(at, start))
                    at = max(at, end)
                kept.update(data[at:])
                out.append((doc_id, data.size, removed, n_spans, kept.hexdigest()))
            if out:
                yield _rows(list(zip(*out, strict=True)), RESULT)

    return run


def drop_repeated_text(docs: DataFrame, length: int = 100) -> DataFrame:
    """What is left of every document without the bytes that repeat earlier text.

    A byte goes if a string of ``length`` bytes covering it also starts earlier, as in
    ``repeated_spans``, judged on the texts as they come in. Returns doc_id, n_bytes, n_removed,
    n_spans (removed stretches that don't touch) and kept_sha256 (of the remaining bytes). Null texts
    count as empty; texts shorter than ``length`` stay whole. Rows without a doc_id are left out, and
    rows that repeat one are taken for one document. Empty tables give no rows; other columns are ignored.
    """
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint").alias("doc_id"), text_of().cast("binary").alias("text"))
    return texts.join(spans, "doc_id", "left").mapInArrow(_remove(length), RESULT)
