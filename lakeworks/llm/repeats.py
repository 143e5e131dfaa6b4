"""Removing long passages that occur more than once in a corpus.

All windows of ``length`` bytes are compared, across documents too.  Equal
windows contain the same k-grams, so they share the k-gram with the smallest
hash, and the windows of a text fall into runs with the same smallest
k-gram.  Runs are dealt out by that k-gram: equal windows meet in one shard,
and most runs never leave the map side because their k-gram is unique.
Each shard sorts its runs' suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.common import stored
from lakeworks.llm.grams import row_groups, text_bytes
from lakeworks.llm.suffixes import repeated_starts

STEP = 1 << 20
SHARD_BYTES = 2_000_000
# Different runs of one k-gram from which their windows are counted one by one.
LARGE_GROUP = 4_000
BREAK = b"\xff"  # occurs in no UTF-8 text
BYTE_VALUES = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(count - 1, base, np.uint64)])


class WindowRuns:
    """Runs of windows with the same smallest k-gram."""

    def __init__(self, length: int, gram: int):
        self.length, self.gram = length, gram
        self.up, self.down = (_powers(b, STEP + length + 1) for b in (BASE, INVERSE))

    def smallest(self, data: np.ndarray) -> np.ndarray:
        """For each window, the hash of its smallest k-gram, the k-gram's place in the low bits.

        Of equal k-grams the leftmost counts, so the choice depends on the
        window's bytes alone.
        """
        sums = np.r_[np.uint64(0), np.cumsum(BYTE_VALUES[data] * self.up[:len(data)])]
        grams = (sums[self.gram:] - sums[:-self.gram]) * self.down[:len(data) - self.gram + 1]
        grams ^= grams >> np.uint64(32)
        grams *= np.uint64(0xD6E8FEB86659FD93)
        grams ^= grams >> np.uint64(29)
        key = (grams & ~np.uint64(0x1FFFFF)) | np.arange(len(grams), dtype=np.uint64)
        width = self.length - self.gram + 1
        blocks = np.pad(key, (0, -len(key) % width), constant_values=~np.uint64(0)).reshape(-1, width)
        left = np.minimum.accumulate(blocks, axis=1).ravel()
        right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        windows = len(data) - self.length + 1
        return np.minimum(right[:windows], left[width - 1:width - 1 + windows])

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        """``(row, first window, windows, k-gram, bytes)`` of every run in ``texts``."""
        data, offsets = text_bytes(texts)
        for first in range(0, len(data) - self.length + 1, STEP):
            part = data[first:first + STEP + self.length - 1]
            key = self.smallest(part)
            at = np.arange(first, first + len(key))
            rows = np.searchsorted(offsets, at, "right") - 1
            inside = at + self.length <= offsets[rows + 1]
            starts = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (rows[1:] != rows[:-1]) | (inside[1:] != inside[:-1])])
            ends = np.r_[starts[1:], len(key)]
            keep = inside[starts]
            starts, ends = starts[keep], ends[keep]
            content = part.tobytes()
            yield (rows[starts], at[starts] - offsets[rows[starts]], ends - starts,
                   (key[starts] >> np.uint64(21)).astype(np.int64),
                   [content[a:b + self.length - 1] for a, b in zip(starts.tolist(), ends.tolist())])


def _spans(repeated: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Bytes covered by windows that start where ``repeated`` is true."""
    edges = np.flatnonzero(np.diff(np.r_[0, repeated.astype(np.int8), 0]))
    return [(int(a), int(b) + length - 1) for a, b in zip(edges[::2], edges[1::2])]


def _sorted_shards(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated parts of runs, from a partition sorted by k-gram.

    Whole groups of a k-gram are gathered into texts of about SHARD_BYTES.
    """
    def search(runs: list[tuple[int, bytes, bytes]]) -> Iterator[pa.RecordBatch]:
        repeated = repeated_starts(np.frombuffer(BREAK.join(r[2] for r in runs), np.uint8), length)
        out, at = [], 0
        for gram, digest, content in runs:
            out += [(gram, digest, a, b) for a, b in _spans(repeated[at:at + len(content) - length + 1], length)]
            at += len(content) + 1
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*out), (pa.int64(), pa.binary(), pa.int32(), pa.int32()))], ["gram", "digest", "a", "b"])

    held, size = [], 0
    for batch in batches:
        for gram, digest, content in zip(*(c.to_pylist() for c in batch.columns)):
            if size >= SHARD_BYTES and held[-1][0] != gram:
                yield from search(held)
                held, size = [], 0
            held.append((gram, digest, content))
            size += len(content) + 1
    if held:
        yield from search(held)


def remove_repeats(docs: DataFrame, length: int = 400, gram: int = 100, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """``<id>, n_bytes, n_removed, n_spans, kept``: texts without their repeated passages.

    Every byte covered by a string of ``length`` bytes that also starts
    anywhere else goes, in all places; strings are judged on the texts as
    given.  ``kept`` is what is left, as UTF-8 bytes (a cut may fall inside
    a character); ``n_spans`` counts the removed stretches.  Null counts as
    empty, and texts shorter than ``length`` stay whole.  Ids are unique.

    Equal runs need no sorting: all their windows repeat.  Only different
    runs of one k-gram are compared by their suffixes.  Where more than
    LARGE_GROUP of them share a k-gram, as with a passage that a large part
    of all documents has, their windows are hashed and counted instead, so
    no group is gathered in one task.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = WindowRuns(length, gram)
        for whole in batches:
            for batch in row_groups(whole, 1):
                for rows, first, windows, grams, contents in runs.of(batch.column(1)):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(rows)), pa.array(first), pa.array(windows, pa.int32()), pa.array(grams),
                         pa.array([xxhash.xxh3_128_digest(c) for c in contents], pa.binary())],
                        ["id", "first", "windows", "gram", "digest"])

    runs = stored(texts.mapInArrow(cut, f"id {kind}, first long, windows int, gram long, digest binary"), "window-runs")
    distinct = runs.groupBy("gram", "digest").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "first", "windows")).alias("at"))
    groups = distinct.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds"), F.max("n").alias("most"))
    groups = groups.where("kinds > 1 or most > 1")
    repeats = stored(distinct.join(groups, "gram").select(
        "gram", "digest", "n", "kinds", "at", F.col("at.windows").alias("windows")), "repeated-grams")

    # The bytes of one run of each kind, from the document that has it.
    wanted = repeats.where("kinds > 1").groupBy(F.col("at.id").alias("id")).agg(
        F.collect_list(F.struct("gram", "digest", "kinds", F.col("at.first").alias("first"), "windows")).alias("runs"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in row_groups(whole, 0):
                out = []
                for text, wanted in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    data = text.encode()
                    out += [(r["gram"], r["digest"], r["kinds"], data[r["first"]:r["first"] + r["windows"] + length - 1])
                            for r in wanted]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*out), (pa.int64(), pa.binary(), pa.int64(), pa.binary()))], ["gram", "digest", "kinds", "content"])

    contents = stored(texts.join(wanted, "id").select("text", "runs").mapInArrow(
        fetch, "gram long, digest binary, kinds long, content binary"), "run-contents")
    sorted_parts = (contents.where(F.col("kinds") <= LARGE_GROUP).select("gram", "digest", "content")
                            .repartition("gram").sortWithinPartitions("gram")
                            .mapInArrow(lambda b: _sorted_shards(b, length), "gram long, digest binary, a int, b int"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for gram, digest, content in zip(*(c.to_pylist() for c in batch.columns)):
                n = len(content) - length + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([gram] * n), pa.array([digest] * n, pa.binary()), pa.array(range(n), pa.int32()),
                     pa.array([xxhash.xxh3_128_digest(content[k:k + length]) for k in range(n)], pa.binary())],
                    ["gram", "digest", "a", "window"])

    counted = (contents.where(F.col("kinds") > LARGE_GROUP).select("gram", "digest", "content")
                       .mapInArrow(windows, "gram long, digest binary, a int, window binary"))
    often = counted.groupBy("window").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("window")
    counted_parts = counted.join(often, "window", "left_semi").select(
        "gram", "digest", "a", (F.col("a") + length).alias("b"))
    whole_runs = repeats.where("n > 1").select(
        "gram", "digest", F.lit(0).alias("a"), (F.col("windows") + (length - 1)).alias("b"))
    parts = stored(sorted_parts.unionByName(counted_parts).unionByName(whole_runs)
                               .groupBy("gram", "digest").agg(F.collect_list(F.struct("a", "b")).alias("parts")),
                   "repeated-parts")
    found = (runs.join(parts, ["gram", "digest"])
                 .select("id", F.transform("parts", lambda p: F.struct(
                     (p["a"] + F.col("first")).alias("a"), (p["b"] + F.col("first")).alias("b"))).alias("parts"))
                 .groupBy("id").agg(F.flatten(F.collect_list("parts")).alias("parts")))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in row_groups(whole, 1):
                out = []
                for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                    data, kept, end, cuts = text.encode(), [], 0, 0
                    for a, b in sorted((s["a"], s["b"]) for s in spans or ()):
                        if a > end or not cuts:
                            kept.append(data[end:a])
                            cuts += 1
                        end = max(end, b)
                    left = b"".join([*kept, data[end:]])
                    out.append((len(data), len(data) - len(left), cuts, left))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*out), (*[pa.int64()] * 3, pa.binary())))],
                    ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (texts.join(found, "id", "left").select("id", "text", "parts")
                 .mapInArrow(keep, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
                 .withColumnRenamed("id", id_column))
