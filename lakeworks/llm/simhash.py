"""Near-duplicate documents by SimHash fingerprints, compared in bit planes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.common import stored
from lakeworks.operators.graph import connected_components

SEED = 42
BLOCK_ROWS = 1024
# Rows of one bucket from which it is split by further bits.
LARGE_BUCKET = 8192
ALL = np.uint64((1 << 64) - 1)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text's word shingles.

    Words are separated by ASCII white space and A-Z count as a-z.  A bit is
    set if it is set in more than half of all shingles' XXH64 hashes,
    repeats included.  Shorter texts are one shingle; no words give 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()
    digest = xxhash.xxh64_intdigest
    hashes = [digest(line[a:b], SEED) for a, b in zip(starts, ends[shingle_words - 1:] or ends[-1:])]
    planes = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[first:first + (1 << 16)], "<u8")
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        planes += bits.sum(0, dtype=np.int64)
    set_bits = np.flatnonzero(2 * planes > len(hashes))
    return sum(1 << int(b) for b in set_bits)


# --------------------------------------------------- comparison in bit planes


def within_distance(queries: np.ndarray, rows: np.ndarray, distance: int, same: np.ndarray | None = None,
                    planes: np.ndarray | None = None) -> np.ndarray:
    """Packed bits ``[query, row]``: whether at most ``distance`` bits differ.

    Bit b of all rows lies in plane b, 64 rows to a word, so one XOR yields
    a bit of 64 distances.  Carry-save counters add them: the counter's bits
    are words as well, and a carry out of the top marks rows beyond the
    distance for good.  The comparison ends once all rows are marked.
    """
    planes = bit_planes(rows) if planes is None else planes
    width = distance.bit_length()
    over = np.zeros((len(queries), planes.shape[1]), np.uint64) if same is None else ~same
    # Counters start so that distance + 1 differences carry out of the top bit.
    start = (1 << width) - 1 - distance
    counter = [np.full_like(over, ALL if start >> k & 1 else 0) for k in range(width)]
    for b in range(64):
        carry = planes[b] ^ (np.uint64(0) - ((queries >> np.uint64(b)) & np.uint64(1)))[:, None]
        for k in range(width):
            counter[k], carry = counter[k] ^ carry, counter[k] & carry
        over |= carry
        if b % 8 == 7 and (over == ALL).all():
            break
    return ~over


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """``[64, words]``: bit b of row r is bit r % 64 of word r // 64 in plane b."""
    bits = np.unpackbits(rows.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    return pack_rows(bits)


def pack_rows(bits: np.ndarray) -> np.ndarray:
    """Booleans packed along the last axis into 64-bit words, padded with 0."""
    bits = np.pad(bits.astype(np.uint8), ((0, 0), (0, -bits.shape[1] % 64)))
    return np.ascontiguousarray(np.packbits(bits, axis=1, bitorder="little")).view("<u8").astype(np.uint64)


def unpack_rows(words: np.ndarray, count: int) -> np.ndarray:
    return np.unpackbits(np.ascontiguousarray(words, "<u8").view(np.uint8).reshape(len(words), -1), axis=1,
                         bitorder="little")[:, :count].astype(bool)


def block_links(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all rows of a block with equal keys and close fingerprints.

    Every row is linked to the first row of its connected group in the
    block, so there are fewer links than rows however many pairs are close.
    """
    near = unpack_rows(within_distance(prints, prints, distance, pack_rows(keys[:, None] == keys)), len(prints))
    first = np.arange(len(prints))
    while True:
        lower = np.where(near, first, len(first)).min(1)
        lower = np.minimum(lower[lower], lower)
        if (lower == first).all():
            break
        first = lower
    linked = np.flatnonzero(first < np.arange(len(first)))
    return prints[linked], prints[first[linked]]


def bucket_links(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """The same for one large bucket, by searches that start from linked rows.

    Each row is compared once with the whole bucket; what a search reaches is
    kept as one bit per row, so no list of pairs is ever made.
    """
    planes = bit_planes(prints)
    waiting = np.ones(len(prints), bool)
    members, roots = [], []
    for root in range(len(prints)):
        if not waiting[root]:
            continue
        waiting[root] = False
        frontier = np.array([root])
        while len(frontier):
            reached = np.zeros(len(prints), bool)
            for part in np.array_split(frontier, -(-len(frontier) // 256)):
                close = np.bitwise_or.reduce(within_distance(prints[part], prints, distance, planes=planes), axis=0)
                reached |= unpack_rows(close[None], len(prints))[0]
            frontier = np.flatnonzero(reached & waiting)
            waiting[frontier] = False
            members.append(prints[frontier])
            roots.append(np.full(len(frontier), prints[root]))
    return np.concatenate(members), np.concatenate(roots)


def sorted_links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links within the buckets of a partition sorted by bucket.

    Small buckets share a block of about BLOCK_ROWS rows; a bucket that
    reaches over a batch's end is held back until it is complete.
    """
    def links(keys: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        _, group, size = np.unique(keys, return_inverse=True, return_counts=True)
        keys, prints = keys[size[group] > 1], prints[size[group] > 1]
        if not len(keys):
            return
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        ends = np.r_[starts[1:], len(keys)]
        first = 0
        for k, end in enumerate(ends):
            if k + 1 < len(ends) and ends[k + 1] - starts[first] <= BLOCK_ROWS:
                continue
            a, first = starts[first], k + 1
            block = slice(a, end)
            found = (block_links(keys[block], prints[block], distance) if end - a <= BLOCK_ROWS
                     else bucket_links(prints[block], distance))
            if len(found[0]):
                yield pa.RecordBatch.from_arrays([pa.array(f.view(np.int64)) for f in found], ["a", "b"])

    keys, prints = [], []
    for batch in batches:
        keys.append(batch.column(0).to_numpy())
        prints.append(batch.column(1).to_numpy().view(np.uint64))
        if keys[0][0] == keys[-1][-1]:
            continue
        held_keys, held = np.concatenate(keys), np.concatenate(prints)
        cut = int(np.flatnonzero(held_keys != held_keys[-1])[-1]) + 1
        yield from links(held_keys[:cut], held[:cut])
        keys, prints = [held_keys[cut:]], [held[cut:]]
    if keys:
        yield from links(np.concatenate(keys), np.concatenate(prints))


# ------------------------------------------------------------- all documents


def _masks(blocks: int, kept: int) -> list[int]:
    """Bit masks of every choice of ``kept`` of ``blocks`` equal parts of 64 bits."""
    edges = [64 * k // blocks for k in range(blocks + 1)]
    part = [(1 << edges[k + 1]) - (1 << edges[k]) for k in range(blocks)]
    return [sum(part[k] for k in chosen) for chosen in combinations(range(blocks), kept)]


def _buckets(prints: DataFrame, masks: list[int]) -> DataFrame:
    """One row per fingerprint and mask; ``key`` is equal where the masked bits are."""
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*(F.xxhash64(F.lit(k), F.col("print").bitwiseAND(F.lit(m))) for k, m in enumerate(signed)))
    return prints.select("print", F.explode(keys).alias("key"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """``<id>, fingerprint, component_id``: groups of near-duplicate documents.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked, and ``component_id`` is the smallest id reachable over links.
    Texts without words (null too) have fingerprint 0 and are linked alike.

    Only different fingerprints are compared.  Cut into ``distance + 2``
    parts, two close fingerprints agree in at least two, so the buckets of
    each choice of two parts hold all close pairs.  Buckets of more than
    LARGE_BUCKET fingerprints are split by finer parts, of which three
    quarters agree: that leaves 16 bits free, so no bucket can hold more
    than 65,536 different fingerprints.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))], ["id", "print"])

    kind = docs.schema[id_column].dataType.simpleString()
    signed = stored(docs.select(id_column, text_column).mapInArrow(sign, f"id {kind}, print long"), "fingerprints")
    owners = stored(signed.groupBy("print").agg(F.min("id").alias("owner")), "distinct-fingerprints")
    prints = owners.select("print")
    buckets = _buckets(prints, _masks(distance + 2, 2))
    large = buckets.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > LARGE_BUCKET).select("key")
    large = stored(large, "large-buckets")
    split = _buckets(buckets.join(large, "key", "left_semi").select("print").distinct(),
                     _masks(4 * max(distance, 1), 3 * max(distance, 1)))
    small = buckets.join(large, "key", "left_anti").select("key", "print")
    links = (small.unionByName(split).repartition("key").sortWithinPartitions("key")
                  .select("key", "print")
                  .mapInArrow(lambda batches: sorted_links(batches, distance), "a long, b long").distinct())
    named = (links.join(owners.select(F.col("print").alias("a"), F.col("owner").alias("src")), "a")
                  .join(owners.select(F.col("print").alias("b"), F.col("owner").alias("dst")), "b"))
    edges = stored(named.select("src", "dst"), "fingerprint-links")
    groups = connected_components(edges).select(F.col("vertex_id").alias("owner"), "component_id")
    found = stored(owners.join(groups, "owner", "left")
                         .select("print", F.coalesce("component_id", "owner").alias("component_id")), "fingerprint-groups")
    return signed.join(found, "print").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
