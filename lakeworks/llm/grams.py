"""Hashed character n-grams of many texts at once.

Texts stay in Arrow's buffer: n-grams are runs of UTF-8 bytes, taken at
every position of the buffer in steps of bounded size, so neither a very
long text nor a large batch needs much memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STEP = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)


def letters_only(texts: pa.Array) -> pa.Array:
    """Lower-cased words with one space around each; null counts as empty."""
    words = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL\pM]+", " ")
    return pc.binary_join_element_wise("", words, "", " ")


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts`` (without nulls) and where each text starts and ends."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def gram_hashes(texts: pa.Array, sizes: tuple[int, ...],
                step: int = STEP) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and 64-bit hashes of all grams of so many bytes (8 at most)."""
    data, offsets = text_bytes(texts)
    ends = offsets[1:]
    for first, size in ((first, size) for first in range(0, len(data), step) for size in sizes):
        last = min(first + step, len(data) - size + 1)
        if last <= first:
            continue
        code = np.zeros(last - first, np.uint64)
        for k in range(size):
            code = (code << np.uint64(8)) | data[first + k:last + k]
        low, high = np.searchsorted(ends, [first, last - 1], "right")
        borders = np.clip(offsets[low:high + 2], first, last)
        rows = np.repeat(np.arange(low, high + 1), np.diff(borders))
        inside = np.arange(first, last) + size <= ends[rows]
        code = (code[inside] + np.uint64(size)) * MIX
        yield rows[inside], code ^ (code >> np.uint64(29))


def row_groups(batch: pa.RecordBatch, column: int, step: int = STEP) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about ``step`` bytes of text; a longer text stands alone."""
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(size) // step
    cuts = np.flatnonzero(np.diff(part, prepend=-1)) if len(part) else []
    for first, last in zip(cuts, [*cuts[1:], len(part)]):
        yield batch.slice(first, last - first)


class GramTable:
    """A fixed set of n-grams as features, found by their hash buckets."""

    BITS = 20

    def __init__(self, buckets: np.ndarray, sizes: tuple[int, ...]):
        self.sizes = sizes
        self.count = len(buckets)
        self.feature = np.full(1 << self.BITS, -1, np.int16)
        self.feature[buckets] = np.arange(len(buckets), dtype=np.int16)

    @classmethod
    def buckets(cls, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - cls.BITS)).astype(np.int64)

    def present(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Rows and feature numbers, each pair once, sorted by row."""
        found = [np.zeros(0, np.int64)]
        for rows, hashes in gram_hashes(texts, self.sizes):
            feature = self.feature[self.buckets(hashes)]
            hit = feature >= 0
            found.append(np.unique(rows[hit] * self.count + feature[hit]))
        pairs = np.unique(np.concatenate(found))
        return pairs // max(self.count, 1), pairs % max(self.count, 1)
