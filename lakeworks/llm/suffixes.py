"""Suffix arrays by induced sorting, a whole bucket of suffixes at a time."""

from __future__ import annotations

import numpy as np


def _spread(buckets: list[list[np.ndarray]], suffixes: np.ndarray, text: np.ndarray) -> None:
    """Append suffixes to the buckets of their first characters, in order."""
    if not len(suffixes):
        return
    first = text[suffixes]
    order = np.argsort(first, kind="stable")
    counts = np.bincount(first)
    end = 0
    for c in np.flatnonzero(counts):
        start, end = end, end + counts[c]
        buckets[c].append(suffixes[order[start:end]])


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Order all suffixes, given the leftmost-smaller ones in order.

    Going up through the buckets, a suffix that is larger than its right
    neighbour follows from it; going down, the smaller ones follow.  Suffixes
    of a bucket that come from the same bucket are taken in further steps,
    one for each repetition of the character.
    """
    size = int(text.max()) + 1
    seeds: list[list[np.ndarray]] = [[] for _ in range(size)]
    large: list[list[np.ndarray]] = [[] for _ in range(size)]
    small: list[list[np.ndarray]] = [[] for _ in range(size)]
    _spread(seeds, leftmost, text)

    def follow(buckets: list[list[np.ndarray]], suffixes: np.ndarray, kind: bool) -> None:
        before = suffixes[suffixes > 0] - 1
        _spread(buckets, before[smaller[before] == kind], text)

    for c in range(size):
        done = 0
        while done < len(large[c]):
            part = _joined(large[c][done:])
            done = len(large[c])
            follow(large, part, False)
        follow(large, _joined(seeds[c]), False)
    for c in reversed(range(size)):
        done = 0
        while done < len(small[c]):
            part = _joined(small[c][done:])
            done = len(small[c])
            follow(small, part, True)
        follow(small, _joined(large[c])[::-1], True)
    # The end mark is the only suffix that nothing induces.
    return np.concatenate([np.array([len(text) - 1])] + [
        part for c in range(1, size) for part in (_joined(large[c]), _joined(small[c])[::-1])])


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes of ``data`` (bytes) and of its end, sorted.

    Suffixes that agree in ``depth`` bytes may stand in any order.  The
    leftmost-smaller ("LMS") suffixes, those smaller than both neighbours'
    direction suggests, split the text into LMS substrings.  These are sorted
    by one induction and named by rank; runs of 2, 4, 8, ... names are ranked
    in turn until all differ or are ``depth`` bytes long.  A second induction
    from the sorted LMS suffixes orders all others.
    """
    text = np.r_[data.astype(np.int16) + 1, np.int16(0)]
    n = len(text)
    # A suffix compares with its right neighbour as the next different character does.
    change = np.flatnonzero(text[:-1] != text[1:])
    rises = text[change] < text[change + 1]
    smaller = np.r_[np.repeat(rises, np.diff(change, prepend=-1)), True]
    lms = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(lms) < 2:
        return induce(text, smaller, lms)
    by_substring = induce(text, smaller, lms)
    is_lms = np.zeros(n, bool)
    is_lms[lms] = True
    ranked = by_substring[is_lms[by_substring]]
    number = np.zeros(n, np.int64)
    number[lms] = np.arange(len(lms))
    length = np.diff(lms, append=n)
    # A substring differs from the one before it in length or in a character.
    a, b = ranked[:-1], ranked[1:]
    same = length[number[a]] == length[number[b]]
    padded = np.r_[text, np.zeros(int(length.max()) + 1, np.int16)]
    open_pairs = np.flatnonzero(same)
    k = 0
    while len(open_pairs):
        open_pairs = open_pairs[length[number[a[open_pairs]]] >= k]
        equal = padded[a[open_pairs] + k] == padded[b[open_pairs] + k]
        same[open_pairs[~equal]] = False
        open_pairs = open_pairs[equal]
        k += 1
    rank = np.zeros(len(lms) + 1, np.int64)
    rank[number[ranked]] = np.cumsum(np.r_[True, ~same])
    span = 1
    while rank.max() < len(lms):
        covered = np.r_[lms, np.full(span, n)][span:span + len(lms)] - lms
        if covered.min(initial=n, where=np.r_[lms, np.full(span, n)][span:span + len(lms)] < n) >= depth:
            break
        ahead = np.r_[rank[span:], np.zeros(span, np.int64)][:len(lms)]
        key = rank[:-1] * (len(lms) + 1) + ahead
        order = np.argsort(key, kind="stable")
        rank[order] = np.cumsum(np.r_[True, np.diff(key[order]) > 0])
        span *= 2
    return induce(text, smaller, lms[np.argsort(rank[:-1], kind="stable")])


def repeated_starts(data: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from each position also start elsewhere in ``data``.

    Each suffix is compared with its neighbour in the suffix array; the
    common prefixes are kept in text order ("permuted"), eight bytes to a
    step, as long as they are not yet shorter than ``length``.
    """
    found = np.zeros(len(data), bool)
    if len(data) <= length:
        return found
    order = suffix_array(data, length)
    order = order[order + length <= len(data)]
    words = np.zeros(len(data) - 7, np.uint64)
    for k in range(8):
        words = (words << np.uint64(8)) | data[k:k + len(words)]
    before = np.full(len(data), -1, np.int64)
    before[order[1:]] = order[:-1]
    own = np.flatnonzero(before >= 0)
    for k in [*range(0, length - 8, 8), length - 8]:
        own = own[words[own + k] == words[before[own] + k]]
    found[own] = found[before[own]] = True
    return found
