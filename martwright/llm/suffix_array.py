"""Suffix arrays by two-stage sorting, and common prefixes of neighbours, to a fixed depth."""

from __future__ import annotations

import numpy as np

_WORD = 8


def _words(text: np.ndarray, depth: int) -> np.ndarray:
    """The eight bytes from each position on as one big-endian number; zeros follow the text."""
    wide = np.zeros(len(text) + depth + 2 * _WORD, np.uint64)
    wide[: len(text)] = text
    for step in (1, 2, 4):
        wide[:-step] = (wide[:-step] << np.uint64(8 * step)) | wide[step:]
    return wide


def _sort_directly(places: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """Places in order of their first ``depth`` bytes; only ties are looked at beyond the first word."""
    places = places[np.argsort(words[places], kind="stable")]
    new = np.ones(len(places), bool)
    new[1:] = words[places[1:]] != words[places[:-1]]
    for ahead in range(_WORD, depth, _WORD):
        tied = ~new
        tied[:-1] |= ~new[1:]
        spots = np.flatnonzero(tied)
        if not len(spots):
            break
        group, keys = np.cumsum(new)[spots], words[places[spots] + ahead]
        order = np.lexsort((keys, group))
        places[spots] = places[spots][order]
        keys = keys[order]
        new[spots[1:]] |= keys[1:] != keys[:-1]
    return places


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes of the bytes, in order of at least their first ``depth`` bytes.

    Only suffixes smaller than their successor are sorted directly. A scan over
    the buckets of first bytes then puts every other suffix in place: it comes
    right after its successor has been passed, in the bucket of its own byte.
    """
    if not len(text):
        return np.zeros(0, np.int64)
    words, count = _words(text, depth), len(text)
    change = np.where(np.append(text[1:] != text[:-1], True), np.arange(count), count)
    change = np.minimum.accumulate(change[::-1])[::-1]  # where the run of equal bytes ends
    smaller = np.append(text, np.uint8(0))[change + 1] > text
    smaller[change == count - 1] = False
    direct = _sort_directly(np.flatnonzero(smaller), words, depth)
    direct_ends = np.searchsorted(text[direct], np.arange(257))

    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([count - 1]))

    def pass_on(passed: np.ndarray, byte: int) -> None:
        """List the predecessors that start with a greater byte in their buckets, in order."""
        before = passed[passed > 0] - 1
        before = before[text[before] > byte]
        before = before[np.argsort(text[before], kind="stable")]
        heads, begins = np.unique(text[before], return_index=True)
        for head, part in zip(heads.tolist(), np.split(before, begins[1:]), strict=False):
            waiting[head].append(part)

    ordered = []
    for byte in range(256):
        bucket = []
        induced = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        while len(induced):  # each round adds suffixes with one more repeat of the byte
            bucket.append(induced)
            before = induced[induced > 0] - 1
            induced = before[text[before] == byte]
        bucket.append(direct[direct_ends[byte] : direct_ends[byte + 1]])
        whole = np.concatenate(bucket)
        if len(whole):
            pass_on(whole, byte)
            ordered.append(whole)
    return np.concatenate(ordered)


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Length of the common prefix of each suffix of ``order`` and the one before it, ``depth`` at most."""
    lengths = np.zeros(len(order), np.int64)
    words, open_ = _words(text, depth), np.arange(1, len(order))
    for ahead in range(0, depth, _WORD):
        differing = words[order[open_] + ahead] ^ words[order[open_ - 1] + ahead]
        equal = differing == 0
        ended, differing = open_[~equal], differing[~equal]
        lengths[ended] = ahead + sum((differing >> np.uint64(shift) == 0).astype(np.int64) for shift in range(8, 64, 8))
        open_ = open_[equal]
    lengths[open_] = depth
    return np.minimum(lengths, depth)
