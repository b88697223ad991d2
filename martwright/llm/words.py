"""Words of many texts at once, as NumPy arrays over Arrow string buffers.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. All of these are single bytes in UTF-8, so
splitting bytes and splitting characters give the same words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# 0: white space, 1: letters, digits and all bytes beyond ASCII, 2: other characters.
_KINDS = np.array([0 if SPACE[b] else 1 if b > 127 or chr(b).isalnum() else 2 for b in range(256)], np.uint8)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15  # odd and 5 modulo 8: differences of its powers keep their high bits
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_ALL_VALUES = _BYTE_VALUES.copy()
_LINE_VALUES = _BYTE_VALUES.copy()
_LINE_VALUES[0x0A] = 0
_BYTE_VALUES[SPACE] = 0


class Words(NamedTuple):
    """Word hashes in text order; those of text ``i`` are ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the ``len(texts) + 1`` offsets. Nulls are empty."""
    binary = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset : binary.offset + len(binary) + 1]
    if not len(binary) or binary.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(binary) + 1, np.int64)
    data = np.frombuffer(binary.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``block_bytes`` each; a longer text is a range of its own."""
    _, offsets = text_bytes(texts)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + block_bytes, "right")) - 1)
        yield low, min(high, len(texts))
        low = high


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the result depends on all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


@lru_cache(maxsize=1)
def _kept_powers() -> tuple[np.ndarray, np.ndarray]:
    return _new_powers(BLOCK_BYTES + (1 << 16))


def _new_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(_BASE, count), _powers(pow(_BASE, -1, 2**64), count)


def _power_tables(count: int = BLOCK_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse. Those of a block are kept; longer ones only serve a very long line or word."""
    kept = _kept_powers()
    return kept if count <= len(kept[0]) else _new_powers(count)


def begin_of_runs(kinds: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions where a run of one kind of byte begins; kind 0 is skipped and no run leaves its text."""
    begins = np.ones(len(kinds), bool)
    begins[1:] = kinds[1:] != kinds[:-1]
    begins[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return np.flatnonzero(begins & (kinds != 0))


def hash_pieces(data: np.ndarray, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to the next one; bytes whose value is 0 do not count."""
    hashes = np.zeros(len(starts), np.uint64)
    done = 0
    while done < len(starts):  # whole pieces, a few million bytes at a time
        upto = max(done + 1, int(np.searchsorted(starts, starts[done] + BLOCK_BYTES)))
        part = data[starts[done] : starts[upto] if upto < len(starts) else len(data)]
        powers, inverses = _power_tables(len(part))
        begin = starts[done:upto] - starts[done]
        hashes[done:upto] = mix(np.add.reduceat(values[part] * powers[: len(part)], begin) * inverses[begin])
        done = upto
    return hashes


def hash_ranges(data: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each range, whatever they are; ranges may overlap."""
    powers, inverses = _power_tables()
    blocks = len(data) // BLOCK_BYTES + 1
    block_powers = _powers(pow(_BASE, BLOCK_BYTES, 2**64), blocks)
    sums = np.zeros(len(data) + 1, np.uint64)
    for block in range(blocks):  # sums are carried on, so that tables of one block are enough
        begin = block * BLOCK_BYTES
        part = data[begin : begin + BLOCK_BYTES]
        sums[begin + 1 : begin + 1 + len(part)] = np.cumsum(_ALL_VALUES[part] * powers[: len(part)]) * block_powers[block] + sums[begin]
    back = inverses[low % BLOCK_BYTES] * _powers(pow(_BASE, -BLOCK_BYTES, 2**64), blocks)[low // BLOCK_BYTES]
    return mix((sums[high] - sums[low]) * back + (high - low).astype(np.uint64))


def hash_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """A hash of each word. With ``lower``, A to Z count as a to z."""
    starts = begin_of_runs((~SPACE[data]).view(np.uint8), offsets)
    return Words(hash_pieces(data, starts, _BYTE_VALUES[_LOWER] if lower else _BYTE_VALUES), np.searchsorted(starts, offsets))


def hash_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of words and of punctuation runs in lower case, where each text's begin, and which are punctuation."""
    kinds = _KINDS[data]
    starts = begin_of_runs(kinds, offsets)
    return hash_pieces(data, starts, _BYTE_VALUES[_LOWER]), np.searchsorted(starts, offsets), kinds[starts] == 2


def hash_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the lines of all texts, but for an empty line at the end of a text."""
    begins = np.zeros(len(data) + 1, bool)
    begins[1:] = data == 0x0A
    begins[offsets[1:]] = False
    begins[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    starts = np.flatnonzero(begins)
    return starts, hash_pieces(data, starts, _LINE_VALUES)


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words that begin at each word, whatever text the later ones are in."""
    count = max(0, len(hashes) - length + 1)
    runs = np.zeros(count, np.uint64)
    for k in range(length):
        runs = runs * np.uint64(0xA0761D6478BD642F) + hashes[k : k + count]
    return mix(runs)
