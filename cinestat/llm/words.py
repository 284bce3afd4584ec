"""Words of many texts as 64-bit hashes, computed on whole Arrow buffers.

A word is a run of characters other than space and the control characters
U+0009 to U+000D; only A to Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = [9, 10, 11, 12, 13, 32]
BLOCK_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

_in_word = np.ones(256, dtype=bool)
_in_word[SPACES] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (one-to-one on 64 bits)."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of an ordered pair of hashes."""
    return mix(left * np.uint64(0xD6E8FEB86659FD93) + right)


_byte_value = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
_byte_value[65:91] = _byte_value[97:123]
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        for name, base in (("up", BASE), ("down", BASE_INVERSE)):
            steps = np.full(max(n, BLOCK_BYTES), base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its rows; NULL is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), ends


def row_blocks(ends: np.ndarray, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of at most ``most`` bytes, or of one longer row."""
    first, rows = 0, len(ends) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + most, "right")) - 1)
        yield first, min(last, rows)
        first = last


def hash_words(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of adjacent texts, and the offset of each text's first word.

    A word's hash is a polynomial over its bytes, read off a running sum that
    is shared by all words of the block.
    """
    data, ends = data[ends[0] : ends[-1]], ends - ends[0]
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    inside = _in_word[data]
    breaks = np.zeros(len(data) + 1, dtype=bool)
    breaks[ends] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | breaks[1:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:] | breaks[1:-1]
    starts, stops = np.flatnonzero(starts), np.flatnonzero(stops)
    up, down = _power_tables(len(data))
    total = np.cumsum(_byte_value[data] * up[: len(data)])
    before = np.where(starts > 0, total[starts - 1], np.uint64(0))
    return mix((total[stops] - before) * down[starts]), np.searchsorted(starts, ends)


def hashed_texts(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, word hashes, word offsets) for each block of rows."""
    data, ends = text_buffers(column)
    for first, last in row_blocks(ends):
        yield first, last, *hash_words(data, ends[first : last + 1])
