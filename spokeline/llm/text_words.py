"""Words of Arrow text columns as NumPy arrays: boundaries and 64-bit hashes, without Python strings.

A word is a run of bytes other than the ASCII white space ``[\\x20\\x09-\\x0D]``. All functions take
whole texts; callers cut a batch into :func:`row_slices` so that the arrays stay some tens of megabytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The words of a text column: the row each belongs to, its hash, its first byte and its end."""

    row: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit mix (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= _MIX_A
    x ^= x >> np.uint64(27)
    x *= _MIX_B
    x ^= x >> np.uint64(31)
    return x


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of the column and each row's offset into them (one more than rows); null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def row_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes; a longer text is a range of its own."""
    _, bounds = text_buffers(texts)
    low = 0
    while low < len(texts):
        high = int(np.searchsorted(bounds, bounds[low] + size, side="right")) - 1
        high = min(max(high, low + 1), len(texts))
        yield low, high
        low = high


def find_runs(kinds: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of equal non-zero ``kinds`` that stays inside one row."""
    if not len(kinds):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    change = np.empty(len(kinds) + 1, dtype=bool)
    change[0] = change[-1] = True
    np.not_equal(kinds[1:], kinds[:-1], out=change[1:-1])
    change[bounds] = True
    edges = np.flatnonzero(change)
    start, end = edges[:-1], edges[1:]
    keep = kinds[start] != 0
    return start[keep], end[keep]


def hash_runs(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each run, read eight at a time."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[: len(data)] = data
    eight = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    length = end - start
    out = length.astype(np.uint64) * _STEP
    todo, at = np.arange(len(start)), start
    left = length
    while len(todo):
        part = eight[at].astype(np.uint64)
        short = left < 8
        part[short] &= (np.uint64(1) << (left[short] * 8).astype(np.uint64)) - np.uint64(1)
        out[todo] = mix((out[todo] ^ part) + _STEP)
        more = left > 8
        todo, at, left = todo[more], at[more] + 8, left[more] - 8
    return out


def find_words(texts: pa.Array) -> Words:
    """All words of a text column in order."""
    data, bounds = text_buffers(texts)
    start, end = find_runs((~SPACE[data]).view(np.int8), bounds)
    row = np.searchsorted(bounds, start, side="right") - 1
    return Words(row, hash_runs(data, start, end), start, end)


def shingles(words: Words, rows: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every window of ``size`` words; a row with fewer words is one window."""
    if not len(words.row):
        return words.row, words.hash
    count = np.bincount(words.row, minlength=rows)
    first = np.cumsum(count) - count
    width = np.minimum(count, size)
    at = np.arange(len(words.row))
    whole = at - first[words.row] <= count[words.row] - width[words.row]
    at = at[whole]
    row = words.row[at]
    out = width[row].astype(np.uint64)
    for k in range(size):
        inside = k < width[row]
        word = words.hash[np.minimum(at + k, len(words.hash) - 1)]
        out = np.where(inside, mix((out ^ word) + _STEP), out)
    return row, out
