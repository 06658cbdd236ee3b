"""Words of whole text columns as 64-bit hashes, with numpy.

A column's UTF-8 bytes are read in place. Upper-case ASCII letters count as
lower case; every other byte keeps its value, so a word's hash stands for its
exact bytes. Work goes block by block, so memory follows the number of words
and not eight times the number of bytes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21

#: Bytes that belong to words: all but ASCII white space, or ASCII letters, digits and everything beyond ASCII.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_CODES = np.random.default_rng(20).integers(1, 2**63, 256, np.uint64)
_CODES[65:91] = _CODES[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & (2**64 - 1), np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, BLOCK_BYTES + 1)
_DOWN = _powers(pow(_BASE, -1, 2**64), BLOCK_BYTES + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits, one to one."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and its n + 1 row offsets into them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    rows = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[rows[0] : rows[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, rows - rows[0]


class Words(NamedTuple):
    """hashes, and the byte range of each word; ``first[i]:first[i + 1]`` are the words of row i."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def find_words(column: pa.Array, kind: np.ndarray = NOT_SPACE) -> Words:
    data, rows = text_bytes(column)
    inside = kind[data]
    edges = rows[(rows > 0) & (rows < len(data))]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[edges] = inside[edges]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + BLOCK_BYTES, "right")))
        hashes[at:to] = _hash(data[low : ends[to - 1]], starts[at:to] - low, ends[at:to] - low)
        at = to
    return Words(hashes, starts, ends, np.searchsorted(starts, rows))


def _hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    if len(data) > BLOCK_BYTES:  # one word longer than a block
        whole = np.uint64(0)
        for i in range(0, len(data), BLOCK_BYTES):
            part = data[i : i + BLOCK_BYTES]
            whole = mix(np.array([whole], np.uint64) + (_CODES[part] * _UP[: len(part)]).sum())[0]
        return np.array([whole], np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _UP[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _DOWN[starts] + (ends - starts).astype(np.uint64))


def runs(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` consecutive words of a row, and the row of each."""
    n = len(words.hashes) - size + 1
    row = np.repeat(np.arange(len(words.first) - 1), words.counts)
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = words.hashes[:n].copy()
    for i in range(1, size):
        out = mix(out + np.uint64(i)) + words.hashes[i : i + n]
    whole = row[:n] == row[size - 1 :]
    return mix(out[whole]), row[:n][whole]


class Sets(NamedTuple):
    """Sorted distinct hashes; ``first[i]:first[i + 1]`` is the set of row i, ``rows`` names the row of each hash."""

    hashes: np.ndarray
    rows: np.ndarray
    first: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.first)


def shingle_sets(column: pa.Array, size: int) -> Sets:
    """Distinct ``size``-word shingles of each row; a row with fewer words has all of them as its only shingle."""
    words = find_words(column)
    hashes, rows = runs(words, size)
    for fewer in range(1, size):
        short = np.flatnonzero(words.counts == fewer)
        if len(short):
            whole = words.hashes[words.first[short]]
            for i in range(1, fewer):
                whole = mix(whole + np.uint64(i)) + words.hashes[words.first[short] + i]
            hashes, rows = np.r_[hashes, mix(whole + np.uint64(97))], np.r_[rows, short]
    order = np.argsort(rows, kind="stable") if len(rows) and np.any(rows[1:] < rows[:-1]) else slice(None)
    hashes, rows = hashes[order], rows[order]
    first = np.searchsorted(rows, np.arange(len(column) + 1))
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    hashes, rows = hashes[new], rows[new]
    return Sets(hashes, rows, np.searchsorted(rows, np.arange(len(column) + 1)))


def row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each row's 64-bit values, modulo 2**64."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]
