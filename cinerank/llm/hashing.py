"""Vectorised 64-bit hashes of the words of whole Arrow text columns.

Texts stay UTF-8 bytes in the Arrow buffer. A word's hash is a polynomial in its bytes,
taken from one running sum over the buffer, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time, and bytes of text that one slice of documents aims at.
BLOCK = 1 << 16
SLICE = 1 << 22

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWERED = _BYTES.copy()
_LOWERED[65:91] = _BYTES[97:123]
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, 2 * BLOCK), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its rows; null rows are empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], name: str = "text", size: int = SLICE) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of rows with about `size` bytes of text (or one longer text): rows, bytes, offsets."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, offsets = column_bytes(batch.column(name))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
            part = offsets[start : end + 1]
            yield batch.slice(start, end - start), data[part[0] : part[-1]], part - part[0]
            start = end


def inside_words(data: np.ndarray) -> np.ndarray:
    """Which bytes are not ASCII white space."""
    return (data != 32) & ((data - np.uint8(9)) > 4)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of each text's first word."""
    inside = inside_words(data)
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A hash of each span of bytes; `lower` reads A-Z as a-z. Spans are in ascending order."""
    out = np.empty(len(starts), np.uint64)
    values, done = (_LOWERED if lower else _BYTES), 0
    while done < len(starts):
        origin = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, origin + BLOCK, "right")))
        block = data[origin : ends[upto - 1]]
        total = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(values.take(block) * _power(_BASE, len(block)), out=total[1:])
        s, e = starts[done:upto] - origin, ends[done:upto] - origin
        out[done:upto] = (total.take(e) - total.take(s)) * _power(_INVERSE, len(block)).take(s) + (e - s).astype(np.uint64)
        done = upto
    return mix(out)


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the index of each text's first word (one more at the end)."""
    starts, ends, bounds = words(data, offsets)
    return span_hashes(data, starts, ends, lower), bounds


class Lookup:
    """Positions of 64-bit keys, found for whole arrays by open addressing."""

    def __init__(self, keys: np.ndarray):
        """`keys`: distinct hashes."""
        self.mask = np.uint64((1 << max(4, int(2 * len(keys)).bit_length())) - 1)
        self.at = np.full(int(self.mask) + 1, -1, np.int32)
        self.keys = np.asarray(keys, np.uint64)
        left, slot = np.arange(len(keys), dtype=np.int32), (self.keys & self.mask).astype(np.int64)
        while len(left):
            free = self.at[slot] < 0
            self.at[slot[free]] = left[free]
            stay = self.at[slot] != left
            left, slot = left[stay], (slot[stay] + 1) & int(self.mask)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Index of each key among the keys given at first, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1, np.int32)
        slot = (keys & self.mask).astype(np.int64)
        found = self.at[slot]
        left = np.flatnonzero((found >= 0) & (self.keys[found] != keys))
        while len(left):
            slot[left] = (slot[left] + 1) & int(self.mask)
            found[left] = self.at[slot[left]]
            left = left[(found[left] >= 0) & (self.keys[found[left]] != keys[left])]
        return found
