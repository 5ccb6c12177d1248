"""Wavelet matrix: token ids as compressed bit planes with rank and select.

Plane by plane, from the highest bit, tokens are sorted stably by that bit; the planes alone
then answer which token stands at a position, how often a token occurs before one, and where
its k-th occurrence is.

File format, little-endian: the magic `WVM1`, planes (uint32), tokens (uint64); for each plane
the number of zeros (uint64), then for each chunk of 2**17 bits its end among the payloads and
the number of ones up to its end (uint64 each); then the payloads, Zstandard frames of bits,
first position in the highest bit.
"""

from __future__ import annotations

import functools
import struct

import numpy as np
import zstandard

MAGIC = b"WVM1"
CHUNK = 1 << 17


def build(tokens: np.ndarray) -> bytes:
    """The file image of a run of token ids below 2**32."""
    planes = max(1, int(tokens.max(initial=0)).bit_length())
    rest = tokens.astype(np.uint16 if planes <= 16 else np.uint32)
    pack = zstandard.ZstdCompressor(level=1).compress
    zeros, ends, ones, payloads, size, count = [], [], [], [], 0, 0
    for plane in reversed(range(planes)):
        bits = ((rest >> rest.dtype.type(plane)) & rest.dtype.type(1)).astype(bool)
        count = 0
        for start in range(0, len(bits), CHUNK):
            part = bits[start : start + CHUNK]
            payloads.append(pack(np.packbits(part).tobytes()))
            size += len(payloads[-1])
            count += int(np.count_nonzero(part))
            ends.append(size)
            ones.append(count)
        zeros.append(len(bits) - count)
        # Positions first: on bits in no order, this takes a fifth of the time of a mask.
        rest = np.concatenate([rest.take(np.flatnonzero(~bits)), rest.take(np.flatnonzero(bits))])
    chunks = -(-len(tokens) // CHUNK)
    index = np.empty((planes, 1 + 2 * chunks), "<u8")
    index[:, 0] = zeros
    index[:, 1::2] = np.array(ends, "<u8").reshape(planes, chunks)
    index[:, 2::2] = np.array(ones, "<u8").reshape(planes, chunks)
    return b"".join([MAGIC, struct.pack("<IQ", planes, len(tokens)), index.tobytes(), *payloads])


class WaveletMatrix:
    """Token access, counting and occurrence lookup in a file image made by `build`."""

    def __init__(self, image: bytes):
        if image[:4] != MAGIC:
            raise ValueError("not a wavelet matrix file")
        self.planes, self.size = struct.unpack_from("<IQ", image, 4)
        chunks = -(-self.size // CHUNK)
        index = np.frombuffer(image, "<u8", self.planes * (1 + 2 * chunks), 16).astype(np.int64).reshape(self.planes, -1)
        self.zeros, self.ends, self.ones = index[:, 0].tolist(), index[:, 1::2], index[:, 2::2]
        self._image, self._start = image, 16 + 8 * index.size
        self._chunk = functools.lru_cache(maxsize=2 * self.planes)(self._read)

    def __len__(self) -> int:
        return self.size

    def _read(self, plane: int, chunk: int) -> np.ndarray:
        at = plane * self.ends.shape[1] + chunk
        start = self._start + (int(self.ends.flat[at - 1]) if at else 0)
        bits = zstandard.ZstdDecompressor().decompress(self._image[start : self._start + int(self.ends.flat[at])])
        return np.unpackbits(np.frombuffer(bits, np.uint8), count=min(CHUNK, self.size - chunk * CHUNK)).view(bool)

    def _rank(self, plane: int, position: int) -> int:
        """Ones before `position`."""
        chunk, rest = divmod(position, CHUNK)
        before = int(self.ones[plane, chunk - 1]) if chunk else 0
        return before + (int(np.count_nonzero(self._chunk(plane, chunk)[:rest])) if rest else 0)

    def _select(self, plane: int, bit: int, k: int) -> int:
        """Position of the k-th (from 0) `bit`."""
        upto = self.ones[plane]
        if not bit:
            upto = np.minimum(np.arange(1, len(upto) + 1) * CHUNK, self.size) - upto
        chunk = int(np.searchsorted(upto, k, "right"))
        inside = k - (int(upto[chunk - 1]) if chunk else 0)
        return chunk * CHUNK + int(np.flatnonzero(self._chunk(plane, chunk) == bool(bit))[inside])

    def __getitem__(self, position: int) -> int:
        if not 0 <= position < self.size:
            raise IndexError(position)
        token = 0
        for plane in range(self.planes):
            bit = int(self._chunk(plane, position // CHUNK)[position % CHUNK])
            ones = self._rank(plane, position)
            position = self.zeros[plane] + ones if bit else position - ones
            token = 2 * token + bit
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of `token` before `end` stand below the last plane."""
        start = 0
        for plane in range(self.planes):
            low, high = self._rank(plane, start), self._rank(plane, end)
            one = token >> (self.planes - 1 - plane) & 1
            start, end = (self.zeros[plane] + low, self.zeros[plane] + high) if one else (start - low, end - high)
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of `token` before position `end`, or in all."""
        if token >> self.planes:
            return 0
        start, end = self._range(token, self.size if end is None else end)
        return end - start

    def find(self, token: int, k: int = 0) -> int:
        """Position of the k-th (from 0) occurrence of `token`."""
        if not 0 <= k < self.count(token):
            raise IndexError(f"token {token} has no occurrence {k}")
        position = self._range(token, self.size)[0] + k
        for plane in reversed(range(self.planes)):
            one = token >> (self.planes - 1 - plane) & 1
            position = self._select(plane, one, position - self.zeros[plane] if one else position)
        return position

    def tokens(self) -> np.ndarray:
        """All token ids in their order."""
        kind = np.uint16 if self.planes <= 16 else np.uint32
        rest = np.zeros(self.size, kind)
        for plane in reversed(range(self.planes)):
            bits = np.concatenate([self._read(plane, k) for k in range(self.ends.shape[1])] or [np.zeros(0, bool)])
            zeros, above = self.zeros[plane], np.empty(self.size, kind)
            above[~bits] = rest[:zeros]
            above[bits] = rest[zeros:] | kind(1 << (self.planes - 1 - plane))
            rest = above
        return rest
