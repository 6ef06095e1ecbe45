"""A wavelet matrix: a sequence of small integers as bit-planes that answer queries without unpacking.

Plane 0 holds the highest bit of every value in order. Before each next plane
the values are split stably: those with a 0 first, those with a 1 after them.
With a directory of bit counts per block, ``access``, ``rank`` and ``select``
touch one block per plane.
"""

from __future__ import annotations

import struct

import numpy as np

#: Bytes of a plane between two entries of its rank directory.
BLOCK = 64
HEADER = struct.Struct("<4sIQ")
MAGIC = b"WVM1"


def _ones_before_blocks(plane: np.ndarray) -> np.ndarray:
    """Set bits before each block, and in all as the last entry."""
    per_block = np.bitwise_count(plane).reshape(-1, BLOCK).sum(axis=1, dtype=np.uint32)
    return np.concatenate(([0], np.cumsum(per_block))).astype("<u4")


class WaveletMatrix:
    """Immutable sequence of integers below ``2 ** levels``."""

    def __init__(self, size: int, planes: np.ndarray, ones: np.ndarray):
        self.size, self.planes, self.ones = size, planes, ones
        self.levels = len(planes)
        self.zeros = [size - int(row[-1]) for row in ones]

    @classmethod
    def build(cls, values: np.ndarray, levels: int) -> "WaveletMatrix":
        size, width = len(values), -(-len(values) // (8 * BLOCK)) * BLOCK
        planes = np.zeros((levels, width), np.uint8)
        for row, shift in enumerate(range(levels - 1, -1, -1)):
            bit = ((values >> shift) & 1).astype(bool)
            packed = np.packbits(bit, bitorder="little")
            planes[row, : len(packed)] = packed
            values = np.concatenate((np.compress(~bit, values), np.compress(bit, values)))
        return cls(size, planes, np.stack([_ones_before_blocks(p) for p in planes]))

    def to_bytes(self) -> bytes:
        return HEADER.pack(MAGIC, self.levels, self.size) + self.planes.tobytes() + self.ones.tobytes()

    @classmethod
    def from_bytes(cls, data) -> "WaveletMatrix":
        magic, levels, size = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a wavelet matrix")
        blocks = -(-size // (8 * BLOCK))
        planes = np.frombuffer(data, np.uint8, levels * blocks * BLOCK, HEADER.size)
        ones = np.frombuffer(data, "<u4", levels * (blocks + 1), HEADER.size + planes.size)
        return cls(size, planes.reshape(levels, -1), ones.reshape(levels, -1))

    def _bit(self, row: int, at: int) -> int:
        return int(self.planes[row, at >> 3]) >> (at & 7) & 1

    def _rank1(self, row: int, at: int) -> int:
        """Set bits of a plane before position ``at``."""
        block, rest = divmod(at, 8 * BLOCK)
        count = int(self.ones[row, block])
        if rest:
            part = self.planes[row, block * BLOCK : block * BLOCK + (rest + 7) // 8].copy()
            if rest & 7:
                part[-1] &= (1 << (rest & 7)) - 1
            count += int(np.bitwise_count(part).sum())
        return count

    def _select(self, row: int, bit: int, k: int) -> int:
        """Position of the ``k``-th (from 0) ``bit`` of a plane."""
        before = self.ones[row].astype(np.int64)
        if not bit:
            before = np.arange(len(before)) * 8 * BLOCK - before
        block = int(np.searchsorted(before, k, side="right")) - 1
        bits = np.unpackbits(self.planes[row, block * BLOCK : (block + 1) * BLOCK], bitorder="little")
        return block * 8 * BLOCK + int(np.flatnonzero(bits == bit)[k - int(before[block])])

    def access(self, at: int) -> int:
        """The value at a position."""
        if not 0 <= at < self.size:
            raise IndexError(at)
        value = 0
        for row in range(self.levels):
            bit, ones = self._bit(row, at), self._rank1(row, at)
            value = value << 1 | bit
            at = self.zeros[row] + ones if bit else at - ones
        return value

    def _range(self, value: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` in ``[start, end)`` lie below the last plane."""
        if not 0 <= value < 1 << self.levels:
            return 0, 0
        for row in range(self.levels):
            low, high = self._rank1(row, start), self._rank1(row, end)
            if value >> (self.levels - 1 - row) & 1:
                start, end = self.zeros[row] + low, self.zeros[row] + high
            else:
                start, end = start - low, end - high
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of ``value`` in ``[start, end)``."""
        low, high = self._range(value, start, self.size if end is None else end)
        return high - low

    def select(self, value: int, k: int) -> int:
        """Position of the ``k``-th (from 0) occurrence of ``value``."""
        low, high = self._range(value, 0, self.size)
        if not 0 <= k < high - low:
            raise IndexError(k)
        at = low + k
        for row in range(self.levels - 1, -1, -1):
            bit = value >> (self.levels - 1 - row) & 1
            at = self._select(row, bit, at - self.zeros[row] if bit else at)
        return at

    def values(self) -> np.ndarray:
        """The whole sequence: undoes the stable splits from the last plane up."""
        out = np.zeros(self.size, np.uint16 if self.levels <= 16 else np.uint32)
        for row in range(self.levels - 1, -1, -1):
            bit = np.unpackbits(self.planes[row], count=self.size, bitorder="little").view(bool)
            above = np.empty_like(out)
            above[np.flatnonzero(~bit)] = out[: self.zeros[row]]
            above[np.flatnonzero(bit)] = out[self.zeros[row] :] | out.dtype.type(1 << (self.levels - 1 - row))
            out = above
        return out
