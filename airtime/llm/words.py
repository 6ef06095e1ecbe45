"""Hashes of all words in a column of texts, computed on whole Arrow buffers."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed together up to this many bytes; a longer text is hashed alone.
CHUNK_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _byte_values(fold_case: bool) -> np.ndarray:
    """A random number for each byte; with ``fold_case``, A-Z have those of a-z."""
    values = np.random.default_rng(17).integers(1, 1 << 63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_VALUES = {fold: _byte_values(fold) for fold in (True, False)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit of 64-bit integers over the whole result."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Powers:
    """Powers of the hash base and of its inverse, as many as the longest text so far needs."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            steps = np.full(max(n, CHUNK_BYTES) - 1, _BASE)
            self.up = np.concatenate((np.ones(1, np.uint64), np.multiply.accumulate(steps)))
            steps[:] = _BASE_INVERSE
            self.down = np.concatenate((np.ones(1, np.uint64), np.multiply.accumulate(steps)))
        return self.up, self.down


_POWERS = _Powers()


class Words(NamedTuple):
    """The words of rows ``first`` to ``last`` (exclusive) of a column."""

    first: int
    last: int
    #: Words of the ``i``-th of these rows: ``hashes[bounds[i]:bounds[i + 1]]``.
    bounds: np.ndarray
    hashes: np.ndarray
    #: Byte range of each word in ``data``.
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the ``len(texts) + 1`` offsets between them; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def run_hashes(text: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` bytes; equal runs have equal hashes everywhere."""
    if len(text) < size:
        return np.zeros(0, np.uint64)
    up, down = _POWERS.upto(len(text) + 1)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_VALUES[False][text] * up[: len(text)], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * down[: len(text) - size + 1])


def row_groups(offsets: np.ndarray, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Consecutive rows of at most ``max_bytes`` together, or one longer row."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1)
        yield first, last
        first = last


def hashed_words(texts: pa.Array, fold_case: bool = True, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Words]:
    """64-bit hashes of the words (runs of anything but ASCII white space) of every text.

    Equal words have equal hashes everywhere; with ``fold_case`` A-Z count as
    a-z. A word's hash is the difference of two running sums over its text, so
    the work is a few array operations and no loop over words.
    """
    data, offsets = text_buffers(texts)
    values = _VALUES[fold_case]
    for first, last in row_groups(offsets, chunk_bytes):
        begin, end = int(offsets[first]), int(offsets[last])
        chunk, cuts = data[begin:end], offsets[first : last + 1] - begin
        up, down = _POWERS.upto(len(chunk) + 1)
        word = ~_IS_SPACE[chunk]
        opens, closes = word.copy(), word.copy()
        opens[1:] &= ~word[:-1]
        closes[:-1] &= ~word[1:]
        inner = cuts[(cuts > 0) & (cuts < len(chunk))]
        opens[inner] = word[inner]
        closes[inner - 1] = word[inner - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(values[chunk] * up[: len(chunk)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * down[starts])
        yield Words(first, last, np.searchsorted(starts, cuts), hashes, starts, ends, chunk)


def shingles(words: Words, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of every run of ``size`` words, for each row.

    A text with fewer words counts as one run; a text without words has none.
    """
    hashes, n = words.hashes, len(words.hashes)
    runs = np.zeros(max(0, n - size + 1), np.uint64)
    for k in range(size):
        runs = runs * _BASE + hashes[k : k + len(runs)]
    runs = mix(runs)
    out = []
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(runs[a : b - size + 1]))
        elif b > a:
            whole = np.full(1, b - a, np.uint64)
            for k in range(a, b):
                whole = mix(whole * _BASE + hashes[k : k + 1])
            out.append(whole)
        else:
            out.append(runs[:0])
    return out
