"""Words of a column of texts and their hashes, computed on whole Arrow columns at once.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. These are single bytes in UTF-8 and occur in no
other character, so texts are split as bytes. Hashes are polynomials over 64
bits read off running sums, so a hash costs the same for a word and for a run
of twenty words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on at once; a longer text is worked on alone.
SLICE_BYTES = 2_000_000

WHITE = np.zeros(256, bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BYTE_VALUES = np.random.default_rng(1).integers(1, 2**64, 256, dtype=np.uint64)
_BYTE_BASE, WORD_BASE, OTHER_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all of their bits (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=8)
def _powers(base: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**k`` modulo 2**64 for k below 2**16, and for the multiples of 2**16 below 2**32."""
    low, high = np.full(2**16, base, np.uint64), np.full(2**16, pow(base, 2**16, 2**64), np.uint64)
    low[0] = high[0] = 1
    return np.cumprod(low, dtype=np.uint64), np.cumprod(high, dtype=np.uint64)


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A hash of ``values[start:end]`` for every pair of ``starts`` and ``ends``."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    low, high = _powers(base)
    total = np.zeros(len(values) + 1, np.uint64)
    for n, at in enumerate(range(0, len(values), len(low))):
        part = values[at : at + len(low)]
        np.multiply(part, low[: len(part)] * high[n], out=total[at + 1 : at + 1 + len(part)])
    np.cumsum(total, out=total)
    low, high = _powers(pow(base, -1, 2**64))
    inverse = low[starts & 0xFFFF] * high[starts >> 16]
    return mix((total[ends] - total[starts]) * inverse + (ends - starts).astype(np.uint64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins and the last ends; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(bounds):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(texts: pa.Array | pa.ChunkedArray, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """The texts in consecutive slices of at most ``most`` bytes (or one text), each with its first row."""
    row = 0
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        _, bounds = text_bytes(chunk)
        at = 0
        while at < len(chunk):
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, "right")) - 1)
            yield row + at, chunk.slice(at, end - at)
            at = end
        row += len(chunk)


class Words:
    """The words of a slice of texts, in order: byte ranges, hashes, and the words of each text."""

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = text_bytes(texts)
        solid = np.zeros(len(self.data) + 1, bool)
        solid[:-1] = ~WHITE[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.bounds] = True
        before = np.zeros(len(solid), bool)
        before[1:] = solid[:-1]
        self.starts = np.flatnonzero(solid & (edge | ~before))
        self.ends = np.flatnonzero(before & (edge | ~solid))
        #: Words of text i: ``first[i]`` up to ``first[i + 1]``.
        self.first = np.searchsorted(self.starts, self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        return run_hashes(_BYTE_VALUES[self.data], self.starts, self.ends, _BYTE_BASE)


def word_strings(words: Words) -> pa.Array:
    """The words themselves, one after the other."""
    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[words.starts] += 1
    inside[words.ends] -= 1
    solid = np.cumsum(inside, dtype=np.int8)[:-1].astype(bool)
    offsets = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    return pa.LargeStringArray.from_buffers(len(words), pa.py_buffer(offsets), pa.py_buffer(words.data[solid]))


def window_starts(counts: np.ndarray, width: int) -> np.ndarray:
    """Where the runs of ``width`` words inside one text begin, for texts of ``counts`` words in a row."""
    inside = np.maximum(counts - width + 1, 0)
    first = np.cumsum(counts) - counts
    return np.repeat(first - (np.cumsum(inside) - inside), inside) + np.arange(inside.sum())


def window_hashes(hashes: np.ndarray, starts: np.ndarray, width: int, base: int = WORD_BASE) -> np.ndarray:
    """A hash of the ``width`` words from each start."""
    return run_hashes(hashes, starts, starts + width, base)
