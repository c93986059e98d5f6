"""Word and byte hashes of whole texts, computed for many documents at once.

The functions work on Arrow columns of UTF-8 bytes inside a Spark task: numpy
passes over one contiguous buffer replace a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def seeds(count: int, stream: int) -> np.ndarray:
    """``count`` fixed pseudo-random 64-bit integers."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(stream))


_BYTE_VALUES = seeds(256, 1)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, dtype=np.uint64)
    down = np.full(size, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def byte_class(separators: list[tuple[int, int]]) -> np.ndarray:
    """Table by byte: whether it belongs to a word; ``separators`` are inclusive ranges."""
    table = np.ones(256, dtype=bool)
    for first, last in separators:
        table[first : last + 1] = False
    return table


#: Words between ASCII white space.
SPACED = byte_class([(0x20, 0x20), (0x09, 0x0D)])
#: Runs of ASCII letters and digits and of anything beyond ASCII.
ALPHANUMERIC = byte_class([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Chunk:
    """Consecutive texts of a batch: row ``first + i`` holds ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The texts of a binary column in stretches of about ``limit`` bytes; a longer
    text comes alone and whole. Null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int32)[column.offset : column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield Chunk(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


class Spans:
    """Hashes of any byte ranges of one buffer."""

    def __init__(self, data: np.ndarray, values: np.ndarray = _BYTE_VALUES):
        up, self._down = _powers(max(CHUNK_BYTES, 1 << max(0, len(data) - 1).bit_length()))
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(values[data] * up[: len(data)], out=self._sums[1:])

    def rolling(self, size: int) -> np.ndarray:
        """Hashes of all ranges of ``size`` bytes."""
        return mix((self._sums[size:] - self._sums[:-size]) * self._down[: len(self._sums) - size])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts]) if len(starts) else np.zeros(0, np.uint64)


@dataclass
class Words:
    """Words of a chunk: their byte ranges, hashes, and ``bounds[i]:bounds[i + 1]`` for text i."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray
    spans: Spans


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def words(chunk: Chunk, in_word: np.ndarray) -> Words:
    """Words of lower-cased (A-Z) texts; no word spans two texts."""
    data = lower_ascii(chunk.data)
    inside = in_word[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = chunk.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    spans = Spans(data)
    return Words(starts, ends, spans.hashes(starts, ends), np.searchsorted(starts, chunk.offsets), spans)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive values (by the run's first position)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for k, factor in enumerate(seeds(size, 2) | np.uint64(1)):
        total += mix(hashes[k : k + n] + np.uint64(k)) * factor
    return mix(total + np.uint64(size))


def text_windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, and their bounds by text.

    A text with fewer words, but not none, has its whole sequence as its only run.
    """
    counts = np.diff(found.bounds)
    runs = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    out = np.empty(bounds[-1], dtype=np.uint64)
    whole = windows(found.hashes, size)
    long_enough = counts >= size
    if len(whole):
        # Position of every run's first word: runs that would cross into the next text are left out.
        keep = np.repeat(long_enough, runs)
        first = np.arange(bounds[-1]) - np.repeat(bounds[:-1], runs) + np.repeat(found.bounds[:-1], runs)
        out[keep] = whole[first[keep]]
    for i in np.flatnonzero(~long_enough & (counts > 0)):
        out[bounds[i]] = windows(found.hashes[found.bounds[i] : found.bounds[i + 1]], int(counts[i]))[0]
    return out, bounds
