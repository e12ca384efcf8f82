"""Vectorised scans of Arrow text columns: bytes, words, rolling hashes, minimisers.

Every function works on one bounded slice of a column, so the temporary arrays
of a task stay small however many rows its batches hold. All hashes are fixed
functions of the bytes and agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once; a longer single text is its own slice.
SLICE_BYTES = 1 << 18

LONG_WORD = 32

_POSITION_BITS = np.uint64((1 << 31) - 1)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) per slice; a null text is empty."""
    values = column.cast(pa.large_binary())
    if values.null_count:
        values = pc.fill_null(values, b"")
    _, offset_buffer, data_buffer = values.buffers()
    rows = len(values)
    if not rows:
        return
    offsets = np.frombuffer(offset_buffer, np.int64)[values.offset:values.offset + rows + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.empty(0, np.uint8)
    row = 0
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# One random-looking 64-bit code per byte value.
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
BASES = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


@lru_cache(maxsize=8)
def _powers(size: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(base, -1, 1 << 64)
    out = []
    for b in (base, inverse):
        p = np.full(size, b, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


class RollingHash:
    """Hashes of any span of a sequence of 64-bit codes, from one prefix sum."""

    def __init__(self, codes: np.ndarray, base: int = BASES[0]):
        self.size = len(codes)
        size = 1 << max(10, int(self.size + 1).bit_length())
        power, self.inverse = _powers(size, base)
        self.sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum(codes * power[:self.size], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of every run of ``width`` codes, by start."""
        if self.size < width:
            return np.empty(0, np.uint64)
        return mix((self.sums[width:] - self.sums[:-width]) * self.inverse[:self.size - width + 1])


def byte_table(separators: bytes) -> np.ndarray:
    """A lookup table: True for every byte that belongs to a word."""
    table = np.ones(256, bool)
    table[np.frombuffer(separators, np.uint8)] = False
    return table


def word_spans(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and the word offsets of each text."""
    inside = is_word[data]
    size = len(data)
    before, after = np.zeros(size, bool), np.zeros(size, bool)
    before[1:] = inside[:-1]
    after[:-1] = inside[1:]
    before[offsets[:-1][offsets[:-1] < size]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit code per word.

    Rolling hashes of long words can agree for some regular patterns of letters,
    so words over LONG_WORD bytes get a cryptographic hash.
    """
    codes = RollingHash(BYTE_CODES[data]).spans(starts, ends)
    for i in np.flatnonzero(ends - starts > LONG_WORD):
        codes[i] = int.from_bytes(blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest(), "little")
    return codes


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every run of ``width`` values, by doubling."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def inside_text(offsets: np.ndarray, window: int) -> np.ndarray:
    """For every start: does a window from there end inside the same text?"""
    count = max(0, int(offsets[-1]) - window + 1)
    ends = np.repeat(offsets[1:], np.diff(offsets))[:count]
    return np.arange(window, count + window) <= ends


def minimiser_runs(codes: np.ndarray, offsets: np.ndarray, window: int, gram: int
                   ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group consecutive windows of a text that share their least gram.

    Returns per run the first window, the end of the windows, the position of
    the shared gram and its hash. The choice depends on the window alone: two
    equal windows pick the gram at the same place.
    """
    valid = inside_text(offsets, window)
    if not valid.any():
        none = np.empty(0, np.int64)
        return none, none, none, np.empty(0, np.uint64)
    grams = RollingHash(codes).windows(gram)
    order = (grams & ~_POSITION_BITS) | np.arange(len(grams), dtype=np.uint64)
    least = (sliding_min(order, window - gram + 1) & _POSITION_BITS).astype(np.int64)
    least[~valid] = -1
    edges = np.flatnonzero(least[1:] != least[:-1]) + 1
    first = np.concatenate(([0], edges))
    end = np.concatenate((edges, [len(least)]))
    kept = least[first] >= 0
    first, end = first[kept], end[kept]
    return first, end, least[first], grams[least[first]]


def owner(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The text that holds each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """True for every position inside any of the spans."""
    depth = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(depth)[:size] > 0


def true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of True."""
    edges = np.diff(np.concatenate(([0], flags.astype(np.int8), [0])))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def binary_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of many spans as one Arrow binary column."""
    lengths = ends - starts
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    take = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    return pa.Array.from_buffers(pa.binary(), len(starts), [
        None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data[take]))])
