"""Numpy kernels over the UTF-8 bytes of Arrow text columns.

A column is worked on in slices of about a megabyte, so memory follows the
slice, not the batch; one text is never divided, and a longer text is a slice
of its own.  NULL texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

#: Byte classes: ASCII white space, and bytes of letters or digits (every byte
#: of a non-ASCII character counts as one).
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
ASCII_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


@dataclass
class Texts:
    """Rows ``start`` to ``stop`` of a column: their bytes, and where each begins."""

    start: int
    stop: int
    data: np.ndarray
    offsets: np.ndarray


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of ``column`` in runs of at most ``limit`` bytes, or one text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    start = 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield Texts(start, stop, data[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[start])
        start = stop


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[:1] = 1
        return np.multiply.accumulate(steps)

    return powers(_BASE), powers(_BASE_INVERSE)


def words(texts: Texts, inside: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and start bytes of the words of each text, and where each text's
    words begin among them.  A word is a longest run of bytes in the class
    ``inside``; A-Z count as a-z when ``lower``."""
    data, offsets = texts.data, texts.offsets
    size = len(data)
    if not size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    member = inside[data]
    first, last = member.copy(), member.copy()
    first[1:] &= ~member[:-1]
    last[:-1] &= ~member[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < size)]
    first[edges] = member[edges]
    last[edges - 1] = member[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    power, inverse = _powers(max(SLICE_BYTES, 1 << (size - 1).bit_length()))
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[ASCII_LOWER[data] if lower else data] * power[:size], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return hashes, starts, np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words within a text, the index of each
    run's first word, and where each text's runs begin.  A text with fewer
    words has one run: all of them."""
    counts = np.diff(bounds)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(out[-1]) + np.repeat(bounds[:-1] - out[:-1], runs)
    stop = np.repeat(bounds[1:], runs)
    total = np.zeros(len(at), np.uint64)
    for k in range(width):
        there = at + k < stop
        total = total * np.uint64(_BASE) + np.where(there, hashes[np.minimum(at + k, len(hashes) - 1)], k) if len(at) else total
    return mix(total), at, out


def distinct(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's hashes sorted and without repeats, and their new bounds."""
    hashes = hashes.copy()
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[a:b].sort()
    keep = np.ones(len(hashes), bool)
    keep[1:] = hashes[1:] != hashes[:-1]
    inner = bounds[:-1]
    keep[inner[inner < len(hashes)]] = True
    return hashes[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]


def per_text(values: np.ndarray, bounds: np.ndarray, reduce: Callable, empty) -> np.ndarray:
    """``reduce.reduceat`` over each text's values; ``empty`` where it has none."""
    out = np.full((len(bounds) - 1, *values.shape[1:]), empty, values.dtype)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        out[filled] = reduce.reduceat(values, bounds[filled])
    return out


def lists(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column with ``values[bounds[i]:bounds[i + 1]]`` in row i."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, kind))
