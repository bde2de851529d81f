"""Vectorised word splitting and hashing of text columns.

A word is a run of characters other than space and the control characters 9
to 13.  Texts are handled as the bytes of Arrow columns: words, word hashes
and hashes of word sequences of a whole slice of rows come from a few numpy
passes.  All hashes are 64 bits wide and depend on the text alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: What separates words, as a character class of Java's and Python's patterns.
WORD = r"[^\x20\x09-\x0D]+"

#: Texts are taken in slices of about this size, which keeps a task's memory small at the same speed.
SLICE_BYTES = 1 << 18
#: Bytes whose words are hashed at once, so that one long text needs no large tables.
HASHED_BYTES = 1 << 18
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each values[start:end], equal for equal contents anywhere."""
    if not len(starts):
        return np.empty(0, np.uint64)
    power, inverse = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each data[start:end], for spans in order that don't overlap."""
    found, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + HASHED_BYTES, "right")))
        a, b = starts[at], ends[to - 1]
        found[at:to] = span_hashes(BYTE_CODES[data[a:b]], starts[at:to] - a, ends[at:to] - a)
        at = to
    return found


@dataclass
class Words:
    """The words of consecutive rows; `first[i]:first[i + 1]` are those of row i.

    data has the rows' bytes, bounds[i]:bounds[i + 1] for row i.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        return byte_hashes(self.data, self.starts, self.ends)

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def sequences(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of each n consecutive items."""
    starts = np.arange(max(0, len(hashes) - n + 1))
    return span_hashes(hashes, starts, starts + n)


def split_words(texts: pa.Array) -> Words:
    """Words of a text column; a null text has none."""
    column = texts.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data is not None else np.empty(0, np.uint8)
    bounds = bounds - bounds[0]
    solid = ~_SPACE[raw]
    before, after = np.zeros(len(raw) + 1, bool), np.zeros(len(raw) + 1, bool)
    before[1:], after[:-2] = solid, solid[1:]
    before[bounds] = False  # a word ends with its row
    after[bounds[1:] - 1] = False
    starts = np.flatnonzero(solid & ~before[:-1])
    ends = np.flatnonzero(solid & ~after[:-1]) + 1
    return Words(raw, bounds, starts, ends, np.searchsorted(starts, bounds))


def slices(batch: pa.RecordBatch, column: str, times: int = 1) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about `times` SLICE_BYTES of text each, or a single longer text."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    sizes = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        done = sizes[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(sizes, done + times * SLICE_BYTES, "right")))
        yield batch.slice(at, to - at)
        at = to

