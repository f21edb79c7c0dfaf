"""Numpy access to Arrow text columns: byte buffers, word spans and hashes.

Operators that read every byte of a corpus work on slices of an Arrow column as
one byte array plus row offsets, so the per-byte and per-word work is done by
array operations instead of Python loops. Slices are bounded in bytes, which
bounds the memory of a task; a single text longer than the bound is a slice of
its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

#: An odd multiplier and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Letters, digits and every byte of a non-ASCII character.
WORD_BYTES = np.zeros(256, dtype=bool)
WORD_BYTES[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; row i is bytes[offsets[i]:offsets[i+1]]
    and a null text counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, at, data = column.buffers()
    n = len(column)
    if not n:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(at, kind)[column.offset : column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, bytes, offsets) for runs of rows of about ``max_bytes`` of text."""
    for batch in batches:
        data, offsets = text_buffer(batch.column(batch.schema.get_field_index(column)))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            own = offsets[first : last + 1]
            yield batch.slice(first, last - first), data[own[0] : own[-1]], own - own[0]
            first = last


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(number of the first text, bytes, offsets) for slices of a column."""
    done = 0
    for rows, data, offsets in slices(iter([pa.RecordBatch.from_arrays([texts], names=["text"])])):
        yield done, data, offsets
        done += rows.num_rows


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of true bytes, never across rows."""
    n = len(inside)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    before = np.zeros(n + 1, dtype=bool)
    before[1:] = inside
    after = np.zeros(n + 1, dtype=bool)
    after[:-1] = inside
    return np.flatnonzero(after & (~before | edge)), np.flatnonzero(before & (~after | edge))


def rows_of(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The row that each byte position lies in."""
    return np.searchsorted(offsets, positions, side="right") - 1


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        made = []
        for base in (_BASE, _INVERSE):
            steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
            steps[0] = 1
            made.append(np.cumprod(steps))
        _powers = made[0], made[1]
    return _powers


class SpanHasher:
    """64-bit hashes of any spans of a byte array, from one pass over it."""

    def __init__(self, data: np.ndarray):
        up, self._down = _power_table(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray, salt: int = 0) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._down[starts] + np.uint64(salt))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of a 64-bit value over the whole of it."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def segment_sums(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Sum of the values of each owner 0..n-1."""
    return np.bincount(owner, weights=values, minlength=n)


class FeatureTable:
    """Exact lookup of hashed features: 64-bit hash to its number, one probe for
    nearly all. Slots that several features share are marked and searched instead."""

    def __init__(self, hashes: np.ndarray):
        bits = max(10, int(np.ceil(np.log2(max(len(hashes), 1)))) + 3)
        self._mask = np.uint64((1 << bits) - 1)
        self._hashes = hashes if len(hashes) else np.zeros(1, np.uint64)
        self._order = np.argsort(self._hashes)
        self._numbers = np.full(1 << bits, -1, dtype=np.int32)
        slots, first, held = np.unique((hashes & self._mask).astype(np.int64), return_index=True, return_counts=True)
        self._numbers[slots] = np.where(held == 1, first, -2)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each feature, -1 where it is unknown."""
        numbers = self._numbers[(hashes & self._mask).astype(np.int64)]
        crowded = np.flatnonzero(numbers == -2)
        if len(crowded):
            place = np.searchsorted(self._hashes, hashes[crowded], sorter=self._order)
            numbers[crowded] = self._order[np.minimum(place, len(self._order) - 1)]
        return np.where((numbers >= 0) & (self._hashes[numbers] == hashes), numbers, -1)
