"""Words of whole text columns as numpy arrays, without a Python object per word.

A word is a maximal run of characters other than blank and the control characters 9 to 13. All of
these are single bytes in UTF-8 and occur in no other character, so words are found and hashed on
the bytes of an Arrow column. Hashes are 64 bits wide and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BATCH_BYTES = 2 << 20
HASH_BLOCK_WORDS = 1 << 15
_PRIME = 0x9E3779B97F4A7C15
_INVERSE = pow(_PRIME, -1, 1 << 64)
_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


@dataclass
class Words:
    """Words of a run of rows: byte spans in `data`, and the first word of each row (one more at the end)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < size:
        for slot, base in enumerate((_PRIME, _INVERSE)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[slot] = np.multiply.accumulate(factors)
    return _powers[0], _powers[1]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte span; spans are sorted, do not overlap, and only separators lie between them."""
    out = np.empty(len(starts), np.uint64)
    for first in range(0, len(starts), HASH_BLOCK_WORDS):
        block = starts[first : first + HASH_BLOCK_WORDS]
        base, stop = block[0], ends[min(first + HASH_BLOCK_WORDS, len(starts)) - 1]
        span = data[base:stop]
        up, down = _power_tables(len(span))
        values = (span.astype(np.uint64) + np.uint64(1)) * ~_SEPARATOR[span]
        values *= up[: len(span)]
        at = block - base
        out[first : first + len(block)] = np.add.reduceat(values, at) * down[at]
    return mix(out)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and the offset of each row in them; a null row is empty."""
    wide = column.cast(pa.large_string()) if column.type != pa.large_string() else column
    if wide.null_count:
        wide = wide.fill_null("")
    if not len(wide):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = wide.buffers()
    bounds = np.frombuffer(offsets, np.int64)[wide.offset : wide.offset + len(wide) + 1]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), bounds


def find_words(data: np.ndarray, bounds: np.ndarray, lower: bool = False) -> Words:
    """Words of the rows that `bounds` cuts out of `data`; `lower` turns A-Z into a-z first."""
    base = bounds[0]
    data = data[base : bounds[-1]]
    bounds = bounds - base
    if lower:
        data = _LOWER[data]
    inside = ~_SEPARATOR[data]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[cuts]
    finishes[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, bounds))


def row_slices(bounds: np.ndarray, batch_bytes: int = BATCH_BYTES) -> Iterator[tuple[int, int]]:
    """Cut rows into runs of at most `batch_bytes` of text, or one longer row each."""
    first, rows = 0, len(bounds) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + batch_bytes, side="right")) - 1)
        yield first, min(last, rows)
        first = last


def word_batches(column: pa.Array, lower: bool = False) -> Iterator[tuple[int, int, Words]]:
    """(first row, end row, words) for consecutive runs of rows of a string column."""
    data, bounds = text_buffers(column)
    for first, last in row_slices(bounds):
        yield first, last, find_words(data, bounds[first : last + 1], lower)


class HashIndex:
    """Numbers 0, 1, 2, ... for distinct 64-bit hashes, looked up for whole arrays at once.

    Open addressing in one array that doubles as it fills. Hash 0 is taken for 1.
    """

    def __init__(self) -> None:
        self.size = 0
        self._keys, self._numbers = np.zeros(1 << 12, np.uint64), np.zeros(1 << 12, np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each hash, or -1."""
        mask = len(self._keys) - 1
        hashes = np.maximum(hashes, np.uint64(1))
        slots = (hashes & np.uint64(mask)).astype(np.int64)
        found = self._keys[slots]
        numbers = np.where(found == hashes, self._numbers[slots], -1)
        open_rows = np.flatnonzero((found != hashes) & (found != 0))
        while len(open_rows):
            slots[open_rows] = (slots[open_rows] + 1) & mask
            found = self._keys[slots[open_rows]]
            hit = found == hashes[open_rows]
            numbers[open_rows[hit]] = self._numbers[slots[open_rows[hit]]]
            open_rows = open_rows[~hit & (found != 0)]
        return numbers

    def add(self, hashes: np.ndarray) -> None:
        """Number distinct hashes that are not yet known, in their order."""
        hashes = np.maximum(hashes, np.uint64(1))
        numbers = np.arange(self.size, self.size + len(hashes))
        self.size += len(hashes)
        if 2 * self.size > len(self._keys):
            filled = self._keys != 0
            hashes, numbers = np.r_[self._keys[filled], hashes], np.r_[self._numbers[filled], numbers]
            room = 1 << int(4 * self.size - 1).bit_length()
            self._keys, self._numbers = np.zeros(room, np.uint64), np.zeros(room, np.int64)
        mask = len(self._keys) - 1
        slots = (hashes & np.uint64(mask)).astype(np.int64)
        while len(hashes):
            free = self._keys[slots] == 0
            self._keys[slots[free]] = hashes[free]
            placed = self._keys[slots] == hashes
            self._numbers[slots[placed]] = numbers[placed]
            hashes, numbers, slots = hashes[~placed], numbers[~placed], (slots[~placed] + 1) & mask
