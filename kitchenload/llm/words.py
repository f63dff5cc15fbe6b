"""Vectorised word handling on the raw bytes of Arrow text columns.

A word is a maximal run of bytes other than blank, tab, line feed, vertical
tab, form feed and carriage return.  These are ASCII, so cutting UTF-8 at them
never splits a character.  All functions work on a ``Texts`` block: the
concatenated bytes of several documents and the offsets between them.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_SPLIT = "[\\x20\\x09-\\x0D]+"
BLANKS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
#: Text bytes handled at once; a longer document makes a block of its own.
BLOCK_BYTES = 1 << 20

_IS_BLANK = np.zeros(256, bool)
_IS_BLANK[list(BLANKS)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15 | 1)


def mix64(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit values so that every input bit affects every output bit."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix64(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)


class _Powers:
    """Powers of an odd number modulo 2**64 and of its inverse, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = np.uint64(base), np.uint64(pow(base, -1, 1 << 64))
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            self.up, self.down = (
                np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b, np.uint64)]))
                for b in (self.base, self.inverse)
            )
        return self.up[:n], self.down[:n]


_byte_powers = _Powers(0x2545F4914F6CDD1D)
_word_powers = _Powers(0x5851F42D4C957F2D)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    """64-bit hashes of ``values[start:end]`` that depend on the contents only."""
    up, down = powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix64((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Texts:
    """Documents as one byte array; document i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> Texts:
        """Lower-case A-Z only."""
        return Texts(_LOWER[self.data], self.offsets)

    def words(self) -> Words:
        data, offsets = self.data, self.offsets
        solid = ~_IS_BLANK[data]
        opens, closes = solid.copy(), solid.copy()
        if len(data):
            opens[1:] &= ~solid[:-1]
            closes[:-1] &= ~solid[1:]
            inner = offsets[(offsets > 0) & (offsets < len(data))]
            opens[inner] = solid[inner]
            closes[inner - 1] = solid[inner - 1]
        starts = np.flatnonzero(opens)
        return Words(self, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


@dataclass
class Words:
    """Word positions of a block; document i has words ``first[i]`` to ``first[i + 1]``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        return range_hashes(_BYTE_VALUES[self.texts.data], self.starts, self.ends, _byte_powers)

    def documents(self) -> np.ndarray:
        """The document number of every word."""
        return np.repeat(np.arange(len(self.texts)), self.counts())


def sequence_hashes(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words inside one document, and where each starts."""
    last = np.repeat(first[1:], np.diff(first))
    starts = np.flatnonzero(np.arange(len(hashes)) + size <= last)
    return range_hashes(hashes, starts, starts + size, _word_powers), starts


def whole_hashes(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash for the whole word sequence of each document."""
    return range_hashes(hashes, first[:-1], first[1:], _word_powers)


def as_texts(column: pa.Array) -> Texts:
    """The bytes of a text column; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data else np.zeros(0, np.uint8)
    return Texts(raw, at - at[0])


def release_memory() -> None:
    """Give memory that finished work has freed back to the system; Python workers live on between tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU library keeps freed memory this way
    if trim:
        trim(0)


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most ``limit`` text bytes, or one document."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        done = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = done[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(done, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    release_memory()


def list_column(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column whose row i is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values, kind))
