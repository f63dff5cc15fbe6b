"""A hash table from 64-bit keys to integers that whole arrays look up at once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class LazyTable:
    """Values are computed by ``compute(key)`` when a key is first looked up."""

    def __init__(self, compute: Callable[[int], int], bits: int = 16):
        self.compute, self.size = compute, 0
        self._allocate(bits)

    def _allocate(self, bits: int) -> None:
        self._shift, self._mask = np.uint64(64 - bits), (1 << bits) - 1
        self._keys = np.full(1 << bits, _EMPTY)
        self._values = np.zeros(1 << bits, np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or the empty slot where it belongs."""
        slots = ((keys * _MULTIPLIER) >> self._shift).astype(np.int64)
        there = self._keys[slots]
        todo = np.flatnonzero((there != keys) & (there != _EMPTY))
        while len(todo):
            slots[todo] = (slots[todo] + 1) & self._mask
            there = self._keys[slots[todo]]
            todo = todo[(there != keys[todo]) & (there != _EMPTY)]
        return slots

    def _insert(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add distinct keys that are not in the table."""
        if 2 * (self.size + len(keys)) > self._mask:
            old = self._keys != _EMPTY
            keys, values = np.concatenate([self._keys[old], keys]), np.concatenate([self._values[old], values])
            self.size = 0
            self._allocate(int(4 * len(keys)).bit_length())
        self.size += len(keys)
        while len(keys):
            slots = self._slots(keys)
            _, chosen = np.unique(slots, return_index=True)  # several keys may want one slot; the rest try again
            self._keys[slots[chosen]], self._values[slots[chosen]] = keys[chosen], values[chosen]
            left = np.ones(len(keys), bool)
            left[chosen] = False
            keys, values = keys[left], values[left]

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        slots = self._slots(keys)
        missing = self._keys[slots] == _EMPTY
        if missing.any():
            new = np.unique(keys[missing])
            self._insert(new, np.array([self.compute(k) for k in new.tolist()], np.int64))
            slots = self._slots(keys)
        return self._values[slots]
