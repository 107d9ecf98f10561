"""A hash table for whole numpy arrays of keys."""

from __future__ import annotations

import numpy as np

ABSENT = np.int64(2**62)
_EMPTY = np.int64(-1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


class HashTable:
    """Non-negative 64-bit keys to values, with open addressing; lookups take arrays of any shape."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        bits = max(4, int(len(keys) * 4).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, _EMPTY)
        self.values = np.full(1 << bits, ABSENT)
        keys, values = keys.astype(np.int64), values.astype(np.int64)
        slots = self._slots(keys)
        while len(keys):
            slot, first = np.unique(slots, return_index=True)
            free = self.keys[slot] == _EMPTY
            placed = first[free]
            self.keys[slot[free]], self.values[slot[free]] = keys[placed], values[placed]
            left = np.ones(len(keys), bool)
            left[placed] = False
            keys, values, slots = keys[left], values[left], (slots[left] + 1) & self.mask

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * _MIX) >> self.shift).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, ``ABSENT`` where there is none."""
        slots = self._slots(keys)
        held = self.keys[slots]
        out = np.where(held == keys, self.values[slots], ABSENT)
        todo = np.nonzero((held != keys) & (held != _EMPTY))
        while len(todo[0]):
            slots[todo] = (slots[todo] + 1) & self.mask
            held, wanted = self.keys[slots[todo]], keys[todo]
            out[todo] = np.where(held == wanted, self.values[slots[todo]], ABSENT)
            more = (held != wanted) & (held != _EMPTY)
            todo = tuple(axis[more] for axis in todo)
        return out
