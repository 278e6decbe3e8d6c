"""Exact lookup of many 64-bit keys in one vectorised pass."""

from __future__ import annotations

import numpy as np

from grossnet.llm.words import mix


class HashTable:
    """Finds the position of keys among distinct ``keys`` (unsigned 64-bit)."""

    def __init__(self, keys: np.ndarray):
        spread = mix(keys.astype(np.uint64))
        bits = max(2, (4 * len(keys)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.order = np.argsort(spread).astype(np.int32)
        self.keys = spread[self.order]
        edges = np.arange((1 << bits) + 1, dtype=np.uint64)
        self.starts = np.searchsorted(self.keys >> self.shift, edges).astype(np.int32)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Position of each wanted key, or -1 for a key the table lacks."""
        spread = mix(wanted)
        bucket = (spread >> self.shift).astype(np.int64)
        at, end = self.starts[bucket], self.starts[bucket + 1]
        found = np.full(len(wanted), -1, dtype=np.int32)
        left = np.flatnonzero(at < end)
        at, end = at[left], end[left]
        while len(left):
            hit = self.keys[at] == spread[left]
            found[left[hit]] = self.order[at[hit]]
            at = at + 1
            more = ~hit & (at < end)
            left, at, end = left[more], at[more], end[more]
        return found
