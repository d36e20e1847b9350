"""Sequences of small numbers that answer how often a number occurs before a place.

A wavelet matrix has one plane per bit of the numbers, from the highest down, each in the order
that the planes above have sorted the numbers into.  All methods take arrays, so that one pass
over the planes answers many questions.
"""

from __future__ import annotations

import numpy as np


class Ranks:
    """``numbers`` (not negative), packed into planes with a running count per 64 bits."""

    def __init__(self, numbers: np.ndarray):
        self.planes = []
        for level in range(max(1, int(numbers.max(initial=0)).bit_length()) - 1, -1, -1):
            ones = (numbers >> level & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(64 - len(ones) % 64, bool)), bitorder="little").view("<u8")
            before = np.cumsum(np.bitwise_count(packed), dtype=np.int64) - np.bitwise_count(packed)
            self.planes.append((packed, before, len(ones) - np.count_nonzero(ones)))
            numbers = np.concatenate([numbers[~ones], numbers[ones]])

    @staticmethod
    def _ones(packed: np.ndarray, before: np.ndarray, places: np.ndarray) -> np.ndarray:
        block, bit = places >> 6, (places & 63).astype(np.uint64)
        return before[block] + np.bitwise_count(packed[block] & ((np.uint64(1) << bit) - np.uint64(1)))

    def count(self, numbers: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each of ``numbers`` occurs before its place."""
        first, last = np.zeros(len(places), np.int64), places.astype(np.int64)
        for level, (packed, before, zeros) in enumerate(self.planes):
            one = (numbers >> (len(self.planes) - 1 - level) & 1).astype(bool)
            above = [self._ones(packed, before, x) for x in (first, last)]
            first, last = (np.where(one, zeros + ones, x - ones) for x, ones in zip((first, last), above))
        return last - first

    def at(self, places: np.ndarray) -> np.ndarray:
        """The numbers at ``places``."""
        numbers = np.zeros(len(places), np.int64)
        for packed, before, zeros in self.planes:
            one = (packed[places >> 6] >> (places & 63).astype(np.uint64) & np.uint64(1)).astype(bool)
            ones = self._ones(packed, before, places)
            numbers, places = numbers << 1 | one, np.where(one, zeros + ones, places - ones)
        return numbers
