"""A minimal perfect hash function as a cascade of bit arrays (Limasset et al., 2017), at about 3.3 bits per key."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from shopledger.llm.arrays import GOLDEN_RATIO_64, sizes_to_offsets, mix64

_BITS_PER_KEY = 2


class PerfectHash:
    """Maps n distinct 128-bit keys, given as rows of two 64-bit words, one-to-one to the slots 0 to n - 1.

    Each level sets the bits that exactly one remaining key hashes to, and passes colliding keys to the next
    level. A key's slot is the rank of its bit: the number of set bits before it. ``marks`` holds the
    concatenated bit arrays, and ``levels`` holds their word offsets.
    """

    def __init__(self, marks: np.ndarray, levels: np.ndarray):
        self.marks, self.levels = marks, levels
        self._marks_before = sizes_to_offsets(np.bitwise_count(marks))

    @classmethod
    def over(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function for a non-empty array of distinct keys."""
        levels = []
        while len(keys):
            n_words = len(keys) * _BITS_PER_KEY // 64 + 1
            positions = _hash_positions(keys, len(levels), n_words)
            is_unique = np.bincount(positions, minlength=64 * n_words) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view(np.uint64))
            keys = keys[~is_unique[positions]]
        return cls(
            np.concatenate(levels), sizes_to_offsets([len(level) for level in levels])
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, end) in enumerate(pairwise(self.levels)):
            positions = _hash_positions(keys[pending], level, int(end - start))
            word_idx = start + (positions >> 6)
            bit_mask = np.uint64(1) << (positions & 63).astype(np.uint64)
            is_set = self.marks[word_idx] & bit_mask != 0
            slots[pending[is_set]] = (
                self._marks_before[word_idx]
                + np.bitwise_count(self.marks[word_idx] & bit_mask - 1)
            )[is_set]
            pending = pending[~is_set]
        return slots


def _hash_positions(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    return (
        mix64(mix64(keys[:, 0] + level) + keys[:, 1] * GOLDEN_RATIO_64) % (64 * n_words)
    ).view(np.int64)
