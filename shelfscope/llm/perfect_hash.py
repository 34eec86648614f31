"""Minimal perfect hashing: n known keys get the numbers 0 to n - 1, three bits or so a key.

Keys are hashed into a bitmap of twice their number. Those alone at their bit are
settled there, and the others go on to the next, smaller bitmap. A key's number is
the count of settled bits before its own. A key that was not among the known ones
gets some number too, or none, so whoever looks up must compare a fingerprint.
"""

from __future__ import annotations

import numpy as np

from shelfscope.llm.words import mix

BITS_PER_KEY = 2
#: Keys left after so many bitmaps can only be equal ones.
MOST_LEVELS = 200
GOLDEN = 0x9E3779B97F4A7C15


class PerfectHash:
    """Numbers for keys that are given as two 64-bit hashes each."""

    def __init__(self, words: np.ndarray, sizes: np.ndarray):
        """``words``: the bitmaps one after another, 64 bits each; ``sizes``: the words of each bitmap."""
        self.words, self.sizes = words, sizes
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    @staticmethod
    def _bit(first: np.ndarray, second: np.ndarray, level: int, size: int) -> np.ndarray:
        turned = second * np.uint64((2 * level + 1) * GOLDEN % (1 << 64))
        return (mix(first + turned) % np.uint64(size * 64)).astype(np.int64)

    @classmethod
    def build(cls, first: np.ndarray, second: np.ndarray) -> PerfectHash:
        """For distinct keys; equal ones are an error."""
        words, sizes = [], []
        while len(first):
            if len(sizes) == MOST_LEVELS:
                raise ValueError(f"{len(first)} keys are equal to others")
            size = -(-len(first) * BITS_PER_KEY // 64)
            bit = cls._bit(first, second, len(sizes), size)
            alone = np.bincount(bit, minlength=size * 64) == 1
            words.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size)
            left = ~alone[bit]
            first, second = first[left], second[left]
        return cls(np.concatenate(words) if words else np.zeros(0, np.uint64), np.array(sizes, np.int64))

    def __call__(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Number of each key, or -1 for keys that are surely unknown."""
        number = np.full(len(first), -1, np.int64)
        open_, start = np.arange(len(first)), 0
        for level, size in enumerate(self.sizes.tolist()):
            bit = self._bit(first[open_], second[open_], level, size)
            word, shift = self.words[start + (bit >> 6)], (bit & 63).astype(np.uint64)
            settled = (word >> shift) & np.uint64(1) == 1
            lower = np.bitwise_count(word & ((np.uint64(1) << shift) - np.uint64(1)))
            number[open_[settled]] = (self.before[start + (bit >> 6)] + lower)[settled]
            open_, start = open_[~settled], start + size
        return number
