"""A minimal perfect hash that maps n known keys to slots 0 to n - 1, using a few bits per key.

The method is from Limasset et al., "Fast and scalable minimal perfect hashing for massive key
sets" (2017). Keys are hashed into a bit array. Collision-free keys set their bit, and colliding
keys are rehashed into a smaller array. A key's slot is its rank: the number of preceding set bits.
"""

import numpy as np

from shoptrail.llm.arrays import sizes_to_offsets, mix64

BITS_PER_UNPLACED_KEY = 2


def _hash_to_bit_index(
    high: np.ndarray, low: np.ndarray, level: int, words: int
) -> np.ndarray:
    return (mix64(mix64(high + level) ^ low) % (64 * words)).astype(np.int64)


class PerfectHash:
    """A perfect hash over uint64 pairs, with all levels' bit arrays packed in 64-bit ``words``."""

    def __init__(self, words: np.ndarray, level_sizes: np.ndarray):
        self.words, self.level_sizes = words, level_sizes
        self._set_before = sizes_to_offsets(np.bitwise_count(words))

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> "PerfectHash":
        """Build a perfect hash from one or more keys, which must be unique."""
        levels = []
        while len(high):
            n_words = BITS_PER_UNPLACED_KEY * len(high) // 64 + 1
            bit_indices = _hash_to_bit_index(high, low, len(levels), n_words)
            is_collision_free = np.bincount(bit_indices, minlength=64 * n_words) == 1
            levels.append(np.packbits(is_collision_free, bitorder="little").view("<u8"))
            high = high[~is_collision_free[bit_indices]]
            low = low[~is_collision_free[bit_indices]]
        return cls(np.concatenate(levels), np.array([len(level) for level in levels]))

    def places(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key maps to -1 or to an arbitrary known key's slot."""
        slots = np.full(len(high), -1)
        unresolved = np.arange(len(high))
        word_offset = 0
        for level, n_words in enumerate(self.level_sizes.tolist()):
            bit_indices = _hash_to_bit_index(
                high[unresolved], low[unresolved], level, n_words
            )
            word_indices = word_offset + (bit_indices >> 6)
            mask = 1 << (bit_indices & 63).astype(np.uint64)
            is_set = self.words[word_indices] & mask != 0
            word_indices = word_indices[is_set]
            mask = mask[is_set]
            rank_in_word = np.bitwise_count(self.words[word_indices] & (mask - 1))
            slots[unresolved[is_set]] = self._set_before[word_indices] + rank_in_word
            unresolved = unresolved[~is_set]
            word_offset = word_offset + n_words
        return slots
