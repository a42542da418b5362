"""A minimal perfect hash of 128-bit keys, using about four bits per key.

Based on Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets" (2017).
Keys are hashed into a bit array, and each collision-free key sets its bit. Colliding keys are rehashed
into the next, smaller array. A key's slot is the rank of its bit: the number of set bits before it.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from quadrel.llm.batches import lengths_to_offsets
from quadrel.llm.hashing import mix64

NO_SLOT = -1
_BITS_PER_KEY = 2
_MAX_LEVELS = 128


@dataclass(frozen=True)
class PerfectHash:
    """The bit arrays of all levels concatenated into 64-bit ``words``, with each level's size in ``level_bits``."""

    words: np.ndarray
    level_bits: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a perfect hash from distinct keys, each a row of two unsigned 64-bit integers."""
        levels = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("the keys are not distinct")
            n_bits = 64 * (_BITS_PER_KEY * len(keys) // 64 + 1)
            positions = _bit_positions(keys, len(levels), n_bits)
            levels.append(np.bincount(positions, minlength=n_bits) == 1)
            keys = keys[~levels[-1][positions]]
        words = np.packbits(
            np.concatenate([np.empty(0, bool), *levels]), bitorder="little"
        ).view("<u8")
        return cls(words, np.array([len(level) for level in levels], "<i8"))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Map each of the n indexed keys to a unique slot in [0, n). Unknown keys get an arbitrary slot or ``NO_SLOT``."""
        slots = np.full(len(keys), NO_SLOT)
        unresolved = np.arange(len(keys))
        level_offset = 0
        for level, n_bits in enumerate(self.level_bits.tolist()):
            word_indices, bit_indices = np.divmod(
                level_offset + _bit_positions(keys[unresolved], level, n_bits), 64
            )
            prefix_bits = self.words[word_indices] << (63 - bit_indices).astype(
                np.uint64
            )
            is_set = prefix_bits >> 63 == 1
            slots[unresolved[is_set]] = (
                self._set_before[word_indices] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            unresolved = unresolved[~is_set]
            level_offset = level_offset + n_bits
        return slots

    @cached_property
    def _set_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.words))


def _bit_positions(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (
        mix64(keys[:, 0] ^ mix64(keys[:, 1] + np.uint64(level))) % np.uint64(n_bits)
    ).astype(np.int64)
