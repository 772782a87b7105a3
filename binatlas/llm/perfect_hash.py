"""A minimal perfect hash for 64-bit keys, using about 3.3 bits per key (Limasset et al., 2017)."""

from typing import BinaryIO

import numpy as np

from binatlas.llm.batches import lengths_to_offsets
from binatlas.llm.words import mix64

_BITS_PER_KEY = 2


class PerfectHash:
    """Maps `n` distinct keys one-to-one onto `0 .. n - 1`. Unknown keys map to any slot or to -1.

    Each level is a bit array. A key that hashes to a collision-free position sets that bit, and
    colliding keys move to the next level. A key's slot is its bit's rank: the number of set bits
    before it.
    """

    def __init__(self, level_sizes: np.ndarray, words: np.ndarray):
        self._level_words = level_sizes
        self._words = words
        self._set_before = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        if len(np.unique(keys)) < len(keys):
            raise ValueError("The keys of a perfect hash must be distinct")
        levels = []
        while len(keys):
            bit_count = -(-len(keys) * _BITS_PER_KEY // 64) * 64
            positions = _compute_bit_positions(keys, len(levels), bit_count)
            is_unique = np.bincount(positions, minlength=bit_count) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[positions]]
        level_sizes = np.array([len(level) for level in levels], "<u8")
        return cls(level_sizes, np.concatenate([*levels, np.empty(0, "<u8")]))

    @classmethod
    def read(cls, file: BinaryIO) -> "PerfectHash":
        level_count = int.from_bytes(file.read(8), "little")
        level_sizes = np.frombuffer(file.read(8 * level_count), "<u8")
        return cls(
            level_sizes, np.frombuffer(file.read(8 * int(level_sizes.sum())), "<u8")
        )

    def to_bytes(self) -> bytes:
        level_count = len(self._level_words).to_bytes(8, "little")
        return level_count + self._level_words.tobytes() + self._words.tobytes()

    def slots(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, level_size in enumerate(self._level_words.tolist()):
            if not len(pending):
                break
            positions = _compute_bit_positions(keys[pending], level, 64 * level_size)
            word_indices = level_offset + (positions >> 6)
            masks = np.uint64(1) << (positions & 63).view(np.uint64)
            is_set = (self._words[word_indices] & masks) != 0
            ranks = self._set_before[word_indices] + np.bitwise_count(
                self._words[word_indices] & (masks - 1)
            )
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
            level_offset = level_offset + level_size
        return slots


def _compute_bit_positions(keys: np.ndarray, level: int, bit_count: int) -> np.ndarray:
    return (mix64(mix64(keys) + np.uint64(level + 1)) % np.uint64(bit_count)).view(
        np.int64
    )
