"""A Bloom filter with approximate counts, for pre-hashed keys and workloads where most lookups miss.

A key's upper bits are scaled to a slot, which selects a machine word and a bit pattern. A second pattern is set in a
word of the same cache line, and each doubling of the key's count sets two more patterns. Sizes are fixed up front, so
locating a key's word needs no lookup table. Blocks of words are built independently, and any contiguous range of
whole cache lines works as a standalone filter. False positives can inflate a key's count level but never lower it.
"""

from functools import cache
from typing import NamedTuple

import numpy as np

from barcast.llm.ragged import mix64

KEYS_PER_WORD, WORDS_PER_CACHE_LINE = 4, 8
PATTERN_BITS, BITS_PER_PATTERN = 14, 4
MAX_LEVEL = 16


def filter_size_in_words(num_keys: np.ndarray | int) -> np.ndarray | int:
    """Return the number of words needed for ``num_keys`` keys, rounded up to whole cache lines."""
    return (
        np.maximum(num_keys - 1, 0) // (KEYS_PER_WORD * WORDS_PER_CACHE_LINE) + 1
    ) * WORDS_PER_CACHE_LINE


def keys_to_slots(keys: np.ndarray, num_words: np.ndarray | int) -> np.ndarray:
    """Map each key to its slot in a filter of ``num_words`` words. ``num_words`` must be less than 2**26."""
    slots = keys.view(np.uint64) >> 26
    slots *= np.asarray(num_words, np.uint64)
    slots >>= 38 - PATTERN_BITS
    return slots.view(np.int64)


@cache
def _bit_patterns() -> np.ndarray:
    bit_positions = (
        mix64(np.arange((2**PATTERN_BITS + 2 * MAX_LEVEL) * BITS_PER_PATTERN)) & 63
    )
    return np.bitwise_or.reduce(
        1 << bit_positions.reshape(-1, BITS_PER_PATTERN), axis=1
    )


def _slot_positions(slots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each slot's two word indices and the index of its first bit pattern."""
    word_idx = slots >> PATTERN_BITS
    return (
        word_idx,
        word_idx ^ (slots & WORDS_PER_CACHE_LINE - 1 | 1),
        slots & 2**PATTERN_BITS - 1,
    )


def build_counting_filter(
    slots: np.ndarray, num_words: int, max_level: int
) -> np.ndarray:
    """Build a filter of ``num_words`` words that records the bit length of each slot's count, up to ``max_level``."""
    slots, counts = np.unique(slots, return_counts=True)
    slots = slots.astype(np.int64)
    data = np.zeros(num_words, np.int64)
    for level in range(max_level):
        first_word, second_word, pattern_idx = _slot_positions(slots)
        np.bitwise_or.at(
            data, first_word, _bit_patterns()[2 * level :].take(pattern_idx)
        )
        np.bitwise_or.at(
            data, second_word, _bit_patterns()[2 * level + 1 :].take(pattern_idx)
        )
        remaining = np.flatnonzero(counts >= 2 << level)
        slots = slots.take(remaining)
        counts = counts.take(remaining)
    return data


class KeyFilter(NamedTuple):
    """A Bloom filter's word array and the highest count level it records."""

    data: np.ndarray
    max_level: int

    @classmethod
    def full(cls, max_level: int) -> "KeyFilter":
        """Return a saturated filter that matches every key."""
        return cls(np.full(WORDS_PER_CACHE_LINE, -1), max_level)

    def likely(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of keys that may be present, probing only the first filter word of each."""
        slots = keys_to_slots(keys, len(self.data))
        masks = _bit_patterns().take(slots & 2**PATTERN_BITS - 1, mode="wrap")
        slots >>= PATTERN_BITS
        words = self.data.take(slots, mode="wrap")
        words &= masks
        return (words == masks).nonzero()[0]

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Estimate each key's level, the bit length of its count: 0 if absent, 1 for one occurrence, 2 for 2-3, etc."""
        slots = keys_to_slots(keys, len(self.data))
        levels = np.zeros(len(keys), np.int8)
        active = np.arange(len(keys))
        for level in range(self.max_level):
            remaining = self._holding(slots, level)
            slots = slots.take(remaining)
            active = active.take(remaining)
            levels[active] = level + 1
            if not len(active):
                break
        return levels

    def above(self, keys: np.ndarray, levels: np.ndarray | int) -> np.ndarray:
        """Return the indices of keys whose estimated level exceeds ``levels``."""
        return self._holding(keys_to_slots(keys, len(self.data)), levels)

    def _holding(self, slots: np.ndarray, levels: np.ndarray | int) -> np.ndarray:
        first_word, second_word, pattern_idx = _slot_positions(slots)
        pattern_idx += 2 * levels
        missing_bits = _bit_patterns().take(pattern_idx, mode="wrap") & ~self.data.take(
            first_word, mode="wrap"
        )
        missing_bits |= _bit_patterns()[1:].take(
            pattern_idx, mode="wrap"
        ) & ~self.data.take(second_word, mode="wrap")
        return (missing_bits == 0).nonzero()[0]
