"""A log-frequency Bloom filter (Talbot and Osborne, 2007), partitioned into independently built and stored blocks.

A count is quantised to its bit length (its level), and its key is inserted once per level. A lookup probes successive
levels until the first miss. False positives can occasionally overestimate a level, but it is never underestimated.

The upper 32 bits of a key select its block. Only the lower 32 bits, the fingerprint, are sent to and used by the block.
An entry sets a bit pattern in each of two machine words, and the key's next level uses the words that follow. All
probes for a key therefore cost about two cache misses, whereas scattered bits would cost eight per level.
"""

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

from barcast.llm.ragged import lengths_to_bounds, mix64

# These settings give a false positive rate of about 0.3% per membership probe.
BITS_PER_ENTRY = 14
BITS_PER_PATTERN = 4
PATTERNS = 4096
MAX_LEVEL = 63
# With a million keys in a block, the fingerprint collision rate is about 0.02%.
FINGERPRINT = np.uint32
# Probe batch size, small enough for the working arrays to stay in the CPU cache.
KEYS_AT_ONCE = 2**14


def keys_to_blocks(keys: np.ndarray, blocks: int) -> np.ndarray:
    """Map each 64-bit key to its block. Blocks cover equal key ranges, so sorted keys are grouped by block."""
    return ((keys >> 32) + 2**31) * blocks >> 32


def block_start_key(block_id: int, blocks: int) -> int:
    """Return the smallest key in a block's range."""
    return -(-(block_id << 32) // blocks) - 2**31 << 32


def quantise(counts: np.ndarray) -> np.ndarray:
    """Return the level of each count: 0 for 0, 1 for 1, 2 for 2 and 3, 3 for 4 to 7, and so on."""
    return np.frexp(counts)[1]


def dequantise(levels: np.ndarray) -> np.ndarray:
    """Estimate the count for each level as the geometric midpoint of its range."""
    upper_bounds = 2.0 ** np.arange(MAX_LEVEL + 1)
    return np.sqrt(upper_bounds / 2 * (upper_bounds - 1))[levels]


@cache
def _bit_patterns() -> np.ndarray:
    bit_positions = (
        mix64(np.arange(PATTERNS * BITS_PER_PATTERN)).reshape(PATTERNS, -1) & 63
    )
    return np.bitwise_or.reduce(1 << bit_positions, axis=1)


class _Probes(NamedTuple):
    """Per-key probe state at the current level: two word offsets, their bit patterns, and the block's bounds."""

    words: np.ndarray
    patterns: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def first(cls, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> "_Probes":
        hashes = mix64(keys.astype(np.uint32) | np.array([[0], [1 << 32]]))
        word_offsets = starts + ((hashes & 0xFFFFFFFF) * (ends - starts) >> 32)
        return cls(word_offsets, (hashes >> 32).astype(np.uint16), starts, ends)

    def masks(self) -> np.ndarray:
        return _bit_patterns().take(self.patterns & PATTERNS - 1)

    def next_digit(self, remaining: np.ndarray) -> "_Probes":
        word_offsets, patterns, starts, ends = (
            values.take(remaining, axis=-1) for values in self
        )
        word_offsets += 1
        np.copyto(word_offsets, starts, where=word_offsets == ends)
        return _Probes(word_offsets, patterns + 1, starts, ends)


def build_block(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Build one block's bit array, sized to its entries so the false positive rate is independent of the corpus."""
    keys = keys[counts > 0]
    levels = quantise(counts[counts > 0])
    data = np.zeros(int(levels.sum()) * BITS_PER_ENTRY // 64 + 1, np.int64)
    probes = _Probes.first(keys, np.zeros_like(keys), np.full_like(keys, len(data)))
    while len(levels):
        np.bitwise_or.at(data, probes.words.ravel(), probes.masks().ravel())
        remaining = np.flatnonzero(levels > 1)
        probes = probes.next_digit(remaining)
        levels = levels[remaining] - 1
    return data.tobytes()


class LogBloom(NamedTuple):
    """A filter's concatenated blocks and the word offset at which each starts."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def join(cls, blocks: Sequence[bytes]) -> "LogBloom":
        """Concatenate blocks into a filter. For its own keys, one block gives the same levels as the full filter."""
        return cls(
            np.frombuffer(b"".join(blocks), np.int64),
            lengths_to_bounds([len(block) // 8 for block in blocks]),
        )

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's level by probing successive levels. Keys are deduplicated and probed in block order."""
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        return self.levels_in_order(unique_keys)[inverse]

    def levels_in_order(self, keys: np.ndarray) -> np.ndarray:
        """Look up ``levels`` for keys that are already deduplicated and sorted."""
        return np.concatenate(
            [
                self._levels(batch)
                for batch in np.array_split(keys, len(keys) // KEYS_AT_ONCE + 1)
            ]
        )

    def _levels(self, keys: np.ndarray) -> np.ndarray:
        block_ids = keys_to_blocks(keys, len(self.bounds) - 1)
        probes = _Probes.first(keys, self.bounds[block_ids], self.bounds[block_ids + 1])
        levels = np.zeros(len(keys), np.int8)
        active_indices = np.arange(len(keys))
        for level in range(1, MAX_LEVEL + 1):
            missing_bits = probes.masks() & ~self.data.take(probes.words)
            remaining = np.flatnonzero(missing_bits[0] | missing_bits[1] == 0)
            if not len(remaining):
                break
            probes = probes.next_digit(remaining)
            active_indices = active_indices[remaining]
            levels[active_indices] = level
        return levels
