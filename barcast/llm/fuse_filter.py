"""Static binary fuse filters (Graf and Lemire, 2022): about ten bits per key, with a false positive rate of 1/256."""

import itertools
import math
from typing import NamedTuple

import numpy as np

from barcast.llm.ragged import mix64


class FuseFilter(NamedTuple):
    """A byte array in which each key maps to three cells, in consecutive segments, that XOR to its fingerprint."""

    seed: int
    segment_length: int
    cells: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter from 64-bit keys, retrying with the next seed in the rare case that peeling fails."""
        keys = np.unique(keys)
        log_size = math.log(max(len(keys), 2))
        segment_length = 2 ** min(18, int(log_size / math.log(3.33) + 2.25))
        capacity = len(keys) * max(1.125, 0.875 + 0.25 * math.log(1e6) / log_size)
        cells = np.zeros(
            max(3, math.ceil(capacity / segment_length)) * segment_length, np.uint8
        )
        for seed in itertools.count():
            positions, fingerprints = _cells_and_fingerprints(
                keys, seed, segment_length, len(cells)
            )
            rounds = _peel(positions, len(cells))
            if sum(len(peeled) for peeled, _ in rounds) == len(keys):
                break
        for peeled, assigned_cells in reversed(rounds):
            cells[assigned_cells] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                cells[positions[peeled]], axis=1
            )
        return cls(seed, segment_length, cells.tobytes())

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test membership: True for every key the filter was built from, and for about 0.4% of other keys."""
        cells = np.frombuffer(self.cells, np.uint8)
        positions, fingerprints = _cells_and_fingerprints(
            keys, self.seed, self.segment_length, len(cells)
        )
        return np.bitwise_xor.reduce(cells[positions], axis=1) == fingerprints


def _cells_and_fingerprints(
    keys: np.ndarray, seed: int, segment_length: int, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the three cell indices and the fingerprint of each key."""
    key_hashes = mix64(mix64(keys) + seed)
    offset_hashes = mix64(key_hashes)
    segments = ((key_hashes >> 8) % (num_cells // segment_length - 2))[
        :, None
    ] + np.arange(3)
    offsets = (offset_hashes[:, None] >> np.array([0, 20, 40])) % segment_length
    return segments * segment_length + offsets, key_hashes.astype(np.uint8)


def _peel(positions: np.ndarray, num_cells: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Repeatedly remove all keys that occupy a singleton cell. Return the key and cell indices for each round."""
    degrees = np.bincount(positions.ravel(), minlength=num_cells)
    key_index_sums = np.zeros(num_cells, np.int64)
    np.add.at(key_index_sums, positions.ravel(), np.arange(len(positions)).repeat(3))
    rounds = []
    singletons = np.flatnonzero(degrees == 1)
    while len(singletons):
        peeled, first_idx = np.unique(key_index_sums[singletons], return_index=True)
        rounds.append((peeled, singletons[first_idx]))
        affected_cells = positions[peeled].ravel()
        np.subtract.at(degrees, affected_cells, 1)
        np.subtract.at(key_index_sums, affected_cells, peeled.repeat(3))
        singletons = affected_cells[degrees[affected_cells] == 1]
    return rounds
