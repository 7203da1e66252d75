"""Word shingles and their min-max hash signatures (Ji et al., 2013).

Under a random permutation, a set's maximum is as good a sample as its minimum, and min and max collisions between sets
are slightly negatively correlated. Using both halves the number of permutations and gives an unbiased estimate of
Jaccard similarity with lower variance than MinHash.
"""

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barcast.llm.ragged import (
    lengths_to_bounds,
    mix64,
    ngram_hashes,
    positions_in_rows,
    slices_by_size,
    row_sums,
    run_starts,
    split_words,
)

# Shingle batch size, small enough to stay in the CPU cache across all permutations.
CACHED_SHINGLES = 2**16


def build_shingle_sets(batch: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes. A shorter text is one shingle."""
    words = split_words(pc.ascii_lower(batch))
    positions = positions_in_rows(words.bounds)
    lengths = np.diff(words.bounds)
    widths = np.minimum(lengths, width).repeat(lengths)
    shingles = np.zeros(len(positions), np.int64)
    is_complete = positions >= widths - 1
    for n, ngrams in enumerate(ngram_hashes(words.hashes(), width), 1):
        np.copyto(shingles, ngrams, where=widths == n)
    shingles = shingles[is_complete]
    bounds = lengths_to_bounds(row_sums(is_complete, words.bounds))
    for start, end in pairwise(bounds):
        shingles[start:end].sort()
    is_first_occurrence = run_starts(shingles) | (positions_in_rows(bounds) == 0)
    return shingles[is_first_occurrence], lengths_to_bounds(
        row_sums(is_first_occurrence, bounds)
    )


def compute_set_digests(shingles: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return a 128-bit digest of each shingle set."""
    return pa.array(
        [
            hashlib.sha256(shingles[start:end]).digest()[:16]
            for start, end in pairwise(bounds)
        ],
        pa.binary(),
    )


def compute_signatures(
    shingles: np.ndarray, bounds: np.ndarray, num_permutations: int
) -> np.ndarray:
    """Return each set's per-permutation minima followed by its maxima. An empty set gets an all-zero signature."""
    multipliers, offsets = (
        mix64(np.arange(2 * num_permutations)).astype(np.uint32).reshape(2, -1)
    )
    nonempty_indices = np.flatnonzero(np.diff(bounds))
    signatures = np.zeros((2 * num_permutations, len(bounds) - 1), np.uint32)
    for batch_slice in slices_by_size(
        np.diff(bounds)[nonempty_indices], CACHED_SHINGLES
    ):
        set_indices = nonempty_indices[batch_slice]
        values = shingles[bounds[set_indices[0]] : bounds[set_indices[-1] + 1]].astype(
            np.uint32
        )
        starts = bounds[set_indices] - bounds[set_indices[0]]
        permuted = np.empty_like(values)
        for i in range(num_permutations):
            np.multiply(values, multipliers[i] | 1, out=permuted)
            permuted += offsets[i]
            signatures[i, set_indices] = np.minimum.reduceat(permuted, starts)
            signatures[num_permutations + i, set_indices] = np.maximum.reduceat(
                permuted, starts
            )
    return signatures.T


def compute_band_keys(
    shingles: np.ndarray, bounds: np.ndarray, bands: int, rows: int
) -> np.ndarray:
    """Return an LSH bucket key per set and band, hashed from the band index and its ``rows`` signature values."""
    values = compute_signatures(shingles, bounds, (bands * rows + 1) // 2)[
        :, : bands * rows
    ].reshape(-1, bands, rows)
    keys = np.tile(mix64(np.arange(bands)), (len(values), 1))
    for row in range(rows):
        keys = mix64(keys + values[:, :, row])
    return keys
