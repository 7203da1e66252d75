"""Suffix array construction and vectorized search for many short patterns in an integer sequence."""

import numpy as np

from barcast.llm.ragged import concat_ranges, run_starts


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start offsets, sorted by at least the first ``depth`` symbols. End of sequence sorts first.

    Each pass packs as many ranks from the previous pass as fit into one sort key, so two sorts are usually enough.
    """
    ranks = np.cumsum(np.bincount(symbols) > 0)[symbols]
    prefix_len = 1
    while True:
        rank_bits = int(ranks.max(initial=1)).bit_length()
        ranks_per_key = min(63 // rank_bits, -(-depth // prefix_len))
        keys = np.zeros(len(symbols), np.int64)
        for i in range(ranks_per_key):
            shifted_ranks = ranks[i * prefix_len :]
            keys <<= rank_bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        suffixes = np.argsort(keys)
        prefix_len = prefix_len * ranks_per_key
        if prefix_len >= depth:
            return suffixes
        ranks[suffixes] = np.cumsum(run_starts(keys[suffixes]))


def _lower_bound(
    symbols: np.ndarray,
    suffixes: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    targets: np.ndarray,
):
    """Binary search each suffix range for the first suffix whose value in ``symbols`` is at least its target."""
    while (active := low < high).any():
        mid = (low + high) // 2
        is_less = active & (symbols[suffixes.take(mid, mode="clip")] < targets)
        low = np.where(is_less, mid + 1, low)
        high = np.where(is_less, high, mid)
    return low


def find_all(
    symbols: np.ndarray, patterns: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset and pattern index of every match of the rows of ``patterns``, truncated to ``lengths``.

    Each pattern's suffix range is narrowed one symbol at a time. Empty patterns never match.
    """
    depth = patterns.shape[1]
    suffixes = build_suffix_array(symbols, depth)
    padded = np.append(symbols, np.full(depth, -1))
    low = np.zeros(len(lengths), np.int64)
    high = np.where(lengths > 0, len(symbols), 0)
    for pos in range(depth):
        active = np.flatnonzero((lengths > pos) & (low < high))
        low[active] = _lower_bound(
            padded[pos:], suffixes, low[active], high[active], patterns[active, pos]
        )
        high[active] = _lower_bound(
            padded[pos:], suffixes, low[active], high[active], patterns[active, pos] + 1
        )
    counts = high - low
    return suffixes.astype(np.int32)[concat_ranges(low, counts)], np.arange(
        len(lengths), dtype=np.int32
    ).repeat(counts)
