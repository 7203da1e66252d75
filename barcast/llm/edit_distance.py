"""Bounded edit (Levenshtein) distance.

Single pairs use Myers' bit-parallel algorithm on a diagonal band (Hyyrö, 2003). Batches use a vectorized wavefront
algorithm (Ukkonen, 1985), which tracks the furthest position on each diagonal per edit and skips over matching runs.
"""

from collections.abc import Sequence
from os.path import commonprefix
from typing import NamedTuple

import numpy as np

from barcast.llm.ragged import lengths_to_bounds, slices_by_size

# Wavefront cost is quadratic in the edit count, so pairs that need more edits fall back to the single-pair algorithm.
FOLLOWED_EDITS = 512
# Diagonals per batch, sized so that the working arrays fit in the CPU cache.
DIAGONALS_AT_ONCE = 2**16
# Most matching runs end within one machine word. Longer runs are compared this many characters at a time.
STRIDE = 128


def bounded_edit_distance(left: str, right: str, limit: int) -> int:
    """Return the Levenshtein distance, or ``limit + 1`` if it exceeds ``limit``.

    Only cells within ``limit`` of the main diagonal can affect the result. The bit vectors ``v_pos`` and ``v_neg``
    mark the cells of a column in that band whose vertical delta is +1 or -1, and the band slides down one row per
    column. The distance is tracked along the diagonal that ends in the last cell, where it never decreases.
    """
    common_length = len(commonprefix((left, right)))
    left, right, distance = (
        left[common_length:],
        right[common_length:],
        abs(len(left) - len(right)),
    )
    if distance > limit:
        return limit + 1
    common_length = len(commonprefix((left[::-1], right[::-1])))
    left = left[: len(left) - common_length]
    right = right[: len(right) - common_length]
    band_mask = 2 ** (2 * limit + 1) - 1
    bottom_bit = 2 ** (2 * limit)
    diag_bit = 2 ** (limit + len(left) - len(right))
    v_neg = 2**limit - 1
    v_pos, last_seen = band_mask ^ v_neg, {}

    def get_match_mask(character: str, row: int) -> int:
        mask, last_row = last_seen.get(character, (0, row))
        return mask >> (row - last_row)

    for row in range(len(right) + limit):
        if row < len(left):
            last_seen[left[row]] = get_match_mask(left[row], row) | bottom_bit, row
        if row < limit:
            continue
        match_mask = get_match_mask(right[row - limit], row)
        diag_zero = (
            (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        ) & band_mask
        distance += not diag_zero & diag_bit
        if distance > limit:
            break
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = diag_zero & v_pos
        v_pos = (h_neg | ~(diag_zero >> 1 | h_pos)) & band_mask
        v_neg = diag_zero >> 1 & h_pos
    return distance


class _Side(NamedTuple):
    """Concatenated texts as character codes, with machine-word and ``STRIDE``-length views from each position."""

    codes: np.ndarray
    words: np.ndarray
    strides: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray, ends: np.ndarray, sentinel: int) -> "_Side":
        """Terminate each text with ``sentinel``, and pad the buffer with it so that no diagonal reads out of bounds."""
        codes = np.append(
            codes, np.full(FOLLOWED_EDITS + STRIDE + 1, sentinel, codes.dtype)
        )
        codes[ends] = sentinel
        num_positions = len(codes) - STRIDE + 1
        itemsize = codes.itemsize
        words = np.ndarray(num_positions, "<u8", codes, strides=(itemsize,))
        return cls(
            codes,
            words,
            np.ndarray(
                (num_positions, STRIDE),
                codes.dtype,
                codes,
                strides=(itemsize, itemsize),
            ),
        )


def _encode_with_sentinels(
    texts: Sequence[str], ends: np.ndarray
) -> tuple[_Side, _Side]:
    """Dictionary-encode the characters in the smallest dtype. Return two copies whose sentinels never match."""
    code_points = np.frombuffer(" ".join(texts).encode("utf-32-le"), np.int32)
    present = np.zeros(code_points.max(initial=0) + 1, bool)
    present[code_points] = True
    ranks = np.cumsum(present) + 1
    codes = ranks.astype(np.min_scalar_type(ranks[-1]))[code_points]
    return _Side.of(codes, ends, 0), _Side.of(codes, ends, 1)


def _common_prefix_lengths(
    left: _Side, right: _Side, left_pos: np.ndarray, right_pos: np.ndarray
) -> np.ndarray:
    """Return the length of the common prefix starting at each pair of positions."""
    diff_bits = left.words[left_pos] ^ right.words[right_pos]
    lengths = (
        np.bitwise_count(diff_bits - 1 & ~diff_bits) // (8 * left.codes.itemsize)
    ).astype(np.int64)
    active = np.flatnonzero(diff_bits == 0)
    while len(active):
        offsets = lengths[active]
        mismatches = (
            left.strides[left_pos[active] + offsets]
            != right.strides[right_pos[active] + offsets]
        )
        first_mismatch = mismatches.argmax(axis=1)
        all_equal = (first_mismatch == 0) & ~mismatches[:, 0]
        lengths[active] = offsets + np.where(all_equal, STRIDE, first_mismatch)
        active = active[all_equal]
    return lengths


def _expand_wavefront(wavefront: np.ndarray) -> np.ndarray:
    """Advance the wavefront by one edit, adding a diagonal on each side."""
    expanded = np.empty((len(wavefront) + 2, wavefront.shape[1]), np.int64)
    np.maximum(wavefront[:-1], wavefront[1:], out=expanded[1:-2])
    expanded[0], expanded[-2:] = wavefront[0], wavefront[-1]
    expanded[:-1] += 1
    np.maximum(expanded[2:], wavefront, out=expanded[2:])
    return expanded


def _wavefront_distances(left: _Side, right: _Side, pairs: np.ndarray) -> np.ndarray:
    """Compute bounded edit distances for a batch of pairs with the wavefront algorithm.

    Each column of ``pairs`` holds the start and end of the shorter text, the offset from it to the longer text, the
    length difference and the limit. ``wavefront`` holds the furthest position reached in ``left`` per diagonal
    (starting at ``min_diag``) and pair. A diagonal can safely overrun its texts, as no cell depends on later characters.
    """
    distances, pair_ids = pairs[-1] + 1, np.arange(pairs.shape[1])
    edits, min_diag, wavefront = 0, 0, pairs[:1].copy()
    while True:
        _, ends, offsets, target_diags, limits = pairs
        right_wavefront = wavefront + offsets
        right_wavefront += np.arange(min_diag, min_diag + len(wavefront))[:, None]
        left_pos = wavefront.reshape(-1)
        right_pos = right_wavefront.reshape(-1)
        matching = np.flatnonzero(
            left.codes.take(left_pos) == right.codes.take(right_pos)
        )
        left_pos[matching] += _common_prefix_lengths(
            left, right, left_pos.take(matching), right_pos.take(matching)
        )
        target_pos = left_pos.take(
            (target_diags - min_diag) * len(pair_ids) + np.arange(len(pair_ids)),
            mode="clip",
        )
        distances[
            pair_ids[
                (target_pos >= ends)
                & (target_diags <= edits)
                & (distances[pair_ids] > edits)
            ]
        ] = edits
        edits += 1
        active = np.flatnonzero(distances[pair_ids] > edits)
        if not len(active):
            return distances
        target_diags = target_diags[active]
        edit_budget = limits[active] - edits
        if 4 * len(active) < 3 * len(pair_ids):
            pair_ids, pairs, wavefront = (
                values.take(active, axis=-1) for values in (pair_ids, pairs, wavefront)
            )
        lower = max(min_diag - 1, (target_diags - edit_budget).min())
        upper = (target_diags + edit_budget).max()
        min_diag, wavefront = (
            lower,
            _expand_wavefront(wavefront)[lower - min_diag + 1 : upper - min_diag + 2],
        )


def edit_distances_by_index(
    texts: Sequence[str],
    left_idx: np.ndarray,
    right_idx: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Compute ``bounded_edit_distance`` for index pairs into ``texts``. Each text is stored once for all its pairs."""
    lengths = np.fromiter(map(len, texts), np.int64)
    starts = lengths_to_bounds(lengths + 1)[:-1]
    length_diffs = lengths[right_idx] - lengths[left_idx]
    shorter, longer = np.where(
        length_diffs < 0, (right_idx, left_idx), (left_idx, right_idx)
    )
    ends = starts + lengths
    target_diags = np.abs(length_diffs)
    max_edits = np.minimum(limits, FOLLOWED_EDITS).astype(np.int64)
    pairs = np.stack(
        (
            starts[shorter],
            ends[shorter],
            starts[longer] - starts[shorter],
            target_diags,
            max_edits,
        )
    )
    sides = _encode_with_sentinels(texts, ends)
    distances = max_edits + 1
    # Batch pairs with similar limits and length differences together, since they need the same diagonals.
    order = np.lexsort((target_diags, max_edits // 8))
    order = order[(target_diags <= max_edits)[order]]
    for batch_idx in (
        order[chunk]
        for chunk in slices_by_size(max_edits[order] + 1, DIAGONALS_AT_ONCE)
    ):
        distances[batch_idx] = _wavefront_distances(
            *sides, pairs.take(batch_idx, axis=1)
        )
    for i in np.flatnonzero(np.minimum(distances, limits) > FOLLOWED_EDITS):
        distances[i] = bounded_edit_distance(
            texts[left_idx[i]], texts[right_idx[i]], int(limits[i])
        )
    return distances


def bounded_edit_distances(
    left_texts: Sequence[str], right_texts: Sequence[str], limits: np.ndarray
) -> np.ndarray:
    """Compute ``bounded_edit_distance`` for many pairs, batching those with similar limits."""
    indices = np.arange(len(limits))
    return edit_distances_by_index(
        [*left_texts, *right_texts], indices, indices + len(limits), limits
    )
