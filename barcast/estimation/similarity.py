"""Random-hyperplane LSH (Charikar, 2002) and exact correlations for return vectors with NaN on missing days."""

from collections.abc import Sequence

import numpy as np

# Sentinel hash code for a series that covers less than MIN_COVERAGE of a band's days or is constant over them.
NO_CODE = -1
MIN_COVERAGE = 0.7

_PAIRS_PER_CHUNK = 4096


def to_dense_matrix(
    offsets: Sequence[np.ndarray], returns: Sequence[np.ndarray], n_days: int
) -> np.ndarray:
    """Build a matrix with one row per series and one column per day."""
    vectors = np.full((len(offsets), n_days), np.nan)
    for vector, columns, values in zip(vectors, offsets, returns):
        vector[columns] = values
    return vectors


def select_band_days(
    n_days: int, segment_length: int, common_days: np.ndarray, n_bands: int
) -> np.ndarray:
    """Return a day mask per LSH band: a short segment of the window, limited to ``common_days`` in alternate bands.

    Segment starts are evenly spaced, so that any long overlap between two series contains many complete segments.
    Segments wrap around the window, so that a single day driving a correlation is sampled equally often at any
    position.
    """
    offsets = (
        np.arange(n_days) - np.arange(n_bands)[:, None] * n_days // n_bands
    ) % n_days
    return (offsets < segment_length) & (
        common_days | (np.arange(n_bands) % 2 == 1)[:, None]
    )


def coverage(vectors: np.ndarray, band_masks: np.ndarray) -> np.ndarray:
    """Return the fraction of each band's days on which each vector has a return, or 0 if below ``MIN_COVERAGE``."""
    fractions = (
        np.isfinite(vectors)
        @ (band_masks / band_masks.sum(axis=1, keepdims=True).clip(1)).T
    )
    return np.where(fractions >= MIN_COVERAGE, fractions.clip(max=1), 0)


def compute_band_codes(
    vectors: np.ndarray, band_masks: np.ndarray, n_bits: int
) -> np.ndarray:
    """Hash each vector to ``n_bits`` sign bits per band that it covers. Correlated vectors collide in many bands.

    A band's hyperplanes are orthogonal, which limits collisions between unrelated vectors despite the short segments.
    """
    rng = np.random.default_rng(0)
    covered = coverage(vectors, band_masks) > 0
    codes = np.empty(covered.shape, dtype=np.int64)
    for band, mask in enumerate(band_masks):
        centered = _center_rows(vectors[:, mask], ~np.isnan(vectors[:, mask]))
        dim = max(mask.sum(), n_bits)
        signs = (
            centered
            @ np.linalg.qr(rng.standard_normal((dim, dim))).Q[: mask.sum(), :n_bits]
            > 0
        )
        codes[:, band] = np.where(
            covered[:, band] & centered.any(axis=1),
            signs @ (1 << np.arange(n_bits)),
            NO_CODE,
        )
    return codes


def approximate_correlations(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Correlate every left vector with every right vector over their overlapping days, up to rounding error."""
    has_x = np.isfinite(left)
    has_y = np.isfinite(right)
    x = _center_rows(left, has_x)
    y = _center_rows(right, has_y).T
    has_x = has_x.astype(float)
    has_y = has_y.T.astype(float)
    count = has_x @ has_y
    sum_x = x @ has_y
    sum_y = has_x @ y
    scale = (count * (x**2 @ has_y) - sum_x**2) * (count * (has_x @ y**2) - sum_y**2)
    return (count * (x @ y) - sum_x * sum_y) / np.sqrt(
        np.where(scale > 0, scale, np.inf)
    )


def correlate(
    vectors: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row pair's overlapping day count and Pearson correlation (NaN if either row is constant)."""
    counts = np.zeros(len(left_idx), dtype=np.int64)
    correlations = np.full(len(left_idx), np.nan)
    for offset in range(0, len(left_idx), _PAIRS_PER_CHUNK):
        chunk = slice(offset, offset + _PAIRS_PER_CHUNK)
        x = vectors[left_idx[chunk]]
        y = vectors[right_idx[chunk]]
        overlap = ~np.isnan(x + y)
        x = _center_rows(x, overlap)
        y = _center_rows(y, overlap)
        scale = np.sqrt(np.vecdot(x, x) * np.vecdot(y, y))
        counts[chunk] = overlap.sum(axis=1)
        np.divide(np.vecdot(x, y), scale, out=correlations[chunk], where=scale > 0)
    return counts, correlations.clip(-1, 1)


def _center_rows(vectors: np.ndarray, present: np.ndarray) -> np.ndarray:
    """Subtract each row's mean and zero-fill missing values. Shifting first makes a constant row exactly zero."""
    shifted = np.where(
        present,
        vectors - vectors.max(axis=1, keepdims=True, where=present, initial=-np.inf),
        0.0,
    )
    return present * (
        shifted
        - shifted.sum(axis=1, keepdims=True)
        / present.sum(axis=1, keepdims=True).clip(1)
    )
