"""A deterministic local optimizer, vectorized over many independent fits."""

from collections.abc import Callable

import numpy as np

# Bounding the coefficients keeps models strictly stationary and invertible.
BOUND = 0.99

_FINITE_DIFFERENCE_STEP = 1e-3
_TRUST_RADII = np.array([30.0, 1.0, 0.3, 0.1, 0.02])
_PERTURBATION = 0.01
_TOLERANCE = 1e-6


def maximize(
    objective: Callable[[np.ndarray, np.ndarray], np.ndarray], start: np.ndarray
) -> np.ndarray:
    """Find a local maximum within ``BOUND`` from each row of ``start``.

    ``objective(rows, params)`` scores an array (row, candidate, coefficient) for the given row indices. Each
    iteration tries Newton steps of several sizes and a perturbation along every axis, and accepts the best only if
    it improves the objective. Steps are taken in arcsine space, which turns a boundary maximum into a smooth interior
    one. A row stops only when its improvement is within the tolerance, which is guaranteed for a bounded objective.
    """
    best = np.array(start, dtype=float)
    n_params = best.shape[1]
    if not n_params:
        return best
    basis = np.eye(n_params)
    i, j = np.triu_indices(n_params, 1)
    offsets = np.concatenate([basis, basis[i] + basis[j]]) * _FINITE_DIFFERENCE_STEP
    perturbations = np.concatenate([basis, -basis]) * _PERTURBATION
    rows = np.arange(len(best))
    best_score = objective(rows, best[:, None])[:, 0]

    while rows.size:
        angle = np.arcsin(best[rows, None] / BOUND)
        f_plus, f_minus = np.split(
            objective(
                rows, BOUND * np.sin(angle + np.concatenate([offsets, -offsets]))
            ),
            2,
            axis=1,
        )
        gradient = (f_plus - f_minus)[:, :n_params] / (2 * _FINITE_DIFFERENCE_STEP)
        second_diff = (
            f_plus + f_minus - 2 * best_score[rows, None]
        ) / _FINITE_DIFFERENCE_STEP**2
        hessian = second_diff[:, :n_params, None] * basis
        hessian[:, j, i] = (
            second_diff[:, n_params:] - second_diff[:, i] - second_diff[:, j]
        ) / 2

        eigvals, eigvecs = np.linalg.eigh(np.nan_to_num(hessian, posinf=0, neginf=0))
        slope = np.nan_to_num(gradient, posinf=0, neginf=0)[:, None] @ eigvecs
        steps = slope / (
            np.abs(eigvals[:, None])
            + np.abs(slope) / _TRUST_RADII[:, None]
            + np.finfo(float).tiny
        )
        newton_points = BOUND * np.sin(angle + steps @ eigvecs.mT)
        candidates = np.concatenate(
            [newton_points, np.clip(best[rows, None] + perturbations, -BOUND, BOUND)],
            axis=1,
        )

        scores = objective(rows, candidates)
        improvement = scores.max(axis=1) - best_score[rows]
        improved = improvement > 0
        best[rows[improved]] = candidates[improved, scores.argmax(axis=1)[improved]]
        best_score[rows[improved]] += improvement[improved]
        rows = rows[improvement > _TOLERANCE]
    return best
