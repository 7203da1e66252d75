"""Conditional least-squares estimation of ``(1 - phi*B)(1 - Phi*B^s) x = (1 + theta*B)(1 + Theta*B^s) e``.

A task receives each history as its ``recent`` block of values plus the power spectrum of any earlier values.
The residual sum of squares of the earlier part is that spectrum weighted by the model's power gain (Parseval's
theorem), so the time and memory needed for a fit do not grow with the length of the history.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from barcast.estimation.arma import COARSE_GRID
from barcast.estimation.search import maximize


class History(NamedTuple):
    """The observation count, the most recent values, and the power spectrum of any earlier values."""

    length: int
    recent: np.ndarray
    spectrum: np.ndarray | None


class ModelSpec(NamedTuple):
    """Specifies which of phi, theta, Phi and Theta are estimated. Seasonal differencing fixes Phi at one."""

    p: int
    q: int
    seasonal_p: int
    seasonal_difference: int
    seasonal_q: int
    season: int


class Fit(NamedTuple):
    """A fitted model. ``coefficients`` are phi, theta, Phi and Theta."""

    bic: float
    shape: ModelSpec
    coefficients: np.ndarray
    sigma2: float


def block_spectrum(block: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Return the power spectrum that ``block`` adds to the next full block, ``later``, including cross terms."""
    combined_fft, later_fft = (
        np.fft.rfft(x, 3 * len(later)) for x in (np.concatenate([block, later]), later)
    )
    return np.abs(combined_fft) ** 2 - np.abs(later_fft) ** 2


def fit_seasonal_model(history: History, spec: ModelSpec) -> Fit:
    """Fit the model by minimizing the mean squared residual, treating presample values and residuals as zero."""
    free_idx = np.flatnonzero([spec.p, spec.q, spec.seasonal_p, spec.seasonal_q])

    def expand_params(values: Sequence) -> list:
        coefficients = [0.0, 0.0, float(spec.seasonal_difference), 0.0]
        for index, value in zip(free_idx, values):
            coefficients[index] = value
        return coefficients

    def loglik(rows: np.ndarray, params: np.ndarray) -> np.ndarray:
        return (
            -history.length
            / 2
            * np.log(
                _mean_squared_residual(history, expand_params(params[0].T), spec.season)
            )[None]
        )

    def evaluate_grid(*first: float) -> np.ndarray:
        return _mean_squared_residual(
            history,
            expand_params([*first, *np.ix_(*[COARSE_GRID] * (len(free_idx) - 1))]),
            spec.season,
        )

    start = np.zeros(0)
    if len(free_idx):
        grid_mse = np.array([evaluate_grid(first) for first in COARSE_GRID])
        start = COARSE_GRID[list(np.unravel_index(grid_mse.argmin(), grid_mse.shape))]
    best = expand_params(maximize(loglik, start[None])[0])
    sigma2 = float(_mean_squared_residual(history, best, spec.season))
    n = history.length
    bic = (
        n * (np.log(2 * np.pi * sigma2) + 1) + (len(free_idx) + 1) * np.log(n)
        if sigma2 > 0
        else -np.inf
    )
    return Fit(float(bic), spec, np.array(best), sigma2)


def forecast(history: History, fit: Fit, horizon: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the forecast means, with future innovations set to zero, and the impulse response at each step."""
    phi, theta, seasonal_phi, seasonal_theta = fit.coefficients
    inverse = (-theta, -phi, -seasonal_theta, -seasonal_phi)
    period = fit.shape.season
    residuals = np.pad(
        _compute_residuals(history.recent, fit.coefficients, period), (0, horizon)
    )
    return _compute_residuals(residuals, inverse, period)[
        -horizon:
    ], _compute_residuals(np.eye(1, horizon)[0], inverse, period)


def _mean_squared_residual(
    history: History, coefficients: Sequence, period: int
) -> np.ndarray:
    residuals = _compute_residuals(history.recent, coefficients, period)
    rss = np.vecdot(residuals, residuals)
    if history.spectrum is not None:
        frequency = np.linspace(0, np.pi, len(history.spectrum))
        gain = _power_gain(*coefficients[:2], frequency) * _power_gain(
            *coefficients[2:], period * frequency
        )
        rss = rss + np.trapezoid(gain * history.spectrum, frequency) / np.pi
    return rss / history.length


def _power_gain(
    phi: np.ndarray, theta: np.ndarray, frequency: np.ndarray
) -> np.ndarray:
    phi = np.asarray(phi)[..., None]
    theta = np.asarray(theta)[..., None]
    cos_term = 2 * np.cos(frequency)
    return (1 + phi * (phi - cos_term)) / (1 + theta * (theta + cos_term))


def _compute_residuals(
    values: np.ndarray, coefficients: Sequence, period: int
) -> np.ndarray:
    """Return the model residuals for ``values``. Coefficients may be arrays, which broadcast into leading axes."""
    phi, theta, seasonal_phi, seasonal_theta = (
        np.asarray(value)[..., None] for value in coefficients
    )
    for weight, lag in ((-theta, 1), (-seasonal_theta, period or 1)):
        # 1 / (1 - wB) is the product of 1 + wB, 1 + (wB)^2, 1 + (wB)^4 and so on.
        values = _add_lagged(values, weight, lag)
        while (
            2 * lag < values.shape[-1] and (weight * weight).max() > np.finfo(float).eps
        ):
            weight, lag = weight * weight, 2 * lag
            values = _add_lagged(values, weight, lag)
    return _add_lagged(_add_lagged(values, -phi, 1), -seasonal_phi, period or 1)


def _add_lagged(values: np.ndarray, weight: np.ndarray, lag: int) -> np.ndarray:
    lagged = weight * values[..., :-lag]
    result = np.empty((*lagged.shape[:-1], values.shape[-1]))
    result[..., :lag] = values[..., :lag]
    np.add(values[..., lag:], lagged, out=result[..., lag:])
    return result
