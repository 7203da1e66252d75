"""Brute-force reference implementations of the model calculations, independent of the library code."""

from typing import NamedTuple

import numpy as np


class DenseGaussianResult(NamedTuple):
    loglik: float
    sigma2: float
    means: np.ndarray
    variances: np.ndarray


def compute_autocovariances(ar, ma, num_lags: int) -> np.ndarray:
    """Compute ARMA autocovariances for unit-variance shocks from the stationary state covariance."""
    state_dim = max(len(ar), len(ma) + 1)
    transition = np.eye(state_dim, k=1)
    transition[: len(ar), 0] = ar
    shock = np.pad([1.0, *ma], (0, state_dim - len(ma) - 1))
    identity = np.eye(state_dim * state_dim)
    moment = np.linalg.solve(
        identity - np.kron(transition, transition), np.outer(shock, shock).ravel()
    )[:state_dim]
    autocovariances = []
    for _ in range(num_lags):
        autocovariances.append(moment[0])
        moment = transition @ moment
    return np.array(autocovariances)


def solve_dense_gaussian(x, ar, ma, horizon: int = 1) -> DenseGaussianResult:
    """Compute the log-likelihood and forecasts from the full covariance matrix."""
    x, n = np.asarray(x), len(x)
    steps = np.arange(n + horizon)
    covariance = compute_autocovariances(ar, ma, n + horizon)[
        np.abs(steps[:, None] - steps)
    ]
    observed_cov = covariance[:n, :n]
    cross_cov = covariance[:n, n:]
    sigma2 = x @ np.linalg.solve(observed_cov, x) / n
    weights = np.linalg.solve(observed_cov, cross_cov)
    loglik = (
        -n / 2 * (np.log(2 * np.pi * sigma2) + 1)
        - np.linalg.slogdet(observed_cov)[1] / 2
    )
    return DenseGaussianResult(
        loglik,
        sigma2,
        weights.T @ x,
        sigma2 * np.diag(covariance[n:, n:] - cross_cov.T @ weights),
    )


def compute_innovations(x, phi, theta) -> dict:
    """Run the ARMA(1,1) innovations recursion one observation at a time. The coefficients may be arrays."""
    mean = 0.0
    var_ratio = (1 + 2 * phi * theta + theta**2) / (1 - phi**2)
    sum_squares = 0.0
    log_det = 0.0
    predictions = []
    for value in x:
        predictions.append(mean)
        sum_squares = sum_squares + (value - mean) ** 2 / var_ratio
        log_det = log_det + np.log(var_ratio)
        mean = phi * value + theta * (value - mean) / var_ratio
        var_ratio = 1 + theta**2 - theta**2 / var_ratio
    sigma2 = sum_squares / len(x)
    loglik = -len(x) / 2 * (np.log(2 * np.pi * sigma2) + 1) - log_det / 2
    return {
        "loglik": loglik,
        "sigma2": sigma2,
        "next_mean": mean,
        "next_var": sigma2 * var_ratio,
        "fitted": predictions,
    }


def get_neighbours(point) -> np.ndarray:
    """Return the points obtained by perturbing one coefficient by +/-0.01, clipped to [-0.99, 0.99]."""
    offsets = np.eye(len(point)) * 0.01
    return np.clip(np.asarray(point) + np.vstack([offsets, -offsets]), -0.99, 0.99)


def compute_seasonal_shocks(
    x, phi, theta, seasonal_phi, seasonal_theta, season: int, horizon: int = 0
) -> tuple:
    """Return the shocks and forecast means of the multiplicative seasonal model, using zero initial conditions."""
    values = [0.0] * (season + 1)
    shocks = [0.0] * (season + 1)
    for value in [*x, *[None] * horizon]:
        expected = (
            phi * values[-1]
            + seasonal_phi * (values[-season] - phi * values[-season - 1])
            + theta * shocks[-1]
            + seasonal_theta * (shocks[-season] + theta * shocks[-season - 1])
        )
        values.append(expected if value is None else value)
        shocks.append(values[-1] - expected)
    return np.array(shocks[season + 1 :][: len(x)]), np.array(
        values[season + 1 + len(x) :]
    )


def simulate_arma(ar, ma, n: int, seed: int, scale: float = 0.01) -> np.ndarray:
    """Simulate a seeded ARMA series, discarding the burn-in period."""
    total = n + 500
    shocks = np.random.default_rng(seed).normal(0, scale, total)
    x = np.zeros(total)
    for t in range(max(len(ar), len(ma)), total):
        x[t] = (
            shocks[t]
            + np.dot(ar, x[t - len(ar) : t][::-1])
            + np.dot(ma, shocks[t - len(ma) : t][::-1])
        )
    return x[-n:]
