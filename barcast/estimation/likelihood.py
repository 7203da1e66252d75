"""Exact Gaussian likelihood of zero-mean ARMA models, vectorized over series and coefficients.

The innovations are linear in the data and in the unknown initial state, which can be integrated out
(Ljung and Box, 1979, Biometrika 66). The data then enters only through four power series in the transition
matrix of the moving-average part, so each evaluation takes a few matrix products and no loop over time.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Series are padded to a multiple of this length, so that a fit does not depend on the other series in its batch.
PADDING = 2048
_STRIDE = 64


class Sample(NamedTuple):
    """Per-series length, sum of squares and coefficients of the four power series."""

    length: np.ndarray
    squares: np.ndarray
    terms: np.ndarray

    def take(self, rows: np.ndarray) -> "Sample":
        return (
            self
            if len(rows) == len(self.length)
            else Sample(*(field[rows] for field in self))
        )


class Evaluation(NamedTuple):
    """Concentrated log-likelihood, estimated innovation variance, and mean and covariance of the final state."""

    loglik: np.ndarray
    sigma2: np.ndarray
    state: np.ndarray
    state_cov: np.ndarray


def prepare_sample(series: Sequence[np.ndarray]) -> Sample:
    """Prepare a batch of series for ``evaluate``."""
    lengths = np.array([len(values) for values in series])
    terms = np.zeros((len(series), 4, (lengths.max() // PADDING + 1) * PADDING))
    for row, values in zip(terms, series):
        n = len(values)
        row[0, : n - 1] = np.fft.irfft(
            np.abs(np.fft.rfft(values, 2 << n.bit_length())) ** 2
        )[1:n]
        row[1, :n], row[2, :n], row[3, n] = values[::-1], values, 1.0
    return Sample(lengths, np.array([values @ values for values in series]), terms)


def evaluate(
    sample: Sample, ar: np.ndarray, ma: np.ndarray, careful: bool = False
) -> Evaluation:
    """Evaluate stationary, invertible models ``x[t] = sum(ar[i]*x[t-i]) + e[t] + sum(ma[j]*e[t-j])``.

    ``ar`` and ``ma`` have the axes (series, candidate, candidate, lag), of which the first three broadcast. The closed
    form loses precision on an almost perfectly predictable series. This is harmless during optimization, but final
    results should be evaluated with ``careful=True``, which sums the squared residuals explicitly.
    """
    state_dim = max(ar.shape[-1], ma.shape[-1], 1)
    ar, ma = (
        np.concatenate([c, np.zeros((*c.shape[:-1], state_dim - c.shape[-1]))], axis=-1)
        for c in (ar, ma)
    )
    ar_insample, ar_presample, ar_precision = _lag_matrices(-ar)
    ma_insample, ma_presample, ma_precision = _lag_matrices(ma)
    e1 = np.eye(state_dim, 1)
    gain = (ar + ma)[..., None]
    transition = np.eye(state_dim, k=1) - ma[..., None] * e1.T
    lagged, backward, forward, decay = _power_series(sample.terms, transition)
    gramian = np.linalg.inv(ma_precision)
    n_obs = sample.length[:, None, None]
    sum_squares = sample.squares[:, None, None, None, None]

    # Residual sum of squares given a zero initial state: the infinite-horizon sum minus the post-sample tail.
    response = e1 - transition.mT @ gramian @ gain
    state = backward @ gain
    cond_rss = (
        sum_squares * (1 + gain.mT @ gramian @ gain)
        - 2 * response.mT @ lagged @ gain
        - state.mT @ gramian @ state
    )

    # Compute the posterior of the initial state and subtract the sum of squares it explains.
    loading = ar_insample @ ma_presample - ma_insample @ ar_presample
    info_vector = loading.mT @ (forward.mT @ response + decay.mT @ gramian @ state)
    precision = (
        ar_precision + loading.mT @ (gramian - decay.mT @ gramian @ decay) @ loading
    )
    covariance = np.linalg.inv(precision)
    final_loading = decay @ loading
    initial_state = covariance @ info_vector
    rss = cond_rss - info_vector.mT @ initial_state
    if careful:
        rss = _residual_cross_products(
            sample, transition, gain, loading @ initial_state
        )
        rss += initial_state.mT @ ar_precision @ initial_state

    sigma2 = rss[..., 0, 0] / n_obs
    log_determinant = (
        np.linalg.slogdet(precision)[1] - np.linalg.slogdet(ar_precision)[1]
    )
    loglik = (
        -n_obs / 2 * (np.log(2 * np.pi * np.where(sigma2 > 0, sigma2, np.inf)) + 1)
        - log_determinant / 2
    )
    state_cov = sigma2[..., None, None] * (
        final_loading @ covariance @ final_loading.mT
    )
    return Evaluation(
        loglik, sigma2, (state + final_loading @ initial_state)[..., 0], state_cov
    )


def _residual_cross_products(
    sample: Sample, transition: np.ndarray, gain: np.ndarray, start: np.ndarray
) -> np.ndarray:
    values = sample.terms[:, None, None, 2, :, None]
    n_padded = values.shape[-2]
    state_effects = _matrix_powers(transition, n_padded)[0][
        ..., :: transition.shape[-1], :
    ]
    spectrum = np.fft.rfft(values, 2 * n_padded, axis=-2) * np.fft.rfft(
        state_effects @ gain, 2 * n_padded, axis=-2
    )
    residuals = values - state_effects @ start
    residuals[..., 1:, :] -= np.fft.irfft(spectrum, axis=-2)[..., : n_padded - 1, :]
    residuals *= np.arange(n_padded)[:, None] < sample.length[:, None, None, None, None]
    return residuals.mT @ residuals


def _lag_matrices(coefs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the in-sample, presample and Schur-Cohn matrices of the lag polynomial ``1 + coefs[0]*B + ...``."""
    n_lags = coefs.shape[-1]
    polynomial = np.concatenate(
        [np.ones_like(coefs[..., :1]), coefs, np.zeros_like(coefs)], axis=-1
    )
    row, column = np.indices((n_lags, n_lags))
    insample = polynomial[..., row - column]
    presample = polynomial[..., row + column + 1]
    return insample, presample, insample.mT @ insample - presample.mT @ presample


def _matrix_powers(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first ``count`` matrix powers stacked vertically, and the matrix raised to the next power of two."""
    dim = matrix.shape[-1]
    powers = np.broadcast_to(np.eye(dim), matrix.shape)
    while powers.shape[-2] < count * dim:
        powers = np.concatenate([powers, powers @ matrix], axis=-2)
        matrix = matrix @ matrix
        # Flush tiny entries to zero before they become denormal numbers, which are very slow.
        matrix[np.abs(matrix) < 1e-30] = 0.0
    return powers[..., : count * dim, :], matrix


def _power_series(terms: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute ``sum(terms[j] * matrix^j)`` for each row of terms, summing within blocks and then across them."""
    n_series, n_rows, n_terms = terms.shape
    dim = matrix.shape[-1]
    inner, stride_power = _matrix_powers(matrix, _STRIDE)
    outer, _ = _matrix_powers(stride_power.mT, n_terms // _STRIDE)
    block_sums = terms.reshape(n_series, 1, 1, -1, _STRIDE) @ inner.reshape(
        *inner.shape[:-2], _STRIDE, dim * dim
    )
    return np.moveaxis(
        outer.mT[..., None, :, :]
        @ block_sums.reshape(*block_sums.shape[:-2], n_rows, -1, dim),
        -3,
        0,
    )
