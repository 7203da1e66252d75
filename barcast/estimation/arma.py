"""Batched maximum-likelihood ARMA estimation: a grid search for starting values, then local optimization.

Each factor of a model is parametrised by its partial autocorrelations (Barndorff-Nielsen and Schou, 1973), which
reduces stationarity and invertibility to box constraints on the parameters.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from barcast.estimation.likelihood import Sample, evaluate, prepare_sample
from barcast.estimation.search import BOUND, maximize

# Starting coefficients: the fine grid is used when p and q are both at most 1, the coarse grid otherwise.
FINE_GRID = np.arange(-9, 10) / 10
COARSE_GRID = np.array([-0.6, -0.3, 0.0, 0.3, 0.6])

# Grid points within this tolerance of the best log-likelihood are treated as ties.
TIE_TOLERANCE = 1e-6

_MATRIX_CELLS_PER_BATCH = 128


class Order(NamedTuple):
    """Non-seasonal and seasonal AR and MA orders, and the seasonal period."""

    p: int
    q: int
    seasonal_p: int = 0
    seasonal_q: int = 0
    season: int = 0


def fit_models(
    series: Sequence[np.ndarray], orders: Sequence[Order], refine: bool = True
) -> list[list[dict]]:
    """Fit every order to each series. A refined fit is at least as good as those of earlier, nested orders."""
    state_dim = max(
        max(o.p + o.seasonal_p * o.season, o.q + o.seasonal_q * o.season, 1)
        for o in orders
    )
    batch_size = max(_MATRIX_CELLS_PER_BATCH // state_dim**2, 1)
    fits = []
    for offset in range(0, len(series), batch_size):
        sample, fitted_params = prepare_sample(series[offset : offset + batch_size]), {}
        for order in orders:
            start = _best_grid_point(sample, order)
            fitted_params[order] = (
                _refine_params(sample, order, start, fitted_params) if refine else start
            )
        fits.extend(
            map(
                list,
                zip(
                    *(
                        _summarize_fits(sample, order, fitted_params[order])
                        for order in orders
                    )
                ),
            )
        )
    return fits


def _best_grid_point(sample: Sample, order: Order) -> np.ndarray:
    """Return the grid point with the highest log-likelihood for each series.

    Ties, e.g. where phi and theta cancel, are broken by the smallest L1 norm, then by the lowest coefficients.
    """
    grid = FINE_GRID if max(order.p, order.q) <= 1 else COARSE_GRID
    ar = _grid_partials(grid, order.p)
    ma = 0.0 - _grid_partials(-grid, order.q)
    scores = evaluate(
        sample, _pacf_to_ar(ar)[None, :, None], -_pacf_to_ar(-ma)[None, None]
    ).loglik
    points = np.hstack([np.repeat(ar, len(ma), axis=0), np.tile(ma, (len(ar), 1))])
    tie_break_order = np.argsort(np.abs(points).sum(axis=1).round(9), kind="stable")
    scores = scores.reshape(len(scores), -1)[:, tie_break_order]
    best_idx = tie_break_order[
        np.argmax(scores >= scores.max(axis=1, keepdims=True) - TIE_TOLERANCE, axis=1)
    ]
    return _embed_params(points[best_idx], Order(order.p, order.q), order)


def _grid_partials(grid: np.ndarray, n_terms: int) -> np.ndarray:
    """Return the PACFs of stationary factors with the first two coefficients on the grid and the rest zero."""
    if n_terms < 2:
        return grid[:, None] if n_terms else np.zeros((1, 0))
    pacf = np.array(
        [
            (phi1 / (1 - phi2), phi2, *[0.0] * (n_terms - 2))
            for phi1 in grid
            for phi2 in grid
        ]
    )
    return pacf[np.abs(pacf[:, 0]) <= BOUND]


def _refine_params(
    sample: Sample,
    order: Order,
    start: np.ndarray,
    fitted_params: dict[Order, np.ndarray],
) -> np.ndarray:
    def loglik(rows: np.ndarray, params: np.ndarray) -> np.ndarray:
        return evaluate(
            sample.take(rows), *_params_to_coefficients(params[:, None], order)
        ).loglik[:, 0]

    nested_orders = [
        o
        for o in fitted_params
        if np.less_equal(o, order).all() and o.season in (0, order.season)
    ]
    starts = np.stack(
        [start, *(_embed_params(fitted_params[o], o, order) for o in nested_orders)],
        axis=1,
    )
    rows = np.arange(len(starts))
    return maximize(loglik, starts[rows, loglik(rows, starts).argmax(axis=1)])


def _split_factors(params: np.ndarray, order: Order) -> list[np.ndarray]:
    return np.split(params, np.cumsum(order[:3]), axis=-1)


def _embed_params(
    params: np.ndarray, source_order: Order, target_order: Order
) -> np.ndarray:
    """Zero-pad the parameters to express the same models at a higher order."""
    factors = zip(_split_factors(params, source_order), target_order)
    return np.hstack(
        [
            np.pad(factor, ((0, 0), (0, n_terms - factor.shape[1])))
            for factor, n_terms in factors
        ]
    )


def _pacf_to_ar(pacf: np.ndarray) -> np.ndarray:
    """Convert partial autocorrelations to autoregressive coefficients (Durbin-Levinson)."""
    coefficients = pacf.copy()
    for k in range(1, pacf.shape[-1]):
        coefficients[..., :k] -= pacf[..., k, None] * coefficients[..., k - 1 :: -1]
    return coefficients


def _multiply_lag_polynomials(
    nonseasonal: np.ndarray, seasonal: np.ndarray, period: int
) -> np.ndarray:
    """Return the coefficients of the product of a non-seasonal and a seasonal AR polynomial."""
    n_terms = nonseasonal.shape[-1]
    product = np.concatenate(
        [nonseasonal, np.zeros((*nonseasonal.shape[:-1], seasonal.shape[-1] * period))],
        axis=-1,
    )
    for index in range(seasonal.shape[-1]):
        lag = (index + 1) * period
        product[..., lag - 1] += seasonal[..., index]
        product[..., lag : lag + n_terms] -= seasonal[..., index, None] * nonseasonal
    return product


def _params_to_coefficients(
    params: np.ndarray, order: Order
) -> tuple[np.ndarray, np.ndarray]:
    ar, ma, seasonal_ar, seasonal_ma = _split_factors(params, order)
    return (
        _multiply_lag_polynomials(
            _pacf_to_ar(ar), _pacf_to_ar(seasonal_ar), order.season
        ),
        0.0
        - _multiply_lag_polynomials(
            _pacf_to_ar(-ma), _pacf_to_ar(-seasonal_ma), order.season
        ),
    )


def _summarize_fits(sample: Sample, order: Order, params: np.ndarray) -> list[dict]:
    ar, ma = _params_to_coefficients(params[:, None, None], order)
    fields = {"ar": ar, "ma": ma, **evaluate(sample, ar, ma, careful=True)._asdict()}
    return [
        dict(zip(fields, row))
        for row in zip(*(values[:, 0, 0].tolist() for values in fields.values()))
    ]


def standardized_residuals(
    returns: np.ndarray, phi: float, theta: float, sigma2: float
) -> np.ndarray:
    """Return the standardized one-step forecast errors of an ARMA(1,1) model with stationary initialization."""
    mean = 0.0
    ratio = (1 + 2 * phi * theta + theta * theta) / (1 - phi * phi)
    means, ratios = [], []
    for value in returns.tolist():
        means.append(mean)
        ratios.append(ratio)
        mean = phi * value + theta * (value - mean) / ratio
        ratio = 1 + theta * theta - theta * theta / ratio
    return (returns - means) / np.sqrt(sigma2 * np.array(ratios))
