"""Test the numerical fitting routines against dense linear algebra and loop-based reference implementations."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from barcast.estimation import arma, likelihood, seasonal, similarity
from barcast.estimation.search import BOUND, maximize
from tests import brute_force

DEGENERATE_SERIES = {
    "constant": np.full(400, 0.01),
    "alternating": np.resize([0.01, -0.01], 401),
    "first only": np.eye(1, 90)[0],
    "last only": np.eye(1, 90, 89)[0],
    "spike and back": np.concatenate([np.zeros(50), [2.3, -2.3], np.zeros(50)]),
    "tiny": brute_force.simulate_arma([0.4], [], 100, seed=1, scale=1e-15),
    "trend": np.linspace(0, 1, 300),
}
ALL_ORDERS = [arma.Order(p, q) for p in range(3) for q in range(3)]


@pytest.mark.parametrize("n", [1, 2, 3, 40])
@pytest.mark.parametrize(
    "ar, ma",
    [
        ([], []),
        ([0.5], [0.3]),
        ([0.99], [-0.99]),
        ([0.5, -0.3], [0.4, 0.5]),
        ([], [0.3, 0.9]),
        ([0.2, 0.1, 0.3], [-0.8]),
    ],
)
def test_likelihood_matches_dense_gaussian(ar, ma, n):
    x = brute_force.simulate_arma([], [], n, seed=n)
    actual = likelihood.evaluate(
        likelihood.prepare_sample([x]), np.array([[[ar]]]), np.array([[[ma]]])
    )
    expected = brute_force.solve_dense_gaussian(x, ar, ma)
    assert actual.loglik.item() == approx(expected.loglik, rel=1e-10)
    assert actual.sigma2.item() == approx(expected.sigma2, rel=1e-10)
    assert actual.state.flat[0] == approx(expected.means[0], rel=1e-9)
    assert actual.sigma2.item() + actual.state_cov.flat[0] == approx(
        expected.variances[0], rel=1e-10
    )


def assert_best_arma(x: np.ndarray) -> None:
    ((fit,),) = arma.fit_models([x], [arma.Order(1, 1)])
    coefficients = (*fit["ar"], *fit["ma"])
    candidates = np.vstack(
        [
            list(product(arma.FINE_GRID, repeat=2)),
            brute_force.get_neighbours(coefficients),
        ]
    )
    assert fit["sigma2"] == approx(
        brute_force.compute_innovations(x, *coefficients)["sigma2"], rel=1e-8, abs=0
    )
    assert (
        fit["loglik"]
        >= brute_force.compute_innovations(x, *candidates.T)["loglik"].max() - 1e-4
    )


@pytest.mark.parametrize("name", DEGENERATE_SERIES)
def test_fit_maximizes_likelihood_on_degenerate_series(name):
    assert_best_arma(DEGENERATE_SERIES[name])


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(-300, 300), min_size=10, max_size=60).filter(any))
def test_fit_maximizes_likelihood_over_grid_and_neighbours(returns_bps):
    assert_best_arma(np.array(returns_bps) / 1e4)


@pytest.mark.parametrize("name", DEGENERATE_SERIES)
def test_all_orders_report_exact_likelihood_on_degenerate_series(name):
    for fit in arma.fit_models([DEGENERATE_SERIES[name]], ALL_ORDERS)[0]:
        expected = brute_force.solve_dense_gaussian(
            DEGENERATE_SERIES[name], fit["ar"], fit["ma"]
        )
        assert fit["loglik"] == approx(expected.loglik, abs=1e-3)


def test_batched_fits_match_individual_fits():
    series = [brute_force.simulate_arma([], [], n, seed=n) for n in (30, 200, 1500)]
    assert arma.fit_models(series, ALL_ORDERS) == [
        arma.fit_models([x], ALL_ORDERS)[0] for x in series
    ]


def test_search_finds_interior_and_boundary_maxima():
    peaks = np.array([[0.3, -0.7], [5.0, 0.1]])
    actual = maximize(
        lambda rows, points: -100 * ((points - peaks[rows, None]) ** 2).sum(axis=-1),
        np.zeros((2, 2)),
    )
    assert actual == approx(np.array([[0.3, -0.7], [BOUND, 0.1]]), abs=1e-4)


@pytest.mark.parametrize("name", DEGENERATE_SERIES)
def test_seasonal_fit_minimizes_mse_on_degenerate_series(name):
    x = DEGENERATE_SERIES[name]
    fit = seasonal.fit_seasonal_model(
        seasonal.History(len(x), x, None), seasonal.ModelSpec(1, 1, 1, 0, 1, 26)
    )
    grid = product(arma.COARSE_GRID, repeat=4)
    candidates = np.vstack(
        [fit.coefficients, brute_force.get_neighbours(fit.coefficients), *grid]
    )
    mse = (
        brute_force.compute_seasonal_shocks(x, *candidates.T, season=26)[0] ** 2
    ).mean(axis=0)
    assert fit.sigma2 == approx(mse[0], rel=1e-9, abs=0)
    assert fit.sigma2 <= mse.min() * (1 + 1e-6)


def test_correlation_uses_overlapping_days_and_is_nan_for_constant_series():
    vectors = np.array(
        [[1, 2, 4, np.nan, 50], [2, 4, 9, -70, np.nan], [0.1, 0.1, 0.1, 5, np.nan]]
    )
    counts, correlations = similarity.correlate(
        vectors, np.array([0, 0]), np.array([1, 2])
    )
    assert counts.tolist() == [3, 3]
    assert correlations == approx(
        [np.corrcoef([1, 2, 4], [2, 4, 9])[0, 1], np.nan], nan_ok=True
    )
