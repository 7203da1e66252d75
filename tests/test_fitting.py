"""Test fitted models against brute-force search and recomputation, since they have no exact expected values."""

from itertools import product

import numpy as np
import pytest
from pytest import approx

from barcast.operators.fitting import fit_sarima, train_models
from barcast.operators.forecasting import (
    forecast_from_state,
    forecast_returns,
    price_interval,
)
from barcast.operators.series import calendar_returns
from barcast.queries import intraday, models
from barcast.queries.closes_sql import TRAINING_RETURNS
from barcast.queries.intraday_sql import INTRADAY_TO_DAILY_BARS
from barcast.queries.steps_sql import LAST_OBSERVATION
from tests import brute_force
from tests.support import (
    RUN_TIME,
    assert_best_fit,
    assert_same_rows,
    make_close_rows,
    make_closes_df,
    is_fittable,
    collect_rows,
)


@pytest.fixture(scope="module")
def histories(tables):
    sql = f"""SELECT pair, list(log_return ORDER BY date) AS x, list(date ORDER BY date) AS dates
              FROM ({TRAINING_RETURNS}) GROUP BY pair"""
    return {row["pair"]: (np.array(row["x"]), row["dates"]) for row in tables.rows(sql)}


def test_training_registers_best_fit_for_each_pair(spark, tables, histories):
    trained_models = collect_rows(models.train_sarima_models(spark, tables.path))
    last_dates = {
        row["pair"]: row["last_date"] for row in tables.rows(LAST_OBSERVATION)
    }
    latest_versions = {
        row["pair"]: row["version"]
        for row in tables.rows("SELECT * FROM model_versions ORDER BY version")
    }
    assert sorted(row["pair"] for row in trained_models) == sorted(last_dates)
    assert {row["status"] for row in trained_models} == {"ok", "unfit"}
    for row in trained_models:
        x = histories.get(row["pair"], [np.zeros(0)])[0]
        assert (row["version"], row["n_returns"]) == (
            latest_versions.get(row["pair"], 0) + 1,
            len(x),
        )
        assert (row["train_end"], row["trained_at"]) == (
            last_dates[row["pair"]],
            RUN_TIME,
        )
        assert (row["status"] == "ok") == is_fittable(x)
        if is_fittable(x):
            assert_best_fit(row, x)
        else:
            assert {
                row[name]
                for name in (
                    "phi",
                    "theta",
                    "sigma2",
                    "next_mean",
                    "next_var",
                    "loglik",
                )
            } == {None}


def test_holdout_fits_on_train_set_and_scores_both_models_on_test_set(
    spark, tables, histories
):
    scores = collect_rows(models.holdout_model_selection(spark, tables.path))
    expected = [pair for pair, (x, _) in histories.items() if is_fittable(x[:-180])]
    assert expected and sorted(row["pair"] for row in scores) == sorted(expected)
    for row in scores:
        train, test = np.split(histories[row["pair"]][0], [-180])
        assert_best_fit(row, train)
        assert row["n_train"] == len(train)
        for model, errors in (
            ("sarima", test - row["next_mean"] * row["phi"] ** np.arange(180)),
            ("naive", test),
        ):
            assert row[f"{model}_mae"] == approx(np.abs(errors).mean(), rel=1e-9)
            assert row[f"{model}_rmse"] == approx(np.sqrt((errors**2).mean()), rel=1e-9)
        assert row["winner"] == (
            "SARIMA" if row["sarima_mae"] < row["naive_mae"] else "NAIVE"
        )


def test_walk_forward_refits_before_every_fold(spark, tables, histories):
    scores = collect_rows(models.walk_forward_backtest(spark, tables.path))
    fold_starts = {
        (pair, fold): len(x) - 210 + 30 * fold
        for pair, (x, _) in histories.items()
        for fold in range(1, 7)
    }
    expected = [
        key
        for key, n in fold_starts.items()
        if fold_starts[key[0], 1] >= 0 and is_fittable(histories[key[0]][0][:n])
    ]
    assert sorted((row["pair"], row["fold"]) for row in scores) == sorted(expected)
    for row in scores:
        (x, dates), n = histories[row["pair"]], fold_starts[row["pair"], row["fold"]]
        assert_best_fit(row, x[:n])
        predictions = brute_force.compute_innovations(
            x[: n + 30], row["phi"], row["theta"]
        )["fitted"][n:]
        assert (row["n_train"], row["test_start"], row["test_end"]) == (
            n,
            dates[n],
            dates[n + 29],
        )
        assert row["sarima_mae"] == approx(
            np.abs(x[n : n + 30] - predictions).mean(), rel=1e-9
        )
        assert row["naive_mae"] == approx(np.abs(x[n : n + 30]).mean(), rel=1e-9)


def is_stable(lag_coefficients) -> bool:
    return bool(np.all(np.abs(np.roots([1.0, *lag_coefficients])) < 1))


def test_order_selection_fits_are_no_worse_than_nested_orders_or_grid_search(
    spark, tables, histories
):
    fits = collect_rows(models.arma_order_selection(spark, tables.path))
    pairs = [pair for pair, (x, _) in histories.items() if is_fittable(x, 30)]
    assert sorted((row["pair"], row["p"], row["q"]) for row in fits) == sorted(
        product(pairs, range(3), range(3))
    )
    for row in fits:
        x, p, q = histories[row["pair"]][0], row["p"], row["q"]
        pair_fits = [fit for fit in fits if fit["pair"] == row["pair"]]
        assert (len(row["ar"]), len(row["ma"]), row["n_returns"]) == (p, q, len(x))
        assert is_stable(-np.array(row["ar"])) and is_stable(row["ma"])
        assert row["aic"] == approx(2 * (p + q + 1) - 2 * row["loglik"])
        assert row["chosen"] == (
            row
            is min(
                pair_fits, key=lambda fit: (fit["aic"], fit["p"] + fit["q"], fit["p"])
            )
        )
        assert all(
            row["loglik"] >= fit["loglik"] - 1e-6
            for fit in pair_fits
            if fit["p"] <= p and fit["q"] <= q
        )
        # Only check short series: the dense solver is O(n^3), and the grid search calls it hundreds of times.
        if len(x) <= 400:
            expected = brute_force.solve_dense_gaussian(x, row["ar"], row["ma"])
            assert (row["loglik"], row["sigma2"]) == approx(
                (expected.loglik, expected.sigma2), rel=1e-8
            )
        if len(x) <= 60:
            grid = [
                np.split(point, [p])
                for point in map(
                    np.array, product([-0.6, -0.3, 0, 0.3, 0.6], repeat=p + q)
                )
            ]
            stable_points = [
                (ar, ma) for ar, ma in grid if is_stable(-ar) and is_stable(ma)
            ]
            assert (
                row["loglik"]
                >= max(
                    brute_force.solve_dense_gaussian(x, *point).loglik
                    for point in stable_points
                )
                - 1e-5
            )


def test_best_order_forecast_matches_dense_gaussian(spark, tables, histories):
    steps = collect_rows(models.best_order_forecast(spark, tables.path).orderBy("step"))
    selected_models = collect_rows(
        models.arma_order_selection(spark, tables.path).filter("chosen")
    )
    assert len(steps) == 14 * len(selected_models)
    for model in selected_models:
        pair_steps = [step for step in steps if step["pair"] == model["pair"]]
        expected = brute_force.solve_dense_gaussian(
            histories[model["pair"]][0], model["ar"], model["ma"], horizon=14
        )
        assert [step["mean"] for step in pair_steps] == approx(expected.means, rel=1e-6)
        assert [step["upper"] - step["mean"] for step in pair_steps] == approx(
            1.2815515655 * np.sqrt(expected.variances)
        )


def test_symbol_forecasts_use_daily_closes(spark, market):
    actual = collect_rows(
        intraday.symbol_daily_forecasts(spark, market.path).withColumnRenamed(
            "symbol", "pair"
        )
    )
    daily_bars = market.rows(
        f"SELECT symbol, date, close FROM ({INTRADAY_TO_DAILY_BARS})"
    )
    closes = make_closes_df(spark, (tuple(row.values()) for row in daily_bars))
    assert actual
    assert_same_rows(actual, price_interval(train_models(closes), closes))


def make_returns_df(spark, x):
    return calendar_returns(make_closes_df(spark, make_close_rows("A_B", x)))


def test_known_coefficients_are_recovered(spark):
    true_params = {"A_B": (0.6, 0.3), "C_D": (-0.5, -0.2)}
    rows = [
        row
        for pair, (phi, theta) in true_params.items()
        for row in make_close_rows(
            pair, brute_force.simulate_arma([phi], [theta], 1600, 7)
        )
    ]
    for row in collect_rows(train_models(make_closes_df(spark, rows))):
        assert (row["phi"], row["theta"]) == approx(true_params[row["pair"]], abs=0.08)
        assert row["sigma2"] == approx(1e-4, rel=0.1)


def test_weekly_seasonality_is_recovered(spark):
    ar = [0.5, 0, 0, 0, 0, 0, 0.4, -0.2]
    fit = fit_sarima(
        make_returns_df(spark, brute_force.simulate_arma(ar, [], 3000, seed=3)),
        (1, 0, 0),
        (1, 0, 0, 7),
    ).first()
    assert fit.ar == approx(ar, abs=0.05)


@pytest.mark.parametrize(
    "orders", [((0, 0, 0),), ((1, 0, 1),), ((3, 0, 2),), ((1, 0, 1), (1, 0, 1, 5))]
)
def test_forecasts_match_dense_gaussian_for_any_order(spark, orders):
    x = brute_force.simulate_arma([0.5], [0.8], 30, seed=5)
    steps = (
        forecast_from_state(fit_sarima(make_returns_df(spark, x), *orders), horizon=9)
        .orderBy("step")
        .collect()
    )
    expected = brute_force.solve_dense_gaussian(x, steps[0].ar, steps[0].ma, horizon=9)
    assert [step.mean for step in steps] == approx(expected.means, rel=1e-7)
    assert [step.se for step in steps] == approx(np.sqrt(expected.variances), rel=1e-7)


def test_forecast_from_stored_estimates_matches_full_state_forecast(spark):
    model = fit_sarima(
        make_returns_df(spark, brute_force.simulate_arma([0.5], [0.3], 60, seed=2))
    )
    columns = ("step", "mean", "se")
    assert_same_rows(
        forecast_returns(model).select(*columns),
        forecast_from_state(model).select(*columns),
    )


@pytest.mark.parametrize(
    "orders",
    [((1, 1, 1),), ((-1, 0, 0),), ((1, 0, 1), (0, 1, 0, 5)), ((1, 0, 1), (1, 0, 0, 0))],
)
def test_unsupported_orders_raise(spark, orders):
    with pytest.raises(ValueError):
        fit_sarima(make_returns_df(spark, [0.1]), *orders)
