from datetime import datetime, timedelta
from itertools import product

import numpy as np
import pytest
from pytest import approx

from barcast.operators import seasonal
from barcast.queries import intraday
from barcast.queries.intraday_sql import SESSION_RETURNS
from tests import brute_force
from tests.support import collect_rows

COEFFICIENTS = ("phi", "theta", "seasonal_phi", "seasonal_theta")


@pytest.fixture(scope="module")
def histories(tables):
    sql = f"""SELECT symbol, list(log_return ORDER BY bar_time) AS x, list(ln(close) ORDER BY bar_time) AS levels,
                     max(bar_time) AS last_time
              FROM ({SESSION_RETURNS}) GROUP BY symbol"""
    return {row["symbol"]: row for row in tables.rows(sql)}


def make_session_steps_df(spark, log_prices: dict):
    start = datetime(2025, 1, 6, 9, 30)
    rows = [
        (
            symbol,
            (start + timedelta(days=index // 26, minutes=15 * (index % 26))),
            float(np.exp(level)),
        )
        for symbol, levels in log_prices.items()
        for index, level in enumerate(levels)
    ]
    return seasonal.session_steps(
        spark.createDataFrame(
            rows, "symbol string, bar_time timestamp_ntz, close double"
        )
    )


def assert_best_seasonal_fit(row: dict, returns, season: int) -> None:
    coefficients = [row[name] for name in COEFFICIENTS]
    residuals, means = brute_force.compute_seasonal_shocks(
        returns, *coefficients, season, horizon=season
    )
    candidates = np.vstack(
        [
            brute_force.get_neighbours(coefficients),
            *product([-0.6, -0.3, 0, 0.3, 0.6], repeat=4),
        ]
    )
    assert row["n_returns"] == len(returns) and np.abs(coefficients).max() < 1
    assert row["sigma2"] == approx((residuals**2).mean(), rel=1e-9)
    assert row["forecast"] == approx(means, rel=1e-7)
    assert (
        row["sigma2"]
        <= (brute_force.compute_seasonal_shocks(returns, *candidates.T, season)[0] ** 2)
        .mean(axis=0)
        .min()
        * 1.000001
    )


def test_seasonal_models_outperform_grid_and_neighbouring_coefficients(
    spark, tables, histories
):
    models = collect_rows(intraday.seasonal_intraday_models(spark, tables.path))
    expected = [
        symbol
        for symbol, history in histories.items()
        if len(history["x"]) >= 78 and any(history["x"])
    ]
    assert expected and sorted(row["symbol"] for row in models) == sorted(expected)
    for row in models:
        assert_best_seasonal_fit(row, histories[row["symbol"]]["x"], season=26)


def test_multi_block_fit_matches_full_history_fit(spark):
    returns = brute_force.simulate_arma([0.5, 0, 0, 0.4, -0.2], [0.2], 21_000, seed=4)
    steps_df = make_session_steps_df(
        spark,
        {"LONG": np.cumsum([0, *returns]), "SHORT": np.cumsum([0, *returns[:200]])},
    )
    models = {
        row["symbol"]: row
        for row in collect_rows(
            seasonal.fit_seasonal_models(steps_df, season=4, block_length=10_240)
        )
    }
    assert_best_seasonal_fit(models["LONG"], returns, season=4)
    assert_best_seasonal_fit(models["SHORT"], returns[:200], season=4)


def test_block_length_scales_with_season_and_shorter_blocks_are_rejected(spark):
    assert [seasonal.block_length_for(season) for season in (26, 390)] == [2**16, 2**20]
    with pytest.raises(ValueError, match="at least"):
        seasonal.fit_seasonal_models(
            make_session_steps_df(spark, {"A": [0.0]}), season=390, block_length=2**16
        )


def test_next_session_forecast_matches_reported_model(spark, tables, histories):
    rows = collect_rows(
        intraday.auto_seasonal_forecast(spark, tables.path).orderBy("step")
    )
    single_bar_symbols = {
        row["symbol"] for row in rows if row["status"] == "single_bar"
    }
    assert sorted((row["symbol"], row["step"]) for row in rows) == sorted(
        product([*histories, *single_bar_symbols], range(1, 27))
    )
    for symbol, history in histories.items():
        steps, levels = [row for row in rows if row["symbol"] == symbol], np.array(
            history["levels"]
        )
        model, is_differenced = steps[0], steps[0]["arima_order"][1] == 1
        values = history["x"] if is_differenced else levels - levels.mean()
        coefficients = [model[name] for name in COEFFICIENTS]
        season = model["seasonal_order"][3] or 1
        residuals, means = brute_force.compute_seasonal_shocks(
            values, *coefficients, season, horizon=26
        )
        expected = (
            levels[-1] + np.cumsum(means) if is_differenced else levels.mean() + means
        )
        assert [step["median"] for step in steps] == approx(np.exp(expected), rel=1e-9)
        assert np.log(model["upper"] / model["median"]) == approx(
            1.2815515655 * np.sqrt((residuals**2).mean())
        )
        assert all(step["lower"] <= step["median"] <= step["upper"] for step in steps)
        assert (
            model["bar_time"] > history["last_time"] and model["bar_time"].weekday() < 5
        )
        assert [f"{steps[index]['bar_time']:%H:%M}" for index in (0, -1)] == [
            "09:30",
            "15:45",
        ]


def test_order_search_recovers_structure_and_outperforms_naive_forecast_on_holdout(
    spark,
):
    n_bars = 26 * 41
    pattern = np.resize(np.random.default_rng(0).normal(0, 0.004, 26), n_bars)
    log_prices = {
        "SEASONAL": np.cumsum(
            pattern + brute_force.simulate_arma([], [], n_bars, seed=1, scale=0.0005)
        ),
        "REVERTING": brute_force.simulate_arma([0.7], [], n_bars, seed=2),
        "WALK": np.cumsum(brute_force.simulate_arma([], [], n_bars, seed=3)),
        "FLAT": np.zeros(n_bars),
    }
    forecast_df = seasonal.forecast_next_session(
        make_session_steps_df(
            spark, {symbol: levels[:-26] for symbol, levels in log_prices.items()}
        )
    )
    rows = collect_rows(forecast_df.orderBy("step"))
    orders = {
        row["symbol"]: (row["arima_order"], row["seasonal_order"]) for row in rows
    }
    assert orders["REVERTING"] == ([1, 0, 0], [0, 0, 0, 0])
    assert orders["WALK"] == orders["FLAT"] == ([0, 1, 0], [0, 0, 0, 0])
    assert orders["SEASONAL"][1][3] == 26
    holdout = log_prices["SEASONAL"][-26:]
    predicted = np.log([r["median"] for r in rows if r["symbol"] == "SEASONAL"])
    assert (
        np.abs(holdout - predicted).mean()
        < 0.5 * np.abs(holdout - log_prices["SEASONAL"][-27]).mean()
    )


def test_order_search_evaluates_identifiable_candidates_per_symbol(spark):
    zigzag = np.cumsum(
        np.resize([0.01, 0.02, -0.01, 0.0], 40)
        + brute_force.simulate_arma([], [], 40, seed=5, scale=0.0005)
    )
    log_prices = {
        "ZIGZAG": zigzag,
        "THREE": [0.0, 0.1, 0.3],
        "FLAT": np.zeros(30),
        "LONE": [0.5],
    }
    rows = collect_rows(
        seasonal.forecast_next_session(make_session_steps_df(spark, log_prices)).filter(
            "step = 26"
        )
    )
    forecasts = {row["symbol"]: row for row in rows}
    assert {
        symbol: (row["status"], row["candidates"]) for symbol, row in forecasts.items()
    } == {
        "ZIGZAG": ("ok", 16),
        "THREE": ("too_short", 1),
        "FLAT": ("constant", 1),
        "LONE": ("single_bar", 0),
    }
    assert forecasts["ZIGZAG"]["seasonal_order"][3] == 4
    assert (forecasts["LONE"]["median"], forecasts["LONE"]["upper"]) == (
        approx(np.exp(0.5)),
        None,
    )
