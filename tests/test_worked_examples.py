"""Unit tests on small datasets with hand-calculated expected values."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from pytest import approx

from barcast.functions.metrics import mape
from barcast.operators import backtesting, forecasting, reporting, series
from barcast.operators.bars import clean_bars
from barcast.operators.features import daily_features, target_return
from barcast.operators.selection import select_best_model
from tests import brute_force
from tests.support import (
    NAN,
    RUN_TIME,
    make_close_rows,
    make_closes_df,
    day,
    raw_bar,
    make_raw_daily_df,
    collect_sorted_values,
)

# Eight (date, open, high, low, close) bars, with gaps for a weekend and a missing Wednesday.
BARS = [
    ("2024-01-02", 1.09, 1.11, 1.08, 1.10),
    ("2024-01-03", 1.10, 1.13, 1.09, 1.12),
    ("2024-01-04", 1.12, 1.13, 1.10, 1.11),
    ("2024-01-05", 1.11, 1.15, 1.11, 1.14),
    ("2024-01-08", 1.14, 1.16, 1.12, 1.13),
    ("2024-01-09", 1.13, 1.16, 1.13, 1.15),
    ("2024-01-11", 1.16, 1.16, 1.16, 1.16),
    ("2024-01-12", 1.16, 1.19, 1.15, 1.18),
]
RETURNS = [0.01, -0.02, 0.015, 0.005, -0.01, 0.02]


@pytest.fixture(scope="module")
def raw(spark):
    return make_raw_daily_df(
        spark,
        (
            raw_bar(date_str, close, open=open_, high=high, low=low)
            for date_str, open_, high, low, close in BARS
        ),
    )


@pytest.fixture(scope="module")
def closes(raw):
    return daily_features(raw).select("pair", "date", "close")


@pytest.fixture(scope="module")
def model(spark):
    state = brute_force.compute_innovations(RETURNS, 0.5, 0.3)
    assert (state["sigma2"], state["loglik"]) == approx((0.000465038401, 14.175782327))
    estimates = {
        name: float(state[name]) for name in ("sigma2", "next_mean", "next_var")
    }
    return spark.createDataFrame(
        [{"pair": "A_B", "version": 1, "phi": 0.5, "theta": 0.3, **estimates}]
    )


def test_daily_features(raw):
    columns = (
        F.day("date"),
        "prev_close",
        "log_return",
        "gap_days",
        "range",
        "body",
        "target_return_1d",
    )
    expected = [
        (3, 1.10, 0.018019, 1, 0.04, 0.02, -0.008969),
        (4, 1.12, -0.008969, 1, 0.03, -0.01, 0.026668),
        (5, 1.11, 0.026668, 1, 0.04, 0.03, -0.008811),
        (8, 1.14, -0.008811, 3, 0.04, -0.01, 0.017544),
        (9, 1.13, 0.017544, 1, 0.03, 0.02, 0.008658),
        (11, 1.15, 0.008658, 2, 0.00, 0.00, 0.017094),
    ]
    assert collect_sorted_values(daily_features(raw), *columns) == [
        approx(row, abs=1e-6) for row in expected
    ]


def test_keep_unlabelled_retains_latest_bar(raw):
    latest_row = (
        daily_features(raw, keep_unlabelled=True).orderBy(F.desc("date")).first()
    )
    assert (latest_row.close, latest_row.target_return_1d) == (1.18, None)


def test_target_return_two_bars_ahead(closes):
    labelled_rows = target_return(closes, ahead=2).orderBy("date").collect()
    expected = [0.026668, -0.008811, 0.017544, 0.008658, None, None]
    assert [row.target_return_2d for row in labelled_rows] == approx(expected, abs=1e-6)


def test_calendar_gaps_are_null_filled_and_excluded_from_returns(closes):
    calendar_df = series.reindex_to_calendar(closes)
    assert collect_sorted_values(series.series_counts(calendar_df), "rows") == [9]
    assert collect_sorted_values(
        calendar_df.filter("close is null"), F.day("date")
    ) == [6, 7, 10]
    assert collect_sorted_values(
        series.reindex_to_calendar(closes, last_days=5), F.day("date")
    ) == [7, 8, 9, 10, 11]
    assert collect_sorted_values(series.calendar_returns(closes), F.day("date")) == [
        4,
        5,
        9,
    ]


def test_naive_backtest(closes):
    scores = (
        backtesting.naive_backtest(closes)
        .select("mae", "rmse", "mape", "observations")
        .first()
    )
    assert tuple(scores) == approx((0.02, 0.021602, 0.017572, 3), abs=1e-6)


def test_naive_forecast_starts_from_last_labelled_bar(closes):
    forecast_df = reporting.date_forecasts(forecasting.naive_forecast(closes), closes)
    expected = [(date(2024, 1, 11 + step), 1.16, 1.16, 1.16) for step in range(1, 11)]
    assert (
        collect_sorted_values(forecast_df, "date", "mean", "lower", "upper") == expected
    )


def test_arma_forecast_with_fixed_coefficients(spark, model):
    expected_returns = [
        (1, 0.018293896, 0.021564752),
        (2, 0.009146948, 0.027616354),
        (3, 0.004573474, 0.028932147),
    ]
    assert collect_sorted_values(
        forecasting.forecast_returns(model, 3), "step", "mean", "se"
    ) == [approx(row) for row in expected_returns]
    expected_prices = [
        (1, 1.120308, 1.089771, 1.151702),
        (2, 1.130603, 1.061542, 1.204156),
        (3, 1.135786, 1.027592, 1.255370),
    ]
    forecast_df = forecasting.sarima_forecast(
        model, make_closes_df(spark, [("A_B", day("2024-01-01"), 1.1)]), 3
    )
    assert collect_sorted_values(forecast_df, "step", "mean", "lower", "upper") == [
        approx(row) for row in expected_prices
    ]


def test_arma_backtest_reports_mae_as_mape(spark, model):
    history_df = make_closes_df(spark, make_close_rows("A_B", RETURNS))
    scores = backtesting.sarima_backtest(model, history_df, n=3).first()
    assert (scores.mae, scores.mape, scores.rmse) == approx(
        (0.015955790, 0.015955790, 0.016138061)
    )
    assert backtesting.sarima_replay(model, history_df, n=3).agg(mape()).first()[
        0
    ] == approx(1.7816)


def test_clean_bars_applies_validation_rules(spark):
    rejected_cases = [
        {"open": 0.0},
        {"close": -1.0},
        {"high": 0.1},
        {"low": None},
        {"date": "not-a-date"},
    ]
    accepted_cases = [
        {"high": 0.5},
        {"low": -1.0},
        {"close": 99.0},
        {"close": NAN},
        {"date": " 2024-01-02 21:55:00 "},
    ]
    rows = [
        raw_bar(**{"date": "2024-01-02", "pair": str(case), **case})
        for case in rejected_cases + accepted_cases
    ]
    assert collect_sorted_values(
        clean_bars(make_raw_daily_df(spark, rows)), "pair"
    ) == sorted(map(str, accepted_cases))


def test_clean_bars_deduplicates_to_latest_record_before_validation(spark):
    old_rows = [raw_bar("2024-01-02", 5.0), raw_bar("2024-01-03", 5.0)]
    new_rows = [
        raw_bar("2024-01-02", 2.0, ingest_date="2024-03-01"),
        raw_bar("2024-01-03", 0.0, ingest_date="2024-03-01"),
    ]
    cleaned_df = clean_bars(make_raw_daily_df(spark, old_rows + new_rows))
    assert collect_sorted_values(cleaned_df, "date", "close", "copies") == [
        (day("2024-01-02"), 2.0, 2)
    ]


@pytest.mark.parametrize("last", ["2024-06-14", "2024-12-31"])
def test_training_window_starts_at_calendar_year_boundary(spark, last):
    history_df = make_closes_df(
        spark,
        [
            ("A_B", day(date_str), 1.0)
            for date_str in ("2019-12-31", "2020-01-01", last)
        ],
    )
    assert collect_sorted_values(series.tail_years(history_df), "date") == [
        day("2020-01-01"),
        day(last),
    ]
    assert series.training_returns(history_df).isEmpty()


def test_sorted_series_are_contiguous_and_ascending(spark):
    rows = [row for pair in "ABC" for row in make_close_rows(pair, [0.0] * 20)]
    actual_rows = [
        tuple(row)
        for row in series.sort_series(
            make_closes_df(spark, rows[::-1]).repartition(5)
        ).collect()
    ]
    assert sorted(actual_rows[start : start + 21] for start in (0, 21, 42)) == [
        rows[:21],
        rows[21:42],
        rows[42:],
    ]


def test_model_selection_prefers_naive_on_tie_and_requires_two_valid_scores(spark):
    rows = [
        ("TIE", "SARIMA", 0.5),
        ("TIE", "NAIVE", 0.5),
        ("LONE", "NAIVE", 0.1),
        ("NAN", "NAIVE", 0.1),
        ("NAN", "SARIMA", NAN),
    ]
    scores_df = spark.createDataFrame(rows, ["pair", "model", "score"]).withColumns(
        {
            "model_version": F.lit(3),
            "backtest_id": F.lit(1),
            "run_timestamp": F.lit(RUN_TIME),
        }
    )
    assert collect_sorted_values(
        select_best_model(scores_df), "pair", "selected_model", "model_version"
    ) == [("TIE", "NAIVE", None)]


def test_stamp_run_converts_to_utc(closes):
    local_run_time = datetime(2025, 7, 1, 22, tzinfo=timezone(timedelta(hours=-4)))
    row = forecasting.stamp_run(closes, local_run_time).first()
    assert (row.run_date, row.run_timestamp) == (
        date(2025, 7, 2),
        datetime(2025, 7, 2, 2),
    )


def test_invalid_forecast_parameters_raise_value_error(closes, model):
    with pytest.raises(ValueError, match="horizon"):
        forecasting.naive_forecast(closes, horizon=0)
    with pytest.raises(ValueError, match="alpha"):
        forecasting.sarima_forecast(model, closes, alpha=1.0)
