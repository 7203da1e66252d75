"""End-to-end tests comparing holdout, pair-filtered, replayed and intraday runs with results computed step by step."""

from datetime import timedelta

import numpy as np
from pytest import approx

from barcast.operators.backtesting import naive_backtest
from barcast.operators.bars import filter_as_of
from barcast.operators.features import daily_features
from barcast.operators.series import training_returns
from barcast.plans import replays, summaries
from barcast.plans.daily_run import STEPS, DailyRun
from barcast.plans.intraday_run import IntradayRun
from barcast.sources import schemas
from tests import brute_force
from tests.support import (
    RUN_TIME,
    assert_best_fit,
    assert_same_rows,
    make_close_rows,
    make_daily_body,
    make_daily_response,
    raw_bar,
    make_raw_daily_df,
    collect_rows,
    collect_sorted_values,
)


def make_snapshot_rows(closes, ingest_date="2025-07-01"):
    return [raw_bar(str(day), close, pair, ingest_date) for pair, day, close in closes]


def collect_by_key(df, key="pair"):
    return {row.pop(key): row for row in collect_rows(df)}


def test_holdout_run_is_invariant_to_price_level(spark, store):
    returns = brute_force.simulate_arma([0.8], [], 302, seed=3)
    closes = (
        make_close_rows("LOW_X", returns, price=0.001)
        + make_close_rows("HIGH_X", returns, price=1000.0)
        + make_close_rows("NEW_X", returns[:60])
    )
    store.write_raw_snapshot(make_raw_daily_df(spark, make_snapshot_rows(closes)))
    DailyRun(store, RUN_TIME, backtest_mode="holdout").execute(STEPS[1:])
    low_pair, high_pair, new_pair = map(
        collect_by_key(summaries.holdout_run_summary(store, RUN_TIME)).get,
        ("LOW_X", "HIGH_X", "NEW_X"),
    )
    observed_returns = returns[1:-1]
    holdout_returns = returns[-181:-1]
    assert_best_fit(low_pair, observed_returns)
    assert_best_fit(
        {
            name: low_pair[f"holdout_{name}"]
            for name in ("phi", "theta", "next_mean", "loglik")
        },
        observed_returns[:-180],
    )
    errors = holdout_returns - low_pair["holdout_next_mean"] * low_pair[
        "holdout_phi"
    ] ** np.arange(180)
    for row in (low_pair, high_pair):
        assert (row["naive_mae"], row["sarima_mae"]) == approx(
            (np.abs(holdout_returns).mean(), np.abs(errors).mean())
        )
        assert (row["n_train"], row["winner"], row["report_rows"]) == (
            120,
            low_pair["winner"],
            144,
        )
    assert [
        new_pair[name] for name in ("n_train", "naive_mae", "winner", "forecast_rows")
    ] == [None, None, None, 24]
    assert set(collect_sorted_values(store.blocked_pairs.read(), "pair")) == {"NEW_X"}


def test_single_pair_run_leaves_other_pairs_unchanged(spark, store):
    def make_response(response_id, base, num_days, fetched_at):
        closes = make_close_rows(
            base, brute_force.simulate_arma([], [], num_days, seed=response_id)
        )
        return make_daily_response(
            response_id,
            make_daily_body({str(day): close for _, day, close in closes}),
            base,
            fetched_at=fetched_at,
        )

    first_run_time = RUN_TIME - timedelta(hours=10)
    response_rows = [
        make_response(1, "AAA", 60, first_run_time),
        make_response(2, "CCC", 60, first_run_time),
    ]
    DailyRun(
        store,
        first_run_time,
        spark.createDataFrame(response_rows, schemas.DAILY_PAYLOADS),
    ).execute()
    table_names = (
        "raw_daily",
        "features",
        "models",
        "backtests",
        "selections",
        "active_models",
        "forecasts",
        "reports",
    )
    rows_before = {
        name: collect_rows(getattr(store, name).read().filter("pair = 'CCC_BBB'"))
        for name in table_names
    }
    response_rows += [
        make_response(3, "AAA", 40, RUN_TIME),
        make_response(4, "CCC", 40, RUN_TIME),
    ]
    responses_df = spark.createDataFrame(response_rows, schemas.DAILY_PAYLOADS)
    DailyRun(store, RUN_TIME, responses_df, pairs=["AAA_BBB", "NO_DATA"]).execute()
    for name in table_names:
        assert_same_rows(
            getattr(store, name).read().filter("pair = 'CCC_BBB'"), rows_before[name]
        )
    count_columns = (
        "raw_rows",
        "feature_rows",
        "n_returns",
        "backtests",
        "selections",
        "forecast_rows",
        "report_rows",
    )
    assert collect_sorted_values(
        summaries.pair_summary(store, (first_run_time, RUN_TIME)),
        "pair",
        "version",
        "trained_at",
        *count_columns,
    ) == [
        ("AAA_BBB", 2, RUN_TIME, 41, 39, 38, 4, 2, 24, 59 + 39 + 48),
        ("CCC_BBB", 1, first_run_time, 61, 59, 58, 2, 1, 24, 59 + 24),
    ]
    DailyRun(store, RUN_TIME + timedelta(hours=1), responses_df).execute(["ingest"])
    assert store.read_raw_snapshots(["CCC_BBB"]).count() == 41


def test_replay_uses_only_snapshots_as_of_ingest_date(spark, store):
    closes = make_close_rows("A_B", brute_force.simulate_arma([0.5], [], 60, seed=1))
    corrected_closes = [(pair, day, close * 1.01) for pair, day, close in closes[30:]]
    snapshots = {
        "2025-05-01": closes[:2],
        "2025-05-09": closes[:8],
        "2025-06-26": closes[:55],
        "2025-07-01": corrected_closes,
    }
    raw_df = make_raw_daily_df(
        spark,
        [
            bar
            for ingest_date, rows in snapshots.items()
            for bar in make_snapshot_rows(rows, ingest_date)
        ],
    )
    replays.replay_runs(raw_df, store)
    runs = collect_by_key(replays.realized_scores(raw_df, store), "ingest_date")
    assert {
        ingest_date: (row["status"], row["scored_steps"])
        for ingest_date, row in runs.items()
    } == {
        "2025-05-09": ("unfit", 10),
        "2025-06-26": ("ok", 6),
        "2025-07-01": ("ok", 0),
    }
    for ingest_date in ("2025-06-26", "2025-07-01"):
        as_of_features_df = daily_features(filter_as_of(raw_df, ingest_date))
        assert_best_fit(
            runs[ingest_date],
            np.array(
                [
                    log_return
                    for _, log_return in collect_sorted_values(
                        training_returns(as_of_features_df), "date", "log_return"
                    )
                ]
            ),
        )
        assert runs[ingest_date]["naive_mae"] == approx(
            naive_backtest(as_of_features_df).first().mae
        )
    run = runs["2025-06-26"]
    actual_closes = np.array([close for _, _, close in corrected_closes[24:30]])
    forecast_closes = run["last_close"] * np.exp(
        np.cumsum(run["next_mean"] * run["phi"] ** np.arange(6))
    )
    assert run["naive_realized_mae"] == approx(
        np.abs(actual_closes - run["last_close"]).mean()
    )
    assert run["sarima_realized_mae"] == approx(
        np.abs(actual_closes - forecast_closes).mean()
    )
    assert (
        runs["2025-05-09"]["sarima_realized_mae"] is None
        and not store.forecasts.exists()
    )


def test_intraday_run_forecasts_and_scores_from_stored_models(spark, store):
    returns = brute_force.simulate_arma([0.6], [], 300, seed=2)
    market_open = RUN_TIME.replace(month=1, hour=9, minute=30)
    prices = np.exp(np.cumsum([0, *returns]))
    bars = [
        (
            symbol,
            str(market_open + timedelta(days=i // 26, minutes=15 * (i % 26))),
            1.0,
            2.0,
            0.5,
            float(prices[i]),
            1,
        )
        for symbol, num_bars in {"LONG": 301, "MIDDLE": 200, "LONE": 1}.items()
        for i in range(num_bars)
    ]
    store.write_intraday(spark.createDataFrame(bars, schemas.RAW_INTRADAY))
    responses_df = spark.createDataFrame(
        [(1, "LONG", "15min", RUN_TIME, 200, "[]")], schemas.INTRADAY_PAYLOADS
    )
    assert [
        len(IntradayRun(store, RUN_TIME, responses_df).execute()) for _ in range(2)
    ] == [5, 0]
    summary_by_symbol = collect_by_key(
        summaries.intraday_run_summary(store, RUN_TIME), "symbol"
    )
    long_summary = summary_by_symbol["LONG"]
    medium_summary = summary_by_symbol["MIDDLE"]
    single_bar_summary = summary_by_symbol["LONE"]

    phi, theta, *_ = long_summary["coefficients"]
    forecast_means = brute_force.compute_seasonal_shocks(
        returns, *long_summary["coefficients"], 26, horizon=26
    )[1]
    psi_weights = np.append(1, (phi + theta) * phi ** np.arange(25))
    margins = 1.2815515655 * np.sqrt(long_summary["sigma2"] * np.cumsum(psi_weights**2))
    assert long_summary["mean"] == approx(
        prices[-1] * np.exp(np.cumsum(forecast_means))
    )
    assert long_summary["upper"] == approx(
        prices[-1] * np.exp(np.cumsum(forecast_means + margins))
    )
    errors = (
        returns[-180:]
        - brute_force.compute_seasonal_shocks(
            returns[:-180], *long_summary["holdout_coefficients"], 26, horizon=180
        )[1]
    )
    assert (long_summary["sarima_mae"], long_summary["naive_mae"]) == approx(
        (np.abs(errors).mean(), np.abs(returns[-180:]).mean())
    )
    assert long_summary["winner"] == (
        "SARIMA" if long_summary["sarima_mae"] < long_summary["naive_mae"] else "NAIVE"
    )
    assert (
        medium_summary["status"],
        medium_summary["winner"],
        single_bar_summary["status"],
        single_bar_summary["n_returns"],
    ) == ("ok", None, "unfit", 0)
    assert (
        store.intraday_forecasts.read().count() == 5 * 26
        and store.rejected_responses.read().count() == 1
    )
