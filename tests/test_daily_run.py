import logging
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from barcast.errors import MissingBacktestError, RejectedResponseError
from barcast.operators.series import training_returns
from barcast.operators.validation import holdout_scores
from barcast.plans import modelling, publishing
from barcast.plans.daily_run import MODEL_STEPS, STEPS, DailyRun
from barcast.queries.daily_bars_sql import DAILY_FEATURES
from barcast.queries.ingest_sql import INGEST_DAILY_QUOTES
from barcast.queries.inputs_sql import CLOSES
from barcast.queries.runs import daily_forecast_run
from barcast.queries.selection_sql import BACKTEST_NAIVE
from barcast.sources import files, schemas
from barcast.sources.store import Store
from tests import brute_force
from tests.support import (
    RUN_TIME,
    InputTables,
    assert_best_fit,
    assert_same_rows,
    make_close_rows,
    make_closes_df,
    make_daily_body,
    make_daily_response,
    list_data_files,
    is_fittable,
    collect_rows,
    collect_sorted_values,
)

HISTORIES = {
    "AAA": make_close_rows(
        "AAA_BBB", brute_force.simulate_arma([0.5], [], 60, seed=1), price=5.0
    ),
    "CCC": make_close_rows(
        "CCC_BBB", brute_force.simulate_arma([], [], 60, seed=2), price=0.1
    ),
    "FLAT": make_close_rows("FLAT_BBB", [0.0] * 30),
}
TABLES = (
    *("raw_daily", "rejected_responses", "features", "models", "backtests"),
    *("blocked_pairs", "selections", "active_models", "forecasts", "reports"),
)


@pytest.fixture(scope="module")
def responses(spark):
    bodies = {
        base: make_daily_body({str(day): close for _, day, close in rows})
        for base, rows in HISTORIES.items()
    }
    rows = [
        make_daily_response(i, body, base)
        for i, (base, body) in enumerate({**bodies, "BAD": "{}"}.items())
    ]
    return spark.createDataFrame(rows, schemas.DAILY_PAYLOADS)


@pytest.fixture(scope="module")
def closes(spark):
    return make_closes_df(spark, sum(HISTORIES.values(), []))


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory, responses):
    store = Store(spark, str(tmp_path_factory.mktemp("finished")))
    assert DailyRun(store, RUN_TIME, responses).execute() == list(STEPS)
    return store


def test_end_to_end_run_matches_individual_jobs(spark, tables):
    reference = InputTables(tables.path)
    reference.database.sql(
        f"""
        CREATE TABLE incoming AS {INGEST_DAILY_QUOTES};
        CREATE TABLE merged AS
            SELECT * FROM raw_daily ANTI JOIN incoming USING (pair, ingest_date) UNION ALL BY NAME FROM incoming;
        CREATE OR REPLACE VIEW raw_daily AS FROM merged;
        CREATE TABLE features AS {DAILY_FEATURES};
        CREATE OR REPLACE VIEW daily_closes AS SELECT pair, date, close FROM features"""
    )
    expected_rows = reference.rows(f"""
        WITH {CLOSES}
        SELECT pair, feature_rows, days, last_date, last_close, x, recent, mae
        FROM last_closes
        JOIN (SELECT pair, count(*) AS feature_rows, max(date) - min(date) + 1 AS days FROM features GROUP BY pair)
            USING (pair)
        LEFT JOIN (SELECT pair, list(log_return ORDER BY date) AS x FROM training GROUP BY pair) USING (pair)
        LEFT JOIN (SELECT pair, list(log_return ORDER BY date) AS recent FROM day_pairs GROUP BY pair) USING (pair)
        LEFT JOIN ({BACKTEST_NAIVE}) USING (pair)
        ORDER BY pair""")
    for row, expected in zip(
        collect_rows(daily_forecast_run(spark, tables.path).orderBy("pair")),
        expected_rows,
        strict=True,
    ):
        x = np.array(expected["x"] or [])
        recent = np.array(expected["recent"] or [])[-180:]
        assert all(
            row[name] == expected[name]
            for name in ("pair", "feature_rows", "last_date", "last_close")
        )
        assert (row["n_returns"], row["naive_mae"]) == (len(x), approx(expected["mae"]))
        if not is_fittable(x):
            assert (row["status"], row["forecast_rows"], row["report_rows"]) == (
                "unfit",
                10,
                0,
            )
            assert {
                row[name] for name in ("phi", "sarima_mae", "winner", "sarima_final")
            } == {None}
            continue
        assert_best_fit(row, x)
        means = row["next_mean"] * row["phi"] ** np.arange(180)
        assert row["sarima_mae"] == approx(
            np.abs(recent - means[: len(recent)]).mean(), rel=1e-9
        )
        assert row["sarima_final"] == approx(
            row["last_close"] * np.exp(means[:14].sum()), rel=1e-9
        )
        assert (row["status"], row["forecast_rows"]) == ("ok", 24)
        if expected["mae"] is None:
            assert (row["winner"], row["report_rows"]) == (None, 0)
        else:
            assert row["winner"] == (
                "SARIMA" if row["sarima_mae"] < row["naive_mae"] else "NAIVE"
            )
            assert row["report_rows"] == 24 + min(expected["days"], 120)


def test_invalid_pairs_are_reported_without_blocking_valid_pairs(finished):
    assert collect_sorted_values(finished.rejected_responses.read(), "instrument") == [
        "BAD_BBB"
    ]
    assert collect_sorted_values(
        finished.blocked_pairs.read(), "pair", "model", "reason"
    ) == [("FLAT_BBB", "SARIMA", "absent")]
    assert collect_sorted_values(
        finished.active_models.read(), "model_path", "model_version"
    ) == [
        ("models/naive/CCC_BBB/latest", None),
        ("models/sarima/AAA_BBB/latest", 1),
    ]
    assert finished.read_scores("rmse").count() == 5


def test_rerunning_completed_run_leaves_files_unchanged(finished, responses):
    files_before = list_data_files(finished.root)
    assert DailyRun(finished, RUN_TIME, responses).execute() == []
    assert list_data_files(finished.root) == files_before


def test_resuming_after_crash_at_each_step_matches_uninterrupted_run(
    store, finished, responses, monkeypatch
):
    original_touch, failed_paths = files.touch, []

    def fail_once_per_marker(spark, path):
        if path not in failed_paths:
            failed_paths.append(path)
            raise ConnectionError(path)
        original_touch(spark, path)

    monkeypatch.setattr(files, "touch", fail_once_per_marker)
    for step in STEPS:
        with pytest.raises(ConnectionError, match=f"{step}$"):
            DailyRun(store, RUN_TIME, responses).execute()
    assert DailyRun(store, RUN_TIME, responses).execute() == ["report"]
    for name in TABLES:
        assert_same_rows(getattr(store, name).read(), getattr(finished, name).read())


def test_failed_job_stops_downstream_jobs(store, responses):
    with pytest.raises(RejectedResponseError):
        DailyRun(store, RUN_TIME, responses, strict=True).execute()
    assert not Path(store.root).exists()


def test_strict_selection_fails_on_missing_backtest(store, closes):
    with pytest.raises(
        MissingBacktestError, match="SARIMA backtest of FLAT_BBB: absent"
    ):
        DailyRun(store, RUN_TIME, closes=closes, strict=True).execute(MODEL_STEPS)
    assert store.selections.read().isEmpty() and not store.forecasts.exists()


def test_training_increments_max_version_and_supersedes_old_backtests(
    store, finished, closes
):
    model_v1 = finished.models.read().filter("pair = 'AAA_BBB'")
    modelling.import_models(
        model_v1.union(model_v1.withColumn("version", F.lit(3))), store
    )
    modelling.backtest_sarima(
        closes, store.models.read(), store, RUN_TIME - timedelta(days=1)
    )
    assert collect_sorted_values(store.read_scores(), "model_version") == [3]
    assert collect_sorted_values(
        modelling.train(closes, store, RUN_TIME), "version"
    ) == [1, 1, 4]
    assert collect_sorted_values(
        store.models.read().filter("pair = 'AAA_BBB'"), "version"
    ) == [1, 3, 4]
    assert store.read_scores().isEmpty()
    metadata = (
        store.models.read()
        .select("model", "train_years", "arima_order", "seasonal_order")
        .distinct()
    )
    assert [tuple(row) for row in metadata.collect()] == [
        ("SARIMA", 5, [1, 0, 1], [0, 0, 0, 0])
    ]


def test_holdout_mode_scores_both_models_on_same_test_set(spark, store):
    history = make_closes_df(
        spark,
        make_close_rows(
            "A_B", brute_force.simulate_arma([0.9], [], 400, seed=3), price=500.0
        ),
    )
    DailyRun(store, RUN_TIME, closes=history, backtest_mode="holdout").execute(
        MODEL_STEPS, stop_after="select"
    )
    expected = holdout_scores(training_returns(history)).first()
    scores = dict(collect_sorted_values(store.read_scores(), "model", "score"))
    assert scores == approx(
        {"NAIVE": expected.naive_mae, "SARIMA": expected.sarima_mae}, rel=1e-9
    )
    assert collect_sorted_values(store.active_models.read(), "selected_model") == [
        expected.winner
    ]


def test_out_of_order_run_is_logged_but_not_activated(store, finished):
    for run_time in (RUN_TIME, RUN_TIME - timedelta(days=1)):
        active_models = modelling.select_models(
            finished.backtests.read(), finished.models.read(), store, run_time
        )
    assert collect_sorted_values(active_models, "selected_at") == [RUN_TIME, RUN_TIME]
    assert store.selections.read().count() == 4


def test_missing_forecast_is_reported_and_skipped(store, finished, caplog):
    partial_forecasts = finished.forecasts.read().filter(
        "pair = 'AAA_BBB' and model = 'NAIVE'"
    )
    with caplog.at_level(logging.WARNING):
        publishing.build_report(
            finished.read_series(),
            partial_forecasts,
            finished.active_models.read(),
            store,
        )
    assert "3 forecasts are missing" in caplog.text
    missing = [("AAA_BBB", "SARIMA"), ("CCC_BBB", "NAIVE"), ("CCC_BBB", "SARIMA")]
    assert (
        collect_sorted_values(store.missing_forecasts.read(), "pair", "model")
        == missing
    )
    assert set(collect_sorted_values(store.reports.read(), "pair", "source")) == {
        ("AAA_BBB", "ACTUAL"),
        ("AAA_BBB", "NAIVE"),
    }


def test_publish_metadata_overwrites_previous_metadata(store, finished):
    models = finished.models.read()
    assert publishing.publish_metadata(models, store).count() == 3
    assert collect_sorted_values(
        publishing.publish_metadata(models.filter("status = 'unfit'"), store), "pair"
    ) == ["FLAT_BBB"]
    assert publishing.publish_metadata(models.limit(0), store).isEmpty()
