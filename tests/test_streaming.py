"""Test restarts, replays and late data. Each job's final result is also compared against SQL in the query tests."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from barcast.operators.drift import init_tracking_state, update_tracking_state
from barcast.operators.features import daily_features
from barcast.queries import streams, streams_sql
from barcast.queries.inputs_sql import CLOSES
from barcast.sources import schemas
from barcast.streaming import bars, ingest, monitoring
from barcast.streaming.job import StreamJob, read_stream
from barcast.streaming.refit import RefitOnDrift
from tests import brute_force
from tests.support import (
    RUN_TIME,
    assert_best_fit,
    assert_same_rows,
    make_close_rows,
    make_closes_df,
    make_daily_body,
    make_daily_response,
    raw_bar,
    make_raw_daily_df,
    collect_rows,
    collect_sorted_values,
)


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a helper that writes rows as one micro-batch, runs a job from its checkpoint and returns the result."""

    def run_batch(job: StreamJob, schema: str, rows: list):
        landing_path = str(tmp_path / "landing")
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(
            landing_path
        )
        job.start(read_stream(spark, landing_path, schema)).awaitTermination()
        return job.result()

    return run_batch


@pytest.fixture
def crashes(monkeypatch):
    """Fail a job's second micro-batch once, after its writes complete, and restart the job."""
    original_start = StreamJob.start
    original_sink = StreamJob._sink
    batch_ids = []

    def failing_sink(job, batch_df, batch_id):
        original_sink(job, batch_df, batch_id)
        batch_ids.append(batch_id)
        if batch_ids == [0, 1]:
            raise ConnectionError("lost before the commit")

    def start_with_retry(job, *sources, **options):
        query = original_start(job, *sources, **options)
        try:
            query.awaitTermination()
        except StreamingQueryException as error:
            assert "lost before the commit" in str(error)
            return original_start(job, *sources, **options)
        return query

    monkeypatch.setattr(StreamJob, "_sink", failing_sink)
    monkeypatch.setattr(StreamJob, "start", start_with_retry)
    return batch_ids


@pytest.mark.parametrize(
    "name", [name.lower() for name in vars(streams_sql) if name.startswith("STREAM_")]
)
def test_batch_replay_does_not_lose_or_duplicate_rows(spark, awkward, crashes, name):
    result_df = getattr(streams, name)(spark, awkward.path)
    assert crashes == [0, 1, 1, 2]
    assert_same_rows(result_df, awkward.rows(getattr(streams_sql, name.upper())))


def test_refits_are_idempotent_on_replay_and_have_no_lookahead(spark, tables, crashes):
    refits = collect_rows(
        streams.stream_refit_on_drift(spark, tables.path).orderBy("trained_at")
    )
    assert refits and crashes == [0, 1, 1, 2]
    assert len({(row["pair"], row["trained_at"]) for row in refits}) == len(refits)
    latest_versions = {
        row["pair"]: row["version"]
        for row in tables.rows("SELECT * FROM model_versions ORDER BY version")
    }
    latest_refits = {row["pair"]: row for row in refits}
    returns = tables.rows(
        f"WITH {CLOSES} SELECT pair, date, log_return FROM day_pairs ORDER BY date"
    )
    for row in refits:
        latest_versions[row["pair"]] = latest_versions.get(row["pair"], 0) + 1
        assert row["version"] == latest_versions[row["pair"]]
        assert (row["final_mean"] is not None) == (row is latest_refits[row["pair"]])
        train_start = date(row["train_end"].year - 4, 1, 2)
        train_returns = [
            r["log_return"]
            for r in returns
            if r["pair"] == row["pair"] and train_start <= r["date"] <= row["train_end"]
        ]
        assert_best_fit(row, np.array(train_returns))


def test_only_degraded_models_are_refitted(store, feed):
    stable_returns = brute_force.simulate_arma([0.7], [], 400, seed=1)
    new_returns = {
        "STEADY": stable_returns[300:],
        "WILDER": stable_returns[300:] * 4,
        "FLIPPED": brute_force.simulate_arma([-0.7], [], 100, seed=2),
    }
    series = [
        make_close_rows(pair, [*stable_returns[:300], *tail])
        for pair, tail in new_returns.items()
    ]
    run_times = iter([RUN_TIME - timedelta(days=100), RUN_TIME])
    job = RefitOnDrift(store, clock=lambda: next(run_times))
    short_series = make_close_rows("SHORT", [0.1], date(2025, 1, 1))
    feed(
        job,
        schemas.DAILY_CLOSES,
        [row for rows in series for row in rows[:301]] + short_series,
    )
    result_df = feed(
        job, schemas.DAILY_CLOSES, [row for rows in series for row in rows[301:]]
    )
    assert collect_sorted_values(result_df, "version", "pair", "reason") == [
        *[(1, pair, "no_usable_model") for pair in sorted(new_returns)],
        (2, "FLIPPED", "worse_than_naive"),
        (2, "WILDER", "variance_shift"),
    ]
    assert (store.models.read().count(), store.forecasts.read().count()) == (5, 5 * 14)


def test_variance_shift_after_long_stable_period_triggers_refit_and_stable_batches_log_nothing(
    spark, store, feed
):
    returns = brute_force.simulate_arma([], [], 730, seed=1) * np.repeat(
        [1, 4], [700, 30]
    )
    rows = make_close_rows("A_B", returns)
    run_times = iter([RUN_TIME - timedelta(days=430), RUN_TIME])
    job = RefitOnDrift(store, clock=lambda: next(run_times))
    for batch in (
        rows[:301],
        rows[301:400] + rows[401:600],
        rows[400:401],
        rows[600:701],
    ):
        feed(job, schemas.DAILY_CLOSES, batch)
    assert job.refits.run_count() == store.models.run_count() == 1
    assert_same_rows(
        job.tracked.read(),
        update_tracking_state(
            init_tracking_state(store.models.read()), make_closes_df(spark, rows[:701])
        ),
    )
    result_df = feed(job, schemas.DAILY_CLOSES, rows[701:])
    assert collect_sorted_values(result_df, "version", "reason", "new_returns")[1:] == [
        (2, "variance_shift", 430)
    ]


def test_features_match_full_rebuild_after_every_batch(spark, store, feed):
    batches = [
        [raw_bar(f"2024-01-0{day}", float(day)) for day in (1, 2, 4, 5)],
        [
            raw_bar("2024-01-03", 3.0),
            raw_bar("2024-01-02", 8.0, ingest_date="2024-01-15"),
        ],
        [
            raw_bar(f"2024-01-0{day}", None, ingest_date="2024-03-01")
            for day in (2, 3, 4)
        ],
    ]
    for batch_count, batch in enumerate(batches, start=1):
        result_df = feed(bars.DailyFeatures(store), schemas.RAW_DAILY, batch)
        assert_same_rows(
            result_df,
            daily_features(make_raw_daily_df(spark, sum(batches[:batch_count], []))),
        )
    assert result_df.isEmpty()


def test_stale_response_is_ignored_and_rejected_response_is_quarantined_once(
    store, feed
):
    stale_response = make_daily_response(
        9,
        make_daily_body({"2024-01-01": 1.0}),
        fetched_at=RUN_TIME - timedelta(hours=1),
    )
    for response in (
        make_daily_response(1, make_daily_body({"2024-01-02": 2.0})),
        stale_response,
    ):
        result_df = feed(
            ingest.DailyIngest(store),
            schemas.DAILY_PAYLOADS,
            [response, make_daily_response(5, "[]")],
        )
    assert collect_sorted_values(result_df, "close") == [2.0]
    assert collect_sorted_values(store.rejected_responses.read(), "payload_id") == [5]


def intraday_bar(timestamp: str, close: float = 1.0, volume: int = 1) -> tuple:
    return "ABC", timestamp, 1.0, 2.0, 0.5, close, volume


def test_invalid_revision_retracts_hourly_bar(store, feed):
    job = bars.HourlyBars(store)
    assert (
        feed(job, schemas.RAW_INTRADAY, [intraday_bar("2025-01-02 10:15:00")]).count()
        == 1
    )
    assert feed(
        job,
        schemas.RAW_INTRADAY,
        [intraday_bar("2025-01-02 10:15:00", close=0.0, volume=2)],
    ).isEmpty()


def test_late_bar_merges_sessions_across_midnight(store, feed):
    job = bars.TradingSessions(store)
    timestamps = ["2025-01-31 23:45:00", "2025-02-01 00:15:00", "2025-02-01 00:30:01"]
    assert (
        feed(job, schemas.RAW_INTRADAY, list(map(intraday_bar, timestamps))).count()
        == 3
    )
    result_df = feed(
        job,
        schemas.RAW_INTRADAY,
        list(map(intraday_bar, ["2025-02-01 00:00:00", timestamps[0]])),
    )
    expected = [(datetime(2025, 1, 31, 23, 45), 3), (datetime(2025, 2, 1, 0, 30, 1), 1)]
    assert collect_sorted_values(result_df, "first_bar", "bars") == expected


def test_newer_backtest_with_null_score_retracts_model_selection(spark, store, feed):
    def make_backtest_row(backtest_id: int, model: str, mae: float | None) -> tuple:
        return backtest_id, model, "A_B", 1, 180, (mae, mae, mae, 10), RUN_TIME

    job = monitoring.ModelSelection(
        store, spark.createDataFrame([("A_B", 1)], ["pair", "version"])
    )
    result_df = feed(
        job,
        schemas.BACKTEST_RUNS,
        [make_backtest_row(1, "NAIVE", 0.2), make_backtest_row(2, "SARIMA", 0.1)],
    )
    assert collect_sorted_values(result_df, "selected_model", "backtest_id") == [
        ("SARIMA", 2)
    ]
    assert feed(
        job, schemas.BACKTEST_RUNS, [make_backtest_row(3, "NAIVE", None)]
    ).isEmpty()


def test_late_close_shifts_forecast_origin_and_retracts_alert(spark, store, feed):
    forecast_df = spark.createDataFrame(
        [("SARIMA", "A_B", date(2025, 1, 3), 3, 1.0, 0.9, 1.1, RUN_TIME)],
        schemas.FORECASTS,
    )
    job = monitoring.BandBreaches(store, forecast_df)
    result_df = feed(
        job,
        schemas.DAILY_CLOSES,
        [("A_B", date(2025, 1, 1), 1.0), ("A_B", date(2025, 1, 4), 2.0)],
    )
    assert collect_sorted_values(result_df, F.day("target_date"), "side") == [
        (4, "above")
    ]
    assert feed(job, schemas.DAILY_CLOSES, [("A_B", date(2025, 1, 2), 1.0)]).isEmpty()
