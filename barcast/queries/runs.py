"""Queries that execute and audit end-to-end pipeline runs."""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.clock import stamp
from barcast.operators.audit import find_incomplete_runs
from barcast.plans import replays, summaries
from barcast.plans.daily_run import MODEL_STEPS, DailyRun
from barcast.plans.intraday_run import IntradayRun
from barcast.plans.modelling import import_models
from barcast.queries.inputs import RUN_TIME, read_responses
from barcast.sources.landing import read_table
from barcast.sources.store import Store


def _create_seeded_store(spark: SparkSession, data_dir: str) -> Store:
    store = Store.scratch(spark)
    store.write_raw_snapshot(read_table(spark, data_dir, "raw_daily"))
    return store


def daily_forecast_run(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run all nine daily jobs on the raw store and new responses, and summarize the outputs per pair."""
    store = _create_seeded_store(spark, data_dir)
    DailyRun(
        store, run_time, responses=read_responses(spark, data_dir, "daily")
    ).execute()
    return summaries.run_summary(store, run_time)


def holdout_daily_run(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the daily pipeline with both backtests on the same holdout returns, so price scale cannot bias selection."""
    store = _create_seeded_store(spark, data_dir)
    DailyRun(
        store,
        run_time,
        read_responses(spark, data_dir, "daily"),
        backtest_mode="holdout",
    ).execute()
    return summaries.holdout_run_summary(store, run_time)


def rerun_chosen_pairs(
    spark: SparkSession,
    data_dir: str,
    quote: str = "ZUL",
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run all pairs at noon, rerun those quoted in ``quote`` at ``run_time``, and return every pair's stored state."""
    store = _create_seeded_store(spark, data_dir)
    responses = read_responses(spark, data_dir, "daily")
    noon = datetime.combine(run_time.date(), time(12))
    pair_filter = F.col("pair").endswith(f"_{quote}")
    DailyRun(
        store, noon, responses.filter(F.col("fetched_at") <= stamp(noon))
    ).execute()
    DailyRun(store, run_time, responses, pairs=pair_filter).execute()
    return summaries.pair_summary(store, (noon, run_time)).select(
        *(
            "pair",
            pair_filter.alias("chosen"),
            "raw_rows",
            "feature_rows",
            "close_sum",
            "last_date",
            "last_close",
        ),
        *(
            "last_target",
            "version",
            "trained_at",
            "status",
            "n_returns",
            "phi",
            "theta",
            "next_mean",
            "loglik",
        ),
        *(
            "naive_mae",
            "sarima_mae",
            "winner",
            "sarima_final",
            "backtests",
            "selections",
        ),
        *("forecast_rows", "report_rows"),
    )


def replay_past_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the daily run for each stored snapshot using point-in-time data, and score it against current closes."""
    store = Store.scratch(spark)
    raw = read_table(spark, data_dir, "raw_daily")
    replays.replay_runs(raw, store)
    return replays.realized_scores(raw, store).drop("sigma2", "next_var")


def intraday_forecast_run(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the intraday pipeline and return each symbol's seasonal model, holdout scores, selection and forecast."""
    store = Store.scratch(spark)
    store.write_intraday(read_table(spark, data_dir, "raw_intraday"))
    IntradayRun(store, run_time, read_responses(spark, data_dir, "intraday")).execute()
    return summaries.intraday_run_summary(store, run_time)


def resume_stopped_run(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Simulate an interrupted run, two restarts and the next day's run, and return record counts per pair and run."""
    store = Store.scratch(spark)
    closes = read_table(spark, data_dir, "daily_closes")
    import_models(read_table(spark, data_dir, "model_versions"), store)
    DailyRun(store, run_time, closes=closes).execute(
        MODEL_STEPS, stop_after="backtest_sarima"
    )
    next_run_time = run_time + timedelta(days=1)
    for logical_run_time in (run_time, run_time, next_run_time):
        DailyRun(store, logical_run_time, closes=closes).execute(MODEL_STEPS)
    return summaries.records_by_run(store, (run_time, next_run_time))


def unfinished_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs that trained a model but are missing downstream outputs, with the step to restart each from."""
    table_names = (
        "model_versions",
        "backtest_runs",
        "model_selections",
        "stored_forecasts",
    )
    return find_incomplete_runs(
        *(read_table(spark, data_dir, name) for name in table_names)
    )
