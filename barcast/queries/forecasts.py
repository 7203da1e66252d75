"""Queries that generate, store and serve forecasts, and evaluate stored forecasts against actuals."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.defaults import NAIVE
from barcast.operators import accuracy, forecasting, reporting
from barcast.operators.registry import latest_usable_models
from barcast.plans import publishing
from barcast.queries.inputs import (
    FIRST_BACKFILL_DAY,
    LAST_CLOSE_DAY,
    RUN_TIME,
    read_active,
    read_closes,
)
from barcast.scratch import cached
from barcast.sources.landing import read_table
from barcast.sources.store import Store

_FORECAST_COLUMNS = (
    "pair",
    "step",
    "model",
    "mean",
    "lower",
    "upper",
    "run_date",
    "run_timestamp",
)


def _read_stored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_forecasts")


def forecast_sarima(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Write and return the 14-step price forecast from each pair's latest model, with compounded interval bounds."""
    store = Store.scratch(spark)
    models = read_table(spark, data_dir, "model_versions")
    publishing.forecast_sarima(
        read_table(spark, data_dir, "daily_closes"), models, store, run_time
    )
    return store.read_forecasts().select(*_FORECAST_COLUMNS)


def forecast_naive(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Write and return the ten-step naive forecast, which carries each pair's last close forward."""
    store = Store.scratch(spark)
    publishing.forecast_naive(
        read_table(spark, data_dir, "daily_closes"), store, run_time
    )
    return store.read_forecasts().select(*_FORECAST_COLUMNS)


def return_forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each pair's next 14 log returns with standard errors and 80% intervals, using only the stored model."""
    returns = forecasting.forecast_returns(
        latest_usable_models(read_table(spark, data_dir, "model_versions"))
    )
    return forecasting.forecast_interval(returns).select(
        "pair", "step", "version", "mean", "se", "lower", "upper"
    )


def sarima_price_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast prices with an exact 80% prediction interval derived from the variance of cumulative returns."""
    models = latest_usable_models(read_table(spark, data_dir, "model_versions"))
    return forecasting.price_interval(models, read_closes(spark, data_dir))


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each pair's chart data: 120 days of closes, then the forecasts from its active selection's run."""
    store = Store.scratch(spark)
    closes = read_table(spark, data_dir, "daily_closes")
    with cached(read_active(spark, data_dir)) as active:
        run_forecasts = _read_stored_forecasts(spark, data_dir).filter(
            F.col("run_date").isin(reporting.active_run_dates(active))
        )
        publishing.build_report(closes, run_forecasts, active, store)
    return store.reports.read()


def missing_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs and models omitted from the report because their active run has no stored forecast."""
    return reporting.missing_forecasts(
        _read_stored_forecasts(spark, data_dir), read_active(spark, data_dir)
    )


def active_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast and target dates for each pair's active model, including models with no forecast."""
    active = read_active(spark, data_dir)
    return reporting.served_forecasts(
        read_closes(spark, data_dir), _read_stored_forecasts(spark, data_dir), active
    )


def republish_forecasts(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Rerun the naive forecast for the run date, overwriting only that forecast, and return the forecast table."""
    store = Store.scratch(spark)
    store.write_forecasts(_read_stored_forecasts(spark, data_dir))
    publishing.forecast_naive(
        read_table(spark, data_dir, "daily_closes"), store, run_time
    )
    return store.forecasts.read()


def backfill_naive_forecasts(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_BACKFILL_DAY,
    last_day: date = LAST_CLOSE_DAY,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Backfill naive forecasts for missed run dates from the closes before each date, and return the inserted rows."""
    store = Store.scratch(spark)
    existing = _read_stored_forecasts(spark, data_dir)
    store.write_forecasts(existing)
    publishing.backfill_naive(
        read_table(spark, data_dir, "daily_closes"),
        store,
        first_day,
        last_day,
        run_time,
    )
    after_backfill = store.read_forecasts([NAIVE]).filter(
        F.col("run_date").between(first_day, last_day)
    )
    inserted = after_backfill.join(existing, ["model", "pair", "run_date"], "anti")
    return inserted.select(
        "pair", "run_date", "step", "model", "mean", "lower", "upper", "run_timestamp"
    )


def realized_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for all stored forecasts against actual closes, by pair, model and step."""
    return accuracy.realized_errors(
        _read_stored_forecasts(spark, data_dir), read_closes(spark, data_dir)
    )


def forecast_band_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of actual closes within the stored SARIMA interval, by run month and step."""
    return accuracy.band_coverage(
        _read_stored_forecasts(spark, data_dir), read_closes(spark, data_dir)
    )


def selection_hindsight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether the selected model outperformed the alternative for each historical selection."""
    selections = read_table(spark, data_dir, "model_selections")
    return accuracy.evaluate_selections(
        selections,
        _read_stored_forecasts(spark, data_dir),
        read_closes(spark, data_dir),
    )


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how the forecast for each target date changed across runs."""
    return accuracy.revisions(
        _read_stored_forecasts(spark, data_dir), read_closes(spark, data_dir)
    )
