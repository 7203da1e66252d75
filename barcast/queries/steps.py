"""Queries that return the intermediate result of a single job step, for debugging unexpected output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barcast.defaults import BACKTEST_DAYS, PRICE_COLUMNS
from barcast.functions import metrics
from barcast.operators import (
    backtesting,
    bars,
    features,
    forecasting,
    payloads,
    reporting,
    selection,
    series,
)
from barcast.operators.registry import latest_usable_models
from barcast.plans.cleaning import build_features
from barcast.plans.modelling import import_models
from barcast.queries.inputs import RUN_TIME, read_active, read_closes, read_responses
from barcast.sources.landing import read_table
from barcast.sources.store import Store


def read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every landed daily response with its requested instrument."""
    responses = payloads.with_feed(read_responses(spark, data_dir, "daily"))
    return responses.select(
        "payload_id", "instrument", "fetched_at", "http_status", "payload"
    )


def check_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result and top-level keys of every daily response, including accepted ones."""
    validated = payloads.check_payloads(read_responses(spark, data_dir, "daily"))
    return validated.select("payload_id", "reason", "found_keys").distinct()


def _read_accepted_payloads(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    validated = payloads.check_payloads(read_responses(spark, data_dir, feed))
    return payloads.accepted_payloads(validated).dropDuplicates(["payload_id"])


def daily_bars_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse bars from all accepted daily responses, including those superseded later the same day."""
    return payloads.daily_bars_from_json(
        _read_accepted_payloads(spark, data_dir, "daily")
    ).select("payload_id", "date", *PRICE_COLUMNS)


def intraday_bars_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse bars from all accepted intraday responses."""
    parsed_bars = payloads.intraday_bars_from_json(
        _read_accepted_payloads(spark, data_dir, "intraday")
    )
    return parsed_bars.select(
        "payload_id", "symbol", "timestamp", *PRICE_COLUMNS, "volume"
    )


def tag_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot key under which each accepted daily response's bars would be stored."""
    tagged = payloads.tag_bars(_read_accepted_payloads(spark, data_dir, "daily"))
    return tagged.select("payload_id", "market", "pair", "frequency", "ingest_date")


def read_raw_snapshots(
    spark: SparkSession, data_dir: str, pairs: list[str] | None = None
) -> DataFrame:
    """Return raw rows as the cleaning job reads them from a store, including overlaps and duplicates."""
    store = Store.scratch(spark)
    store.write_raw_snapshot(read_table(spark, data_dir, "raw_daily"))
    return store.read_raw_snapshots(pairs)


def parse_bar_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with a parseable date."""
    return bars.parse_bar_dates(
        bars.select_price_columns(read_table(spark, data_dir, "raw_daily"))
    )


def dedupe_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each bar, before validation."""
    return bars.dedupe_bars(parse_bar_dates(spark, data_dir))


def valid_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated bars that pass validation."""
    return bars.valid_bars(dedupe_bars(spark, data_dir))


def prev_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid bar's close and the previous bar's close."""
    return features.prev_close(
        valid_bars(spark, data_dir).select("pair", "date", "close")
    )


def log_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid bar's log return, regardless of the gap since the previous bar."""
    return features.log_return(valid_bars(spark, data_dir)).select(
        "pair", "date", "log_return"
    )


def gap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of calendar days between each valid bar and the previous one."""
    return features.gap_days(valid_bars(spark, data_dir).select("pair", "date"))


def candle_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid bar's range and signed body."""
    return features.with_candle_features(valid_bars(spark, data_dir)).select(
        "pair", "date", "range", "body"
    )


def target_return(spark: SparkSession, data_dir: str, ahead: int = 1) -> DataFrame:
    """Label each valid bar with the return of a later bar."""
    return features.target_return(
        valid_bars(spark, data_dir).select("pair", "date", "close"), ahead
    ).drop("close")


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the log return and label, dropping bars that are missing either."""
    complete = features.drop_incomplete(
        features.bar_features(valid_bars(spark, data_dir))
    )
    return complete.select("pair", "date", "log_return", features.LABEL)


def read_series(
    spark: SparkSession, data_dir: str, pairs: list[str] | None = None
) -> DataFrame:
    """Return the close series as the model jobs read it from a stored feature table."""
    store = Store.scratch(spark)
    build_features(read_table(spark, data_dir, "raw_daily"), store)
    return store.read_series(pairs=pairs)


def sort_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort valid closes for export, keeping each pair's rows contiguous and in date order."""
    return series.sort_series(read_closes(spark, data_dir))


def series_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid closes per pair."""
    return series.series_counts(read_closes(spark, data_dir))


def last_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's latest date and close, used as the forecast origin."""
    return series.last_observation(read_closes(spark, data_dir))


def tail_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the closes in each pair's training window."""
    return series.tail_years(read_closes(spark, data_dir))


def tail_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the closes in each pair's naive backtest window."""
    return series.tail_days(read_closes(spark, data_dir))


def calendar_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all returns between consecutive calendar days."""
    return series.calendar_returns(read_closes(spark, data_dir))


def tail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the returns in each pair's SARIMA backtest window."""
    return series.tail_rows(calendar_returns(spark, data_dir))


def naive_one_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each close with its naive (no-change) prediction, over the full history."""
    return backtesting.naive_one_step(read_closes(spark, data_dir))


def finite_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-step naive predictions on uncleaned closes where the actual and predicted values are finite."""
    return backtesting.filter_finite_pairs(
        backtesting.naive_one_step(read_table(spark, data_dir, "daily_closes"))
    )


def mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute error of one-step naive forecasts over each pair's full history."""
    return (
        naive_one_step(spark, data_dir).groupBy("pair").agg(metrics.mae().alias("mae"))
    )


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the root mean squared error of one-step naive forecasts over each pair's full history."""
    return (
        naive_one_step(spark, data_dir)
        .groupBy("pair")
        .agg(metrics.rmse().alias("rmse"))
    )


def mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MAPE, as a fraction, of one-step naive forecasts over each pair's full history."""
    return (
        naive_one_step(spark, data_dir)
        .groupBy("pair")
        .agg(metrics.mape().alias("mape"))
    )


def _models(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_usable_models(read_table(spark, data_dir, "model_versions"))


def forecast_returns(
    spark: SparkSession, data_dir: str, horizon: int = BACKTEST_DAYS
) -> DataFrame:
    """Forecast the mean return and its standard error at each step of the SARIMA backtest horizon."""
    return forecasting.forecast_returns(_models(spark, data_dir), horizon).select(
        "pair", "step", "mean", "se"
    )


def align_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the SARIMA backtest's actual returns to forecast steps by position."""
    return backtesting.align_by_step(
        tail_rows(spark, data_dir), forecast_returns(spark, data_dir)
    )


def returns_to_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's last close with the price forecast and prediction interval compounded from it."""
    returns = forecasting.forecast_interval(
        forecasting.forecast_returns(_models(spark, data_dir))
    )
    prices = forecasting.returns_to_prices(returns, last_observation(spark, data_dir))
    return prices.select("pair", "step", "last_close", "mean", "lower", "upper")


def stamp_run(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Add the forecast run's date and timestamp to each pair's last close."""
    return forecasting.stamp_run(last_observation(spark, data_dir), run_time)


def read_scores(spark: SparkSession, data_dir: str, metric: str = "mae") -> DataFrame:
    """Return the score per pair and model as the selection job reads it from a store."""
    store = Store.scratch(spark)
    import_models(read_table(spark, data_dir, "model_versions"), store)
    store.backtests.append(read_table(spark, data_dir, "backtest_runs"), "imported")
    return store.read_scores(metric).select("pair", "model", "score")


def select_best_model(
    spark: SparkSession, data_dir: str, metric: str = "mae"
) -> DataFrame:
    """Return the current best model for each pair without publishing the selection."""
    backtests = read_table(spark, data_dir, "backtest_runs")
    models = read_table(spark, data_dir, "model_versions")
    best_models = selection.select_best_model(
        selection.current_scores(backtests, models, metric)
    )
    return best_models.select("pair", "selected_model", "metric_value")


def forecasts_for_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both models' stored forecasts for the run date of each pair's active selection."""
    forecasts = read_table(spark, data_dir, "stored_forecasts")
    return reporting.forecasts_for_selection(forecasts, read_active(spark, data_dir))


def date_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecasts of each pair's active run with the target dates plotted in the report."""
    return reporting.date_forecasts(
        forecasts_for_selection(spark, data_dir), read_closes(spark, data_dir)
    )
