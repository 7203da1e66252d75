"""Queries for backtesting, model selection and selection history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barcast.operators import audit, backtesting, selection
from barcast.operators.registry import latest_usable_models
from barcast.plans import modelling
from barcast.queries.inputs import RUN_TIME, read_closes
from barcast.sources.landing import read_table
from barcast.sources.store import Store


def _read_backtests_and_models(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "backtest_runs"), read_table(
        spark, data_dir, "model_versions"
    )


def backtest_sarima(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Score one multi-step forecast from each latest model against the last 180 returns and store the metrics."""
    closes = read_table(spark, data_dir, "daily_closes")
    models = read_table(spark, data_dir, "model_versions")
    records = modelling.backtest_sarima(closes, models, Store.scratch(spark), run_time)
    return records.select(
        "pair", "model", "model_version", "backtest_days", "metrics.*", "run_timestamp"
    )


def backtest_naive(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Score each pair's naive (no-change) forecast over its last 180 calendar days and store the metrics."""
    records = modelling.backtest_naive(
        read_table(spark, data_dir, "daily_closes"), Store.scratch(spark), run_time
    )
    return records.select(
        "pair", "model", "backtest_days", "metrics.*", "run_timestamp"
    )


def backtest_error_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row-level actual and predicted values for the SARIMA and naive backtests."""
    models = latest_usable_models(read_table(spark, data_dir, "model_versions"))
    return backtesting.backtest_predictions(models, read_closes(spark, data_dir))


def select_active_model(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Select the model with the lower backtest MAE for each pair and publish it as the active model."""
    active = modelling.select_models(
        *_read_backtests_and_models(spark, data_dir), Store.scratch(spark), run_time
    )
    return active.select(
        "pair",
        "selected_model",
        "metric",
        "metric_value",
        "model_version",
        "model_path",
        "selected_at",
    )


def latest_backtest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest backtest metrics per pair and model, excluding superseded model versions."""
    current = selection.current_backtests(*_read_backtests_and_models(spark, data_dir))
    return current.select(
        "pair", "model", "backtest_id", "model_version", "run_timestamp", "metrics.*"
    )


def missing_backtests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs and models for which a missing backtest blocks model selection."""
    backtests, models = _read_backtests_and_models(spark, data_dir)
    scores = selection.current_scores(backtests, models)
    return selection.missing_backtests(
        read_table(spark, data_dir, "daily_closes"), backtests, scores
    )


def winners_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best model per pair under each backtest metric (MAE, RMSE and MAPE)."""
    return selection.metric_winners(
        selection.current_backtests(*_read_backtests_and_models(spark, data_dir))
    )


def backtest_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each model's backtest MAE across runs to detect performance degradation."""
    return audit.score_drift(read_table(spark, data_dir, "backtest_runs"))


def active_model_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's active model history as validity intervals."""
    return audit.active_periods(read_table(spark, data_dir, "model_selections"))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wins per model and model switches by month and quote currency."""
    return audit.leaderboard(read_table(spark, data_dir, "model_selections"))
