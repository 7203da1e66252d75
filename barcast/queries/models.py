"""Queries that fit, list and evaluate models."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from barcast.functions.arma import ESTIMATE_COLUMNS
from barcast.operators import diagnostics, fitting, forecasting, registry, validation
from barcast.operators.bars import select_price_columns
from barcast.operators.features import daily_features
from barcast.plans import learning, modelling, publishing
from barcast.queries.inputs import (
    FIRST_TEST_DAY,
    RUN_TIME,
    read_closes,
    read_training_returns,
)
from barcast.sources.landing import read_table
from barcast.sources.store import Store


def train_sarima_models(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Fit an ARMA(1,1) model to each pair's returns and register it as the pair's next version."""
    store = Store.scratch(spark)
    modelling.import_models(read_table(spark, data_dir, "model_versions"), store)
    trained = modelling.train(
        read_table(spark, data_dir, "daily_closes"), store, run_time
    )
    return trained.select(
        "pair",
        "version",
        "status",
        "n_returns",
        "train_end",
        "trained_at",
        *ESTIMATE_COLUMNS,
        "loglik"
    )


def latest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest model for each pair as a JSON metadata record."""
    return publishing.publish_metadata(
        read_table(spark, data_dir, "model_versions"), Store.scratch(spark)
    )


def retrain_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs whose model is missing, failed to fit, or is older than its forecast horizon."""
    return registry.models_to_retrain(
        read_closes(spark, data_dir), read_table(spark, data_dir, "model_versions")
    )


def advance_model_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance each latest model's state to the last close without refitting, and report its one-step errors."""
    store = Store.scratch(spark)
    models = read_table(spark, data_dir, "model_versions")
    modelling.advance_states(read_table(spark, data_dir, "daily_closes"), models, store)
    return store.model_states.read()


def residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each latest model's one-step residuals for autocorrelation (Ljung-Box) and misspecified variance."""
    models = registry.latest_usable_models(
        read_table(spark, data_dir, "model_versions")
    )
    return diagnostics.ljung_box(
        fitting.one_step_residuals(models, read_closes(spark, data_dir)),
        ("pair", "version"),
    )


def arma_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search each pair's ARMA(1,1) coefficients in steps of 0.1 for an exactly reproducible fit."""
    fits = fitting.fit_sarima(
        read_training_returns(spark, data_dir), refine=False
    ).filter("status = 'ok'")
    return fits.select(
        "pair", "n_returns", "phi", "theta", "sigma2", "loglik", "next_mean", "next_var"
    )


def arma_order_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all ARMA orders up to (2,2) for each pair and flag the best by AIC."""
    return fitting.compare_orders(read_training_returns(spark, data_dir)).drop(
        "state", "state_cov"
    )


def best_order_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each pair's next 14 returns with 80% prediction intervals, using the ARMA order selected by AIC."""
    best_fits = fitting.compare_orders(read_training_returns(spark, data_dir)).filter(
        "chosen"
    )
    forecast = forecasting.forecast_interval(forecasting.forecast_from_state(best_fits))
    return forecast.select("pair", "step", "ar", "ma", "mean", "se", "lower", "upper")


def holdout_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ARMA with the naive baseline on a holdout set of each pair's last 180 returns."""
    return validation.holdout_scores(read_training_returns(spark, data_dir))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest of one-step ARMA forecasts, refitting six times over the last 180 returns."""
    return validation.walk_forward_scores(read_training_returns(spark, data_dir))


def _build_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_features(
        select_price_columns(read_table(spark, data_dir, "raw_daily"))
    )


def next_return_regression(
    spark: SparkSession, data_dir: str, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Predict the next bar's return with a linear regression pooled across pairs and trained on earlier rows."""
    return learning.predict_returns(
        _build_daily_features(spark, data_dir),
        first_test_day,
        Store.scratch(spark),
        RUN_TIME,
    )


def next_direction_classifier(
    spark: SparkSession, data_dir: str, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Predict the probability that the next bar closes higher with one logistic regression trained on earlier rows."""
    return learning.predict_directions(
        _build_daily_features(spark, data_dir),
        first_test_day,
        Store.scratch(spark),
        RUN_TIME,
    )
