"""Operators for the model registry table, which has one row per series and version."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.defaults import (
    ARIMA_ORDER,
    PAIR_KEYS,
    SARIMA,
    SARIMA_HORIZON,
    SEASONAL_ORDER,
    TRAIN_YEARS,
)
from barcast.functions.arma import ESTIMATE_COLUMNS, can_forecast
from barcast.functions.clock import stamp
from barcast.functions.numeric import is_finite
from barcast.operators.rows import max_row_per_key
from barcast.operators.series import last_observation


def latest_models(models: DataFrame, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """Return the latest model version for each series, even if its fit failed."""
    return max_row_per_key(models, keys, ["version"])


def max_versions(models: DataFrame, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """Return the ``highest_version`` for each series."""
    return models.groupBy(*keys).agg(F.max("version").alias("highest_version"))


def latest_estimates(models: DataFrame, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """Return the version, training end date and estimates of each series' latest model."""
    return latest_models(
        models.select(*keys, "version", "train_end", *ESTIMATE_COLUMNS), keys
    )


def latest_usable_models(
    models: DataFrame, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Return each series' latest model if it can forecast, with no fallback to older versions."""
    return latest_estimates(models, keys).filter(can_forecast())


def model_metadata(models: DataFrame, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """Return each series' latest model with its version label, version count and next version number."""
    latest = max_row_per_key(models, keys, ["version"], F.count("*").alias("versions"))
    label = F.concat(F.lit("v"), F.col("version").cast("string"))
    return latest.withColumns(
        {"version_label": label, "next_version": F.col("version") + 1}
    )


def assign_next_versions(
    fitted: DataFrame,
    models: DataFrame,
    run_time: datetime,
    train_years: int = TRAIN_YEARS,
    keys: Sequence[str] = PAIR_KEYS,
) -> DataFrame:
    """Build registry rows for fitted models. Versions increment from each series' maximum, so gaps are never filled."""
    with_max_version = fitted.join(max_versions(models, keys), list(keys), "left")
    return with_max_version.withColumns(
        {
            "version": F.coalesce("highest_version", F.lit(0)) + 1,
            "model": F.lit(SARIMA),
            "train_years": F.lit(train_years),
            "arima_order": F.lit(list(ARIMA_ORDER)),
            "seasonal_order": F.lit(list(SEASONAL_ORDER)),
            "trained_at": stamp(run_time),
        }
    ).drop("highest_version")


def models_to_retrain(
    series: DataFrame,
    models: DataFrame,
    max_age_days: int = SARIMA_HORIZON,
    keys: Sequence[str] = PAIR_KEYS,
) -> DataFrame:
    """Return the series whose model is missing (``no_model``), incomplete (``failed_fit``) or too old (``stale``)."""
    latest = latest_estimates(models, keys).select(
        *keys, "version", "train_end", is_finite(*ESTIMATE_COLUMNS).alias("is_fit")
    )
    new_closes = F.count_if(
        F.isnull("train_end") | (F.col("date") > F.col("train_end"))
    ).alias("new_closes")
    series_status = last_observation(
        series.join(latest, list(keys), "left"), latest.columns, new_closes
    )
    reason = (
        F.when(F.isnull("version"), "no_model")
        .when(~F.col("is_fit"), "failed_fit")
        .when(F.datediff("last_date", "train_end") > max_age_days, "stale")
    )
    to_retrain = series_status.withColumn("reason", reason).filter(
        F.isnotnull("reason")
    )
    return to_retrain.select(
        *keys, "reason", "last_date", "last_close", "version", "train_end", "new_closes"
    )
