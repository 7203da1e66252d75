"""Naive and model-based forecasts, implemented entirely with native column expressions."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barcast.defaults import (
    BAND_ALPHA,
    NAIVE,
    NAIVE_HORIZON,
    PAIR_KEYS,
    SARIMA,
    SARIMA_HORIZON,
)
from barcast.functions import arma
from barcast.functions.clock import days_after, stamp
from barcast.functions.numeric import dot, collect_sorted_values
from barcast.operators.series import calendar_returns, last_observation

# Price bands are defined using the normal quantile rounded to ten decimals: 1.2815515655 for 80%.
PRICE_QUANTILE_DECIMALS = 10


def explode_horizon(df: DataFrame, horizon: int) -> DataFrame:
    """Repeat each row for ``step`` 1 to ``horizon``."""
    if horizon < 1:
        raise ValueError(f"horizon must be at least 1, not {horizon}")
    return df.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(horizon).cast("bigint")))
    )


def _cumulative_step_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def stamp_run(df: DataFrame, run_time: datetime) -> DataFrame:
    """Add ``run_date`` and ``run_timestamp``. Both are fixed for the whole run, even if it crosses midnight."""
    return df.withColumns(
        {"run_date": stamp(run_time).cast("date"), "run_timestamp": stamp(run_time)}
    )


def forecast_last_close(
    origins: DataFrame, horizon: int, keys: Sequence[str]
) -> DataFrame:
    """Return a naive forecast from each row's ``last_close``."""
    forecast_columns = [
        F.col("last_close").alias(name) for name in ("mean", "lower", "upper")
    ]
    return explode_horizon(origins, horizon).select(
        *keys, "step", F.lit(NAIVE).alias("model"), *forecast_columns
    )


def naive_forecast(
    series: DataFrame, horizon: int = NAIVE_HORIZON, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Forecast each series using its last close as the mean and both bounds at every step."""
    return forecast_last_close(last_observation(series, keys), horizon, keys)


def historical_naive_forecasts(
    series: DataFrame,
    start_date: date,
    end_date: date,
    horizon: int = NAIVE_HORIZON,
    keys: Sequence[str] = PAIR_KEYS,
) -> DataFrame:
    """Backfill naive forecasts for each ``run_date`` in an inclusive range, using only closes before that date."""
    if start_date > end_date:
        raise ValueError(f"the first day {start_date} is after the last day {end_date}")
    # Only the latest close before the start date is needed, so those rows are aggregated before the shuffle.
    valid_from = F.greatest(F.date_add("date", 1), F.lit(start_date))
    origins = last_observation(
        series.filter(F.col("date") < end_date).withColumn("since", valid_from),
        (*keys, "since"),
    )
    valid_to = F.coalesce(
        F.date_sub(F.lead("since").over(Window.partitionBy(*keys).orderBy("since")), 1),
        F.lit(end_date),
    )
    runs = origins.withColumn("until", valid_to).withColumn(
        "run_date", F.explode(F.sequence("since", "until"))
    )
    return forecast_last_close(runs, horizon, (*keys, "run_date"))


def forecast_returns(models: DataFrame, horizon: int = SARIMA_HORIZON) -> DataFrame:
    """Forecast the return ``mean`` and standard error ``se`` of each ARMA(1,1) model at each step after training."""
    moments = {
        "mean": arma.return_mean(F.col("step")),
        "se": F.sqrt(arma.return_variance("step")),
    }
    return explode_horizon(models, horizon).withColumns(moments)


def forecast_from_state(
    models: DataFrame, horizon: int = SARIMA_HORIZON, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Forecast returns like ``forecast_returns``, but for ``fit_sarima`` models of any order."""
    state_dim = F.size("state")

    def zero_pad(coefficients: str) -> Column:
        return F.concat(
            coefficients, F.array_repeat(F.lit(0.0), state_dim - F.size(coefficients))
        )

    def apply_transition(weights: Column, _: Column) -> Column:
        return F.array_prepend(
            F.slice(weights, 1, state_dim - 1), dot(weights, zero_pad("ar"))
        )

    # The return at each step is a weighted sum of the final state, plus the shocks that occur after training.
    initial_weights = F.array_prepend(
        F.array_repeat(F.lit(0.0), state_dim - 1), F.lit(1.0)
    ).cast("array<double>")
    weights = F.aggregate(
        F.array_repeat(F.lit(0), (F.col("step") - 1).cast("int")),
        initial_weights,
        apply_transition,
    )
    weighted = explode_horizon(models, horizon).withColumn("weights", weights)
    squared_response = F.pow(
        dot("weights", zero_pad("ar")) + dot("weights", zero_pad("ma")), 2
    )
    variance_factor = (
        1
        + F.sum(squared_response).over(_cumulative_step_window(keys))
        - squared_response
    )
    state_variance = dot(
        "weights", F.transform("state_cov", lambda row: dot("weights", row))
    )
    se = F.sqrt(F.col("sigma2") * variance_factor + state_variance)
    return weighted.withColumns({"mean": dot("weights", "state"), "se": se}).drop(
        "weights"
    )


def forecast_interval(
    forecast: DataFrame, alpha: float = BAND_ALPHA, decimals: int = 15
) -> DataFrame:
    """Add the ``lower`` and ``upper`` bounds of the normal ``1 - alpha`` prediction interval around ``mean``."""
    margin = round(arma.band_quantile(alpha), decimals) * F.col("se")
    return forecast.withColumns(
        {"lower": F.col("mean") - margin, "upper": F.col("mean") + margin}
    )


def returns_to_prices(
    forecast: DataFrame, last_closes: DataFrame, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Convert the ``mean``, ``lower`` and ``upper`` log returns to prices by compounding each from the last close."""
    prices = {
        name: F.col("last_close")
        * F.exp(F.sum(name).over(_cumulative_step_window(keys)))
        for name in ("mean", "lower", "upper")
    }
    return forecast.join(last_closes, list(keys)).withColumns(prices)


def sarima_forecast(
    models: DataFrame,
    series: DataFrame,
    horizon: int = SARIMA_HORIZON,
    alpha: float = BAND_ALPHA,
    keys: Sequence[str] = PAIR_KEYS,
) -> DataFrame:
    """Forecast prices from the last close with a compounded band. Expects one usable model per series.

    The band accumulates per-step bounds, so it widens in proportion to the step rather than its square root and
    covers far more than ``1 - alpha``. Use ``price_interval`` for the true prediction interval.
    """
    returns = forecast_interval(
        forecast_returns(models, horizon), alpha, PRICE_QUANTILE_DECIMALS
    )
    prices = returns_to_prices(returns, last_observation(series, keys), keys)
    return prices.select(
        *keys, "step", F.lit(SARIMA).alias("model"), "mean", "lower", "upper"
    )


def price_interval(
    models: DataFrame,
    series: DataFrame,
    horizon: int = SARIMA_HORIZON,
    alpha: float = BAND_ALPHA,
    keys: Sequence[str] = PAIR_KEYS,
) -> DataFrame:
    """Return the median price and ``1 - alpha`` interval per date, from the distribution of cumulative returns."""
    phi = F.col("phi")
    theta = F.col("theta")
    sigma2 = F.col("sigma2")
    origins = models.filter(arma.has_valid_state()).join(
        last_observation(series, keys), list(keys)
    )
    # The gain is the weight of the one-step-ahead forecast, or its error, in the cumulative return at each step.
    ar_decay = F.pow(phi, F.col("step") - 1)
    steps = explode_horizon(origins, horizon).withColumn(
        "gain", F.sum(ar_decay).over(_cumulative_step_window(keys))
    )
    gain = F.col("gain")
    variance_factor = F.sum(F.pow(1 + (phi + theta) * (gain - ar_decay), 2)).over(
        _cumulative_step_window(keys)
    )
    variance = (F.col("next_var") - sigma2) * gain * gain + sigma2 * variance_factor
    cumulative_returns = steps.withColumns(
        {"mean": F.col("next_mean") * gain, "se": F.sqrt(variance)}
    )
    return forecast_interval(cumulative_returns, alpha, PRICE_QUANTILE_DECIMALS).select(
        *keys,
        "step",
        days_after("last_date").alias("date"),
        (F.col("last_close") * F.exp("mean")).alias("median"),
        (F.col("last_close") * F.exp("lower")).alias("lower"),
        (F.col("last_close") * F.exp("upper")).alias("upper"),
    )


def advance_models(
    models: DataFrame, series: DataFrame, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Update each model's state through the latest return without refitting, and score its one-step forecasts.

    Expects one model per series. Only returns after training are collected, at most one per calendar day.
    """
    valid_models = models.filter(arma.has_valid_state())
    new_returns = (
        calendar_returns(series, keys)
        .join(valid_models.select(*keys, "train_end"), list(keys))
        .filter(F.col("date") > F.col("train_end"))
        .groupBy(*keys)
        .agg(
            collect_sorted_values("log_return", "date").alias("returns"),
            F.max("date").alias("last_return"),
        )
    )
    updated_models = (
        valid_models.join(new_returns, list(keys), "left")
        .withColumn("returns", F.coalesce("returns", F.array().cast("array<double>")))
        .withColumn("after", arma.apply_kalman_filter("returns"))
    )
    return updated_models.select(
        *keys,
        "version",
        F.size("returns").cast("bigint").alias("new_returns"),
        F.coalesce("last_return", "train_end").alias("state_date"),
        "after.*",
    )
