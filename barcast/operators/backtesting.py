"""Naive and SARIMA backtests used to select the active model.

In the default ``replay`` mode, the naive model is scored in price units and the stored SARIMA model is scored
in-sample in return units, so the price level can determine which model is selected. In ``holdout`` mode, both are
scored on the same out-of-sample returns.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.defaults import (
    BACKTEST_DAYS,
    BACKTEST_MODES,
    METRICS,
    NAIVE,
    PAIR_KEYS,
    SARIMA,
)
from barcast.functions.arma import return_mean
from barcast.functions.clock import stamp
from barcast.functions.metrics import error_metrics
from barcast.functions.numeric import is_finite
from barcast.operators.series import (
    calendar_returns,
    consecutive_closes,
    tail_days,
    tail_rows,
    training_returns,
    with_position,
)
from barcast.operators.validation import fit_with_holdout


def filter_finite_pairs(predictions: DataFrame) -> DataFrame:
    """Keep the rows where ``y_true`` and ``y_pred`` are both finite."""
    return predictions.filter(is_finite("y_true", "y_pred"))


def naive_one_step(series: DataFrame, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """Return each close as ``y_true`` with the previous calendar day's close as ``y_pred``."""
    closes = consecutive_closes(series, keys)
    return closes.select(
        *keys,
        "date",
        F.col("close").alias("y_true"),
        F.col("prev_close").alias("y_pred"),
    )


def align_by_step(
    actuals: DataFrame,
    forecast: DataFrame,
    value_col: str = "log_return",
    keys: Sequence[str] = PAIR_KEYS,
) -> DataFrame:
    """Join the k-th oldest actual in ``value_col`` to the ``mean`` of forecast step k, by position rather than date."""
    observed = with_position(actuals, keys).select(
        *keys, "date", "position", F.col(value_col).alias("y_true")
    )
    predicted = forecast.select(
        *keys, F.col("step").alias("position"), F.col("mean").alias("y_pred")
    )
    # Force a sort-merge join: Spark estimates forecast size from models, not steps, and might broadcast a large one.
    return observed.join(predicted.hint("merge"), [*keys, "position"])


def sarima_replay(
    models: DataFrame,
    series: DataFrame,
    n: int = BACKTEST_DAYS,
    keys: Sequence[str] = PAIR_KEYS,
) -> DataFrame:
    """Align the last ``n`` returns by position with a single multi-step forecast from each series' model.

    Each step's mean has a closed form, so it is computed directly on the return's row without joining a forecast.
    """
    test_returns = with_position(
        tail_rows(calendar_returns(series, keys), n, keys), keys
    )
    predictions = test_returns.join(models, list(keys)).select(
        *keys,
        "version",
        "date",
        "position",
        F.col("log_return").alias("y_true"),
        return_mean(F.col("position")).alias("y_pred"),
    )
    return filter_finite_pairs(predictions)


def _is_holdout(mode: str) -> bool:
    if mode not in BACKTEST_MODES:
        raise ValueError(f"mode must be one of {BACKTEST_MODES}, not {mode!r}")
    return mode == "holdout"


def _explode_holdout_returns(refitted: DataFrame) -> DataFrame:
    """Explode each holdout fit's ``test`` array into ``log_return`` rows with a zero-based ``offset``."""
    return refitted.select(
        *refitted.drop("test").columns,
        F.posexplode("test").alias("offset", "log_return"),
    )


def naive_backtest(
    series: DataFrame,
    days: int = BACKTEST_DAYS,
    mode: str = "replay",
    keys: Sequence[str] = PAIR_KEYS,
    refitted: DataFrame | None = None,
) -> DataFrame:
    """Score the naive forecast on the last ``days`` calendar days of prices (replay) or ``days`` returns (holdout).

    In holdout mode, passing the SARIMA fits as ``refitted`` restricts scoring to their series and ``test`` returns.
    """
    if _is_holdout(mode):
        if refitted is None:
            test_returns = tail_rows(calendar_returns(series, keys), days, keys)
        else:
            test_returns = _explode_holdout_returns(refitted)
        predictions = test_returns.withColumns(
            {"y_true": F.col("log_return"), "y_pred": F.lit(0.0)}
        )
    else:
        predictions = naive_one_step(tail_days(series, days, keys), keys)
    extra_cols = {
        "model": F.lit(NAIVE),
        "model_version": F.lit(None).cast("bigint"),
        "backtest_days": F.lit(days),
    }
    return predictions.groupBy(*keys).agg(*error_metrics()).withColumns(extra_cols)


def sarima_backtest(
    models: DataFrame,
    series: DataFrame,
    n: int = BACKTEST_DAYS,
    mode: str = "replay",
    keys: Sequence[str] = PAIR_KEYS,
    refitted: DataFrame | None = None,
) -> DataFrame:
    """Score ``sarima_replay`` in return units, using the stored model or a refit holding out the last ``n`` returns.

    The stored model's forecast starts at the end of its training data, so replay mode is not out-of-sample. It also
    treats log returns as already relative and reports ``mae`` as ``mape``. Pass existing holdout fits as
    ``refitted`` to reuse them. If they include their ``test`` returns, the series is not read again.
    """
    extra_cols = {"model": F.lit(SARIMA), "backtest_days": F.lit(n)}
    if _is_holdout(mode):
        refitted = (
            fit_with_holdout(training_returns(series, keys=keys), n, keys)
            if refitted is None
            else refitted
        )
        models = refitted.join(models.select(*keys, "version"), list(keys))
    else:
        extra_cols["mape"] = F.col("mae")
    if _is_holdout(mode) and "test" in refitted.columns:
        prediction_cols = {
            "y_true": F.col("log_return"),
            "y_pred": return_mean(F.col("offset") + 1),
        }
        predictions = filter_finite_pairs(
            _explode_holdout_returns(models).withColumns(prediction_cols)
        )
    else:
        predictions = sarima_replay(models, series, n, keys)
    return (
        predictions.groupBy(*keys, F.col("version").alias("model_version"))
        .agg(*error_metrics())
        .withColumns(extra_cols)
    )


def build_backtest_records(
    scores: DataFrame, run_time: datetime, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Build backtest log records with nested metrics. The ID depends only on the series, model and run time."""
    return scores.select(
        F.xxhash64(*keys, "model", stamp(run_time)).alias("backtest_id"),
        "model",
        *keys,
        "model_version",
        "backtest_days",
        F.struct(*METRICS, "observations").alias("metrics"),
        stamp(run_time).alias("run_timestamp"),
    )


def backtest_predictions(
    models: DataFrame,
    series: DataFrame,
    n: int = BACKTEST_DAYS,
    keys: Sequence[str] = PAIR_KEYS,
) -> DataFrame:
    """Return the row-level actuals and predictions used to compute both backtest scores."""
    naive = with_position(
        naive_one_step(tail_days(series, n, keys), keys), keys
    ).withColumn("model", F.lit(NAIVE))
    sarima = (
        sarima_replay(models, series, n, keys)
        .drop("version")
        .withColumn("model", F.lit(SARIMA))
    )
    abs_error = F.abs(F.col("y_true") - F.col("y_pred")).alias("abs_error")
    return naive.unionByName(sarima).select(
        *keys, "model", "date", "position", "y_true", "y_pred", abs_error
    )
