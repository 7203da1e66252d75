"""Detect model drift from live one-step forecast errors.

Each model's tracking state is a row of bounded size. It stores the raw ``recent`` returns, but only error sums and
the resulting filter state for the older ``settled`` returns, so it can be updated incrementally with each batch.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.defaults import PAIR_KEYS
from barcast.functions.arma import (
    ESTIMATE_COLUMNS,
    apply_kalman_filter,
    has_valid_state,
)
from barcast.functions.numeric import collect_sorted_values
from barcast.operators.registry import latest_estimates
from barcast.operators.series import calendar_returns

# Maps each ``apply_kalman_filter`` metric to the column that holds its sum over the settled returns.
_METRIC_SUM_COLUMNS = {
    "model_mae": "missed",
    "naive_mae": "moved",
    "variance_ratio": "squares",
}


@dataclass(frozen=True)
class DriftRule:
    """Drift thresholds, evaluated on both the last ``window`` returns and all returns since training.

    At least ``min_returns`` returns are required. A model is degraded if its MAE exceeds ``max_error_ratio`` times
    that of a naive no-change forecast, or if its error variance differs from the predicted variance by more than a
    factor of ``max_variance_ratio`` in either direction, which invalidates its prediction intervals.
    """

    min_returns: int = 15
    max_error_ratio: float = 1.1
    max_variance_ratio: float = 2.5
    window: int = 30


def _initial_tracking_state() -> dict[str, Column]:
    state = {
        "next_mean": F.col("trained_mean"),
        "next_var": F.col("trained_var"),
        "state_date": F.col("train_end"),
    }
    metric_sums = dict.fromkeys(_METRIC_SUM_COLUMNS.values(), F.lit(0.0))
    return {
        **state,
        "settled": F.lit(0).cast("bigint"),
        **metric_sums,
        "recent": F.array().cast("array<double>"),
    }


def init_tracking_state(
    models: DataFrame, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Create the initial tracking state for registered models, with no returns processed."""
    trained_cols = ("next_mean as trained_mean", "next_var as trained_var")
    return models.selectExpr(
        *keys, "version", "train_end", *ESTIMATE_COLUMNS, *trained_cols
    ).withColumns(_initial_tracking_state())


def reset_on_late_closes(state_df: DataFrame) -> DataFrame:
    """Reset a model's tracking state on late-arriving closes, where ``since`` is on or before ``state_date``."""
    is_late = F.col("since") <= F.col("state_date")
    reset_cols = {
        name: F.when(is_late, value).otherwise(F.col(name))
        for name, value in _initial_tracking_state().items()
    }
    return state_df.withColumns(reset_cols).drop("since")


def update_tracking_state(
    state_df: DataFrame,
    series: DataFrame,
    rule: DriftRule = DriftRule(),
    keys: Sequence[str] = PAIR_KEYS,
) -> DataFrame:
    """Update each usable model with the returns after its ``state_date``. ``series`` may omit rows before that date."""
    watermarks = state_df.filter(has_valid_state()).select(*keys, "state_date")
    new_returns = (
        calendar_returns(series, keys)
        .join(watermarks, list(keys))
        .filter("date > state_date")
        .groupBy(*keys)
    )
    new_returns = new_returns.agg(
        collect_sorted_values("log_return", "date").alias("unseen"),
        F.max("date").alias("last_return"),
    )
    returns = F.coalesce(F.concat("recent", "unseen"), "recent")
    num_evicted = F.greatest(F.size(returns) - rule.window, F.lit(0))
    split_cols = {
        "leaving": F.slice(returns, 1, num_evicted),
        "recent": F.slice(returns, num_evicted + 1, rule.window),
    }
    updated_df = state_df.join(new_returns, list(keys), "left").withColumns(split_cols)
    updated_df = updated_df.withColumn(
        "after", F.when(F.size("leaving") > 0, apply_kalman_filter("leaving"))
    )
    return updated_df.withColumns(
        {
            **{
                name: F.coalesce(f"after.{name}", name)
                for name in ("next_mean", "next_var")
            },
            **{
                name: F.expr(f"{name} + zeroifnull(after.{metric} * size(leaving))")
                for metric, name in _METRIC_SUM_COLUMNS.items()
            },
            "settled": F.col("settled") + F.size("leaving"),
            "state_date": F.coalesce("last_return", "state_date"),
        }
    ).select(state_df.columns)


def find_degraded_states(
    state_df: DataFrame, rule: DriftRule = DriftRule(), keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Find series that need a new model, with the ``reason`` and failing metrics, preferring recent over overall.

    The reason is ``no_usable_model``, ``worse_than_naive`` or ``variance_shift``.
    """

    def check_drift(metrics: dict[str, Column]) -> Column:
        is_worse_than_naive = (
            metrics["model_mae"] > rule.max_error_ratio * metrics["naive_mae"]
        )
        has_variance_shift = ~metrics["variance_ratio"].between(
            1 / rule.max_variance_ratio, rule.max_variance_ratio
        )
        reason = (
            F.when(is_worse_than_naive, "worse_than_naive")
            .otherwise("variance_shift")
            .alias("reason")
        )
        result = F.struct(
            reason, *(value.alias(name) for name, value in metrics.items())
        )
        return F.when(
            (num_returns >= rule.min_returns)
            & (is_worse_than_naive | has_variance_shift),
            result,
        )

    num_returns = F.col("settled") + F.size("recent")
    recent_metrics = {metric: F.col("lately")[metric] for metric in _METRIC_SUM_COLUMNS}
    metric_sums = {
        metric: F.col(name) + recent_metrics[metric] * F.size("recent")
        for metric, name in _METRIC_SUM_COLUMNS.items()
    }
    overall_metrics = {
        metric: F.try_divide(total, num_returns)
        for metric, total in metric_sums.items()
    }
    evaluated_df = state_df.withColumn(
        "lately", F.when(has_valid_state(), apply_kalman_filter("recent"))
    )
    evaluated_df = evaluated_df.withColumn(
        "verdict", F.coalesce(check_drift(recent_metrics), check_drift(overall_metrics))
    )
    return evaluated_df.filter("lately is null or verdict is not null").select(
        *keys,
        F.coalesce("verdict.reason", F.lit("no_usable_model")).alias("reason"),
        F.when(F.isnotnull("lately"), num_returns).alias("new_returns"),
        *(f"verdict.{metric}" for metric in _METRIC_SUM_COLUMNS),
    )


def find_degraded_models(
    models: DataFrame,
    series: DataFrame,
    rule: DriftRule = DriftRule(),
    keys: Sequence[str] = PAIR_KEYS,
) -> DataFrame:
    """Run ``find_degraded_states`` on each series' latest model, using all returns since training as one batch."""
    state_df = update_tracking_state(
        init_tracking_state(latest_estimates(models, keys), keys), series, rule, keys
    )
    return find_degraded_states(
        series.select(*keys).distinct().join(state_df, list(keys), "left"), rule, keys
    )
