"""How stored forecasts fared against the closes that came later.

A stored forecast has no target date. Its origin is the series' latest close dated before the run date, and step k
points k calendar days past the origin.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.defaults import BAND_ALPHA, NAIVE, NAIVE_HORIZON, PAIR_KEYS, SARIMA
from barcast.functions.clock import day_of, days_after
from barcast.functions.metrics import error_metrics, mae, mape, rmse
from barcast.functions.numeric import is_finite
from barcast.operators.series import (
    date_window,
    asof_join_prior_close,
    reindex_to_calendar,
)

# SARIMA counts as better in hindsight only if it wins by more than this.
HINDSIGHT_MARGIN = 1e-12

# Sketch accuracy of the empirical band: ranks are off by at most one part in this many.
BAND_ACCURACY = 1000


def with_target_date(
    forecasts: DataFrame, series: DataFrame, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Add ``target_date`` to the forecast rows that have an origin."""
    origins = asof_join_prior_close(forecasts, series, "run_date", keys).drop(
        "origin_close"
    )
    dated = forecasts.join(origins, [*keys, "run_date"]).withColumn(
        "target_date", days_after("origin_date")
    )
    return dated.drop("origin_date")


def _actuals(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    return series.select(
        *keys, F.col("date").alias("target_date"), F.col("close").alias("actual")
    )


def with_actual(
    forecasts: DataFrame, series: DataFrame, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """The forecast rows whose target date has a close, with that ``actual``. A target is never moved."""
    return with_target_date(forecasts, series, keys).join(
        _actuals(series, keys), [*keys, "target_date"]
    )


def realized_errors(
    forecasts: DataFrame, series: DataFrame, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Errors in price units by series, model and step, over all run dates."""
    scored = with_actual(forecasts.filter(is_finite("mean")), series, keys)
    return scored.groupBy(*keys, "model", "step").agg(*error_metrics("actual", "mean"))


def band_outcomes(
    forecasts: DataFrame, series: DataFrame, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """SARIMA rows with a proper band and an actual. ``side`` is ``below``, ``above``, or null inside the band."""
    has_band = (
        (F.col("model") == SARIMA)
        & is_finite("lower", "upper")
        & (F.col("lower") <= F.col("upper"))
    )
    side = F.when(F.col("actual") < F.col("lower"), "below").when(
        F.col("actual") > F.col("upper"), "above"
    )
    judged = with_actual(forecasts.filter(has_band), series, keys)
    return judged.select(
        *keys,
        "run_date",
        "step",
        "target_date",
        "actual",
        "lower",
        "upper",
        side.alias("side"),
    )


def band_breaches(
    forecasts: DataFrame, series: DataFrame, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """The SARIMA rows whose actual fell strictly outside the band."""
    return band_outcomes(forecasts, series, keys).filter(F.isnotnull("side"))


def band_coverage(
    forecasts: DataFrame, series: DataFrame, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """How often the actual fell inside the SARIMA band, and how wide that was, by run month and step."""
    outcomes = band_outcomes(forecasts, series, keys)
    return outcomes.groupBy(F.trunc("run_date", "month").alias("month"), "step").agg(
        F.count("*").alias("observations"),
        F.count_if(F.col("side") == "below").alias("below"),
        F.count_if(F.col("side") == "above").alias("above"),
        F.avg(F.isnull("side").cast("double")).alias("coverage"),
        F.avg((F.col("upper") - F.col("lower")) / F.col("actual")).alias("mean_width"),
    )


def evaluate_selections(
    selections: DataFrame,
    forecasts: DataFrame,
    series: DataFrame,
    keys: Sequence[str] = PAIR_KEYS,
) -> DataFrame:
    """Whether each selection chose the model that then did better, on the steps that both forecast."""
    run = [*keys, "run_date"]
    means = [
        F.max(F.when(F.col("model") == model, F.col("mean"))).alias(model)
        for model in (NAIVE, SARIMA)
    ]
    steps = (
        with_actual(forecasts, series, keys).groupBy(*run, "step", "actual").agg(*means)
    )
    runs = (
        steps.filter(is_finite(NAIVE, SARIMA))
        .groupBy(*run)
        .agg(
            F.count("*").alias("steps"),
            mae("actual", NAIVE).alias("naive_mae"),
            mae("actual", SARIMA).alias("sarima_mae"),
        )
    )
    chosen = selections.select(
        "selection_id", *keys, "selected_model", day_of("selected_at").alias("run_date")
    )
    best = F.when(
        F.col("naive_mae") - F.col("sarima_mae") > HINDSIGHT_MARGIN, SARIMA
    ).otherwise(NAIVE)
    judged = chosen.distinct().join(runs, run).withColumn("best_model", best)
    was_right = (F.col("selected_model") == F.col("best_model")).alias("was_right")
    return judged.select(
        "selection_id",
        *keys,
        "selected_model",
        "steps",
        "naive_mae",
        "sarima_mae",
        "best_model",
        was_right,
    )


def revisions(
    forecasts: DataFrame, series: DataFrame, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """How a model's forecast of one target day changed, for the days that at least two runs forecast."""
    target = [*keys, "model", "target_date"]
    dated = with_target_date(
        forecasts.filter(is_finite("mean")), series, keys
    ).repartition(*keys, "target_date")
    change = F.abs(
        F.col("mean")
        - F.lag("mean").over(Window.partitionBy(*target).orderBy("run_date"))
    )
    revised = (
        dated.withColumn("change", change)
        .groupBy(*target)
        .agg(
            F.count("*").alias("runs"),
            F.min_by("mean", "run_date").alias("first_mean"),
            F.max_by("mean", "run_date").alias("last_mean"),
            F.max("change").alias("largest_change"),
        )
        .filter(F.col("runs") >= 2)
    )
    return revised.join(_actuals(series, keys), [*keys, "target_date"], "left").select(
        *revised.columns, "actual"
    )


def _aggregate_by_step(
    series: DataFrame,
    horizon: int,
    measures: Callable[[str], list[Column]],
    keys: Sequence[str],
    *extra: Column,
) -> DataFrame:
    """Per series and ``step``, the ``measures`` of a column with the close exactly that many calendar days later."""
    # On a full calendar such a close is a plain lead, so rows are neither joined nor multiplied by the horizon.
    later = {
        f"later_{step}": F.lead("close", step).over(date_window(keys))
        for step in range(1, horizon + 1)
    }
    steps = [
        F.struct(
            F.lit(step).cast("bigint").alias("step"),
            F.count(name).alias("observations"),
            *measures(name),
        )
        for step, name in enumerate(later, start=1)
    ]
    origins = (
        reindex_to_calendar(series, keys)
        .withColumns(later)
        .filter(F.isnotnull("close"))
    )
    wide = origins.groupBy(*keys).agg(F.array(*steps).alias("steps"), *extra)
    return (
        wide.select("*", F.inline("steps"))
        .drop("steps")
        .filter(F.col("observations") > 0)
    )


def naive_errors_by_step(
    series: DataFrame, horizon: int = NAIVE_HORIZON, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """The error of the no-change forecast at each step, with every close of the history as an origin."""

    def errors(later: str) -> list[Column]:
        return [
            metric(later, "close").alias(metric.__name__)
            for metric in (mae, rmse, mape)
        ]

    return _aggregate_by_step(series, horizon, errors, keys)


def empirical_naive_bands(
    series: DataFrame,
    horizon: int = NAIVE_HORIZON,
    alpha: float = BAND_ALPHA,
    min_observations: int = 10,
    keys: Sequence[str] = PAIR_KEYS,
) -> DataFrame:
    """The naive forecast with a band from sketched quantiles of the series' own past moves over each step."""

    def moves(later: str) -> list[Column]:
        return [
            F.percentile_approx(
                F.try_divide(later, "close"), levels, BAND_ACCURACY
            ).alias("moves")
        ]

    levels = F.lit([alpha / 2, 1 - alpha / 2])
    steps = _aggregate_by_step(
        series, horizon, moves, keys, F.max_by("close", "date").alias("mean")
    )
    bounds = [
        (F.col("mean") * F.col("moves")[index]).alias(name)
        for index, name in enumerate(("lower", "upper"))
    ]
    return steps.filter(F.col("observations") >= min_observations).select(
        *keys, "step", "observations", "mean", *bounds
    )
