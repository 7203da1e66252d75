"""Reporting datasets for downstream consumers: active forecasts and forecast-versus-actual chart data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.defaults import HISTORY_DAYS, MODELS, PAIR_KEYS, SARIMA
from barcast.functions.clock import day_of, days_after
from barcast.operators.series import (
    asof_join_prior_close,
    last_observation,
    reindex_to_calendar,
)

ACTUAL = "ACTUAL"


def _runs(selections: DataFrame, keys: Sequence[str]) -> DataFrame:
    return selections.select(
        *keys, "selected_model", "selected_at", day_of("selected_at").alias("run_date")
    )


def active_run_dates(selections: DataFrame) -> list[date]:
    """Return the distinct dates of the active selections. Filtering on them avoids scanning other forecasts."""
    return selections.agg(F.collect_set(day_of("selected_at"))).first()[0]


def date_forecasts(
    forecast: DataFrame, series: DataFrame, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Add the forecast ``date``: the series' last date plus ``step`` calendar days."""
    last_dates = last_observation(series, keys).select(*keys, "last_date")
    return (
        forecast.join(last_dates, list(keys))
        .withColumn("date", days_after("last_date"))
        .drop("last_date")
    )


def forecasts_for_selection(
    forecasts: DataFrame, selections: DataFrame, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Return all candidate models' forecasts made on the date of each series' active selection."""
    return forecasts.filter(F.col("model").isin(*MODELS)).join(
        _runs(selections, keys), [*keys, "run_date"], "semi"
    )


def missing_forecasts(
    forecasts: DataFrame, selections: DataFrame, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Return the series and candidate models with no forecast on the date of the active selection."""
    expected = _runs(selections, keys).select(
        *keys, "run_date", F.explode(F.lit(list(MODELS))).alias("model")
    )
    return expected.join(forecasts, [*keys, "run_date", "model"], "anti")


def forecast_vs_actual(
    series: DataFrame,
    forecasts: DataFrame,
    selections: DataFrame,
    history_days: int = HISTORY_DAYS,
    keys: Sequence[str] = PAIR_KEYS,
) -> DataFrame:
    """Build chart data from the last ``history_days`` calendar days of closes and the active run's forecasts.

    Only SARIMA rows have lower and upper bounds. Series with no selection, no close or no forecast are omitted.
    """

    def collect_points(
        source: str,
        day: str,
        step: str,
        value: str,
        lower: str = "null",
        upper: str = "null",
    ) -> Column:
        fields = f"{source} as source, date({day}) as date, bigint({step}) as step, {value} as value"
        return F.expr(
            f"collect_list(struct({fields}, double({lower}) as lower, double({upper}) as upper))"
        )

    bounds = (f"if(model = '{SARIMA}', {bound}, null)" for bound in ("lower", "upper"))
    run_forecasts = forecasts.filter(F.col("model").isin(*MODELS)).join(
        _runs(selections, keys), [*keys, "run_date"]
    )
    run_aggs = (
        F.max("selected_at").alias("run_id"),
        F.max("selected_model").alias("winner"),
    )
    predicted = run_forecasts.groupBy(*keys).agg(
        *run_aggs,
        collect_points("model", "null", "step", "mean", *bounds).alias("predicted"),
    )
    closes = collect_points(f"'{ACTUAL}'", "date", "null", "close").alias("actual")
    actual = (
        reindex_to_calendar(series, keys, history_days)
        .groupBy(*keys)
        .agg(F.max("date").alias("last_date"), closes)
    )
    points = predicted.join(actual, list(keys)).select(
        "*", F.inline(F.concat("actual", "predicted"))
    )
    dated_points = points.withColumn(
        "date", F.coalesce("date", days_after("last_date"))
    )
    return dated_points.select(
        *keys, "source", "date", "run_id", "winner", "value", "lower", "upper"
    )


def served_forecasts(
    series: DataFrame,
    forecasts: DataFrame,
    selections: DataFrame,
    keys: Sequence[str] = PAIR_KEYS,
) -> DataFrame:
    """Return each active model's forecast with dates. A model with no forecast yields a single row with step 0."""
    runs = _runs(selections, keys)
    forecast_steps = forecasts.withColumnRenamed("model", "selected_model")
    served = runs.join(
        asof_join_prior_close(runs, series, "run_date", keys),
        [*keys, "run_date"],
        "left",
    ).join(forecast_steps, [*keys, "run_date", "selected_model"], "left")
    return served.select(
        *keys,
        F.coalesce("step", F.lit(0)).alias("step"),
        "selected_model",
        "selected_at",
        days_after("origin_date").alias("date"),
        "mean",
        "lower",
        "upper",
    )
