"""Operational summaries of the data that loads and runs wrote to a store, for on-call monitoring."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.defaults import MODELS, PAIR_KEYS, SARIMA, SARIMA_HORIZON, SYMBOL_KEYS
from barcast.functions.clock import to_naive_utc, stamp
from barcast.functions.numeric import collect_sorted_values
from barcast.operators.features import LABEL
from barcast.operators.registry import latest_models
from barcast.operators.rows import union_and_aggregate
from barcast.operators.seasonal import COEFFICIENTS
from barcast.operators.series import last_observation
from barcast.sources.store import Store, format_run_name


def load_summary(
    before: DataFrame,
    after: DataFrame,
    loaded: DataFrame,
    keys: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Summarize a table load per key: the action (added, replaced or kept), row counts and any ``extra_aggs``."""
    before_counts = before.groupBy(*keys).agg(F.count("*").alias("bars_before"))
    after_stats = after.groupBy(*keys).agg(F.count("*").alias("bars"), *extra_aggs)
    loaded_keys = loaded.select(*keys, F.lit(True).alias("is_loaded")).distinct()
    action = (
        F.when(F.isnull("is_loaded"), "kept")
        .when(F.isnull("bars_before"), "added")
        .otherwise("replaced")
    )
    joined = after_stats.join(before_counts, list(keys), "left").join(
        loaded_keys, list(keys), "left"
    )
    bars_before = F.coalesce("bars_before", F.lit(0)).alias("bars_before")
    return joined.select(
        *keys, action.alias("action"), bars_before, *after_stats.columns[len(keys) :]
    )


def run_summary(store: Store, run_time: datetime) -> DataFrame:
    """Summarize a completed run's input, model, scores, winner and output, with one row per pair that has features."""
    run_name = format_run_name(run_time)
    run_time_utc = to_naive_utc(run_time)
    series = last_observation(
        store.read_series(), PAIR_KEYS, F.count("*").alias("feature_rows")
    )
    is_final_step = (
        (F.col("model") == SARIMA)
        & (F.col("step") == SARIMA_HORIZON)
        & (F.col("run_timestamp") == stamp(run_time_utc))
    )
    forecasts = store.read_forecasts(run_date=run_time_utc.date()).withColumn(
        "sarima_final", F.when(is_final_step, F.col("mean"))
    )
    summary = union_and_aggregate(
        PAIR_KEYS,
        series.select("pair", "feature_rows", "last_date", "last_close"),
        store.models.read(run_name).select(
            "pair", "status", "n_returns", "phi", "theta", "next_mean", "loglik"
        ),
        *(
            store.read_backtests(m, run_time_utc).selectExpr(
                "pair", f"metrics.mae as {m.lower()}_mae"
            )
            for m in MODELS
        ),
        store.selections.read(run_name).selectExpr("pair", "selected_model as winner"),
        forecasts.selectExpr("pair", "sarima_final", "step as forecast_rows"),
        store.reports.read_values("run_id", [stamp(run_time_utc)]).selectExpr(
            "pair", "1 as report_rows"
        ),
        counted=("forecast_rows", "report_rows"),
    )
    return summary.filter(F.isnotnull("feature_rows"))


def holdout_run_summary(store: Store, run_time: datetime) -> DataFrame:
    """Return ``run_summary`` with the holdout fit's columns inserted after those of the registered model."""
    estimate_exprs = (
        f"{name} as holdout_{name}" for name in ("phi", "theta", "next_mean", "loglik")
    )
    summary = run_summary(store, run_time)
    fits = store.holdout_fits.read(format_run_name(run_time))
    fits = fits.selectExpr("pair", "n_train", *estimate_exprs)
    insert_at = summary.columns.index("naive_mae")
    return summary.join(fits, "pair", "left").select(
        *summary.columns[:insert_at], *fits.columns[1:], *summary.columns[insert_at:]
    )


def pair_summary(store: Store, run_times: Sequence[datetime]) -> DataFrame:
    """For each pair with features, return row counts per table and the summary of the run that trained its latest model."""
    features = store.features.read().groupBy("pair")
    features = features.agg(
        F.sum("close").alias("close_sum"), F.max_by(LABEL, "date").alias("last_target")
    )
    tables = {
        "raw_rows": store.raw_daily,
        "backtests": store.backtests,
        "selections": store.selections,
        "forecast_rows": store.forecasts,
        "report_rows": store.reports,
    }
    count_inputs = (
        table.read().selectExpr("pair", f"1 as {name}")
        for name, table in tables.items()
    )
    latest_versions = latest_models(
        store.models.read().select("pair", "version", "trained_at")
    )
    totals = union_and_aggregate(
        PAIR_KEYS, features, latest_versions, *count_inputs, counted=tuple(tables)
    )
    runs = reduce(
        DataFrame.union,
        (
            run_summary(store, run_time).withColumn("run", stamp(run_time))
            for run_time in run_times
        ),
    )
    last_run = totals.withColumn("run", F.coalesce("trained_at", stamp(max(run_times))))
    return last_run.join(runs.drop(*tables), ["pair", "run"]).drop("run")


def intraday_run_summary(store: Store, run_time: datetime) -> DataFrame:
    """Summarize a run's model, forecast path, holdout fit, scores and winner for each symbol with a session bar."""
    run_name = format_run_name(run_time)
    coefficients = f"array({', '.join(COEFFICIENTS)})"
    forecasts = store.intraday_forecasts.read_values(
        "run_date", [to_naive_utc(run_time).date()]
    )
    forecast_paths = forecasts.filter(
        (F.col("model") == SARIMA) & (F.col("run_timestamp") == stamp(run_time))
    ).groupBy("symbol")
    mae_exprs = (
        f"if(model = '{model}', metrics.mae, null) as {model.lower()}_mae"
        for model in reversed(MODELS)
    )
    summary = union_and_aggregate(
        SYMBOL_KEYS,
        store.intraday_origins.read(run_name),
        store.seasonal_models.read(run_name).selectExpr(
            "symbol", "'ok' status", f"{coefficients} coefficients", "sigma2"
        ),
        forecast_paths.agg(
            *(
                collect_sorted_values(name, "step").alias(name)
                for name in ("mean", "lower", "upper")
            )
        ),
        store.seasonal_holdout_fits.read(run_name).selectExpr(
            "symbol", f"{coefficients} as holdout_coefficients"
        ),
        store.intraday_backtests.read(run_name).selectExpr("symbol", *mae_exprs),
        store.intraday_selections.read(run_name).selectExpr(
            "symbol", "selected_model as winner"
        ),
    )
    return summary.fillna({"status": "unfit"})


def records_by_run(store: Store, run_times: Sequence[datetime]) -> DataFrame:
    """Return the model version and stored record counts by type for each pair in each of the given runs."""
    models = reduce(
        DataFrame.union,
        (store.models.read(format_run_name(run_time)) for run_time in run_times),
    )
    records_by_kind = {
        "models": models.select(
            "pair", F.col("trained_at").alias("run_timestamp"), "version"
        ),
        "backtests": store.backtests.read().select("pair", "run_timestamp"),
        "selections": store.selections.read().select(
            "pair", F.col("selected_at").alias("run_timestamp")
        ),
        "forecast_rows": store.forecasts.read().select("pair", "run_timestamp"),
    }
    records = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (df.withColumn("kind", F.lit(kind)) for kind, df in records_by_kind.items()),
    )
    count_aggs = [
        F.count_if(F.col("kind") == kind).alias(kind) for kind in records_by_kind
    ]
    run_records = records.filter(F.col("run_timestamp").isin(*map(stamp, run_times)))
    return run_records.groupBy("pair", "run_timestamp").agg(
        F.max("version").alias("version"), *count_aggs
    )
