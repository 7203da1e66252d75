"""Point-in-time backtest of the daily run: replay it for each snapshot using only the data available on that date.

The operators accept arbitrary series keys, so all historical runs are computed together, keyed by pair and ingest date.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.defaults import MODELS, NAIVE, NAIVE_HORIZON, SARIMA
from barcast.functions.arma import ESTIMATE_COLUMNS, can_forecast
from barcast.functions.clock import days_after
from barcast.functions.numeric import is_finite
from barcast.operators import backtesting, forecasting
from barcast.operators.bars import bars_by_ingest_day, select_price_columns
from barcast.operators.features import daily_features, feature_rows
from barcast.operators.fitting import train_models
from barcast.operators.rows import union_and_aggregate, estimate_sort_partitions
from barcast.operators.series import last_observation, filter_valid_closes
from barcast.scratch import workspace
from barcast.sources.store import Store
from barcast.sources.tables import get_parquet_options

RUN_KEYS = ["pair", "ingest_date"]


def replay_runs(raw: DataFrame, store: Store) -> None:
    """Write each historical run's fit, scores, winner and forecasts to the replay tables. Live tables are unchanged."""
    with workspace(store.spark, "replay") as materialize:
        num_partitions = estimate_sort_partitions(store.spark, raw.count())
        as_of_bars = bars_by_ingest_day(raw, tasks=num_partitions).repartition(
            num_partitions, *RUN_KEYS
        )
        closes = feature_rows(as_of_bars, RUN_KEYS).select(*RUN_KEYS, "date", "close")
        closes = materialize(closes, **get_parquet_options(closes))
        series = filter_valid_closes(closes)
        fits = materialize(
            train_models(series, keys=RUN_KEYS).select(
                *RUN_KEYS, "status", "n_returns", *ESTIMATE_COLUMNS, "loglik"
            )
        )
        models = fits.filter(can_forecast()).withColumn("version", F.lit(1))
        runs = union_and_aggregate(
            RUN_KEYS,
            last_observation(closes, RUN_KEYS, F.count("*").alias("feature_rows")),
            fits,
            backtesting.naive_backtest(series, keys=RUN_KEYS).selectExpr(
                *RUN_KEYS, "mae as naive_mae"
            ),
            backtesting.sarima_backtest(models, series, keys=RUN_KEYS).selectExpr(
                *RUN_KEYS, "mae as sarima_mae"
            ),
        )
        best_model = F.when(F.col("sarima_mae") < F.col("naive_mae"), SARIMA).otherwise(
            NAIVE
        )
        runs = runs.withColumn(
            "winner", F.when(is_finite("naive_mae", "sarima_mae"), best_model)
        )
        store.replayed_runs.replace(runs, RUN_KEYS, scope=raw)
        forecasts = forecasting.sarima_forecast(models, series, keys=RUN_KEYS)
        store.replayed_forecasts.replace(
            forecasts.union(forecasting.naive_forecast(series, keys=RUN_KEYS)),
            RUN_KEYS,
            scope=raw,
        )


def realized_scores(raw: DataFrame, store: Store) -> DataFrame:
    """Return each replayed run with the realized price MAE per model, over the steps that have an actual close."""
    runs = store.replayed_runs.read()
    targets = forecasting.explode_horizon(runs, NAIVE_HORIZON).select(
        *RUN_KEYS, "step", days_after("last_date").alias("date")
    )
    features = daily_features(
        select_price_columns(raw),
        tasks=estimate_sort_partitions(store.spark, raw.count()),
    )
    actuals = targets.join(features.select("pair", "date", "close"), ["pair", "date"])
    mean_cols = (
        F.when(F.col("model") == model, F.col("mean")).alias(model) for model in MODELS
    )
    steps = union_and_aggregate(
        [*RUN_KEYS, "step"],
        actuals,
        store.replayed_forecasts.read().select(*RUN_KEYS, "step", *mean_cols),
    )
    mae_aggs = (
        F.avg(F.abs(F.col("close") - F.col(model))).alias(
            f"{model.lower()}_realized_mae"
        )
        for model in MODELS
    )
    scores = steps.groupBy(*RUN_KEYS).agg(
        F.count("close").alias("scored_steps"), *mae_aggs
    )
    return runs.join(scores, RUN_KEYS, "left").fillna({"scored_steps": 0})
