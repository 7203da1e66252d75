"""Select the active model for each series from the backtest log."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.defaults import METRICS, MODELS, NAIVE, PAIR_KEYS, SARIMA, SELECTION_METRIC
from barcast.functions.clock import stamp
from barcast.functions.numeric import is_finite
from barcast.operators.registry import max_versions
from barcast.operators.rows import max_row_per_key, union_and_aggregate

# Ordering columns used to find the latest backtest record.
RECENCY_COLUMNS = ("run_timestamp", "backtest_id")

# Template for the path recorded with a selection, formatted with the lowercase model name and the series key.
MODEL_PATH = "models/%s/%s/latest"


def latest_per_version(
    backtests: DataFrame, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Return the latest backtest record per series, model and model version."""
    return max_row_per_key(
        backtests, (*keys, "model", "model_version"), RECENCY_COLUMNS
    )


def current_backtests(
    backtests: DataFrame, models: DataFrame, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Return each series' latest backtests for the naive model and the highest SARIMA version, even if unusable."""
    # Deduplicate to one record per version first, so a series with a very long log does not skew the join.
    versioned = latest_per_version(backtests, keys).join(
        max_versions(models, keys), list(keys), "left"
    )
    is_latest_sarima = (F.col("model") == SARIMA) & (
        F.col("model_version") == F.col("highest_version")
    )
    eligible = versioned.filter((F.col("model") == NAIVE) | is_latest_sarima).drop(
        "highest_version"
    )
    return max_row_per_key(eligible, (*keys, "model"), RECENCY_COLUMNS)


def current_scores(
    backtests: DataFrame,
    models: DataFrame,
    metric: str = SELECTION_METRIC,
    keys: Sequence[str] = PAIR_KEYS,
) -> DataFrame:
    """Return the current backtest per series and model, with ``metric`` extracted as ``score``."""
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}, not {metric!r}")
    scores = backtests.withColumn("score", F.col("metrics")[metric]).drop(
        "metrics", "backtest_days"
    )
    return current_backtests(scores, models, keys)


def select_best_model(
    scores: DataFrame,
    keys: Sequence[str] = PAIR_KEYS,
    candidates: Sequence[str] = MODELS,
) -> DataFrame:
    """Select the lowest-scoring candidate for each series where every candidate has a finite score.

    Ties are broken by the order of ``candidates``. Scores are compared as stored, without normalizing units.
    """
    ranking_struct = F.struct(
        F.col("score").alias("metric_value"),
        F.array_position(F.lit(list(candidates)), F.col("model")).alias("priority"),
        F.col("model").alias("selected_model"),
        F.when(F.col("model") != NAIVE, F.col("model_version")).alias("model_version"),
        "backtest_id",
    )
    best_scores = (
        scores.filter(is_finite("score") & F.col("model").isin(*candidates))
        .groupBy(*keys)
        .agg(
            F.min(ranking_struct).alias("best"),
            F.max("run_timestamp").alias("scored_at"),
            F.count("*").alias("entrants"),
        )
    )
    return (
        best_scores.filter(F.col("entrants") == len(candidates))
        .select(*keys, "best.*", "scored_at")
        .drop("priority")
    )


def selection_records(
    best_models: DataFrame,
    run_time: datetime,
    metric: str = SELECTION_METRIC,
    keys: Sequence[str] = PAIR_KEYS,
) -> DataFrame:
    """Build a run's selection log records. The ID depends only on series and run, so it is stable across reruns."""
    return best_models.withColumns(
        {
            "selection_id": F.xxhash64(*keys, stamp(run_time)),
            "metric": F.lit(metric),
            "model_path": F.format_string(
                MODEL_PATH, F.lower("selected_model"), F.concat_ws("/", *keys)
            ),
            "selected_at": stamp(run_time),
        }
    )


def active_selections(
    selections: DataFrame, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Return the latest selection for each series."""
    return max_row_per_key(selections, keys, ("selected_at", "selection_id"))


def missing_backtests(
    series: DataFrame,
    backtests: DataFrame,
    scores: DataFrame,
    keys: Sequence[str] = PAIR_KEYS,
    candidates: Sequence[str] = MODELS,
) -> DataFrame:
    """Return the series and models that block a selection, with a ``reason`` and the ``last_tested`` timestamp.

    The reason is ``absent`` if there is no backtest record, ``superseded`` if none is in the current ``scores``, and
    ``no_score`` if the current score is not finite.
    """
    required = series.select(
        *keys,
        F.explode(F.lit(list(candidates))).alias("model"),
        F.lit(True).alias("is_needed"),
    )
    tested = backtests.select(
        *keys, "model", F.col("run_timestamp").alias("last_tested")
    )
    current = scores.select(*keys, "model", "backtest_id", "score")
    coverage = union_and_aggregate((*keys, "model"), required, tested, current).filter(
        "is_needed"
    )
    reason = (
        F.when(F.isnull("last_tested"), "absent")
        .when(F.isnull("backtest_id"), "superseded")
        .when(~is_finite("score"), "no_score")
    )
    return coverage.select(
        *keys, "model", reason.alias("reason"), "last_tested"
    ).filter(F.isnotnull("reason"))


def metric_winners(
    latest_backtests: DataFrame, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Return the best model per series and metric in the current backtests, and whether a series' metrics agree."""

    def compare_models(metric: str) -> Column:
        naive = F.col(NAIVE)[metric]
        sarima = F.col(SARIMA)[metric]
        winner = F.when(sarima < naive, SARIMA).otherwise(NAIVE)
        result = F.struct(
            F.lit(metric).alias("metric"),
            naive.alias("naive_value"),
            sarima.alias("sarima_value"),
            winner.alias("winner"),
        )
        return F.when(is_finite(f"{NAIVE}.{metric}", f"{SARIMA}.{metric}"), result)

    pivoted = latest_backtests.groupBy(*keys).agg(
        *(
            F.max(F.when(F.col("model") == model, F.col("metrics"))).alias(model)
            for model in MODELS
        )
    )
    comparisons = pivoted.withColumn(
        "contests", F.array_compact(F.array(*map(compare_models, METRICS)))
    )
    is_unanimous = F.size(F.array_distinct("contests.winner")) == 1
    return comparisons.select(
        *keys, F.inline("contests"), is_unanimous.alias("unanimous")
    )
