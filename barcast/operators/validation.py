"""Out-of-sample backtests that score ARMA and the naive model on the same returns in the same units."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.defaults import BACKTEST_DAYS, NAIVE, PAIR_KEYS, SARIMA
from barcast.functions.arma import apply_kalman_filter, return_mean
from barcast.operators.fitting import can_fit, fit_collected_returns, collect_returns


def _mean_power(errors_col: str, power: int) -> Column:
    return F.aggregate(
        errors_col, F.lit(0.0), lambda acc, x: acc + F.pow(F.abs(x), power)
    ) / F.size(errors_col)


def _fit_train_split(splits: DataFrame, test_size: int) -> DataFrame:
    """Fit on the first ``n_train`` returns of each row and hold out the next ``test_size`` as ``test``."""
    train_size = F.greatest("n_train", F.lit(0))
    slices = {
        "test": F.slice("returns", train_size + 1, test_size),
        "returns": F.slice("returns", 1, train_size),
    }
    return fit_collected_returns(splits.withColumns(slices).filter(can_fit()))


def fit_with_holdout(
    returns: DataFrame, n: int = BACKTEST_DAYS, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Fit each series with its last ``n`` returns held out in the ``test`` array, dropping any that cannot be fitted."""
    return _fit_train_split(
        collect_returns(returns, keys).withColumn("n_train", F.col("n_returns") - n), n
    )


def holdout_scores(
    returns: DataFrame, n: int = BACKTEST_DAYS, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Hold out the last ``n`` returns and score one multi-step forecast of them against a zero-return baseline."""
    errors = F.transform("test", lambda actual, index: actual - return_mean(index + 1))
    scores = (
        fit_with_holdout(returns, n, keys)
        .withColumn("errors", errors)
        .select(
            *keys,
            *("n_train", "phi", "theta", "sigma2", "loglik", "next_mean"),
            _mean_power("errors", 1).alias("sarima_mae"),
            F.sqrt(_mean_power("errors", 2)).alias("sarima_rmse"),
            _mean_power("test", 1).alias("naive_mae"),
            F.sqrt(_mean_power("test", 2)).alias("naive_rmse"),
        )
    )
    return scores.withColumn(
        "winner",
        F.when(F.col("sarima_mae") < F.col("naive_mae"), SARIMA).otherwise(NAIVE),
    )


def walk_forward_scores(
    returns: DataFrame,
    n_folds: int = 6,
    fold_size: int = 30,
    keys: Sequence[str] = PAIR_KEYS,
) -> DataFrame:
    """Run walk-forward validation: refit before each of the last ``n_folds`` folds and score one-step-ahead forecasts.

    Series with fewer than ``n_folds * fold_size`` returns are dropped.
    """
    total_test_size = n_folds * fold_size
    collected = collect_returns(
        returns, keys, F.sort_array(F.collect_list("date")).alias("dates")
    )
    splits = (
        collected.filter(F.col("n_returns") >= total_test_size)
        .withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(n_folds))))
        .withColumn(
            "n_train",
            F.col("n_returns") - total_test_size + (F.col("fold") - 1) * fold_size,
        )
        .withColumn("dates", F.slice("dates", F.col("n_train") + 1, fold_size))
    )
    scored = _fit_train_split(splits, fold_size).withColumn(
        "scores", apply_kalman_filter("test")
    )
    return scored.select(
        *keys,
        "fold",
        "n_train",
        F.array_min("dates").alias("test_start"),
        F.array_max("dates").alias("test_end"),
        "phi",
        "theta",
        "loglik",
        F.col("scores.model_mae").alias("sarima_mae"),
        "scores.naive_mae",
    )
