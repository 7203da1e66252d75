"""Fit ARMA models to all series in parallel.

Spark trims each series to its training window, at most 366 returns a year, and collects it into one array row. Each
Arrow batch then holds many series, which NumPy fits together. All pre- and post-processing stays in the JVM.
"""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.defaults import (
    ARIMA_ORDER,
    MIN_TRAIN_RETURNS,
    PAIR_KEYS,
    SEASONAL_ORDER,
    TRAIN_YEARS,
)
from barcast.estimation import arma
from barcast.functions.numeric import collect_sorted_values
from barcast.operators.rows import with_columns_evaluated_once, repartition_for_compute
from barcast.operators.series import calendar_returns, tail_years, with_calendar_return

MIN_SELECTION_RETURNS = 30

_FIT_SCHEMA = (
    "struct<ar: array<double>, ma: array<double>, sigma2: double, loglik: double, "
    "state: array<double>, state_cov: array<array<double>>>"
)


def collect_returns(
    returns: DataFrame, keys: Sequence[str] = PAIR_KEYS, *extra_aggs: Column
) -> DataFrame:
    """Aggregate each series into one row with a date-ordered array of its non-null ``returns`` and their count."""
    returns_array = collect_sorted_values("log_return", "date").alias("returns")
    return returns.groupBy(*keys).agg(
        F.count("log_return").alias("n_returns"), returns_array, *extra_aggs
    )


def can_fit(min_returns: int = MIN_TRAIN_RETURNS) -> Column:
    """Check that the ``returns`` array has at least ``min_returns`` values and is not all zero."""
    return (F.size("returns") >= min_returns) & F.exists(
        "returns", lambda value: value != 0
    )


def _fit_orders(
    returns: Column, orders: Sequence[arma.Order], refine: bool = True
) -> Column:
    """Return an array with one fit per order, or null where ``returns`` is null."""

    @F.pandas_udf(f"array<{_FIT_SCHEMA}>")
    def fit_arma(batch: pd.Series) -> pd.Series:
        fits = iter(arma.fit_models(batch.dropna().tolist(), orders, refine))
        return pd.Series(
            [next(fits) if is_present else None for is_present in batch.notna()],
            dtype=object,
        )

    return fit_arma(returns)


def _build_order(order: Sequence[int], seasonal_order: Sequence[int]) -> arma.Order:
    (p, d, q), (seasonal_p, seasonal_d, seasonal_q, period) = order, seasonal_order
    if d or seasonal_d:
        raise ValueError(
            "returns are differenced already, so both orders of differencing must be 0"
        )
    if min(p, q, seasonal_p, seasonal_q) < 0 or (
        seasonal_p + seasonal_q > 0 and period < 2
    ):
        raise ValueError(
            f"unsupported orders {tuple(order)} and {tuple(seasonal_order)}"
        )
    return arma.Order(p, q, seasonal_p, seasonal_q, period)


def fit_collected_returns(
    collected_df: DataFrame,
    order: Sequence[int] = ARIMA_ORDER,
    seasonal_order: Sequence[int] = SEASONAL_ORDER,
    refine: bool = True,
) -> DataFrame:
    """Replace each row's ``returns`` array with its fitted model. See ``fit_sarima`` for the output columns."""
    fit = _fit_orders(
        F.when(can_fit(), F.col("returns")),
        [_build_order(order, seasonal_order)],
        refine,
    )[0]
    fitted_df = with_columns_evaluated_once(collected_df, fit=fit).select("*", "fit.*")
    return fitted_df.withColumns(
        {
            "status": F.when(F.isnull("loglik"), "unfit").otherwise("ok"),
            "phi": F.get("ar", 0),
            "theta": F.get("ma", 0),
            "next_mean": F.col("state")[0],
            "next_var": F.col("sigma2") + F.col("state_cov")[0][0],
        }
    ).drop("returns", "fit")


def fit_sarima(
    returns: DataFrame,
    order: Sequence[int] = ARIMA_ORDER,
    seasonal_order: Sequence[int] = SEASONAL_ORDER,
    refine: bool = True,
    keys: Sequence[str] = PAIR_KEYS,
) -> DataFrame:
    """Fit each series' returns, assumed evenly spaced, by exact Gaussian maximum likelihood with no intercept.

    ``ar`` and ``ma`` list the coefficients from lag 1 with seasonal factors expanded; ``phi`` and ``theta``
    are their first entries. ``next_mean`` and ``next_var`` give the one-step forecast, while ``state`` and
    ``state_cov`` determine later steps. Series with too few or all-zero returns get ``status`` ``unfit`` and null
    estimates. If ``refine`` is false, only a fixed grid search runs, so the result is exactly reproducible.
    """
    return fit_collected_returns(
        collect_returns(returns, keys), order, seasonal_order, refine
    )


def train_models(
    series: DataFrame, years: int = TRAIN_YEARS, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Fit an ARMA(1,1) model per close series and add its ``train_end``. Series with no returns still get a row."""
    returns = with_calendar_return(
        tail_years(repartition_for_compute(series, *keys), years, keys), keys
    )
    return fit_collected_returns(
        collect_returns(returns, keys, F.max("date").alias("train_end"))
    )


def compare_orders(
    returns: DataFrame, max_p: int = 2, max_q: int = 2, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Fit every order (``p``, ``q``) per series. ``chosen`` marks the lowest AIC; ties go to the smaller model."""
    orders = [arma.Order(p, q) for p in range(max_p + 1) for q in range(max_q + 1)]

    def build_sort_key(fit: Column) -> Column:
        p = F.size(fit["ar"])
        num_terms = F.size(fit["ar"]) + F.size(fit["ma"])
        return F.struct(
            (2 * (num_terms + 1) - 2 * fit["loglik"]).alias("aic"),
            num_terms.alias("terms"),
            p.alias("p"),
        )

    collected_df = collect_returns(returns, keys).where(can_fit(MIN_SELECTION_RETURNS))
    fits = (
        with_columns_evaluated_once(
            collected_df, fits=_fit_orders(F.col("returns"), orders)
        )
        .withColumn("best", F.array_min(F.transform("fits", build_sort_key)))
        .withColumn("fit", F.explode("fits"))
        .withColumn("rank", build_sort_key(F.col("fit")))
    )
    is_best = (F.col("rank") == F.col("best")).alias("chosen")
    return fits.select(
        *keys,
        "rank.p",
        F.size("fit.ma").alias("q"),
        "n_returns",
        "fit.*",
        "rank.aic",
        is_best,
    )


def one_step_residuals(
    models: DataFrame, series: DataFrame, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Compute each return's standardised one-step ``residual`` under its stored model, with the model ``version``.

    The recursion needs each series in a single array, which is at most 300 kB for a century of daily returns.
    """

    @F.pandas_udf("array<double>")
    def compute_residuals(
        returns: pd.Series, phi: pd.Series, theta: pd.Series, sigma2: pd.Series
    ) -> pd.Series:
        return pd.Series(
            map(arma.standardized_residuals, returns, phi, theta, sigma2), dtype=object
        )

    collected_df = collect_returns(
        calendar_returns(series, keys),
        keys,
        F.sort_array(F.collect_list("date")).alias("date"),
    )
    residuals = collected_df.join(models, list(keys)).withColumn(
        "residual", compute_residuals("returns", "phi", "theta", "sigma2")
    )
    return residuals.select(
        *keys, "version", F.inline(F.arrays_zip("date", "residual"))
    )
