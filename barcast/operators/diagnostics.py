"""Data quality checks for close series and statistical tests of model assumptions."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.defaults import PAIR_KEYS
from barcast.functions.arma import partial_autocorrelations
from barcast.functions.clock import weekdays_between
from barcast.functions.numeric import log_ratio
from barcast.operators.series import (
    date_window,
    full_series_window,
    with_calendar_return,
    with_previous_close,
)

LAGS = 10
MIN_OBSERVATIONS = 30

# Critical values at the 5% level: normal (two-sided), Dickey-Fuller with intercept, and chi-square with
# eight degrees of freedom (ten lags minus the two ARMA(1,1) coefficients).
NORMAL_CRITICAL = 1.96
DICKEY_FULLER_CRITICAL = -2.86
LJUNG_BOX_CRITICAL = 15.507

# Deviations and sums of squares below these tolerances are treated as zero.
MIN_DEVIATION = 1e-12
MIN_SQUARES = 1e-20


def _bar_returns(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    return with_previous_close(series, keys).withColumn(
        "log_return", log_ratio("close", "prev_close")
    )


def find_weekday_gaps(series: DataFrame, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """Find gaps between consecutive closes that include a weekday, with the return across each gap."""
    start = F.date_add("prev_date", 1)
    end = F.date_sub("date", 1)
    gaps = _bar_returns(series, keys).select(
        *keys,
        start.alias("gap_start"),
        end.alias("gap_end"),
        (F.datediff("date", "prev_date") - 1).alias("missing_days"),
        weekdays_between(start, end).alias("missing_weekdays"),
        "log_return",
    )
    return gaps.filter((F.col("missing_days") > 0) & (F.col("missing_weekdays") > 0))


def find_spikes(
    series: DataFrame,
    threshold: float = 10.0,
    min_returns: int = 10,
    keys: Sequence[str] = PAIR_KEYS,
) -> DataFrame:
    """Find closes whose return is more than ``threshold`` median absolute deviations from the series' median."""
    full_window = full_series_window(keys)
    abs_deviation = F.abs(
        F.col("log_return") - F.percentile("log_return", 0.5).over(full_window)
    )
    deviations = (
        _bar_returns(series, keys)
        .withColumns(
            {"distance": abs_deviation, "returns": F.count("*").over(full_window)}
        )
        .withColumn("deviation", F.percentile("distance", 0.5).over(full_window))
        .filter(
            (F.col("returns") >= min_returns) & (F.col("deviation") >= MIN_DEVIATION)
        )
    )
    score = F.try_divide("distance", "deviation").alias("score")
    return deviations.select(
        *keys, "date", "close", "prev_close", "log_return", score
    ).filter(F.col("score") > threshold)


def volatility(
    series: DataFrame,
    window_sizes: Sequence[int] = (20, 180),
    keys: Sequence[str] = PAIR_KEYS,
) -> DataFrame:
    """Compute returns and their rolling sample standard deviation per window size, null until the window is full."""
    # Spark recomputes a sliding frame for every row, so aggregate only a short chunk and build wider windows from
    # lagged chunks. By the law of total variance, their variance is the mean of variances plus the variance of means.
    window = date_window(keys)
    chunk_size = math.gcd(*window_sizes)
    frame = window.rowsBetween(1 - chunk_size, 0)
    moments = F.struct(
        F.avg("log_return").over(frame).alias("mean"),
        F.var_pop("log_return").over(frame).alias("var"),
    )
    moments_df = _bar_returns(series, keys).select(
        *keys,
        "date",
        "log_return",
        F.when(F.row_number().over(window) >= chunk_size, moments).alias("moments"),
    )
    lagged_moments = [
        F.lag("moments", lag).over(window).alias(f"piece_{lag}")
        for lag in range(0, max(window_sizes), chunk_size)
    ]

    def build_stddev_expr(window_size: int) -> str:
        chunk_cols = [f"piece_{lag}" for lag in range(0, window_size, chunk_size)]
        mean = (
            f"({' + '.join(f'{name}.mean' for name in chunk_cols)}) / {len(chunk_cols)}"
        )
        sum_squares = " + ".join(
            f"{name}.var + ({name}.mean - {mean}) * ({name}.mean - {mean})"
            for name in chunk_cols
        )
        return f"sqrt(({sum_squares}) * {chunk_size} / {window_size - 1}) as volatility_{window_size}"

    return moments_df.select("*", *lagged_moments).selectExpr(
        *keys, "date", "log_return", *map(build_stddev_expr, window_sizes)
    )


def autocorrelations(
    df: DataFrame, value_col: str, lags: int = LAGS, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Compute each series' length ``n_returns``, root mean square ``rms`` and ``acf`` array starting at lag 1.

    Series that are too short or constant are excluded.
    """
    centred_df = df.withColumn(
        "centred", F.col(value_col) - F.avg(value_col).over(full_series_window(keys))
    )
    lag_cols = {
        f"lag_{lag}": F.lag("centred", lag).over(date_window(keys))
        for lag in range(1, lags + 1)
    }
    sum_squares = F.sum(F.col("centred") * F.col("centred"))
    summary = (
        centred_df.withColumns(lag_cols)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_returns"),
            (F.min(value_col) < F.max(value_col)).alias("varies"),
            F.sqrt(F.avg(F.col(value_col) * F.col(value_col))).alias("rms"),
            F.array(
                *(
                    F.try_divide(F.sum(F.col("centred") * F.col(name)), sum_squares)
                    for name in lag_cols
                )
            ).alias("acf"),
        )
    )
    return summary.filter(
        F.col("varies") & (F.col("n_returns") >= MIN_OBSERVATIONS)
    ).drop("varies")


def correlogram(
    returns: DataFrame, lags: int = LAGS, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Compute the autocorrelation and partial autocorrelation of each series' returns, one row per lag."""
    summary = autocorrelations(returns, "log_return", lags, keys)
    acf_and_pacf = F.arrays_zip("acf", "pacf")
    by_lag = summary.withColumn("pacf", partial_autocorrelations(F.col("acf"))).select(
        *keys, "n_returns", F.posexplode(acf_and_pacf).alias("index", "at_lag")
    )
    is_significant = F.abs("at_lag.acf") > NORMAL_CRITICAL / F.sqrt("n_returns")
    lag = (F.col("index") + 1).alias("lag")
    return by_lag.select(
        *keys, lag, "n_returns", "at_lag.*", is_significant.alias("significant")
    )


def ljung_box(residuals: DataFrame, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """Run the Ljung-Box test on standardised ARMA(1,1) residuals. A good model has a ``residual_rms`` near 1."""
    n = F.col("n_returns")
    terms = F.transform("acf", lambda value, index: value * value / (n - index - 1))
    statistic = (
        n * (n + 2) * F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
    )
    results = autocorrelations(residuals, "residual", LAGS, keys).select(
        *keys,
        "n_returns",
        F.col("rms").alias("residual_rms"),
        statistic.alias("ljung_box"),
    )
    return results.withColumn("autocorrelated", F.col("ljung_box") > LJUNG_BOX_CRITICAL)


def dickey_fuller_statistic(
    slope: Column, residual_squares: Column, level_squares: Column, n: Column
) -> Column:
    """Return the t-statistic of the slope in a regression of ``n`` first differences on lagged levels."""
    return F.try_divide(
        slope,
        F.sqrt(F.try_divide(F.try_divide(residual_squares, n - 2), level_squares)),
    )


def run_unit_root_tests(
    series: DataFrame, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Run the Dickey-Fuller test on each series' log prices and on its returns between consecutive days."""
    returns = with_calendar_return(series, keys)
    value_map = F.create_map(
        F.lit("log_price"), F.log("close"), F.lit("log_return"), "log_return"
    )
    values = returns.select(
        *keys, "date", F.explode(value_map).alias("series", "value")
    ).filter(F.isnotnull("value"))

    group_keys = (*keys, "series")
    diff = F.col("value") - F.col("level")
    level = F.col("level")
    full_window = full_series_window(group_keys)
    lagged_df = values.withColumn(
        "level", F.lag("value").over(date_window(group_keys))
    ).filter(F.isnotnull(level))
    centred_df = lagged_df.withColumns(
        {
            "x": level - F.avg(level).over(full_window),
            "y": diff - F.avg(diff).over(full_window),
        }
    )
    x, y = F.col("x"), F.col("y")
    # Sum the squared residuals directly: rounding error in a difference of sums would mask a perfect fit.
    fits = (
        centred_df.withColumn(
            "slope",
            F.try_divide(
                F.sum(x * y).over(full_window), F.sum(x * x).over(full_window)
            ),
        )
        .groupBy(*group_keys, "slope")
        .agg(
            F.count("*").alias("observations"),
            (F.min(level) < F.max(level)).alias("varies"),
            F.sum(x * x).alias("level_squares"),
            F.sum(F.pow(y - F.col("slope") * x, 2)).alias("squares"),
        )
        .filter(
            F.col("varies")
            & (F.col("observations") >= MIN_OBSERVATIONS)
            & (F.col("squares") >= MIN_SQUARES)
        )
    )
    t_stat = dickey_fuller_statistic(
        *map(F.col, ("slope", "squares", "level_squares", "observations"))
    )
    is_stationary = (t_stat < DICKEY_FULLER_CRITICAL).alias("stationary")
    return fits.select(
        *group_keys, "observations", "slope", t_stat.alias("t_stat"), is_stationary
    )
