"""Seasonal models of intraday returns, fitted on each symbol's full history without collecting it in one task.

Each history is split into blocks, counting back from its end. The latest block is passed to the fit unchanged. Each
older block is converted to a power spectrum in parallel, and Spark sums the spectra by frequency. The result is one
bounded-size row per symbol, on which all candidate models are fitted without another shuffle.
"""

import math
from collections.abc import Sequence
from itertools import product

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.defaults import (
    BAND_ALPHA,
    BAR_MINUTES,
    INTRADAY_SEASONAL_ORDER,
    NAIVE,
    SARIMA,
    SESSION_BARS,
    SESSION_OPEN,
    SYMBOL_KEYS,
)
from barcast.estimation import seasonal
from barcast.estimation.search import BOUND
from barcast.functions.clock import at_time, day_of
from barcast.functions.metrics import error_metrics
from barcast.functions.numeric import dot, log_ratio, collect_sorted_values
from barcast.operators import blocks
from barcast.operators.diagnostics import (
    DICKEY_FULLER_CRITICAL,
    dickey_fuller_statistic,
)
from barcast.operators.forecasting import (
    PRICE_QUANTILE_DECIMALS,
    forecast_interval,
    returns_to_prices,
)
from barcast.operators.intraday import filter_regular_session, week_block
from barcast.operators.rows import with_columns_evaluated_once, repartition_for_compute

# Only adjacent blocks interact, so the most persistent allowed model must decay to this level within one block.
DECAY_TOLERANCE = 1e-11

# The fixed-order seasonal model requires three sessions of data.
MIN_RETURNS = 3 * SESSION_BARS
# Minimum returns per parameter, excluding the first season, for a candidate to be included in the order search.
RETURNS_PER_PARAMETER = 2

# Search grid: seasonal periods of an hour, half a session and a full session, each with these (P, D, Q) orders.
SEASONS = (4, 13, 26)
SEASONAL_TERMS = ((1, 0, 0), (0, 0, 1), (1, 0, 1), (0, 1, 1))

COEFFICIENTS = ("phi", "theta", "seasonal_phi", "seasonal_theta")


def block_length_for(season: int, block_length: int | None = None) -> int:
    """Return a block length for ``season`` large enough to leave fits and forecasts unchanged, up to rounding."""
    if season < 2:
        raise ValueError(f"a season must have at least 2 bars, not {season}")
    min_length = math.ceil(season * math.log(DECAY_TOLERANCE) / math.log(BOUND))
    if block_length is not None and block_length < min_length:
        raise ValueError(
            f"a season of {season} needs blocks of at least {min_length} returns, not {block_length}"
        )
    return block_length or 2 ** math.ceil(math.log2(min_length))


def session_steps(bars: DataFrame, keys: Sequence[str] = SYMBOL_KEYS) -> DataFrame:
    """Return the ``prev_close`` to ``close`` steps of clean regular-session bars, spanning overnight and data gaps.

    ``age`` is the number of later steps in the series and ``n_returns`` is the total. A single-bar series has no steps,
    so its bar is kept with a null ``prev_close``.
    """
    windowed = blocks.with_block_windows(
        filter_regular_session(bars).select(*keys, "bar_time", "close"),
        keys,
        ["bar_time"],
        week_block(),
        before=blocks.previous("close"),
        earlier=blocks.count_preceding(),
        age=blocks.count_following(),
    )
    columns = {
        "prev_close": F.col("before.close"),
        "n_returns": F.col("earlier") + F.col("age"),
    }
    return (
        windowed.withColumns(columns)
        .where("before is not null or n_returns = 0")
        .drop("before", "earlier")
    )


def _aggregate_histories(
    observations: DataFrame, block_length: int, keys: Sequence[str]
) -> DataFrame:
    """Aggregate the ``value`` column into one bounded-size row per series: ``recent`` values and a ``spectrum``."""

    @F.pandas_udf("array<double>")
    def block_spectrum(block: pd.Series, next_block: pd.Series) -> pd.Series:
        return pd.Series(map(seasonal.block_spectrum, block, next_block), dtype=object)

    def collect_blocks(df: DataFrame) -> DataFrame:
        block = F.floor(F.col("age") / block_length).alias("block")
        return df.groupBy(*keys, block).agg(
            collect_sorted_values("value", -F.col("age")).alias("values")
        )

    history_blocks = collect_blocks(
        observations.where(F.col("n_returns") > block_length)
    )
    next_blocks = history_blocks.select(
        *keys, (F.col("block") + 1).alias("block"), F.col("values").alias("later")
    )
    spectra = (
        history_blocks.join(next_blocks, [*keys, "block"])
        .select(
            *keys,
            F.posexplode(block_spectrum("values", "later")).alias("frequency", "power"),
        )
        .groupBy(*keys, "frequency")
        .agg(F.sum("power").alias("power"))
        .groupBy(*keys)
        .agg(collect_sorted_values("power", "frequency").alias("spectrum"))
    )
    recent = collect_blocks(observations.where(F.col("age") < block_length)).select(
        *keys, F.col("values").alias("recent")
    )
    return recent.join(spectra, list(keys), "left")


def _with_best_fit(
    histories: DataFrame, model_specs: Column, horizon: int, output_column: str = "fit"
) -> DataFrame:
    """Add the lowest-BIC fit among ``model_specs``, if any. Each spec is an array of [p, q, P, D, Q, season]."""
    fields = {
        **dict.fromkeys([*COEFFICIENTS, "sigma2", "bic"], "double"),
        "shape": "array<int>",
        **dict.fromkeys(["means", "effects"], "array<double>"),
    }

    @F.pandas_udf(", ".join(map(" ".join, fields.items())))
    def fit_seasonal(
        n_returns: pd.Series,
        recent: pd.Series,
        spectrum: pd.Series,
        candidates: pd.Series,
    ) -> pd.DataFrame:
        rows = []
        for history, specs in zip(
            map(seasonal.History, n_returns, recent, spectrum), candidates
        ):
            fits = (
                seasonal.fit_seasonal_model(history, seasonal.ModelSpec(*spec.tolist()))
                for spec in specs
            )
            if best_fit := min(
                fits, key=lambda fit: (fit.bic, fit.shape), default=None
            ):
                means, effects = seasonal.forecast(history, best_fit, horizon)
                rows.append(
                    (
                        *best_fit.coefficients,
                        best_fit.sigma2,
                        best_fit.bic,
                        list(best_fit.shape),
                        means,
                        effects,
                    )
                )
            else:
                rows.append((None,) * len(fields))
        return pd.DataFrame(rows, columns=list(fields))

    return with_columns_evaluated_once(
        histories,
        **{output_column: fit_seasonal("n_returns", "recent", "spectrum", model_specs)},
    )


def fit_seasonal_models(
    steps: DataFrame,
    season: int = INTRADAY_SEASONAL_ORDER[3],
    block_length: int | None = None,
    keys: Sequence[str] = SYMBOL_KEYS,
    horizon: int | None = None,
) -> DataFrame:
    """Fit SARIMA(1,0,1)(1,0,1,``season``) to each series' log returns and add a ``forecast`` of future returns.

    ``effects`` holds the impulse response at each step, and ``horizon`` defaults to one season. ``steps`` is the
    output of ``session_steps`` and is read several times. Short or constant series are excluded.
    """
    returns = steps.withColumn("value", log_ratio("close", "prev_close"))
    eligible_returns = returns.where(
        (F.col("n_returns") >= MIN_RETURNS) & (F.col("value") != 0)
    )
    histories = _aggregate_histories(
        returns, block_length_for(season, block_length), keys
    )
    histories = repartition_for_compute(
        histories.join(
            eligible_returns.select(*keys, "n_returns").distinct(), list(keys)
        ),
        *keys,
    )
    fitted = _with_best_fit(
        histories, F.lit([[1, 1, 1, 0, 1, season]]), horizon or season
    ).select("*", "fit.*")
    return fitted.select(
        *keys,
        "n_returns",
        *COEFFICIENTS,
        "sigma2",
        F.col("means").alias("forecast"),
        "effects",
    )


def drop_last_steps(steps: DataFrame, n: int) -> DataFrame:
    """Drop the last ``n`` steps of each series and adjust ``age`` and ``n_returns`` to match."""
    return steps.where(F.col("age") >= n).withColumns(
        {name: F.col(name) - n for name in ("age", "n_returns")}
    )


def holdout_errors(
    steps: DataFrame, fits: DataFrame, n: int, keys: Sequence[str] = SYMBOL_KEYS
) -> DataFrame:
    """Score ``forecast`` and a zero-return baseline on each series' last ``n`` returns, held out from ``fits``."""
    forecast = F.get("forecast", n - 1 - F.col("age").cast("int"))
    predictions = F.create_map(F.lit(SARIMA), forecast, F.lit(NAIVE), F.lit(0.0))
    holdout = steps.where(F.col("age") < n).join(
        fits.select(*keys, "forecast"), list(keys)
    )
    actual = log_ratio("close", "prev_close").alias("y_true")
    comparison = holdout.select(
        *keys, actual, F.explode(predictions).alias("model", "y_pred")
    )
    return comparison.groupBy(*keys, "model").agg(*error_metrics())


def price_paths(
    models: DataFrame,
    last_closes: DataFrame,
    alpha: float = BAND_ALPHA,
    keys: Sequence[str] = SYMBOL_KEYS,
) -> DataFrame:
    """Forecast prices from ``last_closes`` using stored seasonal models, with a compounded band."""
    steps = models.select(
        *keys, "sigma2", "effects", F.posexplode("forecast").alias("index", "mean")
    )
    psi_weights = F.slice("effects", 1, F.col("index") + 1)
    steps = steps.withColumns(
        {
            "step": F.col("index") + 1,
            "se": F.sqrt(F.col("sigma2") * dot(psi_weights, psi_weights)),
        }
    )
    prices = returns_to_prices(
        forecast_interval(steps, alpha, PRICE_QUANTILE_DECIMALS), last_closes, keys
    )
    return prices.select(
        *keys, "step", F.lit(SARIMA).alias("model"), "mean", "lower", "upper"
    )


def _select_differencing_order(steps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarize each series and select ``d``: 0 if a Dickey-Fuller test finds its log price stationary, otherwise 1."""
    log_return = log_ratio("close", "prev_close")
    lag_level = F.log("prev_close")
    n_returns = F.count("prev_close")
    slope = F.regr_slope(log_return, lag_level)
    rss = F.greatest(
        F.regr_syy(log_return, lag_level) - slope * F.regr_sxy(log_return, lag_level),
        F.lit(0.0),
    )
    is_stationary = (
        dickey_fuller_statistic(
            slope, rss, F.regr_sxx(log_return, lag_level), n_returns
        )
        < DICKEY_FULLER_CRITICAL
    )
    return steps.groupBy(*keys).agg(
        n_returns.alias("n_returns"),
        (F.count_if(log_return != 0) > 0).alias("moves"),
        F.when((n_returns >= 3 * RETURNS_PER_PARAMETER) & is_stationary, 0)
        .otherwise(1)
        .alias("d"),
        F.avg(F.log("close")).alias("mean_level"),
        F.log(F.max_by("close", "bar_time")).alias("last_level"),
        F.max(day_of("bar_time")).alias("last_day"),
    )


def _search_orders(
    histories: DataFrame, seasons: Sequence[int], keys: Sequence[str]
) -> DataFrame:
    """Search non-seasonal and then seasonal orders, adding the lowest-BIC ``fit`` and the number of ``candidates``."""

    def filter_identifiable(specs: list[Column]) -> Column:
        def has_enough_data(spec: Column) -> Column:
            n_params = spec[0] + spec[1] + spec[2] + spec[4] + 1
            is_identifiable = F.col("moves") & (
                F.col("n_returns") - spec[5] >= RETURNS_PER_PARAMETER * n_params
            )
            return F.when(n_params == 1, F.col("n_returns") > 0).otherwise(
                is_identifiable
            )

        return F.filter(F.array(*specs), has_enough_data)

    arma_specs = filter_identifiable(
        [F.lit([p, q, 0, 0, 0, 0]) for p, q in product((0, 1), repeat=2)]
    )
    best_arma_order = F.slice("plain.shape", 1, 2)
    seasonal_specs = filter_identifiable(
        [
            F.concat(best_arma_order, F.lit([*terms, s]))
            for terms, s in product(SEASONAL_TERMS, seasons)
        ]
    )
    fitted = _with_best_fit(
        repartition_for_compute(histories, *keys), arma_specs, SESSION_BARS, "plain"
    )
    fitted = _with_best_fit(fitted, seasonal_specs, SESSION_BARS, "rival")
    best_fit = F.when(
        F.col("rival.bic") < F.col("plain.bic"), F.col("rival")
    ).otherwise(F.col("plain"))
    return fitted.withColumns(
        {"fit": best_fit, "candidates": F.size(arma_specs) + F.size(seasonal_specs)}
    )


def _log_price_path(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per model and future bar ``index``, with the ``mean`` and ``se`` of the log price."""
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def invert_differencing(value: Column) -> Column:
        return F.when(F.col("d") == 1, F.sum(value).over(cumulative_window)).otherwise(
            value
        )

    base_level = F.when(F.col("d") == 1, F.col("last_level")).otherwise(
        F.col("mean_level")
    )
    moments = {
        "mean": base_level + invert_differencing(F.col("value")),
        "effect": invert_differencing(F.col("effects")[F.col("index")]),
    }
    return (
        models.select(
            "*",
            F.posexplode(F.coalesce("means", F.lit([0.0] * SESSION_BARS))).alias(
                "index", "value"
            ),
        )
        .withColumns(moments)
        .withColumn(
            "se",
            F.sqrt(F.col("sigma2") * F.sum(F.pow("effect", 2)).over(cumulative_window)),
        )
    )


def forecast_next_session(
    steps: DataFrame,
    seasons: Sequence[int] = SEASONS,
    alpha: float = BAND_ALPHA,
    block_length: int | None = None,
    keys: Sequence[str] = SYMBOL_KEYS,
) -> DataFrame:
    """Select a seasonal ARIMA model for each series' log closes and forecast the bars of the next weekday's session.

    A unit-root test determines the non-seasonal differencing. Orders up to one, the seasonal period and seasonal
    differencing are then selected by BIC from all ``candidates`` that the series is long enough to identify.
    ``median`` is the forecast price, and ``lower`` and ``upper`` bound its ``1 - alpha`` prediction interval.

    ``status`` is ``ok`` if the model was selected from multiple candidates. Otherwise the forecast is a random walk
    because the series is ``constant``, ``too_short`` for other candidates, or a ``single_bar`` (which has no interval).
    """
    block_length = max(block_length_for(season, block_length) for season in seasons)
    series_stats = _select_differencing_order(steps, keys)
    value = F.when(F.col("d") == 1, log_ratio("close", "prev_close")).otherwise(
        F.log("close") - F.col("mean_level")
    )
    observations = steps.join(series_stats.drop("n_returns"), list(keys)).withColumn(
        "value", value
    )
    models = _search_orders(
        _aggregate_histories(observations, block_length, keys).join(
            series_stats, list(keys)
        ),
        seasons,
        keys,
    )

    next_session = F.when(
        F.weekday("last_day") < 4, F.date_add("last_day", 1)
    ).otherwise(F.next_day("last_day", "Mon"))
    spec = F.coalesce("shape", F.lit([0] * 6))
    status = (
        F.when(F.col("n_returns") == 0, "single_bar")
        .when(~F.col("moves"), "constant")
        .when(F.col("candidates") == 1, "too_short")
        .otherwise("ok")
    )
    return forecast_interval(
        _log_price_path(models.select("*", "fit.*"), keys), alpha
    ).select(
        *keys,
        (F.col("index") + 1).cast("bigint").alias("step"),
        at_time(next_session, (SESSION_OPEN + F.col("index") * BAR_MINUTES) * 60).alias(
            "bar_time"
        ),
        F.exp("mean").alias("median"),
        F.exp("lower").alias("lower"),
        F.exp("upper").alias("upper"),
        F.array(spec[0], "d", spec[1]).alias("arima_order"),
        F.slice(spec, 3, 4).alias("seasonal_order"),
        *COEFFICIENTS,
        "n_returns",
        F.when(F.col("sigma2") > 0, F.col("bic")).alias("bic"),
        "candidates",
        status.alias("status"),
    )
