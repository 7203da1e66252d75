"""Operators for close price series: rows of ``(keys, date, close)`` with at most one row per series and day.

A daily series has at most 36,525 rows per century, so it is safe to apply window functions directly. All windows
share the same partitioning and ascending sort order, so chaining these operators requires only one shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barcast.defaults import BACKTEST_DAYS, PAIR_KEYS, TRAIN_YEARS
from barcast.functions.numeric import is_finite, log_ratio


def date_window(keys: Sequence[str] = PAIR_KEYS) -> WindowSpec:
    """Return a window partitioned by series and ordered by date."""
    return Window.partitionBy(*keys).orderBy("date")


def full_series_window(keys: Sequence[str] = PAIR_KEYS) -> WindowSpec:
    """Return an unbounded window over a series, ordered by date so it can reuse the sort of ``date_window``."""
    return date_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def filter_valid_closes(series: DataFrame) -> DataFrame:
    """Keep only finite, positive closes, as expected by all models and metrics."""
    return series.filter(is_finite("close") & (F.col("close") > 0))


def sort_series(df: DataFrame, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """Repartition by series and sort each by ascending date, avoiding a global sort."""
    return df.repartition(*keys).sortWithinPartitions(*keys, "date")


def series_counts(df: DataFrame, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """Return the row count of each series as ``rows``."""
    return df.groupBy(*keys).agg(F.count("*").alias("rows"))


def first_dates(series: DataFrame, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """Return the earliest date of each series as ``since``."""
    return series.groupBy(*keys).agg(F.min("date").alias("since"))


def last_observation(
    series: DataFrame, keys: Sequence[str] = PAIR_KEYS, *extra_aggs: Column
) -> DataFrame:
    """Return the ``last_date`` and ``last_close`` of each series, plus any aggregates in ``extra_aggs``."""
    last_close = F.max_by("close", "date").alias("last_close")
    return series.groupBy(*keys).agg(
        F.max("date").alias("last_date"), last_close, *extra_aggs
    )


def reindex_to_calendar(
    series: DataFrame, keys: Sequence[str] = PAIR_KEYS, last_days: int | None = None
) -> DataFrame:
    """Reindex each series to one row per calendar day, over its full date range or only its ``last_days`` days.

    Missing days get a null close. Each row is exploded into the days up to the next row, avoiding a calendar join.
    """
    span_start = F.col("date")
    if last_days is not None:
        span_start = F.greatest(
            span_start,
            F.date_sub(F.max("date").over(full_series_window(keys)), last_days - 1),
        )
    span_end = F.coalesce(F.date_sub(F.lead("date").over(date_window(keys)), 1), "date")
    spans = series.withColumns({"first": span_start, "last": span_end}).filter(
        F.col("first") <= F.col("last")
    )
    days = spans.withColumn(
        "day", F.explode(F.sequence(F.unix_date("first"), F.unix_date("last")))
    )
    close = F.when(F.col("day") == F.unix_date("date"), F.col("close"))
    return days.select(
        *keys, F.date_from_unix_date("day").alias("date"), close.alias("close")
    )


def tail_days(
    series: DataFrame, n: int = BACKTEST_DAYS, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Return the rows in the ``n`` calendar days ending on each series' last date."""
    return _keep(
        series, F.datediff(F.max("date").over(full_series_window(keys)), "date") < n
    )


def tail_rows(
    series: DataFrame, n: int = BACKTEST_DAYS, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Return the last ``n`` rows of each series, or all rows if it has fewer."""
    return _keep(series, F.isnull(F.lead("date", n).over(date_window(keys))))


def tail_years(
    series: DataFrame, n: int = TRAIN_YEARS, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Return each series' last ``n`` calendar years, e.g. January 2020 to June 2024 for ``n=5``."""
    return _keep(
        series,
        F.year("date") > F.year(F.max("date").over(full_series_window(keys))) - n,
    )


def _keep(df: DataFrame, window_condition: Column) -> DataFrame:
    return df.withColumn("_keep", window_condition).filter("_keep").drop("_keep")


def with_position(df: DataFrame, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """Add ``position``, the 1-based row number within each series in date order."""
    return df.withColumn(
        "position", F.row_number().over(date_window(keys)).cast("bigint")
    )


def with_previous_close(
    series: DataFrame, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Add ``prev_date`` and ``prev_close`` from the previous row, even across gaps. Drops each series' first row."""
    window = date_window(keys)
    lagged = series.withColumns(
        {
            "prev_date": F.lag("date").over(window),
            "prev_close": F.lag("close").over(window),
        }
    )
    return lagged.filter(F.isnotnull("prev_date"))


def consecutive_closes(series: DataFrame, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """Return the rows that have a close on the previous calendar day, adding it as ``prev_close``."""
    return (
        with_previous_close(series, keys)
        .filter(F.datediff("date", "prev_date") == 1)
        .drop("prev_date")
    )


def with_calendar_return(
    series: DataFrame, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Add the ``log_return`` since the previous calendar day, or null if that day has no close."""
    window = date_window(keys)
    is_next_day = F.datediff("date", F.lag("date").over(window)) == 1
    return series.withColumn(
        "log_return",
        F.when(is_next_day, log_ratio("close", F.lag("close").over(window))),
    )


def calendar_returns(series: DataFrame, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """Compute log returns between consecutive calendar days, omitting the first day after a weekend or holiday."""
    return (
        with_calendar_return(series, keys)
        .filter(F.isnotnull("log_return"))
        .select(*keys, "date", "log_return")
    )


def training_returns(
    series: DataFrame, years: int = TRAIN_YEARS, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Compute returns over the training window. Prices are filtered first, so no return uses a close outside it."""
    return calendar_returns(tail_years(series, years, keys), keys)


def asof_join_prior_close(
    dates: DataFrame, series: DataFrame, date_col: str, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Find the latest prior close for each distinct series and ``date_col``, as ``origin_date`` and ``origin_close``.

    The as-of join is implemented as a union and forward fill. Dates with no earlier close are dropped.
    """
    lookup_dates = dates.select(*keys, F.col(date_col).alias("date")).distinct()
    origin = F.struct(
        F.col("date").alias("origin_date"), F.col("close").alias("origin_close")
    )
    combined = series.select(*keys, "date", origin.alias("own")).unionByName(
        lookup_dates, allowMissingColumns=True
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy("date", F.isnotnull("own"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = combined.withColumn("origin", F.last("own", ignorenulls=True).over(window))
    return filled.filter(F.isnull("own") & F.isnotnull("origin")).select(
        *keys, F.col("date").alias(date_col), "origin.*"
    )
