"""Profiling and data quality queries for the close price series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barcast.operators import accuracy, correlation, diagnostics, series, sketches
from barcast.queries.inputs import LAST_CLOSE_DAY, read_closes


def calendar_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex each close series to a full daily calendar, with null closes on missing dates."""
    return series.reindex_to_calendar(read_closes(spark, data_dir))


def training_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's training returns with their positions: five calendar years, consecutive days only."""
    indexed_returns = series.with_position(
        series.training_returns(read_closes(spark, data_dir))
    )
    return indexed_returns.select("pair", "date", "position", "log_return")


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each series that include a weekday and therefore remove a return from the training data."""
    return diagnostics.find_weekday_gaps(read_closes(spark, data_dir))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid closes whose returns are outliers for the pair and would distort a model fit."""
    return diagnostics.find_spikes(read_closes(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's daily rolling volatility over windows of 20 and 180 returns."""
    return diagnostics.volatility(read_closes(spark, data_dir))


def return_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlogram of each pair's training returns to assess whether ARMA(1,1) is appropriate."""
    return diagnostics.correlogram(
        series.training_returns(read_closes(spark, data_dir))
    )


def unit_root_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each pair's log prices and returns for stationarity to validate first-order differencing."""
    return diagnostics.run_unit_root_tests(read_closes(spark, data_dir))


def naive_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the naive baseline error at each of ten steps, using every historical date as a forecast origin."""
    return accuracy.naive_errors_by_step(read_closes(spark, data_dir))


def approx_naive_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the naive forecast with an empirical 80% prediction interval from each pair's historical price changes."""
    return accuracy.empirical_naive_bands(read_closes(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate tail quantiles and the median of daily returns by quote currency and year."""
    return sketches.return_quantiles(
        series.calendar_returns(read_closes(spark, data_dir))
    )


def approx_correlated_pairs(
    spark: SparkSession, data_dir: str, last_day: date = LAST_CLOSE_DAY
) -> DataFrame:
    """Find highly correlated series, such as currency pegs and duplicate feeds, that could share a model."""
    return correlation.find_correlated_pairs(read_closes(spark, data_dir), last_day)
