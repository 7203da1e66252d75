"""Queries that replay a table through a streaming job, restarting it from its checkpoint after every batch."""

import itertools
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.defaults import PRICE_COLUMNS
from barcast.plans.modelling import import_models
from barcast.queries.inputs import LAST_CLOSE_DAY, RUN_TIME
from barcast.sources.landing import read_table
from barcast.sources.store import Store
from barcast.streaming import bars, ingest, monitoring
from barcast.streaming.job import REPLAY_BATCHES, replay
from barcast.streaming.refit import RefitOnDrift


def stream_daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one snapshot per pair and day from daily responses that may arrive out of order."""
    snapshots = replay(
        ingest.DailyIngest(Store.scratch(spark)),
        read_table(spark, data_dir, "daily_payloads"),
    )
    return snapshots.select("pair", "ingest_date", "date", *PRICE_COLUMNS)


def stream_intraday_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping responses into an intraday history, keeping the latest version of each bar."""
    history = replay(
        ingest.IntradayIngest(Store.scratch(spark)),
        read_table(spark, data_dir, "intraday_payloads"),
    )
    return history.drop("fetched_at")


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests that fail or return no data, per feed and hour."""
    feeds = [
        read_table(spark, data_dir, name)
        for name in ("daily_payloads", "intraday_payloads")
    ]
    return replay(ingest.FetchHealth(Store.scratch(spark)), *feeds)


def stream_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the feature table as late, duplicate and corrected bars arrive."""
    features = replay(
        bars.DailyFeatures(Store.scratch(spark)),
        read_table(spark, data_dir, "raw_daily"),
    )
    return features.select(
        "pair",
        "date",
        "close",
        "log_return",
        "gap_days",
        "range",
        "body",
        "target_return_1d",
    )


def stream_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate 15-minute bars into hourly bars, handling late, duplicate and revised input."""
    return replay(
        bars.HourlyBars(Store.scratch(spark)),
        read_table(spark, data_dir, "raw_intraday"),
    )


def stream_trading_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each symbol's consecutive bars into sessions. Trading halts and feed outages appear as gaps."""
    return replay(
        bars.TradingSessions(Store.scratch(spark)),
        read_table(spark, data_dir, "raw_intraday"),
    )


def stream_naive_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's monthly naive forecast error from closes that may arrive out of order."""
    return replay(
        monitoring.NaiveErrors(Store.scratch(spark)),
        read_table(spark, data_dir, "daily_closes"),
    )


def stream_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each pair's active model as backtest records arrive."""
    job = monitoring.ModelSelection(
        Store.scratch(spark), read_table(spark, data_dir, "model_versions")
    )
    return replay(job, read_table(spark, data_dir, "backtest_runs"))


def stream_band_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for incoming closes that fall outside a SARIMA prediction interval for their date."""
    job = monitoring.BandBreaches(
        Store.scratch(spark), read_table(spark, data_dir, "stored_forecasts")
    )
    return replay(job, read_table(spark, data_dir, "daily_closes"))


def stream_refit_on_drift(
    spark: SparkSession, data_dir: str, last_day: date = LAST_CLOSE_DAY
) -> DataFrame:
    """Return refits triggered by model drift, replaying older closes in one batch, then one batch per month."""
    store = Store.scratch(spark)
    import_models(read_table(spark, data_dir, "model_versions"), store)
    months_back = F.months_between(
        F.trunc(F.lit(last_day), "month"), F.trunc("date", "month")
    ).cast("int")
    batch_key = -F.least(F.greatest(months_back, F.lit(0)), F.lit(REPLAY_BATCHES - 1))
    minute_counter = itertools.count()
    job = RefitOnDrift(
        store, clock=lambda: RUN_TIME + timedelta(minutes=next(minute_counter))
    )
    return replay(job, read_table(spark, data_dir, "daily_closes"), batch=batch_key)
