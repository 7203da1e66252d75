"""Queries that ingest quote responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.numeric import is_finite
from barcast.operators import payloads
from barcast.operators.sketches import estimate_store_redundancy
from barcast.plans import ingest
from barcast.plans.summaries import load_summary
from barcast.queries.inputs import read_responses
from barcast.sources.landing import read_table
from barcast.sources.store import Store


def _exclude_quarantined(responses: DataFrame, store: Store) -> DataFrame:
    return responses.join(store.rejected_responses.read(), "payload_id", "anti")


def ingest_daily_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest daily responses as one snapshot per pair and ingest date, and return the tagged raw bars."""
    store = Store.scratch(spark)
    ingest.ingest_daily(read_responses(spark, data_dir, "daily"), store)
    return store.read_raw_snapshots()


def ingest_intraday_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each symbol's latest valid intraday response and return the stored OHLCV bars."""
    store = Store.scratch(spark)
    ingest.ingest_intraday(read_responses(spark, data_dir, "intraday"), store)
    return store.raw_intraday.read()


def rejected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid responses from both feeds and return their rejection reasons and top-level keys."""
    store = Store.scratch(spark)
    daily, intraday = (
        payloads.rejected_payloads(
            payloads.check_payloads(read_responses(spark, data_dir, feed))
        )
        for feed in ("daily", "intraday")
    )
    ingest.quarantine_responses(daily.unionByName(intraday), store)
    return store.rejected_responses.read().drop("http_status", "payload")


def merge_daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily responses into the raw store and return the load action and statistics for every snapshot."""
    store = Store.scratch(spark)
    existing_bars = read_table(spark, data_dir, "raw_daily")
    responses = read_responses(spark, data_dir, "daily")
    store.write_raw_snapshot(existing_bars)
    ingest.ingest_daily(responses, store)
    return load_summary(
        existing_bars,
        store.read_raw_snapshots(),
        payloads.tag_bars(_exclude_quarantined(responses, store)),
        ("pair", "ingest_date"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum(F.when(is_finite("close") & (F.col("close") > 0), F.col("close"))).alias(
            "close_sum"
        ),
    )


def refresh_intraday_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert responses into the intraday store and return the load action and statistics for every symbol."""
    store = Store.scratch(spark)
    existing_bars = read_table(spark, data_dir, "raw_intraday")
    responses = read_responses(spark, data_dir, "intraday")
    store.write_intraday(existing_bars)
    ingest.ingest_intraday(responses, store)
    return load_summary(
        existing_bars,
        store.raw_intraday.read(),
        _exclude_quarantined(responses, store),
        ("symbol",),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.try_sum("volume").alias("volume"),
    )


def approx_distinct_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of pairs and bars per ingest month to estimate compaction savings."""
    return estimate_store_redundancy(read_table(spark, data_dir, "raw_daily"))
