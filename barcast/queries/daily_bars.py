"""Queries that clean raw daily bars and derive features from them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.defaults import PRICE_COLUMNS
from barcast.operators import bars, features
from barcast.plans import cleaning
from barcast.queries.inputs import AS_OF_DAY, BASE_LOAD_DAY, RUN_TIME
from barcast.sources.landing import read_table
from barcast.sources.store import Store


def daily_features(
    spark: SparkSession, data_dir: str, pairs: list[str] | None = None
) -> DataFrame:
    """Write and return the feature table: one clean bar per pair and date with return, gap, candle shape and label."""
    store = Store.scratch(spark)
    cleaning.build_features(read_table(spark, data_dir, "raw_daily"), store, pairs)
    return store.features.read()


def clean_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one valid bar per pair and date, including the first and latest bars, which the feature table drops."""
    return bars.clean_bars(read_table(spark, data_dir, "raw_daily"))


def quarantine_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected bars and return them with the rejection reason and whether a valid version exists."""
    store = Store.scratch(spark)
    cleaning.quarantine_bars(read_table(spark, data_dir, "raw_daily"), store)
    return store.rejected_bars.read()


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each pair's rows after every cleaning stage to show where rows are dropped."""
    return features.count_rows_by_stage(read_table(spark, data_dir, "raw_daily"))


def latest_feature_rows(
    spark: SparkSession, data_dir: str, today: date = RUN_TIME.date()
) -> DataFrame:
    """Return the features and age of each pair's latest bar, which has no label yet."""
    return features.get_latest_features(read_table(spark, data_dir, "raw_daily"), today)


def weekly_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly and monthly bars with returns, for longer forecast horizons."""
    parsed_bars = bars.parse_bar_dates(
        bars.select_price_columns(read_table(spark, data_dir, "raw_daily"))
    )
    return bars.resample_bars(
        bars.valid_bars(bars.dedupe_bars(parsed_bars), finite=True)
    )


def features_as_of(
    spark: SparkSession, data_dir: str, ingest_date: str = AS_OF_DAY
) -> DataFrame:
    """Return the feature table as of ``ingest_date``, excluding later corrections, to reproduce a historical run."""
    as_of_bars = bars.filter_as_of(
        read_table(spark, data_dir, "raw_daily"), ingest_date
    )
    return features.daily_features(bars.select_price_columns(as_of_bars))


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 bar history: one row per revision, with its effective ingest date range."""
    store = Store.scratch(spark)
    cleaning.compact_revisions(read_table(spark, data_dir, "raw_daily"), store)
    return store.bar_revisions.read()


def _split_base_and_update(
    spark: SparkSession, data_dir: str, base_day: str
) -> tuple[DataFrame, DataFrame]:
    raw = read_table(spark, data_dir, "raw_daily")
    return bars.filter_as_of(raw, base_day), raw.filter(F.col("ingest_date") > base_day)


def upsert_current_bars(
    spark: SparkSession, data_dir: str, base_day: str = BASE_LOAD_DAY
) -> DataFrame:
    """Upsert the base load, the later snapshots and the base load again, then return each bar's latest version.

    ``action`` indicates whether the later snapshots inserted the bar, updated its prices or left them unchanged.
    """
    store, (base, update) = Store.scratch(spark), _split_base_and_update(
        spark, data_dir, base_day
    )
    for batch in (base, update, base):
        cleaning.upsert_bars(batch, store)
    base_bars = bars.dedupe_bars(bars.parse_bar_dates(bars.select_price_columns(base)))
    base_prices = base_bars.select(
        "pair", "date", F.struct(*PRICE_COLUMNS).alias("before")
    )
    action = (
        F.when(F.isnull("before"), "inserted")
        .when(F.col("before") == F.struct(*PRICE_COLUMNS), "unchanged")
        .otherwise("updated")
    )
    joined = bars.select_price_columns(store.current_bars.read()).join(
        base_prices, ["pair", "date"], "left"
    )
    return joined.withColumn("action", action).drop("before")


def refresh_features_incremental(
    spark: SparkSession, data_dir: str, base_day: str = BASE_LOAD_DAY
) -> DataFrame:
    """Apply later snapshots to a feature table built as of ``base_day`` and return the inserts, updates and deletes."""
    store, (base, update) = Store.scratch(spark), _split_base_and_update(
        spark, data_dir, base_day
    )
    cleaning.refresh_features(base, store)
    cleaning.refresh_features(update, store, load="update")
    return store.feature_changes.read("update")
