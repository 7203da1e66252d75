"""Table definitions for a store root, including each table's partitioning and overwrite semantics."""

import math
from collections.abc import Sequence
from copy import copy
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.defaults import MODELS, PAIR_KEYS, SELECTION_METRIC, SYMBOL_KEYS
from barcast.functions.clock import to_naive_utc
from barcast.operators.payloads import RECENCY, SNAPSHOT
from barcast.operators.rows import estimate_sort_partitions
from barcast.operators.selection import current_scores
from barcast.scratch import scratch_path
from barcast.sources import schemas
from barcast.sources.tables import (
    MergeOnReadTable,
    CalendarTable,
    PartitionColumn,
    RunLog,
    Table,
)

DEFAULT_BUCKETS = 8
SKEW_SALT_BUCKETS = 64
PERIODS = ("day", "week", "month", "year")

# A list of pair names or a predicate on ``pair``; ``None`` selects all pairs.
PairFilter = Sequence[str] | Column | None

# Key columns that identify a stored forecast.
FORECAST_KEY = ("model", "pair", "run_date")


def format_run_name(run_time: datetime) -> str:
    """Format a run's timestamp as the name used in run logs."""
    return to_naive_utc(run_time).strftime("%Y%m%dT%H%M%S%f")


class Store:
    """Catalog of all tables in a deployment.

    Data is read and overwritten by series, but partitioning by series and day would create billions of small files.
    By default, tables whose updates affect recent data are partitioned by time ``period``. The rest are
    hash-partitioned by series into ``buckets`` buckets, with daily tables subpartitioned by year. Files are sorted
    by series, so Parquet statistics still allow data skipping.

    Both settings control only how much data an update rewrites: a large partition is still written by many tasks.
    If ``spark.sql.shuffle.partitions`` is a multiple of ``buckets``, each shuffle partition yields a single file.

    ``series_folders`` partitions directly by series instead, which suits up to a few thousand series.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        buckets: int = DEFAULT_BUCKETS,
        period: str = "day",
        series_folders: bool = False,
    ):
        if buckets < 1 or period not in PERIODS:
            raise ValueError(
                f"a store needs at least one bucket and a period among {PERIODS}"
            )
        self.spark, self.root = spark, root.rstrip("/")
        self.buckets = buckets
        self.period = period
        self.series_folders = series_folders

        pair_layout = [PartitionColumn("pair")] if series_folders else []
        snapshot_layout = [
            PartitionColumn("market"),
            *pair_layout,
            PartitionColumn("frequency"),
            PartitionColumn("ingest_date"),
        ]
        forecast_layout = [
            PartitionColumn("model"),
            *pair_layout,
            self.by_period("run_date"),
        ]
        feed_layout = [PartitionColumn("feed"), self.by_period("fetched_at")]
        report_layout = [*pair_layout, self.by_period("run_id")]

        self.raw_daily = self.table(
            "raw_daily", schemas.SNAPSHOTS, snapshot_layout, "pair", "date"
        )
        self.rejected_responses = self.table(
            "rejected_responses", schemas.REJECTED_RESPONSES, feed_layout, "payload_id"
        )
        self.processed_responses = self.table(
            "processed_responses",
            schemas.PROCESSED_RESPONSES,
            [self.by_period("fetched_at", "month")],
            "payload_id",
        )
        self.current_bars = self.calendar_table("current_bars", schemas.CURRENT_BARS)
        self.rejected_bars = self.hot_table(
            "rejected_bars", schemas.REJECTED_BARS, "pair", "date_text"
        )
        self.bar_revisions = self.hot_table(
            "bar_revisions", schemas.BAR_REVISIONS, "pair", "date", "revision"
        )
        self.features = self.calendar_table("features", schemas.FEATURES)
        self.feature_changes = self.log("feature_changes", schemas.FEATURE_CHANGES)

        intraday_bars = self.hot_table(
            "raw_intraday", schemas.RAW_INTRADAY, "symbol", "timestamp"
        )
        self.raw_intraday = MergeOnReadTable(intraday_bars, SYMBOL_KEYS)
        self.intraday_features = self.hot_table(
            "intraday_features", schemas.INTRADAY_FEATURES, "symbol", "bar_time"
        )
        self.seasonal_models = self.log("seasonal_models", schemas.SEASONAL_MODELS)
        self.seasonal_holdout_fits = self.log(
            "seasonal_holdout_fits", schemas.SEASONAL_MODELS
        )
        self.intraday_origins = self.log("intraday_origins", schemas.INTRADAY_ORIGINS)
        self.intraday_backtests = self.log(
            "intraday_backtests", schemas.INTRADAY_BACKTESTS
        )
        self.intraday_selections = self.log(
            "intraday_selections", schemas.INTRADAY_SELECTIONS
        )
        intraday_forecast_layout = [
            PartitionColumn("model"),
            self.by_period("run_date"),
        ]
        self.intraday_forecasts = self.table(
            "intraday_forecasts",
            schemas.INTRADAY_FORECASTS,
            intraday_forecast_layout,
            "symbol",
            "step",
        )

        self.models = self.log("models", schemas.MODELS)
        self.model_states = self.series_table(
            "model_states", schemas.MODEL_STATES, "pair", "version"
        )
        self.backtests = self.log("backtests", schemas.BACKTEST_RUNS)
        self.holdout_fits = self.log("holdout_fits", schemas.HOLDOUT_FITS)
        self.blocked_pairs = self.log("blocked_pairs", schemas.BLOCKED_PAIRS)
        self.selections = self.log("selections", schemas.SELECTIONS)
        self.active_models = self.series_table(
            "active_models", schemas.SELECTIONS, "pair", "selected_at"
        )
        self.forecasts = self.table(
            "forecasts", schemas.FORECASTS, forecast_layout, "run_date", "pair", "step"
        )
        self.reports = self.table(
            "reports",
            schemas.REPORTS,
            report_layout,
            "pair",
            "run_id",
            "source",
            "date",
        )
        self.missing_forecasts = self.series_table(
            "missing_forecasts", schemas.MISSING_FORECASTS, "pair", "model"
        )
        self.learned_scores = self.log("learned_scores", schemas.LEARNED_SCORES)

        replay_layout = [self.by_period("ingest_date", "month")]
        self.replayed_runs = self.table(
            "replayed_runs", schemas.REPLAYED_RUNS, replay_layout, "pair", "ingest_date"
        )
        self.replayed_forecasts = self.table(
            "replayed_forecasts",
            schemas.REPLAYED_FORECASTS,
            replay_layout,
            "pair",
            "step",
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the session's shared scratch directory, partitioned by month for bulk loads."""
        return cls(spark, scratch_path(spark, "store"), period="month")

    def sized_for(self, row_count: int) -> "Store":
        """Return a copy with bar and feature write parallelism sized for ``row_count``. Each task writes one bucket."""
        store = copy(self)
        num_tasks = (
            math.ceil(estimate_sort_partitions(self.spark, row_count) / self.buckets)
            * self.buckets
        )
        store.current_bars = replace(self.current_bars, tasks=num_tasks)
        store.features = replace(self.features, tasks=num_tasks)
        return store

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the store root."""
        return f"{self.root}/{name}"

    def by_period(self, column: str, period: str | None = None) -> PartitionColumn:
        """Partition by a date or timestamp truncated to ``period``. Unparseable strings share one partition."""
        period = period or self.period

        def truncate_to_period(value: Column) -> Column:
            return (
                value.try_cast("date")
                if period == "day"
                else F.trunc(value.try_cast("date"), period)
            )

        return PartitionColumn(column, f"in_{period}", truncate_to_period)

    def by_series(self, column: str) -> PartitionColumn:
        """Partition by series, either directly or bucketed with the same hash Spark uses for shuffles."""
        bucket = PartitionColumn(
            column,
            f"bucket_of_{self.buckets}",
            lambda value: F.pmod(F.hash(value), F.lit(self.buckets)),
        )
        return PartitionColumn(column) if self.series_folders else bucket

    def table(
        self, name: str, ddl: str, layout: Sequence[PartitionColumn], *order: str
    ) -> Table:
        """Define a table with the given partition columns and sort order."""
        return Table(
            self.spark,
            self.path(name),
            ddl,
            layout,
            order,
            [part_col.name for part_col in layout],
        )

    def series_table(self, name: str, ddl: str, series_col: str, *order: str) -> Table:
        """Define a table partitioned only by ``series_col``."""
        return Table(
            self.spark,
            self.path(name),
            ddl,
            [self.by_series(series_col)],
            [series_col, *order],
            [series_col],
        )

    def hot_table(self, name: str, ddl: str, series_col: str, *order: str) -> Table:
        """Define a ``series_table`` with salted joins, for data that may be heavily skewed toward one series."""
        return replace(
            self.series_table(name, ddl, series_col, *order), salts=SKEW_SALT_BUCKETS
        )

    def calendar_table(self, name: str, ddl: str) -> CalendarTable:
        """Define a table with at most one row per pair and date."""
        layout = [self.by_series("pair"), self.by_period("date", "year")]
        return CalendarTable(
            self.spark, self.path(name), ddl, layout, ["pair", "date"], PAIR_KEYS
        )

    def log(self, name: str, ddl: str) -> RunLog:
        """Define an append-only table."""
        return RunLog(self.spark, self.path(name), ddl)

    def write_raw_snapshot(
        self, bars: DataFrame, snapshots: DataFrame | None = None
    ) -> int:
        """Write tagged daily bars, overwriting only the snapshot for the same pair and ingest date.

        The response's ``fetched_at`` and ``payload_id`` columns are preserved if present. Passing the snapshot keys
        as ``snapshots`` avoids an extra pass over the bars.
        """
        missing_cols = {
            name: F.lit(None) for name in RECENCY if name not in bars.columns
        }
        return self.raw_daily.replace(
            bars.withColumns(missing_cols), SNAPSHOT, snapshots
        )

    def read_raw_snapshots(self, pairs: PairFilter = None) -> DataFrame:
        """Read all snapshots for the selected pairs, including overlapping ones."""
        return _read_pairs(self.raw_daily, pairs).drop(*RECENCY)

    def write_intraday(self, bars: DataFrame, symbols: DataFrame | None = None) -> int:
        """Write intraday bars, replacing all existing bars for their ``symbols``."""
        return self.raw_intraday.replace(bars, symbols)

    def write_features(
        self, features: DataFrame, processed: DataFrame | None = None
    ) -> int:
        """Overwrite features for the pairs in ``processed``, which defaults to the pairs in ``features``.

        If ``processed`` has one row per pair with a ``since`` date, earlier rows and unchanged years are left as is.
        """
        if processed is not None and "since" in processed.columns:
            return self.features.replace_from(features, processed)
        return self.features.replace(features, PAIR_KEYS, processed)

    def read_series(
        self, value_col: str = "close", pairs: PairFilter = None
    ) -> DataFrame:
        """Read one feature column as ``(pair, date, value_col)``, for observed days only."""
        return _read_pairs(self.features, pairs).select("pair", "date", value_col)

    def write_backtests(
        self, records: DataFrame, model: str, run_time: datetime
    ) -> DataFrame:
        """Idempotently append the backtest records for a model and run, and return the stored records."""
        return self.backtests.append(records, _format_backtest_name(model, run_time))

    def read_backtests(self, model: str, run_time: datetime) -> DataFrame:
        """Read the backtest records for a model and run without scanning other runs."""
        return self.backtests.read(_format_backtest_name(model, run_time))

    def read_scores(self, metric: str = SELECTION_METRIC) -> DataFrame:
        """Read ``metric`` as ``score`` from the current backtest of each pair and model."""
        return current_scores(self.backtests.read(), self.models.read(), metric)

    def write_forecasts(self, forecasts: DataFrame) -> int:
        """Write forecasts, overwriting only those with the same model, pair and run date."""
        return self.forecasts.replace(forecasts, FORECAST_KEY)

    def read_forecasts(
        self, models: Sequence[str] = MODELS, run_date: date | None = None
    ) -> DataFrame:
        """Read forecasts for the selected models. Models without forecasts contribute no rows."""
        forecasts = (
            self.forecasts.read()
            if run_date is None
            else self.forecasts.read_values("run_date", [run_date])
        )
        return forecasts.filter(F.col("model").isin(*models))


def filter_pairs(df: DataFrame, pairs: PairFilter) -> DataFrame:
    """Filter ``df`` to the selected pairs."""
    if pairs is None:
        return df
    return df.filter(
        pairs if isinstance(pairs, Column) else F.col("pair").isin(list(pairs))
    )


def _read_pairs(table: Table, pairs: PairFilter) -> DataFrame:
    if pairs is None or isinstance(pairs, Column):
        return filter_pairs(table.read(), pairs)
    return table.read_values("pair", pairs)


def _format_backtest_name(model: str, run_time: datetime) -> str:
    return f"{format_run_name(run_time)}-{model.lower()}"
