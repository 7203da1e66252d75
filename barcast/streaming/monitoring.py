"""Streaming jobs that evaluate models as new closes and backtest results arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.defaults import PAIR_KEYS, SARIMA, SELECTION_METRIC
from barcast.functions.metrics import error_metrics
from barcast.operators import selection
from barcast.operators.accuracy import band_breaches
from barcast.operators.backtesting import naive_one_step
from barcast.operators.series import first_dates, filter_valid_closes
from barcast.scratch import cached, workspace
from barcast.sources import schemas
from barcast.sources.store import Store
from barcast.sources.tables import MergeOnReadTable, Table
from barcast.streaming.job import StreamJob

_MONTH_KEY = ("pair", "month")
_MODEL_VERSION_KEY = ("pair", "model", "model_version")
_FORECAST_STEP_KEY = ("pair", "run_date", "step")


def upsert_closes(closes_table: Table, batch: DataFrame) -> DataFrame:
    """Upsert a batch into ``closes_table`` and return each pair's earliest date in the batch as ``since``."""
    closes_table.merge(
        batch, lambda df: df.groupBy("pair", "date").agg(F.max("close").alias("close"))
    )
    return first_dates(batch)


class NaiveErrors(StreamJob):
    """Maintains monthly error metrics of the naive (no-change) forecast for each pair.

    State per pair and month is bounded at 32 closes: those of the month plus that of the preceding day.
    """

    name = "naive_errors"

    def __init__(self, store: Store):
        super().__init__(store)
        self.errors = store.table(
            "naive_errors",
            schemas.MONTHLY_ERRORS,
            [store.by_period("month", "year")],
            *_MONTH_KEY,
        )

    def transform(self, closes: DataFrame) -> DataFrame:
        months = F.array_distinct(
            F.array(F.trunc("date", "month"), F.trunc(F.date_add("date", 1), "month"))
        )
        closes_by_month = filter_valid_closes(closes).withColumn(
            "month", F.explode(months)
        )
        return closes_by_month.groupBy(*_MONTH_KEY).agg(
            F.collect_set(F.struct("date", "close")).alias("closes")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        observations = naive_one_step(
            batch.select(*_MONTH_KEY, F.inline("closes")), _MONTH_KEY
        )
        self.errors.replace(
            observations.groupBy(*_MONTH_KEY).agg(*error_metrics()), _MONTH_KEY
        )

    def result(self) -> DataFrame:
        return self.errors.read()


class ModelSelection(StreamJob):
    """Maintains at most one active model per pair. A newer backtest without a valid score clears the selection.

    The job stores the latest backtest record for each model version. Each batch is deduplicated to these records
    before the join with the ``models`` registry, so a pair with many records does not cause task skew.
    """

    name = "model_selection"

    def __init__(self, store: Store, models: DataFrame, metric: str = SELECTION_METRIC):
        super().__init__(store)
        self.models, self.metric = models, metric
        records = store.series_table(
            "live_backtests", schemas.BACKTEST_RUNS, "pair", "model"
        )
        self.records = MergeOnReadTable(records, _MODEL_VERSION_KEY)
        self.winners = MergeOnReadTable(
            store.series_table(
                "live_winners", schemas.LIVE_WINNERS, "pair", "scored_at"
            ),
            PAIR_KEYS,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        incoming = selection.latest_per_version(batch)
        existing = self.records.read().join(
            batch.select("pair").distinct(), "pair", "semi"
        )
        with cached(
            selection.latest_per_version(existing.unionByName(incoming))
        ) as latest_records:
            scores = selection.current_scores(latest_records, self.models, self.metric)
            self.winners.replace(selection.select_best_model(scores), scope=batch)
            self.records.replace(
                latest_records.join(incoming, ["pair", "backtest_id"], "semi")
            )

    def result(self) -> DataFrame:
        return self.winners.read()


class BandBreaches(StreamJob):
    """Maintains alerts for closes that fall outside a stored SARIMA forecast band.

    A new close can be a forecast's target or shift its origin. A target is less than ``step`` days after the run date,
    so each batch re-evaluates only the forecast rows whose target can be on or after the pair's earliest new close.
    """

    name = "band_breaches"

    def __init__(self, store: Store, forecasts: DataFrame):
        super().__init__(store)
        self.forecasts = forecasts
        self.closes = store.calendar_table("band_breach_closes", schemas.DAILY_CLOSES)
        self.alerts = store.table(
            "band_breaches",
            schemas.BAND_BREACHES,
            [store.by_period("run_date")],
            *_FORECAST_STEP_KEY,
        )

    def transform(self, closes: DataFrame) -> DataFrame:
        return filter_valid_closes(closes)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        bands = self.forecasts.filter(F.col("model") == SARIMA).select(
            "model", *_FORECAST_STEP_KEY, "lower", "upper"
        )
        candidates = bands.join(upsert_closes(self.closes, batch), "pair")
        with (
            cached(
                candidates.filter("datediff(since, run_date) < greatest(step, 0)").drop(
                    "since"
                )
            ) as affected,
            workspace(self.store.spark, "breaches") as materialize,
        ):
            # Only a negative step puts the target before its origin, which requires the pair's full history.
            start_date = F.expr("if(step < 0, date'0001-02-01', run_date) as date")
            closes = self.closes.read_with_lead_in(
                first_dates(affected.select("pair", start_date)),
                1,
                F.lit(True),
                materialize,
            )
            # The actuals join needs this filter and shuffle anyway. Applying them here lets the origin lookup reuse them.
            closes = closes.filter(F.isnotnull("date")).repartition("pair", "date")
            self.alerts.replace(
                band_breaches(affected, closes), _FORECAST_STEP_KEY, scope=affected
            )

    def result(self) -> DataFrame:
        return self.alerts.read()
