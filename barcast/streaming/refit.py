"""Streaming job that refits a pair's model when its live forecast errors indicate drift."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barcast.defaults import PAIR_KEYS, SARIMA_HORIZON
from barcast.functions.clock import day_of
from barcast.operators.drift import (
    DriftRule,
    find_degraded_states,
    reset_on_late_closes,
    init_tracking_state,
    update_tracking_state,
)
from barcast.operators.fitting import train_models
from barcast.operators.forecasting import sarima_forecast
from barcast.operators.registry import assign_next_versions, latest_models
from barcast.operators.rows import max_row_per_key
from barcast.operators.series import filter_valid_closes
from barcast.scratch import Materializer, workspace
from barcast.sources import schemas
from barcast.sources.store import Store
from barcast.sources.tables import MergeOnReadTable
from barcast.streaming.job import StreamJob
from barcast.streaming.monitoring import upsert_closes


class RefitOnDrift(StreamJob):
    """Scores the latest registered model for each pair with a new close and refits the degraded ones.

    Each model's state and errors are persisted and updated incrementally per batch. The registry is listed once at
    stream start, so this job must be its only writer while the stream runs.

    Each batch first records its refits, with their reasons and estimates, in a write-ahead log, then registers the
    models and writes their forecasts from that log. A replayed batch resumes from its log entry instead of deciding
    again. Failed fits are not registered, and the pair is retried on its next close. ``clock`` timestamps the refits.
    """

    name = "refit_on_drift"

    def __init__(
        self,
        store: Store,
        rule: DriftRule = DriftRule(),
        clock: Callable[[], datetime] = lambda: datetime.now(UTC),
    ):
        super().__init__(store)
        self.rule, self.clock = rule, clock
        self.closes = store.calendar_table("refit_closes", schemas.DAILY_CLOSES)
        self.refits = store.log("refits", schemas.REFITS)
        state_table = store.series_table(
            "tracked_models", schemas.TRACKED_MODELS, "pair", "version"
        )
        self.tracked = MergeOnReadTable(state_table, PAIR_KEYS)
        self.registry: DataFrame | None = None

    def transform(self, closes: DataFrame) -> DataFrame:
        return filter_valid_closes(closes)

    def start(self, *sources: DataFrame, interval: str | None = None) -> StreamingQuery:
        self.registry = self.store.models.read()
        return super().start(*sources, interval=interval)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with workspace(self.store.spark, "refit") as materialize:
            start_dates = materialize(upsert_closes(self.closes, batch))
            candidate_states = (
                self.tracked.read()
                .unionByName(init_tracking_state(self.registry))
                .join(start_dates, "pair")
            )
            prior_states = materialize(
                reset_on_late_closes(
                    max_row_per_key(
                        candidate_states,
                        PAIR_KEYS,
                        ("version", "state_date", "settled"),
                    )
                )
            )
            new_closes = self.closes.read_from(
                prior_states.selectExpr("pair", "state_date as since")
            )
            states = materialize(
                update_tracking_state(prior_states, new_closes, self.rule)
            )
            degraded = materialize(
                find_degraded_states(
                    start_dates.select("pair").join(states, "pair", "left"), self.rule
                )
            )
            refits = self._refit(
                degraded, states, f"{self.name}-{batch_id:012d}", materialize
            )
            self.tracked.replace(
                latest_models(states.unionByName(init_tracking_state(refits)))
            )

    def _refit(
        self,
        degraded: DataFrame,
        models: DataFrame,
        run_id: str,
        materialize: Materializer,
    ) -> DataFrame:
        """Refit the ``degraded`` pairs, log and register the models, and write forecasts. With no refits, write nothing."""
        if not self.refits.has(run_id) and not degraded.isEmpty():
            fitted = train_models(
                self.closes.read_matching(degraded.select("pair"))
            ).filter("status = 'ok'")
            refits = materialize(
                assign_next_versions(fitted, models, self.clock()).join(
                    degraded, "pair"
                )
            )
            if not refits.isEmpty():
                self.refits.add(refits, run_id)
        refits = self.refits.read(run_id)
        if self.refits.has(run_id):
            self.store.models.add(refits, run_id)
            runs = refits.select("model", "pair", day_of("trained_at"), "trained_at")
            forecasts = sarima_forecast(
                refits,
                self.closes.read_from(refits.selectExpr("pair", "train_end as since")),
            )
            runs = runs.toDF("model", "pair", "run_date", "run_timestamp")
            self.store.write_forecasts(forecasts.join(runs, ["model", "pair"]))
        return refits

    def result(self) -> DataFrame:
        """Return one row per refit with its reason, the new model, and the final step of its stored forecast.

        ``final_mean`` is null if a later refit on the same day overwrote the forecast.
        """
        final_steps = self.store.forecasts.read().filter(
            F.col("step") == SARIMA_HORIZON
        )
        forecast = final_steps.select(
            "pair",
            F.col("run_timestamp").alias("trained_at"),
            F.col("mean").alias("final_mean"),
        )
        refits = self.refits.read().join(forecast, ["pair", "trained_at"], "left")
        return refits.select(
            *("pair", "version", "trained_at", "train_end", "reason"),
            *("new_returns", "model_mae", "naive_mae", "variance_ratio"),
            *("n_returns", "phi", "theta", "sigma2", "loglik", "final_mean"),
        )
