"""Daily pipeline: ingestion, features, training, backtesting, model selection, forecasting and reporting."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from barcast.defaults import SELECTION_METRIC
from barcast.functions.parsing import pair_name
from barcast.operators.reporting import active_run_dates
from barcast.plans import cleaning, ingest, modelling, publishing
from barcast.plans.runs import Run
from barcast.sources.store import PairFilter, filter_pairs

MODEL_STEPS = (
    "train",
    "backtest_sarima",
    "backtest_naive",
    "select",
    "forecast_sarima",
    "forecast_naive",
)
STEPS = ("ingest", "features", *MODEL_STEPS, "report")


@dataclass(frozen=True)
class DailyRun(Run):
    """Run the nine daily jobs, skipping responses and snapshots already processed by an earlier run.

    ``pairs`` limits the run to those pairs: other pairs' rows are unchanged and their responses stay pending.
    ``closes`` overrides the feature table as the model input. With ``strict``, a rejected response or a missing
    backtest fails the run; otherwise the failing pair is reported and the others continue.
    """

    steps = STEPS
    markers = "runs"

    responses: DataFrame | None = None
    closes: DataFrame | None = None
    backtest_mode: str = "replay"
    metric: str = SELECTION_METRIC
    strict: bool = False
    pairs: PairFilter = None

    def ingest(self) -> None:
        if self.responses is None:
            raise ValueError("the ingest step needs landed responses")
        filtered = filter_pairs(
            self.responses.withColumn("pair", pair_name()), self.pairs
        ).drop("pair")
        ingest.ingest_pending_responses(filtered, self.store, self.strict)

    def features(self) -> None:
        cleaning.update_features(self.store, self.pairs)

    def train(self) -> None:
        modelling.train(self._series(), self.store, self.run_time)

    def backtest_sarima(self) -> None:
        modelling.backtest_sarima(
            self._series(),
            self._models(),
            self.store,
            self.run_time,
            self.backtest_mode,
        )

    def backtest_naive(self) -> None:
        modelling.backtest_naive(
            self._series(), self.store, self.run_time, self.backtest_mode
        )

    def select(self) -> None:
        backtests = filter_pairs(self.store.backtests.read(), self.pairs)
        modelling.select_models(
            backtests,
            self._models(),
            self.store,
            self.run_time,
            self.metric,
            self.strict,
        )

    def forecast_sarima(self) -> None:
        publishing.forecast_sarima(
            self._series(), self._models(), self.store, self.run_time
        )

    def forecast_naive(self) -> None:
        publishing.forecast_naive(self._series(), self.store, self.run_time)

    def report(self) -> None:
        active_models = filter_pairs(self.store.active_models.read(), self.pairs)
        forecasts = self.store.forecasts.read_values(
            "run_date", active_run_dates(active_models)
        )
        publishing.build_report(self._series(), forecasts, active_models, self.store)

    def _series(self) -> DataFrame:
        return (
            self.store.read_series(pairs=self.pairs)
            if self.closes is None
            else filter_pairs(self.closes, self.pairs)
        )

    def _models(self) -> DataFrame:
        return filter_pairs(self.store.models.read(), self.pairs)
