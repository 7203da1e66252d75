"""Intraday pipeline: ingestion, seasonal model training, holdout backtest, selection and a one-session forecast."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.defaults import BACKTEST_DAYS, BAR_MINUTES, SESSION_BARS, SYMBOL_KEYS
from barcast.operators import seasonal
from barcast.operators.backtesting import build_backtest_records
from barcast.operators.forecasting import forecast_last_close, stamp_run
from barcast.operators.intraday import clean_intraday
from barcast.operators.selection import select_best_model, selection_records
from barcast.plans.ingest import ingest_intraday
from barcast.plans.modelling import seasonal_records
from barcast.plans.runs import Run
from barcast.scratch import materialize
from barcast.sources.store import format_run_name


@dataclass(frozen=True)
class IntradayRun(Run):
    """Run the jobs for 15-minute bars, ignoring responses for other intervals. Daily tables are not modified.

    Symbols with too few returns skip training, backtesting and selection, but still get the naive forecast.
    """

    steps = ("ingest", "train", "backtest", "select", "forecast")
    markers = "intraday_runs"

    responses: DataFrame
    strict: bool = False

    def ingest(self) -> None:
        ingest_intraday(
            self.responses.filter(F.col("bar_interval") == f"{BAR_MINUTES}min"),
            self.store,
            self.strict,
        )

    def train(self) -> None:
        origins = self._session_steps.filter("age = 0").withColumnsRenamed(
            {"bar_time": "last_bar", "close": "last_close"}
        )
        self.store.intraday_origins.add(origins, self._name)
        fits = seasonal.fit_seasonal_models(self._session_steps)
        self.store.seasonal_models.add(
            seasonal_records(fits, self.run_time), self._name
        )

    def backtest(self) -> None:
        train_steps = seasonal.drop_last_steps(self._session_steps, BACKTEST_DAYS)
        fits = seasonal_records(
            seasonal.fit_seasonal_models(train_steps, horizon=BACKTEST_DAYS),
            self.run_time,
        )
        fits = self.store.seasonal_holdout_fits.append(fits, self._name)
        scores = seasonal.holdout_errors(self._session_steps, fits, BACKTEST_DAYS)
        scores = scores.withColumns(
            {"model_version": F.lit(None), "backtest_days": F.lit(BACKTEST_DAYS)}
        )
        self.store.intraday_backtests.add(
            build_backtest_records(scores, self.run_time, SYMBOL_KEYS), self._name
        )

    def select(self) -> None:
        scores = self.store.intraday_backtests.read(self._name).withColumn(
            "score", F.col("metrics.mae")
        )
        selections = selection_records(
            select_best_model(scores, SYMBOL_KEYS), self.run_time, keys=SYMBOL_KEYS
        )
        self.store.intraday_selections.add(selections, self._name)

    def forecast(self) -> None:
        origins = self.store.intraday_origins.read(self._name)
        price_paths = seasonal.price_paths(
            self.store.seasonal_models.read(self._name), origins
        )
        forecasts = stamp_run(
            price_paths.unionByName(
                forecast_last_close(origins, SESSION_BARS, SYMBOL_KEYS)
            ),
            self.run_time,
        )
        self.store.intraday_forecasts.replace(
            forecasts, ("model", "symbol", "run_date")
        )

    @property
    def _name(self) -> str:
        return format_run_name(self.run_time)

    @cached_property
    def _session_steps(self) -> DataFrame:
        return materialize(
            seasonal.session_steps(clean_intraday(self.store.raw_intraday.read()))
        )
