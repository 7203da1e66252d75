"""Jobs that train, backtest and select models. Each is idempotent, so reruns do not duplicate a run's records."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.defaults import (
    ARIMA_ORDER,
    INTRADAY_SEASONAL_ORDER,
    NAIVE,
    SARIMA,
    SELECTION_METRIC,
)
from barcast.errors import MissingBacktestError
from barcast.functions.clock import stamp
from barcast.operators import backtesting, fitting, registry, seasonal, selection
from barcast.operators.forecasting import advance_models
from barcast.operators.intraday import clean_intraday
from barcast.operators.rows import repartition_for_compute
from barcast.operators.series import training_returns, filter_valid_closes
from barcast.operators.validation import fit_with_holdout
from barcast.scratch import cached, workspace
from barcast.sources.store import Store, format_run_name

log = logging.getLogger(__name__)


def import_models(models: DataFrame, store: Store) -> None:
    """Seed the registry with externally trained models."""
    store.models.append(
        models.withColumns(
            dict.fromkeys(("status", "n_returns", "loglik"), F.lit(None))
        ),
        "imported",
    )


def register_models(
    fitted_models: DataFrame, store: Store, run_time: datetime
) -> DataFrame:
    """Register each fitted model as its pair's next version and return the stored records."""
    versions = registry.assign_next_versions(
        fitted_models, store.models.read(), run_time
    )
    return store.models.append(versions.hint("rebalance"), format_run_name(run_time))


def train(closes: DataFrame, store: Store, run_time: datetime) -> DataFrame:
    """Fit and register a model for every pair. Models that cannot be fitted are registered as ``unfit``."""
    return register_models(
        fitting.train_models(filter_valid_closes(closes)), store, run_time
    )


def fit_holdout(closes: DataFrame, store: Store, run_time: datetime) -> DataFrame:
    """Return holdout fits with their held-out returns. They are fitted once per run and stored outside the registry."""
    returns = training_returns(
        repartition_for_compute(filter_valid_closes(closes), "pair")
    )
    return store.holdout_fits.append(
        fit_with_holdout(returns), format_run_name(run_time)
    )


def backtest_sarima(
    closes: DataFrame,
    models: DataFrame,
    store: Store,
    run_time: datetime,
    mode: str = "replay",
) -> DataFrame:
    """Backtest each pair's latest model and return the stored records."""
    fits = fit_holdout(closes, store, run_time) if mode == "holdout" else None
    usable_models = registry.latest_usable_models(models)
    scores = backtesting.sarima_backtest(
        usable_models, filter_valid_closes(closes), mode=mode, refitted=fits
    )
    return store.write_backtests(
        backtesting.build_backtest_records(scores, run_time), SARIMA, run_time
    )


def backtest_naive(
    closes: DataFrame, store: Store, run_time: datetime, mode: str = "replay"
) -> DataFrame:
    """Backtest each pair's naive forecast and return the stored records. Holdout mode requires a SARIMA fit."""
    fits = fit_holdout(closes, store, run_time) if mode == "holdout" else None
    scores = backtesting.naive_backtest(
        filter_valid_closes(closes), mode=mode, refitted=fits
    )
    return store.write_backtests(
        backtesting.build_backtest_records(scores, run_time), NAIVE, run_time
    )


def publish_selection(
    best_models: DataFrame,
    store: Store,
    run_time: datetime,
    metric: str = SELECTION_METRIC,
) -> DataFrame:
    """Record the selected models, activate them unless superseded by a later run, and return all active models."""
    records = store.selections.append(
        selection.selection_records(best_models, run_time, metric),
        format_run_name(run_time),
    )
    store.active_models.merge(records, selection.active_selections)
    return store.active_models.read()


def select_models(
    backtests: DataFrame,
    models: DataFrame,
    store: Store,
    run_time: datetime,
    metric: str = SELECTION_METRIC,
    strict: bool = False,
) -> DataFrame:
    """Activate the best model for each pair and return all active models.

    Pairs with a missing backtest are recorded in ``blocked_pairs`` and keep their previous selection. With
    ``strict``, a missing backtest fails the job before anything is written.
    """
    pairs = backtests.select("pair").union(models.select("pair"))
    with cached(selection.current_scores(backtests, models, metric)) as scores:
        blocked = selection.missing_backtests(pairs, backtests, scores)
        if strict:
            for row in blocked.take(1):
                raise MissingBacktestError(
                    f"{row.model} backtest of {row.pair}: {row.reason}"
                )
        elif count := store.blocked_pairs.add(blocked, format_run_name(run_time)):
            log.warning(
                "%d missing backtests block a selection, see %s",
                count,
                store.blocked_pairs.path,
            )
        return publish_selection(
            selection.select_best_model(scores), store, run_time, metric
        )


def advance_states(closes: DataFrame, models: DataFrame, store: Store) -> int:
    """Advance each latest model's state through the most recent close and store it, leaving the registry unchanged."""
    states = advance_models(
        registry.latest_estimates(models), filter_valid_closes(closes)
    )
    return store.model_states.replace(states, ("pair", "version"))


def seasonal_records(fits: DataFrame, run_time: datetime) -> DataFrame:
    """Add the model orders and training timestamp to seasonal fits for storage."""
    orders = {
        "arima_order": F.lit(list(ARIMA_ORDER)),
        "seasonal_order": F.lit(list(INTRADAY_SEASONAL_ORDER)),
    }
    return fits.withColumns({**orders, "trained_at": stamp(run_time)})


def train_seasonal(
    raw_intraday: DataFrame, store: Store, run_time: datetime
) -> DataFrame:
    """Fit a seasonal model for each symbol, store it with its model orders, and return the stored records."""
    with workspace(store.spark, "seasonal") as checkpoint:
        fits = seasonal.fit_seasonal_models(
            checkpoint(seasonal.session_steps(clean_intraday(raw_intraday)))
        )
        return store.seasonal_models.append(
            seasonal_records(fits, run_time), format_run_name(run_time)
        )
