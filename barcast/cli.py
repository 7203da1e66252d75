"""Run the forecasting jobs, streams and queries. Master and resources come from spark-submit."""

import argparse
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from barcast.defaults import BACKTEST_MODES, METRICS, SELECTION_METRIC
from barcast.plans.cleaning import build_intraday_features, update_features
from barcast.plans.daily_run import STEPS, DailyRun
from barcast.plans.ingest import ingest_intraday
from barcast.plans.intraday_run import IntradayRun
from barcast.plans.modelling import train_seasonal
from barcast.plans.publishing import backfill_naive
from barcast.queries import catalog
from barcast.sources import schemas
from barcast.sources.landing import read_payloads
from barcast.sources.store import DEFAULT_BUCKETS, PERIODS, Store
from barcast.streaming import bars, ingest, monitoring
from barcast.streaming.job import read_stream
from barcast.streaming.refit import RefitOnDrift

# How each streaming job is made from a store, and the schemas of its sources.
STREAMS = {
    "daily_ingest": (ingest.DailyIngest, [schemas.DAILY_PAYLOADS]),
    "intraday_ingest": (ingest.IntradayIngest, [schemas.INTRADAY_PAYLOADS]),
    "fetch_health": (
        ingest.FetchHealth,
        [schemas.DAILY_PAYLOADS, schemas.INTRADAY_PAYLOADS],
    ),
    "daily_features": (bars.DailyFeatures, [schemas.RAW_DAILY]),
    "hourly_bars": (bars.HourlyBars, [schemas.RAW_INTRADAY]),
    "trading_sessions": (bars.TradingSessions, [schemas.RAW_INTRADAY]),
    "naive_errors": (monitoring.NaiveErrors, [schemas.DAILY_CLOSES]),
    "model_selection": (
        lambda store: monitoring.ModelSelection(store, store.models.read()),
        [schemas.BACKTEST_RUNS],
    ),
    "band_breaches": (
        lambda store: monitoring.BandBreaches(store, store.forecasts.read()),
        [schemas.DAILY_CLOSES],
    ),
    "refit_on_drift": (RefitOnDrift, [schemas.DAILY_CLOSES]),
}


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("barcast").getOrCreate()


def _create_store(options: argparse.Namespace) -> Store:
    return Store(
        _get_spark_session(),
        options.store,
        options.buckets,
        options.period,
        options.series_folders,
    )


def run(options: argparse.Namespace) -> None:
    """Do the daily run, or some of its steps. Repeat the run time to resume a run that stopped."""
    store = _create_store(options)
    responses = (
        read_payloads(store.spark, options.landing, "daily", options.plain_files)
        if options.landing
        else None
    )
    settings = {
        "backtest_mode": options.backtest_mode,
        "metric": options.metric,
        "strict": options.strict,
    }
    DailyRun(
        store, options.run_time, responses, pairs=options.pairs, **settings
    ).execute(options.steps)


def features(options: argparse.Namespace) -> None:
    """Rebuild the daily features from the stored snapshots, for all or some pairs."""
    update_features(_create_store(options), options.pairs or F.lit(True))


def refresh(options: argparse.Namespace) -> None:
    """Merge the snapshots that were added or replaced since the last refresh or run into the features."""
    update_features(_create_store(options))


def backfill(options: argparse.Namespace) -> None:
    """Add the naive forecasts of missed run days."""
    store = _create_store(options)
    backfill_naive(
        store.read_series(),
        store,
        options.first_day,
        options.last_day,
        options.run_time,
    )


def intraday_ingest(options: argparse.Namespace) -> None:
    """Store the bars of landed intraday responses."""
    store = _create_store(options)
    ingest_intraday(
        read_payloads(store.spark, options.landing, "intraday", options.plain_files),
        store,
        options.strict,
    )


def intraday_models(options: argparse.Namespace) -> None:
    """Build features and seasonal models from the stored intraday bars."""
    store = _create_store(options)
    build_intraday_features(store.raw_intraday.read(), store)
    train_seasonal(store.raw_intraday.read(), store, options.run_time)


def intraday_run(options: argparse.Namespace) -> None:
    """Do the intraday run, from landed responses to a session's forecasts. Repeat the run time to resume it."""
    store = _create_store(options)
    responses = read_payloads(
        store.spark, options.landing, "intraday", options.plain_files
    )
    IntradayRun(store, options.run_time, responses, options.strict).execute()


def stream(options: argparse.Namespace) -> None:
    """Run a streaming job over folders in which Parquet files land."""
    make_job, source_schemas = STREAMS[options.name]
    if len(options.sources) != len(source_schemas):
        raise SystemExit(f"{options.name} reads {len(source_schemas)} source folder(s)")
    store = _create_store(options)
    sources = [
        read_stream(store.spark, path, schema, options.max_bytes_per_batch)
        for path, schema in zip(options.sources, source_schemas)
    ]
    make_job(store).start(*sources, interval=options.interval).awaitTermination()


def query(options: argparse.Namespace) -> None:
    """Run a query over a folder of tables. Without a name, list the queries."""
    if options.name is None:
        for name, function in catalog().items():
            print(f"{name}: {function.__doc__.splitlines()[0]}")
        return
    result = catalog()[options.name](_get_spark_session(), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    stored = argparse.ArgumentParser(add_help=False)
    stored.add_argument("--store", required=True, help="root folder of all tables")
    stored.add_argument(
        "--buckets",
        type=int,
        default=DEFAULT_BUCKETS,
        help="folders of tables that go by series",
    )
    stored.add_argument(
        "--period",
        choices=PERIODS,
        default="day",
        help="folders of tables that go by time",
    )
    stored.add_argument(
        "--series-folders",
        action="store_true",
        help="give every series folders of its own",
    )
    timed = argparse.ArgumentParser(add_help=False)
    timed.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="UTC, default now",
    )
    landed = argparse.ArgumentParser(add_help=False)
    landed.add_argument(
        "--plain-files",
        action="store_true",
        help="the landing folder holds one file per response",
    )
    landed.add_argument(
        "--strict",
        action="store_true",
        help="fail on a rejected response or a missing backtest",
    )

    parser = argparse.ArgumentParser(prog="barcast", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(action, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.replace("_", "-"), parents=parents, help=action.__doc__
        )
        added.set_defaults(action=action)
        return added

    options = command(run, stored, timed, landed)
    options.add_argument(
        "--landing", help="folder of daily responses, needed by the ingest step"
    )
    options.add_argument(
        "--pairs",
        nargs="+",
        help="run for these pairs and leave all others as they are",
    )
    options.add_argument("--steps", nargs="+", choices=STEPS, default=STEPS)
    options.add_argument("--backtest-mode", choices=BACKTEST_MODES, default="replay")
    options.add_argument(
        "--metric",
        choices=METRICS,
        default=SELECTION_METRIC,
        help="what decides the selection",
    )

    command(features, stored).add_argument("--pairs", nargs="+")
    command(refresh, stored)

    options = command(backfill, stored, timed)
    options.add_argument("first_day", type=date.fromisoformat)
    options.add_argument("last_day", type=date.fromisoformat)

    command(intraday_ingest, stored, landed).add_argument(
        "--landing", required=True, help="folder of responses"
    )
    command(intraday_models, stored, timed)
    command(intraday_run, stored, timed, landed).add_argument(
        "--landing", required=True, help="folder of responses"
    )

    options = command(stream, stored)
    options.add_argument("name", choices=STREAMS)
    options.add_argument("sources", nargs="+")
    options.add_argument(
        "--interval",
        help="such as '1 minute'; without it the stream stops when it has caught up",
    )
    options.add_argument("--max-bytes-per-batch", type=int)

    options = command(query)
    options.add_argument("name", nargs="?", choices=catalog(), metavar="name")
    options.add_argument("--data", default=".", help="folder of the input tables")
    options.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("barcast").setLevel(logging.INFO)
    options.action(options)
