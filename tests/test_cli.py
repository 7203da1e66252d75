import os

import pytest

from barcast.cli import main
from barcast.operators.features import daily_features
from barcast.queries import catalog
from barcast.sources.landing import read_table
from tests.support import RUN_TIME, assert_same_rows, collect_sorted_values


@pytest.fixture(scope="module")
def data(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_partial_daily_run_then_full_run_and_backfill(store, data):
    common_args = ["--store", store.root, "--run-time", RUN_TIME.isoformat()]
    main(
        [
            "run",
            *common_args,
            "--landing",
            f"{data}/daily_payloads.parquet",
            "--steps",
            "ingest",
        ]
    )
    pair, *_ = collect_sorted_values(store.read_raw_snapshots(), "pair")
    main(["features", "--store", store.root, "--pairs", pair])
    assert set(collect_sorted_values(store.features.read(), "pair")) == {pair}
    main(["run", *common_args])
    report_series = set(collect_sorted_values(store.reports.read(), "source", "run_id"))
    assert report_series == {
        ("ACTUAL", RUN_TIME),
        ("NAIVE", RUN_TIME),
        ("SARIMA", RUN_TIME),
    }
    main(["backfill", *common_args, "2025-06-30", "2025-07-01"])
    assert (
        len(set(collect_sorted_values(store.read_forecasts(["NAIVE"]), "run_date")))
        == 2
    )


def test_initial_refresh_processes_all_snapshots(spark, store, data):
    raw = read_table(spark, data, "raw_daily")
    store.write_raw_snapshot(raw)
    main(["refresh", "--store", store.root])
    assert_same_rows(store.features.read(), daily_features(raw))


def test_intraday_commands(store, data):
    main(
        [
            "intraday-ingest",
            "--store",
            store.root,
            "--landing",
            f"{data}/intraday_payloads.parquet",
        ]
    )
    main(["intraday-models", "--store", store.root])
    assert (
        not store.intraday_features.read().isEmpty()
        and not store.seasonal_models.read().isEmpty()
    )


def test_stream_command_processes_available_data_and_stops(
    spark, store, data, tmp_path
):
    landing = str(tmp_path / "landing")
    read_table(spark, data, "raw_daily").write.parquet(landing)
    main(
        [
            "stream",
            "daily_features",
            landing,
            "--store",
            store.root,
            "--max-bytes-per-batch",
            "999999",
        ]
    )
    assert not store.features.read().isEmpty() and not spark.streams.active


def test_query_command_lists_queries_and_writes_output(spark, data, tmp_path, capsys):
    main(["query"])
    assert [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(catalog())
    main(["query", "series_gaps", "--data", data, "--output", str(tmp_path / "gaps")])
    assert "missing_weekdays" in spark.read.parquet(str(tmp_path / "gaps")).columns
