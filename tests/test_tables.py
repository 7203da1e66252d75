from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barcast.plans import cleaning, publishing
from barcast.scratch import materialize, get_checkpoint_dir
from barcast.sources import schemas
from barcast.sources.store import Store
from tests.support import (
    RUN_TIME,
    assert_same_rows,
    make_close_rows,
    make_closes_df,
    list_data_files,
    raw_bar,
    make_raw_daily_df,
    collect_sorted_values,
)

PAIRS = [f"P{index}_X" for index in range(20)]


@pytest.fixture(
    params=[{}, {"buckets": 32, "period": "month"}, {"series_folders": True}], ids=str
)
def any_store(spark, tmp_path, request):
    return Store(spark, str(tmp_path), **request.param)


def get_closes_table(store):
    return store.series_table("closes", schemas.DAILY_CLOSES, "pair", "date")


def make_constant_closes_df(spark, pairs, price=1.0, days=3):
    return make_closes_df(
        spark,
        (
            row
            for pair in pairs
            for row in make_close_rows(pair, [0.0] * (days - 1), price=price)
        ),
    )


def test_replace_rewrites_one_partition_and_preserves_its_other_series(
    spark, any_store
):
    table = get_closes_table(any_store)
    assert table.read().isEmpty()
    assert table.replace(make_constant_closes_df(spark, PAIRS), ["pair"]) == 60
    files_before = list_data_files(table.path)
    assert (
        table.replace(
            make_constant_closes_df(spark, PAIRS[:1], price=2.0, days=1), ["pair"]
        )
        == 1
    )
    assert_same_rows(
        table.read(),
        make_constant_closes_df(spark, PAIRS[1:]).union(
            make_constant_closes_df(spark, PAIRS[:1], price=2.0, days=1)
        ),
    )
    assert len(files_before - list_data_files(table.path)) == 1


def test_replace_deletes_in_scope_keys_without_rows_even_if_partition_becomes_empty(
    spark, any_store
):
    table = get_closes_table(any_store)
    empty_df = make_constant_closes_df(spark, [])
    table.replace(make_constant_closes_df(spark, ["", *PAIRS]), ["pair"])
    assert (
        table.replace(
            empty_df, ["pair"], scope=make_constant_closes_df(spark, ["", *PAIRS[1:]])
        )
        == 0
    )
    assert collect_sorted_values(table.read(), "pair") == PAIRS[:1] * 3
    table.replace(make_constant_closes_df(spark, PAIRS), ["pair"])
    assert table.read().count() == 60


def test_failed_write_leaves_table_unchanged(spark, store):
    table = get_closes_table(store)
    closes_df = make_constant_closes_df(spark, PAIRS)
    table.replace(closes_df, ["pair"])
    files_before = list_data_files(table.path)
    failing_df = closes_df.withColumn(
        "close",
        F.when(F.col("pair") == PAIRS[-1], F.raise_error("disk full")).otherwise(2.0),
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df, ["pair"], scope=closes_df)
    assert list_data_files(table.path) == files_before


def test_next_write_completes_partially_committed_write(spark, store):
    table = get_closes_table(store)
    table.replace(make_constant_closes_df(spark, PAIRS), ["pair"])
    # Simulate a crash mid-commit: the old partition is deleted and its replacement is still staged.
    staging_dir = Path(table.path, ".spark-staging-0")
    partition_dir = min(Path(table.path).glob("bucket*"))
    staging_dir.mkdir()
    partition_dir.rename(staging_dir / partition_dir.name)
    (staging_dir / "_SUCCESS").touch()
    table.replace(make_constant_closes_df(spark, ["NEW"]), ["pair"])
    assert_same_rows(table.read(), make_constant_closes_df(spark, [*PAIRS, "NEW"]))
    for pairs in (PAIRS, ["NEW"]):
        table.replace(make_constant_closes_df(spark, pairs, price=2.0), ["pair"])
    assert_same_rows(
        table.read(), make_constant_closes_df(spark, [*PAIRS, "NEW"], price=2.0)
    )


def test_table_rejects_mismatched_layout(spark, store):
    get_closes_table(store).replace(make_constant_closes_df(spark, PAIRS), ["pair"])
    with pytest.raises(ValueError, match="another layout"):
        get_closes_table(Store(spark, store.root, buckets=3)).replace(
            make_constant_closes_df(spark, PAIRS), ["pair"]
        )


def test_log_appends_each_run_once_and_ignores_uncommitted_output(spark, store):
    log = store.log("closes", schemas.DAILY_CLOSES)
    log.append(make_constant_closes_df(spark, ["BROKEN"]), "first")
    (success_marker,) = Path(log.path).glob("*/*/_SUCCESS")
    success_marker.unlink()
    assert not log.has("first") and log.read().isEmpty()
    for pair, run_id in (("A", "first"), ("B", "first"), ("C", "second")):
        log.append(make_constant_closes_df(spark, [pair], days=1), run_id)
    assert collect_sorted_values(log.read(), "pair") == ["A", "C"]
    assert collect_sorted_values(log.read("second"), "pair") == ["C"]


def test_series_folders_layout_partitions_by_snapshot_and_sorts_by_date(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path), series_folders=True)
    dates = [f"2024-01-{day:02d}" for day in range(1, 20)]
    store.write_raw_snapshot(make_raw_daily_df(spark, map(raw_bar, dates[::-1])))
    (path,) = list_data_files(store.raw_daily.path)
    assert path.parts[-5:-1] == (
        "market=forex",
        "pair=AAA_BBB",
        "frequency=daily",
        "ingest_date=2024-02-01",
    )
    assert pq.ParquetFile(path).read()["date"].to_pylist() == dates


def test_rebuilding_features_replaces_only_processed_pairs(spark, any_store):
    def make_bars(pair, closes):
        return [
            raw_bar(f"2024-01-{index + 1:02d}", close, pair)
            for index, close in enumerate(closes)
        ]

    initial_bars = [
        row
        for pair in ("A_X", "B_X", "C_X")
        for row in make_bars(pair, [1.0, 2.0, 3.0, 4.0])
    ]
    assert (
        cleaning.build_features(make_raw_daily_df(spark, initial_bars), any_store) == 6
    )
    revised_bars = (
        make_bars("A_X", [1.0, 7.0, 3.0])
        + make_bars("B_X", [1.0, None, 3.0])
        + make_bars("C_X", [9.0, 9.0, 9.0])
    )
    assert (
        cleaning.build_features(
            make_raw_daily_df(spark, revised_bars), any_store, pairs=["A_X", "B_X"]
        )
        == 1
    )
    assert collect_sorted_values(any_store.read_series(), "pair", "close") == [
        ("A_X", 7.0),
        ("C_X", 2.0),
        ("C_X", 3.0),
    ]
    assert collect_sorted_values(
        any_store.read_series("gap_days", pairs=["C_X"]), "gap_days"
    ) == [1, 1]


def test_refresh_features_is_idempotent(spark, store):
    initial_bars = [
        raw_bar(f"2024-01-0{day}", float(day), pair)
        for day in (1, 2, 4, 5)
        for pair in ("A_X", "B_X")
    ]
    late_df = make_raw_daily_df(
        spark, [raw_bar("2024-01-03", 3.0, "A_X", ingest_date="2024-03-01")]
    )
    cleaning.refresh_features(make_raw_daily_df(spark, initial_bars), store)
    for load_id in ("late", "late", "again"):
        cleaning.refresh_features(late_df, store, load_id)
        assert collect_sorted_values(
            store.features.read(), "pair", "close", "gap_days"
        ) == [
            *[("A_X", close, 1) for close in (2.0, 3.0, 4.0)],
            *[("B_X", 2.0, 1), ("B_X", 4.0, 2)],
        ]
    changes = collect_sorted_values(
        store.feature_changes.read(), F.day("date"), "change"
    )
    assert changes == [(2, "update"), (3, "insert"), (4, "update")]


def test_forecasts_are_replaced_by_model_pair_and_day(spark, any_store):
    assert any_store.read_forecasts(run_date=RUN_TIME.date()).isEmpty()
    publishing.forecast_naive(
        make_constant_closes_df(spark, ["A", "B"]), any_store, RUN_TIME
    )
    publishing.forecast_naive(
        make_constant_closes_df(spark, ["A"], price=2.0),
        any_store,
        RUN_TIME.replace(day=2),
    )
    publishing.forecast_naive(
        make_constant_closes_df(spark, ["A"], price=3.0),
        any_store,
        RUN_TIME.replace(hour=23),
    )
    first_steps_df = any_store.read_forecasts().filter("step = 1")
    assert collect_sorted_values(first_steps_df, "pair", F.day("run_date"), "mean") == [
        ("A", 1, 3.0),
        ("A", 2, 2.0),
        ("B", 1, 1.0),
    ]
    assert any_store.read_forecasts(run_date=date(2025, 7, 2)).count() == 10
    assert any_store.read_forecasts(["SARIMA"]).isEmpty()


def test_backfill_is_append_only_and_idempotent(spark, store):
    closes_df = make_constant_closes_df(spark, ["A"], days=4)
    publishing.forecast_naive(closes_df, store, RUN_TIME.replace(month=6, day=29))
    files_before = list_data_files(store.forecasts.path)
    added_counts = [
        publishing.backfill_naive(
            closes_df, store, date(2025, 6, 24), date(2025, 6, 30), RUN_TIME
        )
        for _ in range(2)
    ]
    assert added_counts == [20, 0]
    assert files_before < list_data_files(store.forecasts.path)


def test_materialize_writes_to_session_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )
