"""Test that full-history jobs minimize shuffles and scans and keep task sizes bounded."""

import re
from collections import defaultdict
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from barcast.operators import accuracy, backtesting, bars, features, rows
from barcast.plans import cleaning, modelling
from barcast.queries import steps
from barcast.sources import schemas, tables
from barcast.sources.store import Store
from barcast.sources.tables import Table
from barcast.streaming.monitoring import BandBreaches
from tests.support import (
    RUN_TIME,
    assert_same_rows,
    list_data_files,
    raw_bar,
    make_raw_daily_df,
)

DAYS = [date(2023, 12, 22) + timedelta(days=offset) for offset in range(20)]


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"), buckets=2)


@pytest.fixture
def raw(spark):
    return make_raw_daily_df(
        spark,
        [
            raw_bar(str(day), 1 + day.day / 10, f"P{n}_X")
            for day in DAYS
            for n in range(6)
        ],
    )


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the physical plan of the last write to each table, with automatic broadcast joins disabled."""

    def capture_plan(table, partitioned_df, mode, original_save=Table._save):
        plans_by_path[table.path] = get_executed_plan(partitioned_df)
        original_save(table, partitioned_df, mode)

    plans_by_path = {}
    monkeypatch.setattr(Table, "_save", capture_plan)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield plans_by_path
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def rows_read(spark, monkeypatch):
    """Return accumulators, keyed by table path, that count the rows read across all scans."""

    def count_scanned_rows(table, scan, original_rows=Table._rows):
        return with_row_counter(original_rows(table, scan), accumulators[table.path])

    accumulators = defaultdict(lambda: spark.sparkContext.accumulator(0))
    monkeypatch.setattr(Table, "_rows", count_scanned_rows)
    return accumulators


def with_row_counter(df, accumulator):
    """Return the same rows, adding their count to the accumulator each time they are evaluated."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_refresh_shuffles_bars_once_and_avoids_full_outer_join_of_features(
    spark, store, raw, plans
):
    late_bars = make_raw_daily_df(
        spark, [raw_bar("2024-01-05", 9.0, "P1_X", "2024-03-01")]
    )
    for batch in (raw, late_bars):
        cleaning.refresh_features(batch, store)
    assert plans[store.current_bars.path].count("Exchange hashpartitioning") == 1
    assert "FullOuter" not in plans[store.features.path]
    assert_same_rows(
        store.features.read(), features.daily_features(raw.union(late_bars))
    )
    files_before = list_data_files(store.features.path)
    cleaning.refresh_features(late_bars, store)
    assert list_data_files(store.features.path) == files_before


@pytest.mark.parametrize("series_folders", [False, True])
def test_refresh_sorts_once_per_write_task(
    spark, raw, monkeypatch, tmp_path, series_folders
):
    def capture_write_stats(table, partitioned_df, mode, original_save=Table._save):
        sorted_df = partitioned_df.sortWithinPartitions(
            *dict.fromkeys([*table.folders, *table.order])
        )
        last_stage = re.split(
            "Exchange|InMemoryRelation", get_executed_plan(sorted_df)
        )[0]
        write_stats.append((last_stage.count("Sort ["), table.tasks))
        original_save(table, partitioned_df, mode)

    write_stats = []
    store = Store(
        spark, str(tmp_path / "store"), buckets=2, series_folders=series_folders
    )
    monkeypatch.setattr(Table, "_save", capture_write_stats)
    monkeypatch.setattr(rows, "ROWS_PER_SORT", 20)
    # Synthetic corrections: a duplicate, a tie within a snapshot, nulls in close/ingest_date/date, a malformed date.
    late_bars = [
        raw_bar("2024-01-01", close, "P1_X", "2024-03-01") for close in (7.0, 7.0, 8.0)
    ]
    late_bars += [
        raw_bar("2024-01-03", None, "P2_X", "2024-03-01"),
        raw_bar("2024-01-03", 5.0, "P3_X", None),
    ]
    late_bars = make_raw_daily_df(
        spark, [*late_bars, raw_bar(None), raw_bar("pending")]
    )
    for batch in (raw, late_bars):
        cleaning.refresh_features(batch, store)
    assert [sorts for sorts, _ in write_stats] == [1, 1, 1, 1]
    assert min(tasks for _, tasks in write_stats) >= 12
    assert_same_rows(
        store.current_bars.read(), bars.get_latest_bars(raw.union(late_bars))
    )
    assert_same_rows(
        store.features.read(), features.daily_features(raw.union(late_bars))
    )


def test_refresh_scans_input_twice_and_stored_bars_once_per_step(
    spark, store, raw, rows_read
):
    late_bars = make_raw_daily_df(
        spark,
        [raw_bar("2024-01-05", 9.0, pair, "2024-03-01") for pair in ("P1_X", "NEW_X")],
    )
    input_counter = rows_read["arrivals"]
    stored_counter = rows_read[store.current_bars.path]
    cleaning.refresh_features(with_row_counter(raw, input_counter), store)
    assert (input_counter.value, stored_counter.value) == (2 * 120, 120)
    input_counter.value = stored_counter.value = 0
    cleaning.refresh_features(with_row_counter(late_bars, input_counter), store, "late")
    # Stored bars are scanned to count rows, merge, find lookback rows and compute features.
    assert input_counter.value == 2 * 2 and stored_counter.value <= 4 * 121
    assert_same_rows(
        store.features.read(), features.daily_features(raw.union(late_bars))
    )


def test_refresh_matches_full_rebuild_with_invalid_rows_and_multi_year_gaps(
    spark, store, monkeypatch
):
    monkeypatch.setattr(bars, "BUSY_ROWS", 3)
    # Synthetic batches: empty, then a long gap before an invalid bar, duplicates, null pairs and invalid dates.
    base_bars = [
        raw_bar(f"{year}-03-01", year / 1000, "GAP_X")
        for year in (2018, 2019, 2021, 2024)
    ]
    base_bars += [
        raw_bar("2024-06-25", None, "GAP_X"),
        *(raw_bar(f"2024-06-2{n}", 1.0 + n) for n in range(5)),
    ]
    late_bars = [
        raw_bar(day, 7.0, "GAP_X", "2025-02-01") for day in ("2024-07-01", "2025-01-02")
    ] * 2
    late_bars += [
        *({**row, "pair": None} for row in late_bars),
        raw_bar("2024-07-01"),
        raw_bar(None),
        raw_bar("pending"),
    ]
    for name, batch in {"empty": [], "base": base_bars, "late": late_bars}.items():
        cleaning.refresh_features(make_raw_daily_df(spark, batch), store, name)
    old, new = (
        features.daily_features(make_raw_daily_df(spark, history).dropna(subset="pair"))
        for history in (base_bars, base_bars + late_bars)
    )
    assert_same_rows(store.features.read(), new)
    assert_same_rows(
        store.feature_changes.read("late"), features.feature_changes(old, new)
    )


def test_band_alerts_read_origins_and_actuals_in_single_scan(
    spark, store, plans, rows_read
):
    bands = [
        ("SARIMA", f"P{n}_X", DAYS[15], 2, 1.0, 0.9, 1.1, RUN_TIME) for n in range(6)
    ]
    job = BandBreaches(store, spark.createDataFrame(bands, schemas.FORECASTS))
    job.apply(
        spark.createDataFrame(
            [(f"P{n}_X", day, 2.0) for day in DAYS for n in range(6)],
            schemas.DAILY_CLOSES,
        ),
        0,
    )
    # Stored closes are scanned once to find lookback rows and once to check for breaches.
    assert rows_read[job.closes.path].value == 2 * 120
    assert job.result().count() == 6


def test_incremental_band_alerts_match_batch_result_on_edge_cases(spark, store):
    # Synthetic rows: duplicates, null keys and bounds, another model, negative steps, and an origin years earlier.
    bands = [
        ("SARIMA", "A_B", DAYS[12], step, 1.0, 0.9, 1.1, RUN_TIME)
        for step in (-3, 0, 2, 2, None)
    ]
    bands += [
        ("SARIMA", pair, day, 0, 1.0, 0.9, 1.1, RUN_TIME)
        for pair in ("OLD_X", None)
        for day in (DAYS[12], None)
    ]
    bands += [
        ("SARIMA", "A_B", DAYS[12], 3, 1.0, None, 1.1, RUN_TIME),
        ("NAIVE", "A_B", DAYS[1], 2, 1.0, 0.9, 1.1, RUN_TIME),
    ]
    base_closes = [
        ("OLD_X", date(2019, 3, 1), 0.5),
        *(("A_B", day, 2.0) for day in DAYS[::2]),
    ]
    late_closes = [
        ("OLD_X", date(2020, 3, 1), 3.0),
        ("A_B", None, 2.0),
        (None, DAYS[3], 2.0),
    ]
    late_closes += [("A_B", day, 0.5) for day in DAYS[1::2]] * 2
    job = BandBreaches(store, spark.createDataFrame(bands, schemas.FORECASTS))
    for batch_id, batch in enumerate(([], base_closes, late_closes)):
        job.apply(spark.createDataFrame(batch, schemas.DAILY_CLOSES), batch_id)
    closes = (
        spark.createDataFrame(base_closes + late_closes, schemas.DAILY_CLOSES)
        .dropna()
        .distinct()
    )
    assert job.result().count() == 5
    assert_same_rows(job.result(), accuracy.band_breaches(job.forecasts, closes))


def test_skewed_series_is_deduplicated_before_repartitioning(spark, raw, monkeypatch):
    monkeypatch.setattr(bars, "BUSY_ROWS", 50)
    skewed_bars = make_raw_daily_df(
        spark, [raw_bar(str(DAYS[i % 3]), 1.0 + i) for i in range(90)]
    )
    input_bars = raw.union(raw).union(skewed_bars)
    assert (
        bars.thin_busy_series(bars.parse_bar_dates(input_bars)).count() == 2 * 120 + 3
    )
    parsed_bars = bars.parse_bar_dates(input_bars)
    assert (
        bars.thin_busy_series(
            parsed_bars, counts=bars.yearly_counts(parsed_bars)
        ).count()
        == 2 * 120 + 3
    )
    assert_same_rows(
        bars.get_latest_bars(
            input_bars, tasks=rows.estimate_sort_partitions(spark, 330)
        ),
        bars.get_latest_bars(input_bars),
    )


def test_rebuilding_selected_pairs_skips_unchanged_year_partitions(spark, store, raw):
    store.write_raw_snapshot(raw)
    cleaning.update_features(store)
    files_before = list_data_files(store.features.path) | list_data_files(
        store.current_bars.path
    )
    store.write_raw_snapshot(
        make_raw_daily_df(spark, [raw_bar("2024-01-05", 9.0, "P1_X", "2024-03-01")])
    )
    cleaning.update_features(store, ["P1_X"])
    assert {path.parent.name for path in files_before if not path.exists()} == {
        "in_year=2024-01-01"
    }
    assert_same_rows(
        store.features.read(), features.daily_features(store.read_raw_snapshots())
    )
    assert_same_rows(
        store.current_bars.read(), bars.get_latest_bars(store.read_raw_snapshots())
    )


def test_feature_changes_adds_no_extra_shuffle(spark, raw, plans):
    late_bars = make_raw_daily_df(
        spark, [raw_bar("2024-01-05", 9.0, "P1_X", "2024-03-01")]
    )
    old, new = (
        features.feature_rows(bars.get_latest_bars(history, tasks=4))
        for history in (raw, raw.union(late_bars))
    )
    changes = features.feature_changes(old, new, tasks=4)
    assert get_executed_plan(changes).count("Exchange hashpartitioning") == 2
    assert sorted((row.date.day, row.change) for row in changes.collect()) == [
        (day, "update") for day in (4, 5, 6)
    ]


def test_build_features_sorts_only_in_partitions_sized_by_row_count(
    store, raw, plans, monkeypatch
):
    monkeypatch.setattr(rows, "ROWS_PER_SORT", 1)
    assert cleaning.build_features(raw, store) == 6 * 18
    _, before_shuffle = plans[store.features.path].split("Exchange hashpartitioning")
    assert ", 120)" in before_shuffle and "Sort" not in before_shuffle
    assert_same_rows(store.features.read(), features.daily_features(raw))


def test_read_series_sizes_shuffle_partitions_by_row_count(
    spark, raw, plans, monkeypatch, tmp_path
):
    monkeypatch.setattr(rows, "ROWS_PER_SORT", 1)
    raw.write.parquet(str(tmp_path / "raw_daily.parquet"))
    series = steps.read_series(spark, str(tmp_path))
    (plan,) = plans.values()
    assert plan.count("Exchange hashpartitioning") == 1 and ", 120)" in plan
    assert_same_rows(
        series, features.daily_features(raw).select("pair", "date", "close")
    )


def test_read_series_does_not_sort_skewed_series_in_scan_stage(
    spark, raw, plans, monkeypatch, tmp_path
):
    monkeypatch.setattr(bars, "BUSY_ROWS", 50)
    monkeypatch.setattr(rows, "ROWS_PER_SORT", 30)
    input_bars = raw.union(
        make_raw_daily_df(
            spark, [raw_bar(str(DAYS[i % 9]), 1.0 + i) for i in range(90)]
        )
    )
    input_bars.write.parquet(str(tmp_path / "raw_daily.parquet"))
    series = steps.read_series(spark, str(tmp_path))
    (plan,) = plans.values()
    assert "Sort" not in plan.split("Exchange hashpartitioning")[-1]
    assert_same_rows(
        series, features.daily_features(input_bars).select("pair", "date", "close")
    )


def test_bars_by_ingest_day_shuffles_raw_bars_once(spark, plans):
    records = [
        (1, 1.0, "a"),
        (2, 2.0, "a"),
        (2, 2.5, "a"),
        (3, 3.0, "b"),
        (1, 4.0, "c"),
        (99, 5.0, "d"),
    ]
    input_bars = make_raw_daily_df(
        spark,
        [
            raw_bar(f"2024-{month:02}-01", close, ingest_date=day)
            for month, close, day in records
        ],
    )
    as_of_bars = bars.bars_by_ingest_day(input_bars)
    shuffles = [
        line
        for line in get_executed_plan(as_of_bars).splitlines()
        if "Exchange hashpartitioning" in line
    ]
    assert (
        not any(" date#" in line for line in shuffles)
        and sum("REPARTITION" in line for line in shuffles) == 1
    )
    expected = {
        "a": [1.0, 2.5],
        "b": [1.0, 2.5, 3.0],
        "c": [4.0, 2.5, 3.0],
        "d": [4.0, 2.5, 3.0],
    }
    actual = sorted(
        (row.ingest_date, row.date.month, row.close) for row in as_of_bars.collect()
    )
    assert actual == [
        (day, month, close)
        for day, closes in expected.items()
        for month, close in enumerate(closes, 1)
    ]


def test_initial_update_shuffles_once_and_prices_are_not_dictionary_encoded(
    store, raw, plans
):
    store.write_raw_snapshot(raw)
    cleaning.update_features(store)
    assert plans[store.current_bars.path].count("Exchange hashpartitioning") == 1
    for path in list_data_files(store.raw_daily.path):
        metadata = pq.read_metadata(path)
        assert (
            not metadata.row_group(0)
            .column(metadata.schema.names.index("close"))
            .has_dictionary_page
        )


def test_holdout_backtests_reuse_stored_fits_without_reading_history(spark, store):
    column_exprs = (
        "concat('P', id % 2) as pair",
        "date'2023-01-01' + int(id div 2) as date",
        "2 + sin(id * id) as close",
    )
    closes = spark.range(0, 900, 1, 2).filter("id % 17 != 0").selectExpr(*column_exprs)
    run_time = datetime(2025, 1, 1)
    models = modelling.train(closes, store, run_time)
    fits = modelling.fit_holdout(closes, store, run_time)
    unreadable_closes = spark.range(9).selectExpr(
        *column_exprs[:2], "double(raise_error('history was read')) as close"
    )
    expected = backtesting.sarima_backtest(
        models, closes, mode="holdout", refitted=fits.drop("test")
    )
    expected = expected.unionByName(backtesting.naive_backtest(closes, mode="holdout"))
    modelling.backtest_sarima(unreadable_closes, models, store, run_time, "holdout")
    modelling.backtest_naive(unreadable_closes, store, run_time, "holdout")
    scores = store.backtests.read().select(
        "pair", "model", "model_version", "metrics.*"
    )
    assert scores.count() == 4
    assert_same_rows(scores, expected.select(scores.columns))


def test_parse_bar_dates_drops_malformed_dates(spark):
    malformed_dates = [
        "0000-01-01",
        "2024-01-1 ",
        "2024-01-1T",
        "2024-1 -01",
        "+024-01-01",
        " 024-01-01",
        "2024-01- 1",
    ]
    malformed_dates += [
        "2024-01-T1",
        "2024-02-30",
        "20T4-01-01",
        "2024-1T-01",
        "2024--1-01",
    ]
    parsed_bars = bars.parse_bar_dates(
        make_raw_daily_df(
            spark,
            [
                raw_bar(date_str)
                for date_str in (*malformed_dates, "2024-02-29", " 2024-03-01")
            ],
        )
    )
    assert sorted(row.date for row in parsed_bars.collect()) == [
        date(2024, 2, 29),
        date(2024, 3, 1),
    ]


def test_large_partition_write_bounds_task_size_and_restores_session_config(
    spark, store, monkeypatch
):
    monkeypatch.setattr(tables, "SHUFFLED_BYTES_PER_TASK", 2**14)
    value_exprs = (
        f"rand({seed}) as {name}"
        for seed, name in enumerate(("mean", "lower", "upper"))
    )
    run_exprs = (
        "'NAIVE' as model",
        "date'2025-06-02' as run_date",
        "timestamp_ntz'2025-06-02' as run_timestamp",
    )
    assert (
        store.write_forecasts(
            spark.range(0, 8000, 1, 8).selectExpr(
                "id pair", "1 step", *run_exprs, *value_exprs
            )
        )
        == 8000
    )
    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in list_data_files(store.forecasts.path)
        )
        <= 1000
    )
    assert spark.conf.get(tables.TASK_SIZE, None) is None
