"""Test that incremental updates process only changed data and produce the same result as a full rebuild."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from barcast.operators import payloads
from barcast.operators.features import daily_features
from barcast.plans.cleaning import update_features
from barcast.plans.daily_run import DailyRun
from barcast.sources import schemas, tables
from barcast.sources.store import Store
from tests.support import (
    RUN_TIME,
    assert_same_rows,
    make_daily_body,
    make_daily_response,
    list_data_files,
    raw_bar,
    make_raw_daily_df,
    collect_sorted_values,
)

PAIRS = [f"P{index}_X" for index in range(6)]


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"), buckets=2)


def load(store, bars, pairs=None):
    """Write snapshots, update the features and return the year partitions in which a data file was replaced."""
    files_before = list_data_files(store.features.path) | list_data_files(
        store.current_bars.path
    )
    store.write_raw_snapshot(make_raw_daily_df(store.spark, bars))
    update_features(store, pairs)
    assert_same_rows(store.features.read(), daily_features(store.read_raw_snapshots()))
    return {
        int(path.parent.name.removeprefix("in_year=")[:4])
        for path in files_before
        if not path.exists()
    }


def test_update_rewrites_only_year_partitions_of_changed_and_adjacent_bars(store):
    days = [
        date(year, month, 1)
        for year in (2018, 2019, 2022, 2023, 2024)
        for month in (3, 6, 9)
    ]
    days += [date(2024, 9, 2), date(2024, 9, 3)]
    load(
        store,
        [
            raw_bar(str(day), 1 + day.month / 10, pair, "2024-09-03")
            for day in days
            for pair in PAIRS
        ],
    )
    assert load(
        store, [raw_bar("2024-09-04", 2.0, pair, "2024-09-04") for pair in PAIRS]
    ) == {2024}
    assert load(store, [raw_bar("2023-04-01", 3.0, PAIRS[0], "2024-09-05")]) == {2023}
    assert load(store, [raw_bar("2022-03-01", None, PAIRS[1], "2024-09-06")]) == {
        2019,
        2022,
    }


def test_replaced_snapshot_leaves_no_stale_features(store):
    def make_snapshot(ingest_date, closes, start_day=1):
        return [
            raw_bar(f"2024-01-0{day}", close, ingest_date=ingest_date)
            for day, close in enumerate(closes, start_day)
        ]

    load(
        store,
        make_snapshot("2024-02-01", [1.0, 2.0, 3.0])
        + make_snapshot("2024-02-02", [1.0, 8.0, 3.0, 4.0, 5.0, 6.0]),
    )
    load(store, make_snapshot("2024-02-02", [1.0, 3.0, 3.0, 4.0, 5.0, 6.0]))
    load(store, make_snapshot("2024-02-02", [3.0, 4.0], start_day=3))
    load(store, make_snapshot("2024-02-03", [7.0, 7.0, 7.0]), pairs=["AAA_BBB"])
    load(store, make_snapshot("2024-02-03", [5.0], start_day=9))
    assert collect_sorted_values(store.features.read(), "close") == [2.0, 3.0, 4.0]


def test_next_daily_run_parses_only_new_and_late_responses(spark, store, monkeypatch):
    def make_response(payload_id, base, closes, fetched_at):
        body = make_daily_body(
            {f"2025-06-0{day}": close for day, close in enumerate(closes, 1)}
        )
        return make_daily_response(payload_id, body, base, fetched_at=fetched_at)

    def run_pipeline(run_time, responses):
        landing_df = spark.createDataFrame(responses, schemas.DAILY_PAYLOADS)
        DailyRun(store, run_time, landing_df).execute(stop_after="features")

    def check_payloads_spy(responses_df, original_check=payloads.check_payloads):
        parsed_ids.append(collect_sorted_values(responses_df, "payload_id"))
        return original_check(responses_df)

    parsed_ids = []
    tomorrow = RUN_TIME + timedelta(days=1)
    hour_earlier = RUN_TIME - timedelta(hours=1)
    monkeypatch.setattr(payloads, "check_payloads", check_payloads_spy)
    load(store, [raw_bar("2025-05-30")])
    landing_rows = [
        make_response(5, "AAA", [1.0, 2.0, 3.0], RUN_TIME),
        make_response(6, "CCC", [1.0, 2.0, 3.0], RUN_TIME),
    ]
    run_pipeline(RUN_TIME, landing_rows)
    landing_rows += [make_response(7, "AAA", [1.0, 1.5, 3.0, 4.0], tomorrow)]
    landing_rows += [
        make_response(1, "CCC", [7.0, 7.0, 7.0], hour_earlier),
        make_response(2, "DDD", [1.0, 6.0, 3.0], hour_earlier),
    ]
    run_pipeline(tomorrow, landing_rows)
    files_before = list_data_files(store.root)
    run_pipeline(tomorrow + timedelta(days=1), landing_rows)
    update_features(store)
    assert (
        parsed_ids == [[5, 6], [1, 2, 7]]
        and list_data_files(store.root) == files_before
    )
    expected = [("AAA", 1.0), ("AAA", 1.5), ("AAA", 3.0), ("CCC", 2.0), ("DDD", 6.0)]
    assert (
        collect_sorted_values(store.features.read(), "from_symbol", "close") == expected
    )


def test_intraday_amendments_leave_base_files_unchanged_until_compaction(
    spark, store, monkeypatch
):
    def make_bars_df(close, *symbols):
        rows = [
            (symbol, f"time {n}", 1.0, 1.0, 1.0, close, 1)
            for symbol in symbols
            for n in range(3)
        ]
        return spark.createDataFrame(rows, schemas.RAW_INTRADAY)

    monkeypatch.setattr(tables, "MAX_AMENDMENTS", 3)
    store.write_intraday(make_bars_df(1.0, "A", "B", "C"))
    files_before = list_data_files(store.raw_intraday.path)
    assert store.write_intraday(make_bars_df(2.0, "A", "B")) == 6
    assert (
        store.write_intraday(
            make_bars_df(3.0, "A"), symbols=make_bars_df(0.0, "A", "B")
        )
        == 3
    )
    assert list_data_files(store.raw_intraday.path) == files_before
    assert_same_rows(
        store.raw_intraday.read(), make_bars_df(3.0, "A").union(make_bars_df(1.0, "C"))
    )
    store.write_intraday(make_bars_df(1.0, "D"))
    assert_same_rows(
        store.raw_intraday.base.read(),
        make_bars_df(3.0, "A").union(make_bars_df(1.0, "C", "D")),
    )
    store.write_intraday(make_bars_df(1.0, "A"))
    assert_same_rows(store.raw_intraday.read(), make_bars_df(1.0, "A", "C", "D"))


def test_join_on_symbol_spreads_skewed_key_across_partitions(spark, store):
    skewed_df = spark.range(4000).selectExpr(
        "if(id < 0, 'OTHER', 'HOT') as symbol", "string(id) as timestamp"
    )
    unmatched_df = store.raw_intraday.base.match(
        skewed_df, spark.createDataFrame([("OTHER",)], ["symbol"]).hint("merge"), "anti"
    )
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        partition_sizes = collect_sorted_values(
            unmatched_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 1000


def test_infinite_close_keeps_previous_row_and_drops_current_and_next_rows(spark):
    closes = [1.0, 2.0, float("inf"), 3.0, 4.0, 5.0]
    features_df = daily_features(
        make_raw_daily_df(
            spark,
            [raw_bar(f"2024-01-0{day}", close) for day, close in enumerate(closes, 1)],
        )
    )
    assert collect_sorted_values(
        features_df, "close", F.round(F.exp("target_return_1d"), 9)
    ) == [(2.0, float("inf")), (4.0, 1.25)]
