"""Properties that must hold for the operators to work on a cluster."""

import random
import re
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import Window
from pyspark.sql import functions as F

from barcast.estimation import arma
from barcast.operators import backtesting, blocks, forecasting, intraday, reporting
from barcast.operators.features import daily_features
from barcast.operators.fitting import train_models
from barcast.queries import catalog
from barcast.queries.inputs import read_active, read_closes
from barcast.sources.landing import read_table
from tests.support import (
    assert_same_rows,
    raw_bar,
    make_raw_daily_df,
    collect_rows,
    collect_sorted_values,
)

# Maximum number of shuffles allowed in each query's physical plan.
MAX_SHUFFLES = {
    "clean_daily_bars": 1,
    "features_as_of": 2,
    "latest_feature_rows": 2,
    "weekly_monthly_bars": 2,
    "intraday_to_daily_bars": 2,
    "calendar_closes": 1,
    "training_returns": 1,
    "series_gaps": 1,
    "price_spikes": 1,
    "rolling_volatility": 1,
    "return_autocorrelation": 1,
    "unit_root_tests": 1,
    "naive_error_by_horizon": 1,
    "approx_naive_bands": 1,
    "arma_grid_search": 1,
    "arma_order_selection": 1,
    "holdout_model_selection": 1,
    "walk_forward_backtest": 1,
    "return_forecast_intervals": 1,
    "sarima_price_interval": 2,
}

# Maximum (scans, shuffles) for queries with joins, when no input is small enough to broadcast.
MAX_SCANS_AND_SHUFFLES = {
    "backtest_score_drift": (2, 4),
    "active_model_history": (2, 4),
    "unfinished_runs": (10, 10),
    "auto_seasonal_forecast": (7, 14),
}


@pytest.fixture
def no_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.adaptive.enabled")


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", MAX_SHUFFLES)
def test_plan_shape(spark, market, name):
    plan = get_executed_plan(catalog()[name](spark, market.path))
    assert plan.count("Exchange hashpartitioning") <= MAX_SHUFFLES[name]
    assert plan.count("ArrowEvalPython") <= 1
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoopJoin|BatchEvalPython", plan
    )


def assert_plan_within_limits(df, max_scans: int, max_shuffles: int) -> None:
    plan = get_executed_plan(df)
    counts = plan.count("FileScan"), plan.count("- Exchange ")
    assert counts[0] <= max_scans and counts[1] <= max_shuffles, counts


@pytest.mark.parametrize("name", MAX_SCANS_AND_SHUFFLES)
def test_scans_and_shuffles_stay_within_limits(spark, market, no_broadcasts, name):
    assert_plan_within_limits(
        catalog()[name](spark, market.path), *MAX_SCANS_AND_SHUFFLES[name]
    )


def test_report_scans_each_table_once(spark, market, no_broadcasts):
    forecasts_df = read_table(spark, market.path, "stored_forecasts")
    active_df = read_active(spark, market.path)
    assert_plan_within_limits(
        reporting.forecast_vs_actual(
            read_closes(spark, market.path), forecasts_df, active_df
        ),
        3,
        5,
    )


def test_range_blocks_split_records_with_same_key_and_timestamp(spark):
    skewed_df = spark.range(4000).selectExpr("'HOT' as pair", "0 as time", "id")
    assert (
        max(
            collect_sorted_values(
                blocks.with_range_blocks(skewed_df, ["pair"], ["time", "id"])
                .groupBy("block")
                .count(),
                "count",
            )
        )
        <= 2400
    )


def test_filters_and_projections_are_pushed_down(spark, market):
    plan = get_executed_plan(catalog()["features_as_of"](spark, market.path))
    assert (
        "LessThanOrEqual(ingest_date,2025-04-30)" in plan and "from_symbol" not in plan
    )


def test_pair_filter_prunes_partitions_and_row_groups(spark, store):
    store.write_features(
        daily_features(
            make_raw_daily_df(spark, [raw_bar(f"2024-01-0{day}") for day in (1, 2, 3)])
        )
    )
    plan = get_executed_plan(store.read_series(pairs=["AAA_BBB"]))
    assert (
        re.search(r"PartitionFilters: \[[^\]]*bucket_of", plan)
        and "EqualTo(pair,AAA_BBB)" in plan
    )


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_block_windows_match_native_windows(spark, block_size):
    rng = random.Random(0)
    rows = [
        (rng.choice("aaab"), time, rng.choice([None, 1, 2, 5, 9]))
        for time in rng.sample(range(400), 150)
    ]
    df = spark.createDataFrame(
        [*rows, ("lone", 3, None)], "key string, time int, value int"
    )
    value = F.col("value")
    window = Window.partitionBy("key").orderBy("time")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    equivalent_exprs = {
        "previous": (blocks.previous("value"), F.lag(F.struct("value")).over(window)),
        "following": (
            blocks.following("value"),
            F.lead(F.struct("value")).over(window),
        ),
        "before": (blocks.count_preceding(), F.count("*").over(preceding)),
        "after": (blocks.count_following(), F.count("*").over(following)),
        "least": (blocks.min_preceding(value), F.min(value).over(preceding)),
        "greatest": (blocks.max_preceding(value), F.max(value).over(preceding)),
    }
    block_exprs, native_exprs = (
        {name: exprs[index] for name, exprs in equivalent_exprs.items()}
        for index in (0, 1)
    )
    block = F.floor(F.col("time") / block_size)
    assert_same_rows(
        blocks.with_block_windows(df, ["key"], ["time"], block, **block_exprs),
        df.withColumns(native_exprs),
    )


def test_results_do_not_depend_on_row_order_partitioning_or_other_series(
    spark, awkward
):
    raw_df = read_table(spark, awkward.path, "raw_daily")
    closes_df = read_closes(spark, awkward.path)
    for operator, input_df in (
        (daily_features, raw_df),
        (train_models, closes_df),
        (backtesting.naive_backtest, closes_df),
    ):
        expected = collect_rows(operator(input_df))
        assert_same_rows(
            operator(input_df.orderBy(F.rand(1)).repartition(13)), expected
        )
        single_pair_df = operator(input_df.filter("pair = 'aaa_bbb'"))
        assert_same_rows(
            single_pair_df, [row for row in expected if row["pair"] == "aaa_bbb"]
        )


def test_operators_accept_custom_series_keys(spark, market):
    daily_df = intraday.to_daily_bars(
        intraday.clean_intraday(read_table(spark, market.path, "raw_intraday"))
    )
    keyed_df = daily_df.withColumn("venue", F.lit("X"))
    keys = ("venue", "symbol")
    renamed_df = daily_df.withColumnRenamed("symbol", "pair")
    forecast_df = forecasting.sarima_forecast(
        train_models(keyed_df, keys=keys).filter("status = 'ok'"), keyed_df, keys=keys
    )
    expected_df = forecasting.sarima_forecast(
        train_models(renamed_df).filter("status = 'ok'"), renamed_df
    )
    assert not expected_df.isEmpty()
    assert_same_rows(
        forecast_df.drop("venue").withColumnRenamed("symbol", "pair"), expected_df
    )


def test_fitting_code_runs_without_package_installed(tmp_path):
    pickled_task = cloudpickle.dumps(
        lambda x: arma.fit_models([x], [arma.Order(1, 0)])[0][0]["ar"][0]
    )
    script = "import pickle, sys, numpy; print(pickle.load(sys.stdin.buffer)(numpy.ones(20)) > 0.9)"
    result = subprocess.run(
        [sys.executable, "-I", "-c", script],
        input=pickled_task,
        capture_output=True,
        cwd=tmp_path,
    )
    assert result.stdout.strip() == b"True"
