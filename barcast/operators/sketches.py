"""Approximate statistics across all series, using mergeable sketches whose size is independent of data volume."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions.parsing import quote_currency

QUANTILES = {"p01": 0.01, "p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of the quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# HyperLogLog distinct counts use 2^14 registers, for a standard error of 0.8%.
DISTINCT_PRECISION = 14


def return_quantiles(returns: DataFrame) -> DataFrame:
    """Compute the approximate median and tail quantiles of returns by quote currency and year."""
    approx_quantiles = F.percentile_approx(
        "log_return", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    aggregated = returns.groupBy(
        quote_currency("pair").alias("quote"), F.year("date").alias("year")
    ).agg(F.count("*").alias("n_returns"), approx_quantiles.alias("quantiles"))
    columns = {name: F.col("quantiles")[index] for index, name in enumerate(QUANTILES)}
    return aggregated.withColumns(columns).drop("quantiles")


def estimate_store_redundancy(raw: DataFrame) -> DataFrame:
    """Count raw rows and estimate distinct pairs, distinct bars and cumulative distinct bars per ingest month."""
    monthly_sketches = raw.groupBy(F.substring("ingest_date", 1, 7).alias("month")).agg(
        F.count("*").alias("raw_rows"),
        F.hll_sketch_agg(F.xxhash64("pair"), DISTINCT_PRECISION).alias("pair_sketch"),
        F.hll_sketch_agg(F.xxhash64("pair", "date"), DISTINCT_PRECISION).alias(
            "bar_sketch"
        ),
    )
    # An unpartitioned window is safe here: it reads one sketch of a few kilobytes per month, regardless of store size.
    cumulative_window = Window.orderBy("month").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return monthly_sketches.select(
        "month",
        "raw_rows",
        F.hll_sketch_estimate("pair_sketch").alias("pairs"),
        F.hll_sketch_estimate("bar_sketch").alias("bars"),
        F.hll_sketch_estimate(
            F.hll_union_agg("bar_sketch").over(cumulative_window)
        ).alias("bars_so_far"),
    )
