"""Cleaning, features and roll-ups of intraday bars.

The number of bars per symbol is unbounded, so these operators never window over a symbol's full history. They
either aggregate or process it in blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.defaults import (
    BAR_MINUTES,
    PRICE_COLUMNS,
    SESSION_CLOSE,
    SESSION_OPEN,
    SYMBOL_KEYS,
)
from barcast.functions.clock import day_of, hour_start, seconds_between
from barcast.functions.numeric import log_ratio
from barcast.functions.parsing import parse_timestamp
from barcast.operators import blocks
from barcast.operators.bars import PRICE_PRECEDENCE, ohlc_aggregates, valid_bars
from barcast.operators.features import with_candle_features
from barcast.operators.rows import max_row_per_key


def parse_bar_times(raw_bars: DataFrame) -> DataFrame:
    """Replace the ``timestamp`` string with a parsed ``bar_time``, dropping rows with invalid timestamps."""
    return (
        raw_bars.withColumn("bar_time", parse_timestamp(F.col("timestamp")))
        .filter(F.isnotnull("bar_time"))
        .drop("timestamp")
    )


def dedupe_intraday(bars: DataFrame, keys: Sequence[str] = SYMBOL_KEYS) -> DataFrame:
    """Deduplicate bars regardless of validity, keeping the highest-volume record as the most complete."""
    return max_row_per_key(bars, (*keys, "bar_time"), ("volume", *PRICE_PRECEDENCE))


def clean_intraday(raw_bars: DataFrame, keys: Sequence[str] = SYMBOL_KEYS) -> DataFrame:
    """Parse timestamps, deduplicate by series and time, and keep valid bars with finite prices."""
    return valid_bars(dedupe_intraday(parse_bar_times(raw_bars), keys), finite=True)


def week_block() -> Column:
    """Return the weekly block used to partition a symbol's windows: at most 604,800 bars at one bar per second."""
    return blocks.time_block("bar_time", 7 * 24)


def _minute_of_day() -> Column:
    return F.hour("bar_time") * 60 + F.minute("bar_time")


def filter_regular_session(bars: DataFrame) -> DataFrame:
    """Keep bars that start between 09:30 (inclusive) and 16:00 (exclusive)."""
    return bars.filter(_minute_of_day().between(SESSION_OPEN, SESSION_CLOSE - 1))


def intraday_bar_features(
    bars: DataFrame, keys: Sequence[str] = SYMBOL_KEYS
) -> DataFrame:
    """Compute return, gap and candlestick features and the next-bar label for clean bars.

    Features span overnight gaps and trading halts. Each series' first and last bars lack a neighbour and are dropped.
    """
    neighbours = {
        "before": blocks.previous("bar_time", "close"),
        "after": blocks.following("close"),
    }
    windowed = blocks.with_block_windows(
        bars, keys, ["bar_time"], week_block(), **neighbours
    )
    interior_bars = with_candle_features(windowed).filter(
        F.isnotnull("before") & F.isnotnull("after")
    )
    return interior_bars.select(
        *keys,
        "bar_time",
        "close",
        "volume",
        F.col("before.close").alias("prev_close"),
        log_ratio("close", "before.close").alias("log_return"),
        F.floor(
            seconds_between(F.col("before.bar_time"), F.col("bar_time")) / 60
        ).alias("gap_minutes"),
        "range",
        "body",
        log_ratio("after.close", "close").alias("target_return"),
    )


def to_daily_bars(bars: DataFrame, keys: Sequence[str] = SYMBOL_KEYS) -> DataFrame:
    """Aggregate clean bars by calendar day, including total volume and the volume-weighted average close."""
    positive_volume = F.when(F.col("volume") > 0, F.col("volume").cast("double"))
    daily = bars.groupBy(*keys, day_of("bar_time").alias("date")).agg(
        *ohlc_aggregates("bar_time"),
        F.try_sum("volume").alias("volume"),
        (F.sum(positive_volume * F.col("close")) / F.sum(positive_volume)).alias(
            "vwap"
        ),
    )
    return daily.select(*keys, "date", *PRICE_COLUMNS, "volume", "vwap", "bars")


def to_hourly_bars(bars: DataFrame, keys: Sequence[str] = SYMBOL_KEYS) -> DataFrame:
    """Aggregate clean bars by clock hour."""
    hourly = bars.groupBy(*keys, hour_start("bar_time").alias("hour_start")).agg(
        *ohlc_aggregates("bar_time"), F.try_sum("volume").alias("volume")
    )
    return hourly.select(*keys, "hour_start", *PRICE_COLUMNS, "volume", "bars")


def session_profile(bars: DataFrame, keys: Sequence[str] = SYMBOL_KEYS) -> DataFrame:
    """Compute the mean absolute return and volume of clean bars per 15-minute ``slot`` of the regular session."""
    slot = F.floor((_minute_of_day() - SESSION_OPEN) / BAR_MINUTES).cast("int") + 1
    slot_stats = (
        filter_regular_session(bars)
        .groupBy(*keys, slot.alias("slot"))
        .agg(
            F.count("*").alias("bars"),
            F.avg(F.abs(log_ratio("close", "open"))).alias("mean_abs_move"),
            F.avg("volume").alias("mean_volume"),
            F.sum(F.coalesce(F.col("volume").cast("double"), F.lit(0.0))).alias(
                "traded"
            ),
        )
    )
    volume_share = F.try_divide(
        "traded", F.sum("traded").over(Window.partitionBy(*keys))
    )
    return slot_stats.withColumn("volume_share", volume_share).drop("traded")


def daily_stretches(
    bar_times: DataFrame,
    max_gap_minutes: int = BAR_MINUTES,
    keys: Sequence[str] = SYMBOL_KEYS,
) -> DataFrame:
    """Sessionize distinct bar times within each day, splitting on gaps longer than ``max_gap_minutes``."""
    session_window = F.session_window("bar_time", f"{max_gap_minutes} minutes")
    segments = bar_times.groupBy(
        *keys, day_of("bar_time").alias("day"), session_window
    ).agg(
        F.min("bar_time").alias("first_bar"),
        F.max("bar_time").alias("last_bar"),
        F.count("*").alias("bars"),
    )
    return segments.drop("session_window")


def merge_session_segments(
    segments: DataFrame,
    max_gap_minutes: int = BAR_MINUTES,
    keys: Sequence[str] = SYMBOL_KEYS,
) -> DataFrame:
    """Merge session segments across midnight. Only those near midnight are windowed: at most two per series and day."""
    max_gap = F.make_dt_interval(mins=F.lit(max_gap_minutes))
    window = Window.partitionBy(*keys).orderBy("first_bar")
    near_midnight = (F.col("first_bar") - max_gap).cast("date") != (
        F.col("last_bar") + max_gap
    ).cast("date")
    is_break = F.col("first_bar") - F.lag("last_bar").over(window) > max_gap
    merged = (
        segments.filter(near_midnight)
        .withColumn("is_break", is_break)
        .withColumn("session", F.count_if("is_break").over(window))
        .groupBy(*keys, "session")
        .agg(
            F.min("first_bar").alias("first_bar"),
            F.max("last_bar").alias("last_bar"),
            F.sum("bars").alias("bars"),
        )
    )
    return (
        segments.filter(~near_midnight).drop("day").unionByName(merged.drop("session"))
    )
