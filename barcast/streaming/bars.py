"""Streaming jobs for raw bars that may be late, duplicated or revised."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.functions.clock import day_of, hour_start
from barcast.operators import intraday
from barcast.operators.bars import valid_bars
from barcast.plans.cleaning import refresh_features
from barcast.sources import schemas
from barcast.sources.store import Store
from barcast.streaming.job import StreamJob

_HOUR_KEY = ("symbol", "hour_start")
_DAY_KEY = ("symbol", "day")


class DailyFeatures(StreamJob):
    """Incrementally updates the feature table to match a full rebuild from all raw rows seen so far."""

    name = "daily_features"

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        refresh_features(batch, self.store)

    def result(self) -> DataFrame:
        return self.store.features.read()


class HourlyBars(StreamJob):
    """Maintains hourly bars. Affected hours are recomputed from current bars, so superseded versions have no effect."""

    name = "hourly_bars"

    def __init__(self, store: Store):
        super().__init__(store)
        layout = [store.by_period("hour_start")]
        self.bars = store.table(
            "current_intraday_bars",
            schemas.CURRENT_INTRADAY_BARS,
            layout,
            "symbol",
            "bar_time",
        )
        self.hours = store.table("hourly_bars", schemas.HOURLY_BARS, layout, *_HOUR_KEY)

    def transform(self, raw_bars: DataFrame) -> DataFrame:
        return intraday.parse_bar_times(raw_bars).withColumn(
            "hour_start", hour_start("bar_time")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.bars.merge(batch, intraday.dedupe_intraday)
        affected_hours = batch.select(*_HOUR_KEY).distinct()
        current_bars = valid_bars(self.bars.read_matching(affected_hours), finite=True)
        self.hours.replace(
            intraday.to_hourly_bars(current_bars), _HOUR_KEY, scope=affected_hours
        )

    def result(self) -> DataFrame:
        return self.hours.read()


class TradingSessions(StreamJob):
    """Maintains each symbol's sessions of consecutive bars. A late bar may merge two sessions.

    The state is the set of bar times per symbol and day, so it is bounded per key and a late bar causes only one
    day to be recomputed. Session segments that meet at midnight are merged on read.
    """

    name = "trading_sessions"

    def __init__(self, store: Store):
        super().__init__(store)
        self.stretches = store.table(
            "daily_stretches",
            schemas.DAILY_SESSIONS,
            [store.by_period("day")],
            *_DAY_KEY
        )

    def transform(self, raw_bars: DataFrame) -> DataFrame:
        daily_groups = intraday.parse_bar_times(raw_bars).groupBy(
            "symbol", day_of("bar_time").alias("day")
        )
        return daily_groups.agg(F.collect_set("bar_time").alias("bar_times"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        bar_times = batch.select("symbol", F.explode("bar_times").alias("bar_time"))
        self.stretches.replace(intraday.daily_stretches(bar_times), _DAY_KEY)

    def result(self) -> DataFrame:
        return intraday.merge_session_segments(self.stretches.read())
