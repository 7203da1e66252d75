"""Streaming jobs that ingest quote responses from the landing directory."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.functions.clock import hour_start
from barcast.operators import payloads
from barcast.operators.rows import max_row_per_key
from barcast.plans.ingest import merge_checked_responses, quarantine_responses
from barcast.sources import schemas
from barcast.sources.store import Store
from barcast.streaming.job import StreamJob

_INTRADAY_BAR_KEY = ("symbol", "bar_interval", "timestamp")


class DailyIngest(StreamJob):
    """Maintains one raw snapshot per pair and ingest date from the latest valid response, in any arrival order."""

    name = "daily_ingest"

    def transform(self, responses: DataFrame) -> DataFrame:
        return payloads.check_payloads(responses)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        merge_checked_responses(batch, self.store)

    def result(self) -> DataFrame:
        return self.store.read_raw_snapshots()


class IntradayIngest(StreamJob):
    """Builds a history from overlapping intraday responses, taking each bar from the latest response containing it."""

    name = "intraday_ingest"

    def __init__(self, store: Store):
        super().__init__(store)
        layout = [store.by_period("timestamp")]
        self.history = store.table(
            "intraday_history", schemas.INTRADAY_HISTORY, layout, *_INTRADAY_BAR_KEY
        )

    def transform(self, responses: DataFrame) -> DataFrame:
        return payloads.check_payloads(responses)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        quarantine_responses(payloads.rejected_payloads(batch), self.store)
        bars = payloads.intraday_bars_from_json(
            payloads.accepted_payloads(batch).dropDuplicates(["payload_id"])
        )
        self.history.merge(
            bars, lambda df: max_row_per_key(df, _INTRADAY_BAR_KEY, payloads.RECENCY)
        )

    def result(self) -> DataFrame:
        return self.history.read()


class FetchHealth(StreamJob):
    """Counts deduplicated responses by feed, clock hour and outcome."""

    name = "fetch_health"

    def __init__(self, store: Store):
        super().__init__(store)
        layout = [store.by_period("hour_start", "month")]
        self.hours = store.table(
            "fetch_health", schemas.FETCH_HEALTH, layout, "feed", "hour_start"
        )

    def transform(self, *feeds: DataFrame) -> DataFrame:
        outcomes = [
            payloads.with_feed(payloads.check_payloads(feed)).select(
                "feed", "payload_id", "fetched_at", "reason"
            )
            for feed in feeds
        ]
        responses = reduce(DataFrame.unionByName, outcomes).dropDuplicates(
            ["feed", "payload_id"]
        )
        return responses.groupBy(
            "feed", hour_start("fetched_at").alias("hour_start")
        ).agg(
            F.count("*").alias("responses"),
            F.count_if(F.isnull("reason")).alias("accepted"),
            F.count_if(F.col("reason") == "http").alias("http_errors"),
            F.count_if(F.col("reason") != "http").alias("bad_bodies"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.hours.replace(batch, ("feed", "hour_start"))

    def result(self) -> DataFrame:
        return self.hours.read()
