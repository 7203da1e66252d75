"""Ingestion jobs that load landed responses as raw bars and quarantine invalid responses."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.errors import RejectedResponseError
from barcast.functions.clock import stamp
from barcast.operators import payloads
from barcast.operators.payloads import RECENCY, SNAPSHOT
from barcast.scratch import cached
from barcast.sources.store import Store

log = logging.getLogger(__name__)


def quarantine_responses(
    rejected: DataFrame, store: Store, strict: bool = False
) -> int:
    """Quarantine rejected responses idempotently and return the number added. With ``strict``, raise instead."""
    if strict:
        for row in rejected.drop("payload").take(1):
            raise RejectedResponseError(
                f"response {row.payload_id} for {row.instrument}: {row.reason}, keys {row.found_keys}"
            )
        return 0
    count = store.rejected_responses.insert_missing(
        rejected, ("feed", "fetched_at", "payload_id")
    )
    if count:
        log.warning(
            "set %d responses aside in %s", count, store.rejected_responses.path
        )
    return count


def ingest_daily(responses: DataFrame, store: Store, strict: bool = False) -> int:
    """Write one snapshot per pair and ingest date from the latest valid response. Returns the number of bars."""
    with cached(payloads.check_payloads(responses)) as checked:
        quarantine_responses(payloads.rejected_payloads(checked), store, strict)
        accepted = payloads.tag_bars(payloads.accepted_payloads(checked))
        count = store.write_raw_snapshot(
            payloads.daily_snapshots(accepted), snapshots=accepted
        )
    log.info("wrote %d daily bars to %s", count, store.raw_daily.path)
    return count


def merge_checked_responses(
    checked: DataFrame, store: Store, strict: bool = False
) -> int:
    """Ingest an incremental batch like ``ingest_daily``, ignoring responses no newer than their stored snapshot."""
    quarantine_responses(payloads.rejected_payloads(checked), store, strict)
    incoming = payloads.tag_bars(payloads.accepted_payloads(checked))
    store.raw_daily.recover()
    stored = store.raw_daily.read_matching(incoming.select(*SNAPSHOT))
    stored_versions = (
        stored.select(*SNAPSHOT, *RECENCY)
        .distinct()
        .select(*SNAPSHOT, F.struct(*RECENCY).alias("origin"))
    )
    is_newer = F.isnull("origin") | (F.struct(*RECENCY) > F.col("origin"))
    updates = (
        incoming.join(stored_versions, list(SNAPSHOT), "left")
        .filter(is_newer)
        .drop("origin")
    )
    return store.write_raw_snapshot(
        payloads.daily_snapshots(updates), snapshots=updates
    )


def ingest_pending_responses(
    responses: DataFrame, store: Store, strict: bool = False
) -> None:
    """Ingest unprocessed daily responses, including late arrivals, and mark them as processed.

    Pending responses are identified by ID only. No payload is parsed twice, and payloads older than the earliest
    pending response are not read.
    """
    processed = store.processed_responses
    response_ids = responses.select(*RECENCY)
    if not processed.exists():
        ingest_daily(responses, store, strict)
        processed.insert_missing(response_ids, RECENCY)
        return
    with cached(
        response_ids.join(processed.read(), list(RECENCY), "anti")
    ) as pending_ids:
        if min_fetched_at := pending_ids.agg(F.min("fetched_at")).first()[0]:
            pending = responses.filter(
                F.col("fetched_at") >= stamp(min_fetched_at)
            ).join(pending_ids, list(RECENCY), "semi")
            with cached(payloads.check_payloads(pending)) as checked:
                merge_checked_responses(checked, store, strict)
            processed.insert_missing(pending_ids, RECENCY)


def ingest_intraday(responses: DataFrame, store: Store, strict: bool = False) -> int:
    """Overwrite each symbol's bars with those from its latest valid response. Returns the number of bars."""
    with cached(payloads.check_payloads(responses)) as checked:
        quarantine_responses(payloads.rejected_payloads(checked), store, strict)
        accepted = payloads.accepted_payloads(checked)
        count = store.write_intraday(
            payloads.intraday_snapshots(accepted), symbols=accepted
        )
    log.info("wrote %d intraday bars to %s", count, store.raw_intraday.path)
    return count
