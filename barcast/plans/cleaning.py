"""Jobs that build feature tables from raw bars, by full rebuild or by incrementally merging new snapshots."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.defaults import PAIR_KEYS, SYMBOL_KEYS
from barcast.operators.bars import (
    bar_revisions,
    dedupe_bars,
    is_valid_bar,
    get_latest_bars,
    parse_bar_dates,
    rejected_bars,
    thin_busy_series,
    yearly_counts,
)
from barcast.operators.features import daily_features, feature_changes, feature_rows
from barcast.operators.intraday import clean_intraday, intraday_bar_features
from barcast.operators.rows import broadcast_if_small
from barcast.operators.series import first_dates
from barcast.scratch import cached, workspace
from barcast.sources import files
from barcast.sources.store import PairFilter, Store, filter_pairs

log = logging.getLogger(__name__)

# Cached data can occupy half of the memory available for sorting, so jobs that use a cache run twice as many tasks.
CACHE_HEADROOM = 2


def build_features(raw: DataFrame, store: Store, pairs: PairFilter = None) -> int:
    """Rebuild features for the given ``pairs`` only (default: all in ``raw``). Returns the number of rows written."""
    filtered = filter_pairs(raw, pairs)
    store = store.sized_for(filtered.count() + store.features.read().count())
    count = store.write_features(
        daily_features(filtered, tasks=store.features.tasks), processed=filtered
    )
    log.info("wrote %d feature rows to %s", count, store.features.path)
    return count


def upsert_bars(raw: DataFrame, store: Store, counts: DataFrame | None = None) -> Store:
    """Upsert raw rows into ``current_bars``, keeping each bar's latest version. Idempotent and order-independent.

    ``yearly_counts`` provides the row count, skewed series and affected partitions in one pass, and can be passed
    precomputed as ``counts``. Returns the store, sized for the new and existing rows combined.
    """
    parsed = parse_bar_dates(raw)
    with cached(yearly_counts(parsed) if counts is None else counts) as stats:
        total_rows = (
            stats.agg(F.sum("rows")).first()[0] or 0
        ) + store.current_bars.read().count()
        store = store.sized_for(CACHE_HEADROOM * total_rows)
        target = store.current_bars
        target.merge(
            parsed,
            target.in_file_order(dedupe_bars),
            partial(thin_busy_series, counts=stats),
            scope=stats,
        )
    return store


def refresh_features(
    new_bars: DataFrame, store: Store, load: str | None = None
) -> None:
    """Incrementally update features from the raw rows in ``new_bars``, without reading older snapshots.

    Each pair is recomputed from the last valid bar before its earliest new row, since that bar's label may change.
    Only years with changed rows are rewritten. If a ``load`` name is given, changes are logged under it in
    ``feature_changes`` before they are applied, so retrying or resuming the load leaves the change log the same.
    """
    store.current_bars.recover()
    is_first_load = not store.current_bars.exists()
    prev_valid_date = F.max(
        F.when(is_valid_bar() & F.expr("date < since"), F.col("date"))
    )
    since = F.coalesce(prev_valid_date, F.min("since")).alias("since")
    with (
        cached(yearly_counts(parse_bar_dates(new_bars))) as counts,
        cached(first_dates(counts)) as start_dates,
        workspace(store.spark, "refresh") as checkpoint,
    ):
        store = upsert_bars(new_bars, store, counts)
        store.features.recover()
        bars_table = store.current_bars
        n_pairs = start_dates.count()
        if is_first_load:
            input_bars = bars_table.read_from(start_dates)
        else:
            input_bars = bars_table.read_with_lead_in(
                start_dates, 2, is_valid_bar(), checkpoint
            )
        # Cache the bars in date order so the window functions add no sort beyond the one that orders the files.
        with cached(
            input_bars.repartition(bars_table.tasks, *PAIR_KEYS).sortWithinPartitions(
                *PAIR_KEYS, "date"
            )
        ) as bars:
            affected = checkpoint(
                bars.join(broadcast_if_small(start_dates, n_pairs), "pair")
                .groupBy("pair")
                .agg(since)
            )
            new_features = feature_rows(bars).join(
                broadcast_if_small(affected, n_pairs), "pair"
            )
            new_features = new_features.filter("date >= since").drop("since")
            if load is not None:
                old_features = store.features.read_from(affected)
                store.feature_changes.add(
                    feature_changes(old_features, new_features, tasks=bars_table.tasks),
                    load,
                )
            count = store.write_features(new_features, processed=affected)
    log.info("refreshed %d feature rows in %s", count, store.features.path)


def _rebuild_pairs(raw: DataFrame, pairs: DataFrame, store: Store) -> None:
    """Overwrite the features, then the current bars of ``pairs``, so stale bars remain detectable after a failure."""
    store = store.sized_for(raw.count() + store.current_bars.read().count())
    with (
        cached(
            pairs.select("pair")
            .distinct()
            .withColumn("since", F.lit(str(date.min)).cast("date"))
        ) as start_dates,
        cached(get_latest_bars(raw, tasks=store.features.tasks)) as bars,
    ):
        # Materialize the cache, since Spark only knows its partitioning once it is populated.
        bars.count()
        count = store.write_features(feature_rows(bars), processed=start_dates)
        store.current_bars.replace_from(bars, start_dates)
    log.info("rebuilt %d feature rows in %s", count, store.features.path)


def _build_all(raw: DataFrame, store: Store) -> None:
    """Write all current bars and read them back to build the features, as the full history is too large to cache."""
    store = store.sized_for(raw.count() + store.current_bars.read().count())
    store.current_bars.replace(
        get_latest_bars(raw, tasks=store.current_bars.tasks), PAIR_KEYS, scope=raw
    )
    bars = store.current_bars.read()
    count = store.write_features(
        feature_rows(bars), processed=raw.select("pair").union(bars.select("pair"))
    )
    log.info("wrote %d feature rows to %s", count, store.features.path)


def _merge_snapshots(ingest_dates: list[str], store: Store) -> None:
    """Merge the snapshots for ``ingest_dates``, rebuilding any pair with current bars since removed from them."""
    raw = store.read_raw_snapshots()
    date_filter = F.col("ingest_date").isin(ingest_dates)
    store.current_bars.recover()
    existing_bars = store.current_bars.read().filter(date_filter)
    removed_bars = existing_bars.subtract(
        parse_bar_dates(raw.filter(date_filter)).select(existing_bars.columns)
    )
    with cached(removed_bars.select("pair").distinct()) as stale_pairs:
        if not stale_pairs.isEmpty():
            _rebuild_pairs(raw.join(stale_pairs, "pair", "semi"), stale_pairs, store)
    refresh_features(raw.filter(date_filter), store)


def update_features(store: Store, pairs: PairFilter = None) -> None:
    """Update the features to match a full rebuild, reading only the snapshots written since the last update.

    The store tracks the timestamp of the latest merged raw file as a watermark. The first update is a full load.
    If ``pairs`` is given, those pairs are rebuilt from all their snapshots and other pairs' snapshots stay pending.
    """
    store.raw_daily.recover()
    raw = store.read_raw_snapshots(pairs)
    watermark_dir = store.path("merged_through")
    if pairs is not None:
        _rebuild_pairs(raw, raw, store)
        return
    watermark = max(map(int, files.children(store.spark, watermark_dir)), default=0)
    ingest_dates, new_watermark = store.raw_daily.written_after(
        "ingest_date", watermark
    )
    if not ingest_dates:
        return
    if watermark:
        _merge_snapshots(ingest_dates, store)
    else:
        _build_all(raw, store)
    files.make_folder(store.spark, f"{watermark_dir}/{new_watermark}")


def quarantine_bars(raw: DataFrame, store: Store) -> int:
    """Overwrite the quarantined bars for the pairs in ``raw`` with those that currently fail validation."""
    return store.rejected_bars.replace(rejected_bars(raw), PAIR_KEYS, scope=raw)


def compact_revisions(raw: DataFrame, store: Store) -> int:
    """Write the revision history of the pairs in ``raw`` to a separate table, leaving the snapshots unchanged."""
    return store.bar_revisions.replace(bar_revisions(raw), PAIR_KEYS, scope=raw)


def build_intraday_features(raw: DataFrame, store: Store) -> int:
    """Rebuild the intraday features for the symbols in ``raw``. Returns the number of rows written."""
    return store.intraday_features.replace(
        intraday_bar_features(clean_intraday(raw)), SYMBOL_KEYS, scope=raw
    )
