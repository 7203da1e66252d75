"""Cleaning of daily bars: from overlapping raw snapshots to one bar per series and day.

A series may have any number of raw rows. ``dedupe_bars`` reduces them by series *and* day, which spreads a busy
series over all tasks. What is left has at most one row per calendar day, and only then is a series windowed.
Jobs that gather each series anyway save that shuffle: ``thin_busy_series`` spends it on the busy series alone.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.defaults import PAIR_KEYS, PRICE_COLUMNS
from barcast.functions.numeric import is_finite, log_ratio
from barcast.functions.parsing import parse_date
from barcast.operators.rows import max_row_per_key, repartition_if_large

# Which copy of a bar wins: the newest snapshot's, and within one snapshot a fixed choice by price.
PRICE_PRECEDENCE = ("close", "high", "low", "open")
PRECEDENCE = ("ingest_date", *PRICE_PRECEDENCE)
# A series with more raw rows is reduced on all tasks before one task gets it.
BUSY_ROWS = 2**17
# The history of a series is dealt over so many lanes, in stretches of as many days.
LANES = 32


def parse_bar_dates(bars: DataFrame) -> DataFrame:
    """Turn the ``date`` text into a date and drop the rows in which it is unreadable."""
    return bars.withColumn("date", parse_date(F.col("date"))).filter(
        F.isnotnull("date")
    )


def dedupe_bars(
    bars: DataFrame, keys: Sequence[str] = PAIR_KEYS, *extra: Column
) -> DataFrame:
    """The newest copy of each bar, valid or not. ``extra`` adds aggregates over all copies."""
    return max_row_per_key(bars, (*keys, "date"), PRECEDENCE, *extra)


def yearly_counts(bars: DataFrame, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """The first ``date`` and the number of ``rows`` of each series in each calendar year."""
    years = bars.groupBy(*keys, F.year("date").alias("year"))
    return years.agg(F.min("date").alias("date"), F.count("*").alias("rows")).drop(
        "year"
    )


def thin_busy_series(
    bars: DataFrame, keys: Sequence[str] = PAIR_KEYS, counts: DataFrame | None = None
) -> DataFrame:
    """Drop the older copies in the series that have very many rows, so that any series fits into a task.

    Giving their ``yearly_counts`` as ``counts`` saves a pass over the bars.
    """
    series = F.xxhash64(*keys)
    counted, size = (bars, F.count("*")) if counts is None else (counts, F.sum("rows"))
    busy = dict(
        counted.groupBy(series)
        .agg(size.alias("count"))
        .filter(F.col("count") > BUSY_ROWS)
        .collect()
    )
    if not busy:
        return bars
    crowded = repartition_if_large(
        bars.filter(series.isin(*busy)), sum(busy.values()), *keys, "date"
    )
    return bars.filter(~series.isin(*busy)).unionByName(dedupe_bars(crowded, keys))


def get_latest_bars(
    raw: DataFrame, keys: Sequence[str] = PAIR_KEYS, tasks: int | None = None
) -> DataFrame:
    """The newest copy of each bar with a readable date. With ``tasks``, the same shuffle also gathers each series."""
    dated = parse_bar_dates(raw.drop("market"))
    return dedupe_bars(
        thin_busy_series(dated, keys).repartition(tasks, *keys) if tasks else dated,
        keys,
    )


def is_valid_bar() -> Column:
    """Whether open and close are positive and high is at least low. Null if a price that decides is missing."""
    return F.expr("open > 0 and close > 0 and high >= low")


def valid_bars(bars: DataFrame, finite: bool = False) -> DataFrame:
    """Keep the valid bars. NaN counts as larger than any number, so it passes unless ``finite`` is asked for."""
    return bars.filter(
        is_valid_bar() & is_finite(*PRICE_COLUMNS) if finite else is_valid_bar()
    )


def filter_as_of(raw: DataFrame, ingest_date: str) -> DataFrame:
    """The raw rows that had been loaded by the end of a day, given as ``yyyy-MM-dd``."""
    return raw.filter(F.col("ingest_date") <= ingest_date)


def select_price_columns(raw: DataFrame, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """Raw rows without their tags, which makes the search for the newest copy shuffle less."""
    return raw.select(*keys, "date", *PRICE_COLUMNS, "ingest_date")


def bars_by_ingest_day(
    raw: DataFrame, keys: Sequence[str] = PAIR_KEYS, tasks: int | None = None
) -> DataFrame:
    """For every series and ``ingest_date`` that it has, the newest copy of each bar that was known on that day.

    A copy is repeated for the series' snapshots up to the next copy of its bar, so no range join is needed. The
    copies are shuffled once, by series and lane into ``tasks`` tasks, and each lane is sent its series' ingest days.
    """
    snapshot = [*keys, "ingest_date"]
    lane = [*keys, "lane"]
    raw = raw.filter(F.isnotnull("ingest_date"))
    days = raw.select(*snapshot).distinct().groupBy(*keys)
    days = days.agg(F.sort_array(F.collect_list("ingest_date")).alias("days"))
    days = days.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(LANES - 1))))
    dated = parse_bar_dates(select_price_columns(raw, keys))
    dated = dated.withColumn(
        "lane", F.expr(f"int(pmod(unix_date(date) div {LANES}, {LANES}))")
    )
    copies = dedupe_bars(
        dated.repartition(tasks, *lane) if tasks else dated.repartition(*lane),
        [*lane, "ingest_date"],
    )
    history = Window.partitionBy(*lane, "date").orderBy("ingest_date")
    copies = copies.withColumn("until", F.lead("ingest_date").over(history))
    first, end = (
        F.array_position("days", F.col(name)).cast("int")
        for name in ("ingest_date", "until")
    )
    known_on = F.explode(
        F.slice("days", first, F.coalesce(end, F.size("days") + 1) - first)
    )
    return copies.join(days.hint("merge"), lane).select(
        *keys, known_on.alias("ingest_date"), "date", *PRICE_COLUMNS
    )


def clean_bars(raw: DataFrame, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """One valid bar per series and day, with the number of raw ``copies``.

    Validation comes after the choice of the copy: a correction that invalidates a bar removes its day.
    """
    dated = parse_bar_dates(select_price_columns(raw, keys))
    return valid_bars(dedupe_bars(dated, keys, F.count("*").alias("copies")))


def rejected_bars(raw: DataFrame, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """The bars that cleaning drops, with the ``reason`` and whether some other copy would have passed."""
    reason = (
        F.when(F.isnull("day"), "bad_date")
        .when(
            F.expr(" or ".join(f"{price} is null" for price in PRICE_COLUMNS)),
            "null_price",
        )
        .when(F.col("open") <= 0, "bad_open")
        .when(F.col("high") < F.col("low"), "high_below_low")
        .when(F.col("close") <= 0, "bad_close")
    )
    judged = raw.withColumn("day", parse_date(F.col("date"))).select(
        *keys,
        F.coalesce(F.col("day").cast("string"), "date").alias("date_text"),
        "ingest_date",
        *PRICE_COLUMNS,
        reason.alias("reason"),
    )
    has_valid_copy = F.bool_or(F.isnull("reason")).alias("has_valid_copy")
    return max_row_per_key(
        judged, (*keys, "date_text"), PRECEDENCE, has_valid_copy
    ).filter(F.isnotnull("reason"))


def bar_revisions(raw: DataFrame, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """Compact the snapshots to one row per revision of each bar, with the ingest days during which it held."""
    bar = (*keys, "date")
    copies = max_row_per_key(
        parse_bar_dates(select_price_columns(raw, keys)),
        (*bar, "ingest_date"),
        PRICE_PRECEDENCE,
    )
    history = Window.partitionBy(*bar).orderBy("ingest_date")
    whole_history = history.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prices = F.struct(*PRICE_COLUMNS)
    starts = copies.withColumns(
        {
            "is_repeat": prices.eqNullSafe(F.lag(prices).over(history)),
            "remaining": F.count("*").over(whole_history)
            - F.row_number().over(history)
            + 1,
        }
    ).filter(~F.col("is_repeat"))
    return starts.select(
        *bar,
        F.row_number().over(history).alias("revision"),
        *PRICE_COLUMNS,
        F.col("ingest_date").alias("valid_from"),
        F.lead("ingest_date").over(history).alias("valid_to"),
        (F.col("remaining") - F.lead("remaining", 1, 0).over(history)).alias(
            "snapshots"
        ),
    )


def ohlc_aggregates(time: str) -> list[Column]:
    """The aggregates that join bars into one longer bar: its four prices and the number of ``bars``."""
    return [
        F.min_by("open", time).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", time).alias("close"),
        F.count("*").alias("bars"),
    ]


def resample_bars(bars: DataFrame, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """Weekly and monthly bars from clean daily bars, each with its log return since the period before."""
    periods = F.create_map(
        F.lit("weekly"),
        F.trunc("date", "week"),
        F.lit("monthly"),
        F.trunc("date", "month"),
    )
    rolled = (
        bars.select(*keys, "date", *PRICE_COLUMNS)
        .repartition(*keys)
        .select("*", F.explode(periods).alias("frequency", "period_start"))
        .groupBy(*keys, "frequency", "period_start")
        .agg(*ohlc_aggregates("date"))
    )
    by_period = Window.partitionBy(*keys, "frequency").orderBy("period_start")
    return rolled.withColumn(
        "log_return", log_ratio("close", F.lag("close").over(by_period))
    )
