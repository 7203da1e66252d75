"""Features of daily bars: return, gap, candle shape and the next bar's return as the label."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.defaults import PAIR_KEYS, PRICE_COLUMNS
from barcast.functions.numeric import is_finite, is_number, log_ratio
from barcast.functions.parsing import parse_date
from barcast.operators.bars import (
    dedupe_bars,
    is_valid_bar,
    get_latest_bars,
    parse_bar_dates,
    select_price_columns,
    valid_bars,
)
from barcast.operators.rows import union_and_aggregate
from barcast.operators.series import date_window

LABEL = "target_return_1d"
LABEL_TOLERANCE = 1e-12


def prev_close(bars: DataFrame, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """Add the close of the previous bar."""
    return bars.withColumn("prev_close", F.lag("close").over(date_window(keys)))


def log_return(bars: DataFrame, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """Add the previous bar's close and the log return since that bar, regardless of gap length."""
    return prev_close(bars, keys).withColumn(
        "log_return", log_ratio("close", "prev_close")
    )


def gap_days(bars: DataFrame, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """Add the number of calendar days since the previous bar, e.g. three over a weekend."""
    return bars.withColumn(
        "gap_days", F.datediff("date", F.lag("date").over(date_window(keys)))
    )


def with_candle_features(bars: DataFrame) -> DataFrame:
    """Add the ``range`` from low to high and the signed ``body`` from open to close."""
    return bars.withColumns(
        {"range": F.col("high") - F.col("low"), "body": F.col("close") - F.col("open")}
    )


def target_return(
    bars: DataFrame, ahead: int = 1, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Add the log return of the bar ``ahead`` bars later as ``target_return_<ahead>d``."""
    end_close, start_close = (
        F.lead("close", offset).over(date_window(keys)) for offset in (ahead, ahead - 1)
    )
    return bars.withColumn(f"target_return_{ahead}d", log_ratio(end_close, start_close))


def _is_complete() -> Column:
    return is_number("log_return", LABEL)


def drop_incomplete(features: DataFrame) -> DataFrame:
    """Drop rows whose return or label is null or NaN, including the first and last bar of each series."""
    return features.filter(_is_complete())


def bar_features(bars: DataFrame, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """Add all features to already cleaned bars without dropping any rows."""
    return target_return(
        with_candle_features(gap_days(log_return(bars, keys), keys)), keys=keys
    )


def feature_rows(
    bars: DataFrame, keys: Sequence[str] = PAIR_KEYS, keep_unlabelled: bool = False
) -> DataFrame:
    """Build the feature table from deduplicated bars. ``keep_unlabelled`` retains the latest bar, which has no label."""
    features = bar_features(valid_bars(bars), keys)
    return (
        features.filter(is_number("log_return"))
        if keep_unlabelled
        else drop_incomplete(features)
    )


def daily_features(
    raw: DataFrame,
    keys: Sequence[str] = PAIR_KEYS,
    keep_unlabelled: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Run the full pipeline: parse dates, keep the latest version of each bar, validate, and derive features.

    If ``tasks`` is set, rows are counted eagerly per series and then shuffled once into that many partitions.
    """
    return feature_rows(get_latest_bars(raw, keys, tasks), keys, keep_unlabelled)


def get_latest_features(
    raw: DataFrame, today: date, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Return the features of each series' latest valid bar for scoring, with the bar's age as of ``today``."""
    bars = valid_bars(
        dedupe_bars(parse_bar_dates(select_price_columns(raw, keys)), keys)
    )
    recency_window = Window.partitionBy(*keys).orderBy(F.desc("date"))
    last_two_bars = bars.withColumn(
        "recency", F.row_number().over(recency_window)
    ).filter(F.col("recency") <= 2)
    latest_features = bar_features(last_two_bars, keys).filter(F.col("recency") == 1)
    age = F.datediff(F.lit(today), "date").alias("age_days")
    return latest_features.select(
        *keys,
        "date",
        "close",
        "prev_close",
        "log_return",
        "gap_days",
        "range",
        "body",
        age,
    )


def count_rows_by_stage(raw: DataFrame, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """Count the rows remaining per series after each cleaning stage."""
    snapshot_counts = raw.groupBy(*keys).agg(
        F.count_distinct("ingest_date").alias("snapshots")
    )
    parsed_bars = select_price_columns(raw, keys).withColumn(
        "date", parse_date(F.col("date"))
    )
    bars = dedupe_bars(parsed_bars, keys, F.count("*").alias("copies"))
    flagged_bars = bars.withColumn(
        "is_valid", F.isnotnull("date") & is_valid_bar()
    ).repartition(*keys)
    stage_counts = (
        bar_features(flagged_bars, (*keys, "is_valid"))
        .groupBy(*keys)
        .agg(
            F.sum("copies").alias("raw_rows"),
            F.sum(F.when(F.isnotnull("date"), F.col("copies")).otherwise(0)).alias(
                "dated_rows"
            ),
            F.count("date").alias("distinct_bars"),
            F.count_if("is_valid").alias("valid_bars"),
            F.count_if(F.col("is_valid") & _is_complete()).alias("feature_rows"),
        )
    )
    return snapshot_counts.join(stage_counts, list(keys))


def feature_changes(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str] = PAIR_KEYS,
    tasks: int | None = None,
) -> DataFrame:
    """Diff two feature tables and return the inserts, updates and deletes.

    A change to ``ingest_date`` alone is ignored. If ``tasks`` is set, both tables are hash-partitioned by series into
    that many partitions, so a table already partitioned that way is not shuffled again.
    """
    inputs = F.struct(*PRICE_COLUMNS, "prev_close", "gap_days")
    before = old_df.select(
        *keys, "date", inputs.alias("old"), F.col(LABEL).alias("old_label")
    )
    after = new_df.select(*keys, "date", inputs.alias("new"), "log_return", LABEL)
    label_changed = (F.col(LABEL) != F.col("old_label")) & (
        F.abs(F.col(LABEL) - F.col("old_label")) > LABEL_TOLERANCE
    )
    change_type = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .when((F.col("old") != F.col("new")) | label_changed, "update")
    )
    if tasks:
        before = before.repartition(tasks, *keys)
        after = after.repartition(tasks, *keys)
    diff_df = union_and_aggregate([*keys, "date"], before, after).select(
        *keys,
        "date",
        change_type.alias("change"),
        F.col("old.close").alias("old_close"),
        "new.*",
        "log_return",
        LABEL,
    )
    changes = diff_df.filter(F.isnotnull("change"))
    return changes.select(
        *keys, "date", "change", "old_close", "close", "log_return", "gap_days", LABEL
    )


def build_training_examples(
    features: DataFrame, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Return the label and an array of scale-invariant ``inputs`` for rows where all of them are finite."""
    input_cols = ("log_return", "gap_days", "range", "body")
    scaled_features = features.withColumns(
        {name: F.try_divide(name, "close") for name in ("range", "body")}
    )
    return scaled_features.filter(is_finite(LABEL, *input_cols)).select(
        *keys, "date", LABEL, F.array(*input_cols).alias("inputs")
    )
