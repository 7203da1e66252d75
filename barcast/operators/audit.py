"""Audit views over the run logs. Logs can be skewed toward one series, so windows are partitioned into blocks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.defaults import MODELS, NAIVE, PAIR_KEYS, SARIMA
from barcast.functions.clock import day_of
from barcast.functions.numeric import is_finite
from barcast.functions.parsing import quote_currency
from barcast.operators import blocks
from barcast.operators.selection import RECENCY_COLUMNS, active_selections

# The steps a run must record after training, in execution order.
RUN_STEPS = (
    "sarima_backtest",
    "naive_backtest",
    "selection",
    "sarima_forecast",
    "naive_forecast",
)

VERSIONS_PER_BLOCK = 65536
HOURS_PER_BLOCK = 7 * 24


def active_periods(selections: DataFrame, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """Return the periods during which the same model stayed active. ``valid_to`` is null for the current period."""
    order = ("selected_at", "selection_id")
    block_keys = [*keys, "block"]
    row_window = Window.partitionBy(*block_keys).orderBy(*order)
    block_window = Window.partitionBy(*keys).orderBy("block")
    model = F.col("selected_model")
    start = F.struct("position", "selected_at")
    log = blocks.with_range_blocks(
        selections.select(*keys, *order, "selected_model"), keys, order
    ).withColumns(
        {
            "position": F.row_number().over(row_window).cast("bigint"),
            "is_change": model != F.lag(model).over(row_window),
        }
    )
    block_stats = log.groupBy(*block_keys).agg(
        F.count("*").alias("rows"),
        F.count_if("is_change").alias("changes"),
        F.min_by(model, "position").alias("first_model"),
        F.max_by(model, "position").alias("last_model"),
        F.min(start).alias("first_row"),
        F.min(F.when(F.col("is_change"), start)).alias("first_change"),
    )
    prior_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
    later_blocks = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_stats = block_stats.withColumns(
        {
            "opens_period": ~F.col("first_model").eqNullSafe(
                F.lag("last_model").over(block_window)
            ),
            "offset": F.zeroifnull(F.sum("rows").over(prior_blocks)),
        }
    )
    first_start = F.when(F.col("opens_period"), F.col("first_row")).otherwise(
        F.col("first_change")
    )
    end = F.sum("rows").over(Window.partitionBy(*keys)) + 1
    block_context = block_stats.select(
        *block_keys,
        "opens_period",
        F.zeroifnull(
            F.sum(F.col("changes") + F.col("opens_period").cast("int")).over(
                prior_blocks
            )
        ).alias("periods"),
        F.min(first_start["selected_at"]).over(later_blocks).alias("next_time"),
        (
            F.coalesce(
                F.min(F.col("offset") + first_start["position"]).over(later_blocks), end
            )
            - F.col("offset")
        ).alias("next"),
    )
    period_starts = log.join(block_context, block_keys).filter(
        F.coalesce("is_change", "opens_period")
    )
    return period_starts.select(
        *keys,
        (F.col("periods") + F.row_number().over(row_window))
        .cast("int")
        .alias("period"),
        "selected_model",
        F.col("selected_at").alias("valid_from"),
        F.coalesce(F.lead("selected_at").over(row_window), "next_time").alias(
            "valid_to"
        ),
        (
            F.coalesce(F.lead("position").over(row_window), "next") - F.col("position")
        ).alias("selections"),
    )


def leaderboard(selections: DataFrame) -> DataFrame:
    """Count model wins and switches by month and quote currency, using each pair's last selection of the month."""
    dated = selections.select(
        "pair",
        F.trunc(day_of("selected_at"), "month").alias("month"),
        "selected_at",
        "selection_id",
        "selected_model",
    )
    winner = F.col("selected_model")
    switched = winner != F.lag(winner).over(Window.partitionBy("pair").orderBy("month"))
    monthly_selections = active_selections(dated, ("pair", "month")).withColumn(
        "switched", switched
    )
    return monthly_selections.groupBy(
        "month", quote_currency("pair").alias("quote")
    ).agg(
        F.count("*").alias("pairs"),
        F.count_if(winner == NAIVE).alias("naive_wins"),
        F.count_if(winner == SARIMA).alias("sarima_wins"),
        F.avg((winner == SARIMA).cast("double")).alias("sarima_share"),
        F.count_if("switched").alias("switches"),
    )


def score_drift(backtests: DataFrame, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """Return each finite backtest MAE with the previous MAE, best prior MAE and number of consecutive increases."""
    model_keys = [*keys, "model"]
    block_keys = [*keys, "model", "block"]
    row_window = Window.partitionBy(*block_keys).orderBy(*RECENCY_COLUMNS)
    block_window = Window.partitionBy(*model_keys).orderBy("block")
    scores = backtests.select(
        "backtest_id", *model_keys, "run_timestamp", "metrics.mae"
    ).filter(is_finite("mae"))
    windowed_scores = blocks.with_range_blocks(
        scores, model_keys, RECENCY_COLUMNS
    ).withColumns(
        {
            "position": F.row_number().over(row_window).cast("bigint"),
            "previous": F.lag("mae").over(row_window),
            "best": F.min("mae").over(
                row_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    # The streak counts rows since the last reset (the "calm" column): a record whose MAE did not increase.
    reset_position = F.when(F.col("mae") <= F.col("previous"), F.col("position"))
    block_stats = windowed_scores.groupBy(*block_keys).agg(
        F.count("*").alias("rows"),
        F.min_by("mae", "position").alias("first"),
        F.max_by("mae", "position").alias("last"),
        F.min("mae").alias("least"),
        F.max(reset_position).alias("calm"),
    )
    prior_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
    offset = F.zeroifnull(F.sum("rows").over(prior_blocks))
    block_stats = block_stats.withColumns(
        {"carried": F.lag("last").over(block_window), "offset": offset}
    )
    start_reset = F.when(F.isnull("carried") | (F.col("first") <= F.col("carried")), 1)
    prior_reset = F.max(F.col("offset") + F.coalesce("calm", start_reset)).over(
        prior_blocks
    ) - F.col("offset")
    prior_min = F.min("least").over(prior_blocks).alias("least")
    block_context = block_stats.select(
        *block_keys,
        "carried",
        prior_min,
        F.coalesce(start_reset, prior_reset).alias("calm"),
    )
    prev_mae = F.coalesce("previous", "carried")
    return windowed_scores.join(block_context, block_keys).select(
        *scores.columns,
        prev_mae.alias("prev_mae"),
        F.least("best", "least").alias("best_before"),
        F.try_divide("mae", prev_mae).alias("ratio"),
        (
            F.col("position")
            - F.coalesce(F.max(reset_position).over(row_window), "calm")
        ).alias("worse_streak"),
    )


def _step_records(
    backtests: DataFrame,
    selections: DataFrame,
    forecasts: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Return the distinct timestamps at which each step was recorded for each series."""

    def select_model_steps(records: DataFrame, step_type: str) -> DataFrame:
        step = F.concat(F.lower("model"), F.lit(f"_{step_type}"))
        return records.filter(F.col("model").isin(*MODELS)).select(
            *keys, "run_timestamp", step
        )

    selected = selections.select(
        *keys, F.col("selected_at").alias("time"), F.lit("selection").alias("step")
    )
    return (
        selected.union(select_model_steps(backtests, "backtest"))
        .union(select_model_steps(forecasts, "forecast"))
        .distinct()
    )


def find_incomplete_runs(
    models: DataFrame,
    backtests: DataFrame,
    selections: DataFrame,
    forecasts: DataFrame,
    keys: Sequence[str] = PAIR_KEYS,
) -> DataFrame:
    """Return the runs that trained a model but have no record of a later step, with the step to restart from.

    A run spans from its model's training time to that of the next version. To avoid a range join, run end times are
    unioned with the step records and sorted by time. A step is complete if its latest record before the run's end
    is no earlier than the run's start.
    """
    runs = blocks.with_block_windows(
        models.select(*keys, "version", "trained_at"),
        keys,
        ["version"],
        F.floor(F.col("version") / VERSIONS_PER_BLOCK),
        next=blocks.following("trained_at"),
    )
    far_future = F.expr("TIMESTAMP_NTZ '+99999-01-01'")
    run_ends = runs.withColumns(
        {
            "time": F.coalesce("next.trained_at", far_future),
            "is_latest": F.isnull("next"),
        }
    ).drop("next")
    timeline = blocks.with_block_windows(
        run_ends.unionByName(
            _step_records(backtests, selections, forecasts, keys),
            allowMissingColumns=True,
        ),
        keys,
        ["time", "step"],
        blocks.time_block("time", HOURS_PER_BLOCK),
        **{
            step: blocks.max_preceding(F.when(F.col("step") == step, F.col("time")))
            for step in RUN_STEPS
        },
    )
    missing = [
        F.when(F.isnull(step) | (F.col(step) < F.col("trained_at")), step)
        for step in RUN_STEPS
    ]
    run_status = timeline.filter(F.isnull("step")).withColumn(
        "missing_steps", F.array_compact(F.array(*missing))
    )
    return run_status.filter(F.size("missing_steps") > 0).select(
        *keys,
        "version",
        "trained_at",
        "missing_steps",
        F.get("missing_steps", 0).alias("restart_from"),
        "is_latest",
    )
