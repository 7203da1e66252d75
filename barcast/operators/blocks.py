"""Exact window functions over series that may be too large for a single task.

A daily series has at most one row per calendar day, so a plain window is sufficient. Intraday bars and logs have no
such bound. These operators split a series into time blocks: the window runs within each block, each block is reduced
to one aggregate, and a second window over the aggregates supplies the contribution of preceding or following blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barcast.functions.clock import day_of
from barcast.operators.rows import task_count
from barcast.scratch import materialize


@dataclass(frozen=True)
class BlockWindowFunction:
    """A window function that can be computed block by block."""

    value: Column
    window: Callable[[Column, WindowSpec], Column]
    total: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def time_block(time_col: str, hours: int = 1) -> Column:
    """Return the block index of a time column, with each block spanning ``hours`` hours."""
    return F.floor(
        (F.unix_date(day_of(time_col)).cast("bigint") * 24 + F.hour(time_col)) / hours
    )


def previous(*columns: str) -> BlockWindowFunction:
    """Return a struct of the previous row's columns, or null for the first row."""
    return BlockWindowFunction(
        F.struct(*columns),
        lambda value, window: F.lag(value).over(window),
        F.max_by,
        F.coalesce,
    )


def following(*columns: str) -> BlockWindowFunction:
    """Return a struct of the next row's columns, or null for the last row."""
    return BlockWindowFunction(
        F.struct(*columns),
        lambda value, window: F.lead(value).over(window),
        F.min_by,
        F.coalesce,
    )


def count_preceding() -> BlockWindowFunction:
    """Count the preceding rows."""
    return _over_preceding_rows(F.lit(1), F.sum, _null_safe_add)


def count_following() -> BlockWindowFunction:
    """Count the following rows."""

    def apply_window(count: Column, window: WindowSpec) -> Column:
        # Spark recomputes an unbounded-following frame for every row, so subtract the running sum from the total.
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(count).over(full_window) - F.sum(count).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    return BlockWindowFunction(
        F.lit(1), apply_window, lambda count, order: F.sum(count), _null_safe_add
    )


def min_preceding(value: Column) -> BlockWindowFunction:
    """Return the minimum non-null value over all preceding rows."""
    return _over_preceding_rows(value, F.min, F.least)


def max_preceding(value: Column) -> BlockWindowFunction:
    """Return the maximum non-null value over all preceding rows."""
    return _over_preceding_rows(value, F.max, F.greatest)


def _null_safe_add(near: Column, far: Column) -> Column:
    return F.coalesce(near, F.lit(0)) + F.coalesce(far, F.lit(0))


def _over_preceding_rows(
    value: Column, aggregate: Callable, combine: Callable
) -> BlockWindowFunction:
    def apply_window(column: Column, window: WindowSpec) -> Column:
        return aggregate(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

    return BlockWindowFunction(
        value, apply_window, lambda column, order: aggregate(column), combine
    )


def with_block_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    **functions: BlockWindowFunction,
) -> DataFrame:
    """Add a column for each function, computed over the whole series in ascending ``order``.

    ``block`` must be an integer that is non-decreasing in ``order``. The block and the keys must be non-null.
    """
    blocked_df = df.withColumn("_block", block)
    sort_key = F.struct(*order) if len(order) > 1 else order[0]
    block_totals = blocked_df.groupBy(*keys, "_block").agg(
        *(
            function.total(function.value, sort_key).alias(f"_{name}")
            for name, function in functions.items()
        )
    )
    cross_block_window = Window.partitionBy(*keys).orderBy("_block")
    cross_block_values = F.struct(
        *(
            f.window(F.col(f"_{name}"), cross_block_window).alias(name)
            for name, f in functions.items()
        )
    )
    # Union the cross-block values in as one header row per block to avoid a join and its shuffle.
    with_headers = blocked_df.unionByName(
        block_totals.select(*keys, "_block", cross_block_values.alias("_head")),
        allowMissingColumns=True,
    )
    with_headers = with_headers.withColumn(
        "_outside", F.max("_head").over(Window.partitionBy(*keys, "_block"))
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    return with_headers.filter(F.isnull("_head")).select(
        *df.columns,
        *(
            f.combine(f.window(f.value, block_window), F.col("_outside")[name]).alias(
                name
            )
            for name, f in functions.items()
        ),
    )


def with_range_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition the rows evenly, add the partition id as ``block``, and deduplicate.

    Most series fit in one block, and a hot key is split however close its timestamps are. Range boundaries are sampled,
    so the result is materialized to give all consumers the same blocks.
    """
    partitioned_df = df.repartitionByRange(task_count(df), *keys, *order)
    return materialize(
        partitioned_df.withColumn("block", F.spark_partition_id()).distinct()
    )
