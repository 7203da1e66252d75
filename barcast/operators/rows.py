"""Row selection and partitioning helpers that are robust to key skew."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BYTES_PER_HEAVY_TASK = 4 * 2**20
# Sorting and windowing this many bars takes a few hundred MB of memory.
ROWS_PER_SORT = 2**20
BROADCAST_KEYS = 1_000_000


def max_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the maximum row per key by ``order_by``, breaking ties on the remaining columns in schema order.

    Null sorts lowest and NaN highest. Using an aggregation instead of a ranking window allows partial aggregation
    before the shuffle and also works on streams. ``extra_aggs`` adds aggregates over all rows for each key.
    """
    sort_columns = [
        *order_by,
        *(name for name in rows.columns if name not in (*keys, *order_by)),
    ]
    max_rows = rows.groupBy(*keys).agg(
        F.expr(f"max(struct(`{'`, `'.join(sort_columns)}`)) as _best"), *extra_aggs
    )
    columns = [*rows.columns, *max_rows.columns[len(keys) + 1 :]]
    return max_rows.selectExpr(
        *(
            f"_best.`{name}`" if name in sort_columns else f"`{name}`"
            for name in columns
        )
    )


def union_and_aggregate(
    keys: Sequence[str], *dfs: DataFrame, counted: Sequence[str] = ()
) -> DataFrame:
    """Union ``dfs`` and return each column's maximum per key, or its non-null count if listed in ``counted``.

    For inputs with one row per key, this is equivalent to a full outer join but needs only one shuffle.
    """
    unioned = reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
    agg_exprs = [
        f"{'count' if name in counted else 'max'}(`{name}`) `{name}`"
        for name in unioned.drop(*keys).columns
    ]
    return unioned.groupBy(*keys).agg(*map(F.expr, agg_exprs))


def task_count(rows: DataFrame) -> int:
    """Estimate the task count for compute-heavy work from the size of ``rows``, capped at the shuffle partitions."""
    spark = rows.sparkSession
    estimated_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    target_tasks = max(
        spark.sparkContext.defaultParallelism, estimated_bytes // BYTES_PER_HEAVY_TASK
    )
    return min(target_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))


def repartition_for_compute(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition rows for work that is compute-heavy relative to its data size.

    AQE coalesces partitions by size and would leave too few tasks, but it respects an explicit partition count.
    """
    return rows.repartition(task_count(rows), *keys)


def estimate_sort_partitions(spark: SparkSession, rows: int) -> int:
    """Estimate the partitions needed to sort this many rows in bounded memory, ignoring the shuffle partition setting."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_SORT))


def repartition_if_large(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition ahead of a partial aggregation by ``keys`` if ``row_count`` is too large for a single sort.

    Scans are split by compressed size, which does not bound their row count. Salting with the input partition ID keeps
    a key's rows from one split together for partial aggregation, while spreading a hot key across tasks.
    """
    if row_count <= ROWS_PER_SORT:
        return rows
    return rows.repartition(
        estimate_sort_partitions(rows.sparkSession, row_count),
        *keys,
        F.spark_partition_id(),
    )


def broadcast_if_small(keys: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a narrow DataFrame of at most ``row_count`` rows if it is small, to avoid shuffling the other side."""
    return F.broadcast(keys) if row_count <= BROADCAST_KEYS else keys


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator expression so that downstream filters do not recompute them."""
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )
