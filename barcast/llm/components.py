"""Distributed connected components.

Components are a materialized table mapping each ``node`` to its ``root``, the smallest reachable node ID.
Root nodes have no row of their own.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.joins import broadcast_if_small
from barcast.scratch import Materializer


def relabel_nodes(df: DataFrame, column: str, roots_df: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its ``root`` from ``roots_df``, leaving unmatched nodes unchanged."""
    lookup_df = roots_df.select(
        F.col("node").alias(column), F.col("root").alias("new_root")
    )
    return (
        df.join(lookup_df, column, "left")
        .withColumn(column, F.coalesce("new_root", column))
        .select(df.columns)
    )


def flatten(parents_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Map every node of a materialized forest to its root by pointer jumping. Each iteration halves all depths."""
    while True:
        lookup_df = broadcast_if_small(parents_df)
        if parents_df.join(
            lookup_df.select(F.col("node").alias("root")), "root", "left_semi"
        ).isEmpty():
            return parents_df
        parents_df = materialize(relabel_nodes(parents_df, "root", lookup_df))


def merge_components(
    roots_df: DataFrame, edges_df: DataFrame, materialize: Materializer
) -> DataFrame:
    """Merge the components in ``roots_df`` using the new edges (``a``, ``b``) in ``edges_df``.

    Each iteration attaches every component to its smallest neighbour, found by partial aggregation, so the iteration
    count is logarithmic in component size. Adaptive query execution handles join skew from very large components.
    """
    while True:
        lookup_df = broadcast_if_small(roots_df)
        edges_df = materialize(
            relabel_nodes(
                relabel_nodes(edges_df, "a", lookup_df), "b", lookup_df
            ).filter("a != b")
        )
        if edges_df.isEmpty():
            return roots_df
        parents_df = edges_df.groupBy(F.greatest("a", "b").alias("node")).agg(
            F.min(F.least("a", "b")).alias("root")
        )
        roots_df = flatten(materialize(roots_df.union(parents_df)), materialize)
