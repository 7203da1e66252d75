"""Numeric predicates and helper expressions for price data."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(*columns: str) -> Column:
    """Check that no column is null, NaN or infinite. The result is never null."""
    # Spark orders NaN above infinity, so two comparisons suffice, and both can be pushed down to Parquet scans.
    predicates = (
        f"{name} is not null and {name} > double('-inf') and {name} < double('inf')"
        for name in columns
    )
    return F.expr(" and ".join(predicates))


def is_number(*columns: str) -> Column:
    """Check that no column is null or NaN."""
    return F.expr(
        " and ".join(f"{name} is not null and not isnan({name})" for name in columns)
    )


def log_ratio(current: Column | str, previous: Column | str) -> Column:
    """Compute the log return from ``previous`` to ``current``."""
    return F.log(F.try_divide(current, previous))


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two equal-length arrays of doubles."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def collect_sorted_values(value: Column | str, order: Column | str) -> Column:
    """Collect a group's non-null values into an array sorted ascending by ``order``. Group size must be bounded."""
    entry = F.when(
        F.isnotnull(value), F.named_struct(F.lit("order"), order, F.lit("value"), value)
    )
    return F.sort_array(F.collect_list(entry))["value"]
