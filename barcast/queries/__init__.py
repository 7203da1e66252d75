"""Predefined queries over a directory of tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The input directory is never modified. Queries that write data run the production job against a new store in the
session's shared directory and read the result back. Most modules have a companion module with equivalent DuckDB
SQL, which the tests use as a reference.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barcast.queries import (
    closes,
    daily_bars,
    forecasts,
    ingest,
    intraday,
    models,
    runs,
    selection,
    steps,
    streams,
)

MODULES = (
    ingest,
    daily_bars,
    intraday,
    closes,
    models,
    selection,
    forecasts,
    runs,
    streams,
    steps,
)


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
