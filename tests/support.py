"""Helpers for building small test inputs and comparing results."""

import json
import math
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession

from barcast.sources import schemas
from tests import brute_force

RUN_TIME = datetime(2025, 7, 1, 22)
NAN, INF = math.nan, math.inf


class InputTables:
    """A directory of Parquet input tables, each exposed as a DuckDB view."""

    def __init__(self, path: str):
        self.path = path
        self.database = duckdb.connect()
        for name in schemas.INPUTS:
            self.database.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{path}/{name}.parquet'"
            )

    def rows(self, sql: str) -> list[dict]:
        result = self.database.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_rows(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_sorted_values(df: DataFrame, *columns: str) -> list:
    """Return sorted values for a single column, or sorted tuples for multiple columns."""
    rows = sorted((tuple(row) for row in df.select(*columns).collect()), key=_sort_key)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def _sort_key(values: Sequence) -> list:
    """Sort nulls and NaN first. Compare exact values before floats so that rounding cannot reorder rows."""
    parts = [
        (0,) if value is None else (1,) if value != value else (2, value)
        for value in values
    ]
    return [
        (3,) if isinstance(value, float) else part for value, part in zip(values, parts)
    ] + parts


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


def _sort_rows(rows: DataFrame | list[dict]) -> list[dict]:
    records = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    return sorted(
        records, key=lambda row: _sort_key([row[name] for name in sorted(row)])
    )


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that rows, column names and types match, ignoring row order and floating-point rounding."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in expected_row
        ), f"{actual_row} != {expected_row}"


def day(text: str) -> date:
    return date.fromisoformat(text)


def make_close_rows(
    pair: str,
    returns: Iterable[float],
    end_date: date = date(2025, 6, 30),
    price: float = 1.0,
) -> list[tuple]:
    """Build closing prices with the given log returns for consecutive days ending on ``end_date``."""
    prices = [price]
    for log_return in returns:
        prices.append(prices[-1] * math.exp(log_return))
    return [
        (pair, end_date - timedelta(days=len(prices) - 1 - index), close)
        for index, close in enumerate(prices)
    ]


def make_closes_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), schemas.DAILY_CLOSES)


def raw_bar(
    date: str,
    close: float | None = 1.0,
    pair: str = "AAA_BBB",
    ingest_date: str = "2024-02-01",
    **changed,
):
    """Build a raw daily row with valid defaults, applying any overrides in ``changed``."""
    base, _, quote = pair.partition("_")
    metadata = {
        "from_symbol": base,
        "to_symbol": quote,
        "frequency": "daily",
        "market": "forex",
    }
    prices = {"open": 1.0, "high": 9.0, "low": 0.5, "close": close}
    return {
        "pair": pair,
        "ingest_date": ingest_date,
        "date": date,
        **prices,
        **metadata,
        **changed,
    }


def make_raw_daily_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(list(rows), schemas.RAW_DAILY)


def is_fittable(returns: np.ndarray, min_returns: int = 10) -> bool:
    return len(returns) >= min_returns and bool(returns.any())


def assert_best_fit(row: dict, returns: np.ndarray) -> None:
    """Assert that the row's estimates match its ARMA(1,1) coefficients and no grid point or neighbour has higher likelihood."""
    coefficients = (row["phi"], row["theta"])
    recomputed = brute_force.compute_innovations(returns, *coefficients)
    for name in recomputed.keys() & row.keys():
        assert math.isclose(
            row[name], recomputed[name], rel_tol=1e-9, abs_tol=1e-14
        ), name
    candidates = np.vstack(
        [
            list(product(np.arange(-9, 10) / 10, repeat=2)),
            brute_force.get_neighbours(coefficients),
        ]
    )
    assert (
        row["loglik"]
        >= brute_force.compute_innovations(returns, *candidates.T)["loglik"].max()
        - 1e-4
    )


def make_daily_body(closes: dict[str, float]) -> str:
    """Build a mock response body with a valid bar for each date and closing price."""
    series = {
        date: {"1. open": "1", "2. high": "9", "3. low": "0.5", "4. close": str(c)}
        for date, c in closes.items()
    }
    return json.dumps(
        {"Meta Data": {"note": "ignored"}, "Time Series FX (Daily)": series}
    )


def make_daily_response(
    response_id: int,
    body: str | None,
    base: str = "AAA",
    status: int | None = 200,
    fetched_at: datetime = RUN_TIME,
) -> tuple:
    return response_id, base, "BBB", fetched_at, status, body


def list_data_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))
