"""Test that approximate queries match the exact results within their stated error bounds."""

import math
from datetime import date
from itertools import combinations

import numpy as np
import pytest
from pytest import approx

from barcast.operators.correlation import find_correlated_pairs, choose_lsh_params
from barcast.queries import closes, closes_sql, ingest, ingest_sql
from tests.support import (
    assert_same_rows,
    make_close_rows,
    make_closes_df,
    collect_rows,
    collect_sorted_values,
)


def assert_quantile(
    estimate: float, sorted_values: list[float], quantile: float, rank_error: float
) -> None:
    n = len(sorted_values)
    min_rank = max(math.floor((quantile - rank_error) * n), 1)
    max_rank = min(math.ceil((quantile + rank_error) * n) + 1, n)
    assert (
        sorted_values[min_rank - 1] - 1e-12
        <= estimate
        <= sorted_values[max_rank - 1] + 1e-12
    )


def index_by_keys(rows: list[dict], *keys: str) -> dict:
    rows_by_key = {tuple(row[key] for key in keys): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def test_approx_return_quantiles_are_within_rank_error(spark, tables):
    exact = index_by_keys(
        tables.rows(closes_sql.SORTED_POOLED_RETURNS), "quote", "year"
    )
    estimated = index_by_keys(
        collect_rows(closes.approx_return_quantiles(spark, tables.path)),
        "quote",
        "year",
    )
    assert estimated.keys() == exact.keys()
    for key, row in estimated.items():
        assert row["n_returns"] == len(exact[key]["returns"])
        for percentile in (1, 10, 50, 90, 99):
            assert_quantile(
                row[f"p{percentile:02d}"],
                exact[key]["returns"],
                percentile / 100,
                0.001,
            )


def test_approx_naive_bands_are_within_rank_error(spark, tables):
    exact = index_by_keys(
        tables.rows(closes_sql.SORTED_NAIVE_PRICE_RATIOS), "pair", "step"
    )
    estimated = index_by_keys(
        collect_rows(closes.approx_naive_bands(spark, tables.path)), "pair", "step"
    )
    assert estimated.keys() == exact.keys()
    for key, row in estimated.items():
        assert (row["observations"], row["mean"]) == (
            len(exact[key]["ratios"]),
            exact[key]["last_close"],
        )
        assert_quantile(row["lower"] / row["mean"], exact[key]["ratios"], 0.1, 0.01)
        assert_quantile(row["upper"] / row["mean"], exact[key]["ratios"], 0.9, 0.01)


def test_approx_distinct_bars_are_within_tolerance(spark, tables):
    exact = index_by_keys(tables.rows(ingest_sql.EXACT_DISTINCT_BARS), "month")
    estimated = index_by_keys(
        collect_rows(ingest.approx_distinct_bars(spark, tables.path)), "month"
    )
    assert estimated.keys() == exact.keys()
    for key, row in estimated.items():
        assert row["raw_rows"] == exact[key]["raw_rows"]
        for name in ("pairs", "bars", "bars_so_far"):
            assert row[name] == approx(exact[key][name], rel=0.04, abs=1)


def test_approx_correlated_pairs_have_high_recall_and_no_false_positives(spark, tables):
    exact = index_by_keys(
        tables.rows(closes_sql.EXACT_CORRELATED_PAIRS), "pair_a", "pair_b"
    )
    matches = index_by_keys(
        collect_rows(closes.approx_correlated_pairs(spark, tables.path)),
        "pair_a",
        "pair_b",
    )
    assert exact and len(matches) >= 0.9 * len(exact)
    assert_same_rows(list(matches.values()), [exact[key] for key in matches])


def test_finds_near_threshold_matches_despite_different_calendars_and_outliers(spark):
    rng, rows = np.random.default_rng(1), []
    for i in range(60):
        x = rng.normal(0, 0.01, 180)
        correlated_rows = make_close_rows(f"T{i}_B", x + rng.normal(0, 0.0033, 180))
        # The outlier falls on a Sunday, when series B has no close. All series with the outlier match each other.
        x[-2] = 2.3 * (i % 2)
        rows += make_close_rows(f"T{i}_A", x) + [
            row for row in correlated_rows[30:] if row[1].weekday() < 5
        ]
    matches = collect_sorted_values(
        find_correlated_pairs(make_closes_df(spark, rows), date(2025, 6, 30)),
        "pair_a",
        "pair_b",
    )
    correlated_pairs = {(f"T{i}_A", f"T{i}_B") for i in range(60)}
    outlier_pairs = set(combinations(sorted(f"T{i}_A" for i in range(1, 60, 2)), 2))
    assert outlier_pairs <= set(matches) <= correlated_pairs | outlier_pairs
    assert len(correlated_pairs & set(matches)) >= 57


def _make_correlated_returns(
    x: np.ndarray, correlation: float, rng: np.random.Generator
) -> np.ndarray:
    """Generate returns with exactly the given sample correlation to ``x``."""
    _, parallel, orthogonal = np.linalg.qr(
        np.stack([np.ones(len(x)), x, rng.normal(size=len(x))], axis=1)
    ).Q.T
    return 0.1 * (
        correlation * parallel * np.sign(parallel @ x)
        + math.sqrt(1 - correlation**2) * orthogonal
    )


@pytest.mark.parametrize(
    ("last_of_a", "first_of_b", "correlation", "wildness", "holes"),
    [
        (130, 50, 0.92, 1, 0),
        (180, 95, 0.91, 1, 0),
        (180, 95, 0.95, 4, 0),
        (180, 0, 0.91, 1, 45),
    ],
    ids=["shifted", "newly listed", "wild before the overlap", "full of holes"],
)
def test_finds_matches_with_few_overlapping_days(
    spark, last_of_a, first_of_b, correlation, wildness, holes
):
    rng = np.random.default_rng(3)
    rows = []
    days = np.arange(180)
    for i in range(200):
        x, y = rng.normal(0, 0.01, (2, 180)) * np.where(days < first_of_b, wildness, 1)
        gaps = rng.choice(181, holes, replace=False)
        overlap_mask = (
            (days >= first_of_b) & (days < last_of_a) & ~np.isin(days, [gaps, gaps - 1])
        )
        y[overlap_mask] = _make_correlated_returns(x[overlap_mask], correlation, rng)
        rows += make_close_rows(f"T{i}_A", x)[: last_of_a + 1]
        rows += [
            row
            for day, row in enumerate(make_close_rows(f"T{i}_B", y))
            if day >= first_of_b and day not in gaps
        ]
    matches = collect_sorted_values(
        find_correlated_pairs(make_closes_df(spark, rows), date(2025, 6, 30)),
        "pair_a",
        "pair_b",
    )
    assert (
        set(matches) <= {(f"T{i}_A", f"T{i}_B") for i in range(200)}
        and len(matches) >= 190
    )


def test_skewed_bucket_is_tiled_without_missing_or_duplicate_matches(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(0, 0.01, 100)
    names = [f"P{i:02d}_X" for i in range(40)]
    rows = [
        row
        for name in names
        for row in make_close_rows(name, x + rng.normal(0, 0.0005, 100))
    ]
    matches = find_correlated_pairs(
        make_closes_df(spark, rows), date(2025, 6, 30), tile_size=4
    )
    assert collect_sorted_values(matches, "pair_a", "pair_b") == list(
        combinations(names, 2)
    )


def test_lsh_cost_scales_subquadratically():
    (small_input_bands, _), (large_input_bands, bits) = choose_lsh_params(
        10**3, 0.9
    ), choose_lsh_params(10**6, 0.9)
    assert large_input_bands < 10 * small_input_bands and 2**bits > 10**7
