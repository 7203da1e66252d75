from datetime import date, timedelta

import numpy as np
import pytest
from pytest import approx

from barcast.plans.learning import predict_directions, predict_returns
from barcast.queries import models
from barcast.queries.daily_bars_sql import DAILY_FEATURES
from tests.support import INF, RUN_TIME, collect_rows, collect_sorted_values

SPLIT_DATE = date(2025, 1, 1)


@pytest.fixture(scope="module")
def examples(tables):
    rows = tables.rows(f"""
        SELECT pair, date, target_return_1d AS y, [1, log_return, gap_days, range / close, body / close] AS x
        FROM ({DAILY_FEATURES}) WHERE isfinite(list_sum(x) + y) ORDER BY pair, date""")
    is_test = np.array([row["date"] >= SPLIT_DATE for row in rows])
    test_keys = [
        (row["pair"], row["date"]) for row in rows if row["date"] >= SPLIT_DATE
    ]
    return (
        np.array([row["x"] for row in rows]),
        np.array([row["y"] for row in rows]),
        is_test,
        test_keys,
    )


def test_regression_matches_least_squares(spark, tables, examples):
    x, y, is_test, test_keys = examples
    predictions = collect_rows(
        models.next_return_regression(spark, tables.path).orderBy("pair", "date")
    )
    assert [(row["pair"], row["date"]) for row in predictions] == test_keys
    assert {row["n_train"] for row in predictions} == {(~is_test).sum()}
    weights = np.linalg.lstsq(x[~is_test], y[~is_test])[0]
    assert [row["predicted"] for row in predictions] == approx(
        x[is_test] @ weights, abs=1e-9
    )


def test_classifier_matches_newton_logistic_regression(spark, tables, examples):
    x, y, is_test, test_keys = examples
    x_train, weights = x[~is_test], np.zeros(5)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-x_train @ weights))
        weights += np.linalg.solve(
            x_train.T * (probs * (1 - probs)) @ x_train,
            x_train.T @ ((y[~is_test] > 0) - probs),
        )
    predictions = collect_rows(
        models.next_direction_classifier(spark, tables.path).orderBy("pair", "date")
    )
    assert [(row["pair"], row["date"]) for row in predictions] == test_keys
    assert [row["went_up"] for row in predictions] == list(y[is_test] > 0)
    assert [row["probability"] for row in predictions] == approx(
        1 / (1 + np.exp(-x[is_test] @ weights)), abs=2e-3
    )


def make_features_df(
    spark, train_labels, inputs=lambda index: (index / 100, 1, 0.5, index / 50)
):
    """Build labelled training rows, three test rows and a non-finite row. Default inputs are constant or collinear."""
    labels = [*train_labels, 0.01, -0.02, 0.0]
    rows = [
        (
            "A_B",
            SPLIT_DATE + timedelta(days=index - len(train_labels)),
            2.0,
            *inputs(index),
            label,
        )
        for index, label in enumerate(labels)
    ]
    rows.append(("C_D", SPLIT_DATE, 2.0, 0.1, 1, INF, 0.1, 0.1))
    columns = "close double, log_return double, gap_days int, range double, body double, target_return_1d double"
    return spark.createDataFrame(rows, f"pair string, date date, {columns}")


def test_regression_matches_least_squares_with_collinear_features(spark, store):
    labels = np.random.default_rng(0).normal(0, 0.01, 50)
    predictions = (
        predict_returns(
            make_features_df(spark, labels.tolist()), SPLIT_DATE, store, RUN_TIME
        )
        .orderBy("date")
        .collect()
    )
    coefficients = np.polyfit(np.arange(50), labels, 1)
    assert [row.predicted for row in predictions] == approx(
        np.polyval(coefficients, [50, 51, 52]), abs=1e-9
    )
    scores = {row.metric: row for row in store.learned_scores.read().collect()}
    assert scores["mae"].baseline == approx(0.01)
    assert scores["mae"].value == approx(
        np.mean([abs(row.target_return_1d - row.predicted) for row in predictions])
    )


@pytest.mark.parametrize(
    "labels, expected",
    [([], None), ([0.25], 0.25), ([0.0] * 4, 0.0), ([0.1, 0.3], 0.2)],
)
def test_regression_handles_empty_training_set_and_constant_features(
    spark, store, labels, expected
):
    features = make_features_df(spark, labels, inputs=lambda index: (0.1, 1, 0.5, 0.2))
    assert collect_sorted_values(
        predict_returns(features, SPLIT_DATE, store, RUN_TIME), "predicted"
    ) == approx([expected] * 3, abs=1e-9)


@pytest.mark.parametrize("labels", [[], [0.1, 0.2], [0.0, -0.1]])
def test_classifier_requires_both_classes(spark, store, labels):
    predictions = predict_directions(
        make_features_df(spark, labels), SPLIT_DATE, store, RUN_TIME
    )
    assert collect_sorted_values(predictions, "went_up", "probability") == [
        (False, None),
        (False, None),
        (True, None),
    ]


def test_classifier_reports_model_and_baseline_log_loss(spark, store):
    features = make_features_df(
        spark, [0.1, -0.1, -0.1, 0.0], inputs=lambda index: (0.1, 1, 0.5, 0.2)
    )
    assert collect_sorted_values(
        predict_directions(features, SPLIT_DATE, store, RUN_TIME), "probability"
    ) == approx([0.25] * 3, abs=1e-4)
    (score,) = store.learned_scores.read().collect()
    assert (score.value, score.baseline) == approx(
        [-np.log([0.25, 0.75, 0.75]).mean()] * 2, abs=1e-4
    )
