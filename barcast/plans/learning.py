"""Jobs that train a single MLlib model across all pairs to predict the feature table's next-bar label.

Rows before a cutoff date form the training set and the rest form the test set. The model is saved to the store and
reloaded for prediction. Its test metrics are logged and stored alongside those of a constant baseline.
"""

import logging
import uuid
from datetime import date, datetime

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.clock import stamp
from barcast.functions.metrics import log_loss, mae, rmse
from barcast.operators.features import LABEL, build_training_examples
from barcast.scratch import materialize
from barcast.sources.store import Store, format_run_name

log = logging.getLogger(__name__)


def predict_returns(
    features: DataFrame, test_start: date, store: Store, run_time: datetime
) -> DataFrame:
    """Predict test set labels with ordinary least squares. ``predicted`` is null if the training set is empty."""
    train, test = _train_test_split(features, test_start)
    n_train = train.count()
    columns = (
        "pair",
        "date",
        LABEL,
        "predicted",
        F.lit(n_train).cast("bigint").alias("n_train"),
    )
    if not n_train:
        return test.withColumn("predicted", F.lit(None).cast("double")).select(*columns)

    # tol and maxIter apply only if the features are collinear and the normal equations cannot be solved.
    estimator = LinearRegression(
        labelCol=LABEL,
        predictionCol="predicted",
        solver="normal",
        tol=0.0,
        maxIter=1000,
    )
    model, path = _fit_and_reload(estimator, train, store, "next_return")
    predictions = model.transform(test).withColumn("zero", F.lit(0.0))
    metrics = {
        "mae": (mae(LABEL, "predicted"), mae(LABEL, "zero")),
        "rmse": (rmse(LABEL, "predicted"), rmse(LABEL, "zero")),
    }
    _record_metrics(predictions, metrics, "next_return", path, store, run_time)
    return predictions.select(*columns)


def predict_directions(
    features: DataFrame, test_start: date, store: Store, run_time: datetime
) -> DataFrame:
    """Predict each test row's ``probability`` of a higher next close, null unless the training set has both classes."""
    went_up = F.col(LABEL) > 0
    train, test = (
        df.withColumn("label", went_up.cast("double"))
        for df in _train_test_split(features, test_start)
    )
    base_rate = train.agg(F.avg("label")).first()[0]
    columns = ("pair", "date", went_up.alias("went_up"), "probability")
    if base_rate in (None, 0.0, 1.0):
        return test.withColumn("probability", F.lit(None).cast("double")).select(
            *columns
        )

    estimator = LogisticRegression(family="binomial", probabilityCol="chances")
    model, path = _fit_and_reload(estimator, train, store, "next_direction")
    predictions = model.transform(test).withColumn(
        "probability", vector_to_array(F.col("chances"))[1]
    )
    metrics = {
        "log_loss": (
            log_loss(went_up, F.col("probability")),
            log_loss(went_up, F.lit(base_rate)),
        )
    }
    _record_metrics(predictions, metrics, "next_direction", path, store, run_time)
    return predictions.select(*columns)


def _train_test_split(
    features: DataFrame, test_start: date
) -> tuple[DataFrame, DataFrame]:
    examples = materialize(build_training_examples(features)).withColumn(
        "features", array_to_vector(F.col("inputs"))
    )
    return examples.filter(F.col("date") < test_start), examples.filter(
        F.col("date") >= test_start
    )


def _fit_and_reload(
    estimator: Estimator, train: DataFrame, store: Store, model_name: str
) -> tuple[Model, str]:
    model = estimator.fit(train)
    path = store.path(f"learned_models/{model_name}.{uuid.uuid4().hex}")
    model.save(path)
    return type(model).load(path), path


def _record_metrics(
    predictions: DataFrame,
    metrics: dict[str, tuple[Column, Column]],
    model_name: str,
    path: str,
    store: Store,
    run_time: datetime,
) -> None:
    """Store and log one row per metric, with the model and baseline values."""
    metric_structs = [
        F.struct(
            F.lit(metric).alias("metric"),
            value.alias("value"),
            baseline.alias("baseline"),
        )
        for metric, (value, baseline) in metrics.items()
    ]
    scores = predictions.agg(F.array(*metric_structs).alias("scores")).select(
        F.inline("scores")
    )
    records = scores.withColumns(
        {
            "model": F.lit(model_name),
            "model_path": F.lit(path),
            "run_timestamp": stamp(run_time),
        }
    )
    for row in store.learned_scores.append(
        records, f"{format_run_name(run_time)}-{model_name}"
    ).collect():
        log.info(
            "%s: test %s is %s, against %s for the baseline",
            model_name,
            row.metric,
            row.value,
            row.baseline,
        )
