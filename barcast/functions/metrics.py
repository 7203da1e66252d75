"""Forecast error aggregates over an actual and a predicted column."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def mae(actual: str = "y_true", predicted: str = "y_pred") -> Column:
    """Compute the mean absolute error."""
    return F.avg(F.abs(F.col(actual) - F.col(predicted)))


def rmse(actual: str = "y_true", predicted: str = "y_pred") -> Column:
    """Compute the root mean squared error, with divisor n."""
    error = F.col(actual) - F.col(predicted)
    return F.sqrt(F.avg(error * error))


def mape(actual: str = "y_true", predicted: str = "y_pred") -> Column:
    """Compute the mean absolute percentage error as a fraction, excluding rows where the actual is zero."""
    return F.avg(F.abs(F.try_divide(F.col(actual) - F.col(predicted), actual)))


def error_metrics(actual: str = "y_true", predicted: str = "y_pred") -> list[Column]:
    """Return the aggregate expressions ``observations``, ``mae``, ``rmse`` and ``mape``."""
    return [
        F.count("*").alias("observations"),
        mae(actual, predicted).alias("mae"),
        rmse(actual, predicted).alias("rmse"),
        mape(actual, predicted).alias("mape"),
    ]


def log_loss(label: Column, probability: Column, eps: float = 1e-6) -> Column:
    """Compute the mean binary log loss, clipping probabilities to ``[eps, 1 - eps]``."""
    clipped = F.least(F.greatest(probability, F.lit(eps)), F.lit(1 - eps))
    return -F.avg(F.log(F.when(label, clipped).otherwise(1 - clipped)))
