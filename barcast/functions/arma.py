"""Column expressions for a stored ARMA(1,1) model.

The model is ``x[t] = phi*x[t-1] + e[t] + theta*e[t-1]``. Forecasting and scoring need only the five
``ESTIMATE_COLUMNS``, so both run entirely in the JVM.
"""

from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

from barcast.functions.numeric import dot, is_finite

ESTIMATE_COLUMNS = ("phi", "theta", "sigma2", "next_mean", "next_var")


def can_forecast() -> Column:
    """Check that all estimates are finite and the model is stationary and invertible, with positive variances."""
    return is_finite(*ESTIMATE_COLUMNS) & F.expr(
        "abs(phi) < 1 and abs(theta) < 1 and sigma2 > 0 and next_var > 0"
    )


def has_valid_state() -> Column:
    """Check that the model can forecast and its one-step forecast variance is at least the innovation variance."""
    return can_forecast() & F.expr("next_var >= sigma2")


def band_quantile(alpha: float) -> float:
    """Return the critical z-value for a two-sided normal interval at level ``1 - alpha``."""
    if not 0 < alpha < 1:
        raise ValueError(f"alpha must lie between 0 and 1, not {alpha}")
    return NormalDist().inv_cdf(1 - alpha / 2)


def return_mean(step: Column) -> Column:
    """Compute the expected return ``step`` steps after the training window."""
    return F.col("next_mean") * F.pow("phi", step - 1)


def return_variance(step: str) -> Column:
    """Compute the variance of the return ``step`` steps after the training window."""
    # expm1 avoids precision loss in the geometric sum of phi^2 when phi is close to one.
    return F.expr(
        f"""
        next_var * pow(phi, 2 * ({step} - 1))
        + sigma2 * (1 + 2 * phi * theta + theta * theta)
        * if(phi = 0, least({step} - 1, 1), expm1(2 * ({step} - 1) * ln(abs(phi))) / expm1(2 * ln(abs(phi))))"""
    )


def apply_kalman_filter(returns: str) -> Column:
    """Run the Kalman filter over an array of new returns, keeping the model coefficients fixed.

    Returns a struct with the updated ``next_mean`` and ``next_var`` and three one-step forecast metrics:
    ``model_mae``, ``naive_mae`` (the MAE of predicting zero) and ``variance_ratio`` (the mean squared error
    relative to the predicted variance). The metrics are null for an empty array.
    """
    return F.expr(
        f"""
        aggregate(
            {returns},
            struct(next_mean as mean, try_divide(next_var, sigma2) as ratio, 0d as missed, 0d as moved, 0d as squares),
            (past, value) -> struct(
                phi * value + theta * (value - past.mean) / past.ratio as mean,
                1 + theta * theta - theta * theta / past.ratio as ratio,
                past.missed + abs(value - past.mean) as missed,
                past.moved + abs(value) as moved,
                past.squares + pow(value - past.mean, 2) / past.ratio as squares),
            past -> struct(
                past.mean as next_mean,
                sigma2 * past.ratio as next_var,
                try_divide(past.missed, size({returns})) as model_mae,
                try_divide(past.moved, size({returns})) as naive_mae,
                try_divide(past.squares, size({returns}) * sigma2) as variance_ratio))"""
    )


def partial_autocorrelations(acf: Column) -> Column:
    """Compute partial autocorrelations from an array of autocorrelations starting at lag 1 (Durbin-Levinson)."""

    def levinson_step(acc: Column, rho: Column) -> Column:
        weights = acc["weights"]
        prev_acf = F.slice(acf, 1, F.size(weights))
        pacf = F.try_divide(
            rho - dot(weights, F.reverse(prev_acf)), 1 - dot(weights, prev_acf)
        )
        # Bind the expression to a lambda variable so it is evaluated once instead of once per weight.
        return F.transform(F.array(pacf), lambda x: append_lag(acc, x))[0]

    def append_lag(acc: Column, pacf: Column) -> Column:
        weights = F.zip_with(
            acc["weights"],
            F.reverse(acc["weights"]),
            lambda w, w_reversed: w - pacf * w_reversed,
        )
        return F.struct(
            F.array_append(weights, pacf).alias("weights"),
            F.array_append(acc["pacf"], pacf).alias("pacf"),
        )

    empty = F.array().cast("array<double>")
    return F.aggregate(
        acf, F.struct(empty.alias("weights"), empty.alias("pacf")), levinson_step
    )["pacf"]
