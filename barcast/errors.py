"""Exceptions raised in strict mode. Otherwise, jobs log the problem and skip the affected data."""


class RejectedResponseError(ValueError):
    """Raised when a landed response contains no usable series."""


class MissingBacktestError(ValueError):
    """Raised when a pair is missing a backtest required for model selection."""
