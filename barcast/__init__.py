"""Spark jobs that build price bars, features and forecasts for any number of instruments."""

__version__ = "0.2.0"
