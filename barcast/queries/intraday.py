"""Queries over stored intraday bars."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barcast.defaults import SYMBOL_KEYS
from barcast.operators import fitting, forecasting, intraday, seasonal
from barcast.plans import cleaning, modelling
from barcast.queries.inputs import RUN_TIME
from barcast.scratch import materialize
from barcast.sources.landing import read_table
from barcast.sources.store import Store


def _read_clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return intraday.clean_intraday(read_table(spark, data_dir, "raw_intraday"))


def intraday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the intraday feature table: log return, time gap, candle shape and next-bar label."""
    store = Store.scratch(spark)
    cleaning.build_intraday_features(read_table(spark, data_dir, "raw_intraday"), store)
    return store.intraday_features.read()


def intraday_to_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample intraday bars to daily bars so that the daily models can run on listed symbols."""
    return intraday.to_daily_bars(_read_clean_bars(spark, data_dir))


def symbol_daily_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily prices for each listed symbol with the same ARMA(1,1) model used for currency pairs."""
    closes = intraday_to_daily_bars(spark, data_dir).select("symbol", "date", "close")
    return forecasting.price_interval(
        fitting.train_models(closes, keys=SYMBOL_KEYS), closes, keys=SYMBOL_KEYS
    )


def intraday_seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's mean absolute return and mean volume for the 26 fifteen-minute slots of a session."""
    return intraday.session_profile(_read_clean_bars(spark, data_dir))


def seasonal_intraday_models(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Train and store a model per symbol with a seasonal period of one session, and forecast the next 26 returns."""
    models = modelling.train_seasonal(
        read_table(spark, data_dir, "raw_intraday"), Store.scratch(spark), run_time
    )
    return models.drop("effects", "arima_order", "seasonal_order", "trained_at")


def auto_seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search over differencing, orders and seasonality, and forecast each symbol's next session with the best model."""
    return seasonal.forecast_next_session(
        materialize(seasonal.session_steps(_read_clean_bars(spark, data_dir)))
    )
