"""Jobs that publish forecasts, the report and model metadata. A rerun overwrites only its own output."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from barcast.defaults import PAIR_KEYS
from barcast.functions.clock import stamp
from barcast.operators import forecasting, registry, reporting
from barcast.operators.series import filter_valid_closes
from barcast.sources import schemas
from barcast.sources.store import FORECAST_KEY, Store

log = logging.getLogger(__name__)

# By default, Spark's JSON writer truncates timestamps to milliseconds and omits null fields.
_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}


def forecast_sarima(
    closes: DataFrame, models: DataFrame, store: Store, run_time: datetime
) -> int:
    """Write the price forecast from each pair's latest model and return the number of rows written."""
    forecast = forecasting.sarima_forecast(
        registry.latest_usable_models(models), filter_valid_closes(closes)
    )
    return store.write_forecasts(forecasting.stamp_run(forecast, run_time))


def forecast_naive(closes: DataFrame, store: Store, run_time: datetime) -> int:
    """Write each pair's naive (no-change) forecast and return the number of rows written."""
    return store.write_forecasts(
        forecasting.stamp_run(
            forecasting.naive_forecast(filter_valid_closes(closes)), run_time
        )
    )


def backfill_naive(
    closes: DataFrame, store: Store, first_day: date, last_day: date, run_time: datetime
) -> int:
    """Backfill missing naive forecasts between two run dates without modifying existing files."""
    historical = forecasting.historical_naive_forecasts(
        filter_valid_closes(closes), first_day, last_day
    )
    return store.forecasts.insert_missing(
        historical.withColumn("run_timestamp", stamp(run_time)), FORECAST_KEY
    )


def build_report(
    closes: DataFrame, forecasts: DataFrame, active: DataFrame, store: Store
) -> int:
    """Write chart data for the ``active`` selections, keyed by pair and run, and return the number of rows written.

    Forecasts missing from the active run are omitted and recorded in ``missing_forecasts``.
    """
    if missing_count := store.missing_forecasts.replace(
        reporting.missing_forecasts(forecasts, active), PAIR_KEYS, scope=active
    ):
        log.warning(
            "%d forecasts are missing from the report, see %s",
            missing_count,
            store.missing_forecasts.path,
        )
    report = reporting.forecast_vs_actual(
        filter_valid_closes(closes), forecasts, active
    )
    return store.reports.replace(
        report,
        ("pair", "run_id"),
        scope=active.withColumnRenamed("selected_at", "run_id"),
    )


def publish_metadata(models: DataFrame, store: Store) -> DataFrame:
    """Overwrite the JSON metadata for each pair's latest model and return the records read back from the store."""
    path = store.path("model_metadata")
    schema = StructType.fromDDL(schemas.MODEL_METADATA)
    records = registry.model_metadata(models).selectExpr(
        *schema.names, "'latest' as edition"
    )
    if models.isEmpty():
        # Dynamic partition overwrite is a no-op on empty input, so write one all-null placeholder record.
        records = records.unionByName(
            store.spark.sql("select 'latest' as edition"), allowMissingColumns=True
        )
    # Write a single partition so that the new records are fully staged before they replace the old ones.
    writer = records.write.mode("overwrite").options(
        partitionOverwriteMode="dynamic", **_JSON_OPTIONS
    )
    writer.partitionBy("edition").json(path)
    return (
        store.spark.read.schema(schema)
        .options(**_JSON_OPTIONS)
        .json(path)
        .select(*schema.names)
        .dropna(how="all")
    )
