"""Input readers and default dates shared by the queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from barcast.operators.rows import repartition_for_compute
from barcast.operators.selection import active_selections
from barcast.operators.series import training_returns, filter_valid_closes
from barcast.sources.landing import read_payloads, read_table

# Date-dependent queries take their dates as arguments. The defaults are pinned to a single run so that
# results are reproducible.
RUN_TIME = datetime(2025, 7, 1, 22)
LAST_CLOSE_DAY = date(2025, 6, 30)
FIRST_BACKFILL_DAY = date(2025, 6, 24)
FIRST_TEST_DAY = date(2025, 1, 1)
BASE_LOAD_DAY = "2025-06-20"
AS_OF_DAY = "2025-04-30"


def read_responses(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read the ``daily`` or ``intraday`` feed's responses from the landing zone."""
    return read_payloads(spark, f"{data_dir}/{feed}_payloads.parquet", feed)


def read_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the active model selection for each pair."""
    selections = read_table(spark, data_dir, "model_selections")
    return active_selections(
        selections.select("pair", "selected_at", "selection_id", "selected_model")
    )


def read_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read daily closes, keeping only finite, positive prices."""
    return filter_valid_closes(read_table(spark, data_dir, "daily_closes"))


def read_training_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read training returns, repartitioned by pair to parallelize model fitting."""
    return training_returns(
        repartition_for_compute(read_closes(spark, data_dir), "pair")
    )
