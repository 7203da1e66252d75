"""Readers for upstream data: landed quote responses and exported tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barcast.sources import schemas

PAYLOAD_SCHEMAS = {
    "daily": schemas.DAILY_PAYLOADS,
    "intraday": schemas.INTRADAY_PAYLOADS,
}

# Partition columns that identify the request when responses land as plain files.
_REQUEST_PARTITION_COLUMNS = {
    "daily": ("from_symbol", "to_symbol"),
    "intraday": ("symbol", "bar_interval"),
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, a file or directory, with the table's declared schema."""
    return spark.read.schema(schemas.INPUTS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_payloads(
    spark: SparkSession, path: str, feed: str = "daily", plain_files: bool = False
) -> DataFrame:
    """Read one row per response from a landing directory of the ``daily`` or ``intraday`` feed.

    By default the directory contains Parquet with the feed's schema. With ``plain_files``, each file is one
    response body, under ``from_symbol=EUR/to_symbol=USD/`` or ``symbol=ABC/bar_interval=15min/``. These responses
    are assigned HTTP status 200 and use the file modification time as ``fetched_at``.
    """
    if not plain_files:
        return spark.read.schema(PAYLOAD_SCHEMAS[feed]).parquet(path)
    text_schema = ", ".join(
        f"{name} string" for name in ("payload", *_REQUEST_PARTITION_COLUMNS[feed])
    )
    mtime_since_epoch = F.unix_millis("_metadata.file_modification_time") * F.expr(
        "INTERVAL '0.001' SECOND"
    )
    payloads = spark.read.schema(text_schema).text(path, wholetext=True)
    return payloads.withColumns(
        {
            "payload_id": F.xxhash64("_metadata.file_path"),
            "fetched_at": F.expr("TIMESTAMP_NTZ '1970-01-01'") + mtime_since_epoch,
            "http_status": F.lit(200),
        }
    ).select(*StructType.fromDDL(PAYLOAD_SCHEMAS[feed]).names)
