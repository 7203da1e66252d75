"""Parse landed quote responses into raw bars. All JSON is parsed on the executors with built-in Spark functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.defaults import SYMBOL_KEYS
from barcast.functions.clock import day_of
from barcast.functions.parsing import pair_name, parse_price, parse_volume
from barcast.operators.rows import with_columns_evaluated_once, max_row_per_key

# JSON keys for the time series and bar fields in a quote response.
DAILY_SERIES = "Time Series FX (Daily)"
INTRADAY_SERIES = "Time Series (%s)"
PRICE_FIELDS = {
    "open": "1. open",
    "high": "2. high",
    "low": "3. low",
    "close": "4. close",
}
VOLUME_FIELD = "5. volume"

# Columns that order responses from oldest to newest.
RECENCY = ("fetched_at", "payload_id")

# Key columns of a daily snapshot.
SNAPSHOT = ("pair", "ingest_date")

_STRICT_JSON = {"allowSingleQuotes": "false"}
_END_MARK = "end of response"


def expected_series_key(responses: DataFrame) -> Column:
    """Return the expected JSON key of each response's series. A ``bar_interval`` column indicates intraday data."""
    is_intraday = "bar_interval" in responses.columns
    return (
        F.format_string(INTRADAY_SERIES, "bar_interval")
        if is_intraday
        else F.lit(DAILY_SERIES)
    )


def _parse_json_entries(body: Column) -> Column:
    """Parse a JSON object into top-level (key, JSON text) entries. Return null for any other body."""
    # The parser unquotes strings, so prefix a space to any starting with a brace to distinguish them from objects.
    needs_escaping = body.contains('"{') | body.contains('"\\u007')
    body = F.when(
        needs_escaping, F.regexp_replace(body, r'(:\s*")(?=\{|\\u007[bB])', "$1 ")
    ).otherwise(body)
    # The parser ignores anything after the first value, so append a sentinel to detect trailing content.
    wrapped = F.concat(F.lit("["), body, F.lit(f',{{"{_END_MARK}":0}}]'))
    parsed = F.from_json(wrapped, "array<map<string,string>>", _STRICT_JSON)

    def extract_entries(values: Column) -> Column:
        is_single_object = (F.size(values) == 2) & F.map_contains_key(
            F.get(values, 1), _END_MARK
        )
        return F.when(is_single_object, F.map_entries(F.get(values, 0)))

    return F.transform(F.array(parsed), extract_entries)[0]


def check_payloads(responses: DataFrame, series_key: Column | None = None) -> DataFrame:
    """Validate responses, adding the top-level ``found_keys``, a rejection ``reason`` and the ``series`` JSON.

    The reason is null for a valid response. Otherwise it is the first match among ``http``, ``not_json_object``,
    ``missing_series`` and ``empty_series``. Rejected responses keep their ``payload`` and have a null series; valid
    responses have a series and a null payload.
    """
    expected_key = expected_series_key(responses) if series_key is None else series_key
    series_entry = F.try_element_at(
        F.filter("members", lambda entry: entry["key"] == expected_key), F.lit(-1)
    )
    reason = (
        F.when(F.isnull("http_status") | (F.col("http_status") >= 400), "http")
        .when(F.isnull("members"), "not_json_object")
        .when(F.isnull("member"), "missing_series")
        .when(
            ~F.coalesce(F.col("member.value").rlike(r'^\{\s*"'), F.lit(False)),
            "empty_series",
        )
    )
    parsed = with_columns_evaluated_once(
        responses, members=_parse_json_entries(F.col("payload"))
    )
    return (
        parsed.withColumn("member", series_entry)
        .withColumn("reason", reason)
        .select(
            *responses.drop("payload").columns,
            F.when(F.isnotnull("reason"), F.col("payload")).alias("payload"),
            "reason",
            F.array_sort(F.array_distinct("members.key")).alias("found_keys"),
            F.when(F.isnull("reason"), F.col("member.value")).alias("series"),
        )
    )


def with_feed(responses: DataFrame) -> DataFrame:
    """Add the ``feed`` name and the requested ``instrument``."""
    if "bar_interval" in responses.columns:
        return responses.withColumns(
            {"feed": F.lit("intraday"), "instrument": F.col("symbol")}
        )
    return responses.withColumns({"feed": F.lit("daily"), "instrument": pair_name()})


def rejected_payloads(checked: DataFrame) -> DataFrame:
    """Return the distinct rejected responses in the quarantine table schema."""
    rejected = with_feed(checked).filter(F.isnotnull("reason"))
    columns = (
        "feed",
        "payload_id",
        "instrument",
        "fetched_at",
        "http_status",
        "payload",
        "reason",
        "found_keys",
    )
    return rejected.select(*columns).distinct()


def accepted_payloads(checked: DataFrame) -> DataFrame:
    """Return the responses that passed validation, keeping only the request columns and ``series``."""
    return checked.filter(F.isnull("reason")).drop(
        "http_status", "payload", "reason", "found_keys"
    )


def _explode_bars(
    responses: DataFrame, keys: Sequence[str], name: str, with_volume: bool
) -> DataFrame:
    """Explode ``series`` into bars, keeping the last entry per JSON key. ``keys`` must uniquely identify a response."""
    passthrough_columns = [column for column in responses.columns if column != "series"]
    # Parse entries as strings first so that a non-object entry does not invalidate the others.
    series = F.from_json("series", "map<string,string>")
    entries = responses.select(
        *passthrough_columns, F.posexplode(series).alias("position", name, "entry")
    )
    dedupe_window = Window.partitionBy(*keys, name).orderBy(F.desc("position"))
    deduped = entries.withColumn(
        "is_last", F.isnull(F.lag("position").over(dedupe_window))
    ).filter("is_last")
    fields = F.col("fields")
    values = [
        parse_price(fields[field]).alias(column)
        for column, field in PRICE_FIELDS.items()
    ]
    if with_volume:
        values.append(parse_volume(fields[VOLUME_FIELD]).alias("volume"))
    return deduped.withColumn(
        "fields", F.from_json("entry", "map<string,string>")
    ).select(*passthrough_columns, name, *values)


def daily_bars_from_json(
    responses: DataFrame, keys: Sequence[str] = ("payload_id",)
) -> DataFrame:
    """Flatten accepted daily responses into bars. ``date`` remains a string; unparseable prices become null."""
    return _explode_bars(responses, keys, "date", with_volume=False)


def intraday_bars_from_json(
    responses: DataFrame, keys: Sequence[str] = ("payload_id",)
) -> DataFrame:
    """Flatten accepted intraday responses into bars with volume. ``timestamp`` remains a string."""
    return _explode_bars(responses, keys, "timestamp", with_volume=True)


def tag_bars(df: DataFrame, ingest_date: Column | None = None) -> DataFrame:
    """Add the daily snapshot identifiers: market, pair, frequency and ingest date (the fetch date by default)."""
    snapshot_date = day_of("fetched_at") if ingest_date is None else ingest_date
    return df.withColumns(
        {
            "pair": pair_name(),
            "ingest_date": snapshot_date.cast("string"),
            "frequency": F.lit("daily"),
            "market": F.lit("forex"),
        }
    )


def daily_snapshots(tagged: DataFrame) -> DataFrame:
    """Select the latest accepted, tagged response per pair and ingest date, then flatten it into bars."""
    return daily_bars_from_json(max_row_per_key(tagged, SNAPSHOT, RECENCY), SNAPSHOT)


def intraday_snapshots(accepted: DataFrame) -> DataFrame:
    """Return the bars from the latest accepted response per symbol, regardless of bar interval."""
    return intraday_bars_from_json(
        max_row_per_key(accepted, SYMBOL_KEYS, RECENCY), SYMBOL_KEYS
    )
