"""DuckDB reference SQL for the ingest queries."""

from barcast.queries.inputs_sql import RESPONSE_BARS, RESPONSES

INGEST_DAILY_QUOTES = f"""
WITH {RESPONSE_BARS}
SELECT instrument AS pair, strftime(fetched_at, '%Y-%m-%d') AS ingest_date, name AS date, open, high, low, close,
       from_symbol, to_symbol, 'daily' AS frequency, 'forex' AS market
FROM response_bars WHERE feed = 'daily'
QUALIFY rank() OVER (PARTITION BY instrument, fetched_at::DATE ORDER BY fetched_at DESC, payload_id DESC) = 1
"""

INGEST_INTRADAY_QUOTES = f"""
WITH {RESPONSE_BARS}
SELECT instrument AS symbol, name AS timestamp, open, high, low, close, volume
FROM response_bars WHERE feed = 'intraday'
QUALIFY rank() OVER (PARTITION BY instrument ORDER BY fetched_at DESC, payload_id DESC) = 1
"""

REJECTED_RESPONSES = f"""
WITH {RESPONSES}
SELECT feed, payload_id, instrument, fetched_at, reason, found_keys FROM responses WHERE reason IS NOT NULL
"""

_ACTION = """
       CASE WHEN NOT bool_or(is_new) THEN 'kept' WHEN bool_and(is_new) THEN 'added' ELSE 'replaced' END AS action,
       count(*) FILTER (NOT is_new) AS bars_before, count(*) FILTER (stays) AS bars"""

MERGE_DAILY_SNAPSHOTS = f"""
WITH all_rows AS (
    SELECT *, is_new = bool_or(is_new) OVER (PARTITION BY pair, ingest_date) AS stays
    FROM (SELECT *, false AS is_new FROM raw_daily
          UNION ALL BY NAME SELECT *, true AS is_new FROM ({INGEST_DAILY_QUOTES})))
SELECT pair, ingest_date, {_ACTION},
       min(date) FILTER (stays) AS first_date, max(date) FILTER (stays) AS last_date,
       sum(close) FILTER (stays AND isfinite(close) AND close > 0) AS close_sum
FROM all_rows GROUP BY pair, ingest_date
"""

REFRESH_INTRADAY_STORE = f"""
WITH all_rows AS (
    SELECT *, is_new = bool_or(is_new) OVER (PARTITION BY symbol) AS stays
    FROM (SELECT *, false AS is_new FROM raw_intraday
          UNION ALL BY NAME SELECT *, true AS is_new FROM ({INGEST_INTRADAY_QUOTES})))
SELECT symbol, {_ACTION},
       min(timestamp) FILTER (stays) AS first_timestamp, max(timestamp) FILTER (stays) AS last_timestamp,
       (sum(volume) FILTER (stays))::BIGINT AS volume
FROM all_rows GROUP BY symbol
"""

EXACT_DISTINCT_BARS = """
WITH months AS (
    SELECT ingest_date[:7] AS month, count(*) AS raw_rows, count(DISTINCT pair) AS pairs,
           count(DISTINCT (pair, date)) AS bars
    FROM raw_daily GROUP BY month),
arrivals AS (SELECT min(ingest_date[:7]) AS first_month FROM raw_daily GROUP BY pair, date)
SELECT *, (SELECT count(*) FROM arrivals WHERE first_month <= month) AS bars_so_far FROM months
"""
