"""DuckDB reference SQL for the daily bar queries."""

from barcast.queries.inputs_sql import (
    DATED_ROWS,
    IS_FINITE,
    IS_VALID,
    PRICE_ORDER,
    features,
    deduplicated_bars,
    unlabelled_features,
)

_BASE_LOAD_FILTER = "ingest_date <= '2025-06-20'"

DAILY_FEATURES = f"WITH {DATED_ROWS} SELECT * FROM {features()}"

CLEAN_DAILY_BARS = f"""
WITH {DATED_ROWS}
SELECT pair, date, open, high, low, close, ingest_date, copies FROM {deduplicated_bars()} WHERE {IS_VALID}
"""

QUARANTINE_DAILY_BARS = f"""
WITH {DATED_ROWS},
judged AS (
    SELECT pair, coalesce(date::VARCHAR, raw_date) AS date_text, ingest_date, open, high, low, close,
           CASE WHEN date IS NULL THEN 'bad_date'
                WHEN open + high + low + close IS NULL THEN 'null_price'
                WHEN open <= 0 THEN 'bad_open'
                WHEN high < low THEN 'high_below_low'
                WHEN close <= 0 THEN 'bad_close' END AS reason
    FROM dated)
SELECT *, bool_or(reason IS NULL) OVER (PARTITION BY pair, date_text) AS has_valid_copy
FROM judged
QUALIFY row_number() OVER (PARTITION BY pair, date_text ORDER BY ingest_date DESC, {PRICE_ORDER}) = 1
    AND reason IS NOT NULL
"""

STAGE_ROW_COUNTS = f"""
WITH {DATED_ROWS},
raw_counts AS (
    SELECT pair, count(DISTINCT ingest_date) AS snapshots, count(*) AS raw_rows, count(date) AS dated_rows,
           count(DISTINCT date) AS distinct_bars
    FROM dated GROUP BY pair),
valid_counts AS (SELECT pair, count(*) AS n FROM {unlabelled_features()} GROUP BY pair),
feature_counts AS (SELECT pair, count(*) AS n FROM {features()} GROUP BY pair)
SELECT r.*, coalesce(v.n, 0) AS valid_bars, coalesce(f.n, 0) AS feature_rows
FROM raw_counts r LEFT JOIN valid_counts v USING (pair) LEFT JOIN feature_counts f USING (pair)
"""

LATEST_FEATURE_ROWS = f"""
WITH {DATED_ROWS}
SELECT pair, date, close, prev_close, log_return, gap_days, range, body, (DATE '2025-07-01' - date)::INT AS age_days
FROM {unlabelled_features()} QUALIFY date = max(date) OVER (PARTITION BY pair)
"""

WEEKLY_MONTHLY_BARS = f"""
WITH {DATED_ROWS},
periods AS (
    SELECT pair, kind AS frequency, date_trunc(unit, date)::DATE AS period_start, min_by(open, date) AS open,
           max(high) AS high, min(low) AS low, max_by(close, date) AS close, count(*) AS bars
    FROM (SELECT *, unnest(['weekly', 'monthly']) AS kind, unnest(['week', 'month']) AS unit
          FROM {deduplicated_bars()} WHERE {IS_VALID} AND {IS_FINITE})
    GROUP BY pair, kind, period_start)
SELECT *, ln(close / lag(close) OVER (PARTITION BY pair, frequency ORDER BY period_start)) AS log_return FROM periods
"""

FEATURES_AS_OF = f"""
WITH {DATED_ROWS}
SELECT * EXCLUDE (from_symbol, to_symbol, frequency) FROM {features("ingest_date <= '2025-04-30'")}
"""

BAR_REVISION_HISTORY = f"""
WITH {DATED_ROWS},
copies AS (
    SELECT *, [open, high, low, close] AS prices FROM dated WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pair, date, ingest_date ORDER BY {PRICE_ORDER}) = 1),
marked AS (
    SELECT *, prices IS DISTINCT FROM lag(prices) OVER (PARTITION BY pair, date ORDER BY ingest_date) AS is_new
    FROM copies),
numbered AS (
    SELECT *, (sum(is_new::INT) OVER (PARTITION BY pair, date ORDER BY ingest_date))::INT AS revision FROM marked)
SELECT pair, date, revision, open, high, low, close, min(ingest_date) AS valid_from,
       lead(min(ingest_date)) OVER (PARTITION BY pair, date ORDER BY revision) AS valid_to, count(*) AS snapshots
FROM numbered GROUP BY pair, date, revision, open, high, low, close
"""

UPSERT_CURRENT_BARS = f"""
WITH {DATED_ROWS}
SELECT pair, date, n.open, n.high, n.low, n.close, n.ingest_date,
       CASE WHEN o.ingest_date IS NULL THEN 'inserted'
            WHEN [n.open, n.high, n.low, n.close] IS DISTINCT FROM [o.open, o.high, o.low, o.close] THEN 'updated'
            ELSE 'unchanged' END AS action
FROM {deduplicated_bars()} n LEFT JOIN {deduplicated_bars(_BASE_LOAD_FILTER)} o USING (pair, date)
"""

REFRESH_FEATURES_INCREMENTAL = f"""
WITH {DATED_ROWS}, old AS {features(_BASE_LOAD_FILTER)}, new AS {features()}
SELECT pair, date,
       CASE WHEN o.close IS NULL THEN 'insert'
            WHEN n.close IS NULL THEN 'delete'
            WHEN [n.open, n.high, n.low, n.close, n.prev_close, n.gap_days]
                     <> [o.open, o.high, o.low, o.close, o.prev_close, o.gap_days]
                 OR abs(n.target_return_1d - o.target_return_1d) > 1e-12 THEN 'update' END AS change,
       o.close AS old_close, n.close, n.log_return, n.gap_days, n.target_return_1d
FROM new n FULL JOIN old o USING (pair, date)
WHERE change IS NOT NULL
"""
