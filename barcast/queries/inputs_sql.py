"""Common table expressions shared by the DuckDB reference queries."""

RUN_TIME = "TIMESTAMP '2025-07-01 22:00:00'"

RESPONSES = """
requests AS (
    SELECT 'daily' AS feed, from_symbol || '_' || to_symbol AS instrument, 'Time Series FX (Daily)' AS member, *
    FROM daily_payloads
    UNION BY NAME
    SELECT 'intraday' AS feed, symbol AS instrument, 'Time Series (' || bar_interval || ')' AS member, *
    FROM intraday_payloads),
documents AS (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS document FROM requests),
responses AS (
    SELECT *,
           document -> ('/' || member) AS series,
           CASE WHEN json_type(document) = 'OBJECT'
                THEN list_sort(list_distinct(json_keys(document))) END AS found_keys,
           CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'http'
                WHEN found_keys IS NULL THEN 'not_json_object'
                WHEN NOT list_contains(found_keys, member) THEN 'missing_series'
                WHEN json_type(series) <> 'OBJECT' OR len(json_keys(series)) = 0 THEN 'empty_series' END AS reason
    FROM documents)"""

RESPONSE_BARS = f"""{RESPONSES},
entries AS (
    SELECT feed, payload_id, unnest(json_keys(series)) AS name, unnest(json_extract(series, '$.*')) AS bar,
           generate_subscripts(json_keys(series), 1) AS position
    FROM responses WHERE reason IS NULL),
response_bars AS (
    SELECT feed, payload_id, fetched_at, instrument, from_symbol, to_symbol, bar_interval, name,
           TRY_CAST(bar ->> '/1. open' AS DOUBLE) AS open, TRY_CAST(bar ->> '/2. high' AS DOUBLE) AS high,
           TRY_CAST(bar ->> '/3. low' AS DOUBLE) AS low, TRY_CAST(bar ->> '/4. close' AS DOUBLE) AS close,
           TRY_CAST(regexp_extract(bar ->> '/5. volume', '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS volume
    FROM entries JOIN requests USING (feed, payload_id)
    QUALIFY position = max(position) OVER (PARTITION BY feed, payload_id, name))"""

DATED_ROWS = r"""
dated AS (
    SELECT * EXCLUDE (date), date AS raw_date,
           TRY_CAST(regexp_extract(date, '^ *(\d{4}-\d\d-\d\d)((T| +)\d\d?:\d\d.*)? *$', 1) AS DATE) AS date
    FROM raw_daily)"""

PRICE_ORDER = "close DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST"
IS_VALID = "open > 0 AND close > 0 AND high >= low"
IS_FINITE = "isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)"


def deduplicated_bars(predicate: str = "true") -> str:
    """Build a subquery that keeps the latest record per bar among the ``dated`` rows matching ``predicate``."""
    return f"""(
    SELECT *, count(*) OVER (PARTITION BY pair, date) AS copies
    FROM dated WHERE date IS NOT NULL AND {predicate}
    QUALIFY row_number() OVER (
        PARTITION BY pair, date
        ORDER BY ingest_date DESC, {PRICE_ORDER}, from_symbol DESC, to_symbol DESC, frequency DESC) = 1)"""


def unlabelled_features(predicate: str = "true") -> str:
    """Build a subquery that computes backward-looking features for every valid bar."""
    return f"""(
    SELECT pair, date, open, high, low, close, from_symbol, to_symbol, frequency, ingest_date,
           lag(close) OVER w AS prev_close, ln(close / lag(close) OVER w) AS log_return,
           (date - lag(date) OVER w)::INT AS gap_days, high - low AS range, close - open AS body
    FROM {deduplicated_bars(predicate)} WHERE {IS_VALID}
    WINDOW w AS (PARTITION BY pair ORDER BY date))"""


def features(predicate: str = "true") -> str:
    """Build a subquery that computes the labelled feature table from the ``dated`` rows matching ``predicate``."""
    return f"""(
    SELECT *, lead(log_return) OVER (PARTITION BY pair ORDER BY date) AS target_return_1d
    FROM {unlabelled_features(predicate)}
    QUALIFY NOT isnan(log_return) AND NOT isnan(target_return_1d))"""


INTRADAY_BARS = f"""
timed AS (
    SELECT *, try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') AS bar_time
    FROM raw_intraday WHERE strftime(bar_time, '%Y-%m-%d %H:%M:%S') = timestamp),
bars AS (
    SELECT * FROM timed
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY volume DESC NULLS LAST, {PRICE_ORDER}) = 1
        AND {IS_VALID} AND {IS_FINITE})"""

CLOSES = """
closes AS (SELECT * FROM daily_closes WHERE isfinite(close) AND close > 0),
last_closes AS (SELECT pair, max(date) AS last_date, max_by(close, date) AS last_close FROM closes GROUP BY pair),
day_pairs AS (
    SELECT today.*, yesterday.close AS prev_close, ln(today.close / yesterday.close) AS log_return, last_date
    FROM closes today
    JOIN closes yesterday ON today.pair = yesterday.pair AND today.date = yesterday.date + 1
    JOIN last_closes ON today.pair = last_closes.pair),
training AS (
    SELECT pair, date, row_number() OVER (PARTITION BY pair ORDER BY date) AS position, log_return
    FROM day_pairs WHERE year(date - 1) > year(last_date) - 5)"""

MODELS = """
latest AS (SELECT * FROM model_versions QUALIFY version = max(version) OVER (PARTITION BY pair)),
usable AS (
    SELECT * FROM latest
    WHERE abs(phi) < 1 AND abs(theta) < 1 AND isfinite(next_mean)
      AND isfinite(sigma2) AND sigma2 > 0 AND isfinite(next_var) AND next_var > 0)"""

CURRENT_BACKTESTS = f"""{MODELS},
current_backtests AS (
    SELECT b.*, unnest(metrics) FROM backtest_runs b LEFT JOIN latest USING (pair)
    WHERE b.model = 'NAIVE' OR (b.model = 'SARIMA' AND model_version = version)
    QUALIFY row_number() OVER (PARTITION BY pair, b.model ORDER BY run_timestamp DESC, backtest_id DESC) = 1),
winners AS (
    SELECT *, max(run_timestamp) OVER (PARTITION BY pair) AS scored_at
    FROM current_backtests WHERE isfinite(mae)
    QUALIFY count(*) OVER (PARTITION BY pair) = 2 AND row_number() OVER (PARTITION BY pair ORDER BY mae, model) = 1)"""

ACTIVE = """
active AS (
    SELECT pair, selected_model, selected_at, selected_at::DATE AS run_date FROM model_selections
    QUALIFY row_number() OVER (PARTITION BY pair ORDER BY selected_at DESC, selection_id DESC) = 1)"""

TARGETS = f"""{CLOSES},
targets AS (
    SELECT f.*, origin.date + step::INT AS target_date
    FROM stored_forecasts f ASOF JOIN closes origin ON f.pair = origin.pair AND f.run_date > origin.date),
outcomes AS (
    SELECT t.*, close AS actual FROM targets t LEFT JOIN closes c ON t.pair = c.pair AND target_date = date),
bands AS (
    SELECT * FROM outcomes
    WHERE model = 'SARIMA' AND isfinite(lower) AND isfinite(upper) AND lower <= upper AND actual IS NOT NULL)"""


def errors(actual: str, predicted: str) -> str:
    """Build the SQL aggregate expressions for ``observations``, ``mae``, ``rmse`` and ``mape``."""
    abs_error = f"abs({actual} - {predicted})"
    return (
        f"count(*) AS observations, avg({abs_error}) AS mae, sqrt(avg({abs_error} ^ 2)) AS rmse, "
        f"avg({abs_error} / {actual}) AS mape"
    )
