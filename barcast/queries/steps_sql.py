"""DuckDB SQL equivalents of the single-step queries."""

from barcast.queries.daily_bars_sql import DAILY_FEATURES
from barcast.queries.forecasts_sql import FORECAST_SARIMA
from barcast.queries.inputs_sql import (
    ACTIVE,
    CLOSES,
    CURRENT_BACKTESTS,
    DATED_ROWS,
    IS_VALID,
    MODELS,
    RESPONSE_BARS,
    RESPONSES,
    RUN_TIME,
    deduplicated_bars,
    unlabelled_features,
)
from barcast.queries.selection_sql import BACKTEST_ERROR_ROWS

READ_PAYLOADS = """
SELECT payload_id, from_symbol || '_' || to_symbol AS instrument, fetched_at, http_status, payload FROM daily_payloads
"""
CHECK_PAYLOADS = f"WITH {RESPONSES} SELECT payload_id, reason, found_keys FROM responses WHERE feed = 'daily'"
DAILY_BARS_FROM_JSON = f"""
WITH {RESPONSE_BARS} SELECT payload_id, name AS date, open, high, low, close FROM response_bars WHERE feed = 'daily'
"""
INTRADAY_BARS_FROM_JSON = f"""
WITH {RESPONSE_BARS}
SELECT payload_id, instrument AS symbol, name AS timestamp, open, high, low, close, volume
FROM response_bars WHERE feed = 'intraday'
"""
TAG_BARS = f"""
WITH {RESPONSES}
SELECT payload_id, 'forex' AS market, instrument AS pair, 'daily' AS frequency, fetched_at::DATE::VARCHAR AS ingest_date
FROM responses WHERE feed = 'daily' AND reason IS NULL
"""

READ_RAW_SNAPSHOTS = "SELECT * FROM raw_daily"
_BAR_COLUMNS = "pair, date, open, high, low, close, ingest_date"
PARSE_BAR_DATES = (
    f"WITH {DATED_ROWS} SELECT {_BAR_COLUMNS} FROM dated WHERE date IS NOT NULL"
)
DEDUPE_BARS = f"WITH {DATED_ROWS} SELECT {_BAR_COLUMNS} FROM {deduplicated_bars()}"
VALID_BARS = f"{DEDUPE_BARS} WHERE {IS_VALID}"
PREV_CLOSE = f"WITH {DATED_ROWS} SELECT pair, date, close, prev_close FROM {unlabelled_features()}"
LOG_RETURN = (
    f"WITH {DATED_ROWS} SELECT pair, date, log_return FROM {unlabelled_features()}"
)
GAP_DAYS = f"WITH {DATED_ROWS} SELECT pair, date, gap_days FROM {unlabelled_features()}"
CANDLE_SHAPE = (
    f"WITH {DATED_ROWS} SELECT pair, date, range, body FROM {unlabelled_features()}"
)
TARGET_RETURN = f"""
SELECT pair, date, lead(log_return) OVER (PARTITION BY pair ORDER BY date) AS target_return_1d FROM ({LOG_RETURN})
"""
DROP_INCOMPLETE = (
    f"SELECT pair, date, log_return, target_return_1d FROM ({DAILY_FEATURES})"
)
READ_SERIES = f"SELECT pair, date, close FROM ({DAILY_FEATURES})"

SORT_SERIES = f"WITH {CLOSES} SELECT * FROM closes ORDER BY pair, date"
SERIES_COUNTS = f"WITH {CLOSES} SELECT pair, count(*) AS rows FROM closes GROUP BY pair"
LAST_OBSERVATION = f"WITH {CLOSES} SELECT * FROM last_closes"
_CLOSES_WITH_LAST_DATE = (
    f"WITH {CLOSES} SELECT closes.* FROM closes JOIN last_closes USING (pair)"
)
TAIL_YEARS = (
    f"{_CLOSES_WITH_LAST_DATE} WHERE date >= make_date(year(last_date) - 4, 1, 1)"
)
TAIL_DAYS = f"{_CLOSES_WITH_LAST_DATE} WHERE date > last_date - 180"
CALENDAR_RETURNS = f"WITH {CLOSES} SELECT pair, date, log_return FROM day_pairs"
TAIL_ROWS = f"{CALENDAR_RETURNS} QUALIFY row_number() OVER (PARTITION BY pair ORDER BY date DESC) <= 180"

NAIVE_ONE_STEP = f"WITH {CLOSES} SELECT pair, date, close AS y_true, prev_close AS y_pred FROM day_pairs"
FINITE_PAIRS = """
SELECT today.pair, today.date, today.close AS y_true, yesterday.close AS y_pred
FROM daily_closes today JOIN daily_closes yesterday ON today.pair = yesterday.pair AND today.date = yesterday.date + 1
WHERE isfinite(y_true) AND isfinite(y_pred)
"""
MAE = f"SELECT pair, avg(abs(y_true - y_pred)) AS mae FROM ({NAIVE_ONE_STEP}) GROUP BY pair"
RMSE = f"SELECT pair, sqrt(avg((y_true - y_pred) ^ 2)) AS rmse FROM ({NAIVE_ONE_STEP}) GROUP BY pair"
MAPE = f"SELECT pair, avg(abs(y_true - y_pred) / y_true) AS mape FROM ({NAIVE_ONE_STEP}) GROUP BY pair"

FORECAST_RETURNS = f"""
WITH {MODELS}
SELECT pair, step, next_mean * phi ^ (step - 1) AS mean, sqrt(final + phi ^ (2 * step - 2) * (next_var - final)) AS se
FROM (SELECT *, unnest(range(1, 181)) AS step, sigma2 * (1 + 2 * phi * theta + theta ^ 2) / (1 - phi ^ 2) AS final
      FROM usable)
"""
ALIGN_BY_STEP = f"SELECT pair, position, date, y_true, y_pred FROM ({BACKTEST_ERROR_ROWS}) WHERE model = 'SARIMA'"
RETURNS_TO_PRICES = f"""
SELECT pair, step, last_close, mean, lower, upper FROM ({FORECAST_SARIMA}) JOIN ({LAST_OBSERVATION}) USING (pair)
"""
STAMP_RUN = f"SELECT *, {RUN_TIME}::DATE AS run_date, {RUN_TIME} AS run_timestamp FROM ({LAST_OBSERVATION})"

READ_SCORES = (
    f"WITH {CURRENT_BACKTESTS} SELECT pair, model, mae AS score FROM current_backtests"
)
SELECT_BEST_MODEL = f"WITH {CURRENT_BACKTESTS} SELECT pair, model AS selected_model, mae AS metric_value FROM winners"
FORECASTS_FOR_SELECTION = f"""
WITH {ACTIVE} SELECT * FROM stored_forecasts SEMI JOIN active USING (pair, run_date) WHERE model IN ('NAIVE', 'SARIMA')
"""
DATE_FORECASTS = f"""
SELECT f.*, last_date + step::INT AS date FROM ({FORECASTS_FOR_SELECTION}) f JOIN ({LAST_OBSERVATION}) USING (pair)
"""
