"""DuckDB SQL for the expected output of the streaming jobs after all input has been processed."""

from barcast.queries.daily_bars_sql import DAILY_FEATURES
from barcast.queries.ingest_sql import INGEST_DAILY_QUOTES
from barcast.queries.inputs_sql import (
    CLOSES,
    CURRENT_BACKTESTS,
    INTRADAY_BARS,
    RESPONSE_BARS,
    RESPONSES,
    TARGETS,
    errors,
)

STREAM_DAILY_INGEST = f"SELECT pair, ingest_date, date, open, high, low, close FROM ({INGEST_DAILY_QUOTES})"

STREAM_INTRADAY_INGEST = f"""
WITH {RESPONSE_BARS}
SELECT instrument AS symbol, bar_interval, name AS timestamp, open, high, low, close, volume, payload_id
FROM response_bars WHERE feed = 'intraday'
QUALIFY row_number() OVER (PARTITION BY instrument, bar_interval, name ORDER BY fetched_at DESC, payload_id DESC) = 1
"""

STREAM_FETCH_HEALTH = f"""
WITH {RESPONSES}
SELECT feed, date_trunc('hour', fetched_at) AS hour_start, count(*) AS responses,
       count(*) FILTER (reason IS NULL) AS accepted, count(*) FILTER (reason = 'http') AS http_errors,
       count(*) FILTER (reason <> 'http') AS bad_bodies
FROM responses GROUP BY feed, hour_start
"""

STREAM_DAILY_FEATURES = f"""
SELECT pair, date, close, log_return, gap_days, range, body, target_return_1d FROM ({DAILY_FEATURES})
"""

STREAM_HOURLY_BARS = f"""
WITH {INTRADAY_BARS}
SELECT symbol, date_trunc('hour', bar_time) AS hour_start, min_by(open, bar_time) AS open, max(high) AS high,
       min(low) AS low, max_by(close, bar_time) AS close, sum(volume)::BIGINT AS volume, count(*) AS bars
FROM bars GROUP BY symbol, hour_start
"""

STREAM_TRADING_SESSIONS = f"""
WITH {INTRADAY_BARS},
marked AS (
    SELECT *, bar_time > lag(bar_time) OVER (PARTITION BY symbol ORDER BY bar_time) + INTERVAL 15 MINUTE AS is_break
    FROM (SELECT DISTINCT symbol, bar_time FROM timed)),
numbered AS (SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY symbol ORDER BY bar_time) AS breaks FROM marked)
SELECT symbol, min(bar_time) AS first_bar, max(bar_time) AS last_bar, count(*) AS bars
FROM numbered GROUP BY symbol, breaks
"""

STREAM_NAIVE_ERRORS = f"""
WITH {CLOSES}
SELECT pair, date_trunc('month', date)::DATE AS month, {errors("close", "prev_close")}
FROM day_pairs GROUP BY pair, month
"""

STREAM_MODEL_SELECTION = f"""
WITH {CURRENT_BACKTESTS} SELECT pair, model AS selected_model, mae AS metric_value, backtest_id, scored_at FROM winners
"""

STREAM_BAND_BREACHES = f"""
WITH {TARGETS}
SELECT pair, run_date, step, target_date, actual, lower, upper,
       CASE WHEN actual < lower THEN 'below' ELSE 'above' END AS side
FROM bands WHERE actual NOT BETWEEN lower AND upper
"""
