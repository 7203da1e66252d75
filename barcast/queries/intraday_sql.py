"""DuckDB reference SQL for the intraday queries."""

from barcast.queries.inputs_sql import INTRADAY_BARS

_IN_SESSION = "bar_time::TIME >= '09:30:00' AND bar_time::TIME < '16:00:00'"

INTRADAY_FEATURES = f"""
WITH {INTRADAY_BARS}
SELECT symbol, bar_time, close, volume, lag(close) OVER w AS prev_close, ln(close / lag(close) OVER w) AS log_return,
       date_sub('minute', lag(bar_time) OVER w, bar_time) AS gap_minutes, high - low AS range, close - open AS body,
       ln(lead(close) OVER w / close) AS target_return
FROM bars
WINDOW w AS (PARTITION BY symbol ORDER BY bar_time)
QUALIFY prev_close IS NOT NULL AND target_return IS NOT NULL
"""

INTRADAY_TO_DAILY_BARS = f"""
WITH {INTRADAY_BARS}
SELECT symbol, bar_time::DATE AS date, min_by(open, bar_time) AS open, max(high) AS high, min(low) AS low,
       max_by(close, bar_time) AS close, sum(volume)::BIGINT AS volume,
       sum(close * volume) FILTER (volume > 0) / sum(volume) FILTER (volume > 0) AS vwap, count(*) AS bars
FROM bars GROUP BY symbol, date
"""

INTRADAY_SEASONAL_PROFILE = f"""
WITH {INTRADAY_BARS}
SELECT symbol, (1 + date_sub('minute', TIME '09:30:00', bar_time::TIME) // 15)::INT AS slot, count(*) AS bars,
       avg(abs(ln(close / open))) AS mean_abs_move, avg(volume) AS mean_volume,
       coalesce(sum(volume), 0) / nullif(sum(sum(volume)) OVER (PARTITION BY symbol), 0) AS volume_share
FROM bars WHERE {_IN_SESSION} GROUP BY symbol, slot
"""

SESSION_RETURNS = f"""
WITH {INTRADAY_BARS}
SELECT symbol, bar_time, close, ln(close / lag(close) OVER (PARTITION BY symbol ORDER BY bar_time)) AS log_return
FROM bars WHERE {_IN_SESSION} QUALIFY log_return IS NOT NULL
"""
