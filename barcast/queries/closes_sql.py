"""DuckDB reference SQL for the close series queries, including exact versions of the approximate queries."""

from barcast.queries.inputs_sql import CLOSES, errors

_RETURNS = f"""{CLOSES},
moves AS (
    SELECT *, lag(date) OVER w AS prev_date, lag(close) OVER w AS prev_close,
           ln(close / lag(close) OVER w) AS log_return
    FROM closes WINDOW w AS (PARTITION BY pair ORDER BY date) QUALIFY prev_date IS NOT NULL)"""

_FUTURE_CLOSES = f"""{CLOSES},
later_closes AS (
    SELECT origin.pair, step, origin.close, target.close AS later
    FROM (SELECT *, unnest(range(1, 11)) AS step FROM closes) origin
    JOIN closes target ON origin.pair = target.pair AND origin.date + step::INT = target.date)"""

CALENDAR_CLOSES = f"""
WITH {CLOSES},
calendar AS (
    SELECT pair, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM closes GROUP BY pair)
SELECT pair, date, close FROM calendar LEFT JOIN closes USING (pair, date)
"""

TRAINING_RETURNS = f"WITH {CLOSES} SELECT * FROM training"

SERIES_GAPS = f"""
WITH {_RETURNS},
days AS (SELECT *, unnest(range(prev_date + 1, date, INTERVAL 1 DAY)) AS missing FROM moves)
SELECT pair, prev_date + 1 AS gap_start, date - 1 AS gap_end, count(*)::INT AS missing_days,
       (count(*) FILTER (isodow(missing) < 6))::INT AS missing_weekdays, log_return
FROM days GROUP BY pair, prev_date, date, log_return HAVING missing_weekdays > 0
"""

PRICE_SPIKES = f"""
WITH {_RETURNS},
usual AS (
    SELECT pair, median(log_return) AS middle, mad(log_return) AS deviation
    FROM moves GROUP BY pair HAVING count(*) >= 10 AND deviation >= 1e-12)
SELECT pair, date, close, prev_close, log_return, abs(log_return - middle) / deviation AS score
FROM moves JOIN usual USING (pair) WHERE score > 10
"""

ROLLING_VOLATILITY = f"""
WITH {_RETURNS}
SELECT pair, date, log_return,
       CASE WHEN count(*) OVER short = 20 THEN stddev_samp(log_return) OVER short END AS volatility_20,
       CASE WHEN count(*) OVER long = 180 THEN stddev_samp(log_return) OVER long END AS volatility_180
FROM moves
WINDOW short AS (PARTITION BY pair ORDER BY date ROWS 19 PRECEDING),
       long AS (PARTITION BY pair ORDER BY date ROWS 179 PRECEDING)
"""

RETURN_AUTOCORRELATION = f"""
WITH RECURSIVE {CLOSES},
centred AS (
    SELECT pair, position, log_return - avg(log_return) OVER w AS d, count(*) OVER w AS n_returns,
           var_pop(log_return) OVER w * count(*) OVER w AS squares
    FROM training WINDOW w AS (PARTITION BY pair)
    QUALIFY n_returns >= 30 AND min(log_return) OVER w < max(log_return) OVER w),
by_lag AS (
    SELECT a.pair, lag::INT AS lag, a.n_returns, sum(a.d * b.d) / max(a.squares) AS acf
    FROM (SELECT *, unnest(range(1, 11)) AS lag FROM centred) a
    JOIN centred b ON a.pair = b.pair AND a.position - lag = b.position
    GROUP BY a.pair, lag, a.n_returns),
regressions AS (
    SELECT pair, list(acf ORDER BY lag) AS r, 0 AS lag, []::DOUBLE[] AS w FROM by_lag GROUP BY pair
    UNION ALL
    SELECT pair, r, lag + 1, list_append([w[j] - partial * w[lag + 1 - j] FOR j IN range(1, lag + 1)], partial)
    FROM (SELECT *, (r[lag + 1] - list_dot_product(w, list_reverse(r[:lag]))) / (1 - list_dot_product(w, r[:lag]))
                    AS partial
          FROM regressions WHERE lag < 10))
SELECT pair, lag, n_returns, acf, w[lag] AS pacf, abs(acf) > 1.96 / sqrt(n_returns) AS significant
FROM by_lag JOIN regressions USING (pair, lag)
"""

UNIT_ROOT_TESTS = f"""
WITH {CLOSES},
levels AS (
    SELECT pair, 'log_price' AS series, date, ln(close) AS y FROM closes
    UNION ALL SELECT pair, 'log_return', date, log_return FROM day_pairs),
steps AS (
    SELECT pair, series, lag(y) OVER w AS x, y - lag(y) OVER w AS change
    FROM levels WINDOW w AS (PARTITION BY pair, series ORDER BY date) QUALIFY x IS NOT NULL),
fits AS (
    SELECT pair, series, regr_slope(change, x) AS slope, regr_intercept(change, x) AS intercept,
           regr_sxx(change, x) AS sxx
    FROM steps GROUP BY pair, series HAVING count(*) >= 30 AND min(x) < max(x)),
residuals AS (
    SELECT pair, series, slope, sxx, count(*) AS observations, sum((change - intercept - slope * x) ^ 2) AS squares
    FROM steps JOIN fits USING (pair, series) GROUP BY pair, series, slope, sxx)
SELECT pair, series, observations, slope, slope / sqrt(squares / (observations - 2) / sxx) AS t_stat,
       t_stat < -2.86 AS stationary
FROM residuals WHERE squares >= 1e-20
"""

NAIVE_ERROR_BY_HORIZON = f"""
WITH {_FUTURE_CLOSES} SELECT pair, step, {errors("later", "close")} FROM later_closes GROUP BY pair, step
"""

SORTED_NAIVE_PRICE_RATIOS = f"""
WITH {_FUTURE_CLOSES}
SELECT pair, step, last_close, list_sort(list(later / close)) AS ratios
FROM later_closes JOIN last_closes USING (pair) GROUP BY pair, step, last_close HAVING count(*) >= 10
"""

SORTED_POOLED_RETURNS = f"""
WITH {CLOSES}
SELECT split_part(pair, '_', -1) AS quote, year(date) AS year, list_sort(list(log_return)) AS returns
FROM day_pairs GROUP BY quote, year
"""

EXACT_CORRELATED_PAIRS = f"""
WITH {CLOSES},
recent AS (SELECT * FROM day_pairs WHERE DATE '2025-06-30' - date BETWEEN 0 AND 179)
SELECT a.pair AS pair_a, b.pair AS pair_b, count(*) AS shared_days, corr(a.log_return, b.log_return) AS correlation
FROM recent a JOIN recent b ON a.date = b.date AND a.pair < b.pair
GROUP BY pair_a, pair_b HAVING shared_days >= 80 AND isfinite(correlation) AND correlation >= 0.9
"""
