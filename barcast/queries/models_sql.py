"""DuckDB reference SQL for the model queries that need no numerical optimization."""

from barcast.queries.inputs_sql import CLOSES, MODELS

# One step of the innovations recursion: the next prediction p and its variance ratio r after observing return x.
_NEXT_STATE = "phi * x + theta * (x - p) / r, 1 + theta ^ 2 - theta ^ 2 / r"
_INITIAL_STATE = (
    "0::DOUBLE AS p, (1 + 2 * phi * theta + theta ^ 2) / (1 - phi ^ 2) AS r"
)

LATEST_MODELS = """
SELECT pair, version, 'v' || version AS version_label, count(*) OVER (PARTITION BY pair) AS versions,
       version + 1 AS next_version, * EXCLUDE (pair, version)
FROM model_versions QUALIFY version = max(version) OVER (PARTITION BY pair)
"""

RETRAIN_CANDIDATES = f"""
WITH {CLOSES}, {MODELS}
SELECT pair,
       CASE WHEN version IS NULL THEN 'no_model'
            WHEN NOT coalesce(isfinite(phi + theta + sigma2 + next_mean + next_var), false) THEN 'failed_fit'
            WHEN last_date - train_end > 14 THEN 'stale' END AS reason,
       last_date, last_close, version, train_end,
       (SELECT count(*) FROM closes c WHERE c.pair = l.pair AND (train_end IS NULL OR date > train_end)) AS new_closes
FROM last_closes l LEFT JOIN latest USING (pair) WHERE reason IS NOT NULL
"""

ADVANCE_MODEL_STATE = f"""
WITH RECURSIVE {CLOSES}, {MODELS},
unseen AS (
    SELECT pair, date, log_return AS x, phi, theta, row_number() OVER (PARTITION BY pair ORDER BY date) AS t
    FROM day_pairs JOIN usable USING (pair) WHERE date > train_end),
states AS (
    SELECT pair, 0::BIGINT AS t, train_end AS date, NULL::DOUBLE AS move, NULL::DOUBLE AS miss,
           next_mean AS p, next_var / sigma2 AS r
    FROM usable WHERE next_var >= sigma2
    UNION ALL
    SELECT u.pair, u.t, u.date, x, x - p, {_NEXT_STATE}
    FROM states s JOIN unseen u ON s.pair = u.pair AND u.t = s.t + 1)
SELECT pair, version, max(t) AS new_returns, max(date) AS state_date, max_by(p, t) AS next_mean,
       sigma2 * max_by(r, t) AS next_var, avg(abs(miss)) AS model_mae, avg(abs(move)) AS naive_mae
FROM states JOIN usable USING (pair) GROUP BY pair, version, sigma2
"""

RESIDUAL_DIAGNOSTICS = f"""
WITH RECURSIVE {CLOSES}, {MODELS},
history AS MATERIALIZED (
    SELECT pair, log_return AS x, phi, theta, sigma2, row_number() OVER (PARTITION BY pair ORDER BY date) AS t
    FROM day_pairs JOIN usable USING (pair)),
states AS (
    SELECT pair, 0::BIGINT AS t, NULL::DOUBLE AS residual, {_INITIAL_STATE} FROM usable
    UNION ALL
    SELECT h.pair, h.t, (x - p) / sqrt(sigma2 * r), {_NEXT_STATE}
    FROM states s JOIN history h ON s.pair = h.pair AND h.t = s.t + 1),
sizes AS (
    SELECT pair, count(*) AS n, avg(residual) AS mean, var_pop(residual) * n AS squares,
           sqrt(avg(residual ^ 2)) AS residual_rms
    FROM states WHERE t > 0 GROUP BY pair HAVING n >= 30 AND min(residual) < max(residual)),
by_lag AS (
    SELECT a.pair, n, residual_rms, lag, sum((a.residual - mean) * (b.residual - mean)) / squares AS acf
    FROM (SELECT *, unnest(range(1, 11)) AS lag FROM states) a
    JOIN states b ON a.pair = b.pair AND a.t - lag = b.t JOIN sizes ON a.pair = sizes.pair
    GROUP BY a.pair, n, residual_rms, squares, lag)
SELECT pair, version, n AS n_returns, residual_rms, n * (n + 2) * sum(acf ^ 2 / (n - lag)) AS ljung_box,
       ljung_box > 15.507 AS autocorrelated
FROM by_lag JOIN usable USING (pair) GROUP BY pair, version, n, residual_rms
"""

ARMA_GRID_SEARCH = f"""
WITH RECURSIVE {CLOSES},
history AS MATERIALIZED (SELECT pair, position AS t, log_return AS x FROM training),
points AS (
    SELECT pair, count(*) AS n, unnest(range(361)) AS point
    FROM history GROUP BY pair HAVING count(*) >= 10 AND bool_or(x <> 0)),
states AS (
    SELECT pair, n, (point // 19 - 9) / 10 AS phi, (point % 19 - 9) / 10 AS theta, 0::BIGINT AS t,
           0::DOUBLE AS squares, 0::DOUBLE AS logs, {_INITIAL_STATE}
    FROM points
    UNION ALL
    SELECT s.pair, n, phi, theta, h.t, squares + (x - p) ^ 2 / r, logs + ln(r), {_NEXT_STATE}
    FROM states s JOIN history h ON s.pair = h.pair AND h.t = s.t + 1),
ties AS (
    SELECT pair, n AS n_returns, phi, theta, squares / n AS sigma2,
           -n / 2 * (ln(2 * pi() * sigma2) + 1) - logs / 2 AS loglik, p AS next_mean, sigma2 * r AS next_var
    FROM states WHERE t = n QUALIFY loglik >= max(loglik) OVER (PARTITION BY pair) - 1e-6)
SELECT * FROM ties
QUALIFY row_number() OVER (PARTITION BY pair ORDER BY round(abs(phi) + abs(theta), 1), phi, theta) = 1
"""
