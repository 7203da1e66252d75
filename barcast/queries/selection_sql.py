"""DuckDB reference SQL for the backtest and model selection queries."""

from barcast.queries.inputs_sql import (
    CLOSES,
    CURRENT_BACKTESTS,
    MODELS,
    RUN_TIME,
    errors,
)

_COMPARISONS = f"""{CLOSES}, {MODELS},
recent AS (SELECT * FROM day_pairs QUALIFY row_number() OVER (PARTITION BY pair ORDER BY date DESC) <= 180),
comparisons AS (
    SELECT pair, 'NAIVE' AS model, NULL AS model_version, date,
           row_number() OVER (PARTITION BY pair ORDER BY date) AS position, close AS y_true, prev_close AS y_pred
    FROM day_pairs WHERE last_date - date < 179
    UNION ALL
    SELECT pair, 'SARIMA', version, date, row_number() OVER (PARTITION BY pair ORDER BY date) AS position,
           log_return, next_mean * phi ^ (position - 1)
    FROM recent JOIN usable USING (pair))"""

BACKTEST_SARIMA = f"""
WITH {_COMPARISONS}
SELECT pair, model, model_version, 180 AS backtest_days, avg(abs(y_true - y_pred)) AS mae,
       sqrt(avg((y_true - y_pred) ^ 2)) AS rmse, mae AS mape, count(*) AS observations, {RUN_TIME} AS run_timestamp
FROM comparisons WHERE model = 'SARIMA' GROUP BY pair, model, model_version
"""

BACKTEST_NAIVE = f"""
WITH {_COMPARISONS}
SELECT pair, model, 180 AS backtest_days, {errors("y_true", "y_pred")}, {RUN_TIME} AS run_timestamp
FROM comparisons WHERE model = 'NAIVE' GROUP BY pair, model
"""

BACKTEST_ERROR_ROWS = f"""
WITH {_COMPARISONS} SELECT * EXCLUDE (model_version), abs(y_true - y_pred) AS abs_error FROM comparisons
"""

SELECT_ACTIVE_MODEL = f"""
WITH {CURRENT_BACKTESTS}
SELECT pair, model AS selected_model, 'mae' AS metric, mae AS metric_value,
       CASE WHEN model = 'SARIMA' THEN model_version END AS model_version,
       'models/' || lower(model) || '/' || pair || '/latest' AS model_path, {RUN_TIME} AS selected_at
FROM winners
"""

LATEST_BACKTEST_SCORES = f"""
WITH {CURRENT_BACKTESTS}
SELECT pair, model, backtest_id, model_version, run_timestamp, mae, rmse, mape, observations FROM current_backtests
"""

MISSING_BACKTESTS = f"""
WITH {CURRENT_BACKTESTS},
needed AS (SELECT DISTINCT pair, unnest(['NAIVE', 'SARIMA']) AS model FROM daily_closes),
tested AS (SELECT pair, model, max(run_timestamp) AS last_tested FROM backtest_runs GROUP BY pair, model)
SELECT pair, model,
       CASE WHEN last_tested IS NULL THEN 'absent'
            WHEN backtest_id IS NULL THEN 'superseded'
            WHEN mae IS NULL OR NOT isfinite(mae) THEN 'no_score' END AS reason,
       last_tested
FROM needed LEFT JOIN tested USING (pair, model) LEFT JOIN current_backtests USING (pair, model)
WHERE reason IS NOT NULL
"""

WINNERS_BY_METRIC = f"""
WITH {CURRENT_BACKTESTS},
scores AS (
    SELECT pair, model, unnest(['mae', 'rmse', 'mape']) AS metric, unnest([mae, rmse, mape]) AS value
    FROM current_backtests),
contests AS (
    SELECT pair, metric, n.value AS naive_value, s.value AS sarima_value,
           CASE WHEN s.value < n.value THEN 'SARIMA' ELSE 'NAIVE' END AS winner
    FROM scores n JOIN scores s USING (pair, metric)
    WHERE n.model = 'NAIVE' AND s.model = 'SARIMA' AND isfinite(n.value) AND isfinite(s.value))
SELECT *, count(DISTINCT winner) OVER (PARTITION BY pair) = 1 AS unanimous FROM contests
"""

BACKTEST_SCORE_DRIFT = """
WITH scores AS (
    SELECT DISTINCT backtest_id, pair, model, run_timestamp, metrics.mae AS mae FROM backtest_runs WHERE isfinite(mae)),
compared AS (
    SELECT *, lag(mae) OVER w AS prev_mae,
           min(mae) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before,
           row_number() OVER w AS position
    FROM scores WINDOW w AS (PARTITION BY pair, model ORDER BY run_timestamp, backtest_id))
SELECT * EXCLUDE (position), mae / nullif(prev_mae, 0) AS ratio,
       position - max(position) FILTER (prev_mae IS NULL OR mae <= prev_mae)
           OVER (PARTITION BY pair, model ORDER BY position) AS worse_streak
FROM compared
"""

ACTIVE_MODEL_HISTORY = """
WITH marked AS (
    SELECT *, selected_model IS DISTINCT FROM
              lag(selected_model) OVER (PARTITION BY pair ORDER BY selected_at, selection_id) AS is_new
    FROM (SELECT DISTINCT * FROM model_selections)),
numbered AS (
    SELECT *, (sum(is_new::INT) OVER (PARTITION BY pair ORDER BY selected_at, selection_id))::INT AS period FROM marked)
SELECT pair, period, selected_model, min(selected_at) AS valid_from,
       lead(min(selected_at)) OVER (PARTITION BY pair ORDER BY period) AS valid_to, count(*) AS selections
FROM numbered GROUP BY pair, period, selected_model
"""

MODEL_LEADERBOARD = """
WITH months AS (
    SELECT pair, date_trunc('month', selected_at)::DATE AS month,
           last(selected_model ORDER BY selected_at, selection_id) AS winner
    FROM model_selections GROUP BY pair, month),
compared AS (SELECT *, winner <> lag(winner) OVER (PARTITION BY pair ORDER BY month) AS switched FROM months)
SELECT month, split_part(pair, '_', -1) AS quote, count(*) AS pairs, count(*) FILTER (winner = 'NAIVE') AS naive_wins,
       count(*) FILTER (winner = 'SARIMA') AS sarima_wins, sarima_wins / pairs AS sarima_share,
       count(*) FILTER (switched) AS switches
FROM compared GROUP BY month, quote
"""
