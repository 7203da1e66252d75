"""DuckDB reference SQL for the pipeline run queries, limited to results that do not depend on a model fit."""

from barcast.queries.inputs_sql import CLOSES, MODELS, RUN_TIME

RESUME_STOPPED_RUN = f"""
WITH {CLOSES}, {MODELS},
abilities AS (
    SELECT pair, coalesce(version, 0) AS highest, unnest([0, 1]) AS day,
           pair IN (SELECT pair FROM training GROUP BY pair HAVING count(*) >= 10 AND bool_or(log_return <> 0)) AS fits,
           pair IN (SELECT pair FROM day_pairs WHERE last_date - date < 179) AS has_naive_score
    FROM last_closes LEFT JOIN latest USING (pair))
SELECT pair, {RUN_TIME} + to_days(day) AS run_timestamp, highest + day + 1 AS version, 1::BIGINT AS models,
       fits::BIGINT + has_naive_score::BIGINT AS backtests, (fits AND has_naive_score)::BIGINT AS selections,
       10 + 14 * fits::BIGINT AS forecast_rows
FROM abilities
"""

UNFINISHED_RUNS = """
WITH runs AS (
    SELECT pair, version, trained_at, lead(trained_at) OVER (PARTITION BY pair ORDER BY version) AS ended_at
    FROM model_versions),
records AS (
    SELECT pair, run_timestamp AS stamp, model || '_backtest' AS step FROM backtest_runs
    UNION SELECT pair, run_timestamp, model || '_forecast' FROM stored_forecasts
    UNION SELECT pair, selected_at, 'selection' FROM model_selections),
needed AS (
    SELECT *, unnest(['SARIMA_backtest', 'NAIVE_backtest', 'selection', 'SARIMA_forecast', 'NAIVE_forecast']) AS step,
           unnest(range(5)) AS position
    FROM runs)
SELECT pair, version, trained_at, list(lower(step) ORDER BY position) AS missing_steps,
       missing_steps[1] AS restart_from, ended_at IS NULL AS is_latest
FROM needed n
ANTI JOIN records r
    ON n.pair = r.pair AND n.step = r.step AND stamp >= trained_at AND stamp < coalesce(ended_at, 'infinity')
GROUP BY pair, version, trained_at, ended_at
"""
