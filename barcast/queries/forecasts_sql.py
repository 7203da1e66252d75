"""DuckDB reference SQL for the forecast queries."""

from barcast.queries.inputs_sql import ACTIVE, CLOSES, MODELS, RUN_TIME, TARGETS, errors

_RETURN_STEPS = f"""{MODELS},
return_steps AS (
    SELECT pair, 1::BIGINT AS step, next_mean AS m, next_var AS v, 1::DOUBLE AS gain, 1::DOUBLE AS shocks FROM usable
    UNION ALL
    SELECT pair, step + 1, phi * m, phi ^ 2 * v + sigma2 * (1 + 2 * phi * theta + theta ^ 2), 1 + phi * gain,
           shocks + (1 + (phi + theta) * gain) ^ 2
    FROM return_steps JOIN usable USING (pair) WHERE step < 14)"""

FORECAST_SARIMA = f"""
WITH RECURSIVE {CLOSES}, {_RETURN_STEPS}
SELECT pair, step, 'SARIMA' AS model, last_close * exp(sum(m) OVER w) AS mean,
       last_close * exp(sum(m - 1.2815515655 * sqrt(v)) OVER w) AS lower,
       last_close * exp(sum(m + 1.2815515655 * sqrt(v)) OVER w) AS upper,
       {RUN_TIME}::DATE AS run_date, {RUN_TIME} AS run_timestamp
FROM return_steps JOIN last_closes USING (pair) WINDOW w AS (PARTITION BY pair ORDER BY step)
"""

FORECAST_NAIVE = f"""
WITH {CLOSES}
SELECT pair, unnest(range(1, 11)) AS step, 'NAIVE' AS model, last_close AS mean, last_close AS lower,
       last_close AS upper, {RUN_TIME}::DATE AS run_date, {RUN_TIME} AS run_timestamp
FROM last_closes
"""

RETURN_FORECAST_INTERVALS = f"""
WITH RECURSIVE {_RETURN_STEPS}
SELECT pair, step, version, m AS mean, sqrt(v) AS se, m - 1.2815515655446 * se AS lower,
       m + 1.2815515655446 * se AS upper
FROM return_steps JOIN usable USING (pair)
"""

SARIMA_PRICE_INTERVAL = f"""
WITH RECURSIVE {CLOSES}, {_RETURN_STEPS},
summed AS (
    SELECT pair, step, next_mean * gain AS total,
           1.2815515655 * sqrt((next_var - sigma2) * gain ^ 2 + sigma2 * shocks) AS margin
    FROM return_steps JOIN usable USING (pair) WHERE next_var >= sigma2)
SELECT pair, step, last_date + step::INT AS date, last_close * exp(total) AS median,
       last_close * exp(total - margin) AS lower, last_close * exp(total + margin) AS upper
FROM summed JOIN last_closes USING (pair)
"""

FORECAST_VS_ACTUAL = f"""
WITH {CLOSES}, {ACTIVE},
predicted AS (
    SELECT pair, model AS source, last_date + step::INT AS date, mean AS value,
           CASE WHEN model = 'SARIMA' THEN lower END AS lower, CASE WHEN model = 'SARIMA' THEN upper END AS upper
    FROM stored_forecasts JOIN active USING (pair, run_date) JOIN last_closes USING (pair)
    WHERE model IN ('NAIVE', 'SARIMA')),
calendar AS (
    SELECT pair, unnest(generate_series(greatest(min(date), max(date) - 119), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM closes SEMI JOIN predicted USING (pair) GROUP BY pair),
lines AS (
    SELECT * FROM predicted
    UNION ALL SELECT pair, 'ACTUAL', date, close, NULL, NULL FROM calendar LEFT JOIN closes USING (pair, date))
SELECT pair, source, date, selected_at AS run_id, selected_model AS winner, value, lower, upper
FROM lines JOIN active USING (pair)
"""

MISSING_FORECASTS = f"""
WITH {ACTIVE}
SELECT pair, run_date, unnest(['NAIVE', 'SARIMA']) AS model FROM active
EXCEPT SELECT pair, run_date, model FROM stored_forecasts
"""

ACTIVE_FORECASTS = f"""
WITH {TARGETS}, {ACTIVE}
SELECT pair, coalesce(step, 0) AS step, selected_model, selected_at, target_date AS date, f.mean, f.lower, f.upper
FROM (SELECT *, selected_model AS model FROM active)
LEFT JOIN stored_forecasts f USING (pair, model, run_date) LEFT JOIN targets USING (pair, model, run_date, step)
"""

REPUBLISH_FORECASTS = f"""
WITH rerun AS ({FORECAST_NAIVE})
SELECT * FROM stored_forecasts ANTI JOIN rerun USING (model, pair, run_date) UNION ALL BY NAME SELECT * FROM rerun
"""

BACKFILL_NAIVE_FORECASTS = f"""
WITH {CLOSES},
origins AS (
    SELECT pair, run_date, 'NAIVE' AS model, max_by(close, date) AS price
    FROM (SELECT *, DATE '2025-06-24' + unnest(range(7))::INT AS run_date FROM closes)
    WHERE date < run_date GROUP BY pair, run_date)
SELECT pair, run_date, unnest(range(1, 11)) AS step, model, price AS mean, price AS lower, price AS upper,
       {RUN_TIME} AS run_timestamp
FROM origins ANTI JOIN stored_forecasts USING (model, pair, run_date)
"""

REALIZED_FORECAST_ERRORS = f"""
WITH {TARGETS}
SELECT pair, model, step, {errors("actual", "mean")}
FROM outcomes WHERE isfinite(mean) AND actual IS NOT NULL GROUP BY pair, model, step
"""

FORECAST_BAND_COVERAGE = f"""
WITH {TARGETS}
SELECT date_trunc('month', run_date)::DATE AS month, step, count(*) AS observations,
       count(*) FILTER (actual < lower) AS below, count(*) FILTER (actual > upper) AS above,
       (observations - below - above) / observations AS coverage, avg((upper - lower) / actual) AS mean_width
FROM bands GROUP BY month, step
"""

SELECTION_HINDSIGHT = f"""
WITH {TARGETS},
runs AS (
    SELECT pair, run_date, count(*) AS steps, avg(abs(actual - n.mean)) AS naive_mae,
           avg(abs(actual - s.mean)) AS sarima_mae
    FROM outcomes n JOIN outcomes s USING (pair, run_date, step, actual)
    WHERE n.model = 'NAIVE' AND s.model = 'SARIMA' AND isfinite(n.mean) AND isfinite(s.mean)
    GROUP BY pair, run_date)
SELECT DISTINCT selection_id, pair, selected_model, steps, naive_mae, sarima_mae,
       CASE WHEN sarima_mae < naive_mae - 1e-12 THEN 'SARIMA' ELSE 'NAIVE' END AS best_model,
       selected_model = best_model AS was_right
FROM (SELECT *, selected_at::DATE AS run_date FROM model_selections) JOIN runs USING (pair, run_date)
"""

FORECAST_REVISIONS = f"""
WITH {TARGETS},
changes AS (
    SELECT *, abs(mean - lag(mean) OVER (PARTITION BY pair, model, target_date ORDER BY run_date)) AS change
    FROM outcomes WHERE isfinite(mean))
SELECT pair, model, target_date, count(*) AS runs, min_by(mean, run_date) AS first_mean,
       max_by(mean, run_date) AS last_mean, max(change) AS largest_change, actual
FROM changes GROUP BY pair, model, target_date, actual HAVING runs >= 2
"""
