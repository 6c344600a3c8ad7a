"""DuckDB SQL equivalent of the daily production job's result."""

from closebell.plans.common_sql import FEATURES, LOG_KEY, LOG_DAYS
from closebell.plans.serving_sql import MODELS, OUTPUTS

DAILY_PRODUCTION_JOB = f"""
WITH RECURSIVE {FEATURES}, {MODELS}, {LOG_DAYS},
    requests AS (
        SELECT model_name, team, newest.* FROM models JOIN newest USING (symbol)
        WHERE serving AND well_formed AND accepted),
    {OUTPUTS},
    scores AS (
        SELECT model_name, team, symbol, bar_date, requests.close_px, outputs.prediction, entry_id IS NULL AS appended
        FROM requests JOIN outputs USING (model_name, bar_date) LEFT JOIN log_days USING ({LOG_KEY}, bar_date)),
    errors AS (
        SELECT {LOG_KEY}, lag(prediction) OVER (PARTITION BY {LOG_KEY} ORDER BY bar_date) - close_px AS error
        FROM (SELECT {LOG_KEY}, bar_date, close_px, prediction FROM log_days
              UNION ALL SELECT {LOG_KEY}, bar_date, close_px, prediction FROM scores WHERE appended))
SELECT model_name, team, symbol, bar_date, prediction, appended, count(error) AS pairs, avg(abs(error)) AS mae,
    avg(error * error) AS mse
FROM scores JOIN errors USING ({LOG_KEY}) GROUP BY ALL
"""
