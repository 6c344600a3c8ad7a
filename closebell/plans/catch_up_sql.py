"""DuckDB reference query for the prediction log backfill."""

from closebell.plans.common_sql import (
    FEATURES,
    IN_BOUNDS,
    LOG_KEY,
    LOG_DAYS,
    select_finite,
)
from closebell.plans.serving_sql import MODELS, OUTPUTS

CATCH_UP_LOGS_JOB = f"""
WITH RECURSIVE {FEATURES}, {MODELS}, {LOG_DAYS},
    missed AS (
        SELECT model_name, team, features.*, {IN_BOUNDS} AS appended
        FROM models JOIN features USING (symbol) ANTI JOIN log_days USING ({LOG_KEY}, bar_date)
        WHERE serving AND well_formed AND bar_date >= CAST(trained_at AT TIME ZONE 'UTC' AS DATE)),
    requests AS (FROM missed WHERE appended),
    {OUTPUTS},
    targets AS (
        SELECT {LOG_KEY}, bar_date, lead(close_px) OVER (PARTITION BY {LOG_KEY} ORDER BY bar_date) AS target
        FROM (SELECT {LOG_KEY}, bar_date, close_px FROM log_days UNION ALL SELECT {LOG_KEY}, bar_date, close_px FROM requests))
SELECT model_name, team, symbol, bar_date, appended, {select_finite("prediction")}, target
FROM missed LEFT JOIN outputs USING (model_name, bar_date) LEFT JOIN targets USING ({LOG_KEY}, bar_date)
"""
