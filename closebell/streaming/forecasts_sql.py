"""DuckDB SQL for the final output of the forecast streams."""

from closebell.plans.common_sql import LOG_KEY
from closebell.plans.monitoring_sql import ALIGNED
from closebell.plans.serving_sql import RESPONSES

STREAM_MONITOR = f"""
WITH {ALIGNED}, ends AS (SELECT {LOG_KEY}, max(entry_id) AS last_entry_id FROM prediction_log GROUP BY ALL)
SELECT {LOG_KEY}, last_entry_id, max(bar_date) AS last_date, count(error) AS pairs, avg(error) AS mean_error,
    avg(abs(error)) AS mae, avg(error ** 2) AS mse, sqrt(avg(error ** 2)) AS rmse
FROM aligned JOIN ends USING ({LOG_KEY}) GROUP BY ALL
"""

STREAM_LATEST_PREDICTIONS = f"""
WITH {RESPONSES}
SELECT lower(team) AS team, symbol, model_name, bar_date, response_id, prediction, predicted_action,
    count(*) OVER stock AS responses
FROM responses WHERE status IN ('number', 'class') AND symbol != 'UNKNOWN'
WINDOW stock AS (PARTITION BY lower(team), symbol)
QUALIFY row_number() OVER (stock ORDER BY bar_date DESC, model_name DESC, response_id) = 1
"""
