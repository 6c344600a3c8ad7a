"""DuckDB SQL for the final output of the vendor fetch streams."""

from closebell.plans.common_sql import (
    BAR_VALUES,
    INDICATORS,
    JOIN_READINGS,
    READINGS,
    VENDOR_BARS,
    select_zero_filled,
)
from closebell.plans.feed_checks_sql import FETCHES
from closebell.plans.serving_sql import MODELS, OUTPUTS

STREAM_GATED_PUBLISH = f"""
WITH {VENDOR_BARS}, {FETCHES},
    winners AS (SELECT symbol, max(fetched_at) AS fetched_at FROM fetches WHERE accepted GROUP BY symbol)
SELECT DISTINCT * FROM dated_bars SEMI JOIN winners USING (symbol, fetched_at)
"""

STREAM_SCORE_APPEND = f"""
WITH RECURSIVE {VENDOR_BARS}, {READINGS}, {FETCHES}, {MODELS},
    requests AS (
        SELECT model_name, team, symbol, bar_date, fetched_at, {select_zero_filled(*BAR_VALUES, *INDICATORS)},
            close_px - open_px AS diff
        FROM fetches {JOIN_READINGS} JOIN models USING (symbol) WHERE accepted AND serving AND well_formed
        QUALIFY row_number() OVER (PARTITION BY model_name, bar_date ORDER BY fetched_at) = 1),
    {OUTPUTS}
SELECT model_name, team, symbol, bar_date, fetched_at, close_px, prediction
FROM requests JOIN outputs USING (model_name, bar_date)
"""
