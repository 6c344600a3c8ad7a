"""DuckDB SQL for the final output of the indicator stream."""

from closebell.plans.common_sql import UTC_DAY, select_finite, indicator_ctes

STREAM_INDICATORS = f"""
WITH arrivals AS (
        SELECT *, (bar_date <= max(bar_date) OVER (
            PARTITION BY symbol ORDER BY received_at, bar_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )) IS TRUE AS late
        FROM (SELECT DISTINCT symbol, bar_ts, received_at, {UTC_DAY} AS bar_date, {select_finite("open_px", "close_px")}
              FROM broker_bars)),
    on_time AS (SELECT * FROM arrivals WHERE NOT late),
    {indicator_ctes("on_time")}
SELECT symbol, bar_ts, received_at, late, close_px, sma, ema, dema, rsi,
    CASE WHEN close_px > open_px THEN 'buy' ELSE 'sell' END AS recommendation
FROM computed
UNION ALL BY NAME
SELECT symbol, bar_ts, received_at, late, close_px FROM arrivals WHERE late
"""
