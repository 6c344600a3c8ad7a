"""DuckDB SQL equivalents of the ingest jobs."""

from closebell.plans.common_sql import (
    BROKER_BARS,
    DATE_WINDOW,
    CUTOFF,
    DAY_LABELS,
    FEATURES,
    UTC_DAY,
    VENDOR_BARS,
    indicator_ctes,
)

PUBLISH_VENDOR_FEATURES = f"""
WITH {FEATURES}
SELECT symbol, coalesce(company, 'Company') AS company, features.* EXCLUDE (symbol, label)
FROM features LEFT JOIN symbol_directory USING (symbol)
WHERE symbol IN (SELECT symbol FROM newest WHERE accepted)
"""

EXTRACT_TRAINING_HISTORY = f"""
WITH {FEATURES}
SELECT symbol, 'data_' || coalesce(company, 'Company') || '.csv' AS file_name, features.* EXCLUDE (symbol, label),
    symbol NOT IN (SELECT symbol FROM newest WHERE accepted) AS warned
FROM features LEFT JOIN symbol_directory USING (symbol)
WHERE bar_date <= {CUTOFF}
"""

EXTRACT_BROKER_FEATURES = f"""
WITH {BROKER_BARS},
    kept AS (SELECT * FROM broker WHERE bar_date BETWEEN DATE '2023-01-01' AND DATE '2024-08-16'),
    {indicator_ctes("kept")}
SELECT symbol, bar_date, open_px, high_px, low_px, close_px, volume, trade_count, vwap, up_ratio, sma, ema, dema,
    {DAY_LABELS}, lead(close_px) OVER ({DATE_WINDOW}) AS next_close
FROM computed
"""

UNIFY_BAR_FEEDS = f"""
WITH {VENDOR_BARS}, {BROKER_BARS}
SELECT 'broker' AS feed, * FROM broker
UNION ALL
SELECT 'vendor', symbol, bar_date, open_px, high_px, low_px, close_px, TRY_CAST(trunc(volume) AS BIGINT), NULL, NULL, n
FROM bars JOIN (SELECT symbol, bar_date, count(*) AS n FROM dated_bars GROUP BY ALL) USING (symbol, bar_date)
"""

UPSERT_VENDOR_BARS = f"""
WITH {VENDOR_BARS},
    changes AS (
        SELECT *, [open_px, high_px, low_px, close_px, volume] AS bar,
            row_number() OVER same_day > 1 AND bar IS DISTINCT FROM lag(bar) OVER same_day AS corrected
        FROM (SELECT DISTINCT * FROM dated_bars)
        WINDOW same_day AS (PARTITION BY symbol, bar_date ORDER BY fetched_at)),
    counts AS (
        SELECT symbol, bar_date, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
            count(*) AS versions, count(*) FILTER (WHERE corrected) AS corrections
        FROM changes GROUP BY ALL)
SELECT * EXCLUDE (fetched_at) FROM bars JOIN counts USING (symbol, bar_date)
"""

BACKFILL_WINDOWS = f"""
WITH RECURSIVE
    days AS (SELECT symbol, {UTC_DAY} AS bar_date FROM broker_bars),
    starts AS (
        SELECT symbol, 1 AS window_no, min(bar_date) AS start_date, max(bar_date) AS latest FROM days GROUP BY symbol
        UNION ALL
        SELECT symbol, window_no + 1, start_date + 1001, latest FROM starts WHERE start_date + 1001 <= latest)
SELECT starts.symbol, window_no, start_date, least(start_date + 1000, latest) AS end_date,
    count(bar_date) AS deliveries, count(DISTINCT bar_date) AS bar_days
FROM starts LEFT JOIN days ON days.symbol = starts.symbol AND bar_date BETWEEN start_date AND start_date + 1000
GROUP BY ALL
"""
