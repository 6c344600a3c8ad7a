"""DuckDB SQL equivalents of the feed quality reports."""

from closebell.plans.common_sql import (
    BAR_VALUES,
    BROKER_BARS,
    FEATURES,
    IN_BOUNDS,
    READINGS,
    VENDOR_BARS,
    select_zero_filled,
    indicator_ctes,
)

FETCHES = f"""
    fetch_ends AS (
        SELECT symbol, fetched_at, bar_date, {select_zero_filled(*BAR_VALUES)} FROM dated_bars
        QUALIFY row_number() OVER (PARTITION BY symbol, fetched_at ORDER BY bar_date DESC) = 1),
    fetches AS (
        SELECT *, coalesce({IN_BOUNDS}, false) AS accepted
        FROM (SELECT DISTINCT symbol, fetched_at FROM vendor_bars) LEFT JOIN fetch_ends USING (symbol, fetched_at))"""

QUALITY_GATE_VERDICTS = f"""
WITH {FEATURES}
SELECT symbol, bar_date, {IN_BOUNDS} AS in_bounds,
    CASE 0 WHEN open_px THEN 'open_px' WHEN high_px THEN 'high_px' WHEN low_px THEN 'low_px'
           WHEN close_px THEN 'close_px' END AS zero_column,
    in_bounds AND zero_column IS NULL AS accepted,
    zero_column IS NULL AS accepted_without_bounds,
    CASE WHEN zero_column IS NOT NULL THEN 'zero_price' WHEN NOT in_bounds THEN 'out_of_bounds' END AS reason
FROM newest
"""

DATE_FORMAT_CHECK = """
WITH days AS (
        SELECT symbol, 'bars' AS feed, day_text FROM vendor_bars
        UNION ALL SELECT symbol, 'indicators', day_text FROM vendor_indicators),
    checked AS (
        SELECT *, length(day_text) = 10 AND CAST(TRY_CAST(day_text AS DATE) AS VARCHAR) = day_text AS good FROM days)
SELECT symbol, feed, count(*) AS n_rows, count(*) FILTER (WHERE good IS NOT TRUE) AS bad_rows,
    min(day_text) FILTER (WHERE good IS NOT TRUE) AS first_bad_text, bad_rows > 0 AS warned
FROM checked GROUP BY symbol, feed
"""

LAST_ACCEPTED_FETCH = f"""
WITH {VENDOR_BARS}, {FETCHES}
SELECT symbol, count(*) AS fetches, count(*) FILTER (WHERE NOT accepted) AS rejected,
    max(fetched_at) FILTER (WHERE accepted) AS published_at,
    last(bar_date ORDER BY fetched_at) FILTER (WHERE accepted) AS published_through,
    CASE WHEN published_at IS NULL THEN 'never_published' WHEN published_at = max(fetched_at) THEN 'current'
         ELSE 'stale' END AS status
FROM fetches GROUP BY symbol
"""

SERIES_SUFFICIENCY = f"""
WITH {VENDOR_BARS}, needed AS (SELECT symbol, count(*) AS models FROM saved_models GROUP BY symbol)
SELECT symbol, coalesce(any_value(company), 'Company') AS company, models, count(bar_date) AS n_bars,
    min(bar_date) AS first_date, max(bar_date) AS latest_date,
    CAST((SELECT max(bar_date) FROM bars) - latest_date AS INT) AS days_behind,
    CASE n_bars WHEN 0 THEN 'empty' WHEN 1 THEN 'too_short' ELSE 'ok' END AS status
FROM needed LEFT JOIN symbol_directory USING (symbol) LEFT JOIN bars USING (symbol)
GROUP BY symbol, models
"""

INDICATOR_FEED_COVERAGE = f"""
WITH {VENDOR_BARS}, {READINGS},
    wanted AS (SELECT symbol, bar_date, unnest(['RSI', 'SMA', 'EMA', 'DEMA']) AS series_name FROM bars),
    found AS (
        SELECT *, min(bar_date) FILTER (WHERE reading IS NOT NULL) OVER (PARTITION BY symbol, series_name) AS since
        FROM wanted LEFT JOIN readings USING (symbol, series_name, bar_date)),
    strays AS (
        SELECT symbol, series_name, count(*) AS n FROM readings ANTI JOIN bars USING (symbol, bar_date) GROUP BY ALL)
SELECT symbol, series_name, count(*) AS n_bars, count(reading) AS covered,
    count(*) FILTER (WHERE since IS NULL OR bar_date < since) AS warm_up, n_bars - covered - warm_up AS gaps,
    coalesce(any_value(n), 0) AS orphans, any_value(since) AS first_covered
FROM found LEFT JOIN strays USING (symbol, series_name) GROUP BY symbol, series_name
"""

FEED_RECONCILIATION = f"""
WITH {VENDOR_BARS}, {BROKER_BARS},
    days AS (
        SELECT symbol, bar_date, fetched_at IS NOT NULL AS in_vendor, deliveries IS NOT NULL AS in_broker,
            CASE WHEN bars.close_px > 0 THEN abs(broker.close_px - bars.close_px) / bars.close_px END AS gap
        FROM bars FULL JOIN broker USING (symbol, bar_date))
SELECT symbol, count(*) FILTER (WHERE in_vendor AND in_broker) AS both_days,
    count(*) FILTER (WHERE NOT in_broker) AS vendor_only, count(*) FILTER (WHERE NOT in_vendor) AS broker_only,
    count(gap) AS compared, avg(gap) AS mean_gap, max(gap) AS max_gap,
    first(bar_date ORDER BY gap DESC, bar_date) FILTER (WHERE gap IS NOT NULL) AS worst_date
FROM days GROUP BY symbol
"""

VENDOR_INDICATOR_AUDIT = f"""
WITH {VENDOR_BARS}, {READINGS}, {indicator_ctes("bars")},
    both_values AS (
        SELECT symbol, series_name, reading, CASE series_name WHEN 'SMA' THEN sma WHEN 'EMA' THEN ema_seeded END AS own
        FROM computed JOIN readings USING (symbol, bar_date))
SELECT symbol, series_name, count(*) AS compared, avg(abs(reading - own) / own) AS mean_gap,
    max(abs(reading - own) / own) AS max_gap
FROM both_values WHERE own > 0 AND reading IS NOT NULL GROUP BY ALL
"""
