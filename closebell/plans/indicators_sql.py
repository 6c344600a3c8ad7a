"""DuckDB SQL equivalents of the indicator tables."""

from closebell.plans.common_sql import (
    BROKER_BARS,
    DATE_WINDOW,
    DAY_LABELS,
    IN_BOUNDS,
    IS_LATEST,
    VENDOR_BARS,
    select_zero_filled,
    indicator_ctes,
)

MOVING_AVERAGES = f"""
WITH {BROKER_BARS}, {indicator_ctes("broker")}
SELECT symbol, bar_date, close_px, sma, ema, dema, ema_seeded, dema_seeded FROM computed
"""

WILDER_RSI = f"""
WITH {BROKER_BARS}, {indicator_ctes("broker")}
SELECT symbol, bar_date, close_px, rsi, up_ratio FROM computed
"""

COMPUTED_PRODUCTION_FEATURES = f"""
WITH {VENDOR_BARS}, {indicator_ctes("bars")},
    filled AS (
        SELECT symbol, bar_date, {select_zero_filled("open_px", "close_px", "rsi", "sma")},
            coalesce(ema_seeded, 0) AS ema, coalesce(dema_seeded, 0) AS dema
        FROM computed)
SELECT *, {DAY_LABELS}, lead(close_px) OVER ({DATE_WINDOW}) AS next_close FROM filled
"""

LATEST_STOCK_OVERVIEW = f"""
WITH {BROKER_BARS}, {indicator_ctes("broker")}
SELECT symbol, coalesce(company, 'Company') AS company, bar_date, strftime(bar_date, '%d/%m/%Y') AS report_day,
    close_px, sma, CASE WHEN close_px > open_px THEN 'buy' ELSE 'sell' END AS recommendation,
    ({IN_BOUNDS}) IS NOT FALSE AS accepted
FROM computed LEFT JOIN symbol_directory USING (symbol)
QUALIFY {IS_LATEST}
"""
