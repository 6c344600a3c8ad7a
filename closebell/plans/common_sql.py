"""SQL fragments shared by the DuckDB reference queries. Each landed table is exposed as a view of the same name."""

PRICES = ("open_px", "high_px", "low_px", "close_px")
BAR_VALUES = (*PRICES, "volume")
INDICATORS = ("rsi", "sma", "ema", "dema")
LOG_KEY = "team, model_name, symbol"
DATE_WINDOW = "PARTITION BY symbol ORDER BY bar_date"
CUTOFF = "DATE '2023-12-31'"


def select_finite(*columns: str) -> str:
    """Build a select list that replaces NaN and infinite values with null."""
    return ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in columns
    )


def select_zero_filled(*columns: str) -> str:
    """Build a select list that replaces null, NaN and infinite values with 0."""
    return ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} ELSE 0 END AS {name}"
        for name in columns
    )


def parse_iso_date(text: str) -> str:
    """Build an expression that parses a strict yyyy-MM-dd string as a date, or yields null."""
    return f"""CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} >= '0001'
                    THEN TRY_CAST({text} AS DATE) END"""


def exponential_smoothing(value: str, rate: str, warm_up: int) -> str:
    """Build a window expression for a per-stock EMA, seeded with the mean of the first ``warm_up`` values."""
    return f"""
        list_transform(
            [list({value}) FILTER (WHERE {value} IS NOT NULL) OVER ({DATE_WINDOW})],
            lambda xs: CASE WHEN {value} IS NOT NULL AND len(xs) >= {warm_up} THEN list_reduce(
                list_prepend(list_avg(xs[1:{warm_up}]), xs[{warm_up + 1}:]),
                lambda level, x: level + {rate} * (x - level))
            END)[1]"""


def indicator_ctes(bars: str) -> str:
    """Build a chain of CTEs ending in ``computed``, which adds every close-based indicator to ``bars``."""
    last_10 = f"({DATE_WINDOW} ROWS 9 PRECEDING)"
    last_14 = f"({DATE_WINDOW} ROWS 13 PRECEDING)"
    return f"""
        first_pass AS (
            SELECT *,
                CASE WHEN count(close_px) OVER {last_10} = 10 THEN avg(close_px) OVER {last_10} END AS sma,
                list(close_px) OVER {last_14} AS recent,
                {exponential_smoothing("close_px", "2 / 11", 1)} AS ema,
                {exponential_smoothing("close_px", "2 / 11", 10)} AS ema_seeded,
                close_px - lag(close_px IGNORE NULLS) OVER ({DATE_WINDOW}) AS change
            FROM {bars}),
        second_pass AS (
            SELECT *,
                2 * ema - {exponential_smoothing("ema", "2 / 11", 1)} AS dema,
                2 * ema_seeded - {exponential_smoothing("ema_seeded", "2 / 11", 10)} AS dema_seeded,
                {exponential_smoothing("(abs(change) + change) / 2", "1 / 14", 14)} AS gain,
                {exponential_smoothing("(abs(change) - change) / 2", "1 / 14", 14)} AS loss
            FROM first_pass),
        computed AS (
            SELECT *,
                100 * gain / nullif(gain + loss, 0) AS rsi,
                CASE WHEN list_count(recent) = 14
                     THEN len(list_filter(range(2, 15), lambda i: recent[i] > recent[i - 1])) / 14 END AS up_ratio
            FROM second_pass)"""


IN_BOUNDS = " AND ".join(f"{name} BETWEEN 1 AND 5000" for name in PRICES)
IS_LATEST = "row_number() OVER (PARTITION BY symbol ORDER BY bar_date DESC) = 1"
UTC_DAY = "CAST(bar_ts AT TIME ZONE 'UTC' AS DATE)"

DAY_LABELS = """
    close_px - open_px AS diff,
    CASE WHEN close_px - open_px > 0 THEN 'up' ELSE 'down' END AS direction,
    CASE WHEN close_px - open_px > 0 THEN 'buy' ELSE 'sell' END AS recommendation"""

VENDOR_BARS = f"""
    dated_bars AS (
        SELECT symbol, {parse_iso_date("day_text")} AS bar_date, {select_finite(*BAR_VALUES)}, fetched_at
        FROM vendor_bars WHERE bar_date IS NOT NULL),
    bars AS (
        SELECT * FROM dated_bars
        QUALIFY row_number() OVER (PARTITION BY symbol, bar_date ORDER BY fetched_at DESC) = 1)"""

READINGS = f"""
    dated_readings AS (
        SELECT symbol, series_name, {parse_iso_date("day_text")} AS bar_date, {select_finite("reading")}, fetched_at
        FROM vendor_indicators WHERE bar_date IS NOT NULL),
    readings AS (
        SELECT * FROM dated_readings
        QUALIFY row_number() OVER (PARTITION BY symbol, series_name, bar_date ORDER BY fetched_at DESC) = 1)"""

JOIN_READINGS = " ".join(
    f"""LEFT JOIN (SELECT symbol, bar_date, reading AS {name} FROM readings WHERE series_name = '{name.upper()}')
        USING (symbol, bar_date)"""
    for name in INDICATORS
)

FEATURES = f"""
    {VENDOR_BARS}, {READINGS},
    filled AS (
        SELECT symbol, bar_date, {select_zero_filled(*BAR_VALUES, *INDICATORS)}, lead(bars.close_px) OVER ({DATE_WINDOW}) AS label
        FROM bars {JOIN_READINGS}),
    features AS (SELECT *, {DAY_LABELS}, lead(close_px) OVER ({DATE_WINDOW}) AS next_close FROM filled),
    newest AS (SELECT *, {IN_BOUNDS} AS accepted FROM features QUALIFY {IS_LATEST})"""

EXAMPLES = f"""
    {FEATURES},
    numbered AS (
        SELECT *, row_number() OVER ({DATE_WINDOW}) AS place,
            count(*) FILTER (WHERE bar_date <= {CUTOFF}) OVER (PARTITION BY symbol) AS n
        FROM features WHERE label IS NOT NULL),
    examples AS (
        SELECT *, CASE WHEN place <= 70 * n // 100 THEN 'training' WHEN place <= 85 * n // 100 THEN 'validation'
                       WHEN place <= n THEN 'test' ELSE 'holdout' END AS phase
        FROM numbered)"""

BROKER_BARS = f"""
    broker AS (
        SELECT symbol, {UTC_DAY} AS bar_date, {select_finite(*PRICES)}, volume, trade_count, {select_finite("vwap")},
            count(*) OVER (PARTITION BY symbol, bar_date) AS deliveries
        FROM broker_bars
        QUALIFY row_number() OVER (PARTITION BY symbol, bar_date ORDER BY bar_ts DESC, received_at DESC) = 1)"""

LOG_DAYS = f"""
    log_days AS (
        SELECT entry_id, {LOG_KEY}, bar_date, {select_finite(*BAR_VALUES, *INDICATORS, "prediction")}, predicted_action
        FROM prediction_log
        QUALIFY row_number() OVER (PARTITION BY {LOG_KEY}, bar_date ORDER BY entry_id DESC) = 1)"""
