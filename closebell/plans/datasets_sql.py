"""DuckDB SQL equivalents of the training datasets."""

from closebell.plans.common_sql import DATE_WINDOW, CUTOFF, EXAMPLES, VENDOR_BARS

_INPUT_COLUMNS = (
    "open_px",
    "high_px",
    "low_px",
    "volume",
    "rsi",
    "sma",
    "ema",
    "dema",
    "close_px",
    "diff",
)

_SCALING = f"""
    cells AS (UNPIVOT examples ON {", ".join(_INPUT_COLUMNS)} INTO NAME feature VALUE x),
    scaling AS (
        SELECT symbol, feature, count(*) AS n_rows, avg(x) AS center,
            CASE WHEN count(DISTINCT x) = 1 THEN 0 ELSE stddev_samp(x) END AS spread
        FROM cells WHERE phase = 'training' GROUP BY ALL)"""

SERIES_PREVIEW = f"""
WITH {VENDOR_BARS}
SELECT symbol, CASE WHEN bar_date <= {CUTOFF} THEN 'training' ELSE 'holdout' END AS period,
    CAST(row_number() OVER (PARTITION BY symbol, period ORDER BY bar_date) AS INT) AS row_no,
    bar_date, open_px, high_px, low_px, close_px, volume
FROM bars QUALIFY row_no <= 5
"""

CHRONOLOGICAL_SPLIT = f"""
WITH {EXAMPLES}, next_days AS (SELECT symbol, bar_date, lead(bar_date) OVER ({DATE_WINDOW}) AS label_date FROM bars)
SELECT symbol, bar_date, phase, label, label_date, place IN (70 * n // 100, 85 * n // 100, n) AS label_crosses
FROM examples JOIN next_days USING (symbol, bar_date)
"""

INPUT_SCALING_STATISTICS = f"WITH {EXAMPLES}, {_SCALING} SELECT * FROM scaling"

MODEL_INPUT_VECTORS = f"""
WITH {EXAMPLES}, {_SCALING}
SELECT symbol, bar_date, phase,
    CAST([year(bar_date), month(bar_date), day(bar_date), isodow(bar_date) - 1, dayofyear(bar_date)] AS DOUBLE[])
    || list(CASE WHEN spread > 0 THEN (x - center) / spread ELSE 0 END ORDER BY list_position({list(_INPUT_COLUMNS)}, feature))
    AS features,
    label
FROM cells LEFT JOIN scaling USING (symbol, feature)
GROUP BY symbol, bar_date, phase, label
"""
