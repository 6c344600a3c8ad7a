"""DuckDB SQL equivalents of the monitoring jobs."""

from closebell.plans.common_sql import (
    BAR_VALUES,
    INDICATORS,
    LOG_KEY,
    LOG_DAYS,
    select_finite,
)

_NUMERIC_COLUMNS = (
    "open_px",
    "high_px",
    "low_px",
    "target",
    "volume",
    *INDICATORS,
    "prediction",
)
_STORED_COLUMNS = (
    "bar_date",
    *BAR_VALUES,
    *INDICATORS,
    "prediction",
    "predicted_action",
)

ALIGNED = f"""
    {LOG_DAYS},
    shifted AS (
        SELECT * REPLACE (lag(prediction) OVER history AS prediction), close_px AS target,
            lag(bar_date) OVER history AS predicted_on, lag(predicted_action) OVER history AS previous_action,
            CASE WHEN close_px > open_px THEN 'up' ELSE 'down' END AS direction
        FROM log_days WINDOW history AS (PARTITION BY {LOG_KEY} ORDER BY bar_date)
        QUALIFY row_number() OVER history > 1),
    aligned AS (
        SELECT *, prediction - target AS error, count(*) OVER (PARTITION BY {LOG_KEY}) AS n,
            row_number() OVER (PARTITION BY {LOG_KEY} ORDER BY bar_date) <= n // 2 AS early
        FROM shifted),
    pairs AS (SELECT * FROM aligned WHERE error IS NOT NULL)"""

_CELLS = f"""
    cells AS (
        SELECT {LOG_KEY}, bar_date, n, early, unnest({list(_NUMERIC_COLUMNS)}) AS column_name,
            unnest(range({len(_NUMERIC_COLUMNS)})) AS column_no, unnest([{", ".join(_NUMERIC_COLUMNS)}]) AS x
        FROM aligned)"""

_MODES = f"""
    modes AS (
        SELECT {LOG_KEY}, column_name, x AS most_common, count(*) AS most_common_rows
        FROM cells WHERE x IS NOT NULL GROUP BY {LOG_KEY}, column_name, x
        QUALIFY row_number() OVER (PARTITION BY {LOG_KEY}, column_name ORDER BY count(*) DESC, x) = 1)"""

_KS_TESTS = f"""
    shares AS (
        SELECT *,
            count(x) FILTER (WHERE early) OVER up_to / nullif(count(x) FILTER (WHERE early) OVER whole, 0)
            - count(x) FILTER (WHERE NOT early) OVER up_to / nullif(count(x) FILTER (WHERE NOT early) OVER whole, 0)
            AS gap
        FROM cells WHERE n >= 2
        WINDOW whole AS (PARTITION BY {LOG_KEY}, column_name), up_to AS (PARTITION BY {LOG_KEY}, column_name ORDER BY x)),
    tests AS (
        SELECT {LOG_KEY}, column_name, count(x) FILTER (WHERE early) AS n_baseline,
            count(x) FILTER (WHERE NOT early) AS n_current, avg(x) FILTER (WHERE early) AS baseline_mean,
            avg(x) FILTER (WHERE NOT early) AS current_mean, max(abs(gap)) AS ks,
            ks > 1.358 * sqrt((n_baseline + n_current) / nullif(n_baseline * n_current, 0)) AS drifted
        FROM shares GROUP BY {LOG_KEY}, column_name)"""

MONITORING_REPORT_JOB = f"""
WITH {ALIGNED},
    centered AS (SELECT *, target - avg(target) OVER (PARTITION BY {LOG_KEY}) AS deviation FROM pairs),
    metrics AS (
        SELECT {LOG_KEY}, count(*) AS pairs, avg(error) AS mean_error, avg(abs(error)) AS mae, avg(error ** 2) AS mse,
            sqrt(mse) AS rmse, max(abs(error)) AS max_abs_error, stddev_samp(error) AS error_std,
            avg(100 * abs(error) / abs(target)) FILTER (WHERE target != 0) AS mape,
            CASE WHEN count(DISTINCT target) > 1 THEN 1 - sum(error ** 2) / sum(deviation ** 2) END AS r2
        FROM centered GROUP BY {LOG_KEY})
SELECT * REPLACE (coalesce(pairs, 0) AS pairs)
FROM (SELECT {LOG_KEY}, count(*) AS aligned_rows FROM aligned GROUP BY ALL) LEFT JOIN metrics USING ({LOG_KEY})
"""

ERROR_SERIES = f"""
WITH {ALIGNED}
SELECT {LOG_KEY}, bar_date, predicted_on, target, prediction, error, avg(abs(error)) OVER so_far AS running_mae,
    avg(error ** 2) OVER so_far AS running_mse
FROM aligned WINDOW so_far AS (PARTITION BY {LOG_KEY} ORDER BY bar_date)
"""

ERROR_HISTOGRAM = f"""
WITH {ALIGNED}, ranges AS (SELECT {LOG_KEY}, min(error) AS lo, max(error) AS hi FROM pairs GROUP BY ALL),
    binned AS (
        SELECT *,
            CAST(CASE WHEN hi = lo THEN 0 ELSE least(9, floor(10 * (error - lo) / (hi - lo))) END AS INT) AS bin_no
        FROM pairs JOIN ranges USING ({LOG_KEY}))
SELECT {LOG_KEY}, bin_no, lo + bin_no * (hi - lo) / 10 AS bin_low, (hi - lo) / 10 AS bin_width, count(*) AS pairs
FROM binned GROUP BY ALL
"""

ERROR_TAILS = f"""
WITH {ALIGNED},
    ranked AS (
        SELECT {LOG_KEY}, error, row_number() OVER (PARTITION BY {LOG_KEY} ORDER BY error) AS place,
            count(*) OVER (PARTITION BY {LOG_KEY}) AS total, ceil(total / 20) AS k
        FROM pairs)
SELECT {LOG_KEY}, count(*) AS pairs, quantile_cont(error, 0.05) AS q05, quantile_cont(error, 0.5) AS q50,
    quantile_cont(error, 0.95) AS q95, avg(error) FILTER (WHERE place <= k) AS low_mean,
    avg(error) FILTER (WHERE place > k AND place <= total - k) AS middle_mean,
    avg(error) FILTER (WHERE place > total - k) AS high_mean
FROM ranked GROUP BY ALL
"""

TEAM_LEADERBOARD = f"""
WITH {ALIGNED},
    teams AS (
        SELECT symbol, lower(team) AS team, count(DISTINCT (pairs.team, model_name)) AS logs, count(*) AS pairs,
            avg(abs(error)) AS mae, avg(100 * abs(error) / abs(target)) AS mape
        FROM pairs WHERE target != 0 AND symbol != 'UNKNOWN' GROUP BY 1, 2)
SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY round(mape, 6), pairs DESC, team) AS INT) AS place
FROM teams
"""

ACTION_CONFUSION = f"""
WITH {ALIGNED},
    counts AS (
        SELECT {LOG_KEY},
            CASE WHEN previous_action IN ('buy', 'sell', 'hold') THEN previous_action ELSE 'other' END AS predicted,
            CASE direction WHEN 'up' THEN 'buy' ELSE 'sell' END AS actual, count(*) AS pairs
        FROM aligned WHERE previous_action IS NOT NULL GROUP BY ALL)
SELECT *, pairs / sum(pairs) OVER (PARTITION BY {LOG_KEY}) AS share FROM counts
"""

LOG_DATASET_SUMMARY = f"""
WITH stored AS (SELECT {LOG_KEY}, bar_date, {select_finite(*_STORED_COLUMNS[1:-1])}, predicted_action FROM prediction_log),
    logs AS (
        SELECT {LOG_KEY}, count(*) AS n_rows, {" + ".join(f"count({name})" for name in _STORED_COLUMNS)} AS filled_cells,
            count(DISTINCT ({", ".join(_STORED_COLUMNS)})) AS distinct_rows, min(bar_date) AS first_date,
            [{", ".join(f"count(DISTINCT {name})" for name in _STORED_COLUMNS)}] AS distinct_values, max(bar_date) AS last_date
        FROM stored GROUP BY ALL)
SELECT {LOG_KEY}, n_rows, 12 * n_rows - filled_cells AS missing_cells, n_rows - distinct_rows AS duplicate_rows,
    n_rows - distinct_values[1] AS repeated_dates,
    CAST(len(list_filter(distinct_values, lambda n: n = 0)) AS INT) AS empty_columns,
    CAST(len(list_filter(distinct_values, lambda n: n = 1)) AS INT) AS constant_columns, first_date, last_date
FROM logs
"""

NUMERIC_COLUMN_PROFILE = f"""
WITH {ALIGNED}, {_CELLS}, {_MODES}
SELECT {LOG_KEY}, column_name, count(x) AS n_values, count(*) - count(x) AS n_missing, count(DISTINCT x) AS n_distinct,
    most_common, min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value,
    CASE WHEN count(x) > 1 AND min(x) = max(x) THEN 0 ELSE stddev_samp(x) END AS std_value,
    quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75
FROM cells LEFT JOIN modes USING ({LOG_KEY}, column_name) GROUP BY ALL
"""

CATEGORY_COLUMN_PROFILE = f"""
WITH {ALIGNED},
    cells AS (
        SELECT {LOG_KEY}, unnest(['bar_date', 'direction', 'predicted_action']) AS column_name,
            unnest([CAST(bar_date AS VARCHAR), direction, predicted_action]) AS x
        FROM aligned),
    {_MODES}
SELECT {LOG_KEY}, column_name, count(x) AS n_values, count(*) - count(x) AS n_missing, count(DISTINCT x) AS n_distinct,
    most_common, coalesce(most_common_rows, 0) AS most_common_rows, min(x) AS min_value, max(x) AS max_value
FROM cells LEFT JOIN modes USING ({LOG_KEY}, column_name) GROUP BY ALL
"""

COLUMN_CORRELATIONS = f"""
WITH {ALIGNED}, {_CELLS}
SELECT {LOG_KEY}, a.column_name AS column_a, b.column_name AS column_b, count(a.x + b.x) AS n_rows,
    CASE WHEN count(DISTINCT a.x + 0 * b.x) < 2 OR count(DISTINCT b.x + 0 * a.x) < 2 THEN NULL
         WHEN abs(corr(a.x, b.x)) <= 1e-9 THEN 0 ELSE corr(a.x, b.x) END AS pearson
FROM cells a JOIN cells b USING ({LOG_KEY}, bar_date) WHERE a.column_no < b.column_no GROUP BY ALL
"""

DATA_DRIFT = f"""
WITH {ALIGNED}, {_CELLS}, {_KS_TESTS}
SELECT * EXCLUDE (baseline_mean, current_mean) FROM tests WHERE column_name NOT IN ('target', 'prediction')
"""

TARGET_DRIFT = f"""
WITH {ALIGNED}, {_CELLS}, {_KS_TESTS}
SELECT * FROM tests WHERE column_name IN ('target', 'prediction')
"""

CATEGORY_DRIFT = f"""
WITH {ALIGNED},
    cells AS (
        SELECT {LOG_KEY}, early, 'direction' AS column_name, direction AS x FROM aligned
        UNION ALL
        SELECT {LOG_KEY}, early, 'predicted_action',
            CASE WHEN predicted_action IN ('buy', 'sell', 'hold') THEN predicted_action ELSE 'other' END
        FROM aligned WHERE predicted_action IS NOT NULL),
    observed AS (
        SELECT {LOG_KEY}, column_name, x, count(*) FILTER (WHERE early) AS a, count(*) FILTER (WHERE NOT early) AS b
        FROM cells GROUP BY ALL),
    expected AS (
        SELECT *, CAST(sum(a) OVER whole AS BIGINT) AS n_baseline, CAST(sum(b) OVER whole AS BIGINT) AS n_current,
            (a + b) * n_baseline / (n_baseline + n_current) AS ea, (a + b) * n_current / (n_baseline + n_current) AS eb
        FROM observed WINDOW whole AS (PARTITION BY {LOG_KEY}, column_name))
SELECT {LOG_KEY}, column_name, n_baseline, n_current, sum((a - ea) ** 2 / ea + (b - eb) ** 2 / eb) AS chi_square,
    CAST(count(*) - 1 AS INT) AS dof, dof > 0 AND chi_square > [3.841, 5.991, 7.815][dof] AS drifted
FROM expected WHERE n_baseline > 0 AND n_current > 0 GROUP BY {LOG_KEY}, column_name, n_baseline, n_current
"""

RETRAINING_CANDIDATES = f"""
WITH {ALIGNED}, {_CELLS}, {_KS_TESTS},
    errors AS (
        SELECT {LOG_KEY}, avg(abs(error)) FILTER (WHERE early) AS baseline_mae,
            avg(abs(error)) FILTER (WHERE NOT early) AS current_mae,
            (current_mae > baseline_mae + 0.000001) IS TRUE AS error_grew
        FROM aligned GROUP BY {LOG_KEY}),
    inputs AS (
        SELECT {LOG_KEY}, CAST(count(ks) AS INT) AS tested, CAST(count(*) FILTER (WHERE drifted) AS INT) AS drifted
        FROM tests WHERE column_name NOT IN ('target', 'prediction') GROUP BY ALL)
SELECT *, drifted / nullif(tested, 0) AS drift_share FROM errors JOIN inputs USING ({LOG_KEY})
WHERE error_grew OR drift_share >= 0.5
"""
