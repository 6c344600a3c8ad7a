"""DuckDB SQL equivalents of the file import and export results."""

from closebell.plans.common_sql import BAR_VALUES, INDICATORS, LOG_DAYS, parse_iso_date

_NUMBER_HEADERS = {
    "open_px": "Eroeffnung",
    "high_px": "Tageshoch",
    "low_px": "Tagestief",
    "close_px": "Schluss",
    "volume": "Umsatz",
    "trade_count": "Handelsanzahl",
    "vwap": "VWAP",
    "rsi": "RSI",
    "sma": "SMA",
    "ema": "EMA",
    "dema": "DEMA",
    "diff": "Differenz",
}


def _cell_by_header(*headers: str) -> str:
    positions = ", ".join(f"list_position(header, '{name}')" for name in headers)
    return f"cells[coalesce({positions})]"


def _number_by_header(*headers: str) -> str:
    return parse_decimal(_cell_by_header(*headers))


def parse_decimal(cell: str) -> str:
    """Return a SQL expression that parses a cell as a finite decimal number, or yields NULL."""
    return f"""CASE WHEN regexp_full_match({cell}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                    AND isfinite(TRY_CAST({cell} AS DOUBLE)) THEN CAST({cell} AS DOUBLE) END"""


DATA_LINES = r"""
    texts AS (SELECT object_key, regexp_split_to_array(body, '\r?\n') AS lines FROM csv_files),
    all_lines AS (
        SELECT object_key, string_split(lines[1], ',') AS header, unnest(lines) AS line,
            CAST(generate_subscripts(lines, 1) AS INT) AS line_no
        FROM texts),
    data_lines AS (
        SELECT *, string_split(line, ',') AS cells FROM all_lines
        WHERE line != '' AND cells != header AND len(cells) = len(header))"""

_LOG_FILES = """
    names AS (
        SELECT object_key, string_split(object_key, '/')[-1] AS base_name FROM csv_files
        WHERE starts_with(object_key, 'predictions/')),
    tokenized AS (
        SELECT object_key, string_split(base_name[:-5], '_') AS tokens FROM names
        WHERE starts_with(base_name, 'Predictions_') AND ends_with(base_name, '.csv')),
    log_files AS (
        SELECT object_key, tokens, coalesce(symbol, 'UNKNOWN') AS symbol,
            lower(tokens[-1]) IN (SELECT lower(team) FROM broker_accounts) AS ends_in_team
        FROM tokenized LEFT JOIN symbol_directory ON company = tokens[2])"""

_FORECAST = f"""
    {_number_by_header("Schluss_predictions")} AS prediction,
    CASE WHEN prediction IS NULL THEN
        CASE {_cell_by_header("Schluss_predictions")} WHEN 'kaufen' THEN 'buy' WHEN 'verkaufen' THEN 'sell' WHEN '' THEN NULL
             ELSE {_cell_by_header("Schluss_predictions")} END
    END AS predicted_action"""

IMPORT_FEATURE_FILES = f"""
WITH {DATA_LINES}
SELECT object_key, line_no, coalesce(by_company.symbol, by_symbol.symbol, 'UNKNOWN') AS symbol,
    {parse_iso_date(_cell_by_header("Datum"))} AS bar_date,
    {", ".join(f"{_number_by_header(header)} AS {name}" for name, header in _NUMBER_HEADERS.items())},
    CASE {_cell_by_header("Status")} WHEN 'gestiegen' THEN 'up' WHEN 'gefallen' THEN 'down' END AS direction,
    CASE {_cell_by_header("Empfehlung")} WHEN 'kaufen' THEN 'buy' WHEN 'verkaufen' THEN 'sell' END AS recommendation,
    {_number_by_header("Schluss naechster Tag", "Schlusskurs naechster Tag", "Schlusskurs nächster Tag")} AS next_close
FROM data_lines
    LEFT JOIN symbol_directory by_company ON object_key = 'data/data_' || by_company.company || '.csv'
    LEFT JOIN symbol_directory by_symbol ON object_key = 'data/data_' || by_symbol.symbol || '.csv'
WHERE starts_with(object_key, 'data/data_') AND ends_with(object_key, '.csv')
"""

IMPORT_PREDICTION_FILES = f"""
WITH {DATA_LINES}, {_LOG_FILES}
SELECT object_key, {parse_iso_date(_cell_by_header("Datum"))} AS bar_date,
    CASE WHEN ends_in_team AND len(tokens) >= 3 THEN lower(tokens[-1]) END AS team,
    coalesce(array_to_string(CASE WHEN team IS NULL THEN tokens[3:] ELSE tokens[3:-2] END, '_'), '') AS model_name,
    symbol, {_number_by_header("Schluss")} AS close_px, {_FORECAST}
FROM log_files JOIN data_lines USING (object_key) WHERE bar_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY object_key, bar_date ORDER BY line_no DESC) = 1
"""

MONITOR_PREDICTION_FILES = f"""
WITH shifted AS (
        SELECT *, lag(prediction) OVER (PARTITION BY object_key ORDER BY bar_date) - close_px AS error,
            CASE WHEN error IS NOT NULL THEN close_px END AS target
        FROM ({IMPORT_PREDICTION_FILES}))
SELECT object_key, team, model_name, symbol, max(bar_date) AS last_date, count(*) - 1 AS aligned_rows,
    count(error) AS pairs, avg(error) AS mean_error, avg(abs(error)) AS mae, avg(error ** 2) AS mse, sqrt(mse) AS rmse,
    avg(100 * abs(error) / nullif(abs(target), 0)) AS mape,
    CASE WHEN min(target) < max(target) THEN 1 - mse / var_pop(target) END AS r2
FROM shifted GROUP BY object_key, team, model_name, symbol HAVING count(*) >= 2
"""

EXPORT_PREDICTION_FILES = rf"""
WITH {LOG_DAYS},
    written AS (
        SELECT * EXCLUDE (prediction, predicted_action),
            coalesce(prediction, {parse_decimal("predicted_action")}) AS number,
            CASE WHEN regexp_full_match(predicted_action, '[^,\r\n]+') THEN predicted_action END AS action,
            format('predictions/Predictions_{{}}_{{}}_{{}}.csv', coalesce(company, symbol), model_name, team)
                AS object_key
        FROM log_days LEFT JOIN symbol_directory USING (symbol))
SELECT object_key, CAST(1 + row_number() OVER (PARTITION BY object_key ORDER BY bar_date, entry_id) AS INT) AS line_no,
    bar_date, {", ".join([*BAR_VALUES, *INDICATORS])}, number AS prediction,
    CASE WHEN number IS NULL THEN action END AS predicted_action
FROM written
"""

TRADE_PREP_JOB = f"""
WITH {DATA_LINES}, {_LOG_FILES}
SELECT object_key, lower(tokens[-1]) AS team, symbol, {_FORECAST}
FROM log_files JOIN data_lines USING (object_key)
WHERE ends_in_team AND list_contains(header, 'Schluss_predictions')
QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY line_no DESC) = 1
"""

TEAM_LOG_FILES = f"""
WITH {_LOG_FILES},
    offered AS (SELECT unnest(['red', 'blue']) AS team, *, string_split(base_name, '_')[2] AS company FROM names)
SELECT team, object_key, base_name, company, coalesce(symbol, 'UNKNOWN') AS symbol,
    ends_with(lower(base_name), '_' || team || '.csv') AS exact_match
FROM offered LEFT JOIN symbol_directory USING (company) WHERE contains(lower(base_name), team)
"""
