"""DuckDB reference query for the column profiles of the typed CSV import."""

from closebell.plans.common_sql import parse_iso_date
from closebell.plans.file_imports_sql import DATA_LINES, parse_decimal

_TYPE = """
    CASE WHEN n_values = 0 THEN 'empty' WHEN n_bigints = n_values THEN 'bigint' WHEN n_doubles = n_values THEN 'double'
         WHEN n_dates = n_values THEN 'date' ELSE 'string' END"""

IMPORT_UNKNOWN_CSV_FILES = f"""
WITH {DATA_LINES},
    header_names AS (
        SELECT DISTINCT object_key, column_name, CAST(list_position(header, column_name) AS INT) AS column_no,
            CASE WHEN contains(object_key, '/') THEN split_part(object_key, '/', 1) ELSE '' END AS dataset
        FROM (SELECT object_key, header, unnest(header) AS column_name
              FROM all_lines WHERE line_no = 1 AND line != '')),
    cells AS (
        SELECT header_names.*, cells[column_no] AS cell,
            CASE WHEN cell NOT IN ('', 'n/a', 'N/A', 'NA', 'NaN', 'nan', 'NULL', 'null') THEN cell END AS given,
            {parse_decimal("given")} AS number
        FROM header_names LEFT JOIN data_lines USING (object_key)),
    per_file AS (
        SELECT object_key, column_name, dataset, column_no, count(given) AS n_values,
            count(cell) - count(given) AS n_missing,
            count(TRY_CAST(given AS BIGINT)) FILTER (WHERE regexp_full_match(given, '[+-]?[0-9]+')) AS n_bigints,
            count(number) AS n_doubles, count({parse_iso_date("given")}) AS n_dates,
            min(number) AS min_number, max(number) AS max_number, min(given) AS min_text, max(given) AS max_text
        FROM cells GROUP BY ALL),
    per_dataset AS (
        SELECT dataset, column_name, {_TYPE} AS merged_type, merged_type IN ('bigint', 'double') AS is_numeric
        FROM (SELECT dataset, column_name, sum(n_values) AS n_values, sum(n_bigints) AS n_bigints,
                  sum(n_doubles) AS n_doubles, sum(n_dates) AS n_dates
              FROM per_file GROUP BY ALL))
SELECT object_key, column_name, dataset, column_no, {_TYPE} AS file_type, merged_type, n_values, n_missing,
    CASE WHEN is_numeric THEN min_number END AS min_number, CASE WHEN is_numeric THEN max_number END AS max_number,
    CASE WHEN NOT is_numeric THEN min_text END AS min_text, CASE WHEN NOT is_numeric THEN max_text END AS max_text
FROM per_file JOIN per_dataset USING (dataset, column_name)
"""
