"""Parse stored CSV files with varying schemas, using each file's own header.

Spark's CSV reader applies one schema by position to all files. Here the columns and their order vary between files,
and line order matters, so each file is loaded as a single row and split with built-in functions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.dates import parse_iso_date
from closebell.functions.names import UNKNOWN_SYMBOL, base_name, company_token
from closebell.functions.numbers import parse_number
from closebell.functions.vocabulary import (
    FORECAST_FIELD,
    HEADERS,
    LABEL_WORDS,
    NEXT_CLOSE_HEADERS,
    from_german,
)
from closebell.operators.directory import with_symbol
from closebell.operators.series import get_latest_rows
from closebell.operators.skew import join_skewed
from closebell.sources.schemas import LOG_KEY

FEATURE_HEADERS = {
    **{name: (header,) for name, header in HEADERS.items()},
    "next_close": NEXT_CLOSE_HEADERS,
}
NUMBER_COLUMNS = tuple(
    name for name in HEADERS if name != "bar_date" and name not in LABEL_WORDS
)


def feature_files(csv_files: DataFrame, directory: DataFrame) -> DataFrame:
    """Select the ``data/data_<name>.csv`` files and add ``symbol``, resolving the name as a company, else a symbol."""
    object_key = F.col("object_key")
    files = csv_files.filter(
        object_key.startswith("data/data_") & object_key.endswith(".csv")
    )
    company_files = files.withColumn(
        "company", F.regexp_extract(object_key, r"(?s)\Adata/data_(.*)\.csv\z", 1)
    )
    symbol_lookup = directory.selectExpr("symbol as company", "symbol as listed_symbol")
    joined = with_symbol(company_files, directory, default=None).join(
        symbol_lookup, "company", "left"
    )
    symbol = F.coalesce("symbol", "listed_symbol", F.lit(UNKNOWN_SYMBOL))
    return joined.select("object_key", symbol.alias("symbol"), "body")


def prediction_files(
    csv_files: DataFrame, directory: DataFrame, broker_accounts: DataFrame
) -> DataFrame:
    """All files below ``predictions/``, with what a name ``Predictions_<company>_<model>_<team>.csv`` tells.

    ``is_log`` is false for files named otherwise. Model names hold underscores and the team may be missing, so the
    last token is a ``team`` only if some account belongs to it.
    """
    file_name = base_name("object_key")
    stem = F.regexp_replace(file_name, r"\.csv\z", "")
    files = csv_files.filter(
        F.col("object_key").startswith("predictions/")
    ).withColumns(
        {
            "is_log": file_name.startswith("Predictions_") & file_name.endswith(".csv"),
            "tokens": F.split(stem, "_"),
            "company": company_token(stem),
            "last_token": F.lower(F.substring_index(stem, "_", -1)),
        }
    )
    teams = (
        broker_accounts.selectExpr("lower(team) as team")
        .distinct()
        .withColumn("last_token", F.col("team"))
    )
    joined = join_skewed(with_symbol(files, directory), teams, "last_token", "left")
    return joined.select("object_key", "is_log", "tokens", "team", "symbol", "body")


def with_header(files: DataFrame) -> DataFrame:
    """Split each file's ``body`` into ``lines`` and add the column names from the first line as ``header``."""
    lines = F.expr(r"split(replace(body, '\r\n', '\n'), '\n')")
    return files.withColumn("lines", lines).withColumn(
        "header", F.expr("split(lines[0], ',')")
    )


def explode_data_lines(files_with_header: DataFrame) -> DataFrame:
    """Explode ``with_header`` output into one row of ``cells`` per line, skipping empty lines and headers."""
    passthrough_columns = [
        name
        for name in files_with_header.columns
        if name not in ("body", "lines", "header")
    ]
    lines = (
        files_with_header.selectExpr(
            *passthrough_columns,
            "lines",
            "lines[0] as header_line",
            "size(header) as width",
        )
        .selectExpr("* except (lines)", "posexplode(lines) as (offset, line)")
        .filter("line != '' and line != header_line")
        .withColumn("cells", F.split("line", ","))
    )
    return lines.selectExpr(
        *passthrough_columns,
        "offset + 1 as line_no",
        "line",
        "size(cells) = width as fits_header",
        "cells",
    )


def split_lines(
    files: DataFrame, header_aliases: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per non-empty, non-header line, with its ``line_no`` and the requested columns as strings.

    ``header_aliases`` maps each output column to its candidate header names; the first one present in a file is used.
    ``fits_header`` is true if the line has the same field count as the header.
    """
    positions = ", ".join(
        f"{_header_index_sql(names)} as {column}"
        for column, names in header_aliases.items()
    )
    lines = explode_data_lines(
        with_header(files).withColumn("at", F.expr(f"struct({positions})"))
    )
    return lines.selectExpr(
        "* except (at, cells)",
        *(f"get(cells, at.{column}) as {column}" for column in header_aliases),
    )


def parse_feature_lines(files: DataFrame) -> DataFrame:
    """Parse feature files into typed rows with English column names."""
    return _cast_columns(split_lines(files, FEATURE_HEADERS))


def parse_log_lines(files: DataFrame) -> DataFrame:
    """Parse prediction files into rows with the log key, typed inputs and the forecast."""
    logs = files.filter("is_log").withColumn(
        "team", F.expr("if(size(tokens) >= 3, team, null)")
    )
    model_name_sql = "array_join(slice(tokens, 3, size(tokens) - if(team is null, 2, 3)), '_') as model_name"
    logs = logs.selectExpr("object_key", "team", model_name_sql, "symbol", "body")
    return _with_forecast(
        _cast_columns(
            split_lines(logs, {**FEATURE_HEADERS, "forecast": (FORECAST_FIELD,)})
        )
    )


def parse_untranslated_lines(files: DataFrame) -> DataFrame:
    """Parse well-formed prediction lines into typed inputs and the forecast, leaving its class label untranslated."""
    lines = split_lines(
        files, {**FEATURE_HEADERS, "forecast": (FORECAST_FIELD,)}
    ).filter("fits_header")
    return _with_forecast(_cast_columns(lines), translate=False)


def deduplicate_daily_lines(lines: DataFrame) -> DataFrame:
    """Keep the last valid line per prediction file and date."""
    valid_lines = lines.filter("fits_header and bar_date is not null").drop(
        "line", "fits_header"
    )
    latest_lines = get_latest_rows(
        valid_lines, ["object_key", "bar_date", *LOG_KEY], ["line_no"]
    )
    return latest_lines.select(*valid_lines.columns)


def get_rejected_lines(lines: DataFrame, need_date: bool = False) -> DataFrame:
    """Return the invalid lines with their file, line number and rejection ``reason``."""
    reason = F.when(~F.col("fits_header"), "wrong_field_count")
    if need_date:
        reason = reason.when(F.isnull("bar_date"), "bad_date")
    return lines.select("object_key", "line_no", "line", reason.alias("reason")).filter(
        "reason is not null"
    )


def get_last_forecasts(files: DataFrame) -> DataFrame:
    """Return the forecast from each prediction file's last valid line, or the ``reason`` the file is rejected."""
    is_valid = "line != '' and line != lines[0] and length(line) - length(replace(line, ',')) + 1 = size(header)"
    last_lines = with_header(files).withColumns(
        {
            "last_line": F.expr(
                f"try_element_at(filter(lines, line -> {is_valid}), -1)"
            ),
            "at": F.expr(_header_index_sql([FORECAST_FIELD])),
        }
    )
    reason = (
        F.when(~F.col("is_log"), "not_a_prediction_file")
        .when(F.isnull("team"), "unknown_team")
        .when(F.isnull("at"), "no_prediction_column")
        .when(F.isnull("last_line"), "no_data_line")
    )
    forecast = F.expr("get(split(last_line, ','), at)")
    return _with_forecast(
        last_lines.select(
            "object_key",
            "team",
            "symbol",
            forecast.alias("forecast"),
            reason.alias("reason"),
        )
    )


def match_team_files(
    csv_files: DataFrame, directory: DataFrame, teams: Sequence[str]
) -> DataFrame:
    """Find the prediction files whose name contains each team's name; ``exact_match`` flags a ``_<team>.csv`` suffix."""
    files = csv_files.filter(F.col("object_key").startswith("predictions/")).select(
        F.explode(F.lit([team.lower() for team in teams])).alias("team"),
        "object_key",
        base_name("object_key").alias("base_name"),
    )
    file_name = F.lower("base_name")
    matches = files.filter(file_name.contains(F.col("team"))).withColumns(
        {
            "company": company_token(F.col("base_name")),
            "exact_match": file_name.endswith(F.format_string("_%s.csv", "team")),
        }
    )
    return with_symbol(matches, directory)


def _header_index_sql(header_names: Sequence[str]) -> str:
    """Build SQL for the zero-based index of the first of ``header_names`` present in the header; null if none is."""
    positions = ", ".join(
        f"nullif(array_position(header, '{name}'), 0)" for name in header_names
    )
    return f"int(coalesce({positions}) - 1)"


def _cast_columns(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {
            "bar_date": parse_iso_date("bar_date"),
            **{name: parse_number(name) for name in NUMBER_COLUMNS},
            **{label: from_german(label, label) for label in LABEL_WORDS},
        }
    )


def _with_forecast(df: DataFrame, translate: bool = True) -> DataFrame:
    """Parse ``forecast`` as a numeric prediction or a class label, translating German labels if ``translate`` is set."""
    action = F.nullif("forecast", F.lit(""))
    if translate:
        action = F.coalesce(from_german("forecast", "recommendation"), action)
    parsed = df.withColumn("prediction", parse_number("forecast"))
    return parsed.withColumn(
        "predicted_action", F.when(F.isnull("prediction"), action)
    ).drop("forecast")
