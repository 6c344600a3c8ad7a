"""Forecast exports for external tools: one CSV file and one JSON object per team.

Each export is a new commit that fully replaces the previous one. Rows are sorted and streamed to their output file, so
a whole file is never held in memory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebell.functions.json_values import number_at, string_at
from closebell.functions.vocabulary import FORECAST_FIELD, SYMBOL_HEADER
from closebell.session import get_partition_count
from closebell.sources.commits import get_current_export_path, write_commit

_CSV_OPTIONS = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": 0,
}


def write_prediction_lists(forecasts: DataFrame, path: str) -> None:
    """Export one CSV per team with forecast and symbol columns. A symbol may appear more than once."""
    forecast = F.coalesce(F.col("prediction").cast("string"), "predicted_action")
    rows = forecasts.select(
        "team", forecast.alias(FORECAST_FIELD), F.col("symbol").alias(SYMBOL_HEADER)
    )
    _write_partitioned_csv(rows, path, ["team"], [SYMBOL_HEADER, FORECAST_FIELD])


def write_prediction_maps(forecasts: DataFrame, path: str) -> None:
    """Export one JSON object per team, mapping each symbol to its numeric prediction, else its class, else null.

    ``forecasts`` must have one row per team and symbol. The export is JSON Lines,
    ``{"team": ..., "predictions": {...}}``, so many teams share a file. Each row emits one fragment of its team's line.
    """
    team_window = Window.partitionBy("team").orderBy("symbol")
    entry_expr = "if(prediction is null, to_json(map(symbol, predicted_action)), to_json(map(symbol, prediction)))"
    prefix = F.format_string(
        '{%s, "predictions": {', _strip_json_braces("to_json(struct(team))")
    )
    fragment = F.concat(
        F.when(F.lag("symbol").over(team_window).isNull(), prefix).otherwise(""),
        _strip_json_braces(entry_expr),
        F.when(F.lead("symbol").over(team_window).isNull(), "}}\n").otherwise(","),
    )
    fragments = (
        forecasts.withColumn("piece", fragment)
        .sortWithinPartitions("team", "symbol")
        .select("piece")
    )
    write_commit(
        fragments.sparkSession,
        fragments.write.format("text").options(lineSep=" ", maxRecordsPerFile=0),
        path,
    )


def read_prediction_maps(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_prediction_maps` as one row per team and symbol."""
    team_maps = spark.read.json(
        get_current_export_path(spark, path),
        "team string, predictions map<string, variant>",
    )
    entries = team_maps.selectExpr("team", "explode(predictions) as (symbol, forecast)")
    return entries.select(
        "team",
        "symbol",
        number_at("forecast", "$").alias("prediction"),
        string_at("forecast", "$").alias("predicted_action"),
    )


def _strip_json_braces(json_expr: str) -> Column:
    """Strip the outer braces from a serialized JSON object."""
    return F.expr(f"substring({json_expr}, 2, length({json_expr}) - 2)")


def _write_partitioned_csv(
    rows: DataFrame, path: str, partition_by: Sequence[str], sort_by: Sequence[str]
) -> None:
    spark = rows.sparkSession
    sorted_rows = rows.repartition(
        get_partition_count(spark), partition_by[0]
    ).sortWithinPartitions(*partition_by, *sort_by)
    write_commit(
        spark,
        sorted_rows.write.format("csv")
        .options(**_CSV_OPTIONS)
        .partitionBy(*partition_by),
        path,
    )
