"""CSV import and export jobs.

Input comes from the landed ``csv_files`` table or, if set, from ``files_dir``, a directory containing ``data/`` and
``predictions/``. Reimporting a file replaces all of its rows, even if the file is now empty.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.operators import csv_lines
from closebell.operators.logs import deduplicate_log
from closebell.operators.profiles import build_log_reports
from closebell.operators.series import get_latest_rows
from closebell.session import cached, resolve_output_dir, run_concurrently
from closebell.sources.exports import write_prediction_lists, write_prediction_maps
from closebell.sources.files import Folder
from closebell.sources.landed import list_csv_files, read_csv_files, read_landed
from closebell.sources.log_files import LOG_FILE_COLUMNS, append_log_files
from closebell.sources.schemas import LOG_KEY
from closebell.sources.tables import Table


def import_feature_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Load feature files with differing schemas into one typed table with English column names and labels.

    Writes ``imported_features`` and quarantines lines with the wrong field count in ``quarantined_feature_lines``. No
    values are recomputed.
    """
    out = resolve_output_dir(spark, output_dir)
    symbol_directory = read_landed(spark, data_dir, "symbol_directory")
    features = Table(spark, f"{out}/imported_features", ["object_key"])
    stored_files = read_csv_files(spark, data_dir, files_dir, "data/", out)
    with cached(csv_lines.feature_files(stored_files, symbol_directory)) as files:
        lines = csv_lines.parse_feature_lines(files)
        valid_rows = lines.filter("fits_header").select(
            "object_key", "line_no", "symbol", *csv_lines.FEATURE_HEADERS
        )
        run_concurrently(
            spark,
            lambda: features.upsert(valid_rows, replaced=files),
            lambda: Table(spark, f"{out}/quarantined_feature_lines").overwrite(
                csv_lines.get_rejected_lines(lines)
            ),
        )
    return features.read()


def import_prediction_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Load all prediction files into one keyed log table, parsing team, model and symbol from the file names.

    Writes ``imported_predictions`` with all input columns, and quarantines malformed lines and lines with an invalid
    date in ``quarantined_prediction_lines``.
    """
    out = resolve_output_dir(spark, output_dir)
    with cached(_read_prediction_files(spark, data_dir, files_dir, out)) as files:
        log = _import_logs(files, out)
    return log.read().select(
        "object_key", "bar_date", *LOG_KEY, "close_px", "prediction", "predicted_action"
    )


def monitor_prediction_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Import each prediction file as a separate log and upsert its accuracy and data quality report.

    Writes the same tables as ``import_prediction_files``, plus one ``file_reports`` row per file with at least two
    dates. A file's report is deleted if it drops below two dates; reports for files not in the input are kept. Returns
    the metrics of all reports.
    """
    out = resolve_output_dir(spark, output_dir)
    keys = ["object_key", *LOG_KEY]
    reports = Table(spark, f"{out}/file_reports", ["object_key"])
    with cached(_read_prediction_files(spark, data_dir, files_dir, out)) as files:
        entries = (
            _import_logs(files, out)
            .read_last_write()
            .withColumnRenamed("line_no", "entry_id")
        )
        reports.upsert(build_log_reports(entries, keys), replaced=files)
    metrics = (
        "aligned_rows",
        "pairs",
        "mean_error",
        "mae",
        "mse",
        "rmse",
        "mape",
        "r2",
    )
    return reports.read().select(*keys, "summary.last_date", *metrics)


def export_prediction_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep every log as ``predictions/Predictions_<company>_<model>_<team>.csv``, adding the days that a file lacks.

    The files lie below ``files`` in the output folder, which the other jobs here take as ``files_dir``. A stock that is
    not listed goes by its symbol. A key that cannot name a file there gets a substitute and stops no other file.
    ``exported_files`` has both names, and counts the lines that each file got. Returns their data lines as read back.
    """
    out = resolve_output_dir(spark, output_dir)
    folder = Folder.at(spark, f"{out}/files")
    symbol_directory = read_landed(spark, data_dir, "symbol_directory", optional=True)
    entries = deduplicate_log(read_landed(spark, data_dir, "prediction_log")).join(
        symbol_directory, "symbol", "left"
    )
    object_key = F.format_string(
        "predictions/Predictions_%s_%s_%s.csv",
        F.coalesce("company", "symbol"),
        "model_name",
        "team",
    )
    append_results = append_log_files(
        entries.withColumn("object_key", object_key), folder
    )
    exported = Table(spark, f"{out}/exported_files").overwrite(append_results).read()
    files = folder.contents(exported, ["object_key"]).selectExpr(
        "object_key", "string(file_bytes) as body"
    )
    lines = csv_lines.parse_untranslated_lines(files)
    return lines.select(
        "object_key", "line_no", *LOG_FILE_COLUMNS, "prediction", "predicted_action"
    )


def trade_prep_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Extract the last forecast from each prediction file and export the forecasts per team as CSV and JSON.

    ``prediction_lists`` has one line per file. ``prediction_maps`` has one forecast per stock, from the file with the
    greatest object key. ``prediction_files`` lists every file, with a ``reason`` if it was skipped, and
    ``malformed_lines`` lists the skipped lines.
    """
    out = resolve_output_dir(spark, output_dir)
    forecasts = prepare_forecasts(spark, data_dir, out, files_dir)
    stock_forecasts = get_latest_rows(forecasts, ["team", "symbol"], ["object_key"])
    run_concurrently(
        spark,
        lambda: write_prediction_lists(forecasts, f"{out}/prediction_lists"),
        lambda: write_prediction_maps(stock_forecasts, f"{out}/prediction_maps"),
    )
    return forecasts


def prepare_forecasts(
    spark: SparkSession, source_dir: str, out: str, files_dir: str | None
) -> DataFrame:
    """Return each valid prediction file's last forecast and record skipped files and lines. Shared by several jobs."""
    listing = Table(spark, f"{out}/prediction_files")
    with cached(_read_prediction_files(spark, source_dir, files_dir, out)) as files:
        malformed = csv_lines.get_rejected_lines(
            csv_lines.split_lines(files.filter("is_log and team is not null"), {})
        )
        run_concurrently(
            spark,
            lambda: listing.overwrite(csv_lines.get_last_forecasts(files)),
            lambda: Table(spark, f"{out}/malformed_lines").overwrite(malformed),
        )
    return listing.read().filter("reason is null").drop("reason")


def team_log_files(
    spark: SparkSession,
    data_dir: str,
    teams: tuple[str, ...] = ("red", "blue"),
    files_dir: str | None = None,
    scratch_dir: str | None = None,
) -> DataFrame:
    """List each team's prediction files and flag the false positives that a substring match would produce.

    For example, every name that starts with ``Predictions_`` contains ``red``. The listing of ``files_dir`` is stored
    in ``scratch_dir``, which defaults to the shared directory.
    """
    symbol_directory = read_landed(spark, data_dir, "symbol_directory")
    return csv_lines.match_team_files(
        list_csv_files(spark, data_dir, files_dir, scratch_dir), symbol_directory, teams
    ).select("team", "object_key", "base_name", "company", "symbol", "exact_match")


def _read_prediction_files(
    spark: SparkSession, data_dir: str, files_dir: str | None, out: str
) -> DataFrame:
    return csv_lines.prediction_files(
        read_csv_files(spark, data_dir, files_dir, "predictions/", out),
        read_landed(spark, data_dir, "symbol_directory"),
        read_landed(spark, data_dir, "broker_accounts"),
    )


def _import_logs(files: DataFrame, out: str) -> Table:
    spark = files.sparkSession
    lines = csv_lines.parse_log_lines(files)
    log = Table(spark, f"{out}/imported_predictions", ["object_key"])
    quarantine = Table(spark, f"{out}/quarantined_prediction_lines")
    run_concurrently(
        spark,
        lambda: log.upsert(csv_lines.deduplicate_daily_lines(lines), replaced=files),
        lambda: quarantine.overwrite(
            csv_lines.get_rejected_lines(lines, need_date=True)
        ),
    )
    return log
