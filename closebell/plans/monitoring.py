"""Accuracy, data quality and drift monitoring for the prediction logs.

A log is the time series for one team, model and stock. A rerun's entry replaces the earlier entry for the same day,
and each forecast is compared with the close of the next logged day.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.learning.examples import CUTOFF
from closebell.operators import accuracy, drift, profiles
from closebell.operators.feeds import deduplicate_broker_bars
from closebell.operators.logs import (
    DAY_KEY,
    LOG_NUMBERS,
    align_forecasts_with_targets,
    deduplicate_log,
)
from closebell.session import resolve_output_dir
from closebell.sources.landed import read_landed
from closebell.sources.schemas import BAR_VALUES, LOG_KEY
from closebell.sources.tables import Table

CLASS_VALUES = ("open_px", "close_px", "predicted_action")


def monitoring_report_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a report for every landed log with at least two days, and return the accuracy metrics.

    A report is one row of ``reports`` with the metrics, a summary and the column profiles. Reports for other logs are
    left unchanged.
    """
    reports = report_table(spark, resolve_output_dir(spark, output_dir)).upsert(
        profiles.build_log_reports(_read_prediction_log(spark, data_dir))
    )
    return reports.read_last_write().select(
        *LOG_KEY, "aligned_rows", *accuracy.ERROR_METRICS
    )


def report_table(spark: SparkSession, out: str) -> Table:
    """Return the ``reports`` table, which has one row per log."""
    return Table(spark, f"{out}/reports", LOG_KEY)


def error_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast and actual close for every logged day, with the running error metrics as of that day."""
    return accuracy.with_running_errors(
        align_forecasts_with_targets(_read_prediction_log(spark, data_dir))
    ).select(
        *DAY_KEY,
        "predicted_on",
        "target",
        "prediction",
        "error",
        "running_mae",
        "running_mse",
    )


def error_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Compute an equal-width histogram of each log's forecast errors."""
    return accuracy.compute_error_histogram(
        align_forecasts_with_targets(_read_prediction_log(spark, data_dir)), bins
    )


def error_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each log's error quantiles and its mean error in the lowest 5%, the middle and the highest 5%."""
    return accuracy.compute_tail_errors(
        align_forecasts_with_targets(_read_prediction_log(spark, data_dir))
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the percentage forecast error per stock, across all teams and models."""
    return accuracy.percent_error_quantiles(
        align_forecasts_with_targets(_read_prediction_log(spark, data_dir))
    )


def team_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the competing teams on each stock by the accuracy of their price forecasts."""
    return accuracy.rank_teams(
        align_forecasts_with_targets(_read_prediction_log(spark, data_dir))
    )


def action_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's confusion matrix of predicted actions against the next logged day's actual action."""
    return accuracy.confusion_counts(
        deduplicate_log(_read_prediction_log(spark, data_dir), CLASS_VALUES)
    )


def log_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each log as stored: row count, missing values, duplicates, and constant or empty columns."""
    return profiles.summarize_stored_log(_read_prediction_log(spark, data_dir))


def numeric_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric column of every log."""
    return profiles.profile_numeric_columns(
        align_forecasts_with_targets(_read_prediction_log(spark, data_dir), LOG_NUMBERS)
    )


def category_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the date, direction and predicted action columns of every log."""
    return profiles.profile_category_columns(
        align_forecasts_with_targets(
            _read_prediction_log(spark, data_dir), CLASS_VALUES
        )
    )


def column_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric columns of each log."""
    return profiles.compute_correlations(
        align_forecasts_with_targets(_read_prediction_log(spark, data_dir), LOG_NUMBERS)
    )


def data_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test each numeric model input for distribution drift between the first and second half of each log.

    Writes the test results to ``input_drift`` and each log's share of drifted columns to ``drift_shares``.
    """
    out = resolve_output_dir(spark, output_dir)
    drift_results = drift.compute_numeric_drift(
        align_forecasts_with_targets(
            _read_prediction_log(spark, data_dir), drift.INPUT_COLUMNS
        ),
        drift.INPUT_COLUMNS,
    )
    table = Table(spark, f"{out}/input_drift", LOG_KEY)
    stored_results = table.upsert(
        drift_results.drop("baseline_mean", "current_mean")
    ).read_last_write()
    Table(spark, f"{out}/drift_shares", LOG_KEY).upsert(
        drift.drift_shares(stored_results)
    )
    return stored_results


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the direction and predicted action for categorical drift between the first and second half of each log."""
    return drift.compute_categorical_drift(
        align_forecasts_with_targets(
            _read_prediction_log(spark, data_dir), CLASS_VALUES
        )
    )


def target_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the actual closes and forecasts for drift between the first and second half of each log."""
    return drift.compute_numeric_drift(
        align_forecasts_with_targets(_read_prediction_log(spark, data_dir)),
        ["target", "prediction"],
    )


def retraining_candidates(
    spark: SparkSession, data_dir: str, drift_share: float = 0.5
) -> DataFrame:
    """Return the logs with increased error or drifted inputs as retraining candidates for manual review."""
    health = drift.compute_log_health(
        align_forecasts_with_targets(
            _read_prediction_log(spark, data_dir), drift.INPUT_COLUMNS
        )
    )
    return health.filter(F.col("error_grew") | (F.col("drift_share") >= drift_share))


def approx_market_drift(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Estimate how far each month after the cutoff has drifted from the training period, across all stocks."""
    return drift.compute_market_drift(
        deduplicate_broker_bars(
            read_landed(spark, data_dir, "broker_bars"), BAR_VALUES
        ),
        cutoff,
    )


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "prediction_log")
