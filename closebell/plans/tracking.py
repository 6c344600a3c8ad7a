"""Experiment tracking jobs and reports, based on the latest upload of each training run.

If ``runs_dir`` (the output directory of this library's training jobs) is set, its runs are unioned with the landed runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.operators import runs
from closebell.session import cached, resolve_output_dir
from closebell.sources.landed import read_table_paths, read_landed
from closebell.sources.tables import Table


def sync_run_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    upload_dirs: tuple[str, ...] = (),
    root: str = "/tracking",
    runs_dir: str | None = None,
) -> DataFrame:
    """Upsert uploaded run records into ``tracked_runs``, one row per run, with artifact paths under the local ``root``.

    Uploads are read from the Parquet files in ``upload_dirs`` if given, otherwise from the landed table. They may be
    duplicated or arrive out of order; ``seen_uploads`` tracks which have already been counted.
    """
    output_root = resolve_output_dir(spark, output_dir)
    uploads = _read_uploads(spark, data_dir, runs_dir, upload_dirs)
    seen_table = Table(spark, f"{output_root}/seen_uploads", ["run_id", "upload_id"])
    seen_table.append_new(uploads.select(*seen_table.keys).distinct())
    tracked_table = Table(spark, f"{output_root}/tracked_runs", ["run_id"])
    if tracked_table.exists():
        with cached(
            runs.get_changed_runs(
                uploads, seen_table.read(), tracked_table.read(), root
            )
        ) as changed_runs:
            if not changed_runs.isEmpty():
                tracked_table.upsert(changed_runs)
    else:
        tracked_table.overwrite(
            runs.get_changed_runs(uploads, seen_table.read(), None, root)
        )
    return tracked_table.read().select(
        "run_id",
        "upload_id",
        "team",
        "company",
        "run_status",
        "started_at",
        "uploads",
        "artifact_uri",
        "source_uri",
    )


def run_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs_dir: str | None = None,
) -> DataFrame:
    """Upsert one row per run into ``run_records``, with its four parameters and its model, log and report names."""
    latest_runs = _read_latest_runs(
        spark,
        data_dir,
        runs_dir,
        "team",
        "company",
        "config_file",
        "config_json",
        "started_at",
    )
    records = runs.with_run_names(runs.with_model_type(latest_runs)).select(
        "run_id",
        "stock",
        "config_file",
        "data_file",
        "model_type",
        "run_name",
        "model_file",
        "log_file",
        "report_folder",
        "results_file",
    )
    return (
        Table(spark, f"{resolve_output_dir(spark, output_dir)}/run_records", ["run_id"])
        .upsert(records)
        .read()
    )


def flatten_run_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs_dir: str | None = None,
) -> DataFrame:
    """Flatten nested training statistics into ``run_metrics``, one row per run, phase, output, metric and epoch."""
    latest_runs = _read_latest_runs(spark, data_dir, runs_dir, "history")
    metrics = runs.flatten_epoch_metrics(latest_runs).filter(
        F.col("output_name") != runs.COMBINED_OUTPUT
    )
    table = Table(
        spark, f"{resolve_output_dir(spark, output_dir)}/run_metrics", ["run_id"]
    )
    return table.upsert(metrics, replaced=latest_runs).read_last_write()


def learning_curves(
    spark: SparkSession, data_dir: str, runs_dir: str | None = None
) -> DataFrame:
    """Pivot each run's per-epoch metrics into training and validation columns."""
    return runs.pivot_phase_metrics(
        runs.flatten_epoch_metrics(
            _read_latest_runs(spark, data_dir, runs_dir, "history")
        )
    )


def best_run_per_stock(
    spark: SparkSession, data_dir: str, runs_dir: str | None = None
) -> DataFrame:
    """Return the finished run and epoch with the lowest validation loss for each team and stock."""
    best_runs = runs.select_best_runs(
        _read_latest_runs(
            spark,
            data_dir,
            runs_dir,
            "team",
            "company",
            "run_status",
            "started_at",
            "history",
        )
    )
    return best_runs.select(
        "team",
        "company",
        "run_id",
        "runs",
        "best_epoch",
        "validation_loss",
        "test_loss",
    )


def _read_latest_runs(
    spark: SparkSession, data_dir: str, runs_dir: str | None, *columns: str
) -> DataFrame:
    return runs.get_latest_uploads(_read_uploads(spark, data_dir, runs_dir), *columns)


def _read_uploads(
    spark: SparkSession,
    data_dir: str,
    runs_dir: str | None,
    upload_dirs: tuple[str, ...] = (),
) -> DataFrame:
    if upload_dirs:
        uploads = read_table_paths(spark, "training_runs", list(upload_dirs))
    else:
        uploads = read_landed(
            spark, data_dir, "training_runs", optional=runs_dir is not None
        )
    return (
        uploads.union(read_landed(spark, runs_dir, "training_runs"))
        if runs_dir
        else uploads
    )
