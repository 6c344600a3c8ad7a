"""Records and metrics of training runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions import names
from closebell.functions.json_values import parse_object, string_at
from closebell.functions.numbers import finite_or_null
from closebell.operators.series import get_latest_rows

# The output name under which a run reports its loss over all outputs.
COMBINED_OUTPUT = "combined"


def get_latest_uploads(uploads: DataFrame, *columns: str) -> DataFrame:
    """Return the latest upload of each run, with the given columns (all by default)."""
    projected = uploads.select("run_id", "upload_id", *columns) if columns else uploads
    return get_latest_rows(projected, ["run_id"], ["upload_id"])


def get_changed_runs(
    uploads: DataFrame, seen_uploads: DataFrame, existing: DataFrame | None, root: str
) -> DataFrame:
    """Return the run records that the uploads insert or update, with artifact URIs under ``root``.

    ``seen_uploads`` lists every upload ever synced, including this batch, so duplicate and late uploads count once.
    """
    candidates = uploads.withColumnRenamed("artifact_uri", "source_uri")
    if existing is not None:
        candidates = candidates.unionByName(
            existing.join(uploads, "run_id", "left_semi").select(*candidates.columns)
        )
    upload_counts = seen_uploads.groupBy("run_id").agg(F.count("*").alias("uploads"))
    runs = get_latest_uploads(candidates).join(upload_counts, "run_id")
    runs = runs.withColumn("artifact_uri", names.artifact_uri(root, "run_id"))
    if existing is None:
        return runs
    return runs.join(
        existing, ["run_id", "upload_id", "uploads", "artifact_uri"], "left_anti"
    )


def with_model_type(runs: DataFrame) -> DataFrame:
    """Add ``model_type`` from each run's spec, or null if the spec is malformed or has no type."""
    specs = runs.withColumn("spec", parse_object("config_json", "model"))
    return specs.withColumn("model_type", string_at("spec.model", "$.type")).drop(
        "spec"
    )


def with_run_names(runs: DataFrame) -> DataFrame:
    """Add each run's ``stock``, ``data_file``, ``run_name`` and artifact file names."""
    named_runs = runs.withColumns(
        {
            "stock": F.col("company"),
            "data_file": names.data_file("company"),
            "run_name": names.run_name("company", "model_type", "team", "started_at"),
        }
    )
    return named_runs.withColumns(names.artifact_names("company", "team", "run_name"))


def flatten_epoch_metrics(runs: DataFrame) -> DataFrame:
    """Flatten ``history`` to one ``metric_value`` per run, phase, output, metric and epoch, without a shuffle.

    Entries with a null phase, output name or metric are dropped. For duplicates of that key, the first entry is kept.
    """
    entry_keys = "transform(history, e -> struct(e.phase, e.output_name, e.metric))"
    deduplicated = (
        "filter(history, (e, i) -> array_position(entry_names, entry_names[i]) = i + 1)"
    )
    entries = runs.withColumn("entry_names", F.expr(entry_keys)).selectExpr(
        "run_id", f"inline({deduplicated})"
    )
    epochs = entries.dropna(subset=["phase", "output_name", "metric"]).selectExpr(
        "* except (per_epoch)", "posexplode(per_epoch) as (epoch, value)"
    )
    metrics = epochs.withColumn("metric_key", F.concat_ws("_", "phase", "metric"))
    return metrics.withColumn("metric_value", finite_or_null("value")).drop("value")


def pivot_phase_metrics(epoch_metrics: DataFrame) -> DataFrame:
    """Pivot training and validation values into one row per metric and epoch, with their difference as ``gap``."""
    phases = ["training", "validation"]
    curves = (
        epoch_metrics.filter(F.col("phase").isin(phases))
        .groupBy("run_id", "output_name", "metric", "epoch")
        .agg(
            *(
                F.expr(
                    f"max(metric_value) filter (where phase = '{phase}') as {phase}_value"
                )
                for phase in phases
            )
        )
    )
    return curves.withColumn("gap", F.expr("validation_value - training_value"))


def with_losses(runs: DataFrame) -> DataFrame:
    """Add per-epoch losses for each phase, the minimum ``validation_loss``, and its first epoch as ``best_epoch``."""

    def build_losses_expr(phase: str) -> str:
        is_loss = f"e.phase = '{phase}' and e.output_name = '{COMBINED_OUTPUT}' and e.metric = 'loss'"
        values = f"get(filter(history, e -> {is_loss}), 0).per_epoch"
        return f"transform({values}, x -> if(abs(x) < double('inf'), x, null)) as {phase}_losses"

    curves = runs.selectExpr(
        "*", *map(build_losses_expr, ("training", "validation", "test"))
    )
    with_min_loss = curves.withColumn(
        "validation_loss", F.array_min("validation_losses")
    )
    return with_min_loss.withColumn(
        "best_epoch",
        F.expr("int(array_position(validation_losses, validation_loss) - 1)"),
    )


def select_best_runs(runs: DataFrame) -> DataFrame:
    """Select the finished run and epoch with the lowest validation loss per team and company; ties go to the later run."""
    finished = runs.filter("run_status = 'FINISHED' and team is not null").withColumn(
        "team", F.lower("team")
    )
    candidates = with_losses(finished).filter("validation_loss is not null")
    run_struct = "struct(run_id, best_epoch, validation_loss, get(test_losses, best_epoch) as test_loss)"
    best_runs = candidates.groupBy("team", "company").agg(
        F.count("*").alias("runs"),
        F.expr(
            f"min_by({run_struct}, struct(validation_loss, -unix_micros(started_at), run_id)) as winner"
        ),
    )
    return best_runs.select("team", "company", "runs", "winner.*")
