"""Training runs over many series: configuration, restart logic and run tracking.

A series is the dataset for one model: a stock's bars, or the rows of one feature file.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions import names
from closebell.functions.dates import as_utc, format_utc_timestamp
from closebell.learning.deployment import DEPLOY, apply_requests
from closebell.learning.examples import (
    CUTOFF,
    SEED,
    SERIES_COLUMNS,
    collect_series,
    random_phase,
)
from closebell.learning.per_stock import fit_series, too_short
from closebell.learning.spec import ModelSpec
from closebell.learning.store import ModelStore
from closebell.operators.accuracy import error_metrics
from closebell.operators.runs import flatten_epoch_metrics
from closebell.operators.series import union_all
from closebell.session import broadcast_if_small, run_concurrently
from closebell.sources.schemas import BAR_KEY, NUMERIC_COMPRESSION_OPTIONS, SCHEMAS
from closebell.sources.tables import Table

PREDICTION_COLUMNS = (*BAR_KEY, "phase", "label", "prediction")
DEFAULT_TEAM = "red"
BUCKETS = 4
# Fitting is slow relative to its input size. Spark assigns a task at most a few dozen files, so limiting the series
# per file distributes the fits across executors and keeps tasks short without a shuffle.
NETWORKS_PER_FILE = 16
LINEAR_MODELS_PER_FILE = 256

_RUN_STATUS_SQL = "if(error is null, 'FINISHED', 'FAILED') as run_status"


@dataclass(frozen=True)
class TrainingRun:
    """Training run configuration. The same settings and examples resume a run; any change starts a new one.

    A run's timestamp is part of its model names and is unique within an output directory. It is ``started_at`` if set,
    otherwise the first available second from the run's initial start. If several series share a name (an unlisted
    symbol may equal another stock's company name), each additional series is offset by one more second.
    """

    spec: ModelSpec
    team: str = DEFAULT_TEAM
    cutoff: date = CUTOFF
    seed: int = SEED
    started_at: datetime | None = None

    def __post_init__(self):
        if not self.team or self.seed < 0:
            raise ValueError(
                "A training run needs a team and a seed that is not negative"
            )


@dataclass(frozen=True)
class _RunMetadata:
    """The metadata columns stored with each fitted model, and any per-series timestamp offsets (``delay``)."""

    columns: dict[str, Column]
    delays: DataFrame | None

    def added_to(self, series: DataFrame) -> DataFrame:
        if self.delays is None:
            return series.withColumn("delay", F.lit(0)).withColumns(self.columns)
        return (
            series.join(self.delays, "series", "left")
            .fillna(0, "delay")
            .withColumns(self.columns)
        )


def train_series(
    bars: DataFrame,
    run: TrainingRun,
    out: str,
    deploy: bool = False,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Fit, save and log one model per series, and return the run's model store rows, including ``predictions``.

    ``bars`` has the ``SERIES_COLUMNS``, features, ``label`` and ``phase``. The rows are staged once in hash buckets and
    models are committed per bucket, so an interruption loses only the buckets in progress. The deployed models do not
    change unless ``deploy`` is set, in which case the new models replace their previous versions.
    """
    return _train(
        _stage_series(collect_series(bars), run.spec, out, buckets),
        run,
        out,
        buckets,
        deploy,
    )


def train_per_seed(
    bars: DataFrame,
    run: TrainingRun,
    seeds: Sequence[int],
    out: str,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Train like ``train_series`` once per seed, overriding ``run.seed``. The examples are built and staged only once.

    A random split is recomputed for each seed as the staged rows are read, so each result matches a standalone run.
    """
    trials = [replace(run, seed=seed) for seed in dict.fromkeys(seeds)]
    if not trials:
        raise ValueError("An experiment needs at least one seed")
    staged = _stage_series(collect_series(bars), run.spec, out, buckets)

    def get_examples(seed: int) -> DataFrame:
        def assign_phase(bar: Column) -> Column:
            return bar.withField(
                "phase",
                random_phase(
                    bar.bar_date, bar.label, run.cutoff, run.spec.percentages, seed
                ),
            )

        return (
            staged.withColumn("days", F.transform("days", assign_phase))
            if run.spec.split == "random"
            else staged
        )

    return union_all(
        _train(get_examples(trial.seed), trial, out, buckets) for trial in trials
    )


def phase_metrics(predictions: DataFrame, *keys: str) -> DataFrame:
    """Compute regression metrics grouped by ``keys`` and phase."""
    errors = predictions.selectExpr(
        *keys, "phase", "label as target", "prediction - label as error"
    )
    return errors.groupBy(*keys, "phase").agg(*error_metrics())


def _stage_series(
    series: DataFrame, spec: ModelSpec, out: str, buckets: int
) -> DataFrame:
    """Stage collected series in hash buckets and read them back. Each is one row, so fitting needs no shuffle."""
    if buckets < 1:
        raise ValueError(f"A training run needs at least one bucket, not {buckets}")
    records_per_file = (
        NETWORKS_PER_FILE if spec.hidden_sizes else LINEAR_MODELS_PER_FILE
    )
    options = NUMERIC_COMPRESSION_OPTIONS | {"maxRecordsPerFile": records_per_file}
    staging = Table(
        series.sparkSession,
        f"{out}/training_examples",
        partition_by=["bucket"],
        write_options=options,
    )
    return staging.overwrite(
        series.withColumn("bucket", F.pmod(F.hash("series"), buckets))
    ).read()


def _train(
    staged: DataFrame, run: TrainingRun, out: str, buckets: int, deploy: bool = False
) -> DataFrame:
    """Start or resume a training run on staged examples."""
    spark = staged.sparkSession
    examples = staged.select(*SERIES_COLUMNS, F.inline("days"))
    metadata, _ = run_concurrently(
        spark,
        lambda: _open_run(examples, run, out),
        lambda: Table(spark, f"{out}/skipped_symbols").overwrite(too_short(examples)),
    )

    store = ModelStore(spark, f"{out}/models")
    if store.exists():
        staged = _pending_series(staged, store.read(), metadata)
    batches = (
        staged.filter(F.col("bucket") == bucket_id) for bucket_id in range(buckets)
    )
    fitted_batches = (
        fit_series(batch, run.spec, run.seed, packed=True) for batch in batches
    )
    store.save(
        *(
            metadata.added_to(batch.withColumn("well_formed", F.isnull("error")))
            for batch in fitted_batches
        )
    )

    fits = store.read().filter(F.col("run_id") == metadata.columns["run_id"])
    metrics = phase_metrics(
        fits.select("run_id", "symbol", F.inline("predictions")), "run_id", "symbol"
    )
    run_concurrently(
        spark,
        lambda: Table(spark, f"{out}/runs", ["run_id"]).upsert(_run_records(fits)),
        lambda: Table(spark, f"{out}/run_metrics", ["run_id"]).upsert(
            flatten_epoch_metrics(fits)
        ),
        lambda: Table(spark, f"{out}/phase_metrics", ["run_id"]).upsert(metrics),
        lambda: Table(
            spark, f"{out}/training_runs", ["run_id", "upload_id"]
        ).append_new(_to_upload_records(fits, store)),
    )
    if deploy:
        apply_requests(
            store, fits.select("model_name", F.lit(DEPLOY).alias("request")), out
        )
    return fits


def _open_run(examples: DataFrame, run: TrainingRun, out: str) -> _RunMetadata:
    """Build the run's metadata, reusing or reserving enough timestamps to disambiguate series that share a name."""
    row_hash = F.xxhash64(*examples.columns)
    series = examples.groupBy("company", "series").agg(
        F.count("*").alias("rows"), F.bit_xor(row_hash).alias("hash")
    )
    series = series.withColumn(
        "delay",
        F.row_number().over(Window.partitionBy("company").orderBy("series")) - 1,
    )
    *checksum, max_offset = series.agg(
        F.sum("rows"), F.bit_xor("hash"), F.max("delay")
    ).first()
    run_key = hashlib.sha256(repr((run, tuple(checksum))).encode()).hexdigest()
    start_ts = _reserve_timestamps(
        Table(examples.sparkSession, f"{out}/run_stamps"),
        run_key,
        run,
        (max_offset or 0) + 1,
    )
    timestamp_sql = f"timestamp_seconds({start_ts}L + delay)"
    run_name = F.concat(
        "company",
        F.lit(f"_{run.spec.model_type}_{run.team}_"),
        format_utc_timestamp(timestamp_sql),
    )
    columns = {
        "run_id": F.md5(F.concat(F.lit(run_key), "series")),
        "model_name": names.model_name(run_name),
        "team": F.lit(run.team),
        "trained_at": F.expr(timestamp_sql),
        "model_type": F.lit(run.spec.model_type),
        "config_file": F.lit(run.spec.file_name),
        "config_json": F.lit(run.spec.as_json),
        "seed": F.lit(run.seed),
        "serving": F.lit(False),
    }
    offsets = series.filter("delay > 0").select("series", "delay")
    return _RunMetadata(columns, broadcast_if_small(offsets) if max_offset else None)


def _reserve_timestamps(
    reservations: Table, run_key: str, run: TrainingRun, num_seconds: int
) -> int:
    """Reserve a range of epoch seconds and return the first. They are saved before fitting so a restart reuses them."""
    start_ts = int(as_utc(run.started_at).timestamp())
    if reservations.exists():
        run_start = F.min(F.when(F.col("run_key") == run_key, F.col("second")))
        overlaps = F.bool_or(
            F.col("second").between(start_ts, start_ts + num_seconds - 1)
        )
        reserved_ts, has_conflict, max_ts = (
            reservations.read().agg(run_start, overlaps, F.max("second")).first()
        )
        if reserved_ts is not None:
            return reserved_ts
        if has_conflict and run.started_at:
            raise ValueError(
                f"A run with other settings or data was started at {run.started_at}; choose another time"
            )
        if not run.started_at:
            start_ts = max(start_ts, max_ts + 1)
    timestamps = reservations.spark.range(
        start_ts, start_ts + num_seconds, numPartitions=1
    )
    reservations.append(
        timestamps.select(F.lit(run_key).alias("run_key"), F.col("id").alias("second"))
    )
    return start_ts


def _pending_series(
    staged: DataFrame, models: DataFrame, metadata: _RunMetadata
) -> DataFrame:
    """Return the staged series with no valid model from this run. Raise rather than overwrite another run's model."""
    series = metadata.added_to(staged.select("series", "company").distinct())
    planned = series.select(
        "series", "model_name", F.col("run_id").alias("planned_run")
    )
    existing = planned.join(
        models.select("model_name", "run_id", "well_formed"), "model_name"
    )
    if conflict := existing.filter("not run_id <=> planned_run").first():
        raise ValueError(
            f"The store already holds a model named {conflict.model_name!r} that this run did not make"
        )
    finished = existing.filter("well_formed").select("series")
    return (
        staged
        if finished.isEmpty()
        else staged.join(broadcast_if_small(finished), "series", "left_anti")
    )


def _run_records(fits: DataFrame) -> DataFrame:
    return fits.withColumn(
        "run_name", names.run_name("company", "model_type", "team", "trained_at")
    ).selectExpr(
        "run_id",
        "run_name",
        "model_name",
        "team",
        "symbol",
        "company as stock",
        "series",
        "config_file",
        "data_file",
        "model_type",
        "config_json",
        "seed",
        "trained_at as started_at",
        "kept_epoch",
        _RUN_STATUS_SQL,
        "error",
    )


def _to_upload_records(fits: DataFrame, store: ModelStore) -> DataFrame:
    """Convert fits to run upload records. A successful retry gets a higher ``upload_id`` than the failed fit."""
    upload_cols = {
        "upload_id": F.expr(
            "shiftrightunsigned(xxhash64(run_id), 2) * 2 + int(error is null)"
        ),
        "run_status": F.expr(_RUN_STATUS_SQL),
        "started_at": F.col("trained_at"),
        "uploaded_at": F.current_timestamp(),
        "artifact_uri": F.lit(store.path),
    }
    return fits.withColumns(upload_cols).select(*SCHEMAS["training_runs"])
