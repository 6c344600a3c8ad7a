"""Jobs that train models, save them to ``models`` and record their evaluation metrics.

Per-stock training jobs also write ``runs`` (with a copy of the spec, including for failed fits), ``run_metrics`` per
phase and epoch, ``phase_metrics``, ``training_runs`` for the tracking jobs, and ``skipped_symbols`` for stocks with
too few rows.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.learning import pipelines, pooled, tuning
from closebell.learning.examples import (
    CUTOFF,
    SEED,
    as_stock_series,
    build_labeled_features,
    prepare_stored_series,
)
from closebell.learning.spec import load_spec
from closebell.learning.store import ModelStore
from closebell.learning.training_run import (
    BUCKETS,
    DEFAULT_TEAM,
    PREDICTION_COLUMNS,
    TrainingRun,
    phase_metrics,
    train_per_seed,
    train_series,
)
from closebell.operators import runs
from closebell.operators.feeds import deduplicate_broker_bars
from closebell.operators.series import union_all
from closebell.plans.file_imports import import_feature_files
from closebell.plans.ingest import publish_features
from closebell.plans.tracking import sync_run_records
from closebell.session import cached, resolve_output_dir, run_concurrently
from closebell.sources.landed import read_landed, read_vendor_feeds
from closebell.sources.schemas import BAR_FEATURES, BAR_KEY, PRICES
from closebell.sources.tables import Table


def training_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: str = "next_close_network",
    team: str = DEFAULT_TEAM,
    cutoff: date = CUTOFF,
    seed: int = SEED,
    started_at: datetime | None = None,
    deploy: bool = False,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Train, evaluate and save one model per stock (a neural next-close regressor by default) and record the run.

    Returns a prediction for every example. Model names include the run's timestamp (``started_at`` or the time of its
    first attempt), so runs never overwrite each other's models. Stocks are committed in ``buckets``, and a restart with
    the same settings and data trains only the remaining ones. With ``deploy``, the new models replace the team's
    serving models.
    """
    run = TrainingRun(load_spec(spec), team, cutoff, seed, started_at)
    fit_results = train_series(
        _read_vendor_series(spark, data_dir, run),
        run,
        resolve_output_dir(spark, output_dir),
        deploy,
        buckets,
    )
    return fit_results.select("symbol", F.inline("predictions"))


def train_from_stored_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feature_tables: tuple[str, ...] = (),
    spec: str = "next_close_network",
    team: str = DEFAULT_TEAM,
    cutoff: date = CUTOFF,
    seed: int = SEED,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Train one model per published stock and per imported file from stored features, which exclude rejected data.

    ``feature_tables`` lists the paths of ``features`` or ``imported_features`` tables. If it is empty, the job first
    publishes the feeds and imports the feature files. Returns a prediction for every example.
    """
    out = resolve_output_dir(spark, output_dir)
    run = TrainingRun(load_spec(spec), team, cutoff, seed)
    if not feature_tables:
        run_concurrently(
            spark,
            lambda: publish_features(spark, data_dir, out),
            lambda: import_feature_files(spark, data_dir, out),
        )
    paths = feature_tables or (f"{out}/features", f"{out}/imported_features")
    bars = union_all(
        prepare_stored_series(Table(spark, path).read(), run.spec, cutoff, seed)
        for path in paths
    )
    return train_series(bars, run, out, buckets=buckets).selectExpr(
        "split(series, ':', 2)[0] as source",
        "split(series, ':', 2)[1] as series_key",
        "inline(predictions)",
    )


def train_and_track_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: str = "next_close_network",
    team: str = DEFAULT_TEAM,
    cutoff: date = CUTOFF,
    seeds: tuple[int, ...] = (SEED, 7),
) -> DataFrame:
    """Train once per seed, sync the new and uploaded runs into ``tracked_runs``, and flag each stock's best run.

    Returns one row per stock and seed, with its loss curves and how it compares to the team's runs for that company.
    The feeds are read and the features built only once, regardless of the number of seeds.
    """
    out = resolve_output_dir(spark, output_dir)
    run = TrainingRun(load_spec(spec), team, cutoff)
    fit_results = train_per_seed(
        _read_vendor_series(spark, data_dir, run), run, seeds, out
    )
    sync_run_records(spark, data_dir, out, runs_dir=out)
    team_runs = (
        Table(spark, f"{out}/tracked_runs")
        .read()
        .filter(F.lower("team") == F.lower(F.lit(team)))
    )
    best_runs = runs.select_best_runs(team_runs).selectExpr(
        "company", "runs", "run_id as best_run_id"
    )
    current_runs = runs.with_losses(team_runs).join(
        fit_results.select("run_id", "symbol", "seed", "model_name"), "run_id"
    )
    return current_runs.join(best_runs, "company", "left").selectExpr(
        *(
            "symbol",
            "int(seed) as seed",
            "company",
            "run_id",
            "model_name",
            "run_status",
        ),
        *("training_losses as training_curve", "validation_losses as validation_curve"),
        *("best_epoch", "validation_loss"),
        *("coalesce(runs, 0) as runs", "run_id <=> best_run_id as is_best"),
    )


def train_linear_per_symbol(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Fit one least-squares next-close model per stock and score every labelled bar, including the holdout set."""
    return training_job(spark, data_dir, output_dir, "next_close_linear", cutoff=cutoff)


def train_same_day_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
    seed: int = SEED,
) -> DataFrame:
    """Estimate each day's close from same-day features, using one linear model per stock and a random split."""
    return training_job(
        spark, data_dir, output_dir, "same_day_close", cutoff=cutoff, seed=seed
    )


def train_linear_pooled(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Fit one linear next-close model across all stocks, so stocks with little or no history also get forecasts.

    Saves the model as ``pooled_linear``, both in ``models`` and as an MLlib pipeline in ``pipelines``. Also writes
    ``pooled_linear_predictions`` and ``pooled_linear_metrics``.
    """
    out = resolve_output_dir(spark, output_dir)
    spec = load_spec("next_close_linear")
    name = pooled.LINEAR_MODEL
    bars = build_labeled_features(*read_vendor_feeds(spark, data_dir), spec, cutoff)
    with cached(
        bars.filter("phase is not null").select(
            *BAR_KEY, "phase", "label", *BAR_FEATURES
        )
    ) as examples:
        if examples.filter(pipelines.IS_TRAINING).isEmpty():
            return _empty_predictions(examples)
        pipeline_model = pipelines.pooled_pipeline(spec).fit(examples)
        scored = pipeline_model.transform(examples).select(*PREDICTION_COLUMNS)
        predictions, _ = run_concurrently(
            spark,
            lambda: _store_pooled_model(
                name,
                pipelines.as_stored_model(pipeline_model),
                scored,
                phase_metrics(scored),
                out,
            ),
            lambda: pipelines.PipelineStore(spark, f"{out}/pipelines").save(
                name, pipeline_model, spec
            ),
        )
    return predictions


def pipeline_forecast_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str = "next_close",
    spec: str = "next_close_ridge",
    per_stock: bool = True,
    cutoff: date = CUTOFF,
    seed: int = SEED,
    refit: bool = False,
) -> DataFrame:
    """Load an MLlib pipeline by name and score every bar, including the latest one.

    If the pipeline is not in ``pipelines`` or ``refit`` is set, it is first built from the spec, fitted and saved, with
    either one model per stock or a single pooled linear model. Upserts predictions into ``pipeline_predictions`` and
    per-phase metrics into ``pipeline_metrics``, both keyed by name. Stocks without a model get null predictions. If a
    fit is needed but there are no training rows, nothing is fitted and the result is empty.
    """
    out = resolve_output_dir(spark, output_dir)
    model_spec = load_spec(spec)
    store = pipelines.PipelineStore(spark, f"{out}/pipelines")
    bars = build_labeled_features(
        *read_vendor_feeds(spark, data_dir), model_spec, cutoff, seed
    )
    with cached(bars.select(*BAR_KEY, "phase", "label", *BAR_FEATURES)) as examples:
        if refit or store.folder(name) is None:
            if examples.filter(pipelines.IS_TRAINING).isEmpty():
                return _empty_predictions(examples)
            if per_stock:
                pipeline = pipelines.per_stock_pipeline(model_spec, seed, out)
            else:
                pipeline = pipelines.pooled_pipeline(model_spec)
            store.save(name, pipeline.fit(examples), model_spec)
        scored = (
            store.load(name)
            .transform(examples)
            .select(F.lit(name).alias("name"), *PREDICTION_COLUMNS)
        )
        predictions = (
            Table(spark, f"{out}/pipeline_predictions", ["name"])
            .upsert(scored)
            .read_last_write()
        )
    metrics = phase_metrics(predictions.filter("phase is not null"), "name")
    Table(spark, f"{out}/pipeline_metrics", ["name"]).upsert(metrics)
    return predictions.drop("name")


def train_action_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Train a next-day buy/sell classifier across all stocks, for the trader that acts on predicted classes.

    Saves the model as ``action_classifier`` and writes ``action_classifier_predictions`` and
    ``action_classifier_metrics``.
    """
    out = resolve_output_dir(spark, output_dir)
    with cached(
        pooled.action_examples(*read_vendor_feeds(spark, data_dir), cutoff)
    ) as examples:
        model = pooled.fit_action_classifier(examples.filter("phase = 'training'"))
        scored = pooled.with_predicted_action(examples, model)
        scored = scored.select(
            *BAR_KEY, "phase", "label", "buy_probability", "predicted_action"
        )
        return _store_pooled_model(
            pooled.ACTION_MODEL, model, scored, pooled.classifier_metrics(scored), out
        )


def ridge_penalty_sweep(
    spark: SparkSession,
    data_dir: str,
    exponents: tuple[int, ...] = (-4, -3, -2, -1, 0),
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Grid-search each stock's L2 penalty over powers of ten, comparing linear fits on its validation set."""
    spec = load_spec("next_close_ridge")
    bars = build_labeled_features(*read_vendor_feeds(spark, data_dir), spec, cutoff)
    return tuning.sweep_penalties(bars, spec.features, exponents)


def retrain_on_error_threshold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
    error_factor: float = 1.5,
    penalty: float = 0.001,
) -> DataFrame:
    """Monitor each stock's model monthly and retrain when its error exceeds ``error_factor`` times its training error.

    Saves every version to ``model_versions``. Returns one row per stock and month.
    """
    bars = deduplicate_broker_bars(read_landed(spark, data_dir, "broker_bars"), PRICES)
    table = Table(
        spark, f"{resolve_output_dir(spark, output_dir)}/model_versions", ["symbol"]
    )
    versions = table.upsert(
        tuning.monitor_and_retrain(bars, cutoff, error_factor, penalty)
    ).read_last_write()
    return versions.select("*", F.inline("months")).select(
        "symbol",
        "month_start",
        "model_version",
        "n_rows",
        "mae",
        "training_mae",
        "retrained",
    )


def _read_vendor_series(
    spark: SparkSession, data_dir: str, run: TrainingRun
) -> DataFrame:
    bars = build_labeled_features(
        *read_vendor_feeds(spark, data_dir), run.spec, run.cutoff, run.seed
    )
    return as_stock_series(
        bars, read_landed(spark, data_dir, "symbol_directory", optional=True), "vendor"
    )


def _empty_predictions(examples: DataFrame) -> DataFrame:
    return (
        examples.withColumn("prediction", F.col("label"))
        .select(*PREDICTION_COLUMNS)
        .filter("false")
    )


def _store_pooled_model(
    name: str, model: dict, predictions: DataFrame, metrics: DataFrame, out: str
) -> DataFrame:
    spark = predictions.sparkSession
    predictions_table, *_ = run_concurrently(
        spark,
        lambda: Table(spark, f"{out}/{name}_predictions").overwrite(predictions),
        lambda: Table(spark, f"{out}/{name}_metrics").overwrite(metrics),
        lambda: ModelStore(spark, f"{out}/models").save_one(name, model),
    )
    return predictions_table.read()
