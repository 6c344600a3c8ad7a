"""Jobs that score with stored models, exchange data with external model services and maintain the prediction logs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.learning.deployment import (
    DEPLOY,
    RETIRE,
    apply_requests,
    latest_model_per_slot,
)
from closebell.learning.examples import CUTOFF, build_labeled_features
from closebell.learning.scoring import model_output, score_histories
from closebell.learning.spec import load_spec
from closebell.learning.store import ModelStore, catalog, read_models
from closebell.operators import responses
from closebell.operators.accuracy import error_metrics
from closebell.operators.directory import with_company
from closebell.operators.features import (
    build_filled_features,
    build_latest_vendor_features,
)
from closebell.operators.feeds import deduplicate_vendor_bars
from closebell.operators.gate import in_bounds
from closebell.operators.logs import DAY_KEY, as_log_entries, summarize_log_merge
from closebell.operators.skew import join_skewed
from closebell.session import cached, materialize, resolve_output_dir, run_concurrently
from closebell.sources.feed_history import FeedHistory
from closebell.sources.intake import IncrementalFileTracker
from closebell.sources.landed import read_landed, read_vendor_feeds
from closebell.sources.prediction_log import open_log
from closebell.sources.schemas import BAR_FEATURES, BAR_KEY
from closebell.sources.tables import Table


def serve_latest_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
    model_names: tuple[str, ...] = (),
) -> DataFrame:
    """Score each stock's latest feature row with every deployed model, or only those in ``model_names``.

    A model that cannot produce a prediction reports the reason in ``status`` without blocking the others. All rows are
    written with their input features to ``served_predictions``.
    """
    out = resolve_output_dir(spark, output_dir)
    models = read_models(spark, data_dir, store_dir, model_names).filter(
        F.col("serving") | bool(model_names)
    )
    models_with_features = join_skewed(
        models,
        build_latest_vendor_features(*read_vendor_feeds(spark, data_dir), out),
        "symbol",
        "left",
    )
    status = (
        F.when(~F.col("serving"), "not_serving")
        .when(~F.col("well_formed"), "bad_model")
        .when(F.isnull("bar_date"), "no_data")
        .when(~in_bounds(), "rejected")
        .otherwise("scored")
    )
    scored = models_with_features.withColumns(
        {"status": status, "prediction": F.when(status == "scored", model_output())}
    )
    predictions = with_company(
        scored, read_landed(spark, data_dir, "symbol_directory")
    ).selectExpr(
        "model_name",
        "team",
        "symbol",
        "concat_ws('_', team, company, model_name) as service_name",
        "lower(model_name) as image_name",
        "status",
        "bar_date",
        *BAR_FEATURES,
        "prediction",
    )
    stored_predictions = (
        Table(spark, f"{out}/served_predictions").overwrite(predictions).read()
    )
    return stored_predictions.drop(
        *(name for name in BAR_FEATURES if name != "close_px")
    )


def score_full_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply every deployed model to every bar of its stock."""
    bars, indicators = read_vendor_feeds(spark, data_dir)
    models = read_models(spark, data_dir, store_dir).filter("serving")
    scored = score_histories(
        models,
        build_filled_features(deduplicate_vendor_bars(bars), indicators),
        ["bar_date", "close_px"],
    )
    return scored.select("model_name", *BAR_KEY, "close_px", "prediction")


def evaluate_saved_models(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Evaluate every valid model on each data split (``phase``) of its stock against a naive no-change baseline."""
    labeled_features = build_labeled_features(
        *read_vendor_feeds(spark, data_dir), load_spec("next_close_network"), cutoff
    )
    models = read_models(spark, data_dir, store_dir)
    scored = score_histories(
        models,
        labeled_features.filter("phase is not null"),
        ["phase", "label", "close_px"],
    )
    return (
        scored.withColumn("error", F.expr("prediction - label"))
        .groupBy("model_name", "symbol", "phase")
        .agg(
            F.expr("count(*) as n_rows"),
            *error_metrics(["mean_error", "mae", "rmse"]),
            F.expr("avg(abs(close_px - label)) as naive_mae"),
        )
    )


def model_store_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the landed models by name to the ``models`` store, and list each model's shape, validity and version."""
    store = ModelStore(spark, f"{resolve_output_dir(spark, output_dir)}/models")
    return catalog(store.save(read_landed(spark, data_dir, "saved_models")).read())


def deploy_models_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deploy: tuple[str, ...] = (),
    retire: tuple[str, ...] = (),
) -> DataFrame:
    """Deploy stored models by name, without training, and retire those previously serving the same team and stock.

    Landed models missing from the ``models`` store in the output directory are added first. If no names are given,
    each team's latest model for each stock is deployed. ``deployment`` records every outcome, including unknown names
    and rejected models, which do not block other requests. Returns one row per stored model.
    """
    out = resolve_output_dir(spark, output_dir)
    store = ModelStore(spark, f"{out}/models")
    landed_models = read_landed(
        spark, data_dir, "saved_models", optional=store.exists()
    )
    store.save(
        landed_models.join(store.read(), "model_name", "left_anti")
        if store.exists()
        else landed_models
    )
    if explicit_requests := [(name, DEPLOY) for name in deploy] + [
        (name, RETIRE) for name in retire
    ]:
        requests = spark.createDataFrame(
            explicit_requests, "model_name string, request string"
        )
    else:
        requests = latest_model_per_slot(
            store.read().filter("symbol is not null")
        ).withColumn("request", F.lit(DEPLOY))
    report = apply_requests(store, requests, out)
    stored_models = store.read().select("model_name", "serving")
    return stored_models.join(report.drop("serving"), "model_name").select(
        *report.columns
    )


def scoring_payloads(
    spark: SparkSession, data_dir: str, scratch_dir: str | None = None
) -> DataFrame:
    """Build a JSON request payload for external model services from each stock's latest feature row.

    The latest bars are materialized in ``scratch_dir``, which defaults to the shared directory.
    """
    latest_features = build_latest_vendor_features(
        *read_vendor_feeds(spark, data_dir), scratch_dir
    )
    return responses.with_payload(latest_features).select(
        *BAR_KEY, "close_px", "payload"
    )


def attach_model_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each model service response and join it to the corresponding bar."""
    parsed_responses = responses.parse_responses(
        read_landed(spark, data_dir, "model_responses")
    )
    return responses.attach_bars(
        parsed_responses,
        deduplicate_vendor_bars(read_landed(spark, data_dir, "vendor_bars")),
    ).select(
        "response_id",
        *DAY_KEY,
        "status",
        "has_bar",
        "open_px",
        "close_px",
        "prediction",
        "predicted_action",
    )


def append_prediction_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append model service responses to the stored ``prediction_log``, skipping days that are already logged.

    A response for a new log creates it, and responses without a forecast go to ``quarantined_responses``. Only new
    response files are parsed, and they are joined only to their own stocks' bars, which are stored in
    ``answered_bars``. Returns one row per log with its landed days, the days appended since, and its latest forecast.
    """
    out = resolve_output_dir(spark, output_dir)
    file_tracker = IncrementalFileTracker(
        spark, data_dir, f"{out}/absorbed_response_files", ["model_responses"]
    )
    with cached(
        responses.parse_responses(file_tracker.new_rows("model_responses"))
    ) as parsed_responses:
        quarantine = Table(spark, f"{out}/quarantined_responses", ["response_id"])
        log, bar_history, usable_responses, _ = run_concurrently(
            spark,
            lambda: open_log(spark, out, data_dir),
            lambda: FeedHistory(spark, f"{out}/answered_bars", "vendor_bars").follow(
                data_dir
            ),
            lambda: materialize(
                responses.get_first_usable_responses(parsed_responses), out
            ),
            lambda: quarantine.append_new(
                responses.unusable_responses(parsed_responses), rising="response_id"
            ),
        )
    if not usable_responses.isEmpty():
        entries = as_log_entries(
            responses.attach_bars(
                usable_responses,
                deduplicate_vendor_bars(bar_history.of_stocks(usable_responses)),
            )
        )
        log.append_new(materialize(entries, out), rising="bar_date")
    file_tracker.confirm()
    return summarize_log_merge(log.read())
