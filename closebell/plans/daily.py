"""End-to-end pipeline jobs.

Each stage commits to a table that the next stage reads, which truncates the lineage. Every write either replaces or
skips existing keys, so an interrupted run can be completed by rerunning it.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.functions.dates import as_utc
from closebell.learning import pooled
from closebell.learning.examples import CUTOFF, prepare_stored_series
from closebell.learning.scoring import score_bars
from closebell.learning.spec import load_spec
from closebell.learning.store import ModelStore, deployed, read_models
from closebell.learning.training_run import DEFAULT_TEAM, TrainingRun, train_series
from closebell.operators.gate import PriceRange
from closebell.operators.logs import DAY_KEY, as_log_entries
from closebell.operators.series import union_all
from closebell.operators.signals import THRESHOLD
from closebell.plans.ingest import PublishedTables, publish_features
from closebell.plans.running_reports import refresh_reports
from closebell.plans.trading import (
    PREDICTION_TYPES,
    MarketSnapshot,
    check_trade_settings,
    run_trading_stage,
)
from closebell.plans.training import train_action_classifier, train_linear_pooled
from closebell.plans.versioning import record_written_files
from closebell.session import broadcast_if_small, resolve_output_dir, run_concurrently
from closebell.sources.landed import empty_table, read_vendor_feeds
from closebell.sources.prediction_log import PredictionLog, open_log
from closebell.sources.schemas import BAR_FEATURES, BAR_KEY, LOG_KEY
from closebell.sources.tables import Table

ACTION_TEAM = "pooled_actions"

_POOLED_COLUMNS = (*BAR_KEY, "close_px", "prediction", "predicted_action")


def daily_production_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
    run_at: datetime | None = None,
    ranges: tuple[PriceRange, ...] = (),
    reprofile: bool = False,
) -> DataFrame:
    """Run the weekday job: validate and publish features, score the latest bars, log predictions and refresh reports.

    Writes the same tables as ``publish_vendor_features``, then ``scores``, ``prediction_log`` and ``reports``, and
    records the hashes of the new files in ``manifest`` under ``run_at``. Returns one row per scored model with its
    forecast, whether it was appended to the log, and the log's accuracy to date.

    Report metrics are updated incrementally through ``error_moments``, without rescanning the log. Column profiles date
    from the report's first day or the last ``monitoring_report_job``; set ``reprofile`` to recompute them.
    """
    out = resolve_output_dir(spark, output_dir)
    run_at = as_utc(run_at)
    published, log = _ingest(spark, data_dir, out, ranges)
    scores = _score_and_log(
        published, read_models(spark, data_dir, store_dir), log, out, run_at
    )
    return _publish_run_reports(published, scores, log, out, run_at, reprofile)


def feeds_to_orders_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
    run_at: datetime | None = None,
    threshold: float = THRESHOLD,
    ranges: tuple[PriceRange, ...] = (),
) -> DataFrame:
    """Run the weekday job, then generate orders for every account by its prediction type, in one restartable run.

    Trading reads the stored log, so it uses this run's forecasts. Returns the orders for ``run_at``'s UTC date.
    """
    out, run_at = resolve_output_dir(spark, output_dir), as_utc(run_at)
    check_trade_settings(run_at.date(), threshold=threshold)
    published, log = _ingest(spark, data_dir, out, ranges)
    scores = _score_and_log(
        published, read_models(spark, data_dir, store_dir), log, out, run_at
    )
    orders, _ = run_concurrently(
        spark,
        lambda: run_trading_stage(
            MarketSnapshot(spark, data_dir, log.read()),
            out,
            run_at.date(),
            PREDICTION_TYPES,
            threshold,
        ),
        lambda: _publish_run_reports(published, scores, log, out, run_at),
    )
    return orders


def cold_start_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: str = "next_close_network",
    team: str = DEFAULT_TEAM,
    cutoff: date = CUTOFF,
    run_at: datetime | None = None,
) -> DataFrame:
    """Bootstrap from the vendor feeds alone: initialize the stores, ingest, train, deploy, predict and report.

    Models are trained on the published features, and only for accepted stocks with no deployed model. Later runs
    therefore append to the same logs, and a log gets its first report on its second day. Returns one row per stock with
    a ``status``: ``rejected`` by the quality gate, ``no_model`` (insufficient history), ``predicted``, or ``reported``.
    """
    out = resolve_output_dir(spark, output_dir)
    run_at = as_utc(run_at)
    run = TrainingRun(load_spec(spec), team, cutoff)
    store = ModelStore(spark, f"{out}/models")
    published, log = run_concurrently(
        spark,
        lambda: publish_features(spark, data_dir, out),
        lambda: open_log(spark, out),
    )
    training_features = published.accepted(published.features)
    if store.exists():
        deployed_models = deployed(store.read()).filter(
            F.lower("team") == F.lower(F.lit(team))
        )
        training_features = training_features.join(
            deployed_models, "symbol", "left_anti"
        )
    train_series(
        prepare_stored_series(training_features, run.spec, cutoff),
        run,
        out,
        deploy=True,
    )
    scores = _score_and_log(published, store.read(), log, out, run_at)
    results = _publish_run_reports(published, scores, log, out, run_at)

    status = (
        F.when(F.isnull("model_name"), "no_model")
        .when(F.col("pairs") > 0, "reported")
        .otherwise("predicted")
    )
    accepted = (
        _get_latest_accepted_rows(published)
        .select(*BAR_KEY)
        .join(results, list(BAR_KEY), "left")
        .withColumn("status", status)
    )
    rejected = published.rejected.read().selectExpr(*BAR_KEY, "'rejected' as status")
    stocks = accepted.unionByName(rejected, allowMissingColumns=True)
    return stocks.select(
        *BAR_KEY,
        "status",
        "model_name",
        "prediction",
        "appended",
        "pairs",
        "mae",
        "mse",
    )


def pooled_forecast_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    team: str = DEFAULT_TEAM,
    action_team: str = ACTION_TEAM,
    cutoff: date = CUTOFF,
    refit: bool = False,
) -> DataFrame:
    """Predict a price and an action for every stock that passes the quality gate, regardless of history length.

    Uses the two pooled models in the output directory's model store. They are trained up to ``cutoff`` if missing or if
    ``refit`` is set; without training rows the result is empty. Prices are written to ``prediction_log`` under
    ``team``, where a stock's own model takes precedence. A team trades on one log per stock, so actions are logged
    under a separate team, ``action_team``, for accounts that use class predictions.
    """
    if team.lower() == action_team.lower():
        raise ValueError(
            "The actions need a team of their own, or the price forecasts would hide them"
        )
    out = resolve_output_dir(spark, output_dir)
    store = ModelStore(spark, f"{out}/models")
    if refit or not store.holds(pooled.LINEAR_MODEL):
        train_linear_pooled(spark, data_dir, out, cutoff)
    if not store.holds(pooled.LINEAR_MODEL):
        return empty_table(spark, "prediction_log").select(*_POOLED_COLUMNS)
    if refit or not store.holds(pooled.ACTION_MODEL):
        train_action_classifier(spark, data_dir, out, cutoff)

    models = store.load(pooled.LINEAR_MODEL), store.load(pooled.ACTION_MODEL)
    forecasts = pooled.latest_forecasts(
        *read_vendor_feeds(spark, data_dir), *models, out
    )
    forecasts = forecasts.select(
        *BAR_KEY, *BAR_FEATURES, "prediction", "predicted_action"
    )
    stored_forecasts = (
        Table(spark, f"{out}/pooled_forecasts").overwrite(forecasts).read()
    )

    def build_log_entries(
        team_name: str, model_name: str, drop_column: str
    ) -> DataFrame:
        key_columns = {"team": F.lit(team_name), "model_name": F.lit(model_name)}
        return as_log_entries(
            stored_forecasts.drop(drop_column).withColumns(key_columns)
        )

    prices = build_log_entries(
        team, pooled.LINEAR_MODEL, drop_column="predicted_action"
    )
    actions = build_log_entries(
        action_team, pooled.ACTION_MODEL, drop_column="prediction"
    )
    open_log(spark, out).append_new(prices.union(actions), rising="bar_date")
    return stored_forecasts.select(*_POOLED_COLUMNS)


def _ingest(
    spark: SparkSession, data_dir: str, out: str, ranges: tuple[PriceRange, ...]
) -> tuple[PublishedTables, PredictionLog]:
    """Update the published features and the prediction log from the landed data, and return both."""
    return run_concurrently(
        spark,
        lambda: publish_features(spark, data_dir, out, ranges=ranges),
        lambda: open_log(spark, out, data_dir),
    )


def _get_latest_accepted_rows(published: PublishedTables) -> DataFrame:
    """Return the latest row for each stock that passed the quality gate in this run."""
    return published.accepted(published.newest).select(*BAR_KEY, *BAR_FEATURES)


def _score_and_log(
    published: PublishedTables,
    models: DataFrame,
    log: PredictionLog,
    out: str,
    run_at: datetime,
) -> Table:
    """Score the latest bars, write them to ``scores``, and append predictions for dates not yet in their log.

    A date logged by a previous attempt of the same run still counts as ``appended``.
    """
    latest_bars = _get_latest_accepted_rows(published)
    scores = Table(log.spark, f"{out}/scores")
    # Distinct dates are few enough to collect. Listing them prunes the log scan, even if one of them is very old.
    bar_dates = latest_bars.agg(F.collect_set("bar_date")).first()[0]
    existing_entries = log.around(bar_dates).join(
        latest_bars, list(BAR_KEY), "left_semi"
    )
    flag_dfs = [existing_entries.selectExpr(*DAY_KEY, "true as logged", "false as own")]
    if scores.exists():
        previous_attempt = scores.read().filter(
            F.col("appended") & (F.col("run_at") == run_at)
        )
        flag_dfs.append(
            previous_attempt.selectExpr(*DAY_KEY, "false as logged", "true as own")
        )
    log_flags = (
        union_all(flag_dfs)
        .groupBy(*DAY_KEY)
        .agg(F.max("logged").alias("logged"), F.max("own").alias("own"))
    )
    scored = score_bars(deployed(models), broadcast_if_small(latest_bars))
    scored = scored.join(log_flags, list(DAY_KEY), "left").fillna(
        False, ["logged", "own"]
    )
    scores.overwrite(
        scored.withColumns(
            {"appended": F.expr("own or not logged"), "run_at": F.lit(run_at)}
        ).drop("own")
    )
    log.append(as_log_entries(scores.read().filter("not logged")))
    return scores


def _publish_run_reports(
    published: PublishedTables,
    scores: Table,
    log: PredictionLog,
    out: str,
    run_at: datetime,
    reprofile: bool = False,
) -> DataFrame:
    """Refresh the reports of the scored logs, version the run's files, and return the scores with accuracy metrics."""
    spark, scored = log.spark, scores.read()
    reports = refresh_reports(log, scored, out, reprofile)
    record_written_files(
        spark, out, [*published, scores, log, reports], "daily_run", run_at
    )
    return scored.join(reports.read_last_write(), list(LOG_KEY), "left").selectExpr(
        "model_name",
        "team",
        *BAR_KEY,
        "prediction",
        "appended",
        "coalesce(pairs, 0) as pairs",
        "mae",
        "mse",
    )
