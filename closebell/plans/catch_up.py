"""Backfill the prediction logs of deployed models after missed runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.functions.dates import utc_date
from closebell.functions.numbers import finite_or_null
from closebell.learning.scoring import model_validation_error, score_histories
from closebell.learning.store import read_models
from closebell.operators import gate
from closebell.operators.features import build_filled_features
from closebell.operators.feeds import get_readings_for_bars, deduplicate_vendor_bars
from closebell.operators.logs import (
    DAY_KEY,
    as_log_entries,
    deduplicate_log,
    missed_days,
)
from closebell.operators.profiles import build_log_reports
from closebell.operators.series import date_ordered_window
from closebell.operators.skew import join_skewed
from closebell.plans.monitoring import report_table
from closebell.session import materialize, resolve_output_dir, run_concurrently
from closebell.sources.landed import read_vendor_feeds
from closebell.sources.prediction_log import open_log
from closebell.sources.schemas import BAR_FEATURES, BAR_KEY, LOG_KEY
from closebell.sources.tables import Table


def catch_up_logs_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
    ranges: tuple[gate.PriceRange, ...] = (),
) -> DataFrame:
    """Backfill missing trading days in each deployed model's log, so every forecast pairs with the next day's close.

    An unlogged day counts as missed if the model's stock has a bar for it and the model had been trained by then. Each
    day's bar is validated, and if it passes, its inputs and forecast are appended to the weekday run's
    ``prediction_log``. Logged days are never modified. Only backfilled logs get a new row in ``reports``.

    ``missed_days`` lists this run's days, with a reason for rejected ones, and ``broken_models`` lists the serving
    models that fail validation. Returns the missed days with their forecasts and the next logged close as ``target``.
    """
    out = resolve_output_dir(spark, output_dir)
    vendor_bars, indicators = read_vendor_feeds(spark, data_dir)
    models = read_models(spark, data_dir, store_dir).filter("serving")
    reason = F.when(~F.col("well_formed"), model_validation_error()).alias("reason")
    log, bars, model_checks = run_concurrently(
        spark,
        lambda: open_log(spark, out, data_dir),
        lambda: materialize(deduplicate_vendor_bars(vendor_bars), out),
        lambda: materialize(
            models.select(*LOG_KEY, utc_date("trained_at").alias("first_date"), reason),
            out,
        ),
    )
    gaps, _ = run_concurrently(
        spark,
        lambda: materialize(
            missed_days(model_checks.filter("reason is null"), bars, log.read()), out
        ),
        lambda: Table(spark, f"{out}/broken_models").overwrite(
            model_checks.filter("reason is not null").drop("first_date")
        ),
    )

    gap_bars = bars.join(gaps.select(*BAR_KEY).distinct(), list(BAR_KEY), "left_semi")
    validated = gate.with_verdict(
        build_filled_features(gap_bars, get_readings_for_bars(gap_bars, indicators)),
        ranges=ranges,
    )
    validated = materialize(
        validated.select(
            *BAR_KEY, *BAR_FEATURES, "accepted", "reason", *gate.VIOLATION_FIELDS
        ),
        out,
    )
    gap_models = models.join(
        gaps.select("model_name").distinct(), "model_name", "left_semi"
    )
    forecasts = score_histories(
        gap_models.withColumn("well_formed", F.lit(True)),
        validated.filter("accepted"),
        ["bar_date"],
    )
    scored = join_skewed(gaps, validated, BAR_KEY).join(
        forecasts, ["model_name", *BAR_KEY], "left"
    )
    missed = (
        Table(spark, f"{out}/missed_days")
        .overwrite(scored.withColumnRenamed("accepted", "appended"))
        .read()
    )

    # Append to the log last, so a restart before that point finds the same missing days and writes the same reports.
    new_entries = as_log_entries(missed.filter("appended"))
    affected_keys = new_entries.select(*LOG_KEY).distinct()
    backfilled = as_log_entries(
        log.read().join(affected_keys, list(LOG_KEY), "left_semi")
    ).union(new_entries)
    report_table(spark, out).upsert(build_log_reports(backfilled))
    log.append(new_entries)

    target = F.lead("close_px").over(date_ordered_window(LOG_KEY)).alias("target")
    return missed.join(
        deduplicate_log(backfilled, ["close_px"]).select(*DAY_KEY, target),
        list(DAY_KEY),
        "left",
    ).select(
        "model_name",
        "team",
        *BAR_KEY,
        "appended",
        finite_or_null("prediction").alias("prediction"),
        "target",
    )
