"""Incremental refresh of the monitoring reports from new prediction log entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.operators import error_moments
from closebell.operators.profiles import PROFILE_COLUMNS, build_log_reports
from closebell.plans.monitoring import report_table
from closebell.session import cached, materialize, run_concurrently
from closebell.sources.prediction_log import PredictionLog
from closebell.sources.schemas import LOG_KEY
from closebell.sources.tables import Table


def refresh_reports(
    log: PredictionLog, requested_logs: DataFrame, out: str, reprofile: bool = False
) -> Table:
    """Upsert reports for the requested logs that have at least two days.

    Accuracy metrics are derived from each log's error moments. Exact quantiles and modes cannot be derived from
    moments, so a report keeps its existing summary and column profiles, which are current as of their ``last_date``.
    They are computed for a log's first report, or for all requested logs if ``reprofile`` is set, which requires a
    full scan of those logs.
    """
    reports = report_table(log.spark, out)
    join_keys = list(LOG_KEY)
    if reprofile or not reports.exists():
        full_reports = build_log_reports(
            log.read().join(requested_logs, join_keys, "left_semi")
        )
        run_concurrently(
            log.spark,
            lambda: reports.upsert(full_reports),
            lambda: refresh_error_moments(log, out),
        )
        return reports
    states = (
        refresh_error_moments(log, out)
        .filter("size(days) >= 2")
        .join(requested_logs, join_keys, "left_semi")
    )
    profiles = reports.read().select(*join_keys, *PROFILE_COLUMNS)
    report_rows = error_moments.compute_state_metrics(states).join(profiles, join_keys)
    unreported_logs = states.join(profiles, join_keys, "left_anti")
    if start_date := unreported_logs.agg(F.min(F.col("days")[0])).first()[0]:
        unreported_entries = (
            log.read()
            .filter(F.col("bar_date") >= start_date)
            .join(unreported_logs, join_keys, "left_semi")
        )
        report_rows = report_rows.unionByName(build_log_reports(unreported_entries))
    return reports.upsert(report_rows)


def refresh_error_moments(log: PredictionLog, out: str) -> DataFrame:
    """Update the ``error_moments`` table with new log entries appended by any job, and return its rows.

    The new states and their high-water mark (the last append number) are committed atomically, so no entry is counted
    twice.
    """
    table = Table(log.spark, f"{out}/error_moments", LOG_KEY)
    entries = log.read()
    high_water_mark = F.lit(log.last_append_no())
    if not table.exists():
        return table.overwrite(
            error_moments.compute_log_states(entries).withColumn(
                "through", high_water_mark
            )
        ).read()
    states = table.read()
    is_new = F.col("append_no") > (states.agg(F.max("through")).first()[0] or 0)
    with cached(
        error_moments.get_affected_states(states, entries.filter(is_new))
    ) as affected_states:
        # Safe to collect to the driver: the result is bounded by the number of calendar days.
        affected_days = (
            affected_states.select(F.explode("affected_days").alias("day"))
            .agg(F.collect_set("day"))
            .first()[0]
        )
        if not affected_days:
            return states
        updated_states = materialize(
            error_moments.update_states(
                affected_states, log.around(affected_days), is_new
            ),
            out,
        )
    exact_states = updated_states.filter("is_exact").drop("is_exact")
    inexact_states = updated_states.filter("not is_exact")
    if not inexact_states.isEmpty():
        exact_states = exact_states.unionByName(
            error_moments.compute_log_states(
                entries.join(inexact_states, list(LOG_KEY), "left_semi")
            )
        )
    return table.upsert(exact_states.withColumn("through", high_water_mark)).read()
