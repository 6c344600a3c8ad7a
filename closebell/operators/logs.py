"""Prediction logs: one series of model inputs and forecasts per team, model and stock."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.names import UNKNOWN_SYMBOL
from closebell.functions.numbers import finite_or_null
from closebell.operators.series import (
    date_ordered_window,
    get_latest_rows,
    nullify_non_finite,
)
from closebell.operators.skew import join_skewed
from closebell.sources.schemas import BAR_VALUES, INDICATORS, LOG_KEY, SCHEMAS

LOG_NUMBERS = (*BAR_VALUES, *INDICATORS, "prediction")
LOG_VALUES = (*LOG_NUMBERS, "predicted_action")
DAY_KEY = (*LOG_KEY, "bar_date")

# Rows that this library appends have no entry id. They only fill free days, and yield to a later landed entry.
ENTRY_ORDER = "coalesce(entry_id, -9223372036854775808L) as entry_id"


def as_log_entries(forecasts: DataFrame) -> DataFrame:
    """Forecasts in the layout of the log; what they do not hold is null."""
    given = set(forecasts.columns)
    columns = SCHEMAS["prediction_log"].items()
    return forecasts.selectExpr(
        *(
            name if name in given else f"cast(null as {kind}) as {name}"
            for name, kind in columns
        )
    )


def deduplicate_log(
    log: DataFrame, values: Sequence[str] = LOG_VALUES, keys: Sequence[str] = LOG_KEY
) -> DataFrame:
    """One row per log and day with the given values of its last entry, and the day's number of ``entries``."""
    entries = log.selectExpr(*keys, "bar_date", ENTRY_ORDER, *values)
    days = get_latest_rows(
        entries, [*keys, "bar_date"], ["entry_id"], F.count("*").alias("entries")
    )
    return nullify_non_finite(days, [name for name in values if name in LOG_NUMBERS])


def missed_days(expected_logs: DataFrame, bars: DataFrame, log: DataFrame) -> DataFrame:
    """For each expected log, the days from its ``first_date`` on that its stock has a bar for and that it lacks.

    The days meet as one set per stock and one per log, so a stock's bars are not repeated for each of its models.
    """
    traded = bars.groupBy("symbol").agg(F.collect_set("bar_date").alias("traded"))
    logged = log.groupBy(*LOG_KEY).agg(F.collect_set("bar_date").alias("logged"))
    calendars = join_skewed(
        expected_logs.join(logged, list(LOG_KEY), "left"), traded, "symbol"
    )
    missed = "array_except(filter(traded, day -> day >= first_date), coalesce(logged, array()))"
    return calendars.selectExpr(*LOG_KEY, f"explode({missed}) as bar_date")


def summarize_log_merge(log: DataFrame) -> DataFrame:
    """Per stored log: its days from landed entries, the days that were appended to those, and its newest forecast."""
    entries = log.selectExpr(
        *DAY_KEY,
        "entry_id is not null as landed",
        ENTRY_ORDER,
        "prediction",
        "predicted_action",
    )
    logs = get_latest_rows(
        entries,
        LOG_KEY,
        ["bar_date", "entry_id"],
        F.expr(
            "bigint(size(collect_set(bar_date) filter (where landed))) as days_before"
        ),
        F.expr("size(collect_set(bar_date)) as days"),
    )
    return nullify_non_finite(logs, ["prediction"]).selectExpr(
        *LOG_KEY,
        "days_before",
        "days - days_before as days_added",
        "bar_date as last_date",
        "prediction as last_prediction",
        "predicted_action as last_action",
    )


def with_previous_forecast(days: DataFrame, keys: Sequence[str] = LOG_KEY) -> DataFrame:
    """Put each day's close, as ``target``, next to the forecast of the logged day before, ``predicted_on``."""
    history = date_ordered_window(keys)
    paired = days.withColumns(
        {
            "predicted_on": F.lag("bar_date").over(history),
            "prediction": F.lag("prediction").over(history),
        }
    )
    return paired.selectExpr(
        "*", "close_px as target", "prediction - close_px as error"
    )


def align_forecasts_with_targets(
    log: DataFrame, other_values: Sequence[str] = (), keys: Sequence[str] = LOG_KEY
) -> DataFrame:
    """Every logged day but the first, with its target, the forecast for it, the ``error`` and ``other_values``."""
    days = deduplicate_log(
        log, list(dict.fromkeys(["close_px", "prediction", *other_values])), keys
    )
    return with_previous_forecast(days, keys).filter("predicted_on is not null")


def with_baseline_flag(aligned: DataFrame) -> DataFrame:
    """Add ``is_baseline``, true for the earlier half of each log; an odd row counts to the later half."""
    history = date_ordered_window(LOG_KEY)
    whole = history.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return aligned.withColumn(
        "is_baseline", 2 * F.row_number().over(history) <= F.count("*").over(whole)
    )


def get_current_forecasts(log: DataFrame, count_models: bool = False) -> DataFrame:
    """The forecast that each team acts on per stock: the newest day's, then that of the greatest model name.

    Teams are lower-cased, and logs of unidentified stocks are left out.
    """
    # Joins on the team add this null filter anyway. Stating it keeps all uses alike, so they share one scan.
    entries = log.filter(
        F.isnotnull(F.lower("team")) & (F.col("symbol") != UNKNOWN_SYMBOL)
    ).selectExpr(
        "lower(team) as team",
        "symbol",
        "model_name",
        "bar_date",
        ENTRY_ORDER,
        "prediction",
        "predicted_action",
    )
    counts = []
    if count_models:
        entries = get_latest_rows(entries, LOG_KEY, ["bar_date", "entry_id"])
        counts = [F.count("*").alias("models")]
    current = get_latest_rows(
        entries, ["team", "symbol"], ["bar_date", "model_name", "entry_id"], *counts
    )
    return current.withColumn("prediction", finite_or_null("prediction")).drop(
        "entry_id"
    )


def get_forecast_symbols(log: DataFrame) -> DataFrame:
    """The stocks that each lower-cased team keeps a log for."""
    return (
        log.filter(F.col("symbol") != UNKNOWN_SYMBOL)
        .selectExpr("lower(team) as team", "symbol")
        .distinct()
    )
