"""Forecast accuracy metrics. Unless noted, inputs have ``target`` and ``error`` (forecast minus target) columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.names import UNKNOWN_SYMBOL
from closebell.functions.samples import SKETCH_ACCURACY, mean, quantile, sorted_sample
from closebell.operators.features import recommendation
from closebell.operators.series import date_ordered_window
from closebell.operators.skew import with_distributed_row_number
from closebell.sources.schemas import LOG_KEY

# Error increases within this tolerance are treated as rounding noise.
ERROR_TOLERANCE = 1e-6

# Approximate relative width of the error buckets used to rank teams within a stock.
RANKING_BAND = 1e-4

_PAIRED_TARGET = "if(error is null, null, target)"
ERROR_METRICS = {
    "pairs": "count(error)",
    "mean_error": "avg(error)",
    "mae": "avg(abs(error))",
    "mse": "avg(error * error)",
    "rmse": "sqrt(avg(error * error))",
    "max_abs_error": "max(abs(error))",
    "error_std": "stddev_samp(error)",
    "mape": "avg(try_divide(100 * abs(error), abs(target)))",
    "r2": f"""if(min({_PAIRED_TARGET}) < max({_PAIRED_TARGET}),
                 1 - try_divide(avg(error * error), var_pop({_PAIRED_TARGET})), null)""",
}


def error_metrics(names: Sequence[str] = tuple(ERROR_METRICS)) -> list[Column]:
    """Return aggregate expressions for the named regression metrics. Rows with a null error are ignored."""
    return [F.expr(f"{ERROR_METRICS[name]} as {name}") for name in names]


def normalize_action(action_col: str) -> Column:
    """Map anything but an exact ``buy``, ``sell`` or ``hold`` to ``other``, preserving nulls."""
    return F.expr(
        f"if({action_col} not in ('buy', 'sell', 'hold'), 'other', {action_col})"
    )


def with_running_errors(aligned: DataFrame) -> DataFrame:
    """Add each log's cumulative MAE and MSE as of each day."""
    running_window = date_ordered_window(LOG_KEY).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return aligned.withColumns(
        {
            f"running_{name}": F.expr(ERROR_METRICS[name]).over(running_window)
            for name in ("mae", "mse")
        }
    )


def compute_error_histogram(aligned: DataFrame, bins: int = 10) -> DataFrame:
    """Count each log's errors in equal-width bins between its minimum and maximum error. Empty bins are omitted."""
    log_window = Window.partitionBy(*LOG_KEY)
    errors = aligned.filter("error is not null").withColumns(
        {
            "low": F.min("error").over(log_window),
            "high": F.max("error").over(log_window),
        }
    )
    bin_no = F.expr(
        f"if(high = low, 0, int(least({bins - 1}, floor({bins} * (error - low) / (high - low)))))"
    )
    counts = errors.groupBy(*LOG_KEY, "low", "high", bin_no.alias("bin_no")).count()
    return counts.selectExpr(
        *LOG_KEY,
        "bin_no",
        f"low + bin_no * (high - low) / {bins} as bin_low",
        f"(high - low) / {bins} as bin_width",
        "count as pairs",
    )


def compute_tail_errors(aligned: DataFrame) -> DataFrame:
    """Compute each log's exact error quantiles and its mean error in the bottom 5%, the middle and the top 5%."""
    log_errors = (
        aligned.filter("error is not null")
        .groupBy(*LOG_KEY)
        .agg(F.expr(f"{sorted_sample('error')} as errors"))
    )
    with_sizes = log_errors.selectExpr(
        "*", "size(errors) as n", "int((size(errors) + 19) div 20) as tail"
    )
    return with_sizes.selectExpr(
        *LOG_KEY,
        "bigint(n) as pairs",
        *(
            f"{quantile('errors', percentile / 100)} as q{percentile:02d}"
            for percentile in (5, 50, 95)
        ),
        f"{mean('slice(errors, 1, tail)')} as low_mean",
        f"{mean('slice(errors, tail + 1, greatest(n - 2 * tail, 0))')} as middle_mean",
        f"{mean('slice(errors, -tail, tail)')} as high_mean",
    )


def percent_error_quantiles(aligned: DataFrame) -> DataFrame:
    """Compute percent error quantiles per stock. They are approximate because a stock may have any number of logs."""
    percent_error = F.expr("100 * error / abs(target)")
    stock_quantiles = (
        aligned.filter("error is not null and target != 0")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("pairs"),
            F.percentile_approx(
                percent_error, [0.05, 0.5, 0.95], SKETCH_ACCURACY
            ).alias("q"),
        )
    )
    return stock_quantiles.selectExpr(
        "symbol", "pairs", "q[0] as q05", "q[1] as q50", "q[2] as q95"
    )


def rank_teams(aligned: DataFrame) -> DataFrame:
    """Rank teams within each stock by MAPE, pooled across all of a team's logs."""
    pairs = aligned.filter("error is not null and target != 0").filter(
        F.col("symbol") != UNKNOWN_SYMBOL
    )
    log_totals = pairs.groupBy(*LOG_KEY).agg(
        F.expr("count(*) as n"),
        F.expr("sum(abs(error)) as absolute"),
        F.expr("sum(100 * abs(error) / abs(target)) as percent"),
    )
    team_metrics = log_totals.groupBy("symbol", F.lower("team").alias("team")).agg(
        F.expr("count(*) as logs"),
        F.expr("sum(n) as pairs"),
        F.expr("sum(absolute) / sum(n) as mae"),
        F.expr("sum(percent) / sum(n) as mape"),
    )
    score = F.round("mape", 6)
    bucket = F.floor(F.log1p(score) / RANKING_BAND)
    return with_distributed_row_number(
        team_metrics, ["symbol"], bucket, [score, F.desc("pairs"), "team"]
    ).drop("places")


def confusion_counts(daily_logs: DataFrame) -> DataFrame:
    """Build each log's confusion matrix from its daily rows: predicted action vs. the next logged day's recommendation."""
    pairs = daily_logs.withColumn(
        "action", F.lag("predicted_action").over(date_ordered_window(LOG_KEY))
    )
    counts = (
        pairs.filter("action is not null")
        .groupBy(
            *LOG_KEY,
            normalize_action("action").alias("predicted"),
            recommendation().alias("actual"),
        )
        .agg(F.count("*").alias("pairs"))
    )
    return counts.withColumn(
        "share", F.col("pairs") / F.sum("pairs").over(Window.partitionBy(*LOG_KEY))
    )
