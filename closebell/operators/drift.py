"""Statistical tests for distribution drift, within each log and across the whole market."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.samples import (
    SKETCH_ACCURACY,
    ks_distance,
    mean,
    sorted_sample,
)
from closebell.operators.accuracy import ERROR_TOLERANCE, normalize_action
from closebell.operators.features import direction
from closebell.operators.logs import with_baseline_flag
from closebell.operators.series import with_pushdown_barrier
from closebell.sources.schemas import BAR_VALUES, INDICATORS, LOG_KEY

INPUT_COLUMNS = ("open_px", "high_px", "low_px", "volume", *INDICATORS)
CATEGORIES = {
    "direction": ("up", "down"),
    "predicted_action": ("buy", "sell", "hold", "other"),
}

# Critical values at the 5% level: the Kolmogorov-Smirnov coefficient, and chi-square by degrees of freedom.
KS_COEFFICIENT = 1.358
CHI_SQUARE_CRITICAL_VALUES = (3.841, 5.991, 7.815)

SKETCH_POINTS = 400


def compute_numeric_drift(aligned: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Run a Kolmogorov-Smirnov test per log and column, comparing the log's earlier and later halves."""
    samples = _collect_half_samples(aligned, columns).select(
        *LOG_KEY, F.inline("halves")
    )
    stats = samples.selectExpr(
        *LOG_KEY,
        "column_name",
        "bigint(size(baseline)) as n_baseline",
        "bigint(size(current)) as n_current",
        f"{mean('baseline')} as baseline_mean",
        f"{mean('current')} as current_mean",
        f"{ks_distance('baseline', 'current')} as ks",
    )
    return stats.withColumn(
        "drifted", F.expr(_is_significant("ks", "n_baseline", "n_current"))
    )


def drift_shares(drift_results: DataFrame) -> DataFrame:
    """Return the number of columns tested per log and the fraction that drifted."""
    return drift_results.groupBy(*LOG_KEY).agg(
        F.expr("int(count(drifted)) as tested"),
        F.expr("int(count_if(drifted)) as drifted"),
        F.expr("avg(int(drifted)) as drift_share"),
    )


def compute_log_health(
    aligned: DataFrame, columns: Sequence[str] = INPUT_COLUMNS
) -> DataFrame:
    """Report per log whether MAE increased from the earlier to the later half, and the fraction of drifted inputs."""
    samples = _collect_half_samples(
        aligned,
        columns,
        F.expr("avg(abs(error)) filter (where is_baseline) as baseline_mae"),
        F.expr("avg(abs(error)) filter (where not is_baseline) as current_mae"),
    )
    has_drifted = _is_significant(
        ks_distance("h.baseline", "h.current"), "size(h.baseline)", "size(h.current)"
    )
    drift_counts = with_pushdown_barrier(
        samples, "drifted", F.expr(f"size(filter(halves, h -> {has_drifted}))")
    )
    return drift_counts.selectExpr(
        *LOG_KEY,
        "baseline_mae",
        "current_mae",
        f"coalesce(current_mae > baseline_mae + {ERROR_TOLERANCE}, false) as error_grew",
        "size(filter(halves, h -> size(h.baseline) > 0 and size(h.current) > 0)) as tested",
        "drifted",
    ).withColumn("drift_share", F.try_divide("drifted", "tested"))


def compute_categorical_drift(aligned: DataFrame) -> DataFrame:
    """Run Pearson's chi-square test on direction and predicted action, comparing the two halves of each log."""
    labeled = with_baseline_flag(aligned).withColumns(
        {
            "direction": direction(),
            "predicted_action": normalize_action("predicted_action"),
        }
    )

    def build_contingency_table(name: str) -> Column:
        cells = ", ".join(
            f"struct(count_if({name} = '{category}' and is_baseline) as a, count_if({name} = '{category}') as total)"
            for category in CATEGORIES[name]
        )
        return F.expr(
            f"""struct('{name}' as column_name, count_if({name} is not null and is_baseline) as n_baseline,
                       count_if({name} is not null and not is_baseline) as n_current, array({cells}) as cells)"""
        )

    tables = labeled.groupBy(*LOG_KEY).agg(
        F.array(*map(build_contingency_table, CATEGORIES)).alias("tables")
    )
    tables = tables.select(*LOG_KEY, F.inline("tables")).filter(
        "n_baseline > 0 and n_current > 0"
    )
    # The two-sample form of the statistic uses integer deviations, so equal proportions give exactly 0.
    deviation = "cell.a * n_current - (cell.total - cell.a) * n_baseline"
    stats = tables.withColumn(
        "cells", F.expr("filter(cells, cell -> cell.total > 0)")
    ).selectExpr(
        "* except (cells)",
        f"aggregate(cells, 0D, (sum, cell) -> sum + pow({deviation}, 2) / cell.total) / (n_baseline * n_current)"
        " as chi_square",
        "size(cells) - 1 as dof",
    )
    critical_value = F.get(F.lit(list(CHI_SQUARE_CRITICAL_VALUES)), F.col("dof") - 1)
    return stats.withColumn(
        "drifted", F.coalesce(F.col("chi_square") > critical_value, F.lit(False))
    )


def compute_market_drift(bars: DataFrame, cutoff: date) -> DataFrame:
    """Compute the market-wide Kolmogorov-Smirnov distance between each month after the cutoff and all bars up to it.

    A single pass summarizes each period and column as a sketch of evenly spaced quantiles. The sketch's CDF error is
    at most 1/800 + 1/1000, even with ties, so the distance is accurate to within 0.005.
    """
    month = F.when(F.col("bar_date") > cutoff, F.trunc("bar_date", "month"))
    unpivoted = bars.withColumns(
        {"month_start": month, "diff": F.expr("close_px - open_px")}
    ).unpivot("month_start", [*BAR_VALUES, "diff"], "column_name", "value")
    probabilities = ", ".join(
        f"{(i + 0.5) / SKETCH_POINTS}D" for i in range(SKETCH_POINTS)
    )
    sketch = f"struct(count(*) as n, percentile_approx(value, array({probabilities}), {SKETCH_ACCURACY}) as points)"
    periods = (
        unpivoted.filter("value is not null")
        .groupBy("month_start", "column_name")
        .agg(F.expr(f"{sketch} as current"))
    )
    baseline = F.expr("first(if(month_start is null, current, null), true)").over(
        Window.partitionBy("column_name")
    )
    return (
        periods.withColumn("baseline", baseline)
        .filter("month_start is not null and baseline is not null")
        .selectExpr(
            "month_start",
            "column_name",
            "baseline.n as n_baseline",
            "current.n as n_current",
            f"{ks_distance('baseline.points', 'current.points')} as ks",
        )
    )


def _collect_half_samples(
    aligned: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Collect each column's sorted baseline and current samples into one row per log with at least two aligned rows."""
    samples_sql = ", ".join(
        f"""struct('{name}' as column_name, {sorted_sample(f"if(is_baseline, {name}, null)")} as baseline,
                   {sorted_sample(f"if(is_baseline, null, {name})")} as current)"""
        for name in columns
    )
    grouped = with_baseline_flag(aligned).groupBy(*LOG_KEY)
    return grouped.agg(
        F.count("*").alias("n"), F.expr(f"array({samples_sql}) as halves"), *extra_aggs
    ).filter("n >= 2")


def _is_significant(ks: str, n_baseline: str, n_current: str) -> str:
    return f"{ks} > {KS_COEFFICIENT}D * sqrt(try_divide({n_baseline} + {n_current}, bigint({n_baseline}) * {n_current}))"
