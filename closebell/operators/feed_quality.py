"""Data quality metrics for the market-data feeds: completeness, consistency and plausibility."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.dates import parse_iso_date
from closebell.functions.numbers import finite_or_null
from closebell.functions.samples import SKETCH_ACCURACY
from closebell.operators.feeds import VENDOR_DAY, filter_valid_dates
from closebell.operators.indicators import with_sma, with_smoothed_indicators
from closebell.operators.series import summarize_series
from closebell.sources.schemas import BAR_KEY, BAR_VALUES, INDICATORS

DISTINCT_COUNT_ERROR = 0.02


def summarize_invalid_dates(vendor_rows: DataFrame) -> DataFrame:
    """Count the rows with an unparseable date per symbol, and include an example value."""
    flagged = vendor_rows.select(
        "symbol", "day_text", parse_iso_date("day_text").isNull().alias("bad")
    )
    # Hash-aggregate valid rows first, so only the few invalid values need the sort that min() on strings requires.
    counts = flagged.groupBy(
        "symbol", "bad", F.expr("if(bad, day_text, null) as bad_text")
    ).count()
    return counts.groupBy("symbol").agg(
        F.expr("sum(count) as n_rows"),
        F.expr("sum(if(bad, count, 0)) as bad_rows"),
        F.expr("min(bad_text) as first_bad_text"),
        F.expr("bool_or(bad) as warned"),
    )


def check_history_sufficiency(
    required_symbols: DataFrame, bars: DataFrame, min_bars: int = 2
) -> DataFrame:
    """Check whether each required symbol has enough bars and how many days it lags the latest bar of any symbol."""
    # The join adds this null filter anyway. Applying it explicitly lets the global maximum reuse the same scan.
    summary = summarize_series(bars.filter("symbol is not null"))
    global_max_date = summary.agg(F.max("latest_date")).scalar()
    status = (
        F.when(F.col("n_bars") == 0, "empty")
        .when(F.col("n_bars") < min_bars, "too_short")
        .otherwise("ok")
    )
    symbol_stats = required_symbols.join(summary, "symbol", "left").fillna(
        {"n_bars": 0}
    )
    return symbol_stats.withColumns(
        {"days_behind": F.datediff(global_max_date, "latest_date"), "status": status}
    )


def indicator_coverage(bars: DataFrame, readings: DataFrame) -> DataFrame:
    """Count covered bars, warm-up bars, later gaps and orphan readings per symbol and indicator."""
    symbol_window = Window.partitionBy("symbol")
    joined = bars.selectExpr(*VENDOR_DAY, "true as has_bar").join(
        readings, VENDOR_DAY, "full"
    )
    joined = filter_valid_dates(joined).withColumns(
        {
            f"first_{name}": F.expr(
                f"min(if(has_bar and {name} is not null, bar_date, null))"
            ).over(symbol_window)
            for name in INDICATORS
        }
    )
    coverage_aggs = [F.expr(f"""
            struct(
                '{name.upper()}' as series_name,
                count(has_bar) as n_bars,
                count_if(has_bar and {name} is not null) as covered,
                count_if(has_bar and coalesce(bar_date < first_{name}, true)) as warm_up,
                count_if(has_bar and {name} is null and bar_date > first_{name}) as gaps,
                count_if(has_{name} and has_bar is null) as orphans,
                min(first_{name}) as first_covered)
            """) for name in INDICATORS]
    coverage = joined.groupBy("symbol").agg(F.array(*coverage_aggs).alias("feeds"))
    return coverage.select("symbol", F.inline("feeds")).filter("n_bars > 0")


def reconcile_closes(vendor_bars: DataFrame, broker_bars: DataFrame) -> DataFrame:
    """Compare the vendor and broker feeds per symbol by date coverage and relative difference in close price."""
    joined = vendor_bars.selectExpr(
        *BAR_KEY, "close_px as vendor_close", "true as in_vendor"
    ).join(
        broker_bars.selectExpr(
            *BAR_KEY, "close_px as broker_close", "true as in_broker"
        ),
        list(BAR_KEY),
        "full",
    )
    relative_diff = F.expr(
        "if(vendor_close > 0, abs(broker_close - vendor_close) / vendor_close, null)"
    )
    return (
        joined.withColumn("gap", relative_diff)
        .groupBy("symbol")
        .agg(
            F.expr("count_if(in_vendor and in_broker) as both_days"),
            F.expr("count_if(in_broker is null) as vendor_only"),
            F.expr("count_if(in_vendor is null) as broker_only"),
            F.expr("count(gap) as compared"),
            F.expr("avg(gap) as mean_gap"),
            F.expr("max(gap) as max_gap"),
            F.expr(
                "min_by(bar_date, struct(-gap, bar_date)) filter (where gap is not null) as worst_date"
            ),
        )
    )


def compare_moving_averages(bars_with_readings: DataFrame) -> DataFrame:
    """Compare the vendor's SMA and EMA with values recomputed from its close prices, per symbol."""
    vendor_values = bars_with_readings.selectExpr(
        *BAR_KEY, "close_px", "sma as vendor_sma", "ema as vendor_ema"
    )
    unpivoted = with_smoothed_indicators(
        with_sma(vendor_values), ["ema_seeded"]
    ).selectExpr(
        "symbol",
        "stack(2, 'SMA', sma, vendor_sma, 'EMA', ema_seeded, vendor_ema) as (series_name, own, reading)",
    )
    diffs = unpivoted.filter("own > 0 and reading is not null").withColumn(
        "gap", F.expr("abs(reading - own) / own")
    )
    return diffs.groupBy("symbol", "series_name").agg(
        F.count("*").alias("compared"),
        F.avg("gap").alias("mean_gap"),
        F.max("gap").alias("max_gap"),
    )


def yearly_profile(vendor_bars: DataFrame, vendor_indicators: DataFrame) -> DataFrame:
    """Profile each raw column by year: counts, min and max, and approximate distinct count and quartiles.

    The sketches are mergeable, so each task shuffles only a few kilobytes per year and column, regardless of feed size.
    """
    bar_values = filter_valid_dates(vendor_bars).unpivot(
        "bar_date", list(BAR_VALUES), "column_name", "value"
    )
    indicator_values = (
        filter_valid_dates(vendor_indicators)
        .filter(F.col("series_name").isin([name.upper() for name in INDICATORS]))
        .selectExpr("bar_date", "series_name as column_name", "reading as value")
    )
    all_values = bar_values.unionByName(indicator_values).withColumn(
        "value", finite_or_null("value")
    )
    profile = all_values.groupBy(
        F.year("bar_date").alias("bar_year"), "column_name"
    ).agg(
        F.expr("count(value) as n_values"),
        F.expr("count_if(value is null) as n_missing"),
        F.expr("min(value) as min_value"),
        F.expr("max(value) as max_value"),
        F.approx_count_distinct("value", DISTINCT_COUNT_ERROR).alias("approx_distinct"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], SKETCH_ACCURACY).alias(
            "quartiles"
        ),
    )
    return profile.selectExpr(
        "* except (quartiles)",
        "quartiles[0] q25",
        "quartiles[1] q50",
        "quartiles[2] q75",
    )
