"""Data quality reports for the market data feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.operators import feed_quality, feeds, gate
from closebell.operators.directory import with_company
from closebell.sources.landed import read_landed, read_vendor_feeds


def quality_gate_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each stock's latest bar with and without the range check, and report any rejection reason."""
    verdicts = gate.with_verdict(
        feeds.get_latest_vendor_bars(read_landed(spark, data_dir, "vendor_bars"))
    )
    return verdicts.selectExpr(
        "symbol",
        "bar_date",
        "in_bounds",
        "zero_column",
        "accepted",
        "zero_column is null as accepted_without_bounds",
        "reason",
    )


def date_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stocks whose vendor feeds contain unparseable dates."""
    bars, indicators = (
        feed_quality.summarize_invalid_dates(feed_df).selectExpr(
            "symbol", f"'{feed}' as feed", "* except (symbol)"
        )
        for feed, feed_df in zip(
            ("bars", "indicators"), read_vendor_feeds(spark, data_dir)
        )
    )
    return bars.union(indicators)


def last_accepted_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stocks whose published data is stale because the quality gate rejected their later fetches."""
    return gate.publication_status(
        gate.fetch_verdicts(read_landed(spark, data_dir, "vendor_bars"))
    )


def series_sufficiency(
    spark: SparkSession, data_dir: str, min_bars: int = 2
) -> DataFrame:
    """Check history length and freshness once for each stock used by a saved model."""
    model_counts = (
        read_landed(spark, data_dir, "saved_models")
        .groupBy("symbol")
        .agg(F.count("*").alias("models"))
    )
    stocks = feed_quality.check_history_sufficiency(
        model_counts,
        feeds.deduplicate_vendor_bars(read_landed(spark, data_dir, "vendor_bars")),
        min_bars,
    )
    return with_company(
        stocks, read_landed(spark, data_dir, "symbol_directory")
    ).select(
        "symbol",
        "company",
        "models",
        "n_bars",
        "first_date",
        "latest_date",
        "days_behind",
        "status",
    )


def indicator_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars per stock and indicator feed that have no value and would be zero-filled."""
    bars, indicators = read_vendor_feeds(spark, data_dir)
    return feed_quality.indicator_coverage(
        feeds.deduplicate_vendor_bars(bars), feeds.pivot_indicators(indicators)
    )


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile vendor closes (used for training) with broker closes (used for order sizing)."""
    return feed_quality.reconcile_closes(
        feeds.deduplicate_vendor_bars(read_landed(spark, data_dir, "vendor_bars")),
        feeds.deduplicate_broker_bars(
            read_landed(spark, data_dir, "broker_bars"), ["close_px"]
        ),
    )


def vendor_indicator_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the vendor's moving averages with ones computed from its closes, as a check before switching over."""
    bars, indicators = read_vendor_feeds(spark, data_dir)
    return feed_quality.compare_moving_averages(
        feeds.join_indicators(
            feeds.deduplicate_vendor_bars(bars), indicators, ["sma", "ema"]
        )
    )


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the full raw vendor feed per year, with approximate distinct counts and quartiles."""
    return feed_quality.yearly_profile(*read_vendor_feeds(spark, data_dir))
