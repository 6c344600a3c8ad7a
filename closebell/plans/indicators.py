"""Technical indicators and labels computed from each stock's closing prices."""

from pyspark.sql import DataFrame, SparkSession

from closebell.functions.dates import format_report_date
from closebell.operators.directory import with_company
from closebell.operators.features import (
    DAY_LABELS,
    compute_features_from_bars,
    recommendation,
)
from closebell.operators.feeds import (
    deduplicate_broker_bars,
    get_recent_broker_bars,
    deduplicate_vendor_bars,
)
from closebell.operators.gate import in_bounds
from closebell.operators.indicators import (
    AVERAGE_PERIOD,
    RSI_PERIOD,
    with_sma,
    with_smoothed_indicators,
    with_up_ratio,
)
from closebell.sources.landed import read_landed
from closebell.sources.schemas import BAR_KEY, INDICATORS


def moving_averages(
    spark: SparkSession, data_dir: str, period: int = AVERAGE_PERIOD
) -> DataFrame:
    """Compute simple, exponential and double exponential moving averages over each stock's full broker history.

    EMA and DEMA each have two variants: initialized with the first close, and seeded with the mean of the first period.
    """
    closes = with_sma(_read_broker_closes(spark, data_dir), period)
    return with_smoothed_indicators(
        closes, ["ema", "dema", "ema_seeded", "dema_seeded"], span=period
    )


def wilder_rsi(
    spark: SparkSession, data_dir: str, period: int = RSI_PERIOD
) -> DataFrame:
    """Compute the relative strength index for each stock, along with the simpler ratio of up days."""
    indicators = with_smoothed_indicators(
        with_up_ratio(_read_broker_closes(spark, data_dir), period),
        ["rsi"],
        rsi_period=period,
    )
    return indicators.select(*BAR_KEY, "close_px", "rsi", "up_ratio")


def computed_production_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the production features from vendor bars alone, computing the four indicators instead of fetching them."""
    bars = deduplicate_vendor_bars(read_landed(spark, data_dir, "vendor_bars")).select(
        *BAR_KEY, "open_px", "close_px"
    )
    return compute_features_from_bars(bars).select(
        *bars.columns, *INDICATORS, "diff", *DAY_LABELS, "next_close"
    )


def latest_stock_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's latest close, 10-day SMA and recommendation, and whether the bar passes the range check."""
    bars = get_recent_broker_bars(
        read_landed(spark, data_dir, "broker_bars"), AVERAGE_PERIOD
    )
    latest_bars = with_sma(bars).filter("age = 1")
    return with_company(
        latest_bars, read_landed(spark, data_dir, "symbol_directory")
    ).select(
        "symbol",
        "company",
        "bar_date",
        format_report_date("bar_date").alias("report_day"),
        "close_px",
        "sma",
        recommendation().alias("recommendation"),
        in_bounds().alias("accepted"),
    )


def _read_broker_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_broker_bars(
        read_landed(spark, data_dir, "broker_bars"), ["close_px"]
    ).drop("deliveries")
