"""Feature tables: bars with indicators and labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions.numbers import finite_or_zero
from closebell.operators.feeds import (
    deduplicate_broker_bars,
    join_indicators,
    get_latest_vendor_bars,
    get_readings_for_bars,
    deduplicate_vendor_bars,
)
from closebell.operators.indicators import (
    with_sma,
    with_smoothed_indicators,
    with_up_ratio,
)
from closebell.operators.series import fill_missing_with_zero, date_ordered_window
from closebell.session import materialize
from closebell.sources.schemas import (
    BAR_FEATURES,
    BAR_KEY,
    BAR_VALUES,
    BROKER_VALUES,
    INDICATORS,
)

DAY_LABELS = ("direction", "recommendation")
FEATURE_COLUMNS = (*BAR_FEATURES, *DAY_LABELS, "next_close")


def direction() -> Column:
    """``up`` if the bar closed above its open; a flat bar and one with a missing price are ``down``."""
    return F.expr("if(close_px > open_px, 'up', 'down')")


def recommendation() -> Column:
    """``buy`` after an up bar, else ``sell``."""
    return F.expr("if(close_px > open_px, 'buy', 'sell')")


def with_day_labels(bars: DataFrame) -> DataFrame:
    """Add ``diff``, ``direction`` and ``recommendation``."""
    return bars.withColumns(
        {
            "diff": F.expr("close_px - open_px"),
            "direction": direction(),
            "recommendation": recommendation(),
        }
    )


def with_next_close(bars: DataFrame) -> DataFrame:
    """Add ``next_close``, the close of the stock's next bar; null on its newest."""
    return bars.withColumn("next_close", F.lead("close_px").over(date_ordered_window()))


def build_filled_features(bars: DataFrame, vendor_indicators: DataFrame) -> DataFrame:
    """Bars as models see them: with the vendor's readings, every gap set to 0, and the day's labels."""
    return with_day_labels(
        fill_missing_with_zero(
            join_indicators(bars, vendor_indicators), (*BAR_VALUES, *INDICATORS)
        )
    )


def build_vendor_features(
    vendor_bars: DataFrame, vendor_indicators: DataFrame
) -> DataFrame:
    """The production feature table."""
    features = with_next_close(
        build_filled_features(deduplicate_vendor_bars(vendor_bars), vendor_indicators)
    )
    # The day's labels follow from its prices, so deriving them last keeps them out of the shuffle.
    return with_day_labels(features).select(*BAR_KEY, *FEATURE_COLUMNS)


def build_latest_vendor_features(
    vendor_bars: DataFrame, vendor_indicators: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """The last row of each stock's production features, without building the rows before it.

    The newest bars are kept in the job's ``output_dir``, or else in the shared folder.
    """
    newest = materialize(get_latest_vendor_bars(vendor_bars), output_dir)
    features = build_filled_features(
        newest, get_readings_for_bars(newest, vendor_indicators)
    )
    return features.select(*BAR_KEY, *BAR_FEATURES, *DAY_LABELS)


def compute_features_from_bars(bars: DataFrame) -> DataFrame:
    """Production features with the indicators computed from the bars' own closes instead of fetched."""
    # Windows come first, while the rows are still known to be partitioned by stock.
    windowed = with_sma(bars).withColumn(
        "next_close", F.lead(finite_or_zero("close_px")).over(date_ordered_window())
    )
    computed = with_smoothed_indicators(windowed, ["rsi", "ema_seeded", "dema_seeded"])
    computed = computed.withColumnsRenamed({"ema_seeded": "ema", "dema_seeded": "dema"})
    numbers = [name for name in (*BAR_VALUES, *INDICATORS) if name in computed.columns]
    return with_day_labels(fill_missing_with_zero(computed, numbers))


def broker_features(broker_bars: DataFrame) -> DataFrame:
    """Features from the broker's bars. Gaps stay null, and the share of rising days stands in for the RSI."""
    bars = with_next_close(
        with_up_ratio(with_sma(deduplicate_broker_bars(broker_bars).drop("deliveries")))
    )
    features = with_day_labels(with_smoothed_indicators(bars, ["ema", "dema"]))
    return features.select(
        *BAR_KEY,
        *BROKER_VALUES,
        "up_ratio",
        "sma",
        "ema",
        "dema",
        "diff",
        *DAY_LABELS,
        "next_close"
    )
