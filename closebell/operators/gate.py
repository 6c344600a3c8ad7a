"""Data quality gate: a symbol is published only if its latest bar passes price validation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.operators.feeds import get_latest_bar_per_fetch
from closebell.operators.series import fill_missing_with_zero, date_ordered_window
from closebell.sources.schemas import PRICES

# Default inclusive bounds for price columns without an explicit range.
PRICE_BOUNDS = (1.0, 5000.0)
VIOLATION_FIELDS = ("failed_column", "failed_value", "lower_bound", "upper_bound")


@dataclass(frozen=True)
class PriceRange:
    """Inclusive lower and upper bounds for a price column."""

    column: str
    low: float
    high: float

    def __post_init__(self):
        if self.column not in PRICES or not self.low <= self.high:
            raise ValueError(
                f"{self} needs a column among {', '.join(PRICES)} and a low that is not above its high"
            )

    @classmethod
    def parse(cls, text: str) -> "PriceRange":
        """Parse a range from a string such as ``close_px=1:9000``."""
        column, _, bounds = text.partition("=")
        low, _, high = bounds.partition(":")
        return cls(column, float(low), float(high))


def in_bounds(ranges: Sequence[PriceRange] = ()) -> Column:
    """Check that all four prices are within range. Null prices pass, so fill nulls first to reject them."""
    return F.expr(
        " and ".join(
            f"({_out_of_range_sql(price_range)}) is not true"
            for price_range in _resolve_price_ranges(ranges)
        )
    )


def first_violation(ranges: Sequence[PriceRange] = ()) -> Column:
    """Return a ``VIOLATION_FIELDS`` struct for the first out-of-range or zero price, or null if there is none."""

    def build_violation(price_range: PriceRange) -> Column:
        values = (
            F.lit(price_range.column),
            F.col(price_range.column),
            F.lit(float(price_range.low)),
            F.lit(float(price_range.high)),
        )
        violation = F.struct(
            *(value.alias(name) for value, name in zip(values, VIOLATION_FIELDS))
        )
        return F.when(
            F.expr(f"{_out_of_range_sql(price_range)} or {price_range.column} = 0"),
            violation,
        )

    return F.coalesce(*map(build_violation, _resolve_price_ranges(ranges)))


def zero_column() -> Column:
    """Return the name of the first price column equal to 0, or null if there is none."""
    return F.coalesce(*(F.expr(f"if({name} = 0, '{name}', null)") for name in PRICES))


def with_verdict(
    bars: DataFrame, enforce_bounds: bool = True, ranges: Sequence[PriceRange] = ()
) -> DataFrame:
    """Fill missing prices with 0 and validate each bar.

    Adds ``in_bounds``, ``zero_column`` and ``accepted``, plus ``reason`` and ``VIOLATION_FIELDS`` for rejected bars.
    A zero price represents missing data and is rejected regardless of the configured ranges.
    """
    checked = fill_missing_with_zero(bars, PRICES).withColumns(
        {"in_bounds": in_bounds(ranges), "zero_column": zero_column()}
    )
    reason = F.when(F.col("zero_column").isNotNull(), "zero_price")
    if enforce_bounds:
        reason = reason.when(~F.col("in_bounds"), "out_of_bounds")
    violation = F.when(reason.isNotNull(), first_violation(ranges))
    validated = checked.withColumns(
        {"reason": reason, "accepted": reason.isNull(), "violation": violation}
    )
    return validated.select("*", "violation.*").drop("violation")


def with_stock_verdict(features: DataFrame, enforce_bounds: bool = True) -> DataFrame:
    """Add an ``accepted`` flag to every row of a symbol, based only on the symbol's latest bar."""
    unbounded_window = date_ordered_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    validated = with_verdict(features, enforce_bounds)
    return validated.select(
        *features.columns, F.last("accepted").over(unbounded_window).alias("accepted")
    )


def fetch_verdicts(vendor_bars: DataFrame) -> DataFrame:
    """Return each fetch's latest bar with its validation result. Fetches without a valid date are rejected."""
    validation_results = with_verdict(get_latest_bar_per_fetch(vendor_bars))
    return validation_results.withColumn(
        "reason", F.expr("if(bar_date is null, 'no_valid_day', reason)")
    )


def publication_status(validation_results: DataFrame) -> DataFrame:
    """Report which fetch is published for each symbol and whether later fetches were rejected."""
    symbol_stats = validation_results.groupBy("symbol").agg(
        F.expr("count(*) as fetches"),
        F.expr("count_if(not accepted) as rejected"),
        F.expr("max(fetched_at) filter (where accepted) as published_at"),
        F.expr(
            "max_by(bar_date, fetched_at) filter (where accepted) as published_through"
        ),
        F.expr("max_by(accepted, fetched_at) as is_current"),
    )
    status = F.when(F.col("published_at").isNull(), "never_published").when(
        F.col("is_current"), "current"
    )
    return symbol_stats.withColumn("status", status.otherwise("stale")).drop(
        "is_current"
    )


def _resolve_price_ranges(ranges: Sequence[PriceRange]) -> list[PriceRange]:
    ranges_by_column = {price_range.column: price_range for price_range in ranges}
    if len(ranges_by_column) < len(ranges):
        raise ValueError("A price column can have only one range")
    return [
        ranges_by_column.get(name) or PriceRange(name, *PRICE_BOUNDS) for name in PRICES
    ]


def _out_of_range_sql(price_range: PriceRange) -> str:
    return f"{price_range.column} < double('{price_range.low}') or {price_range.column} > double('{price_range.high}')"
