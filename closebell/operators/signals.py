"""Compute expected returns and signals from forecasts and broker closing prices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.numbers import finite_or_null
from closebell.operators.series import date_ordered_window, get_last_n_bars
from closebell.operators.skew import join_skewed
from closebell.sources.schemas import BAR_KEY

# Minimum expected return for a gain signal, and the number of recent bars to search for a close.
THRESHOLD = 0.005
LOOKBACK_BARS = 5


def get_latest_prices(
    broker_bars: DataFrame, lookback: int = LOOKBACK_BARS
) -> DataFrame:
    """Return each stock's latest close within ``lookback`` bars as ``price``, omitting missing or non-positive prices."""
    closes = broker_bars.select(
        "symbol", "bar_ts", "received_at", finite_or_null("close_px").alias("close_px")
    )
    recent = get_last_n_bars(closes, "bar_ts", ["received_at"], lookback).filter(
        "close_px is not null"
    )
    return (
        recent.groupBy("symbol")
        .agg(F.max_by("close_px", "bar_ts").alias("price"))
        .filter("price > 0")
    )


def join_closes_as_of(
    requests: DataFrame, bars: DataFrame, lookback: int = LOOKBACK_BARS
) -> DataFrame:
    """As-of join each request to the latest close within ``lookback`` bars, adding ``price`` and ``price_date``.

    Only distinct request dates are unioned into each stock's timeline. The requests, which may be heavily skewed
    toward one stock, are then matched with an equi-join on stock and date.
    """
    quote = F.expr(
        "if(close_px is null, null, struct(bar_date as price_date, close_px as price))"
    )
    trailing = date_ordered_window().rowsBetween(1 - lookback, 0)
    # The outer struct is never null, so stale quotes are not forward-filled past a bar without a quote.
    quotes = bars.select(
        *BAR_KEY,
        F.struct(F.last(quote, ignorenulls=True).over(trailing).alias("quote")).alias(
            "bar"
        ),
    )
    timeline = quotes.unionByName(
        requests.select(*BAR_KEY).distinct(), allowMissingColumns=True
    )
    bars_first = Window.partitionBy("symbol").orderBy("bar_date", F.isnull("bar"))
    expanding = bars_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prices = timeline.withColumn(
        "last_bar", F.last("bar", ignorenulls=True).over(expanding)
    ).filter("bar is null")
    return requests.join(
        prices.select(*BAR_KEY, "last_bar.quote.*"), list(BAR_KEY), "left"
    )


def compute_expected_returns(forecasts: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the expected return for each team and stock that has both a price forecast and a price."""
    joined = join_skewed(forecasts.filter("prediction is not null"), prices, "symbol")
    return joined.selectExpr(
        "team",
        "symbol",
        "prediction",
        "price",
        "(prediction - price) / price as expected_return",
    )


def threshold_signal(threshold: float = THRESHOLD) -> Column:
    """Classify the expected return as ``gain`` (>= threshold), ``loss`` (< -threshold) or ``neutral``."""
    expected = F.col("expected_return")
    return (
        F.when(expected >= threshold, "gain")
        .when(expected < -threshold, "loss")
        .otherwise("neutral")
    )


def sign_signal() -> Column:
    """Classify the expected return as ``gain`` if positive, otherwise ``loss``."""
    return F.when(F.col("expected_return") > 0, "gain").otherwise("loss")


def get_best_and_worst_per_team(returns: DataFrame, signal: Column) -> DataFrame:
    """Return each team's gain and loss counts, along with its ``best`` gain and ``worst`` loss.

    Each is a ``struct<symbol, expected_return, price>``, or null if the team has none. Ties go to the smallest symbol.
    """
    stock = "struct(symbol, expected_return, price)"
    return (
        returns.withColumn("signal", signal)
        .groupBy("team")
        .agg(
            F.expr("count_if(signal = 'gain') as gains"),
            F.expr("count_if(signal = 'loss') as losses"),
            F.expr(
                f"min_by({stock}, struct(-expected_return, symbol)) filter (where signal = 'gain') as best"
            ),
            F.expr(
                f"min_by({stock}, struct(expected_return, symbol)) filter (where signal = 'loss') as worst"
            ),
        )
    )
