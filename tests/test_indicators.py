"""Tests for indicators and the quality gate against hand-calculated values."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebell.operators.feeds import deduplicate_vendor_bars
from closebell.operators.gate import with_verdict
from closebell.operators.indicators import (
    with_sma,
    with_smoothed_indicators,
    with_up_ratio,
)
from closebell.operators.recurrences import RecursiveIndicators, ExponentialSmoother
from closebell.sources.schemas import PRICES
from tests.rows import vendor_fetch_rows, make_table_df, values, vendor_bar

CLOSES = [
    10.0,
    11,
    12,
    11,
    13,
    13,
    14,
    12,
    15,
    16,
    15,
    17,
    18,
    17,
    19,
    20,
    18,
    21,
    22,
    21,
]
COLUMNS = ("sma", "up_ratio", "ema", "dema", "ema_seeded", "dema_seeded", "rsi")
SERIES = st.lists(st.floats(0, 5000) | st.just(math.nan), max_size=60).map(np.array)


def compute_indicator_rows(spark, bars: list[dict]) -> list[tuple]:
    indicators_df = with_smoothed_indicators(
        with_up_ratio(
            with_sma(deduplicate_vendor_bars(make_table_df(spark, "vendor_bars", bars)))
        ),
        COLUMNS[2:],
    )
    return [
        row[1:]
        for row in values(indicators_df.where("symbol = 'A'"), "bar_date", *COLUMNS)
    ]


def test_indicators_match_hand_calculated_values(spark):
    expected = {
        1: (None, None, 10.0, 10.0, None, None, None),
        2: (None, None, 10.181818, 10.330579, None, None, None),
        10: (12.7, None, 13.101198, 14.611734, 12.7, None, None),
        14: (15.0, 0.571429, 15.202443, 17.190354, 15.022656, None, None),
        15: (15.6, 0.571429, 15.892908, 18.084307, 15.745809, None, 73.684211),
        19: (18.3, 0.642857, 18.428479, 21.030578, 18.362561, 21.303274, 73.372335),
        20: (18.8, 0.571429, 18.896029, 21.407558, 18.842095, 21.64048, 69.699486),
    }
    rows = compute_indicator_rows(spark, vendor_fetch_rows("A", CLOSES))
    for row_number, expected_row in expected.items():
        assert rows[row_number - 1] == pytest.approx(expected_row, abs=1e-6)


def test_indicators_are_independent_of_future_bars_other_symbols_and_row_order(spark):
    mixed_bars = (
        vendor_fetch_rows("B", CLOSES[::-1])
        + vendor_fetch_rows("A", [*CLOSES, 500.0, None, 3.0])[::-1]
    )
    assert compute_indicator_rows(spark, mixed_bars)[
        : len(CLOSES)
    ] == compute_indicator_rows(spark, vendor_fetch_rows("A", CLOSES))


@settings(database=None, deadline=None)
@given(SERIES)
def test_ema_matches_pandas(closes):
    expected = (
        pd.Series(closes, dtype=float)
        .ewm(span=10, adjust=False, ignore_na=True)
        .mean()
        .mask(np.isnan(closes))
    )
    np.testing.assert_allclose(
        ExponentialSmoother(2 / 11).advance(closes), expected, atol=1e-9
    )


@settings(database=None, deadline=None)
@given(SERIES, st.integers(0, 60), st.integers(1, 14))
def test_recursive_indicators_resume_from_any_split_point(closes, split_index, period):
    indicators = RecursiveIndicators(COLUMNS[2:], period, period)
    first_batch = indicators.advance(closes[:split_index])
    second_batch = indicators.advance(closes[split_index:])
    for name, expected in (
        RecursiveIndicators(COLUMNS[2:], period, period).advance(closes).items()
    ):
        np.testing.assert_array_equal(
            np.concatenate([first_batch[name], second_batch[name]]), expected
        )


def test_ema_state_carries_across_arrow_batches(spark):
    closes = CLOSES * 510
    emas = [
        row[COLUMNS.index("ema")]
        for row in compute_indicator_rows(spark, vendor_fetch_rows("A", closes))
    ]
    np.testing.assert_allclose(
        emas, pd.Series(closes).ewm(span=10, adjust=False).mean()
    )


@pytest.mark.parametrize(
    ("prices", "verdict", "accepted_without_bounds"),
    [
        ((1, 5000, 1, 5000), (True, None, None), True),
        ((10, 5000.25, 9, 11), (False, "out_of_bounds", None), True),
        ((10, 12, 0, 0), (False, "zero_price", "low_px"), False),
        ((10, 12, 9, math.nan), (False, "zero_price", "close_px"), False),
    ],
)
def test_quality_gate_validates_prices(spark, prices, verdict, accepted_without_bounds):
    bar_df = make_table_df(
        spark, "vendor_bars", [vendor_bar("A", 0, **dict(zip(PRICES, prices)))]
    )
    assert values(with_verdict(bar_df), "accepted", "reason", "zero_column") == [
        verdict
    ]
    assert values(with_verdict(bar_df, enforce_bounds=False), "accepted") == [
        accepted_without_bounds
    ]
