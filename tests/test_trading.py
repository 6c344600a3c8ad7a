"""Tests for trading policies against hand-calculated cases, and for trading job outputs."""

import math
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from closebell.operators import portfolios
from closebell.operators.orders import _generate_bucket_orders
from closebell.plans import trading
from closebell.sources.exports import read_prediction_maps
from tests.comparison import assert_same_rows, run_duckdb_query, get_reference_sql
from tests.rows import (
    broker_bar,
    day,
    make_timestamp,
    read_json_lines,
    write_landed_tables,
    log_entry,
    stored,
    values,
)

# Symbol -> (close, forecast, action). Predicted returns: A is the highest, H the lowest, C is exactly at the gain
# threshold (counts as a gain) and D is exactly at the loss threshold (does not count as a loss).
STOCKS = {
    "A": (100.0, 103.0, "buy"),
    "B": (50.0, 49.0, "sell"),
    "C": (200.0, 201.0, "buy"),
    "D": (200.0, 199.0, "hold"),
    "E": (80.0, 80.0, "BUY"),
    "F": (None, 90.0, "buy"),
    "G": (120.0, None, None),
    "H": (40.0, 38.0, None),
}
REGRESSION_ACCOUNTS = [
    (1000.0, {}),
    (1000.0, {"B": 4, "C": 1, "G": 2, "H": 5}),
    (1000.0, {"A": 3, "C": 1}),
    (1000.0, {"A": 3, "B": 4}),
    (99.0, {}),
]


def market(
    folder: Path,
    prediction_type: str | None,
    accounts: list[tuple],
    stocks: dict = STOCKS,
) -> str:
    return write_landed_tables(
        folder,
        broker_bars=[
            broker_bar(symbol, 0, close) for symbol, (close, _, _) in stocks.items()
        ],
        prediction_log=[
            log_entry(n, 0, None, forecast, symbol=symbol, predicted_action=action)
            for n, (symbol, (_, forecast, action)) in enumerate(stocks.items())
        ],
        broker_accounts=[
            {
                "account_id": n,
                "team": "Red",
                "prediction_type": prediction_type,
                "cash": cash,
            }
            for n, (cash, _) in enumerate(accounts)
        ],
        broker_positions=[
            {"account_id": n, "symbol": symbol, "qty": qty}
            for n, (_, holdings) in enumerate(accounts)
            for symbol, qty in holdings.items()
        ],
    )


def format_orders_by_account(orders_df) -> dict[int, str]:
    by_account = {}
    for account_id, seq, side, qty, symbol in values(
        orders_df, "account_id", "seq", "side", "qty", "symbol"
    ):
        by_account.setdefault(account_id, []).append(f"{side} {qty:g} {symbol}")
        assert seq == len(by_account[account_id])
    return {account_id: ", ".join(orders) for account_id, orders in by_account.items()}


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            trading.trade_job_regression,
            {
                0: "buy 10 A",
                1: "sell 4 B, sell 1 C, sell 5 H, buy 16 A",
                3: "sell 4 B, buy 12 A",
            },
        ),
        (trading.trade_swap_worst, {0: "buy 10 A", 1: "sell 5 H, buy 12 A"}),
        (
            trading.trade_swap_worst_opening_cash,
            {0: "buy 10 A", 1: "sell 5 H, buy 10 A"},
        ),
    ],
)
def test_regression_policies_generate_expected_orders(spark, tmp_path, job, expected):
    assert (
        format_orders_by_account(
            job(spark, market(tmp_path, "regression", REGRESSION_ACCOUNTS))
        )
        == expected
    )


def test_higher_threshold_sells_only_holding_with_largest_predicted_loss(
    spark, tmp_path
):
    data_dir = market(tmp_path, "regression", REGRESSION_ACCOUNTS)
    assert format_orders_by_account(
        trading.trade_job_regression(spark, data_dir, threshold=0.04)
    ) == {1: "sell 5 H"}


def test_find_losing_holdings_applies_limit_per_account(spark, tmp_path):
    snapshot = trading.MarketSnapshot(
        spark, market(tmp_path, "regression", REGRESSION_ACCOUNTS)
    )
    losing_df = portfolios.find_losing_holdings(
        snapshot.accounts(), snapshot.held, snapshot.returns, limit=1
    )
    assert values(losing_df, "account_id", "symbol") == [(1, "B"), (3, "B")]


def test_classification_policies_generate_expected_orders(spark, tmp_path):
    data_dir = market(tmp_path, "classification", [(1050.0, {"B": 4})])
    assert format_orders_by_account(
        trading.trade_job_classification(spark, data_dir)
    ) == {0: "buy 10 A, sell 4 B, buy 1 C"}
    opening_cash_orders_df = trading.trade_classification_opening_cash(spark, data_dir)
    assert format_orders_by_account(opening_cash_orders_df) == {
        0: "buy 10 A, sell 4 B, buy 5 C"
    }
    assert values(opening_cash_orders_df, "seq", "overspent") == [
        (1, False),
        (2, False),
        (3, True),
    ]


def test_cash_balance_stays_exact_across_arrow_batches(spark, tmp_path):
    stocks = {
        f"S{i:05d}": (0.1, None, "sell" if i % 2 else "buy") for i in range(10_003)
    }
    holdings = {
        symbol: 3.0 for symbol, (_, _, action) in stocks.items() if action == "sell"
    }
    orders_df = trading.trade_job_classification(
        spark, market(tmp_path, "classification", [(0.3, holdings)], stocks)
    )
    assert tuple(
        orders_df.agg(F.count("*"), F.max("seq"), F.min("qty"), F.max("qty")).first()
    ) == (10_003, 10_003, 3, 3)


@pytest.mark.parametrize(
    "job",
    [
        trading.trade_swap_worst,
        trading.trade_job_regression,
        trading.trade_job_classification,
    ],
)
def test_extreme_amounts_stay_exact(spark, tmp_path, job):
    prediction_type = (
        "classification" if job is trading.trade_job_classification else "regression"
    )
    stocks = {
        "A": (1.0, 0.5, "sell"),
        "B": (1e12, 2e12, "buy"),
        "C": (1e30, None, "buy"),
    }
    data_dir = market(
        tmp_path, prediction_type, [(5e12, {}), (1e24, {}), (0.0, {"A": 1e13})], stocks
    )
    assert format_orders_by_account(job(spark, data_dir)) == {
        0: "buy 5 B",
        1: "buy 1e+12 B",
        2: "sell 1e+13 A, buy 10 B",
    }


@pytest.mark.parametrize(
    ("account", "fault"),
    [
        ((1e14, {}), "purchase of B"),
        ((1e25, {}), "cash of 1.0E25"),
        ((0.0, {"A": 1e20}), "sale of A"),
        ((9.9e24, {"A": 9e18}), "purchase of B"),
    ],
)
def test_decimal_overflow_error_includes_account_id(spark, tmp_path, account, fault):
    data_dir = market(
        tmp_path,
        "regression",
        [account],
        {"A": (900_000.0, 0.5, None), "B": (0.000001, 1.0, None)},
    )
    with pytest.raises(Exception, match=f"Account 0: the {fault} is too large"):
        trading.trade_swap_worst(spark, data_dir)


def test_accounts_without_cash_add_no_comparisons_per_signal():
    comparisons = []

    class Price(Decimal):
        def __le__(self, other):
            comparisons.append(other)
            return super().__le__(other)

    def count_comparisons(num_accounts: int) -> int:
        opening_balances = [
            ("red", 0, "open", i, None, None, Decimal(0)) for i in range(num_accounts)
        ]
        signals = [("red", 0, "buy", None, f"S{i}", None, Price(1)) for i in range(100)]
        comparisons.clear()
        assert not list(_generate_bucket_orders(opening_balances + signals))
        return len(comparisons)

    assert count_comparisons(1) == count_comparisons(500) == 100


def test_second_policy_on_same_day_reports_skipped_accounts(
    spark, tmp_path, out, caplog
):
    data_dir = market(tmp_path / "data", "regression", REGRESSION_ACCOUNTS)
    trading.trade_swap_worst(spark, data_dir, out, day(0))
    assert format_orders_by_account(
        trading.trade_job_regression(spark, data_dir, out, day(0))
    ) == {3: "sell 4 B, buy 12 A"}
    skipped = values(
        stored(spark, out, f"skipped_accounts/{day(0)}"),
        "account_id",
        "policy",
        "reason",
    )
    assert skipped == [
        (account_id, "swap_worst", "traded_by_other_policy") for account_id in (0, 1)
    ]
    assert "2 accounts already have another policy's orders" in caplog.text


def test_team_spanning_multiple_salt_buckets_matches_reference_sql(spark, tmp_path):
    holdings = [{}, {"A": 1}, {"B": 4}, {"B": 2, "C": 1}]
    accounts = [
        (float(i), holdings[i % 4])
        for i in range(3 * portfolios.ACCOUNTS_PER_SALT_BUCKET)
    ]
    data_dir = market(tmp_path, "classification", accounts)
    for job in (
        trading.trade_job_classification,
        trading.trade_classification_opening_cash,
    ):
        assert_same_rows(
            job(spark, data_dir), run_duckdb_query(data_dir, get_reference_sql(job))
        )


def test_account_is_traded_once_per_day_even_if_snapshot_changes(spark, tmp_path, out):
    before_dir = market(tmp_path / "before", "regression", [(1000.0, {})])
    after_dir = market(
        tmp_path / "after", "regression", [(500.0, {"H": 1}), (300.0, {})]
    )
    trading.trade_job(spark, before_dir, out, day(0))
    assert format_orders_by_account(
        trading.trade_job(spark, after_dir, out, day(0))
    ) == {0: "buy 10 A", 1: "buy 3 A"}
    assert format_orders_by_account(
        trading.trade_swap_worst(spark, after_dir, out, day(1))
    ) == {0: "sell 1 H, buy 5 A", 1: "buy 3 A"}
    stored_orders_df = stored(spark, out, f"orders/{day(0)}")
    assert (
        values(stored_orders_df, "run_date", "type", "time_in_force")
        == [(day(0), "market", "gtc")] * 2
    )


@pytest.mark.parametrize("prediction_type", [None, "Regression"])
def test_account_with_unknown_prediction_type_is_reported_and_not_traded(
    spark, tmp_path, out, prediction_type
):
    assert trading.trade_job(
        spark, market(tmp_path / "data", prediction_type, [(1000.0, {})]), out
    ).isEmpty()
    assert values(stored(spark, out, "untyped_accounts"), "account_id") == [0]


@pytest.mark.parametrize(
    "settings",
    [
        {"threshold": "0.005"},
        {"threshold": -0.1},
        {"threshold": math.nan},
        {"prediction_types": ()},
        {"prediction_types": ("regresion",)},
        {"run_date": "2024-01-01"},
        {"run_date": make_timestamp(0)},
    ],
)
def test_invalid_settings_are_rejected_before_anything_is_written(
    spark, awkward_dir, out, settings
):
    with pytest.raises(ValueError, match="must be"):
        trading.trade_job(spark, awkward_dir, out, **settings)
    assert not Path(out).exists()


def test_prediction_maps_round_trip_and_are_overwritten_on_rerun(
    spark, awkward_dir, tmp_path, out
):
    forecasts_df = trading.export_prediction_maps(spark, awkward_dir, out)
    exported_df = read_prediction_maps(spark, f"{out}/prediction_maps")
    expected_df = forecasts_df.withColumn(
        "predicted_action", F.when(F.isnull("prediction"), F.col("predicted_action"))
    )
    assert_same_rows(exported_df, expected_df.select(*exported_df.columns))

    stocks = {
        "A": (1.0, 1.5, "buy"),
        'B"\n': (1.0, math.nan, "sell"),
        "C": (1.0, None, None),
    }
    trading.export_prediction_maps(
        spark, market(tmp_path / "data", None, [], stocks), out
    )
    assert read_json_lines(out, "prediction_maps") == [
        {"team": "red", "predictions": {"A": 1.5, 'B"\n': "sell", "C": None}}
    ]
