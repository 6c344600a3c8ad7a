"""Trading jobs and supporting reports. Orders are only written to a table; nothing is sent to a broker.

Accounts are joined to forecasts by team name, case-insensitively. All jobs append good-till-cancelled market orders
to the table ``orders/<run date>``. The run date defaults to today in UTC, and accounts that already have orders for
that date are skipped. If those orders came from another policy, the job logs a warning and lists the account in
``skipped_accounts/<run date>``.
"""

import logging
import math
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.functions.names import UNKNOWN_SYMBOL
from closebell.operators import orders, portfolios, signals
from closebell.operators.feeds import deduplicate_broker_bars
from closebell.operators.logs import get_current_forecasts, get_forecast_symbols
from closebell.operators.series import get_latest_rows, union_all
from closebell.operators.signals import THRESHOLD
from closebell.plans.file_imports import prepare_forecasts
from closebell.session import cached, resolve_output_dir, run_concurrently
from closebell.sources.exports import write_prediction_maps
from closebell.sources.landed import read_landed
from closebell.sources.tables import Table

PREDICTION_TYPES = ("regression", "classification")


@dataclass
class MarketSnapshot:
    """Input data for a trading run. Tables are read lazily on first access.

    Forecasts come from ``chosen`` (one per team and stock) if set, falling back to ``log`` and then the landed log.
    """

    spark: SparkSession
    data_dir: str
    log: DataFrame | None = None
    chosen: DataFrame | None = None

    @cached_property
    def forecasts(self) -> DataFrame:
        if self.chosen is not None:
            return self.chosen
        return get_current_forecasts(
            self.landed("prediction_log") if self.log is None else self.log
        )

    @cached_property
    def prices(self) -> DataFrame:
        return signals.get_latest_prices(self.landed("broker_bars"))

    @cached_property
    def returns(self) -> DataFrame:
        return signals.compute_expected_returns(self.forecasts, self.prices)

    @cached_property
    def held(self) -> DataFrame:
        return portfolios.holdings(self.landed("broker_positions"))

    @cached_property
    def broker_accounts(self) -> DataFrame:
        return self.landed("broker_accounts")

    def accounts(self, prediction_type: str | None = None) -> DataFrame:
        return portfolios.get_team_accounts(self.broker_accounts, prediction_type)

    def landed(self, table_name: str) -> DataFrame:
        return read_landed(self.spark, self.data_dir, table_name)


def trade_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
    prediction_types: tuple[str, ...] = PREDICTION_TYPES,
    threshold: float = THRESHOLD,
    log_dir: str | None = None,
) -> DataFrame:
    """Plan orders for all accounts with the given prediction types, using the policy for each type.

    In addition to ``orders``, writes the forecasts used to ``prediction_maps`` and accounts with an unknown
    prediction type to ``untyped_accounts``. Set ``log_dir`` to read the prediction log from another directory, such
    as the weekday run's output directory.
    """
    check_trade_settings(run_date, prediction_types, threshold)
    market = MarketSnapshot(
        spark, data_dir, read_landed(spark, log_dir or data_dir, "prediction_log")
    )
    return run_trading_stage(
        market,
        resolve_output_dir(spark, output_dir),
        run_date,
        prediction_types,
        threshold,
    )


def files_to_orders_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
    threshold: float = THRESHOLD,
    files_dir: str | None = None,
) -> DataFrame:
    """Plan orders directly from the teams' prediction CSV files, according to each account's prediction type.

    The forecast for each team and stock is the last line of the file with the greatest object key. Reads the files
    under ``files_dir`` if given, otherwise the landed files. Writes the same outputs as ``trade_job``, and reports
    skipped files and lines as ``trade_prep_job`` does.
    """
    check_trade_settings(run_date, threshold=threshold)
    out = resolve_output_dir(spark, output_dir)
    known_symbol_forecasts = prepare_forecasts(spark, data_dir, out, files_dir).filter(
        F.col("symbol") != UNKNOWN_SYMBOL
    )
    market = MarketSnapshot(
        spark,
        data_dir,
        chosen=get_latest_rows(
            known_symbol_forecasts, ["team", "symbol"], ["object_key"]
        ),
    )
    return run_trading_stage(market, out, run_date, PREDICTION_TYPES, threshold)


def trade_job_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Trade on price forecasts: sell a predicted loser and weaker holdings, then buy the top gainer with all cash."""
    return trade_job(spark, data_dir, output_dir, run_date, ("regression",), threshold)


def trade_job_classification(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Trade on buy/sell/hold predictions, processing stocks sequentially with a running cash balance."""
    return trade_job(spark, data_dir, output_dir, run_date, ("classification",))


def trade_swap_worst(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Sell the worst predicted stock if held and buy the best with cash plus proceeds. No threshold is applied."""
    market = MarketSnapshot(spark, data_dir)
    planned_orders = orders.plan_swap_orders(
        market.accounts("regression"), market.held, market.returns
    )
    return _store_orders(
        {"swap_worst": planned_orders}, resolve_output_dir(spark, output_dir), run_date
    ).drop("overspent")


def trade_swap_worst_opening_cash(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Sell the worst predicted stock and buy the best with opening cash, without waiting for the sale to settle."""
    market = MarketSnapshot(spark, data_dir)
    planned_orders = orders.plan_swap_orders(
        market.accounts("regression"), market.held, market.returns, reinvest=False
    )
    return _store_orders(
        {"swap_worst_opening_cash": planned_orders},
        resolve_output_dir(spark, output_dir),
        run_date,
    ).drop("overspent")


def trade_classification_opening_cash(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Trade on buy/sell/hold predictions, sizing every buy from opening cash and flagging buys that would overspend."""
    market = MarketSnapshot(spark, data_dir)
    accounts = market.accounts("classification")
    planned_orders = orders.plan_classification_orders_from_opening_cash(
        accounts, market.held, market.forecasts, market.prices
    )
    return _store_orders(
        {"classification_opening_cash": planned_orders},
        resolve_output_dir(spark, output_dir),
        run_date,
    )


def check_trade_settings(
    run_date: date | None,
    prediction_types: tuple[str, ...] = PREDICTION_TYPES,
    threshold: float = THRESHOLD,
) -> None:
    """Raise ``ValueError`` for settings that would silently produce no orders or incorrect ones."""
    if run_date is not None and type(run_date) is not date:
        raise ValueError(f"The run date must be a date, not {run_date!r}")
    if not prediction_types or not set(prediction_types) <= set(PREDICTION_TYPES):
        raise ValueError(
            f"The prediction types must be among {PREDICTION_TYPES}, not {prediction_types!r}"
        )
    if not isinstance(threshold, int | float) or not 0 <= threshold < math.inf:
        raise ValueError(
            f"The threshold must be a finite number that is not negative, not {threshold!r}"
        )


def run_trading_stage(
    market: MarketSnapshot,
    out: str,
    run_date: date | None,
    prediction_types: tuple[str, ...],
    threshold: float,
) -> DataFrame:
    """Write ``prediction_maps`` and ``untyped_accounts``, then plan and store orders. Shared by several jobs."""
    untyped_accounts = market.broker_accounts.filter(
        f"(prediction_type in {PREDICTION_TYPES}) is not true"
    )
    untyped_accounts = untyped_accounts.withColumn(
        "reason", F.lit("unknown_prediction_type")
    )
    with cached(market.forecasts) as forecasts, cached(market.prices) as prices:
        # Materialize both caches first so Spark plans the policies' joins with accurate size statistics.
        run_concurrently(
            market.spark,
            prices.count,
            lambda: write_prediction_maps(forecasts, f"{out}/prediction_maps"),
            lambda: Table(market.spark, f"{out}/untyped_accounts").overwrite(
                untyped_accounts
            ),
        )
        policies = {
            "regression": lambda accounts: orders.plan_rotation_orders(
                accounts, market.held, market.returns, threshold
            ),
            "classification": lambda accounts: orders.plan_classification_orders(
                accounts, market.held, forecasts, prices
            ),
        }
        orders_by_policy = {
            name: policies[name](market.accounts(name)) for name in prediction_types
        }
        return _store_orders(orders_by_policy, out, run_date).drop("overspent")


def export_prediction_maps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the latest logged forecast per team and stock, and export each team's forecasts as a JSON object.

    Writes the table ``current_predictions`` and one line per team to ``prediction_maps``.
    """
    out = resolve_output_dir(spark, output_dir)
    forecasts = get_current_forecasts(
        read_landed(spark, data_dir, "prediction_log"), count_models=True
    ).select(
        "team",
        "symbol",
        "model_name",
        "bar_date",
        "prediction",
        "predicted_action",
        "models",
    )
    stored_forecasts = (
        Table(spark, f"{out}/current_predictions").overwrite(forecasts).read()
    )
    write_prediction_maps(stored_forecasts, f"{out}/prediction_maps")
    return stored_forecasts


def expected_return_signals(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Compute expected returns from each team's latest forecasts and classify them by threshold and by sign."""
    signal_columns = {
        "threshold_signal": signals.threshold_signal(threshold),
        "sign_signal": signals.sign_signal(),
    }
    return MarketSnapshot(spark, data_dir).returns.withColumns(signal_columns)


def best_and_worst_symbols(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Find each team's best expected gain and worst expected loss among all stocks it forecasts."""
    return signals.get_best_and_worst_per_team(
        MarketSnapshot(spark, data_dir).returns, signals.threshold_signal(threshold)
    ).selectExpr(
        "team",
        "gains",
        "losses",
        "best.symbol as best_symbol",
        "best.expected_return as best_return",
        "worst.symbol as worst_symbol",
        "worst.expected_return as worst_return",
    )


def close_as_of_log_dates(
    spark: SparkSession, data_dir: str, lookback: int = signals.LOOKBACK_BARS
) -> DataFrame:
    """As-of join each logged prediction to the broker's last available close on or before its date."""
    log_entries = read_landed(spark, data_dir, "prediction_log").select(
        "entry_id", "symbol", "bar_date"
    )
    bars = deduplicate_broker_bars(
        read_landed(spark, data_dir, "broker_bars"), ["close_px"]
    )
    return signals.join_closes_as_of(log_entries, bars, lookback).selectExpr(
        *log_entries.columns,
        "price_date",
        "price",
        "datediff(bar_date, price_date) as age_days",
    )


def sell_all_losers(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """List a sell order for every holding with a predicted loss, not just the first per account."""
    market = MarketSnapshot(spark, data_dir)
    return portfolios.find_losing_holdings(
        market.accounts(), market.held, market.returns, threshold
    ).selectExpr(
        "account_id",
        "seq",
        "symbol",
        "qty",
        "expected_return",
        "qty * price as proceeds",
    )


def unheld_buy_candidates(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """List, per account, the expected gainers it does not hold and how many shares of each its cash would buy."""
    market = MarketSnapshot(spark, data_dir)
    return portfolios.rank_buy_candidates(
        market.accounts(), market.held, market.returns, threshold
    ).select("account_id", "symbol", "place", "expected_return", "price", "shares")


def dominated_holdings(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Find holdings whose expected return is below that of their team's best stock."""
    market = MarketSnapshot(spark, data_dir)
    return portfolios.find_weaker_holdings(
        market.accounts(), market.held, market.returns, threshold
    ).selectExpr(
        "account_id",
        "symbol",
        "qty",
        "expected_return",
        "best.symbol as best_symbol",
        "best.expected_return as best_return",
    )


def position_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's position quantity for every stock its team forecasts, defaulting to zero."""
    market = MarketSnapshot(spark, data_dir)
    symbols = get_forecast_symbols(market.landed("prediction_log"))
    quantities = portfolios.get_position_quantities(
        market.accounts(), market.landed("broker_positions"), symbols
    )
    return quantities.selectExpr("account_id", "symbol", "qty", "qty > 0 as held")


def account_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's balances and the value of its holdings at the latest closing prices."""
    market = MarketSnapshot(spark, data_dir)
    return portfolios.compute_account_valuations(
        market.broker_accounts, market.held, market.prices
    )


def _store_orders(
    orders_by_policy: dict[str, DataFrame], out: str, run_date: date | None
) -> DataFrame:
    """Append each policy's orders for the run date, and return all orders stored by these policies for that date."""
    check_trade_settings(run_date)
    run_date = run_date or datetime.now(UTC).date()
    order_dfs = [
        policy_orders.select(
            F.lit(run_date).alias("run_date"),
            F.lit(policy).alias("policy"),
            *orders.ORDER_COLUMNS,
            F.expr("'market' as type"),
            F.expr("'gtc' as time_in_force"),
            F.expr(
                "overspent"
                if "overspent" in policy_orders.columns
                else "false as overspent"
            ),
        )
        for policy, policy_orders in orders_by_policy.items()
    ]
    planned_orders = union_all(order_dfs)
    table = Table(
        planned_orders.sparkSession, f"{out}/orders/{run_date}", ["account_id"]
    )
    if table.exists():
        other_policy_orders = table.read().filter(
            ~F.col("policy").isin(*orders_by_policy)
        )
        _report_skipped(
            other_policy_orders, planned_orders, f"{out}/skipped_accounts/{run_date}"
        )
    stored_orders = table.append_new(planned_orders).read()
    return stored_orders.filter(F.col("policy").isin(*orders_by_policy)).select(
        *orders.ORDER_COLUMNS, "overspent"
    )


def _report_skipped(
    other_policy_orders: DataFrame, planned_orders: DataFrame, path: str
) -> None:
    """Report accounts skipped because another policy (the ``policy`` column) already traded for them that day."""
    skipped_accounts = (
        other_policy_orders.join(planned_orders, "account_id", "left_semi")
        .select("account_id", "policy")
        .distinct()
    )
    report = Table(planned_orders.sparkSession, path).overwrite(
        skipped_accounts.withColumn("reason", F.lit("traded_by_other_policy"))
    )
    if skipped_count := report.read().count():
        logging.getLogger(__name__).warning(
            "%d accounts already have another policy's orders; see %s",
            skipped_count,
            path,
        )
