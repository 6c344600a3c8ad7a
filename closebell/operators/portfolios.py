"""Evaluate accounts and their holdings against team forecasts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.money import affordable_shares, cash_to_decimal
from closebell.functions.numbers import finite_or_null, finite_or_zero
from closebell.operators.series import nullify_non_finite
from closebell.operators.signals import (
    THRESHOLD,
    get_best_and_worst_per_team,
    threshold_signal,
)
from closebell.operators.skew import salted_join, join_skewed

BALANCES = ("cash", "buying_power", "equity", "last_equity")
POSITION_KEY = ["account_id", "symbol"]
ACCOUNTS_PER_SALT_BUCKET = 256


def get_team_accounts(
    broker_accounts: DataFrame, prediction_type: str | None = None
) -> DataFrame:
    """Return accounts with a lowercased team and decimal cash balance, optionally filtered by prediction type."""
    if prediction_type is not None:
        broker_accounts = broker_accounts.filter(
            F.col("prediction_type") == prediction_type
        )
    return broker_accounts.select(
        "account_id",
        F.lower("team").alias("team"),
        cash_to_decimal("cash").alias("cash"),
    )


def holdings(broker_positions: DataFrame) -> DataFrame:
    """Return sellable positions: those with a positive, finite quantity."""
    return broker_positions.filter(finite_or_null("qty") > 0)


def join_holdings_to_forecasts(
    accounts: DataFrame, positions: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Inner-join positions to their accounts, then to ``forecasts`` on team and symbol."""
    return join_skewed(
        accounts.join(positions, "account_id"), forecasts, ["team", "symbol"]
    )


def find_losing_holdings(
    accounts: DataFrame,
    positions: DataFrame,
    returns: DataFrame,
    threshold: float = THRESHOLD,
    limit: int | None = None,
) -> DataFrame:
    """Return holdings with a loss signal, numbered in symbol order in ``seq``, up to ``limit`` per account if set."""
    losing_positions = join_holdings_to_forecasts(
        accounts, positions, returns.filter(threshold_signal(threshold) == "loss")
    )
    ranked = losing_positions.withColumn(
        "seq", F.row_number().over(Window.partitionBy("account_id").orderBy("symbol"))
    )
    return ranked if limit is None else ranked.filter(F.col("seq") <= limit)


def find_weaker_holdings(
    accounts: DataFrame,
    positions: DataFrame,
    returns: DataFrame,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return holdings whose expected return is strictly below that of their team's top expected gainer (``best``)."""
    best_per_team = get_best_and_worst_per_team(
        returns, threshold_signal(threshold)
    ).select("team", "best")
    lower_returns = join_skewed(returns, best_per_team, "team").filter(
        "expected_return < best.expected_return"
    )
    return join_holdings_to_forecasts(accounts, positions, lower_returns)


def rank_buy_candidates(
    accounts: DataFrame,
    positions: DataFrame,
    returns: DataFrame,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the expected gainers each account does not hold, with their rank (``place``) and affordable ``shares``."""
    gainers = returns.filter(threshold_signal(threshold) == "gain")
    account_gainers = salted_join(
        accounts, gainers, "team", "account_id", ACCOUNTS_PER_SALT_BUCKET
    )
    candidates = account_gainers.join(positions, POSITION_KEY, "left_anti")
    rank_window = Window.partitionBy("account_id").orderBy(
        F.desc("expected_return"), "symbol"
    )
    sized_candidates = candidates.withColumn(
        "shares", affordable_shares(F.col("cash"), "price")
    )
    return sized_candidates.withColumn("place", F.row_number().over(rank_window))


def get_position_quantities(
    accounts: DataFrame, broker_positions: DataFrame, team_symbols: DataFrame
) -> DataFrame:
    """Return each account's ``qty`` for all of its team's symbols, defaulting to 0 where it has no position."""
    account_symbols = salted_join(
        accounts, team_symbols, "team", "account_id", ACCOUNTS_PER_SALT_BUCKET
    )
    return account_symbols.join(broker_positions, POSITION_KEY, "left").withColumn(
        "qty", finite_or_zero("qty")
    )


def compute_account_valuations(
    broker_accounts: DataFrame, positions: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return each account's balances and the market value of its holdings at the latest prices."""
    position_totals = (
        join_skewed(positions, prices, "symbol", "left")
        .groupBy("account_id")
        .agg(
            F.expr("count(*) as holdings"),
            F.expr("count_if(price is null) as unpriced"),
            F.expr("sum(qty * price) as holdings_value"),
        )
    )
    accounts = nullify_non_finite(
        broker_accounts.select("account_id", *BALANCES), BALANCES
    )
    valuations = accounts.join(position_totals, "account_id", "left").fillna(
        0, ["holdings", "unpriced", "holdings_value"]
    )
    return valuations.selectExpr(
        "*",
        "cash + holdings_value as cash_if_sold",
        "equity - last_equity as day_change",
    )
