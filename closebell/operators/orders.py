"""Trading policies that generate sequenced orders per account from a snapshot of forecasts, prices, holdings and cash.

All policies return ``account_id``, ``seq``, ``symbol``, ``side`` and ``qty``. A sell order always closes the entire
position, with proceeds estimated as quantity times price, ignoring fees.
"""

import decimal
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from closebell.functions.money import (
    AMOUNT_TYPE,
    AMOUNT_LIMIT,
    affordable_shares,
    price_to_decimal,
    sale_proceeds,
    purchase_cost,
)
from closebell.operators.portfolios import (
    ACCOUNTS_PER_SALT_BUCKET,
    POSITION_KEY,
    join_holdings_to_forecasts,
)
from closebell.operators.series import union_all
from closebell.operators.signals import (
    THRESHOLD,
    sign_signal,
    get_best_and_worst_per_team,
    threshold_signal,
)
from closebell.operators.skew import salted_join, join_skewed, salt_join_inputs

ORDER_COLUMNS = ("account_id", "seq", "symbol", "side", "qty")

_ORDER_SCHEMA = pa.schema(
    zip(ORDER_COLUMNS, (pa.int64(), pa.int32(), pa.string(), pa.string(), pa.float64()))
)
_ORDERS_PER_BATCH = 10_000
_DECIMAL_CONTEXT = decimal.Context(prec=60)


def plan_rotation_orders(
    accounts: DataFrame,
    positions: DataFrame,
    returns: DataFrame,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Rotate each account into its team's best stock, the one with the highest expected gain.

    The first position with a loss signal, in symbol order, is always sold. If a best stock exists and either that sale
    occurred or the best is not yet held, all positions with a lower expected return are also sold and the available
    cash is used to buy the best stock.
    """
    best_per_team = get_best_and_worst_per_team(
        returns, threshold_signal(threshold)
    ).select("team", "best")
    position_returns = join_holdings_to_forecasts(accounts, positions, returns).drop(
        "team", "cash"
    )
    # Use a left join so that accounts without positions keep a row and can still buy.
    order_plan = join_skewed(accounts, best_per_team, "team").join(
        position_returns, "account_id", "left"
    )
    account_window = Window.partitionBy("account_id")
    order_plan = order_plan.withColumns(
        {
            "first_loser": F.min(
                F.when(threshold_signal(threshold) == "loss", F.col("symbol"))
            ).over(account_window),
            "holds_best": F.expr("bool_or(symbol <=> best.symbol)").over(
                account_window
            ),
        }
    )
    order_plan = order_plan.withColumn(
        "rotates",
        F.expr("best is not null and (first_loser is not null or not holds_best)"),
    )
    is_first_loser = F.expr("symbol = first_loser")
    has_lower_return = F.expr("expected_return < best.expected_return")
    order_plan = order_plan.withColumn(
        "sells", is_first_loser | (F.col("rotates") & has_lower_return)
    )

    # Attach the buy to each account's last row, where the running total includes all sale proceeds.
    sequence_window = account_window.orderBy(is_first_loser.desc(), "symbol")
    cumulative_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative_proceeds = F.try_sum(
        F.when(F.col("sells"), sale_proceeds("qty", "price")).otherwise(0)
    ).over(cumulative_window)
    order_plan = order_plan.withColumns(
        {
            "sales": F.count_if("sells").over(cumulative_window),
            "budget": F.col("cash") + cumulative_proceeds.try_cast(AMOUNT_TYPE),
            "buys": F.col("rotates")
            & F.lead("account_id").over(sequence_window).isNull(),
        }
    )
    return _build_sell_buy_orders(order_plan)


def plan_swap_orders(
    accounts: DataFrame, positions: DataFrame, returns: DataFrame, reinvest: bool = True
) -> DataFrame:
    """Sell the team's worst stock if held, then buy the best if that sale occurred or the best is not yet held.

    If ``reinvest`` is false, the buy does not wait for the sale to settle and is sized from the opening cash only.
    """
    best_and_worst = get_best_and_worst_per_team(returns, sign_signal()).selectExpr(
        "team", "best", "best.symbol as best_symbol", "worst.symbol", "worst.price"
    )
    position_flags = positions.selectExpr(
        "account_id", "symbol as best_symbol", "true as holds_best"
    )
    order_plan = join_skewed(accounts, best_and_worst, "team").join(
        positions, POSITION_KEY, "left"
    )
    order_plan = order_plan.join(
        position_flags, ["account_id", "best_symbol"], "left"
    ).withColumn("sells", F.isnotnull("qty"))
    order_plan = order_plan.withColumns(
        {
            "sales": F.col("sells").cast("int"),
            "budget": (
                F.col("cash") + sale_proceeds("qty", "price")
                if reinvest
                else F.col("cash")
            ),
            "buys": F.expr("best is not null and (sells or holds_best is null)"),
        }
    )
    return _build_sell_buy_orders(order_plan)


def plan_classification_orders(
    accounts: DataFrame, positions: DataFrame, forecasts: DataFrame, prices: DataFrame
) -> DataFrame:
    """Generate orders from predicted actions in symbol order, sizing each buy from the remaining cash.

    The balance after a buy is a remainder rather than a running sum, so a window function cannot compute it. Joining
    every account to every signal would also be wasteful, as an account's cash runs out before most signals apply.
    Instead, a team's signals are streamed once per salt bucket of accounts, with only that bucket's balances in memory.
    """
    actions = _get_executable_actions(forecasts, prices)
    salted_accounts, salted_buys = salt_join_inputs(
        accounts,
        actions.where("side = 'buy'"),
        "team",
        "account_id",
        ACCOUNTS_PER_SALT_BUCKET,
    )
    position_actions = join_holdings_to_forecasts(salted_accounts, positions, actions)
    event_type = F.expr("if(side = 'sell', 'sell', 'own') as kind")
    event_dfs = [
        salted_accounts.selectExpr(
            "team", "lane", "'open' as kind", "account_id", "cash as amount"
        ),
        position_actions.select(
            "team",
            "lane",
            event_type,
            "account_id",
            "symbol",
            "qty",
            sale_proceeds("qty", "price").alias("amount"),
        ),
        salted_buys.select(
            "team",
            "lane",
            F.col("side").alias("kind"),
            "symbol",
            price_to_decimal("price").alias("amount"),
        ),
    ]
    partitioned_events = union_all(event_dfs).repartition("team", "lane")
    # Opening balances have a null symbol and sort first. Within a symbol, "own" events sort before the "buy" event.
    sorted_events = partitioned_events.sortWithinPartitions(
        "team", "lane", "symbol", F.desc("kind")
    )
    events = sorted_events.select(
        "team", "lane", "kind", "account_id", "symbol", "qty", "amount"
    )
    return events.mapInArrow(_generate_order_batches, from_arrow_schema(_ORDER_SCHEMA))


def plan_classification_orders_from_opening_cash(
    accounts: DataFrame, positions: DataFrame, forecasts: DataFrame, prices: DataFrame
) -> DataFrame:
    """Generate orders from predicted actions, sizing every buy from the opening cash.

    ``overspent`` flags buys whose cumulative cost exceeds the opening cash.
    """
    actions = _get_executable_actions(forecasts, prices)
    cash = F.col("cash")
    sell_orders = join_holdings_to_forecasts(
        accounts, positions, actions.where("side = 'sell'")
    )
    buy_orders = (
        salted_join(
            accounts,
            actions.where("side = 'buy'"),
            "team",
            "account_id",
            ACCOUNTS_PER_SALT_BUCKET,
        )
        .withColumns(
            {
                "qty": affordable_shares(cash, "price").cast("double"),
                "cost": purchase_cost(cash, "price"),
            }
        )
        .where("qty > 0")
        .join(positions, POSITION_KEY, "left_anti")
    )
    sequence_window = Window.partitionBy("account_id").orderBy("symbol")
    cumulative_cost = F.try_sum("cost").over(
        sequence_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    orders = sell_orders.unionByName(buy_orders, allowMissingColumns=True).withColumn(
        "seq", F.row_number().over(sequence_window)
    )
    # try_sum returns null on overflow, and a total that large exceeds any cash balance.
    is_overspent = (F.col("side") == "buy") & F.coalesce(
        cumulative_cost > cash, F.lit(True)
    )
    return orders.select(*ORDER_COLUMNS, is_overspent.alias("overspent"))


def _build_sell_buy_orders(order_plan: DataFrame) -> DataFrame:
    """Expand each row into a sell order if ``sells`` is true and a buy order for the best stock if ``buys`` is true."""

    def build_order_struct(
        seq_sql: str, symbol_column: str, side: str, qty: Column
    ) -> Column:
        return F.struct(
            F.expr(f"int({seq_sql}) as seq"),
            F.col(symbol_column).alias("symbol"),
            F.lit(side).alias("side"),
            qty.cast("double").alias("qty"),
        )

    shares = affordable_shares(
        F.col("budget").try_cast(AMOUNT_TYPE), "best.price", "best.symbol"
    )
    sell_order = build_order_struct(
        "sales", "symbol", "sell", F.when(F.col("sells"), F.col("qty"))
    )
    buy_order = build_order_struct(
        "sales + 1", "best.symbol", "buy", F.when(F.col("buys"), shares)
    )
    return order_plan.select(
        "account_id", F.inline(F.array(sell_order, buy_order))
    ).where("qty > 0")


def _get_executable_actions(forecasts: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the predicted actions that can be executed: all sells, and buys that have a valid price."""
    actions = join_skewed(
        forecasts.selectExpr("team", "symbol", "predicted_action as side"),
        prices,
        "symbol",
        "left",
    )
    side = F.col("side")
    return actions.where(
        (side == "sell") | ((side == "buy") & price_to_decimal("price").isNotNull())
    )


def _generate_order_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    events = (
        event
        for batch in batches
        for event in zip(*(column.to_pylist() for column in batch.columns))
    )
    orders = (
        order
        for _, bucket_events in groupby(events, itemgetter(0, 1))
        for order in _generate_bucket_orders(bucket_events)
    )
    for chunk in batched(orders, _ORDERS_PER_BATCH):
        yield pa.record_batch(list(zip(*chunk)), schema=_ORDER_SCHEMA)


def _generate_bucket_orders(events: Iterable[tuple]) -> Iterator[tuple]:
    """Yield the orders for one salt bucket of accounts from its sorted events.

    Accounts are kept sorted by cash balance, so a buy signal only scans those that can afford at least one share.
    """
    balances = {}
    sorted_balances = []
    order_counts = Counter()
    holder_ids = set()

    def record_order(
        account_id: int,
        symbol: str,
        side: str,
        qty: float,
        new_balance: decimal.Decimal,
    ) -> tuple:
        if new_balance >= AMOUNT_LIMIT:
            raise OverflowError(
                f"Account {account_id}: the cash after {symbol} is too large to compute exactly"
            )
        del sorted_balances[
            bisect_left(sorted_balances, (balances[account_id], account_id))
        ]
        insort(sorted_balances, (new_balance, account_id))
        balances[account_id] = new_balance
        order_counts[account_id] += 1
        return account_id, order_counts[account_id], symbol, side, qty

    for _, _, event_type, account_id, symbol, qty, amount in events:
        match event_type:
            case "open":
                balances[account_id] = amount
                insort(sorted_balances, (amount, account_id))
            case "own":
                holder_ids.add(account_id)
            case "sell":
                yield record_order(
                    account_id,
                    symbol,
                    "sell",
                    qty,
                    _DECIMAL_CONTEXT.add(balances[account_id], amount),
                )
            case "buy":
                if sorted_balances and sorted_balances[-1][0] >= amount:
                    for balance, buyer_id in sorted_balances[
                        bisect_left(sorted_balances, (amount,)) :
                    ]:
                        if buyer_id not in holder_ids:
                            shares, remaining_cash = _DECIMAL_CONTEXT.divmod(
                                balance, amount
                            )
                            yield record_order(
                                buyer_id, symbol, "buy", float(shares), remaining_cash
                            )
                holder_ids.clear()
