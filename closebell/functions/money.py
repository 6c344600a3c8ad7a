"""Exact decimal arithmetic for order sizing.

With doubles, a balance of 0.3 buys only two shares at 0.1. Cash, prices and quantities are therefore rounded once to
six decimal places, and all later arithmetic is exact. Spark's 38-digit precision preserves all twelve decimal places
for amounts below ``AMOUNT_LIMIT``. An overflow fails the job with the row's ``account_id`` in the error message; it is
never treated as zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(37, 12)"
AMOUNT_LIMIT = 10**25
MAX_SHARES = 9e18

# The (quantity, price) decimal precisions to try when multiplying.
_PRECISIONS = ((19, 18), (25, 12), (12, 25))


def cash_to_decimal(cash: str) -> Column:
    """Convert a cash balance to a decimal amount, treating null and non-finite values as 0."""
    amount = F.expr(
        f"try_cast(if(abs({cash}) < double('inf'), {cash}, 0) as decimal(31, 6))"
    )
    return F.coalesce(amount, _raise_overflow_error("cash of %s", cash)).cast(
        AMOUNT_TYPE
    )


def price_to_decimal(price: str) -> Column:
    """Convert a price to a decimal; null if it is missing, rounds to zero or overflows."""
    return F.expr(f"nullif(try_cast({price} as decimal(31, 6)), 0)")


def sale_proceeds(qty: str, price: str, symbol: str = "symbol") -> Column:
    """Return the exact proceeds from selling a position, or 0 if the quantity or price is null."""
    products = (
        f"try_cast({qty} as decimal({q}, 6)) * try_cast({price} as decimal({p}, 6))"
        for q, p in _PRECISIONS
    )
    amount = f"try_cast(if({qty} is null or {price} is null, 0, coalesce({', '.join(products)})) as {AMOUNT_TYPE})"
    return F.coalesce(F.expr(amount), _raise_overflow_error("sale of %s", symbol))


def affordable_shares(amount: Column, price: str, symbol: str = "symbol") -> Column:
    """Return how many whole shares a decimal amount can buy; 0 if it is not positive or the price is missing.

    A null amount indicates that an upstream sum overflowed and fails the job.
    """
    unit_price = price_to_decimal(price)
    in_range = amount.cast("double") < MAX_SHARES * unit_price.cast("double")
    shares = F.when((amount <= 0) | unit_price.isNull(), 0).when(
        in_range, F.call_function("div", amount, unit_price)
    )
    return F.coalesce(
        F.when(amount.isNotNull(), shares),
        _raise_overflow_error("purchase of %s", symbol),
    )


def purchase_cost(amount: Column, price: str) -> Column:
    """Return the cost of the whole shares that a positive decimal amount can buy."""
    return (amount - amount % price_to_decimal(price)).cast(AMOUNT_TYPE)


def _raise_overflow_error(subject_template: str, detail_col: str) -> Column:
    message = f"Account %s: the {subject_template} is too large to compute exactly"
    return F.raise_error(F.format_string(message, "account_id", detail_col))
