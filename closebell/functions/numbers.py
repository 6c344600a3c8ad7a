"""Numeric cleaning and parsing.

Spark sorts NaN above every number, so ``NaN > 0`` is true. Non-finite values are therefore converted to null on
input, before any comparison or aggregation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinite values in a column or SQL expression with null."""
    return F.expr(f"if(abs({value}) < double('inf'), {value}, null)")


def finite_or_zero(value: str) -> Column:
    """Replace null, NaN and infinite values in a column or SQL expression with 0."""
    return F.expr(f"if(abs({value}) < double('inf'), {value}, 0)")


def parse_number(col_name: str) -> Column:
    """Parse a finite decimal number. Stricter than a cast, which also accepts padding, ``NaN``, ``1d`` and hex."""
    return F.when(
        F.col(col_name).rlike(DECIMAL_PATTERN),
        finite_or_null(f"try_cast({col_name} as double)"),
    )


def sample_stddev(value: str) -> Column:
    """Aggregate function: return the sample standard deviation, exactly 0 for a single value or constant values."""
    return F.expr(f"if(min({value}) = max({value}), 0, stddev_samp({value}))")
