"""Shared transformations for keyed daily time series."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from closebell.functions.numbers import finite_or_null, finite_or_zero

_FIXED_WIDTH_TYPES = {"boolean", "integer", "long", "double", "date", "timestamp"}


def date_ordered_window(keys: Sequence[str] = ("symbol",)) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ascending ``bar_date``."""
    return Window.partitionBy(*keys).orderBy("bar_date")


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` value per key, plus any ``extra_aggs`` over all of the key's rows.

    Uses an aggregation instead of a ranking window so that hot keys are partially aggregated before the shuffle. Rows
    that tie on ``order_by`` must be exact duplicates.
    """
    fields = [field for field in df.schema if field.name not in keys]
    if len(order_by) == 1 and all(
        field.dataType.typeName() in _FIXED_WIDTH_TYPES for field in fields
    ):
        # Fixed-width columns allow hash aggregation without a sort, and unused ones are pruned from the scan.
        latest_cols = [
            F.expr(f"max_by({field.name}, {order_by[0]}) as {field.name}")
            for field in fields
        ]
        return df.groupBy(*keys).agg(*latest_cols, *extra_aggs)
    latest_row = f"max_by(struct({', '.join(field.name for field in fields)}), struct({', '.join(order_by)})) as winner"
    return (
        df.groupBy(*keys)
        .agg(F.expr(latest_row), *extra_aggs)
        .select("*", "winner.*")
        .drop("winner")
    )


def get_last_n_bars(
    bars: DataFrame, time_col: str, version_cols: Sequence[str], n: int
) -> DataFrame:
    """Return each stock's last ``n`` bars by ``time_col``, keeping the latest version of each by ``version_cols``.

    The newest bar has ``age`` 1. A first pass selects bars within each chunk of about a million input rows, which Spark
    does before the shuffle. Older history is therefore never shuffled, and each stock contributes at most ``n`` rows
    per chunk to the final pass, regardless of duplicates. Chunk boundaries do not affect the result.
    """
    df = bars.withColumn("stretch", F.shiftright(F.monotonically_increasing_id(), 20))
    for window in (
        Window.partitionBy("symbol", "stretch"),
        Window.partitionBy("symbol"),
    ):
        recent = df.withColumn(
            "age", F.dense_rank().over(window.orderBy(F.desc(time_col)))
        ).filter(F.col("age") <= n)
        previous_rank = F.lag("age", default=0).over(
            window.orderBy(*map(F.desc, [time_col, *version_cols]))
        )
        df = (
            recent.withColumn("newer_age", previous_rank)
            .filter("age != newer_age")
            .drop("newer_age")
        )
    return df.drop("stretch")


def get_first_n_rows(df: DataFrame, keys: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows of each series by date, numbered from 1 in ``row_no``."""
    return df.withColumn(
        "row_no", F.row_number().over(date_ordered_window(keys))
    ).filter(F.col("row_no") <= n)


def summarize_series(df: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Return the row count and date range of each series."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("n_bars"),
        F.min("bar_date").alias("first_date"),
        F.max("bar_date").alias("latest_date"),
    )


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column behind a predicate pushdown barrier, so filters do not re-evaluate an expensive expression.

    The optimizer inlines a regular column's expression into every filter that uses it. Generator output is not
    inlined, and exploding a single-element array yields exactly one row.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def nullify_non_finite(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace NaN and infinite values with null."""
    return df.withColumns({name: finite_or_null(name) for name in columns})


def fill_missing_with_zero(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace null, NaN and infinite values with 0."""
    return df.withColumns({name: finite_or_zero(name) for name in columns})
