"""Technical indicators computed from each symbol's closing prices. Periods count bars, not calendar days."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from closebell.operators.recurrences import RecursiveIndicators
from closebell.operators.series import date_ordered_window

AVERAGE_PERIOD = 10
RSI_PERIOD = 14


def with_sma(bars: DataFrame, period: int = AVERAGE_PERIOD) -> DataFrame:
    """Add ``sma``, the mean of the last ``period`` closes, or null if any are missing."""
    rolling_window = date_ordered_window().rowsBetween(1 - period, 0)
    has_full_period = F.count("close_px").over(rolling_window) == period
    return bars.withColumn(
        "sma", F.when(has_full_period, F.sum("close_px").over(rolling_window) / period)
    )


def with_up_ratio(bars: DataFrame, period: int = RSI_PERIOD) -> DataFrame:
    """Add ``up_ratio``, the up-move count in the last ``period`` closes over ``period``, or null if any are missing."""
    date_window = date_ordered_window()
    is_up = F.col("close_px") > F.lag("close_px").over(date_window)
    has_full_period = (
        F.count("close_px").over(date_window.rowsBetween(1 - period, 0)) == period
    )
    up_count = F.count_if("rose").over(date_window.rowsBetween(2 - period, 0))
    return (
        bars.withColumn("rose", is_up)
        .withColumn("up_ratio", F.when(has_full_period, up_count / period))
        .drop("rose")
    )


def with_smoothed_indicators(
    bars: DataFrame,
    columns: Sequence[str],
    span: int = AVERAGE_PERIOD,
    rsi_period: int = RSI_PERIOD,
) -> DataFrame:
    """Add any of ``ema``, ``dema``, ``ema_seeded``, ``dema_seeded`` and Wilder's ``rsi``.

    Unseeded averages start from the first close, and seeded ones from the mean of the first ``span`` closes. Bars
    without a close are skipped and get null. Window functions cannot express these recurrences, so all requested
    columns are computed in one ``mapInArrow`` pass over the sorted bars, keeping only the current symbol's small state.
    """
    create_calculator = partial(RecursiveIndicators, columns, span, rsi_period)

    def append_indicator_columns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_symbol = None
        calculator = create_calculator()
        for batch in batches:
            symbol_runs = pc.run_end_encode(batch["symbol"])
            closes_per_run = np.split(
                batch["close_px"].to_numpy(zero_copy_only=False),
                symbol_runs.run_ends.to_numpy(),
            )
            results = []
            for symbol, closes in zip(symbol_runs.values.tolist(), closes_per_run):
                if symbol != current_symbol:
                    current_symbol = symbol
                    calculator = create_calculator()
                results.append(calculator.advance(closes))
            for name in columns:
                values = np.concatenate([result[name] for result in results])
                batch = batch.append_column(
                    name, pa.array(values, mask=np.isnan(values))
                )
            yield batch

    schema = StructType(
        [*bars.schema, *(StructField(name, DoubleType()) for name in columns)]
    )
    return (
        bars.repartition("symbol")
        .sortWithinPartitions("symbol", "bar_date")
        .mapInArrow(append_indicator_columns, schema)
    )
