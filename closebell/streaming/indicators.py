"""Update technical indicators incrementally as broker bars arrive."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from closebell.functions.dates import utc_date
from closebell.functions.numbers import finite_or_null
from closebell.operators.features import recommendation
from closebell.operators.indicators import AVERAGE_PERIOD, RSI_PERIOD
from closebell.operators.recurrences import RecursiveIndicators
from closebell.session import cached, resolve_output_dir
from closebell.sources.schemas import INDICATORS
from closebell.sources.tables import Table
from closebell.streaming.replay import BACKFILL_BATCHES, backfill, start

DELIVERY_KEY = ("symbol", "bar_ts", "received_at")

_SCREENED = """symbol string, bar_micros bigint, received_micros bigint, day int, open_px double, close_px double,
               on_time boolean"""
_UPDATES = f"{_SCREENED}, sma double, ema double, dema double, rsi double"
_STATEFUL_LANE = -1


def stream_indicators(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Update indicators and labels as broker bars arrive, and flag late-arriving bars."""
    out = resolve_output_dir(spark, output_dir)
    inbox = f"{out}/inbox/live_indicators"
    backfill(
        spark,
        data_dir,
        "broker_bars",
        "received_at",
        inbox,
        batches,
        lambda bars: start_indicators(bars, out),
    )
    return _table(spark, out).read()


def start_indicators(
    broker_bars: DataFrame, out: str, every: str | None = None
) -> StreamingQuery:
    """Append each distinct delivery to ``live_indicators`` with the indicators as of its arrival.

    A bar is ``late`` if its symbol already has a bar for the same or a later day; late bars do not update state and get
    no indicators. State is about twenty numbers per symbol and never expires, because an EMA depends on all history.
    """
    # Pass timestamps to pandas as integers to avoid time zone conversion and nanosecond overflow.
    deliveries = broker_bars.select(
        "symbol",
        F.unix_micros("bar_ts").alias("bar_micros"),
        F.unix_micros("received_at").alias("received_micros"),
        F.unix_date(utc_date("bar_ts")).alias("day"),
        finite_or_null("open_px").alias("open_px"),
        finite_or_null("close_px").alias("close_px"),
    )
    # Rows already known to be late from other rows in the same file need no state. Group them by input partition
    # instead of symbol to avoid skew: a frequently resent symbol would otherwise go through a single task.
    flagged = deliveries.mapInArrow(
        _deduplicate_and_flag_on_time, _SCREENED
    ).selectExpr(
        "*",
        "if(on_time, symbol, '') as stock",
        f"if(on_time, {_STATEFUL_LANE}, spark_partition_id()) as lane",
    )
    grouped = flagged.groupBy("stock", "lane")
    updates = grouped.applyInPandasWithState(
        _update_stock_state, _UPDATES, _StockState.STATE, "append", "NoTimeout"
    )
    table = _table(broker_bars.sparkSession, out)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        rows = batch_df.select(
            "symbol",
            F.timestamp_micros("bar_micros").alias("bar_ts"),
            F.timestamp_micros("received_micros").alias("received_at"),
            F.expr("not on_time as late"),
            "close_px",
            "sma",
            "ema",
            "dema",
            "rsi",
            F.when(F.col("on_time"), recommendation()).alias("recommendation"),
        )
        with cached(rows):
            # On-time bars are new by definition. Duplicates are flagged as late, so only late rows need deduplication.
            min_late_micros = rows.agg(
                F.unix_micros(F.min(F.when(F.col("late"), F.col("received_at"))))
            ).first()[0]
            if min_late_micros is not None:
                on_time = rows.where("not late")
                existing = on_time.union(table.read()) if table.exists() else on_time
                existing = existing.where(
                    F.col("received_at") >= F.timestamp_micros(F.lit(min_late_micros))
                )
                rows = on_time.union(
                    rows.where("late")
                    .distinct()
                    .join(existing, list(DELIVERY_KEY), "left_anti")
                )
            table.append_batch(rows, batch_id)

    return start(
        updates.writeStream.foreachBatch(write_batch),
        f"{out}/checkpoints/live_indicators",
        every,
    )


def _table(spark: SparkSession, out: str) -> Table:
    return Table(spark, f"{out}/live_indicators", DELIVERY_KEY)


def _find_on_time_indices(
    deliveries: pa.RecordBatch | pd.DataFrame, symbol_ids: np.ndarray
) -> np.ndarray:
    """Return the indices of deliveries that advance their symbol's latest day, in arrival order per symbol."""
    bar_times, arrival_times, days = (
        deliveries[name].to_numpy() for name in ("bar_micros", "received_micros", "day")
    )
    order = np.lexsort((bar_times, arrival_times, symbol_ids))
    # Pack the symbol id into the high bits so a single running maximum covers all symbols.
    _, first_indices = np.unique(
        np.maximum.accumulate((symbol_ids.astype(np.int64) * 2**32 + days)[order]),
        return_index=True,
    )
    return order[first_indices]


def _deduplicate_and_flag_on_time(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch and add a provisional ``on_time`` flag based on that batch alone.

    Rows in other batches can change a delivery from on time to late, but never the reverse.
    """
    for batch in batches:
        deduplicated = (
            pa.table(batch)
            .group_by(batch.column_names, use_threads=False)
            .aggregate([])
        )
        (deliveries,) = deduplicated.combine_chunks().to_batches()
        on_time = np.zeros(len(deliveries), bool)
        on_time[
            _find_on_time_indices(
                deliveries, deliveries["symbol"].dictionary_encode().indices.to_numpy()
            )
        ] = True
        yield deliveries.append_column("on_time", pa.array(on_time))


class _StockState:
    """Per-symbol indicator state persisted between micro-batches."""

    STATE = "last_day int, recent_closes array<double>, last_close double, seen array<bigint>, levels array<double>"

    def __init__(self, saved_state: tuple | None):
        self.last_day = -np.inf
        self.recent_closes = [np.nan] * (AVERAGE_PERIOD - 1)
        self.recurrences = RecursiveIndicators(
            ["ema", "dema", "rsi"], AVERAGE_PERIOD, RSI_PERIOD
        )
        if saved_state:
            (
                self.last_day,
                self.recent_closes,
                self.recurrences.last_close,
                counts,
                levels,
            ) = saved_state
            for smoother, count, level in zip(
                self.recurrences.smoothers, counts, levels
            ):
                smoother.seen, smoother.level = count, level

    def advance(self, bars: pd.DataFrame) -> dict[str, np.ndarray]:
        """Update the state with the next on-time bars and return the indicator values after each bar."""
        closes = bars["close_px"].to_numpy(float)
        windows = sliding_window_view(
            np.append(self.recent_closes, closes), AVERAGE_PERIOD
        )
        self.last_day, self.recent_closes = (
            int(bars["day"].iloc[-1]),
            windows[-1, 1:].tolist(),
        )
        return {"sma": windows.mean(axis=1)} | self.recurrences.advance(closes)

    def save(self) -> tuple:
        smoothers = self.recurrences.smoothers
        counts = [smoother.seen for smoother in smoothers]
        levels = [smoother.level for smoother in smoothers]
        return (
            self.last_day,
            self.recent_closes,
            self.recurrences.last_close,
            counts,
            levels,
        )


def _update_stock_state(
    key: tuple[str, int], chunks: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Process a symbol's micro-batch. Late rows are emitted immediately, so at most one row per day is buffered."""
    if key[1] != _STATEFUL_LANE:
        yield from map(_build_late_output, chunks)
        return
    stock_state = _StockState(state.getOption)
    buffered_bars = None
    for chunk in chunks:
        rows = chunk if buffered_bars is None else pd.concat([buffered_bars, chunk])
        on_time_indices = _find_on_time_indices(rows, np.zeros(len(rows)))
        on_time_indices = on_time_indices[
            rows["day"].to_numpy()[on_time_indices] > stock_state.last_day
        ]
        if len(on_time_indices) < len(rows):
            yield _build_late_output(
                rows.take(np.delete(np.arange(len(rows)), on_time_indices))
            )
        buffered_bars = rows.take(on_time_indices)
    if len(buffered_bars):
        indicators = stock_state.advance(buffered_bars)
        state.update(stock_state.save())
        yield _build_output(buffered_bars, indicators)


def _build_late_output(deliveries: pd.DataFrame) -> pd.DataFrame:
    return _build_output(
        deliveries, {"on_time": False} | dict.fromkeys(INDICATORS, np.nan)
    )


def _build_output(deliveries: pd.DataFrame, computed_columns: dict) -> pd.DataFrame:
    input_columns = {
        name: deliveries[name].to_numpy()
        for name in deliveries
        if name not in ("stock", "lane")
    }
    return pd.DataFrame(input_columns | computed_columns)
