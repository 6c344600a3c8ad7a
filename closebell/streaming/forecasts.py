"""Update accuracy reports and latest forecasts incrementally as predictions arrive."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from closebell.functions.names import UNKNOWN_SYMBOL
from closebell.functions.numbers import finite_or_null
from closebell.operators.logs import ENTRY_ORDER
from closebell.operators.responses import IS_USABLE, parse_responses, unusable_responses
from closebell.operators.series import get_latest_rows
from closebell.session import resolve_output_dir
from closebell.sources.schemas import LOG_KEY
from closebell.sources.tables import Table
from closebell.streaming.replay import (
    BACKFILL_BATCHES,
    ROCKSDB_STATE,
    backfill,
    start,
    stream_settings,
)

# State per prediction log: these columns of each day's latest entry, stored as arrays in date order.
_REMEMBERED = {
    "day": "int",
    "entry_id": "bigint",
    "close_px": "double",
    "prediction": "double",
}
_LOG_STATE = ", ".join(
    f"{name} array<{data_type}>" for name, data_type in _REMEMBERED.items()
)
_LOG_TOTALS = """team string, model_name string, symbol string, days int, last_entry_id bigint, last_day int,
                 pairs bigint, error_sum double, abs_sum double, square_sum double"""


def stream_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Refresh a log's accuracy report whenever a new prediction arrives."""
    out = resolve_output_dir(spark, output_dir)
    inbox = f"{out}/inbox/live_reports"
    backfill(
        spark,
        data_dir,
        "prediction_log",
        "entry_id",
        inbox,
        batches,
        lambda entries: start_monitor(entries, out),
    )
    return _report_table(spark, out).read()


def start_monitor(
    log_entries: DataFrame, out: str, every: str | None = None
) -> StreamingQuery:
    """Upsert accuracy metrics into ``live_reports`` for the prediction logs in each micro-batch.

    A late entry or a rerun changes the adjacent prediction/actual pairs, regardless of their age. Each log's state
    therefore holds the close and prediction for every day and never expires; its size is bounded by the number of
    calendar days. State is stored in RocksDB, so a micro-batch loads only the logs it updates.
    """
    spark = log_entries.sparkSession
    report_table = _report_table(log_entries.sparkSession, out)
    entries = log_entries.select(
        *LOG_KEY,
        F.unix_date("bar_date").alias("day"),
        F.expr(ENTRY_ORDER),
        finite_or_null("close_px").alias("close_px"),
        finite_or_null("prediction").alias("prediction"),
    )
    totals = entries.groupBy(*LOG_KEY).applyInPandasWithState(
        _update_log_state, _LOG_TOTALS, _LOG_STATE, "update", "NoTimeout"
    )
    metrics = totals.where("days >= 2").selectExpr(
        *LOG_KEY,
        "last_entry_id",
        "date_from_unix_date(last_day) as last_date",
        "pairs",
        "try_divide(error_sum, pairs) as mean_error",
        "try_divide(abs_sum, pairs) as mae",
        "try_divide(square_sum, pairs) as mse",
        "sqrt(try_divide(square_sum, pairs)) as rmse",
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        report_table.upsert(batch_df.hint("rebalance"))

    writer = metrics.writeStream.outputMode("update").foreachBatch(upsert_batch)
    with stream_settings(spark, ROCKSDB_STATE):
        return start(writer, f"{out}/checkpoints/live_reports", every)


def stream_latest_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Maintain each team's latest prediction per symbol from incoming model responses, for use in trading."""
    out = resolve_output_dir(spark, output_dir)
    backfill(
        spark,
        data_dir,
        "model_responses",
        "received_at",
        f"{out}/inbox/latest_predictions",
        batches,
        lambda responses: start_latest_predictions(responses, out),
        lambda responses: start_response_quarantine(responses, out),
    )
    return _latest_table(spark, out).read()


def start_latest_predictions(
    responses: DataFrame, out: str, every: str | None = None
) -> StreamingQuery:
    """Upsert ``latest_predictions`` by team and symbol, keeping one state row per key.

    Rows are ranked by latest date, then greatest model name, then earliest response, so neither a late response for
    an older date nor a retry overwrites a prediction.
    """
    valid_responses = (
        parse_responses(responses)
        .where(IS_USABLE)
        .where(F.col("symbol") != UNKNOWN_SYMBOL)
    )
    columns = [
        "symbol",
        "model_name",
        "bar_date",
        "response_id",
        "prediction",
        "predicted_action",
    ]
    latest = get_latest_rows(
        valid_responses.selectExpr(
            "lower(team) as team", *columns, "~response_id as earliness"
        ),
        ["team", "symbol"],
        ["bar_date", "model_name", "earliness"],
        F.count("*").alias("responses"),
    )
    table = _latest_table(responses.sparkSession, out)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df)

    writer = (
        latest.select("team", *columns, "responses")
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
    )
    return start(writer, f"{out}/checkpoints/latest_predictions", every)


def start_response_quarantine(
    responses: DataFrame, out: str, every: str | None = None
) -> StreamingQuery:
    """Append the responses that hold no forecast to the Parquet folder ``unusable_responses``, with a reason."""
    writer = unusable_responses(parse_responses(responses)).writeStream.format(
        "parquet"
    )
    return start(
        writer.option("path", f"{out}/unusable_responses"),
        f"{out}/checkpoints/unusable_responses",
        every,
    )


def _update_log_state(
    key: tuple[str, ...], chunks: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge each chunk into a log's state, keeping the latest entry per day, and yield the updated error totals."""
    history = dict(zip(_REMEMBERED, map(np.array, state.get))) if state.exists else {}
    for chunk in chunks:
        merged = {
            name: (
                np.append(history[name], chunk[name])
                if history
                else chunk[name].to_numpy()
            )
            for name in _REMEMBERED
        }
        sort_order = np.lexsort((merged["entry_id"], merged["day"]))
        latest_indices = sort_order[
            np.append(np.diff(merged["day"][sort_order]) > 0, True)
        ]
        history = {name: column[latest_indices] for name, column in merged.items()}
    state.update(tuple(column.tolist() for column in history.values()))
    with np.errstate(over="ignore", invalid="ignore"):
        errors = history["prediction"][:-1] - history["close_px"][1:]
        errors = errors[~np.isnan(errors)]
        sums = {
            "error_sum": errors.sum(),
            "abs_sum": np.abs(errors).sum(),
            "square_sum": np.square(errors).sum(),
        }
    stats = {
        "days": len(history["day"]),
        "last_entry_id": history["entry_id"].max(),
        "last_day": history["day"][-1],
    }
    yield pd.DataFrame(
        [dict(zip(LOG_KEY, key)) | stats | {"pairs": len(errors)} | sums]
    )


def _report_table(spark: SparkSession, out: str) -> Table:
    return Table(spark, f"{out}/live_reports", LOG_KEY)


def _latest_table(spark: SparkSession, out: str) -> Table:
    return Table(spark, f"{out}/latest_predictions", ["team", "symbol"])
