"""Start streaming queries and replay historical data through them in arrival order."""

import math
import threading
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from closebell.sources.folders import (
    list_child_paths,
    move_file_with_mtime,
    make_folder,
)
from closebell.sources.landed import (
    BATCH_BYTES,
    get_landed_size,
    read_table_paths,
    read_landed,
    stream_landed,
)

BACKFILL_BATCHES = 3
FILE_BYTES = 64 << 20

# Keep state on executor disks. Each micro-batch loads only its own keys and checkpoints only its changes.
ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_QUERY_START_LOCK = threading.RLock()


def start(
    writer: DataStreamWriter, checkpoint_dir: str, every: str | None
) -> StreamingQuery:
    """Start or resume a query, triggered at an interval such as ``"1 minute"`` or once for all available data."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _QUERY_START_LOCK:
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


@contextmanager
def stream_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply default settings to queries started in this context, without overriding existing session settings.

    A query copies the session configuration at startup, so the settings can be unset once it has started.
    """
    with _QUERY_START_LOCK, ExitStack() as stack:
        for name, value in settings.items():
            if spark.conf.get(name, None) is None:
                spark.conf.set(name, value)
                stack.callback(spark.conf.unset, name)
        yield


def assign_range_bucket(df: DataFrame, order_col: str, num_buckets: int) -> Column:
    """Return each row's zero-based index among ``num_buckets`` range buckets of roughly equal size.

    ``order_col`` must be a timestamp or numeric column. Equal values share a bucket, so some buckets may be empty.
    """
    if num_buckets < 1:
        raise ValueError(f"Rows cannot be cut into {num_buckets} slices")
    sort_key = (
        F.unix_micros(order_col)
        if dict(df.dtypes)[order_col] == "timestamp"
        else F.col(order_col)
    )
    bounds = (
        df.agg(
            F.percentile_approx(sort_key, [i / num_buckets for i in range(num_buckets)])
        ).first()[0]
        or []
    )
    return sum(((sort_key >= bound).cast("int") for bound in bounds[1:]), F.lit(0))


def backfill(
    spark: SparkSession,
    data_dir: str,
    table: str,
    order_col: str,
    inbox: str,
    num_batches: int,
    *consumers: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Copy a table into the ``inbox`` directory and run each consumer over it, resuming from its checkpoint.

    A single parallel write range-partitions the rows into files, keeping rows with the same ``order_col`` value and
    symbol in one file. Files per trigger are limited to produce ``num_batches`` micro-batches, or more if those would
    be too large. Rows already in the inbox are skipped, so a backfill can safely be resumed or rerun.
    """
    if num_batches < 1:
        raise ValueError(f"A backlog cannot be worked off in {num_batches} batches")
    make_folder(spark, inbox)
    pending = read_landed(spark, data_dir, table)
    if list_child_paths(spark, inbox):
        pending = pending.exceptAll(
            read_table_paths(spark, table, [inbox]).select(*pending.columns)
        )
    size_bytes = max(get_landed_size(spark, data_dir, table), 1)
    num_batches = max(num_batches, math.ceil(size_bytes / BATCH_BYTES))
    files_per_batch = math.ceil(size_bytes / num_batches / FILE_BYTES)
    staging_dir = f"{inbox}-staging/{uuid.uuid4().hex}"
    partitioned = pending.repartitionByRange(
        num_batches * files_per_batch, order_col, "symbol"
    )
    partitioned.write.option("maxRecordsPerFile", 0).parquet(staging_dir)
    _move_staged_files_in_order(spark, staging_dir, inbox)

    stream_df = stream_landed(spark, inbox, table, batch_files=files_per_batch)
    with ExitStack() as stack:
        queries = []
        for consumer in consumers:
            queries.append(consumer(stream_df))
            stack.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()


def _move_staged_files_in_order(
    spark: SparkSession, staging_dir: str, inbox: str
) -> None:
    """Move staged files in partition order with increasing modification times, which the file source sorts by."""
    names = (path.rpartition("/")[2] for path in list_child_paths(spark, staging_dir))
    mtime_ms = 0
    for name in sorted(
        (name for name in names if name.startswith("part-")),
        key=lambda name: int(name.split("-")[1]),
    ):
        mtime_ms = max(mtime_ms + 1, time.time_ns() // 1_000_000)
        move_file_with_mtime(
            spark, f"{staging_dir}/{name}", f"{inbox}/{name}", mtime_ms
        )
