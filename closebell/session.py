"""Spark session setup and runtime helpers shared by all jobs."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Split skewed join partitions even if that introduces an extra shuffle.
FORCE_SKEW_SPLITS = "spark.sql.adaptive.forceOptimizeSkewedJoin"
SHUFFLE_FILE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
REQUIRE_ALL_CLUSTER_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"
MAX_CONCURRENT_ACTIONS = 16
MAX_BROADCAST_ROWS = 500_000

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    FORCE_SKEW_SPLITS: "true",
    # Let AQE coalesce the partitions of cached plans too, so small results produce few files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Unlike the default encoding, this one has statistics, so timestamp filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a Python call site for every column expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. None of them affect job results."""
    builder = SparkSession.builder.appName("closebell").config(
        map=RECOMMENDED_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder that lasts as long as the process.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            "Pass an output folder, or set spark.checkpoint.dir to a folder that all executors share."
        )
    return _local_scratch().name


@functools.cache
def _local_scratch() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="closebell-", ignore_cleanup_errors=True)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{shared_folder(spark)}/closebell-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write rows to Parquet under ``<output_dir>/scratch``, or the shared directory by default, and read them back.

    The result survives executor loss, and Spark can plan joins using its actual size.
    """
    spark = rows.sparkSession
    path = (
        f"{output_dir.rstrip('/')}/scratch/{uuid.uuid4().hex}"
        if output_dir
        else resolve_output_dir(spark, None)
    )
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """Run ``materialize`` with shuffle file cleanup enabled, unless the session already sets that option.

    Otherwise shuffle files stay on disk until the driver's next garbage collection and accumulate across steps.
    """
    conf = rows.sparkSession.conf
    if conf.get(SHUFFLE_FILE_CLEANUP, None) is not None:
        return materialize(rows)
    conf.set(SHUFFLE_FILE_CLEANUP, "true")
    try:
        return materialize(rows)
    finally:
        conf.unset(SHUFFLE_FILE_CLEANUP)


def get_partition_count(spark: SparkSession) -> int:
    """Return the partition count for steps that are expensive for their input size, which AQE would over-coalesce."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame, unless it exceeds ``MAX_BROADCAST_ROWS`` or broadcasts are disabled.

    Spark estimates its size from the source files and only learns the actual size after also shuffling the large side.
    """
    broadcast_enabled = not rows.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return (
        rows.hint("broadcast")
        if broadcast_enabled and rows.count() <= MAX_BROADCAST_ROWS
        else rows
    )


@contextmanager
def joining_in_place(spark: SparkSession) -> Iterator[None]:
    """Let joins in the block reuse co-partitioning on a subset of the join keys, unless the option is already set."""
    was_unset = spark.conf.get(REQUIRE_ALL_CLUSTER_KEYS, None) is None
    if was_unset:
        spark.conf.set(REQUIRE_ALL_CLUSTER_KEYS, "false")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(REQUIRE_ALL_CLUSTER_KEYS)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within the block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> tuple:
    """Run independent Spark actions concurrently, so small writes can use the task slots that large ones leave idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return tuple(future.result() for future in futures)
