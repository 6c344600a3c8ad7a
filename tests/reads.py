"""Measure Spark input and shuffle metrics from an event log scoped to one block of a test."""

import json
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession


def count_rows_read(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Return the total rows scanned by ``action``, ignoring concurrent jobs. ``log_dir`` must not exist yet."""
    return sum(
        task["Input Metrics"]["Records Read"]
        for task in _collect_task_metrics(spark, log_dir, action)
    )


def count_bytes_shuffled(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Return the total shuffle bytes written by ``action``. ``log_dir`` must not exist yet."""
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for task in _collect_task_metrics(spark, log_dir, action)
    )


def count_rows_shuffled(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Return the total shuffle records written by ``action``. ``log_dir`` must not exist yet."""
    tasks = _collect_task_metrics(spark, log_dir, action)
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )


def _collect_task_metrics(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> list[dict]:
    log_dir.mkdir(parents=True)
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    log_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        log_conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.addSparkListener(listener)
    spark.sparkContext.setLocalProperty("counted.for", str(log_dir))
    try:
        action()
        context.listenerBus().waitUntilEmpty(60_000)
    finally:
        spark.sparkContext.setLocalProperty("counted.for", None)
        context.removeSparkListener(listener)
        listener.stop()

    def read_events(event_type: str) -> list[dict]:
        with (log_dir / "events").open() as lines:
            return [
                json.loads(line)
                for line in lines
                if line.startswith(f'{{"Event":"SparkListener{event_type}"')
            ]

    jobs = (
        job
        for job in read_events("JobStart")
        if job["Properties"].get("counted.for") == str(log_dir)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job["Stage IDs"]}
    tasks = (
        task
        for task in read_events("TaskEnd")
        if task["Stage ID"] in stage_ids and "Task Metrics" in task
    )
    return [task["Task Metrics"] for task in tasks]
