"""Atomic commits that keep output readable when a job fails mid-write.

Every write goes to a new directory, ``commit=<number>-<kind>``, and becomes visible once Spark writes its ``_SUCCESS``
marker. Readers never see partial commits, and nothing is deleted or modified in place. Only one application may write
to a path at a time.
"""

import threading

from pyspark.sql import DataFrameWriter, SparkSession

from closebell.sources.folders import list_child_paths, make_folder, path_exists

# FULL supersedes all earlier commits, APPEND adds rows, and UPSERT (followed by the key columns) replaces rows with
# matching keys. A kind ending in SINCE and a commit number supersedes the earlier commits from that number onward.
FULL = "full"
APPEND = "append"
UPSERT = "upsert-by-"
SINCE = "--since-"
# UPDATE (followed by the target column, then the key columns) sets that column in rows with matching keys.
UPDATE = "update-"
# Marks commits that contain packed weights, so readers can detect them without opening a file.
COMPACTED_SUFFIX = "--packed"

_COMMIT_NUMBER_LOCK = threading.Lock()


def write_commit(
    spark: SparkSession, writer: DataFrameWriter, path: str, kind: str = FULL
) -> str:
    """Write the next commit under ``path`` and return its directory."""
    with _COMMIT_NUMBER_LOCK:
        all_commits = _list_all_commits(spark, path)
        folder = f"{path}/commit={commit_number(all_commits[-1]) + 1 if all_commits else 1:09d}-{kind}"
        make_folder(spark, folder)
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
        folder, mode="append"
    )
    return folder


def commit_number(folder: str) -> int:
    """Parse the commit number from a commit directory name."""
    return int(folder.rpartition("=")[2].partition("-")[0])


def commit_kind(folder: str) -> str:
    """Parse the commit kind from a commit directory name."""
    return (
        folder.removesuffix(COMPACTED_SUFFIX)
        .rpartition("=")[2]
        .partition("-")[2]
        .partition(SINCE)[0]
    )


def first_covered(folder: str) -> int:
    """Return the oldest commit number this commit covers, defaulting to its own number."""
    return int(
        folder.removesuffix(COMPACTED_SUFFIX).rpartition("=")[2].partition(SINCE)[2]
        or commit_number(folder)
    )


def list_live_commits(spark: SparkSession, path: str) -> list[str]:
    """List the completed commits that have not been superseded. Superseded commits are never accessed."""
    live_commits, covered_from = [], float("inf")
    for folder in reversed(_list_all_commits(spark, path)):
        if commit_number(folder) < covered_from and path_exists(
            spark, f"{folder}/_SUCCESS"
        ):
            live_commits.insert(0, folder)
            if commit_kind(folder) == FULL:
                break
            covered_from = first_covered(folder)
    return live_commits


def get_current_export_path(spark: SparkSession, path: str) -> str:
    """Return the directory of an export's latest completed commit."""
    commits = list_live_commits(spark, path)
    if not commits:
        raise FileNotFoundError(f"Nothing has been exported to {path}")
    return commits[-1]


def _list_all_commits(spark: SparkSession, path: str) -> list[str]:
    return [
        child
        for child in list_child_paths(spark, path)
        if child.rpartition("/")[2].startswith("commit=")
    ]
