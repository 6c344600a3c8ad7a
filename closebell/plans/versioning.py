"""Jobs that version working directories by file content hash.

They read the landed table ``snapshot_files`` by default. If ``folder`` is given, the files under it form a single
snapshot, with the directory name as its workspace.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.functions.dates import as_utc
from closebell.operators import snapshots
from closebell.operators.skew import join_skewed
from closebell.session import materialize, resolve_output_dir, run_concurrently
from closebell.sources.commits import list_live_commits
from closebell.sources.files import Folder, list_files_recursive
from closebell.sources.landed import read_landed
from closebell.sources.tables import Table


def version_snapshot_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
    snapshot_at: datetime | None = None,
) -> DataFrame:
    """Record each file's hash and size, and each directory's size and file count, per snapshot.

    The ``manifest`` table retains earlier snapshots, and snapshots that are already recorded are skipped.
    """
    out = resolve_output_dir(spark, output_dir)
    return _append_to_manifest(
        _hash_snapshot_files(spark, data_dir, folder, snapshot_at, out), out
    ).read()


def content_store_push(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
    snapshot_at: datetime | None = None,
) -> DataFrame:
    """Store file contents deduplicated by hash, so any snapshot can be restored from its manifest.

    Writes only content missing from ``contents``. Returns the copy count and bytes saved for each hash.
    """
    out = resolve_output_dir(spark, output_dir)
    files = _hash_snapshot_files(spark, data_dir, folder, snapshot_at, out)
    store = Table(spark, f"{out}/contents", ["md5"])
    contents = files.dropDuplicates(["md5"])
    if folder is not None:
        missing_files = (
            contents.join(store.read(), "md5", "left_anti")
            if store.exists()
            else contents
        )
        contents = snapshots.with_hashes(
            Folder.at(spark, folder).contents(missing_files)
        )
    store.append_new(contents.select("md5", "size_bytes", "file_bytes"))
    return snapshots.summarize_content_usage(files)


def restore_snapshots(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the files of all snapshots in the manifest and content store. Filter the result to get one snapshot."""
    contents = Table(spark, f"{output_dir}/contents").read()
    return snapshots.join_file_contents(
        Table(spark, f"{output_dir}/manifest").read(), contents
    )


def snapshot_restore_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Version the landed snapshots and count the restorable files in every recorded snapshot.

    A file is intact if its stored bytes match the hash in the manifest; otherwise it is corrupt or missing. Run this
    before deleting the originals.
    """
    out = resolve_output_dir(spark, output_dir)
    run_concurrently(
        spark,
        lambda: version_snapshot_manifest(spark, data_dir, out),
        lambda: content_store_push(spark, data_dir, out),
    )
    return snapshots.summarize_snapshot_integrity(
        Table(spark, f"{out}/manifest").read(), Table(spark, f"{out}/contents").read()
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files added, changed or removed in each snapshot."""
    return snapshots.diff_snapshots(_hash_snapshot_files(spark, data_dir))


def record_written_files(
    spark: SparkSession, out: str, tables: Sequence[Table], job: str, run_at: datetime
) -> None:
    """Add files from the tables' unrecorded live commits to the job's manifest snapshot at ``run_at``.

    This includes commits written by an earlier, interrupted attempt.
    """
    manifest = Table(spark, f"{out}/manifest", snapshots.SNAPSHOT_KEY)
    live_commits = (
        folder for table in tables for folder in list_live_commits(spark, table.path)
    )
    commits = {"/".join(folder.split("/")[-2:]): folder for folder in live_commits}
    existing_entries = None
    if manifest.exists():
        job_entries = manifest.read().filter(F.col("workspace") == job)
        recorded_commits = (
            job_entries.filter(F.col("entry_path").isin(*commits))
            .agg(F.collect_set("entry_path"))
            .first()[0]
        )
        commits = {
            name: folder
            for name, folder in commits.items()
            if name not in recorded_commits
        }
        existing_entries = job_entries.filter(
            (F.col("snapshot_at") == run_at) & (F.col("kind") == "file")
        )
    if not commits:
        return
    written_files = spark.read.load(
        list(commits.values()), "binaryFile", recursiveFileLookup=True
    ).select(
        F.lit(job).alias("workspace"),
        F.lit(run_at).alias("snapshot_at"),
        F.substring_index("path", "/", -3).alias("file_path"),
        F.col("content").alias("file_bytes"),
    )
    files = snapshots.with_hashes(written_files).drop("file_bytes")
    if existing_entries is None or existing_entries.isEmpty():
        manifest.append(snapshots.manifest(files))
    else:
        existing_files = existing_entries.withColumnRenamed(
            "entry_path", "file_path"
        ).select(*files.columns)
        manifest.upsert(snapshots.manifest(files.union(existing_files)))


def _append_to_manifest(hashed_files: DataFrame, out: str) -> Table:
    """Append the snapshots that are not yet in the manifest."""
    manifest = Table(hashed_files.sparkSession, f"{out}/manifest")
    entries = snapshots.manifest(hashed_files)
    if manifest.exists():
        existing_keys = manifest.read().select(*snapshots.SNAPSHOT_KEY).distinct()
        entries = join_skewed(
            entries, existing_keys, snapshots.SNAPSHOT_KEY, "left_anti"
        )
    return manifest.append(entries)


def _hash_snapshot_files(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    snapshot_at: datetime | None = None,
    out: str | None = None,
) -> DataFrame:
    if folder is None:
        return snapshots.with_hashes(read_landed(spark, data_dir, "snapshot_files"))
    snapshot_columns = {
        "workspace": F.lit(folder.rstrip("/").rpartition("/")[2]),
        "snapshot_at": F.lit(as_utc(snapshot_at)),
    }
    source_folder = Folder.at(spark, folder)
    return materialize(
        source_folder.hashes(list_files_recursive(spark, source_folder, out)), out
    ).withColumns(snapshot_columns)
