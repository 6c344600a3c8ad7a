"""Content hashes of versioned folders. Files are hashed where they are read, so their bytes are not shuffled."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.operators.skew import join_skewed, salt_join_inputs

COPIES_PER_SALT_BUCKET = 256
SNAPSHOT_KEY = ("workspace", "snapshot_at")


def with_hashes(files: DataFrame) -> DataFrame:
    """Add the ``md5`` and ``size_bytes`` of each file's content."""
    return files.selectExpr(
        "*", "md5(file_bytes) as md5", "bigint(length(file_bytes)) as size_bytes"
    )


def manifest(hashed_files: DataFrame) -> DataFrame:
    """Build one entry per file and folder in each snapshot. Folder totals are recursive, and the root path is ''."""
    folders = """
        array_distinct(transform(sequence(0, size(split(file_path, '/')) - 1),
                                 depth -> substring_index(file_path, '/', depth)))
    """
    entries = hashed_files.selectExpr(
        *SNAPSHOT_KEY,
        "md5",
        "size_bytes",
        f"posexplode(array_prepend({folders}, file_path)) as (level, entry_path)",
    )
    entries = entries.selectExpr(
        *SNAPSHOT_KEY,
        "if(level = 0, 'file', 'dir') as kind",
        "entry_path",
        "if(level = 0, md5, null) as md5",
        "size_bytes",
    )
    return entries.groupBy(*SNAPSHOT_KEY, "kind", "entry_path", "md5").agg(
        F.sum("size_bytes").alias("size_bytes"), F.count("*").alias("nfiles")
    )


def diff_snapshots(hashed_files: DataFrame) -> DataFrame:
    """Return the files added, changed or removed in each snapshot relative to the workspace's previous snapshot."""
    window = Window.partitionBy("workspace").orderBy("snapshot_at")
    timeline = hashed_files.select(*SNAPSHOT_KEY).distinct()
    timeline = timeline.withColumns(
        {
            "before": F.lag("snapshot_at").over(window),
            "after": F.lead("snapshot_at").over(window),
        }
    )
    # Emit each file as the new version in its own snapshot and the old version in the next, so it is hashed only once.
    versions = hashed_files.join(timeline, list(SNAPSHOT_KEY)).selectExpr(
        "workspace",
        "file_path",
        "stack(2, snapshot_at, before, null, md5, after, snapshot_at, md5, null) as (at, previous_at, old, new)",
    )
    hash_pairs = (
        versions.filter("at is not null")
        .groupBy(
            "workspace", F.col("at").alias("snapshot_at"), "previous_at", "file_path"
        )
        .agg(F.max("old").alias("old_md5"), F.max("new").alias("new_md5"))
    )
    change_kind = (
        F.when(F.isnull("old_md5"), "added")
        .when(F.isnull("new_md5"), "removed")
        .otherwise("changed")
    )
    return hash_pairs.filter("not old_md5 <=> new_md5").select(
        *SNAPSHOT_KEY,
        "previous_at",
        "file_path",
        change_kind.alias("change_kind"),
        "old_md5",
        "new_md5",
    )


def summarize_content_usage(hashed_files: DataFrame) -> DataFrame:
    """Return the copy count, workspace count, first snapshot and bytes saved by deduplication per content hash."""
    usage = hashed_files.groupBy("md5", "size_bytes").agg(
        F.count("*").alias("copies"),
        F.count_distinct("workspace").alias("workspaces"),
        F.min("snapshot_at").alias("first_snapshot_at"),
    )
    return usage.withColumn("saved_bytes", F.expr("(copies - 1) * size_bytes"))


def join_file_contents(entries: DataFrame, contents: DataFrame) -> DataFrame:
    """Join a manifest's file entries to their bytes in the content store."""
    files = entries.filter("kind = 'file'").selectExpr(
        *SNAPSHOT_KEY, "entry_path as file_path", "md5"
    )
    missing_error = F.raise_error(
        F.format_string("The content store lacks %s, needed for %s", "md5", "file_path")
    )
    # Adaptive query execution cannot detect the join's fan-out, so salt the hashes that many files share.
    # Avoid broadcasting the store: it may be small on disk but hold very large, highly compressible files.
    blobs = (
        files.select("md5")
        .distinct()
        .join(contents.select("md5", "file_bytes").hint("merge"), "md5", "left")
    )
    copies = files.withColumn("copy", F.struct(*SNAPSHOT_KEY, "file_path"))
    salted, replicated = salt_join_inputs(
        copies, blobs, "md5", "copy", COPIES_PER_SALT_BUCKET
    )
    joined = salted.join(replicated.hint("merge"), ["md5", "lane"])
    return joined.select(
        *SNAPSHOT_KEY,
        "file_path",
        "md5",
        F.coalesce("file_bytes", missing_error).alias("file_bytes"),
    )


def summarize_snapshot_integrity(entries: DataFrame, contents: DataFrame) -> DataFrame:
    """Return each snapshot's file count and size, and how many of its files are intact, corrupt or missing in the store.

    Each stored blob is hashed once, and only the checksum result is joined to the files that reference it.
    """
    checksum_results = contents.groupBy("md5").agg(
        F.expr("bool_and(md5(file_bytes) <=> md5) as intact")
    )
    files = join_skewed(
        entries.filter("kind = 'file'"), checksum_results, "md5", "left"
    )
    return files.groupBy(*SNAPSHOT_KEY).agg(
        F.expr("count(*) as nfiles"),
        F.expr("sum(size_bytes) as size_bytes"),
        F.expr("count_if(intact) as intact_files"),
        F.expr("count_if(not intact) as corrupt_files"),
        F.expr("count_if(intact is null) as missing_files"),
    )
