"""Commit-based Parquet tables that persist across job runs."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from closebell.session import broadcast_if_small, run_concurrently
from closebell.sources.commits import (
    APPEND,
    FULL,
    COMPACTED_SUFFIX,
    SINCE,
    UPDATE,
    UPSERT,
    commit_kind,
    commit_number,
    first_covered,
    list_live_commits,
    write_commit,
)
from closebell.sources.folders import get_folder_size
from closebell.sources.packed_weights import PACKED_WEIGHTS, with_unpacked_weights
from closebell.sources.singles import merge_float32_columns, split_float32_columns

COMMITS_PER_MERGE = 12
HASH_BUCKETS = 16

# Each file is later hashed in full for the manifest, so it must fit in a single task's memory.
ROWS_PER_FILE = 1_000_000

# Metadata columns hidden from readers. A tombstone is a row that only marks its key as replaced.
_BOOKKEEPING = {
    "tombstone": BooleanType(),
    "hash_bucket": IntegerType(),
    "commit": StringType(),
}


class Table:
    """A merge-on-read table stored as a folder of commits.

    An upsert writes only the rows for the ``keys`` it replaces, and readers filter out the superseded rows. Overwriting
    partitions instead would need one per symbol or log, producing millions of small files. Only writers need to specify
    the keys.

    ``bucket_by`` partitions rows by a hash of those columns, so that lookups can prune other buckets.
    ``heavy_rows`` broadcasts the keys of later changes, if small enough, to avoid shuffling large rows on read.
    Arrays in the ``singles`` columns are stored as float32 where that is lossless, and read back as doubles.
    Models written with ``packed_weights`` stay packed on disk, and are unpacked into ``layers`` on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        write_options: Mapping[str, object] | None = None,
        bucket_by: Sequence[str] = (),
        heavy_rows: bool = False,
        singles: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.written: list[str] = []
        self._bucket_by = list(bucket_by)
        self._heavy_rows = heavy_rows
        self._singles = list(singles)
        self._partition_by = (
            [*partition_by, "hash_bucket"] if bucket_by else list(partition_by)
        )
        self._write_options = {
            "maxRecordsPerFile": ROWS_PER_FILE,
            **(write_options or {}),
        }
        self._schema = None

    def declare(self, template_df: DataFrame) -> "Table":
        """Set the schema from a DataFrame instead of inferring it, as an empty partitioned table has no data files."""
        storage_schema = split_float32_columns(template_df, self._singles).schema
        fields = [
            field
            for field in storage_schema
            if field.name not in (*_BOOKKEEPING, PACKED_WEIGHTS)
        ]
        self._schema = StructType(
            [*fields, *(StructField(*column) for column in _BOOKKEEPING.items())]
        )
        return self

    def exists(self) -> bool:
        """Return whether the table has at least one completed commit."""
        return bool(list_live_commits(self.spark, self.path))

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        return _decode_live_rows(
            self._unreplaced(list_live_commits(self.spark, self.path))
        )

    def read_matching(self, lookup_df: DataFrame) -> DataFrame:
        """Read the rows whose ``bucket_by`` values appear in ``lookup_df``, pruning all other buckets."""
        bucket_filter = F.col("hash_bucket").isin(
            lookup_df.agg(F.collect_set(self._hash_bucket())).first()[0]
        )
        df = _decode_live_rows(
            self._unreplaced(list_live_commits(self.spark, self.path), bucket_filter)
        )
        return df.join(
            lookup_df.select(*self._bucket_by).distinct(), self._bucket_by, "left_semi"
        )

    def read_last_write(self) -> DataFrame:
        """Read the rows of the last commit written by this instance."""
        return _decode_live_rows(self._scan(self.written[-1:]))

    def overwrite(self, rows: DataFrame) -> "Table":
        """Replace all rows."""
        return self._commit(rows, FULL)

    def append(self, rows: DataFrame) -> "Table":
        """Append rows without checking for duplicates."""
        self._merge_small_commits()
        return self._commit(rows, APPEND)

    def append_batch(self, rows: DataFrame, batch_id: int) -> "Table":
        """Append a streaming micro-batch, unless it is a replay of the last committed batch."""
        kind = f"{APPEND}-batch-{batch_id}"
        commits = list_live_commits(self.spark, self.path)
        if commits and commit_kind(commits[-1]) == kind:
            return self
        self._merge_small_commits()
        return self._commit(rows, kind)

    def append_new(
        self, rows: DataFrame, keys: Sequence[str] = (), rising: str | None = None
    ) -> "Table":
        """Idempotently append the rows whose keys are not already in the table.

        ``rising`` names a key column that increases over time. Parquet statistics then skip files whose maximum is
        below the smallest incoming value, which keeps small appends to a large table cheap.
        """
        if self.exists():
            existing_df = self.read()
            if rising:
                existing_df = existing_df.filter(
                    F.col(rising) >= rows.agg(F.min(rising)).scalar()
                )
            join_condition = [
                F.expr(f"incoming.{key} <=> stored.{key}") for key in keys or self.keys
            ]
            rows = rows.alias("incoming").join(
                existing_df.alias("stored"), join_condition, "left_anti"
            )
        return self.append(rows)

    def upsert(self, rows: DataFrame, replaced: DataFrame | None = None) -> "Table":
        """Insert or replace all rows for the keys in ``rows``, and delete keys that appear only in ``replaced``."""
        if not self.keys:
            raise ValueError(f"An upsert into {self.path} needs the table's keys")
        if not self.exists():
            return self.overwrite(rows)
        if replaced is not None:
            tombstones_df = replaced.select(*self.keys, F.lit(True).alias("tombstone"))
            rows = rows.unionByName(tombstones_df, allowMissingColumns=True)
        self._merge_small_commits()
        return self._commit(rows, UPSERT + "-".join(self.keys))

    def upsert_parts(self, dfs: Sequence[DataFrame]) -> "Table":
        """Upsert DataFrames with disjoint keys concurrently. Each is a separate commit, visible once it completes."""
        kind = UPSERT + "-".join(self.keys) if self.exists() else APPEND
        self._merge_small_commits()
        run_concurrently(self.spark, *(partial(self._commit, df, kind) for df in dfs))
        return self

    def update(self, changes_df: DataFrame, column: str) -> "Table":
        """Update one column for the keys in ``changes_df``, without rewriting the other columns."""
        if not self.keys:
            raise ValueError(f"An update of {self.path} needs the table's keys")
        self._merge_small_commits()
        df = (
            self.read()
            .limit(0)
            .unionByName(
                changes_df.select(*self.keys, column), allowMissingColumns=True
            )
        )
        return self._commit(df, UPDATE + "-".join([column, *self.keys]))

    def _merge_small_commits(self) -> None:
        """Compact recent commits into one, starting at the first that is no larger than all later commits combined.

        Each older commit is then larger than its successors combined, so the commit count grows logarithmically with
        table size, and a large commit is not rewritten just to merge a few small ones.
        """
        commits = list_live_commits(self.spark, self.path)
        sizes = (
            [get_folder_size(self.spark, commit) for commit in commits]
            if len(commits) >= COMMITS_PER_MERGE
            else []
        )
        start_indices = [
            i
            for i in range(len(sizes) - COMMITS_PER_MERGE + 1)
            if sizes[i] <= sum(sizes[i + 1 :])
        ]
        if not start_indices:
            return
        to_merge = commits[start_indices[0] :]
        df = self._changed_by(to_merge, commits).drop("commit")
        keyed_commits = _upsert_commits(to_merge) + _update_commits(to_merge)
        if to_merge == commits:
            self._commit(_drop_tombstones_and_metadata(df), FULL)
        elif not keyed_commits:
            self._commit(
                _drop_tombstones_and_metadata(df),
                f"{APPEND}{SINCE}{first_covered(to_merge[0])}",
            )
        elif len(keyed_commits) == len(to_merge):
            self._commit(
                df,
                f"{UPSERT}{'-'.join(_get_key_columns(to_merge[-1]))}{SINCE}{first_covered(to_merge[0])}",
            )
        else:
            self.overwrite(_drop_tombstones_and_metadata(self._unreplaced(commits)))

    def _changed_by(self, recent_commits: list[str], commits: list[str]) -> DataFrame:
        """Return the current rows and tombstones written or updated by ``recent_commits``, the tail of ``commits``."""
        if not _update_commits(recent_commits):
            return self._unreplaced(recent_commits)
        df = self._unreplaced(commits)
        keys = _get_key_columns(_update_commits(recent_commits)[-1])
        updated_keys_df = (
            self._scan(_update_commits(recent_commits))
            .select(*keys, F.lit(True).alias("is_updated"))
            .distinct()
        )
        is_changed = F.col("is_updated") | (
            F.col("commit") >= commit_number(recent_commits[0])
        )
        return (
            df.join(self._light(updated_keys_df), keys, "left")
            .filter(is_changed)
            .select(df.columns)
        )

    def _light(self, changes_df: DataFrame) -> DataFrame:
        return broadcast_if_small(changes_df) if self._heavy_rows else changes_df

    def _hash_bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self._bucket_by), HASH_BUCKETS).cast("int")

    def _commit(self, rows: DataFrame, kind: str) -> "Table":
        rows = split_float32_columns(rows, self._singles)
        if PACKED_WEIGHTS in rows.columns:
            kind += COMPACTED_SUFFIX
        if self._bucket_by:
            rows = rows.withColumn("hash_bucket", self._hash_bucket()).hint(
                "rebalance", "hash_bucket"
            )
        writer = (
            rows.write.format("parquet")
            .partitionBy(self._partition_by)
            .options(**self._write_options)
        )
        self.written.append(write_commit(self.spark, writer, self.path, kind))
        return self.declare(rows)

    def _scan(self, commits: list[str]) -> DataFrame:
        """Read the raw rows of the given commits, each tagged with its commit number."""
        if not commits:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        reader = self.spark.read.option("basePath", self.path)
        if self._schema is None:
            self.declare(reader.parquet(*commits))
        packed_fields = (
            [StructField(PACKED_WEIGHTS, BinaryType())]
            if any(name.endswith(COMPACTED_SUFFIX) for name in commits)
            else []
        )
        df = reader.schema(StructType([*self._schema, *packed_fields])).parquet(
            *commits
        )
        return df.withColumn("commit", F.expr("int(substring_index(commit, '-', 1))"))

    def _unreplaced(
        self, commits: list[str], predicate: Column | str = "true"
    ) -> DataFrame:
        """Read these commits' rows and tombstones matching ``predicate``, drop superseded ones and apply updates."""
        updates = _update_commits(commits)
        df = self._scan([commit for commit in commits if commit not in updates]).filter(
            predicate
        )
        if upserts := _upsert_commits(commits[1:]):
            keys = _get_key_columns(upserts[-1])
            latest_upserts_df = (
                self._scan(upserts)
                .filter(predicate)
                .groupBy(*keys)
                .agg(F.max("commit").alias("commit"))
            )
            is_superseded = [F.expr(f"old.{key} = new.{key}") for key in keys] + [
                F.expr("old.commit < new.commit")
            ]
            df = df.alias("old").join(
                self._light(latest_upserts_df).alias("new"), is_superseded, "left_anti"
            )
        for kind in dict.fromkeys(map(commit_kind, updates)):
            df = self._updated(
                df, [commit for commit in updates if commit_kind(commit) == kind]
            )
        return df

    def _updated(self, rows: DataFrame, updates: list[str]) -> DataFrame:
        """Apply each key's latest update of a single column to the rows written before that update."""
        column, *keys = commit_kind(updates[0]).removeprefix(UPDATE).split("-")
        latest_updates_df = (
            self._scan(updates)
            .groupBy(*keys)
            .agg(F.max(F.struct("commit", column)).alias("last_update"))
        )
        value = F.expr(
            f"if(last_update.commit > commit, last_update.{column}, {column})"
        )
        return (
            rows.join(self._light(latest_updates_df), keys, "left")
            .withColumn(column, value)
            .select(rows.columns)
        )


def _drop_tombstones_and_metadata(rows: DataFrame) -> DataFrame:
    return rows.filter("tombstone is null").drop(*_BOOKKEEPING)


def _decode_live_rows(rows: DataFrame) -> DataFrame:
    return with_unpacked_weights(
        merge_float32_columns(_drop_tombstones_and_metadata(rows))
    )


def _upsert_commits(commits: list[str]) -> list[str]:
    return [commit for commit in commits if commit_kind(commit).startswith(UPSERT)]


def _update_commits(commits: list[str]) -> list[str]:
    return [commit for commit in commits if commit_kind(commit).startswith(UPDATE)]


def _get_key_columns(commit: str) -> list[str]:
    """Parse the key columns from the name of an upsert or update commit."""
    return commit_kind(commit).split("-")[2:]
