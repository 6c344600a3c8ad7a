"""Track which landed files a job has ingested, so that each run only processes new arrivals."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.sources.landed import (
    list_landed_paths,
    list_files,
    empty_table,
    read_files,
    read_landed,
)
from closebell.sources.tables import Table


class IncrementalFileTracker:
    """Detect new files in landed tables by comparing the current listing with a ledger from the previous run.

    Files are identified by path, size and modification time, without being opened. Call ``confirm`` after the job's own
    writes. An interrupted run reprocesses the same files (at-least-once), so ingestion must be idempotent.

    ``only_grew`` is true when the ledger is non-empty and every file in it is still present and unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        ledger_path: str,
        tables: Sequence[str],
    ):
        self.spark = spark
        self.data_dir = data_dir
        self._ledger = Table(spark, ledger_path)
        self._roots = {
            table: list_landed_paths(spark, data_dir, table) for table in tables
        }
        self._files = list_files(
            spark, [root for roots in self._roots.values() for root in roots]
        )
        self._new_files: dict[str, list[str]] | None = None
        self.only_grew = False
        if self._ledger.exists() and all(self._roots.values()):
            self._compare()

    def has_new(self, table: str) -> bool:
        """Return whether ``new_rows`` has any files to read."""
        return self._new_files is None or any(
            self._new_files[root] for root in self._roots[table]
        )

    def new_rows(self, table: str, optional: bool = False) -> DataFrame:
        """Read the rows of new or modified files. No other files are opened."""
        if self._new_files is None:
            return read_landed(self.spark, self.data_dir, table, optional)
        df = empty_table(self.spark, table)
        for root in filter(self._new_files.get, self._roots[table]):
            df = df.unionByName(
                read_files(self.spark, table, root, self._new_files[root])
            )
        return df

    def start_over(self) -> None:
        """Reset the ledger so that every file is treated as new, including in the next run if this one fails."""
        if self._ledger.exists():
            self._ledger.overwrite(self._files.filter("false"))
        self._new_files, self.only_grew = None, False

    def confirm(self) -> None:
        """Record the current files as ingested."""
        if not self.only_grew or any(self._new_files.values()):
            self._ledger.overwrite(self._files.hint("rebalance"))

    def _compare(self) -> None:
        """Diff the current file listing against the ledger.

        Spark already holds the full listing on the driver, so collecting the new paths adds no scaling limit.
        """
        current_df = self._files.withColumn("now", F.lit(True))
        previous_df = self._ledger.read().withColumn("before", F.lit(True))
        new_paths, all_unchanged = (
            current_df.join(previous_df, self._files.columns, "full")
            .selectExpr(
                "collect_list(path) filter (where before is null)",
                "bool_and(now is not null) filter (where before)",
            )
            .first()
        )
        self.only_grew, self._new_files = bool(all_unchanged), defaultdict(list)
        for roots in self._roots.values():
            for root in roots:
                self._new_files[root] = [
                    path for path in new_paths if f"{path}/".startswith(f"{root}/")
                ]
