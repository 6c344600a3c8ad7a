"""The prediction log table, laid out for efficient reads of recent appends or selected dates."""

from collections.abc import Collection
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.sources.commits import commit_number, list_live_commits
from closebell.sources.intake import IncrementalFileTracker
from closebell.sources.landed import empty_table
from closebell.sources.schemas import LOG_KEY, SMALL_PAGE_OPTIONS
from closebell.sources.tables import Table

TABLE_NAME = "prediction_log"
DAY_RANGES = 64


class PredictionLog(Table):
    """All prediction logs in one table. Files are sorted by date, and ``append_no`` increases with each append."""

    def __init__(self, spark: SparkSession, out: str):
        super().__init__(
            spark,
            f"{out}/{TABLE_NAME}",
            [*LOG_KEY, "bar_date"],
            write_options=SMALL_PAGE_OPTIONS,
        )
        self.declare(empty_table(spark, TABLE_NAME).withColumn("append_no", F.lit(0)))

    def last_append_no(self) -> int:
        """Return the ``append_no`` high-water mark: no stored entry exceeds it, and every future entry will."""
        return max(
            map(commit_number, list_live_commits(self.spark, self.path)), default=0
        )

    def append(self, rows: DataFrame) -> "PredictionLog":
        """Append entries with the next ``append_no``, without checking for duplicates."""
        numbered_df = rows.withColumn("append_no", F.lit(self.last_append_no() + 1))
        return super().append(numbered_df.sortWithinPartitions("bar_date"))

    def around(self, dates: Collection[date]) -> DataFrame:
        """Read the entries for the given dates. The result may also include dates in between.

        Parquet page skipping works with a few range predicates but not with a long IN list, so the dates are grouped
        into at most ``DAY_RANGES`` ranges, split at the largest gaps.
        """
        if not dates:
            return self.read().filter("false")
        dates = sorted(dates)
        split_indices = sorted(
            range(1, len(dates)), key=lambda i: dates[i - 1] - dates[i]
        )[: DAY_RANGES - 1]
        ranges = (
            (dates[start], dates[stop - 1])
            for start, stop in pairwise([0, *sorted(split_indices), len(dates)])
        )
        return self.read().filter(
            " or ".join(
                f"bar_date between date'{low}' and date'{high}'" for low, high in ranges
            )
        )


def open_log(
    spark: SparkSession, out: str, data_dir: str | None = None
) -> PredictionLog:
    """Open or create the prediction log, and ingest any new landed entries from ``data_dir``.

    Ingested files are tracked in ``absorbed_log_files``, so that each is read only once.
    """
    log = PredictionLog(spark, out)
    if data_dir is None:
        return log if log.exists() else log.append(empty_table(spark, TABLE_NAME))
    tracker = IncrementalFileTracker(
        spark, data_dir, f"{out}/absorbed_log_files", [TABLE_NAME]
    )
    if not log.exists():
        tracker.start_over()
    if tracker.has_new(TABLE_NAME):
        log.append_new(
            tracker.new_rows(TABLE_NAME, optional=True), ["entry_id"], rising="entry_id"
        )
    tracker.confirm()
    return log
