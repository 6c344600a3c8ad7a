"""Cache deployed models in a bucketed table, so a small batch of stocks decodes only the weights in its buckets."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.learning.store import MODEL_COLUMNS, WRITE_OPTIONS, deployed, read_models
from closebell.sources.commits import list_live_commits
from closebell.sources.folders import list_child_paths, path_exists, qualified_path
from closebell.sources.landed import list_files, list_table_paths
from closebell.sources.schemas import to_ddl

# Target source bytes per bucket, and the bounds on the bucket count.
BUCKET_BYTES = 32 << 20
MIN_BUCKETS, MAX_BUCKETS = 16, 16_384
# Above this many stocks per bucket, a batch prunes almost no buckets, so an IN filter is not worthwhile.
NAMED_MODELS_PER_BUCKET = 8


class ServingModelCache:
    """A cache of the deployed models, bucketed by symbol and synced from a model store or else the landed models.

    Each snapshot's directory is named by a hash of the source file listing, so it is written once per deployment and
    reused after a stream restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        data_dir: str,
        store_dir: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.data_dir = data_dir
        self.store_dir = store_dir
        self._version, self._table = None, None

    def of_stocks(self, stocks: DataFrame) -> DataFrame:
        """Return the currently deployed models for the given stocks."""
        version, buckets = self._source_version()
        if version != self._version:
            self._version, self._table = version, self._open(
                self._copy(f"{self.path}/{version}", buckets), buckets
            )
        # Bucket pruning only works with literal predicates.
        symbol_rows = (
            stocks.select("symbol")
            .distinct()
            .limit(NAMED_MODELS_PER_BUCKET * buckets)
            .collect()
        )
        if len(symbol_rows) < NAMED_MODELS_PER_BUCKET * buckets:
            return self._table.filter(
                F.col("symbol").isin([row.symbol for row in symbol_rows])
            )
        return self._table.join(stocks, "symbol", "left_semi")

    def _source_version(self) -> tuple[str, int]:
        """Return the source's current version ID and the bucket count for its size, using only file metadata."""
        if self.store_dir:
            files = list_files(
                self.spark, list_live_commits(self.spark, self.store_dir)
            )
        else:
            files = list_files(
                self.spark, list_table_paths(self.spark, self.data_dir, "saved_models")
            )
        checksum, total_bytes = files.agg(
            F.hex(F.bit_xor(F.xxhash64(*files.columns))), F.sum("length")
        ).first()
        buckets = min(max((total_bytes or 0) // BUCKET_BYTES, MIN_BUCKETS), MAX_BUCKETS)
        return f"{checksum}-{buckets}", buckets

    def _copy(self, version_dir: str, buckets: int) -> str:
        """Return the path of a complete snapshot under ``version_dir``, writing one if none exists."""
        for attempt_dir in list_child_paths(self.spark, version_dir):
            if path_exists(self.spark, f"{attempt_dir}/_SUCCESS"):
                return attempt_dir
        models = deployed(read_models(self.spark, self.data_dir, self.store_dir))
        # This matches Spark's bucket ID. Rebalancing by it keeps the file count low and splits skewed symbols.
        rebalanced = models.withColumn(
            "bucket", F.pmod(F.hash("symbol"), buckets)
        ).hint("rebalance", "bucket")
        writer = (
            rebalanced.select(*MODEL_COLUMNS)
            .write.bucketBy(buckets, "symbol")
            .sortBy("symbol")
        )
        location = qualified_path(self.spark, f"{version_dir}/{uuid.uuid4().hex}")
        with self._table_name() as name:
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            writer.saveAsTable(name, "parquet", path=location, **WRITE_OPTIONS)
        return location

    def _open(self, location: str, buckets: int) -> DataFrame:
        with self._table_name() as name:
            table_ddl = f"({to_ddl(MODEL_COLUMNS)}) using parquet clustered by (symbol) into {buckets} buckets"
            self.spark.sql(
                f"create table {name} {table_ddl} location :place", {"place": location}
            )
            return self.spark.table(name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark reads bucketing metadata only from the catalog. The table is external, so dropping it keeps the files.
        """
        name = f"serving_models_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"drop table if exists {name}")
