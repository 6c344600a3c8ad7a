"""Vendor feed history partitioned by stock bucket, so reading a few stocks does not require a full scan.

Landed files are ordered by arrival, and any file may contain any stock. Each file is ingested once, and its rows are
partitioned by a hash of the symbol. Readers compute the buckets of the requested stocks, and Spark's partition pruning
skips the rest.
"""

import math

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from closebell.functions.dates import parse_iso_date
from closebell.session import get_partition_count
from closebell.sources.intake import IncrementalFileTracker
from closebell.sources.landed import get_landed_size, empty_table
from closebell.sources.schemas import (
    NUMERIC_COMPRESSION_OPTIONS,
    SCHEMAS,
    SMALL_PAGE_OPTIONS,
)
from closebell.sources.tables import Table

# Target size of landed data per bucket. The bucket count is a power of two, with its exponent in EXPONENTS.
BUCKET_BYTES = 32 << 20
EXPONENTS = range(3, 17)
# Target row count per salt value (``lane``). New rows are salted by day so a hot symbol cannot overload a single task.
ROWS_PER_LANE = 500_000


class FeedHistory:
    """A feed's rows with valid dates, in the landed schema. Each batch is deduplicated to the latest row per key."""

    def __init__(self, spark: SparkSession, path: str, feed: str):
        self.spark = spark
        self.path = path
        self.feed = feed
        self.added = empty_table(spark, feed)
        self.undated_rows = 0
        self._table = Table(
            spark,
            path,
            partition_by=["stock_bucket"],
            write_options=SMALL_PAGE_OPTIONS | NUMERIC_COMPRESSION_OPTIONS,
        )
        self._table.declare(self.added.withColumn("stock_bucket", F.lit(0)))

    def absorb(self, tracker: IncrementalFileTracker) -> None:
        """Ingest new rows, appending if landed files were only added and overwriting the table otherwise.

        Sets ``added`` to the written rows and ``undated_rows`` to the number of rows dropped for lacking a valid date,
        counted in the same pass.
        """
        if not tracker.has_new(self.feed):
            return
        value_columns = [
            name
            for name, data_type in SCHEMAS[self.feed].items()
            if data_type != "string"
        ]
        key_columns = [name for name in SCHEMAS[self.feed] if name not in value_columns]
        latest_values = (
            F.max_by(name, "fetched_at").alias(name) for name in value_columns
        )

        exponent = math.log2(
            1 + get_landed_size(self.spark, tracker.data_dir, self.feed) / BUCKET_BYTES
        )
        buckets = 2 ** min(max(math.ceil(exponent), EXPONENTS[0]), EXPONENTS[-1])
        # All rows for a stock and day share a salt, so one shuffle serves both deduplication and the write.
        salted = _repartition_by_salted_bucket(
            tracker.new_rows(self.feed).withColumn("stock_bucket", _bucket_id(buckets)),
            buckets,
        )
        deduplicated = salted.groupBy("stock_bucket", "lane", *key_columns).agg(
            *latest_values, F.count("*").alias("rows")
        )

        observation = Observation()
        has_valid_date = parse_iso_date("day_text").isNotNull()
        observed = deduplicated.observe(
            observation, F.sum(F.when(~has_valid_date, F.col("rows"))).alias("undated")
        )
        valid_rows = observed.filter(has_valid_date).select(
            *SCHEMAS[self.feed], "stock_bucket"
        )
        write = self._table.append if tracker.only_grew else self._table.overwrite
        self.added = (
            write(valid_rows.sortWithinPartitions("stock_bucket", *key_columns))
            .read_last_write()
            .drop("stock_bucket")
        )
        self.undated_rows = observation.get["undated"] or 0

    def follow(self, data_dir: str) -> "FeedHistory":
        """Sync with the landed feed, using this history's own log of processed files."""
        tracker = IncrementalFileTracker(
            self.spark, data_dir, f"{self.path}_files", [self.feed]
        )
        if not tracker.only_grew:
            tracker.start_over()
        self.absorb(tracker)
        tracker.confirm()
        return self

    def read(self) -> DataFrame:
        """Read the history of all stocks."""
        return self._table.read().drop("stock_bucket")

    def of_stocks(self, stocks: DataFrame) -> DataFrame:
        """Read the history of the given stocks. Materialize or cache ``stocks`` first so Spark knows its size."""
        symbols = stocks.select("symbol").distinct()
        symbol_buckets = symbols.withColumn(
            "bucket",
            F.explode(F.array(*(_bucket_id(2**exponent) for exponent in EXPONENTS))),
        )
        # There are fewer than 2^17 buckets. A literal IN list always prunes partitions; a join only does in some plans.
        bucket_ids, min_symbol, max_symbol = symbol_buckets.agg(
            F.collect_set("bucket"), F.min("symbol"), F.max("symbol")
        ).first()
        rows = self._table.read().filter(
            f"stock_bucket in ({', '.join(map(str, bucket_ids)) or 'null'})"
        )
        # Files are sorted by symbol, so the range filter skips Parquet pages within a bucket.
        rows = rows.filter(F.col("symbol").between(min_symbol, max_symbol))
        return rows.join(symbols, "symbol", "left_semi").select(*SCHEMAS[self.feed])


def _repartition_by_salted_bucket(rows: DataFrame, buckets: int) -> DataFrame:
    """Repartition by ``stock_bucket`` and a salt, ``lane``. Collects only per-bucket counts to size the salt range."""
    row_counts = dict(rows.groupBy("stock_bucket").count().collect())
    salt_counts = [
        math.ceil(row_counts.get(buckets + offset, 1) / ROWS_PER_LANE)
        for offset in range(buckets)
    ]
    bucket_salt_count = F.expr(
        f"array({', '.join(map(str, salt_counts))})[stock_bucket - {buckets}]"
    )
    salted = rows.withColumn("lane", F.pmod(F.xxhash64("day_text"), bucket_salt_count))
    num_partitions = max(
        get_partition_count(rows.sparkSession),
        buckets // 4,
        2 * sum(row_counts.values()) // ROWS_PER_LANE,
    )
    return salted.repartition(num_partitions, "stock_bucket", "lane")


def _bucket_id(buckets: int) -> Column:
    """Hash ``symbol`` to a bucket ID. IDs start at ``buckets``, so the bucket count can grow without ID collisions."""
    return F.expr(f"int({buckets} + pmod(xxhash64(symbol), {buckets}))")
