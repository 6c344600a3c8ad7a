"""Readers for the tables that feeds, brokers and model services land in a data folder."""

import re
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebell.session import get_partition_count
from closebell.sources.commits import list_live_commits
from closebell.sources.files import Folder, list_files_recursive
from closebell.sources.folders import (
    resolve_arrow_path,
    get_folder_size,
    glob_paths,
    read_parquet_column_names,
)
from closebell.sources.schemas import SCHEMAS, VENDOR_FEEDS, to_ddl
from closebell.sources.tables import Table

# Fail fast on CSV or JSON that does not match the schema, instead of producing nulls.
FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
        "timeZone": "UTC",
    },
    "json": {"mode": "FAILFAST", "timeZone": "UTC"},
}

# Up to this many footers are faster to read on the driver than in a Spark job, which requires one of these URI schemes.
FOOTERS_WITHOUT_A_JOB = 32
ARROW_SCHEMES = ("file", "hdfs", "s3", "s3a", "gs")

# Default input size of a streaming micro-batch.
BATCH_BYTES = 16 << 30

# Sentinel values that never occur in a feed. Streams use them as defaults to detect missing Parquet columns.
_ABSENT = {
    "string": "'absent-7b0c5a1e-93d4-4f6b-a2c8-5e1d0f37b9a4'",
    "double": "-1.2345678912345678E-301D",
    "bigint": "-9123456789123456789L",
    "date": "date'-2000-01-01'",
    "timestamp": "timestamp'-2000-01-01 00:00:00Z'",
}


def read_landed(
    spark: SparkSession, data_dir: str, table: str, optional: bool = False
) -> DataFrame:
    """Read a table with its declared schema. A missing ``optional`` table yields an empty DataFrame.

    Unions whichever of ``<table>.parquet``, ``<table>.csv`` and ``<table>.json`` exist, each a file or a folder of
    batches. If none exist, falls back to the stored ``Table`` of the same name in ``data_dir``.
    """
    if paths := list_landed_paths(spark, data_dir, table):
        dfs = (
            read_table_paths(spark, table, [path], path.rpartition(".")[2])
            for path in paths
        )
        return reduce(DataFrame.unionByName, dfs)
    if (stored_table := Table(spark, f"{data_dir}/{table}")).exists():
        return stored_table.read().select(*SCHEMAS[table])
    if optional:
        return empty_table(spark, table)
    raise FileNotFoundError(
        f"{data_dir} holds no {table}.parquet, {table}.csv or {table}.json"
    )


def list_landed_paths(spark: SparkSession, data_dir: str, table: str) -> list[str]:
    """List a table's landed files and folders."""
    return glob_paths(spark, f"{data_dir}/{table}.{{{','.join(FORMAT_OPTIONS)}}}")


def list_table_paths(spark: SparkSession, data_dir: str, table: str) -> list[str]:
    """List the files and folders that ``read_landed`` reads."""
    return list_landed_paths(spark, data_dir, table) or list_live_commits(
        spark, f"{data_dir}/{table}"
    )


def get_landed_size(spark: SparkSession, data_dir: str, table: str) -> int:
    """Return the total size of a table's files in bytes."""
    return sum(
        get_folder_size(spark, path)
        for path in list_table_paths(spark, data_dir, table)
    )


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List the ``path``, ``length`` and ``modificationTime`` of the files Spark would read, without opening them."""
    empty_df = spark.createDataFrame(
        [], "path string, length bigint, modificationTime timestamp"
    ).filter("false")
    listings = (
        spark.read.load(_escape_glob(path), "binaryFile").select(*empty_df.columns)
        for path in paths
    )
    return reduce(DataFrame.union, listings, empty_df)


def read_files(
    spark: SparkSession, table: str, root: str, files: Sequence[str]
) -> DataFrame:
    """Read the given files under ``root``, one of the paths returned by ``list_landed_paths``."""
    options = {} if list(files) == [root] else {"basePath": root}
    return read_table_paths(
        spark, table, list(map(_escape_glob, files)), root.rpartition(".")[2], **options
    )


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    """Return an empty DataFrame with the table's declared schema."""
    return spark.createDataFrame([], to_ddl(SCHEMAS[table])).filter("false")


def read_vendor_feeds(
    spark: SparkSession, data_dir: str, symbols: Sequence[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the vendor's bars and indicator readings, optionally filtered to the given symbols."""
    bars_df, indicators_df = (
        read_landed(spark, data_dir, table).filter(symbol_filter(symbols))
        for table in VENDOR_FEEDS
    )
    return bars_df, indicators_df


def symbol_filter(symbols: Sequence[str] | None) -> Column:
    """Build a symbol predicate that can be pushed down to the scan. ``None`` matches all symbols."""
    return F.lit(True) if symbols is None else F.col("symbol").isin(list(symbols))


def read_table_paths(
    spark: SparkSession,
    table: str,
    paths: list[str],
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read files or folders of one format with the table's declared schema."""
    columns = SCHEMAS[table]
    df = spark.read.load(
        paths,
        format=file_format,
        schema=to_ddl(columns),
        **FORMAT_OPTIONS[file_format],
        **options,
    )
    # Validate the footers, because an explicit schema silently fills missing Parquet columns with nulls.
    if file_format == "parquet":
        for uri, file_columns in _find_column_layouts(spark, df.inputFiles()):
            if missing := [
                name
                for name in columns
                if name not in file_columns and f"/{name}=" not in uri
            ]:
                raise ValueError(
                    f"{table} lacks the required column(s): {', '.join(missing)} in {uri}"
                )
    return df


def stream_landed(
    spark: SparkSession,
    inbox: str,
    table: str,
    file_format: str = "parquet",
    batch_bytes: int = BATCH_BYTES,
    batch_files: int | None = None,
) -> DataFrame:
    """Stream a table's files as they arrive in ``inbox`` or any of its subfolders.

    A backlog is processed oldest file first, in micro-batches of ``batch_files`` files if set, otherwise of about
    ``batch_bytes`` bytes. A batch may end after any file, so rows that must be processed together, such as those of one
    fetch, must land in a single file. Files are never skipped because of their age.

    If a Parquet file is missing a string, numeric, date or timestamp column that the stream uses, the stream fails with
    an error naming the file.
    """
    schema = StructType.fromDDL(to_ddl(SCHEMAS[table]))
    validated_columns = {}
    for name, data_type in SCHEMAS[table].items():
        if file_format == "parquet" and data_type in _ABSENT:
            schema[name].metadata = dict.fromkeys(
                ("EXISTS_DEFAULT", "CURRENT_DEFAULT"), _ABSENT[data_type]
            )
            error_expr = f"raise_error('{table} lacks the required column(s): {name} in ' || _metadata.file_path)"
            validated_columns[name] = F.expr(
                f"if({name} = {_ABSENT[data_type]}, {error_expr}, {name})"
            )
    rate_limit = (
        {"maxFilesPerTrigger": batch_files}
        if batch_files
        else {"maxBytesPerTrigger": batch_bytes}
    )
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="100000d", **rate_limit
    )
    return reader.load(inbox, file_format, **FORMAT_OPTIONS[file_format]).withColumns(
        validated_columns
    )


def list_csv_files(
    spark: SparkSession,
    data_dir: str,
    files_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """List the ``object_key`` of each file under ``files_dir`` without opening it.

    Falls back to the landed ``csv_files`` table if ``files_dir`` is not set.
    """
    if files_dir is None:
        return read_landed(spark, data_dir, "csv_files").select("object_key")
    return list_files_recursive(spark, Folder.at(spark, files_dir), output_dir).toDF(
        "object_key"
    )


def read_csv_files(
    spark: SparkSession,
    data_dir: str,
    files_dir: str | None = None,
    prefix: str = "",
    output_dir: str | None = None,
) -> DataFrame:
    """Read the ``object_key`` and ``body`` of the files from ``list_csv_files`` whose key starts with ``prefix``."""
    if files_dir is None:
        return read_landed(spark, data_dir, "csv_files").filter(
            F.col("object_key").startswith(prefix)
        )
    folder = Folder.at(spark, files_dir)
    files_df = folder.contents(
        list_files_recursive(spark, folder, output_dir).filter(
            F.col("file_path").startswith(prefix)
        )
    )
    return files_df.selectExpr(
        "file_path as object_key", "make_valid_utf8(string(file_bytes)) as body"
    )


def _escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _find_column_layouts(
    spark: SparkSession, uris: list[str]
) -> list[tuple[str, list[str]]]:
    """Return at least one ``(uri, column names)`` pair for each column layout in these Parquet files' footers."""
    if (
        len(uris) <= FOOTERS_WITHOUT_A_JOB
        or uris[0].partition(":")[0] not in ARROW_SCHEMES
    ):
        return [(uri, read_parquet_column_names(spark, uri)) for uri in uris]

    def read_column_names(uri: str) -> list[str]:
        file_system, path = resolve_arrow_path(uri)
        return pq.read_schema(path, filesystem=file_system).names

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column_names = map(read_column_names, batch["uri"].to_pylist())
            yield batch.append_column(
                "names", pa.array(column_names, pa.list_(pa.string()))
            )

    files_df = spark.createDataFrame(pa.table({"uri": uris})).repartition(
        get_partition_count(spark), "uri"
    )
    layouts_df = (
        files_df.mapInArrow(read_footers, "uri string, names array<string>")
        .groupBy("names")
        .agg(F.min("uri"))
    )
    return [(uri, column_names) for column_names, uri in layouts_df.collect()]
