"""Schema inference for CSV files whose columns are not known in advance.

Spark's built-in inference applies one file's header to all files. Here each file is parsed with its own header. Each
cell maps to a bitmask of compatible types, and masks are merged with bitwise AND. The same aggregate therefore infers
a column's type within a file, where it runs before the shuffle, and then across all files in a dataset.
"""

import hashlib
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions.dates import parse_iso_date
from closebell.functions.numbers import parse_number
from closebell.operators.csv_lines import explode_data_lines, with_header

# Cell values that are treated as null.
NULL_MARKERS = ("", "n/a", "N/A", "NA", "NaN", "nan", "NULL", "null")
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# Candidate types and their bit flags, in order of precedence. The fallback type is string.
TYPE_BITS = {"bigint": 1, "double": 2, "date": 4}
EMPTY_TYPE = "empty"

# Column names reserved for internal use in typed tables.
_RESERVED_COLUMNS = {"", "object_key", "line_no", "commit", "tombstone", "hash_bucket"}


class TypedColumn(NamedTuple):
    """A dataset column: its CSV header name, its type inferred across all files, and its name in the output table."""

    column_name: str
    merged_type: str
    stored_name: str


def with_dataset(files: DataFrame) -> DataFrame:
    """Add ``dataset``, the top-level folder of ``object_key``, and a path-safe ``table_name`` for it."""
    dataset = F.regexp_extract("object_key", r"\A([^/]*)/", 1)
    is_safe_name = dataset.rlike(r"\A[a-z][a-z0-9_]{0,63}\z")
    table_name = F.when(is_safe_name, dataset).otherwise(
        F.concat(F.lit("dataset-"), F.md5(dataset))
    )
    return files.withColumns({"dataset": dataset, "table_name": table_name})


def has_header() -> Column:
    """Check whether the first line of a file's ``body`` is non-empty."""
    return ~F.substring("body", 1, 2).rlike(r"\A(\r?\n|\z)")


def profile_file_columns(files: DataFrame) -> DataFrame:
    """Return the first position, non-null and null counts, and compatible types per file and column name."""
    files_with_header = with_header(files.filter(has_header()))
    headers = files_with_header.select(
        "object_key",
        "dataset",
        "table_name",
        F.posexplode("header").alias("at", "column_name"),
    )
    first_positions = headers.groupBy(
        "object_key", "dataset", "table_name", "column_name"
    ).agg(F.min("at").alias("at"))
    lines = explode_data_lines(files_with_header).filter("fits_header")
    cells = lines.select("object_key", F.posexplode("cells").alias("at", "cell"))
    stats = cells.withColumn("cell", _value(F.col("cell"))).groupBy("object_key", "at")
    stats = stats.agg(
        F.bit_and(_compatible_type_mask("cell")).alias("fits"),
        F.count("cell").alias("n_values"),
        F.count_if(F.isnull("cell")).alias("n_missing"),
    )
    profiles = first_positions.join(stats, ["object_key", "at"], "left").fillna(
        0, ["n_values", "n_missing"]
    )
    return profiles.withColumns(
        {"column_no": F.col("at") + 1, "file_type": _narrowest_type(F.col("fits"))}
    ).drop("at")


def merge_column_types(profiles: DataFrame) -> DataFrame:
    """Aggregate ``profile_file_columns`` output into one ``merged_type`` per dataset and column name."""
    return profiles.groupBy("dataset", "table_name", "column_name").agg(
        _narrowest_type(F.bit_and("fits")).alias("merged_type"),
        F.min("column_no").alias("column_no"),
    )


def build_table_schema(merged_types: dict[str, str]) -> list[TypedColumn]:
    """Build a dataset's schema, adding a hash suffix to column names that are reserved or differ only in case."""
    name_counts = Counter(name.lower() for name in merged_types)

    def get_stored_name(name: str) -> str:
        if name_counts[name.lower()] == 1 and name.lower() not in _RESERVED_COLUMNS:
            return name
        return f"{name}_{hashlib.sha256(name.encode()).hexdigest()[:8]}"

    return [
        TypedColumn(name, merged_type, get_stored_name(name))
        for name, merged_type in merged_types.items()
    ]


def parse_typed_rows(files: DataFrame, schema: Sequence[TypedColumn]) -> DataFrame:
    """Parse a dataset's files into rows matching ``schema``. Missing values and columns absent from a file are null."""
    names = F.lit([column.column_name for column in schema]).cast("array<string>")
    positions = F.transform(
        names, lambda name: F.array_position("header", name).cast("int") - 1
    )
    lines = explode_data_lines(
        with_header(files.filter(has_header())).withColumn("at", positions)
    ).filter("fits_header")
    values = (
        _value(F.expr(f"get(cells, at[{index}])"))
        .cast(_spark_type(column))
        .alias(column.stored_name)
        for index, column in enumerate(schema)
    )
    return lines.select("object_key", "line_no", *values)


def malformed_lines(files: DataFrame) -> DataFrame:
    """Return malformed lines with their file, line number and ``reason``, ignoring empty lines and repeated headers."""
    lines = explode_data_lines(
        with_header(files).withColumn("has_header", has_header())
    )
    reason = F.when(~F.col("has_header"), "no_header").when(
        ~F.col("fits_header"), "wrong_field_count"
    )
    return lines.select("object_key", "line_no", "line", reason.alias("reason")).filter(
        "reason is not null"
    )


def compute_file_min_max(
    typed_rows: DataFrame, schema: Sequence[TypedColumn]
) -> DataFrame:
    """Compute the min and max per file and column, as doubles for numeric columns and as strings otherwise."""

    def aggregate_min_max(column: TypedColumn) -> Column:
        value = F.col("`" + column.stored_name.replace("`", "``") + "`")
        bounds = (F.min(value), F.max(value))
        nulls = (F.lit(None), F.lit(None))
        numeric_bounds, text_bounds = (
            (bounds, nulls)
            if column.merged_type in ("bigint", "double")
            else (nulls, bounds)
        )
        return F.struct(
            F.lit(column.column_name).alias("column_name"),
            *(
                bound.cast("double").alias(name)
                for bound, name in zip(numeric_bounds, ("min_number", "max_number"))
            ),
            *(
                bound.cast("string").alias(name)
                for bound, name in zip(text_bounds, ("min_text", "max_text"))
            ),
        )

    file_stats = typed_rows.groupBy("object_key").agg(
        F.array(*map(aggregate_min_max, schema)).alias("extremes")
    )
    return file_stats.select("object_key", F.inline("extremes"))


def _value(cell: Column) -> Column:
    return F.when(~cell.isin(*NULL_MARKERS), cell)


def _compatible_type_mask(column_name: str) -> Column:
    """Return the bitmask of types each value can be parsed as; null for a null value."""
    is_bigint = (
        F.col(column_name).rlike(INTEGER_PATTERN)
        & F.col(column_name).try_cast("bigint").isNotNull()
    )
    return (
        F.when(is_bigint, TYPE_BITS["bigint"] | TYPE_BITS["double"])
        .when(parse_number(column_name).isNotNull(), TYPE_BITS["double"])
        .when(parse_iso_date(column_name).isNotNull(), TYPE_BITS["date"])
        .when(F.isnotnull(column_name), 0)
    )


def _narrowest_type(type_mask: Column) -> Column:
    compatible_types = (
        F.when(type_mask.bitwiseAND(bit) > 0, name) for name, bit in TYPE_BITS.items()
    )
    return F.when(type_mask.isNull(), EMPTY_TYPE).otherwise(
        F.coalesce(*compatible_types, F.lit("string"))
    )


def _spark_type(column: TypedColumn) -> str:
    return "string" if column.merged_type == EMPTY_TYPE else column.merged_type
