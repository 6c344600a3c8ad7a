"""Helpers for comparing query results, ignoring row order."""

import importlib
import importlib.util
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from closebell.sources.schemas import SCHEMAS

TOLERANCE = 1e-9


def get_reference_sql(job) -> str | None:
    """Return the job's reference SQL from its companion ``_sql`` module, or None if it has none."""
    module_name = f"{job.__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), job.__name__.upper(), None
    )


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            if (path := Path(data_dir, f"{table}.parquet")).exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, non-nested types and rows match, comparing floats within ``TOLERANCE``."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    for left, right in zip(actual.schema, expected.schema):
        assert left.type == right.type or pa.types.is_nested(
            left.type
        ), f"{left} != {right}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    for left, right in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        if left != right:
            mismatches = {
                name: (left[name], right[name])
                for name in left
                if not is_close(left[name], right[name])
            }
            assert not mismatches, f"{mismatches} in {left}"


def is_close(ours, theirs) -> bool:
    """Return whether two values are equal within floating-point tolerance, recursing into lists and structs."""
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(
            ours, theirs, rel_tol=TOLERANCE, abs_tol=TOLERANCE
        )
    if isinstance(ours, dict) and isinstance(theirs, dict):
        return ours.keys() == theirs.keys() and all(
            is_close(ours[name], theirs[name]) for name in ours
        )
    if isinstance(ours, list) and isinstance(theirs, list):
        return len(ours) == len(theirs) and all(map(is_close, ours, theirs))
    return ours == theirs
