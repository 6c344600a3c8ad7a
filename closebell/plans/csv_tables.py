"""Import CSV files with unknown schemas into one typed table per dataset."""

from collections import defaultdict
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.operators import csv_types
from closebell.operators.csv_types import TypedColumn
from closebell.operators.series import union_all
from closebell.operators.skew import join_skewed
from closebell.session import resolve_output_dir, run_concurrently
from closebell.sources.landed import read_csv_files
from closebell.sources.schemas import arrow_schema
from closebell.sources.tables import Table

# Table schemas are collected to the driver to plan the writes, so cap the total column count across all datasets.
MAX_COLUMNS = 50_000

_CATALOG = (
    "table_name string, column_name string, merged_type string, stored_name string"
)
_EXTREMES = """object_key string, column_name string, min_number double, max_number double, min_text string,
               max_text string"""


def import_unknown_csv_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Infer column types for arbitrary CSV files, merge the schemas per dataset, and write typed tables.

    Reads the landed ``csv_files`` table, or all CSV files under ``files_dir``. A file's dataset is its top-level folder.
    A column is ``bigint``, ``double`` or ``date`` if all its values are, ``empty`` if it has none, otherwise ``string``.

    Each dataset is written to ``csv_tables/<table name>``, with each row's source file and line number; ``csv_catalog``
    lists the tables' columns. Re-importing a file replaces its rows. If new files add a column or widen a type, the
    table is rebuilt from the raw text in ``csv_sources``, which restores values like ``007`` once parsed as numbers.
    ``quarantined_csv_lines`` and ``headerless_csv_files`` record the input that produces no rows.

    Returns a profile of every column of every imported file, with min and max values read back from the tables.
    """
    out = resolve_output_dir(spark, output_dir)
    input_files = csv_types.with_dataset(
        read_csv_files(spark, data_dir, files_dir, output_dir=out)
    )
    sources = Table(
        spark, f"{out}/csv_sources", ["object_key"], partition_by=["table_name"]
    ).declare(input_files)
    files = sources.upsert(input_files).read_last_write()

    def upsert_by_file(name: str, df: DataFrame) -> Table:
        return Table(spark, f"{out}/{name}", ["object_key"]).upsert(df, replaced=files)

    profiles, *_ = run_concurrently(
        spark,
        lambda: upsert_by_file(
            "csv_file_columns", csv_types.profile_file_columns(files)
        ).read(),
        lambda: upsert_by_file(
            "quarantined_csv_lines", csv_types.malformed_lines(files)
        ),
        lambda: upsert_by_file(
            "headerless_csv_files",
            files.filter(~csv_types.has_header()).select("object_key", "dataset"),
        ),
    )
    schemas = _build_table_schemas(profiles)
    tables = {
        name: Table(spark, f"{out}/csv_tables/{name}", ["object_key"])
        for name in schemas
    }
    catalog = Table(spark, f"{out}/csv_catalog")
    upserts = [
        partial(_upsert_table, sources, out, name, schemas.get(name, []))
        for name in _get_affected_tables(files, catalog)
    ]
    run_concurrently(spark, *upserts)
    catalog_rows = [
        {"table_name": name, **column._asdict()}
        for name, schema in schemas.items()
        for column in schema
    ]
    catalog.overwrite(
        spark.createDataFrame(
            pa.Table.from_pylist(catalog_rows, arrow_schema(_CATALOG))
        ).coalesce(1)
    )

    table_stats = (
        csv_types.compute_file_min_max(table.read(), schemas[name])
        for name, table in tables.items()
    )
    min_max_stats = union_all(
        [spark.createDataFrame([], _EXTREMES).filter("false"), *table_stats]
    )
    typed_profiles = join_skewed(
        profiles, catalog.read(), ["table_name", "column_name"]
    )
    return typed_profiles.join(
        min_max_stats, ["object_key", "column_name"], "left"
    ).select(
        *(
            "object_key",
            "column_name",
            "dataset",
            "column_no",
            "file_type",
            "merged_type",
            "n_values",
            "n_missing",
        ),
        *("min_number", "max_number", "min_text", "max_text"),
    )


def _build_table_schemas(profiles: DataFrame) -> dict[str, list[TypedColumn]]:
    """Build each table's schema, ordering columns by their earliest position in any file."""
    columns = csv_types.merge_column_types(profiles).limit(MAX_COLUMNS + 1).collect()
    if len(columns) > MAX_COLUMNS:
        raise ValueError(
            f"The files have over {MAX_COLUMNS} different columns; do some start with data, not a header?"
        )
    merged_types = defaultdict(dict)
    for column in sorted(
        columns, key=lambda column: (column.column_no, column.column_name)
    ):
        merged_types[column.table_name][column.column_name] = column.merged_type
    return {
        name: csv_types.build_table_schema(types)
        for name, types in merged_types.items()
    }


def _get_affected_tables(files: DataFrame, catalog: Table) -> list[str]:
    """Return the names of the tables where importing these files may insert or delete rows."""
    names = files.filter(csv_types.has_header()).select("table_name")
    if catalog.exists():
        names = names.union(
            files.select("table_name")
            .distinct()
            .join(catalog.read(), "table_name", "left_semi")
        )
    return names.agg(F.collect_set("table_name")).first()[0]


def _upsert_table(
    sources: Table, out: str, name: str, layout: list[TypedColumn]
) -> None:
    """Upsert the rows of the files just imported, or rebuild the table if its schema has changed."""
    table = Table(sources.spark, f"{out}/csv_tables/{name}", ["object_key"])
    in_table = F.col("table_name") == name
    files = sources.read_last_write().filter(in_table)
    typed_rows = csv_types.parse_typed_rows(files, layout)
    if table.exists() and dict(table.read().dtypes) == dict(typed_rows.dtypes):
        table.upsert(typed_rows, replaced=files)
    else:
        table.overwrite(
            csv_types.parse_typed_rows(sources.read().filter(in_table), layout)
        )
