"""Feature exports for external tools: one CSV file per stock, with German headers and label values.

Files are stored at ``<path>/symbol=<symbol>/<file name>``, so stocks with the same name do not collide. Each file is
written by an executor and atomically replaces its previous version; no other file is opened or removed. The
``<path>_index`` table tracks each stock's current file, even if its name was sanitized or the company was renamed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.functions.names import safe_path_segment
from closebell.functions.vocabulary import HEADERS, LABEL_WORDS, from_german, to_german
from closebell.sources.files import Folder, flat_map_files
from closebell.sources.tables import Table

FILE_KEY = ("symbol", "file_name")


def write_feature_files(
    features: DataFrame, path: str, symbol_filter: Column | None = None
) -> None:
    """Create or replace a date-sorted file for each stock in ``features``, which must have one ``file_name`` per stock.

    ``symbol_filter`` is a predicate on ``symbol``. If a matching stock has an existing file but no rows in
    ``features``, its file is truncated to the header.
    """
    spark = features.sparkSession
    columns = [name for name in features.columns if name not in FILE_KEY]
    folder = Folder.at(spark, path)
    index = _index(spark, path)
    header = ",".join(HEADERS.get(name, name) for name in columns)

    def write_file(
        symbol: str, file_name: str, lines: str, file_path: str
    ) -> list[dict]:
        folder.write(file_path, f"{header}\n{lines}".encode())
        return [
            {
                "symbol": symbol,
                "file_name": file_name,
                "file_path": file_path,
                "n_rows": lines.count("\n"),
            }
        ]

    fields = (
        to_german(name) if name in LABEL_WORDS else F.col(name).cast("string")
        for name in columns
    )
    line = F.struct(
        "bar_date",
        F.concat(F.array_join(F.array(*fields), ",", ""), F.lit("\n")).alias("line"),
    )
    lines = F.array_join(F.sort_array(F.collect_list(line))["line"], "")
    files = features.groupBy(*FILE_KEY).agg(lines.alias("lines"))
    if symbol_filter is not None and index.exists():
        stale_files = (
            index.read()
            .filter(symbol_filter)
            .join(features.select("symbol").distinct(), "symbol", "left_anti")
        )
        files = files.union(stale_files.select(*FILE_KEY, F.lit("")))
    file_path = F.concat_ws(
        "/",
        safe_path_segment(F.concat(F.lit("symbol="), "symbol")),
        safe_path_segment(F.col("file_name")),
    )
    schema = "symbol string, file_name string, file_path string, n_rows bigint"
    index.upsert(
        flat_map_files(files.withColumn("file_path", file_path), write_file, schema)
    )


def read_feature_files(
    spark: SparkSession, path: str, column_types: dict[str, str]
) -> DataFrame:
    """Read the given columns from each stock's current file and cast them to the given types."""
    folder = Folder.at(spark, path)

    def read_file(symbol: str, file_name: str, file_path: str) -> list[dict]:
        header, *lines = folder.read(file_path).decode().splitlines()
        return [
            {
                "symbol": symbol,
                "file_name": file_name,
                "header": header.split(","),
                "lines": lines,
            }
        ]

    files = _index(spark, path).read().select(*FILE_KEY, "file_path")
    files = flat_map_files(
        files,
        read_file,
        "symbol string, file_name string, header array<string>, lines array<string>",
    )
    csv_schema = {
        name: data_type
        for name, data_type in column_types.items()
        if name not in FILE_KEY
    }
    positions = (
        f"int(array_position(header, '{HEADERS.get(name, name)}')) as {name}"
        for name in csv_schema
    )
    lines = files.selectExpr(*FILE_KEY, *positions, "lines").withColumn(
        "line", F.explode("lines")
    )
    rows = lines.withColumn("cells", F.split("line", ",")).withColumns(
        {
            name: F.expr(f"cast(nullif(element_at(cells, {name}), '') as {data_type})")
            for name, data_type in csv_schema.items()
        }
    )
    labels = {
        label: from_german(label, label) for label in LABEL_WORDS if label in csv_schema
    }
    return rows.withColumns(labels).select(*column_types)


def _index(spark: SparkSession, path: str) -> Table:
    return Table(spark, f"{path}_index", ["symbol"])
