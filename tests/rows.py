"""Builders for small synthetic tables. Columns omitted from a row default to null."""

import json
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from closebell.sources.schemas import PRICES, SCHEMAS, arrow_schema, to_ddl
from closebell.sources.tables import Table


def day(number: int) -> date:
    """Return the date at the given day offset, where 0 is the first day after the training cutoff."""
    return date(2024, 1, 1) + timedelta(days=number)


def make_timestamp(number: int, hour: int = 19) -> datetime:
    return datetime.combine(day(number), time(hour), UTC)


def vendor_bar(
    symbol: str,
    number: int,
    close: float | None = 10.0,
    fetched: int = 100,
    **overrides,
) -> dict:
    bar = {
        "symbol": symbol,
        "day_text": day(number).isoformat(),
        "volume": 1000.0,
        "fetched_at": make_timestamp(fetched),
    }
    return bar | dict.fromkeys(PRICES, close) | overrides


def vendor_fetch_rows(
    symbol: str, closes: list, fetched: int = 100, first: int = 0
) -> list[dict]:
    return [
        vendor_bar(symbol, number, close, fetched)
        for number, close in enumerate(closes, first)
    ]


def broker_bar(
    symbol: str, number: int, close: float | None = 10.0, **overrides
) -> dict:
    bar = {
        "symbol": symbol,
        "bar_ts": make_timestamp(number, 5),
        "volume": 1000,
        "received_at": make_timestamp(number, 22),
    }
    return bar | dict.fromkeys(PRICES, close) | overrides


def log_entry(
    entry_id: int,
    number: int,
    close: float | None = None,
    prediction: float | None = None,
    **overrides,
) -> dict:
    key = {
        "entry_id": entry_id,
        "team": "red",
        "model_name": "m",
        "symbol": "A",
        "bar_date": day(number),
    }
    return key | {"close_px": close, "prediction": prediction} | overrides


def response(response_id: int, number: int, body: str | None, **overrides) -> dict:
    key = {
        "response_id": response_id,
        "team": "red",
        "model_name": "m",
        "symbol": "A",
        "bar_date": day(number),
    }
    return key | {"body": body, "received_at": make_timestamp(response_id)} | overrides


def close_plus_bias_model(
    name: str, symbol: str, bias: float = 1.0, **overrides
) -> dict:
    """Build the row for a deployed model that predicts the close price plus ``bias``."""
    return {
        "model_name": name,
        "team": "red",
        "symbol": symbol,
        "trained_at": make_timestamp(0),
        "serving": True,
        "inputs": [("close_px", 0.0, 1.0)],
        "layers": [([[1.0]], [bias])],
    } | overrides


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, arrow_schema(to_ddl(SCHEMAS[table_name])))


def make_table_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the named landed table."""
    return spark.createDataFrame(arrow_table(table_name, rows))


def write_landed_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all landed tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def write_tree(root_dir: Path, files: dict[str, bytes]) -> str:
    """Write each file to its relative path under ``root_dir``."""
    for name, content in files.items():
        (root_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (root_dir / name).write_bytes(content)
    return str(root_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, nulls first. A single column is returned as plain values."""
    rows = sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(x is not None, x) for x in row],
    )
    return rows if len(columns) > 1 else [value for (value,) in rows]


def stored(spark: SparkSession, out: str, table_name: str) -> DataFrame:
    """Read a table from a job's output directory."""
    return Table(spark, f"{out}/{table_name}").read()


def exported_files(out: str, export_name: str) -> list[Path]:
    """List the data files in the latest commit of an export."""
    return list(max(Path(out, export_name).iterdir()).rglob("part-*"))


def read_json_lines(out: str, export_name: str) -> list[dict]:
    """Read the records of a JSON Lines export without Spark."""
    lines = (
        line
        for file in exported_files(out, export_name)
        for line in file.read_text().splitlines()
    )
    return [json.loads(line) for line in lines if line.strip()]
