"""The declared schema of every landed table, and the column groups that operators share."""

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PRICES = ("open_px", "high_px", "low_px", "close_px")
BAR_VALUES = (*PRICES, "volume")
BROKER_VALUES = (*BAR_VALUES, "trade_count", "vwap")
INDICATORS = ("rsi", "sma", "ema", "dema")
BAR_FEATURES = (*BAR_VALUES, *INDICATORS, "diff")

VENDOR_FEEDS = ("vendor_bars", "vendor_indicators")

BAR_KEY = ("symbol", "bar_date")
FETCH_KEY = ("symbol", "fetched_at")
LOG_KEY = ("team", "model_name", "symbol")

MODEL_INPUTS_TYPE = "array<struct<feature: string, center: double, spread: double>>"
MODEL_LAYERS_TYPE = (
    "array<struct<weights: array<array<double>>, biases: array<double>>>"
)
PREDICTIONS_TYPE = (
    "array<struct<bar_date: date, phase: string, label: double, prediction: double>>"
)
HISTORY_TYPE = "array<struct<phase: string, output_name: string, metric: string, per_epoch: array<double>>>"

# Write options for sorted tables with selective reads. Small pages make Parquet page skipping more effective.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1_000}
# Write options for prices and readings. Values repeat too rarely for dictionary encoding, but their trailing bytes
# repeat and compress well.
NUMERIC_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": False,
}

SCHEMAS = {
    "symbol_directory": {"symbol": "string", "company": "string"},
    "vendor_bars": {
        "symbol": "string",
        "day_text": "string",
        **dict.fromkeys(BAR_VALUES, "double"),
        "fetched_at": "timestamp",
    },
    "vendor_indicators": {
        "symbol": "string",
        "series_name": "string",
        "day_text": "string",
        "reading": "double",
        "fetched_at": "timestamp",
    },
    "broker_bars": {
        "symbol": "string",
        "bar_ts": "timestamp",
        **dict.fromkeys(PRICES, "double"),
        "volume": "bigint",
        "trade_count": "bigint",
        "vwap": "double",
        "received_at": "timestamp",
    },
    "prediction_log": {
        "entry_id": "bigint",
        **dict.fromkeys(LOG_KEY, "string"),
        "bar_date": "date",
        **dict.fromkeys((*BAR_VALUES, *INDICATORS), "double"),
        "prediction": "double",
        "predicted_action": "string",
    },
    "model_responses": {
        "response_id": "bigint",
        **dict.fromkeys(LOG_KEY, "string"),
        "bar_date": "date",
        "body": "string",
        "received_at": "timestamp",
    },
    "saved_models": {
        "model_name": "string",
        "team": "string",
        "symbol": "string",
        "trained_at": "timestamp",
        "serving": "boolean",
        "inputs": MODEL_INPUTS_TYPE,
        "layers": MODEL_LAYERS_TYPE,
    },
    "broker_accounts": {
        "account_id": "bigint",
        "team": "string",
        "prediction_type": "string",
        **dict.fromkeys(("cash", "buying_power", "equity", "last_equity"), "double"),
    },
    "broker_positions": {"account_id": "bigint", "symbol": "string", "qty": "double"},
    "training_runs": {
        "upload_id": "bigint",
        **dict.fromkeys(
            ("run_id", "team", "company", "config_file", "config_json", "run_status"),
            "string",
        ),
        "started_at": "timestamp",
        "uploaded_at": "timestamp",
        "artifact_uri": "string",
        "history": HISTORY_TYPE,
    },
    "csv_files": {"object_key": "string", "body": "string"},
    "snapshot_files": {
        "workspace": "string",
        "snapshot_at": "timestamp",
        "file_path": "string",
        "file_bytes": "binary",
    },
}


def to_ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL schema string to the Arrow schema that Spark expects."""
    return to_arrow_schema(StructType.fromDDL(ddl))
