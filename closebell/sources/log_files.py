"""Export prediction logs to CSV files, appending only the dates that each file is missing."""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.vocabulary import FORECAST_FIELD, HEADERS
from closebell.sources.files import Folder, flat_map_files, is_invalid_path_error
from closebell.sources.schemas import BAR_VALUES, INDICATORS

LOG_FILE_COLUMNS = ("bar_date", *BAR_VALUES, *INDICATORS)
_HEADER = tuple(
    name.encode()
    for name in (*(HEADERS[column] for column in LOG_FILE_COLUMNS), FORECAST_FIELD)
)


def append_log_files(entries_df: DataFrame, folder: Folder) -> DataFrame:
    """Append log entries to the CSV file for each ``object_key``. Files are written when the result is evaluated.

    Returns each key with its ``file_path`` and ``lines_added``. The path is the key itself, or
    ``renamed/<hash of the key>.csv`` if the key is not a valid file path in the folder. New files are created with a
    header. Existing files receive only their missing dates, in the column order of their own header, so Spark task
    retries are idempotent. Fields are not quoted, so a ``predicted_action`` with a comma or line break is left empty.
    """

    def append_new_lines(file_path: str, lines: list[str]) -> dict:
        content = (
            folder.read(file_path) if folder.holds(file_path) else b""
        ) or b",".join(_HEADER) + b"\n"
        header, *existing_rows = (
            line.removesuffix(b"\r").split(b",") for line in content.split(b"\n")
        )
        if _HEADER[0] not in header:
            raise ValueError(
                f"{file_path} has no date column, so the days that it lacks are unknown"
            )
        existing_dates = {
            fields[header.index(_HEADER[0])]
            for fields in existing_rows
            if len(fields) == len(header)
        }
        rows = (dict(zip(_HEADER, line.encode().split(b","))) for line in lines)
        new_lines = [
            b",".join(row.get(name, b"") for name in header)
            for row in rows
            if row[_HEADER[0]] not in existing_dates
        ]
        if new_lines:
            folder.write(
                file_path, b"\n".join([content.removesuffix(b"\n"), *new_lines, b""])
            )
        return {"file_path": file_path, "lines_added": len(new_lines)}

    def append_with_fallback(file_path: str, lines: list[str]) -> list[dict]:
        key = {"object_key": file_path}
        fallback_path = f"renamed/{hashlib.sha256(file_path.encode()).hexdigest()}.csv"
        try:
            return [
                key
                | append_new_lines(
                    fallback_path if folder.holds(fallback_path) else file_path, lines
                )
            ]
        except OSError as error:
            if not is_invalid_path_error(error):
                raise
            return [key | append_new_lines(fallback_path, lines)]

    action = F.when(
        ~F.col("predicted_action").rlike("[,\r\n]"), F.col("predicted_action")
    )
    forecast = F.coalesce(F.col("prediction").cast("string"), action)
    fields = [*(F.col(name).cast("string") for name in LOG_FILE_COLUMNS), forecast]
    line = F.struct(
        "bar_date", "entry_id", F.array_join(F.array(*fields), ",", "").alias("line")
    )
    files = entries_df.groupBy(F.col("object_key").alias("file_path"))
    files = files.agg(F.sort_array(F.collect_list(line))["line"].alias("lines"))
    return flat_map_files(
        files,
        append_with_fallback,
        "object_key string, file_path string, lines_added bigint",
    )
