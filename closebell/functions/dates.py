"""Date parsing and formatting, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(col_name: str, strict: bool = False) -> Column:
    """Parse a date in exact ``yyyy-MM-dd`` format. Invalid input returns null, or fails the job if ``strict``."""
    parsed = F.expr(
        f"if({col_name} rlike r'{ISO_DATE_PATTERN}', try_cast({col_name} as date), null)"
    )
    if strict:
        return F.coalesce(
            parsed,
            F.raise_error(F.format_string("Not a yyyy-MM-dd date: %s", col_name)),
        )
    return parsed


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400)))"
    )


def format_utc_timestamp(timestamp_col: str) -> Column:
    """Format a timestamp in UTC as ``yyyy-MM-dd_HH-mm-ss`` for run and model names."""
    seconds = f"pmod(unix_seconds({timestamp_col}), 86400)"
    time_part = F.expr(
        f"format_string('_%02d-%02d-%02d', {seconds} div 3600, {seconds} div 60 % 60, {seconds} % 60)"
    )
    return F.concat(utc_date(timestamp_col).cast("string"), time_part)


def format_report_date(date_col: str) -> Column:
    """Format a date as ``dd/MM/yyyy`` for reports."""
    return F.format_string(
        "%02d/%02d/%04d", F.day(date_col), F.month(date_col), F.year(date_col)
    )


def offset_date(date_col: str, days: int, max_date_col: str) -> Column:
    """Add ``days`` to a date, capping the result at ``max_date_col``."""
    return F.least(F.date_add(date_col, days), max_date_col)


def as_utc(timestamp: datetime | None) -> datetime:
    """Convert a job's time parameter to UTC, defaulting to now. Naive datetimes are assumed to be UTC."""
    timestamp = timestamp or datetime.now(UTC)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )
