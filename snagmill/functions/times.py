"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_TIMESTAMP_PATTERN = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})\z"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def parse_iso_timestamp(col_name: str) -> Column:
    """Parse an ISO-8601 string with seconds and a UTC offset as a timestamp. Other input returns null."""
    return F.expr(
        f"IF({col_name} RLIKE r'{ISO_TIMESTAMP_PATTERN}', try_cast({col_name} AS timestamp), NULL)"
    )


def instant(timestamp: datetime | str) -> Column:
    """Convert a datetime or ISO-8601 string to a timestamp literal, treating naive values as UTC."""
    if isinstance(timestamp, str):
        timestamp = datetime.fromisoformat(timestamp)
    return F.lit(
        timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
    )


def add_microseconds(timestamp: Column, microseconds: int) -> Column:
    """Shift ``timestamp`` by a fixed duration, unaffected by daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + microseconds)


def utc_date(col_name: str) -> Column:
    return F.expr(
        f"date_from_unix_date(CAST(floor(unix_seconds({col_name}) / 86400) AS int))"
    )


def truncate_to_minute(col_name: str) -> Column:
    return F.expr(
        f"timestamp_seconds(unix_seconds({col_name}) - pmod(unix_seconds({col_name}), 60))"
    )


def weekday_name(col_name: str) -> Column:
    """Return the English weekday name of a date, such as 'Monday'."""
    days = (
        "'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'"
    )
    return F.expr(f"get(array({days}), weekday({col_name}))")
