"""Arithmetic on dates and wall-clock times that ignores the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, get, hour, lit

DAY_PARTS = ("Night", "Morning", "Afternoon", "Evening")


def day_of_week(column: str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return expr(f"dayofweek({column}) - 1")


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds between two timestamp_ntz values, rounded down and ignoring DST."""
    return expr(f"CAST(floor(CAST({end} - {start} AS DECIMAL(20,6))) AS BIGINT)")


def period_number(column: str, seconds: int) -> Column:
    """Return the index of a timestamp_ntz's fixed-length time bucket, counted from the epoch."""
    return floor(
        seconds_between("TIMESTAMP_NTZ'1970-01-01 00:00:00'", column) / seconds
    )


def day_part(column: str) -> Column:
    """Map a timestamp to one of the equal-length `DAY_PARTS`."""
    return get(
        lit(list(DAY_PARTS)), floor(hour(column) * len(DAY_PARTS) / 24).cast("int")
    )
