"""Parse numbers and timestamps from raw strings; malformed values become null.

The functions take a column name and return a Spark SQL string, so the same expression works in a
DataFrame, a stream and a catalog view. The timestamp pattern accepts only valid calendar dates, so
a validity filter needs one regex match and no parsing, and no cast can fail in ANSI mode.
"""

from __future__ import annotations

_NUMBER = "[+-]?[0-9]{1,9}(?:[.][0-9]{1,9})?"

_YEAR = "(?!0000)[0-9]{4}"
_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR = f"(?:[0-9][0-9]{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)"
_MINUTE_SECOND = "[0-5][0-9]:[0-5][0-9]"


def _month_day_pattern(separator: str) -> str:
    """Build a regex for every valid month and day except February 29."""
    return (
        f"(?:(?:0[1-9]|1[0-2]){separator}(?:0[1-9]|1[0-9]|2[0-8])"
        f"|(?:0[13-9]|1[0-2]){separator}(?:29|30)"
        f"|(?:0[13578]|1[02]){separator}31)"
    )


# 2020-03-31T17:05:00.000
_ISO_TIME = (
    f"(?:{_YEAR}-{_month_day_pattern('-')}|{_LEAP_YEAR}-02-29)"
    f"[Tt](?:[01][0-9]|2[0-3]):{_MINUTE_SECOND}[.][0-9]{{3}}"
)
# 03/31/2020 05:05:00 PM
_US_TIME = (
    f"(?:{_month_day_pattern('/')}/{_YEAR}|02/29/{_LEAP_YEAR})"
    f" (?:0[1-9]|1[0-2]):{_MINUTE_SECOND} [AaPp][Mm]"
)


def _matches(column: str, pattern: str) -> str:
    return rf"{column} RLIKE r'^ *(?:{pattern}) *\z'"


def is_number(column: str) -> str:
    """Match an optional sign, 1 to 9 digits and up to 9 decimals, ignoring surrounding spaces."""
    return _matches(column, _NUMBER)


def is_time(column: str) -> str:
    """Match a valid timestamp in ISO or US format, ignoring surrounding spaces."""
    return _matches(column, f"{_US_TIME}|{_ISO_TIME}")


def parse_decimal(column: str) -> str:
    """Parse a number as decimal(18,9), which represents every accepted value exactly."""
    return f"if({is_number(column)}, CAST({column} AS DECIMAL(18,9)), NULL)"


def parse_rounded_int(column: str) -> str:
    """Parse a number as an int, rounding half away from zero; a plain cast would truncate."""
    return (
        f"if({is_number(column)}, CAST(CAST({column} AS DECIMAL(10,0)) AS INT), NULL)"
    )


def parse_timestamp(column: str) -> str:
    """Parse a wall-clock time as timestamp_ntz, regardless of the session time zone."""
    return f"if({is_time(column)}, {parse_validated_timestamp(column)}, NULL)"


def parse_validated_timestamp(column: str) -> str:
    """Parse values already filtered by `is_time`, skipping the regex check in `parse_timestamp`.

    US timestamps are rearranged into ISO format and cast, which is faster than parsing by format.
    """

    def substr(start: int, length: int) -> str:
        return f"substr(trim({column}), {start}, {length})"

    date_expr = f"{substr(7, 4)}, '-', {substr(1, 2)}, '-', {substr(4, 2)}"
    hour_expr = f"try_cast({substr(12, 2)} AS INT) % 12 + if({substr(21, 1)} IN ('P', 'p'), 12, 0)"
    us_expr = f"concat({date_expr}, 'T', CAST({hour_expr} AS STRING), {substr(14, 6)})"
    iso_expr = f"replace({column}, 't', 'T')"
    return (
        f"try_cast(if(contains({column}, '/'), {us_expr}, {iso_expr}) AS TIMESTAMP_NTZ)"
    )
