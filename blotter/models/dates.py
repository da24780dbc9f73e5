"""The date dimension: one row per calendar day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.keys import date_key
from blotter.functions.times import day_of_week

FIRST_DAY = date(2010, 1, 1)
LAST_DAY = date(2030, 12, 30)

IN_CALENDAR = f"incident_date BETWEEN DATE'{FIRST_DAY}' AND DATE'{LAST_DAY}'"

# Full month and day names are right-padded with spaces to the length of the longest name.
_NAME_WIDTH = 9
# Hardcoded because date formatting uses the session time zone, and some zones skipped a day.
_DAY_NAMES = (
    "'Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday'"
)


def date_spine(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Return one `calendar_date` row per day from `start_date` to `end_date`, inclusive."""
    days = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return days.selectExpr(
        f"date_add(DATE'{start_date}', CAST(id AS INT)) AS calendar_date"
    )


def date_dimension(
    spark: SparkSession,
    as_of: date | None = None,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_DAY,
) -> DataFrame:
    """Build the date dimension. Weeks use ISO numbering; `as_of` defaults to today."""
    today = "current_date()" if as_of is None else f"DATE'{as_of}'"
    days = date_spine(spark, start_date, end_date).withColumns(
        {
            "date_key": date_key("calendar_date"),
            "day_of_week_number": day_of_week("calendar_date"),
        }
    )

    def format_date(pattern: str) -> str:
        return f"date_format(calendar_date, '{pattern}')"

    return days.selectExpr(
        "date_key",
        "calendar_date",
        "year(calendar_date) AS year_number",
        f"concat('Y', {format_date('yyyy')}) AS year_name",
        "quarter(calendar_date) AS quarter_number",
        f"{format_date('QQQ yyyy')} AS quarter_name",
        "month(calendar_date) AS month_number",
        f"rpad({format_date('MMMM')}, {_NAME_WIDTH}) AS month_name",
        "monthname(calendar_date) AS month_short_name",
        f"concat('M', {format_date('MM yyyy')}) AS month_year_name",
        "weekofyear(calendar_date) AS week_of_year",
        "day_of_week_number",
        f"rpad(elt(dayofweek(calendar_date), {_DAY_NAMES}), {_NAME_WIDTH}) AS day_of_week_name",
        "dayname(calendar_date) AS day_of_week_short_name",
        "day(calendar_date) AS day_of_month",
        "dayofyear(calendar_date) AS day_of_year",
        "weekday(calendar_date) < 5 AS is_weekday",
        "weekday(calendar_date) >= 5 AS is_weekend",
        f"calendar_date = {today} AS is_current_day",
        f"year(calendar_date) = year({today}) AS is_current_year",
    )
