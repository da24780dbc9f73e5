"""Time series reports on valid incidents. Each aggregates before applying window functions."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    hour,
    lag,
    lit,
    row_number,
    sqrt,
    trunc,
    unix_date,
    when,
    year,
)

from blotter.functions.measures import change_rate, share
from blotter.functions.times import day_of_week
from blotter.jobs import job
from blotter.models.dates import IN_CALENDAR, LAST_DAY
from blotter.models.staging import FIRST_YEAR, read_valid
from blotter.operators.series import count_by_period_zero_filled
from blotter.reports.totals import count_staged


def aggregate_by_hour_of_week(valid_df: DataFrame) -> DataFrame:
    """Compute totals for all 168 hours of the week, starting Sunday at 00:00."""
    key_cols = ["day_of_week_number", "hour_of_day"]
    counts_df = valid_df.groupBy(
        day_of_week("incident_datetime").alias(key_cols[0]),
        hour("incident_datetime").alias(key_cols[1]),
    ).agg(*count_staged())
    all_hours_df = valid_df.sparkSession.range(7 * 24, numPartitions=1).selectExpr(
        f"CAST(id DIV 24 AS INT) AS {key_cols[0]}",
        f"CAST(id % 24 AS INT) AS {key_cols[1]}",
    )
    hourly_df = all_hours_df.join(counts_df, key_cols, "left").fillna(0)
    return hourly_df.withColumn("share_of_incidents", share("incidents"))


def compute_monthly_year_over_year(valid_df: DataFrame) -> DataFrame:
    """Compute zero-filled monthly counts per crime type, with YTD totals and YoY change."""
    in_calendar_df = valid_df.where(IN_CALENDAR).withColumn(
        "month_start", trunc("incident_date", "month")
    )
    monthly_df = count_by_period_zero_filled(
        in_calendar_df, "primary_crime_type", "month_start", "1 MONTH", "incidents"
    )
    type_window = Window.partitionBy("primary_crime_type").orderBy("month_start")
    ytd_window = Window.partitionBy("primary_crime_type", year("month_start")).orderBy(
        "month_start"
    )
    return monthly_df.withColumns(
        {
            "year_to_date": F.sum("incidents").over(ytd_window),
            "incidents_year_before": lag("incidents", 12).over(type_window),
        }
    ).withColumn("change_rate", change_rate("incidents", "incidents_year_before"))


def compute_moving_averages(
    valid_df: DataFrame, window_sizes: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Compute zero-filled daily counts per district, with trailing moving averages.

    Each average is null until its window is full.
    """
    in_calendar_df = valid_df.where(IN_CALENDAR).withColumnRenamed(
        "incident_date", "calendar_date"
    )
    daily_df = count_by_period_zero_filled(
        in_calendar_df, "district", "calendar_date", "1 DAY", "incidents"
    )
    district_window = Window.partitionBy("district").orderBy("calendar_date")
    return daily_df.withColumns(
        {
            f"average_{size}_days": when(
                row_number().over(district_window) >= size,
                avg("incidents").over(district_window.rowsBetween(1 - size, 0)),
            )
            for size in window_sizes
        }
    )


def detect_weekly_spikes(
    valid_df: DataFrame,
    lookback_weeks: int = 8,
    min_incidents: int = 5,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Find weeks in which a district's incident count is far above the mean of the prior weeks.

    Weeks start on Monday. Counts are modeled as Poisson, so the standard deviation is the square
    root of that mean. A week is evaluated only if its full lookback is within the staged years.
    """
    weekly_df = (
        valid_df.where("district IS NOT NULL")
        .groupBy("district", trunc("incident_date", "week").alias("week_start"))
        .agg(count("*").alias("incidents"))
    )
    district_window = Window.partitionBy("district").orderBy(unix_date("week_start"))
    lookback_total = F.sum("incidents").over(
        district_window.rangeBetween(-7 * lookback_weeks, -1)
    )
    min_week_start = date(FIRST_YEAR, 1, 1) + timedelta(weeks=lookback_weeks)
    return (
        weekly_df.withColumn(
            "expected", coalesce(lookback_total, lit(0)) / lookback_weeks
        )
        .withColumn("excess", expr("incidents - expected"))
        .where(col("week_start").between(min_week_start, LAST_DAY))
        .where(col("incidents") >= min_incidents)
        .where(col("excess") > z_threshold * sqrt("expected"))
    )


@job
def hour_weekday_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the current extract's incidents by weekday and hour."""
    return aggregate_by_hour_of_week(read_valid(spark, data_dir))


@job
def year_over_year_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current extract's monthly incidents per crime type year over year."""
    return compute_monthly_year_over_year(read_valid(spark, data_dir))


@job
def rolling_district_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current extract's daily incidents per district, with 7-day and 28-day averages."""
    return compute_moving_averages(read_valid(spark, data_dir))


@job
def weekly_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect weekly incident spikes per district in the current extract."""
    return detect_weekly_spikes(read_valid(spark, data_dir))
