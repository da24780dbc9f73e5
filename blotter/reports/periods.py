"""Fact table reports by calendar period. Incidents outside the date dimension are excluded."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, lit, trunc, when

from blotter import tables
from blotter.functions.measures import change_rate, safe_divide
from blotter.jobs import job
from blotter.models.dates import date_dimension
from blotter.models.star import DerivedStarSchema, StarSchema
from blotter.reports.totals import TOTAL_COLUMNS, sum_totals, aggregate_totals

REPORT_DAY = date(2024, 9, 30)


def daily_totals(star: StarSchema, days: DataFrame | None = None) -> DataFrame:
    """Join daily totals onto a date dimension, zero-filling days with no incidents.

    `days` defaults to the star schema's date dimension.
    """
    days = star.model(tables.DIM_DATE) if days is None else days
    totals_df = aggregate_totals(star, "incident_date_key").withColumnRenamed(
        "incident_date_key", "date_key"
    )
    return days.join(totals_df, "date_key", "left").fillna(0, TOTAL_COLUMNS)


def period_totals(star: StarSchema) -> DataFrame:
    """Compute totals and arrest rate for every month, quarter and year that has incidents."""
    year_cols = ("year_number", "year_name")
    quarter_cols = (*year_cols, "quarter_number", "quarter_name")
    month_cols = (*quarter_cols, "month_number", "month_year_name")
    daily_df = daily_totals(star).where("incidents > 0")
    periods_df = daily_df.groupingSets(
        [month_cols, quarter_cols, year_cols], *month_cols
    ).agg(*sum_totals())
    return periods_df.selectExpr(
        "coalesce(month_year_name, quarter_name, year_name) AS period_name",
        "nvl2(month_number, 'month', nvl2(quarter_number, 'quarter', 'year')) AS period_level",
        "year_number",
        "quarter_number",
        "month_number",
        *TOTAL_COLUMNS,
    ).withColumn("arrest_rate", safe_divide("arrests", "incidents"))


def weekday_totals(star: StarSchema) -> DataFrame:
    """Compute totals and daily averages for all seven weekdays of each year that has incidents."""
    weekdays_df = (
        daily_totals(star)
        .groupBy(
            "year_number", "day_of_week_number", "day_of_week_short_name", "is_weekend"
        )
        .agg(count("*").alias("calendar_days"), *sum_totals())
        .withColumn("incidents_per_day", safe_divide("incidents", "calendar_days"))
    )
    year_total = F.sum("incidents").over(Window.partitionBy("year_number"))
    return (
        weekdays_df.withColumn("in_year", year_total)
        .where("in_year > 0")
        .drop("in_year")
    )


def year_to_date(star: StarSchema, report_day: date = REPORT_DAY) -> DataFrame:
    """Compare year-to-date totals per crime category with the same period of the prior year."""
    incident_date = col("incident_date")
    end_dates = {
        "current": lit(report_day),
        "previous": add_months(lit(report_day), -12),
    }
    in_period = {
        name: incident_date.between(trunc(end, "year"), end)
        for name, end in end_dates.items()
    }
    metrics = {
        "current_incidents": (in_period["current"], "incidents"),
        "previous_incidents": (in_period["previous"], "incidents"),
        "current_arrests": (in_period["current"], "arrests"),
        "previous_arrests": (in_period["previous"], "arrests"),
        "report_day_incidents": (incident_date == end_dates["current"], "incidents"),
    }
    daily_df = aggregate_totals(star, "crime_category", "incident_date")
    grouped = daily_df.where(in_period["current"] | in_period["previous"]).groupBy(
        "crime_category"
    )
    return grouped.agg(
        *(
            F.sum(when(condition, col(total_col)).otherwise(0)).alias(name)
            for name, (condition, total_col) in metrics.items()
        )
    ).withColumn("change_rate", change_rate("current_incidents", "previous_incidents"))


@job
def calendar_day_totals(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return the full date dimension as of the given date, with daily totals."""
    return daily_totals(
        DerivedStarSchema.read(spark, data_dir), date_dimension(spark, as_of)
    )


@job
def incidents_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the current extract by month, quarter and year."""
    return period_totals(DerivedStarSchema.read(spark, data_dir))


@job
def incidents_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the current extract by day of the week."""
    return weekday_totals(DerivedStarSchema.read(spark, data_dir))


@job
def year_to_date_summary(
    spark: SparkSession, data_dir: str, report_day: date = REPORT_DAY
) -> DataFrame:
    """Compare the current extract's year-to-date totals with the same period of the prior year."""
    return year_to_date(DerivedStarSchema.read(spark, data_dir), report_day)
