"""Fact table reports by offense and case outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from blotter import tables
from blotter.functions.measures import safe_divide, share
from blotter.jobs import job
from blotter.models.star import DerivedStarSchema, StarSchema
from blotter.operators.grouping import order_by_frequency, top_per_group
from blotter.reports.totals import sum_measures, aggregate_totals


def category_rates(star: StarSchema) -> DataFrame:
    """Compute totals, arrest rate and incident share per crime category and severity.

    Category and severity are null for incidents with no offense.
    """
    return aggregate_totals(star, "crime_category", "severity_level").withColumns(
        {
            "arrest_rate": safe_divide("arrests", "incidents"),
            "share_of_incidents": share("incidents"),
        }
    )


def categories_by_year(star: StarSchema) -> DataFrame:
    """Compute totals and distinct incident counts per year and crime category."""
    facts_df = star.facts("incident_year", "crime_category", "crime_id")
    return facts_df.groupBy("incident_year", "crime_category").agg(
        *sum_measures(), count_distinct("crime_id").alias("distinct_incidents")
    )


def leading_types(star: StarSchema, limit: int = 5) -> DataFrame:
    """Return the top crime types per district, among incidents with an offense and a location."""
    type_totals_df = aggregate_totals(
        star, "district_name", "primary_crime_type"
    ).dropna()
    shares_df = type_totals_df.withColumn(
        "share_of_district", share("incidents", "district_name")
    )
    sort_cols = order_by_frequency("primary_crime_type", "incidents")
    return top_per_group(
        shares_df, ["district_name"], sort_cols, limit, "type_rank"
    ).select(
        "district_name",
        "type_rank",
        "primary_crime_type",
        "incidents",
        "arrests",
        "share_of_district",
    )


def case_mix(star: StarSchema) -> DataFrame:
    """Compute the distribution of case classifications per year.

    An id is counted under every classification found among its versions. Both sides are reduced
    to a few rows per id before the join to avoid skew from hot keys.
    """
    id_totals_df = aggregate_totals(star, "crime_id", "incident_year")
    classifications_df = (
        star.model(tables.DIM_CASE).select("crime_id", "case_classification").distinct()
    )
    grouped = id_totals_df.join(classifications_df, "crime_id").groupBy(
        "incident_year", "case_classification"
    )
    return grouped.agg(
        F.sum("incidents").alias("incidents"), count("*").alias("distinct_incidents")
    ).withColumn("share_of_year", share("incidents", "incident_year"))


@job
def category_severity_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current extract's totals and arrest rate by crime category and severity."""
    return category_rates(DerivedStarSchema.read(spark, data_dir))


@job
def top_crime_types_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent crime types per district in the current extract."""
    return leading_types(DerivedStarSchema.read(spark, data_dir))


@job
def case_classification_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current extract's cases per year by domestic and arrest status."""
    return case_mix(DerivedStarSchema.read(spark, data_dir))
