"""Fact table reports by incident location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, row_number, when

from blotter.functions.measures import safe_divide, share
from blotter.jobs import job
from blotter.models.crime_types import VIOLENT
from blotter.models.star import DerivedStarSchema, StarSchema
from blotter.operators.grouping import order_by_frequency
from blotter.reports.totals import (
    TOTAL_COLUMNS,
    sum_measures,
    sum_totals,
    aggregate_totals,
)


def place_categories(star: StarSchema) -> DataFrame:
    """Compute totals and distinct location counts per year and location category.

    The category is null for incidents with no location.
    """
    group_cols = ["incident_year", "location_category"]
    location_totals_df = aggregate_totals(
        star, *group_cols, "location_set", "location_set_size"
    )
    return (
        location_totals_df.groupBy(*group_cols)
        .agg(*sum_totals(), F.sum("location_set_size").alias("locations"))
        .withColumn("share_of_year", share("incidents", "incident_year"))
    )


def area_hierarchy(star: StarSchema) -> DataFrame:
    """Roll up totals by beat, district and city, with each area's share of its parent."""
    defaults = {"district_name": "Unknown District", "beat_name": "Unknown Beat"}
    beats_df = aggregate_totals(star, *defaults).fillna(defaults)
    level_expr = (
        "nvl2(beat_name, 'beat', nvl2(district_name, 'district', 'city')) AS area_level"
    )
    parent_expr = "nvl2(beat_name, district_name, NULL) AS parent"
    rollup_df = (
        beats_df.rollup(*defaults)
        .agg(*sum_totals())
        .selectExpr(level_expr, *defaults, *TOTAL_COLUMNS, parent_expr)
    )
    share_of_parent = when(
        col("area_level") != "city", share("incidents", "area_level", "parent")
    )
    return rollup_df.withColumn("share_of_parent", share_of_parent).drop("parent")


def district_years(star: StarSchema) -> DataFrame:
    """Compute totals and violent incident counts per calendar year, district and location category.

    A grouping column is null if the fact row has no location or is outside the date dimension.
    """
    group_cols = ["year_number", "district_name", "location_category"]
    violent_count = when(
        col("crime_category") == VIOLENT, col("incident_count")
    ).otherwise(0)
    return (
        star.facts(*group_cols, "crime_category")
        .groupBy(*group_cols)
        .agg(*sum_measures(), F.sum(violent_count).alias("violent_incidents"))
        .withColumn("arrest_rate", safe_divide("arrests", "incidents"))
    )


def busiest_blocks(star: StarSchema, limit: int = 10) -> DataFrame:
    """Return the top `limit` street blocks, ranked by incident count."""
    facts_df = star.facts("block_address", "crime_id", "incident_datetime")
    block_totals_df = (
        facts_df.where("block_address IS NOT NULL")
        .groupBy("block_address")
        .agg(
            *sum_measures(),
            count_distinct("crime_id").alias("distinct_incidents"),
            F.max("incident_datetime").alias("latest_incident"),
        )
    )
    sort_cols = order_by_frequency("block_address", "incidents")
    top_blocks_df = block_totals_df.orderBy(*sort_cols).limit(limit)
    return top_blocks_df.select(
        row_number().over(Window.orderBy(*sort_cols)).alias("block_rank"), "*"
    )


@job
def incidents_by_location_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the current extract by location category and year."""
    return place_categories(DerivedStarSchema.read(spark, data_dir))


@job
def district_beat_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the current extract by beat, district and city."""
    return area_hierarchy(DerivedStarSchema.read(spark, data_dir))


@job
def top_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten street blocks with the most incidents in the current extract."""
    return busiest_blocks(DerivedStarSchema.read(spark, data_dir))
