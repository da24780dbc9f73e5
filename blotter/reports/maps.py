"""Geographic reports on valid incidents by ward, community area and grid cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, rank

from blotter.functions.measures import safe_divide
from blotter.jobs import job
from blotter.models.crime_types import CATEGORIES, DEFAULT_CATEGORY, crime_category
from blotter.models.staging import HAS_LAT_LON, read_valid
from blotter.reports.totals import count_staged


def pivot_categories_by_ward(valid_df: DataFrame) -> DataFrame:
    """Pivot incident counts to one row per ward and year, with one column per crime category."""
    category_cols = {
        category: category.lower().replace(" ", "_") for category in CATEGORIES
    }
    category_cols[DEFAULT_CATEGORY] = "other_crime"
    count_exprs = (
        f"count_if(category = '{category}') AS {name}"
        for category, name in category_cols.items()
    )
    grouped = valid_df.withColumn("category", crime_category()).groupBy(
        "ward", "incident_year"
    )
    return grouped.agg(*map(expr, count_exprs), count("*").alias("incidents"))


def compute_grid_density(valid_df: DataFrame, cells_per_degree: int = 200) -> DataFrame:
    """Count incidents per year and grid cell, with each cell's most frequent crime type."""
    group_cols = ["incident_year", "cell_row", "cell_column"]
    geocoded_df = valid_df.where(HAS_LAT_LON).selectExpr(
        "*",
        f"CAST(floor(latitude * {cells_per_degree:d}) AS BIGINT) AS cell_row",
        f"CAST(floor(longitude * {cells_per_degree:d}) AS BIGINT) AS cell_column",
    )
    type_totals_df = geocoded_df.groupBy(*group_cols, "primary_crime_type").agg(
        *count_staged()
    )
    return type_totals_df.groupBy(*group_cols).agg(
        F.sum("incidents").alias("incidents"),
        F.sum("arrests").alias("arrests"),
        expr(
            "min(struct(-incidents, primary_crime_type)).primary_crime_type AS top_crime_type"
        ),
        F.max("incidents").alias("top_type_incidents"),
    )


def build_area_profiles(valid_df: DataFrame) -> DataFrame:
    """Compute each community area's domestic share, rank and arrest rate, and its mean coordinates.

    Coordinates are summed as decimals, so the mean doesn't depend on row order. The unpartitioned
    ranking window processes only one row per area.
    """
    area_totals_df = valid_df.groupBy("community_area").agg(
        *count_staged(),
        expr("count_if(is_domestic_violence AND was_arrest_made) AS domestic_arrests"),
        expr(f"count_if({HAS_LAT_LON}) AS located"),
        expr(f"sum(if({HAS_LAT_LON}, latitude, NULL)) AS latitudes"),
        expr(f"sum(if({HAS_LAT_LON}, longitude, NULL)) AS longitudes"),
    )
    domestic_share = safe_divide("domestic_incidents", "incidents")
    return area_totals_df.select(
        "community_area",
        "incidents",
        "domestic_incidents",
        domestic_share.alias("domestic_share"),
        rank().over(Window.orderBy(domestic_share.desc())).alias("domestic_rank"),
        safe_divide("domestic_arrests", "domestic_incidents").alias(
            "domestic_arrest_rate"
        ),
        safe_divide(col("latitudes").cast("double"), "located").alias("mean_latitude"),
        safe_divide(col("longitudes").cast("double"), "located").alias(
            "mean_longitude"
        ),
    )


@job
def ward_category_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the current extract's incidents by ward, year and crime category."""
    return pivot_categories_by_ward(read_valid(spark, data_dir))


@job
def map_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the current extract into 0.005-degree grid cells."""
    return compute_grid_density(read_valid(spark, data_dir))


@job
def community_area_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the current extract's domestic incidents by community area."""
    return build_area_profiles(read_valid(spark, data_dir))
