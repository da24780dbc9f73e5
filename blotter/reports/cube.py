"""A pre-aggregated cube for dashboard filters, with drill-through to the underlying incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, expr, grouping_id, when

from blotter import tables
from blotter.jobs import job
from blotter.models.star import DerivedStarSchema, StarSchema
from blotter.reports.totals import TOTAL_COLUMNS, sum_totals, aggregate_totals
from blotter.storage.warehouse import Warehouse

CUBE_COLUMNS = ["incident_year", "crime_category", "district_name", "location_category"]
DETAIL_COLUMNS = [
    "crime_id",
    "case_number",
    "incident_datetime",
    "block_address",
    "primary_crime_type",
    "location_description",
    "district_name",
    "domestic_violence_count",
]


def summary_cube(star: StarSchema) -> DataFrame:
    """Compute totals and exact distinct incident counts for every subset of `CUBE_COLUMNS`.

    `rolled_up` is the grouping id: one bit is set per rolled-up column, with the first column as
    the most significant bit.

    A distinct count over a cube shuffles every id 16 times. However, nearly every id belongs to a
    single cell at the finest grain, so counts of those ids are additive. Only ids that span
    multiple cells are passed to the cube's distinct count.
    """
    id_totals_df = aggregate_totals(star, "crime_id", *CUBE_COLUMNS)
    cells_per_id = count("*").over(Window.partitionBy("crime_id"))
    cells_df = (
        id_totals_df.withColumn("straddler", when(cells_per_id > 1, col("crime_id")))
        .groupBy(*CUBE_COLUMNS, "straddler")
        .agg(*sum_totals(), expr("count_if(straddler IS NULL) AS settled"))
    )
    cube_df = cells_df.cube(*CUBE_COLUMNS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        *sum_totals(),
        expr("sum(settled) + count(DISTINCT straddler) AS distinct_incidents"),
    )
    return cube_df.select(
        "rolled_up", *CUBE_COLUMNS, *TOTAL_COLUMNS, "distinct_incidents"
    )


def drill_through(star: StarSchema, **filters: object) -> DataFrame:
    """Return the fact rows that match all equality filters on fact columns or dimension labels."""
    fact_df = star.fact_rows(*dict.fromkeys([*DETAIL_COLUMNS, *filters]))
    for column, value in filters.items():
        fact_df = fact_df.where(col(column) == value)
    return fact_df.select(*DETAIL_COLUMNS)


@job
def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current extract's summary cube so dashboards can avoid fact table scans."""
    cube_df = summary_cube(DerivedStarSchema.read(spark, data_dir))
    return Warehouse.scratch(spark).publish(tables.DASHBOARD_CUBE, cube_df)


@job
def drill_through_incidents(
    spark: SparkSession,
    data_dir: str,
    year_number: int = 2023,
    crime_category: str = "Violent Crime",
    location_category: str = "Residential",
    arrest_count: int = 0,
) -> DataFrame:
    """Return matching incidents; defaults to residential violent crimes in 2023 with no arrest."""
    return drill_through(
        DerivedStarSchema.read(spark, data_dir),
        year_number=year_number,
        crime_category=crime_category,
        location_category=location_category,
        arrest_count=arrest_count,
    )
