"""End-to-end pipelines that load the input, publish the star schema and run a dashboard query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.jobs import job
from blotter.models.star import PublishedStarSchema
from blotter.plans.build import Build, build_scratch_warehouse
from blotter.plans.loading import load_csv_lines
from blotter.quality.suite import check_warehouse
from blotter.reports.offenses import categories_by_year
from blotter.reports.places import district_years
from blotter.sources.inputs import CSV_LINES, read_input
from blotter.storage.warehouse import Warehouse


def load_build_and_report(warehouse: Warehouse, csv_lines: DataFrame) -> DataFrame:
    """Rebuild all layers from CSV lines. Failed quality checks are recorded but don't block the report."""
    load_csv_lines(warehouse, csv_lines)
    Build(warehouse).run()
    check_warehouse(warehouse)
    return categories_by_year(PublishedStarSchema(warehouse))


@job
def csv_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema from the landed CSV lines and query incidents per year and category."""
    return load_build_and_report(
        Warehouse.scratch(spark), read_input(spark, data_dir, CSV_LINES)
    )


@job
def stored_district_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema and join its fact table to the date, crime type and location dimensions."""
    return district_years(PublishedStarSchema(build_scratch_warehouse(spark, data_dir)))
