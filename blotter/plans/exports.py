"""Warehouse exports: sample extracts, the sorted fact table, and a denormalized dashboard table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    desc,
    floor,
    format_string,
    spark_partition_id,
)

from blotter import tables
from blotter.jobs import job
from blotter.models.fact import FACT_COLUMNS, sort_fact
from blotter.models.staging import read_valid
from blotter.models.star import DerivedStarSchema, StarSchema
from blotter.operators.numbering import top_n_rows, with_row_number
from blotter.operators.sampling import stratified_sample
from blotter.sources.csv import write_csv
from blotter.sources.inputs import read_input
from blotter.storage.warehouse import Warehouse

WIDE_COLUMNS = [
    "crime_id",
    "incident_datetime",
    "block_address",
    "quarter_name",
    "is_weekend",
    "primary_crime_type",
    "crime_category",
    "severity_level",
    "location_category",
    "district_name",
    "beat_name",
    "ward_name",
    "case_classification",
    "arrest_count",
    "domestic_violence_count",
]


def export_latest_rows(raw_df: DataFrame, limit: int, path: str) -> DataFrame:
    """Write the `limit` raw rows with the highest ids to a new CSV directory and return them."""
    latest_df = top_n_rows(raw_df, limit)
    write_csv(latest_df, path)
    return latest_df


def export_fact(fact_df: DataFrame, path: str) -> DataFrame:
    """Write the fact table newest first to a new directory, with file paths in `row_no` order."""
    sort_order = [desc("incident_datetime"), "crime_id", asc_nulls_last("location_key")]
    add_row_number = partial(with_row_number, order=sort_order, name="row_no")
    numbered_df = sort_fact(fact_df.select(*FACT_COLUMNS), add_row_number)
    export_df = numbered_df.withColumn(
        "section", get_export_subfolder(spark_partition_id())
    )
    export_df.sortWithinPartitions("section", "row_no").write.parquet(
        path, partitionBy="section"
    )
    return (
        fact_df.sparkSession.read.schema(export_df.schema).parquet(path).drop("section")
    )


def get_export_subfolder(partition_id: Column) -> Column:
    """Return the output subfolder for a Spark partition.

    Spark pads partition ids in file names to only five digits. Padded ids within a subfolder have
    the same length, so paths still sort correctly beyond 100,000 files.
    """
    return format_string("%07d", floor(partition_id / 1000))


def publish_wide_incidents(warehouse: Warehouse, star: StarSchema) -> DataFrame:
    """Publish the fact table denormalized with dimension labels, for tools that can't join."""
    return warehouse.publish(tables.WIDE_INCIDENTS, star.fact_rows(*WIDE_COLUMNS))


def build_development_sample(valid_df: DataFrame, every: int, seed: int) -> DataFrame:
    """Sample one in `every` incidents per year and crime type, weighted to reproduce totals."""
    strata = ["incident_year", "primary_crime_type"]
    sample_df = stratified_sample(
        valid_df.select(*strata, "crime_id").distinct(), strata, every, seed
    )
    weight_expr = "stratum_units / drawn_units AS sample_weight"
    return sample_df.selectExpr(*strata, "crime_id", "stratum_units", weight_expr)


@job
def capped_extract(spark: SparkSession, data_dir: str, cap: int = 100_000) -> DataFrame:
    """Export a deterministic extract of the latest raw rows for test loads."""
    path = Warehouse.scratch(spark).new_export_path("extract")
    return export_latest_rows(read_input(spark, data_dir), cap, path)


@job
def export_fact_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full fact table newest first and return each row's position and keys."""
    fact_df = DerivedStarSchema.parse_once(spark, data_dir).model(tables.FACT)
    exported_df = export_fact(fact_df, Warehouse.scratch(spark).new_export_path("fact"))
    return exported_df.select(
        "row_no", "incident_datetime", "crime_id", "location_key", "incident_key"
    )


@job
def export_wide_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the current extract's star schema and publish it as one table."""
    return publish_wide_incidents(
        Warehouse.scratch(spark), DerivedStarSchema.read(spark, data_dir)
    )


@job
def stratified_dev_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a deterministic 5% stratified sample covering every year and crime type."""
    return build_development_sample(read_valid(spark, data_dir), every=20, seed=seed)
