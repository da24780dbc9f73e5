"""Backfill year partitions of the staging table without rewriting other partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter import tables
from blotter.jobs import job
from blotter.models.staging import stage
from blotter.sources.inputs import PRIOR_EXTRACT, read_input
from blotter.storage.warehouse import Warehouse


def write_partitioned_by_year(warehouse: Warehouse, extract_df: DataFrame) -> None:
    """Stage an extract and write it partitioned by year.

    No shuffle is needed: extracts are roughly time-ordered, so each task writes to few partitions.
    """
    warehouse.publish(
        tables.STAGED_BY_YEAR, stage(extract_df), partition_by="incident_year"
    )


def reload_years(
    warehouse: Warehouse, extract_df: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Atomically overwrite an inclusive range of years from the extract and return the table.

    Years missing from the extract end up empty. An interrupted reload leaves the table unchanged.
    """
    table = warehouse.table(tables.STAGED_BY_YEAR)
    table.replace_partitions(stage(extract_df), range(first_year, last_year + 1))
    warehouse.register(tables.STAGED_BY_YEAR)
    return table.read()


@job
def backfill_years(
    spark: SparkSession, data_dir: str, first_year: int = 2021, last_year: int = 2023
) -> DataFrame:
    """Stage the prior extract, then backfill a range of years from the current one."""
    warehouse = Warehouse.scratch(spark)
    write_partitioned_by_year(warehouse, read_input(spark, data_dir, PRIOR_EXTRACT))
    return reload_years(warehouse, read_input(spark, data_dir), first_year, last_year)
