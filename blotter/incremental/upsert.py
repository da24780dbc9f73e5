"""Maintain the current version of each incident by incrementally upserting deliveries."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import filterfalse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull

from blotter import tables
from blotter.jobs import job
from blotter.models.staging import stage
from blotter.models.versions import (
    VERSION_COLUMNS,
    deduplicate_extract,
    deduplicate_deliveries,
)
from blotter.sources.inputs import DELIVERIES, read_input
from blotter.storage.keyed import KeyedTable
from blotter.storage.table import Delivery, Table
from blotter.storage.warehouse import TableName, Warehouse


def get_incident_table(warehouse: Warehouse, name: TableName) -> KeyedTable:
    """Return a table keyed by `crime_id` that holds only each incident's current version."""
    return warehouse.keyed(name, ["crime_id"], VERSION_COLUMNS)


def get_pending_deliveries(deliveries: DataFrame, table: Table) -> list[Delivery]:
    """Return the batches that are new to the table or have changed since they were merged."""
    batch_stats = (
        deliveries.groupBy("batch_no").agg(count("*"), F.max("load_seq")).collect()
    )
    return list(filterfalse(table.manifest().covers, map(Delivery._make, batch_stats)))


def filter_by_batches(deliveries: DataFrame, *batches: Delivery) -> DataFrame:
    """Return the rows in the given batches. Rows with a null `batch_no` form a single batch."""
    batch_numbers = [batch.number for batch in batches]
    in_batches = col("batch_no").isin(batch_numbers)
    return deliveries.where(
        in_batches | isnull("batch_no") if None in batch_numbers else in_batches
    )


def upsert(
    warehouse: Warehouse, extract: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Upsert pending batches into the current incidents table and return its contents.

    The extract is read only for the initial load. Batches are merged in batch number order, each
    atomically. A rerun processes every incomplete batch, including those that arrived late or have
    received more rows. The latest version takes precedence, so merging is idempotent.
    """
    table = get_incident_table(warehouse, tables.CURRENT_INCIDENTS)
    if not table.exists():
        initialize_from_extract(table, extract)
    if pending := get_pending_deliveries(deliveries, table):
        table.merge_backlog(
            get_latest_versions_per_batch(deliveries, pending), pending, "batch_no"
        )
    return table.read().drop("load_seq")


def initialize_from_extract(table: KeyedTable, extract: DataFrame) -> None:
    """Initialize a table with an extract's current versions, deduplicating in the write tasks."""
    staged_df = stage(extract)
    num_buckets = table.first_buckets(staged_df)
    table.merge(deduplicate_extract(staged_df, tasks=num_buckets), buckets=num_buckets)


def get_latest_versions_per_batch(
    deliveries: DataFrame, batches: Sequence[Delivery]
) -> DataFrame:
    """Stage the given batches and return the latest version per id within each batch."""
    staged_df = stage(
        filter_by_batches(deliveries, *batches), keep=["batch_no", "load_seq"]
    )
    return deduplicate_deliveries(staged_df, "batch_no")


@job
def upsert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current extract and all deliveries, and return each incident's current version."""
    extract = read_input(spark, data_dir)
    deliveries = read_input(spark, data_dir, DELIVERIES)
    return upsert(Warehouse.scratch(spark), extract, deliveries)
