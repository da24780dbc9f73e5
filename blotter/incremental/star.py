"""Incrementally update a stored star schema from deliveries, preserving its surrogate keys.

Unlike a full build, this star schema holds exactly one fact row and one case row per incident,
taken from its current version, and links each incident to its exact location, including grid point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from blotter import tables
from blotter.incremental.location_keys import append_new_locations
from blotter.incremental.upsert import (
    get_incident_table,
    get_pending_deliveries,
    get_latest_versions_per_batch,
    initialize_from_extract,
)
from blotter.jobs import job
from blotter.models.audit import FACT_CREATED_AT, with_audit_timestamp
from blotter.models.cases import to_case_dimension_rows
from blotter.models.crime_types import OFFENSE_COLUMNS, crime_type_dimension
from blotter.models.dates import date_dimension
from blotter.models.fact import to_fact_rows, prepare_for_key_lookup, with_hash_keys
from blotter.models.locations import (
    LOCATION,
    from_location_dimension_rows,
    location_dimension,
)
from blotter.models.staging import IS_VALID, stage
from blotter.models.versions import VERSION_COLUMNS
from blotter.operators.joins import lookup_join
from blotter.operators.versions import DELETED_COLUMN
from blotter.session import run_concurrently
from blotter.sources.inputs import DELIVERIES, read_input
from blotter.storage.scratch import materialize
from blotter.storage.table import Delivery
from blotter.storage.warehouse import TableName, Warehouse


def refresh_star(
    warehouse: Warehouse, extract: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Apply pending batches to the star schema and return the fact table.

    The first run initializes the tables from the extract. The fact table is written last and
    records the contents of each completed batch. Every step is idempotent, so it is safe to rerun
    an interrupted refresh or reprocess a batch that has received more rows.
    """
    fact_table = get_incident_table(warehouse, tables.FACT)
    if not fact_table.exists():
        versions_table = get_incident_table(
            Warehouse.scratch(warehouse.spark), tables.CURRENT_INCIDENTS
        )
        initialize_from_extract(versions_table, extract)
        _upsert_star_schema(
            warehouse, versions_table.read(), buckets=versions_table.manifest().buckets
        )
    elif not fact_table.manifest().key:
        raise ValueError(
            f"The star in {warehouse.root} is from a full build; it takes no batches"
        )
    if pending := get_pending_deliveries(deliveries, fact_table):
        _upsert_star_schema(
            warehouse,
            materialize(get_latest_versions_per_batch(deliveries, pending)),
            pending,
        )
    return fact_table.read()


@job
def incremental_star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current extract and all deliveries, and return the fact keys and measures."""
    extract = read_input(spark, data_dir)
    deliveries = read_input(spark, data_dir, DELIVERIES)
    return refresh_star(Warehouse.scratch(spark), extract, deliveries).select(
        "crime_id",
        "incident_key",
        "incident_date_key",
        "crime_type_key",
        "location_key",
        "arrest_count",
        "domestic_violence_count",
        "last_updated_at",
    )


def _upsert_star_schema(
    warehouse: Warehouse,
    versions_df: DataFrame,
    batches: Sequence[Delivery] = (),
    buckets: int | None = None,
) -> None:
    """Update the dimensions for the given incident versions, then upsert their fact rows.

    The versions come from `batches`, or from the extract if no batches are given. Extract versions
    are already split into `buckets` buckets, which the case and fact tables reuse without a shuffle.
    """

    def merge_into_table(name: TableName, df: DataFrame) -> None:
        table = get_incident_table(warehouse, name)
        if batches:
            table.merge_backlog(df, batches, "batch_no")
        else:
            table.merge(df, buckets=buckets)

    cases_df = with_audit_timestamp(
        to_case_dimension_rows(versions_df, *_get_metadata_columns(versions_df))
    )
    location_keys_df, *_ = run_concurrently(
        warehouse.spark,
        lambda: _add_locations(warehouse, versions_df),
        lambda: _add_crime_types(warehouse, versions_df),
        lambda: _ensure_date_dimension(warehouse),
        lambda: merge_into_table(tables.DIM_CASE, cases_df),
    )
    merge_into_table(tables.FACT, _build_fact_rows(versions_df, location_keys_df))


def _get_metadata_columns(versions_df: DataFrame) -> list[str]:
    return [
        name for name in (*VERSION_COLUMNS, "batch_no") if name in versions_df.columns
    ]


def _ensure_date_dimension(warehouse: Warehouse) -> None:
    if not warehouse.table(tables.DIM_DATE).exists():
        warehouse.publish(tables.DIM_DATE, date_dimension(warehouse.spark))


def _add_crime_types(warehouse: Warehouse, versions_df: DataFrame) -> None:
    dimension_table = warehouse.table(tables.DIM_CRIME_TYPE)
    crime_types_df = crime_type_dimension(versions_df)
    if dimension_table.exists():
        crime_types_df = crime_types_df.join(
            dimension_table.read(), OFFENSE_COLUMNS, "left_anti"
        )
    dimension_table.append(with_audit_timestamp(crime_types_df))


def _add_locations(warehouse: Warehouse, versions_df: DataFrame) -> DataFrame:
    """Assign surrogate keys to new locations and return every input location with its key."""
    if warehouse.table(tables.DIM_LOCATION).exists():
        return materialize(
            append_new_locations(warehouse, versions_df).select(
                *LOCATION, "location_key"
            )
        )
    dimension_df = with_audit_timestamp(location_dimension(versions_df))
    return from_location_dimension_rows(
        warehouse.publish(tables.DIM_LOCATION, dimension_df)
    )


def _build_fact_rows(versions_df: DataFrame, location_keys_df: DataFrame) -> DataFrame:
    """Build fact rows. Invalid versions become tombstones, which also supersede older versions."""

    def join_location_keys(df: DataFrame) -> DataFrame:
        return lookup_join(
            df, location_keys_df, LOCATION, "inner", spread_by=["crime_id"]
        )

    prepared_df = prepare_for_key_lookup(versions_df).withColumn(
        DELETED_COLUMN, ~expr(IS_VALID)
    )
    if "batch_no" in prepared_df.columns:
        joined_df = join_location_keys(prepared_df)
    else:
        # An extract has one version per id, so shuffle only the ids and locations and leave the
        # full rows in their buckets.
        keys_df = join_location_keys(prepared_df.select("crime_id", *LOCATION)).select(
            "crime_id", "location_key"
        )
        joined_df = prepared_df.join(keys_df.hint("shuffle_hash"), "crime_id")
    extra_columns = (
        name for name in _get_metadata_columns(versions_df) if name != "last_updated_at"
    )
    return with_audit_timestamp(
        to_fact_rows(with_hash_keys(joined_df), DELETED_COLUMN, *extra_columns),
        FACT_CREATED_AT,
    )
