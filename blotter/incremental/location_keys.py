"""Preserve location surrogate keys across loads, or map them to the keys of a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull

from blotter import tables
from blotter.functions.labels import first_match
from blotter.jobs import job
from blotter.models.audit import with_audit_timestamp
from blotter.models.locations import (
    LOCATION,
    to_location_dimension_rows,
    assign_location_keys,
    from_location_dimension_rows,
    location_dimension,
    with_location_defaults,
)
from blotter.models.staging import read_staged
from blotter.operators.joins import fits_broadcast, union_all
from blotter.session import run_concurrently
from blotter.sources.inputs import PRIOR_EXTRACT
from blotter.storage.scratch import materialize
from blotter.storage.warehouse import Warehouse


def append_new_locations(
    warehouse: Warehouse, staged_df: DataFrame, unused: bool = False
) -> DataFrame:
    """Append new locations to the dimension, assigning keys after the current maximum.

    Returns the staged locations with `location_key`, `is_new` and `in_use`. If `unused` is true,
    the dimension's other locations are included too. Existing and staged locations are matched
    in a single aggregation, which avoids skew from hot keys.
    """
    dimension_table = warehouse.table(tables.DIM_LOCATION)
    existing_df = from_location_dimension_rows(dimension_table.read())
    max_key = existing_df.agg(F.max("location_key")).first()[0] or 0

    incoming_df = with_location_defaults(staged_df).select(*LOCATION)
    if not unused and fits_broadcast(incoming_df):
        # For a small delivery, a broadcast semi join scans the dimension without shuffling it.
        existing_df = existing_df.join(incoming_df.distinct(), LOCATION, "left_semi")
    grouped_locations = union_all([existing_df, incoming_df]).groupBy(*LOCATION)
    locations_df = grouped_locations.agg(
        F.max("location_key").alias("location_key"),
        bool_or(isnull("location_key")).alias("in_use"),
    )
    locations_df = materialize(locations_df if unused else locations_df.where("in_use"))

    new_locations_df = assign_location_keys(
        locations_df.where("location_key IS NULL").drop("location_key"), max_key + 1
    )
    dimension_table.append(
        with_audit_timestamp(to_location_dimension_rows(new_locations_df))
    )
    keyed_df = locations_df.where("location_key IS NOT NULL").unionByName(
        new_locations_df
    )
    is_new = col("location_key") > max_key
    return keyed_df.select("location_key", *LOCATION, is_new.alias("is_new"), "in_use")


def build_location_key_mapping(prior_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return each location's key in two full builds of the dimension, with its change type.

    A full build reassigns keys. Use this mapping to migrate tables or saved filters that reference
    the prior keys.
    """
    dimensions = {"earlier_key": prior_df, "later_key": current_df}
    combined_df = union_all(
        from_location_dimension_rows(dimension_df).withColumnRenamed(
            "location_key", key
        )
        for key, dimension_df in dimensions.items()
    )
    mapping_df = combined_df.groupBy(*LOCATION).agg(
        *(F.max(key).alias(key) for key in dimensions)
    )
    change_conditions = {
        "added": "earlier_key IS NULL",
        "dropped": "later_key IS NULL",
        "renumbered": "earlier_key != later_key",
    }
    return mapping_df.select(
        *dimensions, first_match(change_conditions, "kept").alias("change")
    )


@job
def location_key_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how location keys change between full builds of the prior and current extracts."""
    dimensions = run_concurrently(
        spark,
        lambda: location_dimension(read_staged(spark, data_dir, PRIOR_EXTRACT)),
        lambda: location_dimension(read_staged(spark, data_dir)),
    )
    return build_location_key_mapping(*dimensions)


@job
def extend_location_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the current extract's locations to the prior dimension and flag new and in-use keys."""
    warehouse = Warehouse.scratch(spark)
    prior_dimension_df = location_dimension(read_staged(spark, data_dir, PRIOR_EXTRACT))
    warehouse.publish(tables.DIM_LOCATION, with_audit_timestamp(prior_dimension_df))
    return append_new_locations(warehouse, read_staged(spark, data_dir), unused=True)
