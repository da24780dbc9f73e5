"""The incident fact table: valid incidents with four dimension keys and three additive measures.

Incidents join to locations on place and latitude/longitude, but the location grain also includes
x/y coordinates. An incident therefore appears once per matching location, and duplicate ids are
kept. `build_deduplicated_fact` builds the variant with exactly one row per incident.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from blotter import tables
from blotter.functions.keys import date_key, surrogate_key
from blotter.jobs import job
from blotter.models.audit import FACT_CREATED_AT, with_audit_timestamp
from blotter.models.cases import case_classification, case_dimension
from blotter.models.crime_types import (
    HAS_OFFENSE,
    OFFENSE_COLUMNS,
    crime_type_dimension,
)
from blotter.models.locations import (
    PLACE_COLUMNS,
    location_dimension,
    with_location_defaults,
)
from blotter.models.staging import filter_valid, read_staged
from blotter.models.versions import deduplicate_extract
from blotter.operators.joins import lookup_join, fanout_join, materialize_for_size_stats
from blotter.operators.numbering import sort_into_ranges
from blotter.session import run_concurrently
from blotter.storage.scratch import materialize
from blotter.storage.table import Validator
from blotter.storage.warehouse import Warehouse

MEASURES = ["incident_count", "arrest_count", "domestic_violence_count"]
FACT_COLUMNS = [
    "incident_key",
    "crime_id",
    "incident_date_key",
    "crime_type_key",
    "location_key",
    "case_key",
    "case_number",
    "block_address",
    "incident_datetime",
    "incident_date",
    "incident_year",
    *MEASURES,
    "latitude",
    "longitude",
    "last_updated_at",
]
# Stored on the fact because the keys alone don't determine them: two offenses can hash to the same
# key, and all versions of an id share a case key.
DENORMALIZED_LABELS = ["primary_crime_type", "case_classification"]
_ID_HASH_COLUMNS = ["incident_key", "case_key"]

# The highest-cardinality column comes first, because a sort-merge join compares it first.
LOCATION_JOIN_KEYS = ["latitude", "longitude", *PLACE_COLUMNS]
CLUSTER_COLUMNS = ["incident_year", "incident_date_key", "crime_type_key"]
# Parquet only writes a Bloom filter for columns that aren't dictionary-encoded.
_LOCATION_BLOOM_FILTER_OPTIONS = {
    "parquet.enable.dictionary#location_key": "false",
    "parquet.bloom.filter.enabled#location_key": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}


class DuplicateKeyError(ValueError):
    """Raised before publishing when a table that requires unique keys contains a duplicate."""


def prepare_for_key_lookup(staged_df: DataFrame) -> DataFrame:
    """Add measures and location defaults; `reported` preserves the original latitude/longitude."""
    enriched_df = staged_df.withColumns(
        {
            "reported": struct("latitude", "longitude"),
            "incident_date_key": date_key("incident_date"),
            "case_classification": case_classification(),
            "incident_count": lit(1),
            "arrest_count": expr("CAST(was_arrest_made IS TRUE AS INT)"),
            "domestic_violence_count": expr(
                "CAST(is_domestic_violence IS TRUE AS INT)"
            ),
        }
    )
    return with_location_defaults(enriched_df)


def build_location_lookup(locations: DataFrame, *extra_columns: str) -> DataFrame:
    """Project the location dimension into a lookup table keyed by `LOCATION_JOIN_KEYS`."""
    lat_lon_exprs = (
        f"coalesce({axis}, 0BD) AS {axis}" for axis in ("latitude", "longitude")
    )
    return locations.selectExpr(*PLACE_COLUMNS, *lat_lon_exprs, *extra_columns)


def with_hash_keys(df: DataFrame) -> DataFrame:
    """Compute any offense or case key not already looked up; it must exist in its dimension."""
    keys = {
        "crime_type_key": when(expr(HAS_OFFENSE), surrogate_key(*OFFENSE_COLUMNS)),
        "case_key": surrogate_key("crime_id"),
    }
    return df.select(
        "*", *(key.alias(name) for name, key in keys.items() if name not in df.columns)
    )


def to_fact_rows(keyed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Project `prepare_for_key_lookup` output with resolved dimension keys to the fact schema."""
    return keyed_df.withColumns(
        {
            "incident_key": surrogate_key("crime_id"),
            "latitude": col("reported.latitude"),
            "longitude": col("reported.longitude"),
            "primary_crime_type": expr(
                "nvl2(crime_type_key, primary_crime_type, NULL)"
            ),
        }
    ).select(*FACT_COLUMNS, *DENORMALIZED_LABELS, *extra_columns)


def build_fact_from_dimensions(
    staged_df: DataFrame,
    locations: DataFrame,
    crime_types: DataFrame | None = None,
    cases: DataFrame | None = None,
) -> DataFrame:
    """Build the fact table with keys from the given dimensions; unmatched rows get a null key.

    The offense and case keys are hashes of a row's own values. Omit either dimension if it was
    built from the same rows: its key is then computed, which for cases avoids shuffling the fact.
    """
    incidents_df = prepare_for_key_lookup(filter_valid(staged_df))
    join_lookup = partial(lookup_join, spread_by=["crime_id"], skewed_like=incidents_df)
    keyed_df = incidents_df
    if crime_types is not None:
        keyed_df = join_lookup(
            keyed_df,
            crime_types.select(*OFFENSE_COLUMNS, "crime_type_key"),
            OFFENSE_COLUMNS,
        )
    if cases is not None:
        case_keys_df = cases.select("crime_id", "case_key").dropDuplicates(["crime_id"])
        keyed_df = join_lookup(keyed_df, case_keys_df, ["crime_id"])
    # The location join fans out, so run it last to avoid shuffling the extra rows.
    location_keys_df = build_location_lookup(locations, "location_key")
    joined_df = fanout_join(
        keyed_df,
        location_keys_df,
        LOCATION_JOIN_KEYS,
        ["crime_id"],
        skewed_like=incidents_df,
    )
    return to_fact_rows(with_hash_keys(joined_df))


def build_deduplicated_fact(staged_df: DataFrame, locations: DataFrame) -> DataFrame:
    """Build one row per id whose latest version is valid, with the lowest matching location key."""
    grouped_locations = build_location_lookup(locations, "location_key").groupBy(
        *LOCATION_JOIN_KEYS
    )
    location_keys_df = materialize_for_size_stats(
        grouped_locations.agg(F.min("location_key").alias("location_key"))
    )
    incidents_df = prepare_for_key_lookup(filter_valid(deduplicate_extract(staged_df)))
    all_rows_df = with_location_defaults(staged_df)
    joined_df = lookup_join(
        incidents_df,
        location_keys_df,
        LOCATION_JOIN_KEYS,
        spread_by=["crime_id"],
        skewed_like=all_rows_df,
    )
    return to_fact_rows(with_hash_keys(joined_df))


def sort_fact(
    fact_df: DataFrame, sort_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Sort the fact without its two id hashes, which don't compress, then recompute them."""
    compact_df = fact_df.withColumns({key: isnotnull(key) for key in _ID_HASH_COLUMNS})
    hash_exprs = {key: when(col(key), col("_id_hash")) for key in _ID_HASH_COLUMNS}
    hashed_df = sort_fn(compact_df).withColumn("_id_hash", surrogate_key("crime_id"))
    return hashed_df.withColumns(hash_exprs).drop("_id_hash")


def publish_fact(
    warehouse: Warehouse, fact_df: DataFrame, clustered: bool = False, **replace_options
) -> DataFrame:
    """Overwrite the fact table, forwarding `replace_options` to `Table.replace`.

    The table is partitioned by year, sorted by date and offense within files, and has Bloom filters
    on the location key, so filters on those columns skip most partitions and pages. If `clustered`,
    an extra shuffle gives each file its own date range, so queries skip most files too.

    The fact records the versions of the dimensions that reports read its labels from.
    """
    fact_df = with_audit_timestamp(fact_df, FACT_CREATED_AT)
    if clustered:
        fact_df = sort_fact(fact_df, lambda df: sort_into_ranges(df, CLUSTER_COLUMNS))
    else:
        fact_df = sort_fact(
            fact_df, lambda df: df.sortWithinPartitions(*CLUSTER_COLUMNS)
        )
    label_dimensions = (tables.DIM_CRIME_TYPE, tables.DIM_LOCATION)
    dimension_versions = {
        dim.name: warehouse.table(dim).manifest().version for dim in label_dimensions
    }
    layout = {
        "partition_by": "incident_year",
        "options": _LOCATION_BLOOM_FILTER_OPTIONS,
    }
    return warehouse.publish(
        tables.FACT, fact_df, built_on=dimension_versions, **layout, **replace_options
    )


def require_unique(key: str) -> Validator:
    """Return a validator that raises `DuplicateKeyError` if the key column has duplicates."""

    def validate(df: DataFrame) -> None:
        if duplicate := df.groupBy(key).count().where("count > 1").first():
            raise DuplicateKeyError(f"{key} {duplicate[0]} occurs {duplicate[1]} times")

    return validate


@job
def fact_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current extract's dimensions, then publish and return the fact table."""
    staged_df = materialize(read_staged(spark, data_dir))
    warehouse = Warehouse.scratch(spark)
    dimensions = run_concurrently(
        spark,
        lambda: warehouse.publish(
            tables.DIM_LOCATION, with_audit_timestamp(location_dimension(staged_df))
        ),
        lambda: warehouse.publish(
            tables.DIM_CRIME_TYPE, with_audit_timestamp(crime_type_dimension(staged_df))
        ),
        lambda: warehouse.publish(
            tables.DIM_CASE, with_audit_timestamp(case_dimension(staged_df))
        ),
    )
    return publish_fact(
        warehouse, build_fact_from_dimensions(staged_df, *dimensions)
    ).select(*FACT_COLUMNS)


@job
def fact_one_row_per_incident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a deduplicated fact that avoids double counting, after validating key uniqueness."""
    staged_df = materialize(read_staged(spark, data_dir))
    fact_df = with_audit_timestamp(
        build_deduplicated_fact(staged_df, location_dimension(staged_df)),
        FACT_CREATED_AT,
    )
    warehouse = Warehouse.scratch(spark)
    published_df = warehouse.publish(
        tables.FACT_PER_INCIDENT, fact_df, gate=require_unique("incident_key")
    )
    return published_df.select(*FACT_COLUMNS)


@job
def publish_clustered_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact clustered for fast lookups, and summarize the published table by year."""
    staged_df = materialize(read_staged(spark, data_dir))
    fact_df = build_fact_from_dimensions(staged_df, location_dimension(staged_df))
    published_df = publish_fact(Warehouse.scratch(spark), fact_df, clustered=True)
    return published_df.groupBy("incident_year").agg(
        count("*").alias("fact_rows"),
        count_distinct("crime_id").alias("distinct_incidents"),
        count_distinct("crime_type_key").alias("crime_types"),
        count_distinct("location_key").alias("locations"),
        F.min("incident_date_key").alias("first_date_key"),
        F.max("incident_date_key").alias("last_date_key"),
        F.sum("arrest_count").alias("arrests"),
    )
