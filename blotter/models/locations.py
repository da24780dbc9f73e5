"""The location dimension: one row per distinct place and coordinates. Grows with incident count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, count, expr, lit

from blotter import tables
from blotter.functions.keys import surrogate_key
from blotter.functions.labels import label_by_keyword
from blotter.jobs import job
from blotter.models.audit import CREATED_AT, with_audit_timestamp
from blotter.models.staging import HAS_LAT_LON, read_staged
from blotter.operators.numbering import with_row_number
from blotter.storage.warehouse import Warehouse

PLACE_COLUMNS = ["beat", "district", "ward", "community_area", "location_description"]
COORDINATE_COLUMNS = ["latitude", "longitude", "x_coordinate", "y_coordinate"]
LOCATION = PLACE_COLUMNS + COORDINATE_COLUMNS

# These columns preserve an unpaired latitude or longitude so later loads can recover the natural key.
UNPAIRED_COORDINATES = {"latitude": "lone_latitude", "longitude": "lone_longitude"}

# Defaults for a missing area code and location description. A missing coordinate defaults to 0.
UNKNOWN_CODE = "-1"
UNKNOWN_PLACE = "Unknown"

# Location description keywords for each category; the first matching category is used.
CATEGORIES = {
    "Street/Public Area": ("STREET", "SIDEWALK"),
    "Residential": ("RESIDENCE", "APARTMENT"),
    "Commercial": ("STORE", "RESTAURANT"),
    "Educational": ("SCHOOL", "COLLEGE"),
    "Recreational": ("PARK", "BEACH"),
}
DEFAULT_CATEGORY = "Other"


def with_location_defaults(staged_df: DataFrame) -> DataFrame:
    """Cast the ward to string and fill nulls in the `LOCATION` columns with defaults."""
    defaults = dict.fromkeys(PLACE_COLUMNS, f"'{UNKNOWN_CODE}'") | dict.fromkeys(
        COORDINATE_COLUMNS, "0BD"
    )
    defaults["location_description"] = f"'{UNKNOWN_PLACE}'"
    return staged_df.withColumn("ward", expr("CAST(ward AS STRING)")).withColumns(
        {
            column: expr(f"coalesce({column}, {default})")
            for column, default in defaults.items()
        }
    )


def distinct_locations(staged_df: DataFrame) -> DataFrame:
    return with_location_defaults(staged_df).select(*LOCATION).distinct()


def assign_location_keys(locations_df: DataFrame, first_key: int = 1) -> DataFrame:
    """Assign a consecutive `location_key` to distinct locations, ordered by their values."""
    return with_row_number(locations_df, LOCATION, "location_key", first_key)


def location_category() -> Column:
    return label_by_keyword("location_description", CATEGORIES, DEFAULT_CATEGORY)


def place_attributes() -> dict[str, Column]:
    """Return label expressions derived from `PLACE_COLUMNS` with defaults applied."""
    area_names = {
        f"{area}_name": expr(
            f"if({area} = '{UNKNOWN_CODE}', 'Unknown {area.title()}', '{area.title()} ' || {area})"
        )
        for area in ("beat", "district", "ward")
    }
    return {"location_category": location_category()} | area_names


def nullify_zero_coordinates(locations_df: DataFrame) -> DataFrame:
    """Convert zero coordinates back to null. If latitude or longitude is zero, both become null."""
    lat_lon_exprs = {
        axis: f"if({HAS_LAT_LON}, {axis}, NULL)" for axis in ("latitude", "longitude")
    }
    xy_exprs = {axis: f"nullif({axis}, 0)" for axis in ("x_coordinate", "y_coordinate")}
    return locations_df.withColumns(
        {axis: expr(sql) for axis, sql in (lat_lon_exprs | xy_exprs).items()}
    )


def to_location_dimension_rows(keyed_df: DataFrame) -> DataFrame:
    """Project keyed locations to the dimension schema.

    `has_coordinates` refers to the coordinates after defaults are applied, so it is always true;
    dashboards that need real coordinates should check `latitude` for null.
    """
    unpaired_exprs = {
        unpaired_column: expr(f"if({HAS_LAT_LON}, NULL, nullif({axis}, 0))")
        for axis, unpaired_column in UNPAIRED_COORDINATES.items()
    }
    enriched_df = nullify_zero_coordinates(
        keyed_df.withColumns(unpaired_exprs)
    ).withColumns(place_attributes())
    return enriched_df.select(
        "location_key",
        *PLACE_COLUMNS,
        "location_category",
        *COORDINATE_COLUMNS,
        "beat_name",
        "district_name",
        "ward_name",
        lit(True).alias("has_coordinates"),
        *UNPAIRED_COORDINATES.values(),
    )


def from_location_dimension_rows(dimension_df: DataFrame) -> DataFrame:
    """Invert `to_location_dimension_rows`: return each key with its default-filled natural key."""
    lat_lon_exprs = {
        axis: coalesce(axis, unpaired_column)
        for axis, unpaired_column in UNPAIRED_COORDINATES.items()
    }
    return with_location_defaults(dimension_df.withColumns(lat_lon_exprs)).select(
        *LOCATION, "location_key"
    )


def location_dimension(staged_df: DataFrame) -> DataFrame:
    return to_location_dimension_rows(
        assign_location_keys(distinct_locations(staged_df))
    )


def compute_place_hashes(staged_df: DataFrame) -> DataFrame:
    """Compute a stable hash key and collision count per `PLACE_COLUMNS` tuple, preserving nulls."""
    places_df = staged_df.groupBy(*PLACE_COLUMNS).agg(count("*").alias("staged_rows"))
    hashed_df = places_df.select(
        surrogate_key(*PLACE_COLUMNS).alias("location_hash"), "*"
    )
    tuples_per_hash = count("*").over(Window.partitionBy("location_hash"))
    return hashed_df.withColumn("tuples_sharing_hash", tuples_per_hash)


@job
def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the location dimension of the current extract and read it back."""
    dimension_df = with_audit_timestamp(
        location_dimension(read_staged(spark, data_dir))
    )
    published_df = Warehouse.scratch(spark).publish(tables.DIM_LOCATION, dimension_df)
    return published_df.drop(CREATED_AT, *UNPAIRED_COORDINATES.values())


@job
def hash_location_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stable hash keys for the administrative locations in the current extract."""
    return compute_place_hashes(read_staged(spark, data_dir))
