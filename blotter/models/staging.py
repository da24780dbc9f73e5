"""Staging: rename and cast raw incident columns, filter by year and add a data quality flag.

A raw row is *staged* if it has an id, a year of `FIRST_YEAR` or later, and a null or parseable
date. Other unparseable values become null, strings are unchanged, and duplicates are kept. A staged
row is *valid* if it has a date, a crime type and a location description.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from blotter import tables
from blotter.functions.parsing import (
    parse_validated_timestamp,
    parse_decimal,
    parse_timestamp,
    parse_rounded_int,
    is_number,
    is_time,
)
from blotter.jobs import job
from blotter.session import run_concurrently
from blotter.sources.inputs import (
    CURRENT_EXTRACT,
    DELIVERIES,
    get_input_path,
    read_input,
)
from blotter.sources.schemas import RAW_SCHEMA
from blotter.storage.warehouse import Warehouse

FIRST_YEAR = 2015

VALID = "VALID"
# The quality flag set when each raw column is null; the first match takes precedence.
MISSING_FLAGS = {
    "date_text": "MISSING_DATE",
    "primary_type": "MISSING_CRIME_TYPE",
    "location_description": "MISSING_LOCATION",
}
QUALITY_FLAGS = (VALID, *MISSING_FLAGS.values())

# Predicates on staged rows. The source uses 0 for an unknown coordinate.
IS_VALID = f"data_quality_flag = '{VALID}'"
HAS_LAT_LON = "latitude != 0 AND longitude != 0"
HAS_XY_COORDINATES = "x_coordinate != 0 AND y_coordinate != 0"

_FLAG_CASES = " ".join(
    f"WHEN {column} IS NULL THEN '{flag}'" for column, flag in MISSING_FLAGS.items()
)

# Maps each staged column to a SQL expression over the raw columns.
STAGED_COLUMNS = {
    "crime_id": "id",
    "case_number": "case_number",
    "incident_datetime": parse_validated_timestamp("date_text"),
    "incident_year": parse_rounded_int("year_text"),
    "incident_date": f"CAST({parse_validated_timestamp('date_text')} AS DATE)",
    "iucr_code": "iucr",
    "primary_crime_type": "primary_type",
    "crime_description": "description",
    "fbi_code": "fbi_code",
    "block_address": "block",
    "location_description": "location_description",
    "beat": "beat",
    "district": "district",
    "ward": parse_rounded_int("ward"),
    "community_area": "community_area",
    "x_coordinate": parse_decimal("x_coordinate"),
    "y_coordinate": parse_decimal("y_coordinate"),
    "latitude": parse_decimal("latitude"),
    "longitude": parse_decimal("longitude"),
    "was_arrest_made": "arrest",
    "is_domestic_violence": "domestic",
    "last_updated_at": parse_timestamp("updated_on"),
    "data_quality_flag": f"CASE {_FLAG_CASES} ELSE '{VALID}' END",
}

_TYPE_CHECKS = {
    "time": (is_time, ["date_text", "updated_on"]),
    "number": (
        is_number,
        ["year_text", "ward", "x_coordinate", "y_coordinate", "latitude", "longitude"],
    ),
}


class UnparseableValueError(ValueError):
    """Raised in strict mode when a raw value can't be parsed as its expected type."""


def build_staging_filter(first_year: int = FIRST_YEAR) -> str:
    """Return the SQL predicate that selects the raw rows to stage."""
    in_scope = f"id IS NOT NULL AND {STAGED_COLUMNS['incident_year']} >= {first_year:d}"
    return f"{in_scope} AND (date_text IS NULL OR {is_time('date_text')})"


def stage(
    raw_df: DataFrame, first_year: int = FIRST_YEAR, keep: Sequence[str] = ()
) -> DataFrame:
    """Stage a raw batch or streaming DataFrame, with the `keep` columns first in the output."""
    return raw_df.where(build_staging_filter(first_year)).selectExpr(
        *keep, *_build_select_exprs()
    )


def filter_valid(staged_df: DataFrame) -> DataFrame:
    return staged_df.where(IS_VALID)


def filter_unparseable_dates(raw_df: DataFrame) -> DataFrame:
    """Return raw rows with a non-null, unparseable date. These rows are never staged."""
    return raw_df.where(f"NOT {is_time('date_text')}")


def unreadable_values(raw_df: DataFrame) -> DataFrame:
    """Return one row per non-null, unparseable timestamp or number across all raw rows."""
    error_exprs = (
        f"if(NOT {is_parseable(column)}, struct('{column}' AS column_name,"
        f" '{expected_type}' AS expected_type, {column} AS raw_value), NULL)"
        for expected_type, (is_parseable, columns) in _TYPE_CHECKS.items()
        for column in columns
    )
    exploded_df = raw_df.selectExpr(
        "id", f"explode(array({', '.join(error_exprs)})) AS finding"
    )
    return exploded_df.where("finding IS NOT NULL").select("id", "finding.*")


def publish_staging(
    warehouse: Warehouse,
    first_year: int = FIRST_YEAR,
    strict: bool = False,
    tag: str | None = None,
) -> None:
    """Publish the staging view over the raw table. If `strict`, raise on any unparseable value."""
    if strict and (error := unreadable_values(warehouse.read(tables.RAW)).first()):
        raise UnparseableValueError(
            f"Row {error.id}: {error.column_name} {error.raw_value!r} is not a {error.expected_type}"
        )
    warehouse.publish_view(
        tables.STAGED,
        tables.RAW,
        _build_select_exprs(),
        build_staging_filter(first_year),
        tag,
    )


def quarantine_dates(warehouse: Warehouse, tag: str | None = None) -> None:
    """Publish raw rows with unparseable dates to a quarantine table for repair."""
    rejected_df = filter_unparseable_dates(warehouse.read(tables.RAW))
    warehouse.publish(tables.UNPARSEABLE_DATES, rejected_df, tag=tag)


def read_staged(
    spark: SparkSession, data_dir: str, extract: str = CURRENT_EXTRACT
) -> DataFrame:
    return stage(read_input(spark, data_dir, extract))


def read_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid(read_staged(spark, data_dir))


def read_staged_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage all deliveries, keeping `batch_no`, `load_seq` and `loaded_at`."""
    deliveries_df = read_input(spark, data_dir, DELIVERIES)
    return stage(deliveries_df, keep=["batch_no", "load_seq", "loaded_at"])


def register_extract_as_raw(
    warehouse: Warehouse, data_dir: str, extract: str = CURRENT_EXTRACT
) -> Warehouse:
    """Register an extract in `data_dir` as the warehouse's raw table without copying it."""
    warehouse.table(tables.RAW).link(get_input_path(data_dir, extract), RAW_SCHEMA)
    return warehouse


@job
def stage_incidents(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    strict: bool = False,
) -> DataFrame:
    """Publish and return the current extract's staging view, quarantining unparseable dates."""
    warehouse = register_extract_as_raw(Warehouse.scratch(spark), data_dir)
    run_concurrently(
        spark,
        lambda: publish_staging(warehouse, first_year, strict),
        lambda: quarantine_dates(warehouse),
    )
    return warehouse.read(tables.STAGED)


@job
def quarantine_unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return all unparseable values, so they are reported without failing a build."""
    errors_df = unreadable_values(read_input(spark, data_dir))
    return Warehouse.scratch(spark).publish(tables.UNPARSEABLE_VALUES, errors_df)


def _build_select_exprs() -> list[str]:
    return [f"{expr} AS {name}" for name, expr in STAGED_COLUMNS.items()]
