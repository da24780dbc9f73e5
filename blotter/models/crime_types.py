"""The crime type dimension: one row per offense (IUCR code, primary type and description)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from blotter import tables
from blotter.functions.keys import surrogate_key
from blotter.functions.labels import label_by_value
from blotter.jobs import job
from blotter.models.audit import CREATED_AT, with_audit_timestamp
from blotter.models.staging import IS_VALID, read_staged
from blotter.operators.grouping import mode_per_group
from blotter.operators.joins import union_all
from blotter.storage.warehouse import Warehouse

OFFENSE_COLUMNS = ["iucr_code", "primary_crime_type", "crime_description"]
HAS_OFFENSE = " AND ".join(f"{column} IS NOT NULL" for column in OFFENSE_COLUMNS)

# Crime types by category and by severity. Values must match exactly.
VIOLENT = "Violent Crime"
CATEGORIES = {
    VIOLENT: ("HOMICIDE", "ASSAULT", "BATTERY", "CRIMINAL SEXUAL ASSAULT"),
    "Property Crime": ("BURGLARY", "THEFT", "MOTOR VEHICLE THEFT", "ROBBERY"),
    "Drug Related": ("NARCOTICS", "OTHER NARCOTIC VIOLATION"),
    "Public Order": ("PUBLIC PEACE VIOLATION", "DISORDERLY CONDUCT"),
}
DEFAULT_CATEGORY = "Other"
SEVERITIES = {
    "High Severity": ("HOMICIDE", "CRIMINAL SEXUAL ASSAULT"),
    "Medium Severity": ("ASSAULT", "BATTERY", "ROBBERY", "BURGLARY"),
}
DEFAULT_SEVERITY = "Low Severity"

UNKNOWN_MEMBER = {
    "crime_type_key": "-1",
    "crime_category": "Unknown",
    "severity_level": "Unknown",
}


def crime_category(column: str = "primary_crime_type") -> Column:
    return label_by_value(column, CATEGORIES, DEFAULT_CATEGORY)


def severity_level(column: str = "primary_crime_type") -> Column:
    return label_by_value(column, SEVERITIES, DEFAULT_SEVERITY)


def offense_attributes() -> dict[str, Column]:
    """Return the dimension attributes for a row's offense, all null if it is incomplete."""
    attributes = {
        "crime_type_key": surrogate_key(*OFFENSE_COLUMNS),
        "primary_crime_type": col("primary_crime_type"),
        "crime_category": crime_category(),
        "severity_level": severity_level(),
    }
    return {name: when(expr(HAS_OFFENSE), value) for name, value in attributes.items()}


def crime_type_dimension(staged: DataFrame) -> DataFrame:
    """Return each complete offense with its surrogate key, labels and most frequent FBI code."""
    offenses = mode_per_group(staged.where(HAS_OFFENSE), OFFENSE_COLUMNS, "fbi_code")
    return offenses.withColumns(offense_attributes()).select(
        "crime_type_key",
        "iucr_code",
        "fbi_code",
        "primary_crime_type",
        "crime_description",
        "crime_category",
        "severity_level",
    )


def offenses_with_unknown_member(staged: DataFrame) -> DataFrame:
    """Return the offenses plus an 'Unknown' member, with counts summing to the valid row count."""
    incidents = staged.selectExpr(
        *(
            f"if({HAS_OFFENSE}, {column}, NULL) AS {column}"
            for column in OFFENSE_COLUMNS
        ),
        f"CAST({IS_VALID} AS INT) AS incidents",
    )
    unknown_member = staged.sparkSession.sql("SELECT 0 AS incidents")
    grouped = union_all([incidents, unknown_member]).groupBy(*OFFENSE_COLUMNS)
    return (
        grouped.agg(F.sum("incidents").alias("incidents"))
        .withColumns(offense_attributes())
        .fillna(UNKNOWN_MEMBER)
        .select(
            "crime_type_key",
            *OFFENSE_COLUMNS,
            "crime_category",
            "severity_level",
            "incidents",
        )
    )


@job
def dim_crime_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the crime type dimension for the current extract and read it back."""
    dimension = with_audit_timestamp(crime_type_dimension(read_staged(spark, data_dir)))
    return (
        Warehouse.scratch(spark)
        .publish(tables.DIM_CRIME_TYPE, dimension)
        .drop(CREATED_AT)
    )


@job
def crime_type_unknown_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crime types plus an 'Unknown' member, so reports by type drop no incidents."""
    return offenses_with_unknown_member(read_staged(spark, data_dir))
