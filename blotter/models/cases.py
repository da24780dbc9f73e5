"""The case dimension: one row per distinct state of an incident's case."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from blotter import tables
from blotter.functions.keys import surrogate_key
from blotter.functions.labels import first_match
from blotter.jobs import job
from blotter.models.audit import CREATED_AT, with_audit_timestamp
from blotter.models.staging import IS_VALID, read_staged
from blotter.storage.warehouse import Warehouse

# Maps (is_domestic_violence, was_arrest_made) to a classification label.
CLASSIFICATIONS = {
    (True, True): "Domestic with Arrest",
    (False, True): "Non-Domestic with Arrest",
    (True, False): "Domestic without Arrest",
    (False, False): "Non-Domestic without Arrest",
}
DEFAULT_CLASSIFICATION = "Unknown"

_CASE_COLUMNS = ["crime_id", "case_number", "was_arrest_made", "is_domestic_violence"]


def case_classification() -> Column:
    """Classify a case by its domestic and arrest flags, using the default if either is null."""
    conditions = {
        label: f"is_domestic_violence = {domestic} AND was_arrest_made = {arrest}"
        for (domestic, arrest), label in CLASSIFICATIONS.items()
    }
    return first_match(conditions, DEFAULT_CLASSIFICATION)


def to_case_dimension_rows(staged: DataFrame, *extra_columns: str) -> DataFrame:
    """Map staged rows to the dimension schema. The surrogate key depends only on `crime_id`."""
    return staged.select(
        surrogate_key("crime_id").alias("case_key"),
        *_CASE_COLUMNS,
        case_classification().alias("case_classification"),
        "data_quality_flag",
        expr(IS_VALID).alias("is_high_quality"),
        *extra_columns,
    )


def case_dimension(staged: DataFrame) -> DataFrame:
    """Build the case dimension. An id with differing versions has multiple rows with one key."""
    return to_case_dimension_rows(
        staged.select(*_CASE_COLUMNS, "data_quality_flag").distinct()
    )


@job
def dim_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the case dimension for the current extract and read it back."""
    dimension = with_audit_timestamp(case_dimension(read_staged(spark, data_dir)))
    return Warehouse.scratch(spark).publish(tables.DIM_CASE, dimension).drop(CREATED_AT)
