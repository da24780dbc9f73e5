"""Detect conflicting values and duplicate reports of the same event."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, row_number

from blotter.functions.measures import share
from blotter.jobs import job
from blotter.models.crime_types import HAS_OFFENSE, OFFENSE_COLUMNS
from blotter.models.staging import read_staged, read_valid
from blotter.operators.grouping import order_by_frequency
from blotter.operators.joins import lookup_join, materialize_for_size_stats

EVENT_KEY = ["block_address", "iucr_code", "incident_datetime"]


def find_conflicting_values(
    staged_df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """For keys with multiple values of `column`, return each value with its `share` and `rank`."""
    counts_df = staged_df.groupBy(*keys, column).agg(count("*").alias("staged_rows"))
    window = Window.partitionBy(*keys)
    ranked_df = counts_df.withColumns(
        {
            "share": share("staged_rows", *keys),
            "rank": row_number().over(
                window.orderBy(*order_by_frequency(column, "staged_rows"))
            ),
            "rivals": count("*").over(window),
        }
    )
    return ranked_df.where("rivals > 1").drop("rivals")


def find_duplicate_events(valid_df: DataFrame) -> DataFrame:
    """Return events, keyed by block, offense code and time, that were reported under multiple ids.

    Duplicates are rare, so a cheap min/max aggregation finds them first and the expensive distinct
    counts run only on their rows.
    """
    reports_df = valid_df.select(*EVENT_KEY, "crime_id", "case_number").where(
        "block_address IS NOT NULL AND iucr_code IS NOT NULL"
    )
    events_df = reports_df.groupBy(*EVENT_KEY).agg(
        expr("min(crime_id) < max(crime_id) AS has_several")
    )
    duplicate_keys_df = materialize_for_size_stats(
        events_df.where("has_several").select(*EVENT_KEY)
    )
    duplicates_df = lookup_join(
        reports_df, duplicate_keys_df, EVENT_KEY, "inner", spread_by=["crime_id"]
    )
    return duplicates_df.groupBy(*EVENT_KEY).agg(
        count_distinct("crime_id").alias("incidents"),
        F.min("crime_id").alias("first_crime_id"),
        count_distinct("case_number").alias("case_numbers"),
    )


@job
def fbi_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offenses with multiple FBI codes. The dimension uses the top-ranked code."""
    offenses_df = read_staged(spark, data_dir).where(HAS_OFFENSE)
    return find_conflicting_values(
        offenses_df, OFFENSE_COLUMNS, "fbi_code"
    ).withColumnRenamed("rank", "code_rank")


@job
def beat_district_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return beats that map to multiple districts, which breaks the reporting hierarchy."""
    staged_df = read_staged(spark, data_dir).dropna(subset=["beat", "district"])
    conflicts_df = find_conflicting_values(staged_df, ["beat"], "district")
    return conflicts_df.withColumn("is_main", col("rank") == 1).drop("rank")


@job
def duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events reported under multiple ids.

    A single case number suggests multiple victims; more than one suggests a duplicate report.
    """
    return find_duplicate_events(read_valid(spark, data_dir))
