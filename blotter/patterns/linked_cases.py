"""Group incidents linked by shared or renumbered case numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from blotter.jobs import job
from blotter.models.staging import read_staged, read_staged_deliveries
from blotter.operators.components import with_component_totals
from blotter.operators.joins import lookup_join, union_all, materialize_for_size_stats
from blotter.storage.scratch import materialize


def group_linked_cases(staged_df: DataFrame) -> DataFrame:
    """Return each crime ID with its group's ID (the minimum crime ID), incident count and case count.

    Each ID is linked to the minimum ID of its case rather than pairwise, so a case of any size adds
    one edge per ID. The minimum ID also represents the case when counting cases per group.
    """
    id_case_pairs = staged_df.selectExpr(
        "crime_id", "nullif(case_number, '') AS case_number"
    )
    id_case_pairs = materialize(id_case_pairs.distinct())
    non_null_pairs = id_case_pairs.where("case_number IS NOT NULL")
    cases = non_null_pairs.groupBy("case_number").agg(
        F.min("crime_id").alias("first_id"), count("*").alias("ids")
    )
    shared_cases = materialize_for_size_stats(cases.where("ids > 1"))
    edges = lookup_join(
        non_null_pairs, shared_cases, ["case_number"], "inner", spread_by=["crime_id"]
    )

    ids = id_case_pairs.selectExpr("crime_id AS node", "0 AS cases")
    first_ids = cases.selectExpr("first_id AS node", "1 AS cases")
    nodes = ids.union(first_ids).groupBy("node").agg(F.sum("cases").alias("cases"))
    aggregates = {
        "group_id": F.min("node"),
        "group_incidents": count("*"),
        "group_case_numbers": F.sum("cases"),
    }
    grouped = with_component_totals(
        nodes, edges.select("crime_id", "first_id").distinct(), aggregates
    )
    return grouped.select(col("node").alias("crime_id"), *aggregates)


@job
def linked_case_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group linked cases across all record versions in the current extract and the deliveries."""
    versions = union_all(
        [read_staged(spark, data_dir), read_staged_deliveries(spark, data_dir)]
    )
    return group_linked_cases(versions)
