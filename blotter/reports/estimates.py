"""Approximate aggregations using sketches. Each scans the input once and shuffles only sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from blotter.functions.times import seconds_between
from blotter.jobs import job
from blotter.models.staging import HAS_LAT_LON, read_valid

# 2**14 registers give a standard error of 0.8 percent.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Number of groups for partial aggregation of the top-k sketches before the final merge.
_MERGE_GROUPS = 256


def estimate_distinct_counts(valid_df: DataFrame) -> DataFrame:
    """Estimate distinct incidents, cases and coordinates per district and year.

    Rows with a null year are district subtotals across all years.
    """
    # Hash strings first, because the HLL sketch ignores empty strings.
    distinct_exprs = {
        "approx_incidents": "crime_id",
        "approx_cases": "nvl2(case_number, xxhash64(case_number), NULL)",
        "approx_points": f"if({HAS_LAT_LON}, xxhash64(latitude, longitude), NULL)",
    }
    group_cols = ("district", "incident_year")
    values_df = valid_df.selectExpr(
        *group_cols, *(f"{expr} AS {name}" for name, expr in distinct_exprs.items())
    )
    sketches_df = values_df.groupBy(*group_cols).agg(
        count("*").alias("valid_rows"),
        *(hll_sketch_agg(name, _HLL_BITS).alias(name) for name in distinct_exprs),
    )
    return sketches_df.groupingSets([group_cols, group_cols[:1]], *group_cols).agg(
        F.sum("valid_rows").alias("valid_rows"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in distinct_exprs
        ),
    )


def estimate_update_lag_quantiles(valid_df: DataFrame) -> DataFrame:
    """Estimate quantiles of the lag in seconds from incident to last update, per crime type."""
    lag = seconds_between("incident_datetime", "last_updated_at")
    grouped = valid_df.select("primary_crime_type", lag.alias("lag")).groupBy(
        "primary_crime_type"
    )
    lag_stats_df = grouped.agg(
        count("lag").alias("incidents"),
        F.min("lag").alias("min_seconds"),
        percentile_approx("lag", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
        F.max("lag").alias("max_seconds"),
    )
    return lag_stats_df.where("incidents > 0").selectExpr(
        "primary_crime_type",
        "incidents",
        "min_seconds",
        "quantiles[0] AS p50_seconds",
        "quantiles[1] AS p90_seconds",
        "quantiles[2] AS p99_seconds",
        "max_seconds",
    )


def find_frequent_points(valid_df: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find frequent coordinates (heavy hitters) using an approximate top-k sketch.

    Returns every point with at least `min_share` of the geocoded rows, and none with less than
    half that share. The count error is at most 3.5 / `max_tracked` of the rows, which is under a
    quarter of `min_share`, so a threshold of 0.75 * `min_share` separates the two sets.
    """
    max_tracked = math.ceil(16 / min_share)
    points_df = valid_df.selectExpr(
        f"pmod(spark_partition_id(), {_MERGE_GROUPS}) AS merge_group",
        f"if({HAS_LAT_LON}, concat_ws(' ', latitude, longitude), NULL) AS point",
    )
    sketches_df = (
        points_df.where("point IS NOT NULL")
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(point, {max_tracked}) AS sketch"),
            count("*").alias("rows"),
        )
    )
    # Group by a constant: a global aggregate would also merge empty partitions and fail on them.
    merged_df = sketches_df.groupBy(lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        F.sum("rows").alias("located_rows"),
    )
    top_points_df = merged_df.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)}))",
        "located_rows",
    )
    return top_points_df.where(
        col("count") >= 0.75 * min_share * col("located_rows")
    ).selectExpr(
        "CAST(split_part(item, ' ', 1) AS DECIMAL(18,9)) AS latitude",
        "CAST(split_part(item, ' ', 2) AS DECIMAL(18,9)) AS longitude",
        "count AS approx_incidents",
        "located_rows",
    )


@job
def approx_distinct_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts per district and year in the current extract."""
    return estimate_distinct_counts(read_valid(spark, data_dir))


@job
def approx_update_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the lag from incident to last update in the current extract."""
    return estimate_update_lag_quantiles(read_valid(spark, data_dir))


@job
def approx_frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent coordinates in the current extract, such as hubs and default geocodes."""
    return find_frequent_points(read_valid(spark, data_dir))
