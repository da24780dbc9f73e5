"""Delivery metrics: merge counts, restated monthly totals and reporting delays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, expr, struct

from blotter.jobs import job
from blotter.models.staging import (
    IS_VALID,
    filter_valid,
    read_staged,
    read_staged_deliveries,
)
from blotter.models.versions import (
    VERSION_COLUMNS,
    deduplicate_extract,
    deduplicate_deliveries,
)
from blotter.operators.grouping import first_per_group
from blotter.operators.joins import union_all
from blotter.sources.inputs import DELIVERIES, read_input


def replay_merges(
    baseline_df: DataFrame,
    staged_deliveries_df: DataFrame,
    payload_columns: Sequence[str] = (),
) -> DataFrame:
    """Replay all batch merges in one pass, starting from one `baseline_df` row per id.

    Returns one row per id and `batch_no` (null for the baseline) with the incoming version
    (`offered`), the existing version (`held`) and whether the incoming one is applied (`wins`).
    Each window partition has at most one row per batch.
    """
    versions_df = union_all(
        [baseline_df, deduplicate_deliveries(staged_deliveries_df, "batch_no")]
    ).select(
        "crime_id",
        "batch_no",
        struct(*VERSION_COLUMNS, *payload_columns).alias("offered"),
    )
    batch_window = Window.partitionBy("crime_id").orderBy(asc_nulls_first("batch_no"))
    existing_version = F.max("offered").over(
        batch_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return versions_df.withColumn("held", existing_version).withColumn(
        "wins", expr("held IS NULL OR offered > held")
    )


def compute_merge_counts(
    staged_df: DataFrame, raw_deliveries_df: DataFrame, staged_deliveries_df: DataFrame
) -> DataFrame:
    """Count each batch's rows, its inserted, updated and ignored ids, and the resulting table size.

    `staged_deliveries_df` holds the staged rows of `raw_deliveries_df`.
    """
    baseline_df = staged_df.groupBy("crime_id").agg(
        F.max("last_updated_at").alias("last_updated_at")
    )
    action_expr = "CASE WHEN held IS NULL THEN 'inserted' WHEN wins THEN 'updated' ELSE 'ignored' END"
    metrics_df = union_all(
        [
            raw_deliveries_df.selectExpr("batch_no", "'delivered_rows' AS tally"),
            staged_deliveries_df.selectExpr("batch_no", "'staged_rows' AS tally"),
            replay_merges(baseline_df, staged_deliveries_df).selectExpr(
                "batch_no", f"{action_expr} AS tally"
            ),
        ]
    )
    metric_names = ("delivered_rows", "staged_rows", "inserted", "updated", "ignored")
    batch_counts_df = metrics_df.groupBy("batch_no").agg(
        *(expr(f"count_if(tally = '{name}') AS {name}") for name in metric_names)
    )
    # An unpartitioned window is safe here because there is only one row per batch.
    table_rows = F.sum("inserted").over(Window.orderBy(asc_nulls_first("batch_no")))
    return batch_counts_df.withColumn("table_rows", table_rows).where(
        "batch_no IS NOT NULL"
    )


def compute_restatements(
    staged_df: DataFrame, staged_deliveries_df: DataFrame
) -> DataFrame:
    """Return each month's valid incident count before and after every batch that changes it."""
    month = expr(f"if({IS_VALID}, trunc(incident_date, 'month'), NULL)")
    baseline_df = deduplicate_extract(
        staged_df, up_to="location_description"
    ).withColumn("month", month)
    applied_df = replay_merges(
        baseline_df, staged_deliveries_df.withColumn("month", month), ["month"]
    ).where("wins")
    deltas_df = applied_df.selectExpr(
        "batch_no",
        "stack(2, offered.month, 1, held.month, -1) AS (month_start, change)",
    )
    net_changes_df = (
        deltas_df.where("month_start IS NOT NULL")
        .groupBy("batch_no", "month_start")
        .agg(F.sum("change").alias("change"))
    )
    batch_window = Window.partitionBy("month_start").orderBy(
        asc_nulls_first("batch_no")
    )
    running_totals_df = net_changes_df.withColumn(
        "count_after", F.sum("change").over(batch_window)
    )
    return running_totals_df.where("batch_no IS NOT NULL AND change != 0").selectExpr(
        "batch_no", "month_start", "count_after - change AS count_before", "count_after"
    )


def compute_reporting_delays(
    extract_df: DataFrame,
    staged_deliveries_df: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute exact percentiles of the days until a new incident's first delivery, by crime type.

    Percentiles come from a histogram of whole days, which avoids sorting each type's incidents.
    """
    first_deliveries_df = first_per_group(
        filter_valid(staged_deliveries_df), ["crime_id"], ["load_seq"]
    )
    new_incidents_df = first_deliveries_df.join(
        extract_df.selectExpr("id AS crime_id").distinct(), "crime_id", "left_anti"
    )
    delay_days = expr("datediff(CAST(loaded_at AS DATE), incident_date) AS days")
    type_window = Window.partitionBy("primary_crime_type")
    histogram_df = (
        new_incidents_df.groupBy("primary_crime_type", delay_days)
        .count()
        .withColumn("so_far", F.sum("count").over(type_window.orderBy("days")))
        .withColumn("incidents", F.sum("count").over(type_window))
    )
    percentile_exprs = (
        f"min(days) FILTER (WHERE 100 * so_far >= {percentile:d} * incidents) AS p{percentile}_days"
        for percentile in percentiles
    )
    return histogram_df.groupBy("primary_crime_type", "incidents").agg(
        *map(expr, percentile_exprs), F.max("days").alias("max_days")
    )


@job
def merge_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incidents that each delivery inserted, updated or left unchanged."""
    raw_deliveries_df = read_input(spark, data_dir, DELIVERIES)
    staged_deliveries_df = read_staged_deliveries(spark, data_dir)
    return compute_merge_counts(
        read_staged(spark, data_dir), raw_deliveries_df, staged_deliveries_df
    )


@job
def restated_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each delivery's late-arriving records and corrections changed the monthly totals."""
    return compute_restatements(
        read_staged(spark, data_dir), read_staged_deliveries(spark, data_dir)
    )


@job
def reporting_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reporting delay percentiles, in days, for incidents not in the current extract."""
    return compute_reporting_delays(
        read_input(spark, data_dir), read_staged_deliveries(spark, data_dir)
    )
