"""Capture the changes that full refreshes overwrite, as extract diffs and case histories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from blotter import tables
from blotter.jobs import job
from blotter.models.staging import read_staged, read_staged_deliveries
from blotter.models.versions import CONTENT_COLUMNS, deduplicate_extract
from blotter.operators.joins import union_all
from blotter.operators.running import (
    OrderedGroups,
    running_max,
    running_min,
    running_sum,
)
from blotter.operators.versions import get_latest_records
from blotter.sources.inputs import PRIOR_EXTRACT
from blotter.storage.scratch import materialize
from blotter.storage.warehouse import Warehouse

CASE_STATE_COLUMNS = [
    "case_number",
    "primary_crime_type",
    "was_arrest_made",
    "is_domestic_violence",
]


def diff_extracts(prior_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return the ids that were added, removed or changed between two staged extracts.

    The latest versions are compared by value. A change is silent if `last_updated_at` is unchanged,
    so an incremental load based on that timestamp would miss it.
    """
    old_df, new_df = (
        deduplicate_extract(staged_df).select(
            "crime_id", struct(*CONTENT_COLUMNS).alias(side)
        )
        for staged_df, side in ((prior_df, "old"), (current_df, "new"))
    )
    diff_exprs = (
        f"if(old.{name} <=> new.{name}, NULL, '{name}')"
        for name in sorted(CONTENT_COLUMNS)
    )
    diff_df = old_df.join(new_df, "crime_id", "full").where("NOT old <=> new")
    in_both = "old IS NOT NULL AND new IS NOT NULL"
    return diff_df.selectExpr(
        "crime_id",
        f"if({in_both}, 'changed', if(old IS NULL, 'added', 'removed')) AS change_type",
        f"if({in_both}, concat_ws(',', {', '.join(diff_exprs)}), NULL) AS changed_columns",
        f"if({in_both}, old.last_updated_at <=> new.last_updated_at, NULL) AS silent_change",
    )


def build_case_history(source_dfs: Sequence[DataFrame]) -> DataFrame:
    """Build an SCD Type 2 history of `CASE_STATE_COLUMNS` for each id.

    The sources are staged extracts and deliveries, oldest first. Conflicts at the same timestamp
    resolve to the later source, then the later delivery, then the greatest state.
    """
    combined_df = union_all(
        df.withColumn("source_no", lit(source_no))
        for source_no, df in enumerate(source_dfs)
    )
    arrival_columns = [
        name for name in ("source_no", "load_seq") if name in combined_df.columns
    ]
    timestamped_df = combined_df.withColumnRenamed(
        "last_updated_at", "valid_from"
    ).dropna(subset="valid_from")
    states_df = get_latest_records(
        timestamped_df, ["crime_id", "valid_from"], arrival_columns + CASE_STATE_COLUMNS
    ).select("crime_id", "valid_from", struct(*CASE_STATE_COLUMNS).alias("state"))
    versions = (
        OrderedGroups.of(materialize(states_df), ["crime_id"], ["valid_from"])
        .before(previous=running_max(struct("valid_from", "state")))
        .where("NOT previous.state <=> state")
        .before(earlier_versions=running_sum(lit(1)))
        .after(valid_to=running_min("valid_from"))
    )
    return versions.rows().selectExpr(
        "crime_id",
        "CAST(coalesce(earlier_versions, 0) + 1 AS INT) AS version_no",
        "state.*",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


@job
def extract_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows and columns that changed between the prior and current extracts."""
    return diff_extracts(
        read_staged(spark, data_dir, PRIOR_EXTRACT), read_staged(spark, data_dir)
    )


@job
def case_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history of every case across both extracts and all deliveries."""
    source_dfs = [
        read_staged(spark, data_dir, PRIOR_EXTRACT),
        read_staged(spark, data_dir),
        read_staged_deliveries(spark, data_dir),
    ]
    return Warehouse.scratch(spark).publish(
        tables.CASE_HISTORY, build_case_history(source_dfs)
    )
