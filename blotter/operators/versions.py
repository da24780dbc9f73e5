"""Deduplicate versioned records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last

from blotter.operators.grouping import first_per_group

DELETED_COLUMN = "is_deleted"


def get_latest_records(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    num_tasks: int | None = None,
) -> DataFrame:
    """Return the latest record per key by `order_by`, ranking nulls oldest; see `first_per_group`."""
    return first_per_group(
        df, keys, [desc_nulls_last(name) for name in order_by], num_tasks
    )


def drop_tombstones(df: DataFrame) -> DataFrame:
    """Filter out tombstone records and drop the deletion flag column, if present."""
    return (
        df.where(f"NOT {DELETED_COLUMN}").drop(DELETED_COLUMN)
        if DELETED_COLUMN in df.columns
        else df
    )
