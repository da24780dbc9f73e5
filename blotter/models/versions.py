"""Deduplicate staged rows to the latest version of each incident."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from blotter.models.staging import STAGED_COLUMNS
from blotter.operators.versions import get_latest_records

# Versions are ordered by update time, then by load sequence. Nulls rank lowest in both.
VERSION_COLUMNS = ["last_updated_at", "load_seq"]

# The staged incident attributes supplied by the source, in raw column order.
CONTENT_COLUMNS = [
    name
    for name in STAGED_COLUMNS
    if name not in ("crime_id", "incident_date", "data_quality_flag")
]


def deduplicate_extract(
    staged_df: DataFrame, up_to: str = "is_domestic_violence", tasks: int | None = None
) -> DataFrame:
    """Deduplicate a full extract by id, adding a null `load_seq` that ranks below any delivery.

    Extract rows are unordered, so ties on update time go to the greatest column values. Callers
    that only use `CONTENT_COLUMNS` through `up_to` avoid shuffling the later columns. If `tasks`
    is set, the result is partitioned by id into that many partitions.
    """
    tie_breakers = CONTENT_COLUMNS[: CONTENT_COLUMNS.index(up_to) + 1]
    latest_df = get_latest_records(
        staged_df, ["crime_id"], ["last_updated_at", *tie_breakers], tasks
    )
    return latest_df.withColumn("load_seq", lit(None).cast("bigint"))


def deduplicate_deliveries(staged_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest delivered record per id and `extra_keys`. Requires a `load_seq` column."""
    return get_latest_records(staged_df, ["crime_id", *extra_keys], VERSION_COLUMNS)
