"""Rates and shares for tables that are already aggregated."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is 0."""
    return try_divide(numerator, denominator).cast("double")


def change_rate(current: str, previous: str) -> Column:
    """Return the relative change from `previous` to `current`, or null if `previous` is 0."""
    return safe_divide(col(current) - col(previous), previous)


def share(measure: str, *partition_columns: str) -> Column:
    """Return each row's share of the measure's total within its window partition.

    Each partition is processed by a single task, so use this on aggregates, not on incident rows.
    """
    return safe_divide(
        measure, F.sum(measure).over(Window.partitionBy(*partition_columns))
    )
