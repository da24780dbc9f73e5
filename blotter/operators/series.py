"""Time series counts with missing periods filled in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit

from blotter.storage.scratch import materialize


def count_by_period_zero_filled(
    df: DataFrame, key_col: str, period_col: str, interval: str, count_col: str
) -> DataFrame:
    """Count rows per key and period, zero-filling gaps across the date range of the entire input.

    `period_col` is a date column and `interval` a SQL interval such as '1 MONTH'. Null keys form
    their own group.
    """
    counts = materialize(
        df.groupBy(key_col, period_col).agg(count("*").alias(count_col))
    )
    date_spine = counts.agg(
        expr(f"sequence(min({period_col}), max({period_col}), INTERVAL {interval})")
    ).scalar()
    zeros = (
        counts.select(key_col)
        .distinct()
        .select(key_col, explode(date_spine).alias(period_col), lit(0))
    )
    return (
        counts.union(zeros)
        .groupBy(key_col, period_col)
        .agg(F.sum(count_col).alias(count_col))
    )
