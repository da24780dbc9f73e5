"""Select the top rows or the most frequent value per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, desc, isnotnull, isnull, row_number

from blotter.operators.skew import SALT_BUCKETS_COLUMN, HotKeys


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_column`.

    For limits up to 1,000 Spark also applies the limit before the shuffle (WindowGroupLimit), so a
    hot key shuffles at most `limit` rows from each input task.
    """
    ranked_df = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.where(f"{rank_column} <= {limit}")


def first_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    tasks: int | None = None,
) -> DataFrame:
    """Return the first row of each group, with all its columns.

    Set `tasks` when most groups have a single row; the result is then partitioned by key into that
    many partitions. Only hot keys are deduplicated before that shuffle, so no task sorts a whole
    input split. Detecting hot keys takes an extra scan of the key columns.
    """
    if tasks:
        if hot_keys := HotKeys(df, keys):
            marked_df = hot_keys.mark(df)
            deduplicated_hot_df = first_per_group(
                marked_df.where(isnotnull(SALT_BUCKETS_COLUMN)), keys, order
            )
            df = (
                marked_df.where(isnull(SALT_BUCKETS_COLUMN))
                .unionByName(deduplicated_hot_df)
                .drop(SALT_BUCKETS_COLUMN)
            )
        df = df.repartition(tasks, *keys)
    return top_per_group(df, keys, order, 1, "_rank").drop("_rank")


def order_by_frequency(value_column: str, count_column: str) -> list[Column]:
    """Return sort expressions for count descending, then value ascending with nulls last."""
    return [desc(count_column), asc_nulls_last(value_column)]


def mode_per_group(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return each group's mode, counting null as a value. Ties follow `order_by_frequency`."""
    counts_df = df.groupBy(*keys, value_column).count()
    return first_per_group(
        counts_df, keys, order_by_frequency(value_column, "count")
    ).drop("count")
