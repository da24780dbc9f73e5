"""Global sorting and row numbering without shuffling all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    expr,
    monotonically_increasing_id,
    percentile_approx,
    spark_partition_id,
)

from blotter.storage.scratch import checkpoint

# monotonically_increasing_id() stores the row position in these low bits and the partition id above.
_POSITION_BITS = 33
_RANK_ERROR = 0.0001
_SOURCE_PARTITION = "_origin"


def sort_into_ranges(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort globally, breaking ties by input partition so duplicates can span range partitions."""
    return (
        df.withColumn(_SOURCE_PARTITION, spark_partition_id())
        .orderBy(*order, _SOURCE_PARTITION)
        .drop(_SOURCE_PARTITION)
    )


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str, start: int = 1
) -> DataFrame:
    """Add a consecutive bigint row number in the given order.

    Rows are sorted into range partitions and checkpointed, which pins each row's partition and
    position. Per-partition counts then give each partition's starting offset. The result stays
    sorted within and across partitions.
    """
    indexed_df = sort_into_ranges(df, order).withColumn(
        name, monotonically_increasing_id()
    )
    checkpointed_df = checkpoint(indexed_df)
    partition_id_expr = f"CAST(shiftright({name}, {_POSITION_BITS}) AS INT)"
    row_counts = dict(
        checkpointed_df.groupBy(expr(partition_id_expr)).count().collect()
    )
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=start
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id_expr}]"
    )
    return checkpointed_df.withColumn(
        name, expr(f"{offset_expr} + ({name} & {2**_POSITION_BITS - 1})")
    )


def top_n_rows(df: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` rows, ordered by all columns descending with nulls last.

    A sort with a limit sends `limit` rows from every input task to a single task. Instead, this
    prefilters on an approximate quantile of the first column, which must be an integer; predicate
    pushdown lets Parquet skip most excluded rows. The cutoff allows for the quantile's error, so
    the result is exact.
    """
    first_column = col(df.columns[0])
    non_null_count = df.where(first_column.isNotNull()).count()
    quantile = 1 - (limit + 1) / max(non_null_count, 1) - 2 * _RANK_ERROR
    if quantile > 0:
        [cutoff] = df.agg(
            percentile_approx(first_column, quantile, int(1 / _RANK_ERROR))
        ).first()
        df = df.where(first_column >= cutoff)
    ranked_df = with_row_number(
        df, [desc_nulls_last(name) for name in df.columns], "_no"
    )
    return ranked_df.where(col("_no") <= limit).drop("_no")
