"""Skew-aware joins between a large DataFrame and a lookup table of any size."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from blotter.operators.skew import SALT_BUCKETS_COLUMN, HotKeys, get_hot_key_threshold
from blotter.storage.scratch import materialize

_UNKNOWN_SIZE = 2**63 - 1
_HASH = "_key_hash"
_SALT = "_salt"
_TILE_COLUMNS = ("_row_band", "_match_band")


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, which is based on input file sizes and ignores filters."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_input_file_bytes(df: DataFrame) -> int:
    """Return the total input file size. Unlike `estimate_size_bytes`, joins don't inflate it."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sources = (leaves.apply(i) for i in range(leaves.size()))
    sizes = (
        source.stats().sizeInBytes()
        for source in sources
        if source.nodeName() == "LogicalRelation"
    )
    return sum(size for size in map(int, sizes) if size < _UNKNOWN_SIZE)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the frame's `estimated_bytes` are within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def materialize_for_size_stats(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame derived from large input, so join planning uses its actual size."""
    return df if fits_broadcast(df) else materialize(df)


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[str] = (),
    skewed_like: DataFrame | None = None,
    counted_in: str | None = None,
) -> DataFrame:
    """Left or inner join on keys with matching names and types, handling hot keys in `rows`.

    A small enough lookup is left for Spark to broadcast. Otherwise both sides are shuffled and
    each hot key is salted: its rows are spread over several tasks, and its lookup rows are
    replicated to each. The salt is a hash of the input partition id and the `spread_by` columns,
    so it splits even identical rows and is deterministic across task retries.

    Detecting hot keys takes a scan of `rows`. If that is expensive to compute, pass an upstream
    DataFrame with the same keys as `skewed_like`. The scan is skipped if the lookup contains every
    duplicated key, with its row count in the `counted_in` column.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"A lookup is a left or an inner join, not {how!r}")
    # Equal values of different types hash differently, so their salts would not match.
    row_types = dict(rows.dtypes)
    lookup_types = dict(lookup_df.dtypes)
    if mismatched_keys := [key for key in keys if row_types[key] != lookup_types[key]]:
        raise TypeError(f"The keys {mismatched_keys} have another type in the lookup")
    if fits_broadcast(lookup_df):
        return rows.join(lookup_df, list(keys), how)
    if counted_in:
        hot_keys = HotKeys(lookup_df, keys, counted_in)
    else:
        hot_keys = HotKeys(rows if skewed_like is None else skewed_like, keys)
    if not hot_keys:
        return rows.join(lookup_df, list(keys), how)

    num_buckets = coalesce(SALT_BUCKETS_COLUMN, lit(1))
    salt = pmod(xxhash64(spark_partition_id(), *spread_by), num_buckets).cast("int")
    all_salts = explode(sequence(lit(0), num_buckets - 1))
    salted_df = hot_keys.mark(rows).withColumn(_SALT, salt).drop(SALT_BUCKETS_COLUMN)
    replicated_df = (
        hot_keys.mark(lookup_df).withColumn(_SALT, all_salts).drop(SALT_BUCKETS_COLUMN)
    )
    return salted_df.join(replicated_df, [*keys, _SALT], how).drop(_SALT)


def fanout_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    skewed_like: DataFrame,
) -> DataFrame:
    """Run a left `lookup_join` against distinct lookup rows, many of which may share a join key.

    Each key outputs its row count times its match count, which can overload a task even if neither
    side is large. Such keys are salted on both sides into tiles of about `get_hot_key_threshold`
    output rows, whether or not the lookup is broadcast. Row counts come from `skewed_like`.
    """
    join_lookup = partial(
        lookup_join, keys=keys, spread_by=spread_by, skewed_like=skewed_like
    )
    sides = [
        side.select(*keys, xxhash64(*keys).alias(_HASH))
        for side in (skewed_like, lookup_df)
    ]
    candidates_df = materialize(_find_fanout_keys(*sides, [_HASH]).select(_HASH))
    if candidates_df.isEmpty():
        return join_lookup(rows, lookup_df)

    # Hashes can collide, so recount the candidates by their actual key values.
    if fits_broadcast(candidates_df):
        sides = [side.join(candidates_df, _HASH, "semi") for side in sides]
    band_counts_df = materialize(_find_fanout_keys(*sides, keys))
    marked_df = join_lookup(rows, band_counts_df)
    low_fanout_df = marked_df.where("_row_bands IS NULL").select(*rows.columns)

    def salt_and_replicate(
        side: DataFrame,
        band_column: str,
        other_band_column: str,
        salt_columns: Sequence[str],
    ) -> DataFrame:
        band = pmod(xxhash64(spark_partition_id(), *salt_columns), f"{band_column}s")
        all_bands = explode(sequence(lit(0), col(f"{other_band_column}s") - 1))
        tiled_df = side.withColumn(band_column, band).withColumn(
            other_band_column, all_bands
        )
        # Set the partition count explicitly, or AQE would coalesce tiles by their small input size.
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return tiled_df.drop(f"{band_column}s", f"{other_band_column}s").repartition(
            num_partitions, *keys, *_TILE_COLUMNS
        )

    high_fanout_df = salt_and_replicate(
        marked_df.where("_row_bands IS NOT NULL"), *_TILE_COLUMNS, spread_by
    )
    matches_df = lookup_join(
        lookup_df, band_counts_df, keys, "inner", spread_by=lookup_df.columns
    )
    joined_df = high_fanout_df.join(
        salt_and_replicate(matches_df, *reversed(_TILE_COLUMNS), lookup_df.columns),
        [*keys, *_TILE_COLUMNS],
    )
    return join_lookup(low_fanout_df, lookup_df).unionByName(
        joined_df.drop(*_TILE_COLUMNS)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _find_fanout_keys(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return keys whose join adds more than `get_hot_key_threshold` rows, with band counts per side."""
    threshold = get_hot_key_threshold(rows.sparkSession)
    combined_df = rows.selectExpr(*keys, "true AS _is_row").union(
        lookup_df.selectExpr(*keys, "false")
    )
    grouped = combined_df.dropna(subset=list(keys)).groupBy(*keys)
    return (
        grouped.agg(
            expr("count_if(_is_row) * 1D _rows"), expr("count_if(!_is_row) _matches")
        )
        .where(f"_rows * (_matches - 1) > {threshold}")
        .withColumn("_match_bands", expr(f"ceil(_matches / {math.isqrt(threshold)})"))
        .withColumn(
            "_row_bands", expr(f"ceil(_rows * _matches / _match_bands / {threshold})")
        )
        .drop("_rows", "_matches")
    )
