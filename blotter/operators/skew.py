"""Detect hot keys, which have too many rows for a single task."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, from_json, lit, xxhash64

HOT_KEY_THRESHOLD_SETTING = "spark.blotter.hotKeyRows"
DEFAULT_HOT_KEY_THRESHOLD = 50_000
MAX_HOT_KEYS = 50_000
MAX_SALT_BUCKETS = 50_000

SALT_BUCKETS_COLUMN = "_pieces"

# Expected sample count and number of salt buckets for a key at the hot key threshold.
_SAMPLES_AT_THRESHOLD = 100
_SALT_BUCKETS_AT_THRESHOLD = 10


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is split across tasks."""
    return int(
        spark.conf.get(HOT_KEY_THRESHOLD_SETTING, str(DEFAULT_HOT_KEY_THRESHOLD))
    )


class HotKeys:
    """The keys of a frame with more rows than the setting `spark.blotter.hotKeyRows` allows.

    Key sizes are estimated from a sample, as Spark estimates the bounds of a range partitioning:
    the list decides how rows are spread over tasks and never what a result is. Only the 8-byte
    hashes of the `MAX_HOT_KEYS` largest keys are kept, which bounds what is collected and
    broadcast; any other key holds too small a share of the rows to matter.

    Where the sizes are known, give one row per key and name their column as `counted_in`.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], counted_in: str | None = None
    ) -> None:
        threshold = get_hot_key_threshold(df.sparkSession)
        sample_threshold = min(threshold, _SAMPLES_AT_THRESHOLD)
        self._hash = xxhash64(*keys)
        if counted_in:
            counts = df.select(
                self._hash,
                (df[counted_in] * sample_threshold / threshold).alias("count"),
            )
        else:
            counts = (
                df.sample(sample_threshold / threshold, seed=0)
                .groupBy(self._hash)
                .count()
            )
        top_keys = (
            counts.where(f"count > {sample_threshold}")
            .orderBy(desc("count"))
            .limit(MAX_HOT_KEYS)
        )
        self._pieces = [
            (
                key_hash,
                min(
                    math.ceil(
                        _SALT_BUCKETS_AT_THRESHOLD * sample_count / sample_threshold
                    ),
                    MAX_SALT_BUCKETS,
                ),
            )
            for key_hash, sample_count in top_keys.collect()
        ]

    def __bool__(self) -> bool:
        return bool(self._pieces)

    def mark(self, df: DataFrame) -> DataFrame:
        """Add `SALT_BUCKETS_COLUMN`: the key's number of salt buckets, or null if it isn't hot."""
        bucket_counts = from_json(lit(json.dumps(self._pieces)), "array<array<bigint>>")
        hot_keys_df = df.sparkSession.tvf.explode(bucket_counts).selectExpr(
            "col[0] AS _hot_hash", f"CAST(col[1] AS INT) AS {SALT_BUCKETS_COLUMN}"
        )
        flagged = df.join(
            broadcast(hot_keys_df), self._hash == col("_hot_hash"), "left"
        )
        return flagged.drop("_hot_hash")
