"""Limit the size of tasks that hold nearly all their rows in a hash table or sort buffer.

Spark sizes tasks by compressed bytes. A key that takes five bytes in a shuffle takes about ninety
in a hash table, so a default-sized task can need a gigabyte of memory.
"""

from __future__ import annotations

import math
import threading
from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from blotter.session import setting
from blotter.storage.scratch import materialize

TASK_BYTES_SETTING = "spark.blotter.taskBytes"
DEFAULT_TASK_BYTES = 2**23

# Tasks consume all of their shuffle input, whereas file scans benefit from column pruning.
_TASK_SIZE_MULTIPLIERS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1,
    "spark.sql.files.maxPartitionBytes": 4,
}
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)

_lock = threading.Lock()
_active_contexts: Counter[SparkSession] = Counter()
_changes: dict[SparkSession, ExitStack] = defaultdict(ExitStack)


def get_task_bytes(spark: SparkSession) -> int:
    """Return the target shuffle read size of a small task, in bytes."""
    return int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))


def materialize_with_small_row_groups(df: DataFrame) -> DataFrame:
    """Materialize `df` with small Parquet row groups so each file can be split across small tasks."""
    return materialize(
        df, **{"parquet.block.size": str(get_task_bytes(df.sparkSession))}
    )


@contextmanager
def small_tasks(spark: SparkSession, input_bytes: int) -> Iterator[None]:
    """Temporarily configure Spark to scale task count, rather than task size, with the input.

    Settings that already yield smaller tasks are preserved. Contexts may overlap, including across
    threads; the original session settings are restored when the last one exits.
    """
    try:
        with _lock:
            _active_contexts[spark] += 1
            overrides = _changes[spark]
            for key, value in _get_small_task_settings(spark, input_bytes):
                overrides.enter_context(setting(spark, key, str(value)))
        yield
    finally:
        with _lock:
            _active_contexts[spark] -= 1
            if not _active_contexts[spark]:
                del _active_contexts[spark]
                _changes.pop(spark).close()


def _get_small_task_settings(
    spark: SparkSession, input_bytes: int
) -> Iterator[tuple[str, int]]:
    task_bytes = get_task_bytes(spark)
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for key, multiplier in _TASK_SIZE_MULTIPLIERS.items():
        current_value = spark.conf.get(key, None)
        if (
            current_value is None
            or parse_bytes(current_value) > multiplier * task_bytes
        ):
            yield key, multiplier * task_bytes
    partitions = spark.conf.get(_INITIAL_PARTITIONS_SETTING, None) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    if (required_partitions := math.ceil(input_bytes / task_bytes)) > int(partitions):
        yield _INITIAL_PARTITIONS_SETTING, required_partitions
