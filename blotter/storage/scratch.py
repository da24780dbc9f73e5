"""Intermediate results on shared storage, where they outlive a lost executor."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from blotter.storage.folder import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_run_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()
_temp_folder: ContextVar[str | None] = ContextVar("passing_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`), optional only in local mode."""
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if checkpoint_dir:
        return checkpoint_dir
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        return Path(tempfile.gettempdir()).as_uri()
    checkpoint_dir = sc.getCheckpointDir()
    if not checkpoint_dir:
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch folder on shared storage."""
    return f"{_get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def passing_steps(spark: SparkSession) -> Iterator[None]:
    """Clean up on exit the results that `materialize` writes inside the `with` block.

    Otherwise they are retained until the application ends, which can be months for a stream.
    """
    with Folder(spark, _get_run_folder(spark)).passing_folder("steps") as folder:
        token = _temp_folder.set(folder)
        try:
            yield
        finally:
            _temp_folder.reset(token)


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Write a DataFrame to Parquet with the given writer options and read it back for reuse.

    Downstream queries get column pruning and accurate size statistics for join planning.
    """
    return _write_and_reload(df, _new_step_path(df.sparkSession), **options)


def materialize_and_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute`, then clean up its intermediate results."""
    path = _new_step_path(spark)
    with passing_steps(spark):
        return _write_and_reload(compute(), path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, preserving its partitioning and row order within partitions."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(new_scratch_path(df.sparkSession, "checkpoints"))
    return df.checkpoint()


def _new_step_path(spark: SparkSession) -> str:
    return f"{_temp_folder.get() or _get_run_folder(spark)}/step-{uuid.uuid4().hex}"


def _write_and_reload(df: DataFrame, path: str, **options: str) -> DataFrame:
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_run_folder(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_dir(spark)
    run_key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _lock:
        if run_key not in _run_folders:
            _run_folders[run_key] = Folder(
                spark, checkpoint_dir
            ).create_temporary_folder("blotter")
    return _run_folders[run_key]
