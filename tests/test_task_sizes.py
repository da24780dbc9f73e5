"""Tests of keys take more tasks for more rows, not larger ones. All incidents are made up."""

from __future__ import annotations

import uuid

import pytest

from blotter.operators.sizing import TASK_BYTES_SETTING, small_tasks
from blotter.quality.suite import check_relationships, check_unique_keys
from blotter.session import run_concurrently
from blotter.sources.inputs import CURRENT_EXTRACT
from tests.compare import assert_matches_reference_sql
from tests.rows import make_incident, write_tables


@pytest.fixture
def narrow(spark):
    """A session with one shuffle partition, in which a few hundred rows fill a small task."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "1")
    session.conf.set(TASK_BYTES_SETTING, "8000")
    return session


def measure_max_stage_tasks(session, job, folder, rows):
    """Check a job's result on so many incidents, and return the most tasks that a stage had."""
    folder = folder / str(rows)
    folder.mkdir()
    extract = [make_incident(id, latitude=f"44.{id:05d}") for id in [*range(rows), 1]]
    data_dir = write_tables(folder, {CURRENT_EXTRACT: extract})
    context = session.sparkContext
    group = uuid.uuid4().hex

    def run():
        context.setJobGroup(group, job.__name__)
        assert_matches_reference_sql(job(session, data_dir), data_dir, job.__name__)

    run_concurrently(session, run)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group))
    stages = (tracker.getStageInfo(no) for one in jobs for no in one.stageIds)
    return max(stage.numTasks for stage in stages if stage)


def test_repeated_keys_are_counted_in_more_tasks_for_more_rows(narrow, tmp_path):
    few, many = (
        measure_max_stage_tasks(narrow, check_unique_keys, tmp_path, rows)
        for rows in (10, 10_000)
    )
    assert many > 2 * few


def test_foreign_keys_are_counted_in_more_tasks_for_more_rows(narrow, tmp_path):
    few, many = (
        measure_max_stage_tasks(narrow, check_relationships, tmp_path, rows)
        for rows in (10, 10_000)
    )
    assert many > 2 * few


def test_overlapping_blocks_keep_smaller_sizes_and_give_the_settings_back(narrow):
    narrow.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    before = narrow.conf.getAll
    first = small_tasks(narrow, 80_000)
    second = small_tasks(narrow, 16_000)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert narrow.conf.get("spark.sql.files.maxPartitionBytes") == "1k"
        assert (
            narrow.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "8000"
        )
        assert (
            narrow.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
            == "10"
        )
    assert narrow.conf.getAll == before
