"""Test the physical plan properties that the jobs need in order to scale."""

from __future__ import annotations

import re
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

import pytest

from blotter import tables
from blotter.incremental.upsert import get_incident_table, upsert
from blotter.models.staging import read_staged
from blotter.models.star import DerivedStarSchema
from blotter.models.versions import deduplicate_extract
from blotter.quality.suite import check_not_null_rows, run_data_tests
from blotter.session import get_session
from blotter.sources.inputs import CURRENT_EXTRACT, DELIVERIES, read_input
from blotter.storage.warehouse import Warehouse
from tests.rows import make_incident, write_tables

# The JVM doesn't JIT-compile methods above this size, so they run many times slower.
_MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_staging_is_single_codegen_stage_without_shuffle(spark, data_dir, plan_of):
    staged_df = read_staged(spark, data_dir)
    assert "Exchange" not in plan_of(staged_df)
    [method_size] = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of(staged_df, "codegen")
    )
    assert 0 < int(method_size) < _MAX_COMPILED_METHOD_BYTES


def test_staging_prunes_columns_and_pushes_down_filters(spark, data_dir, plan_of):
    plan = plan_of(read_staged(spark, data_dir).where("beat = '0111'").select("beat"))
    assert (
        "ReadSchema: struct<id:bigint,date_text:string,year_text:string,beat:string>"
        in plan
    )
    assert "EqualTo(beat,0111)" in plan


def test_deduplication_applies_partial_window_limit_before_shuffle(
    spark, data_dir, plan_of
):
    assert "row_number(), 1, Partial" in plan_of(
        deduplicate_extract(read_staged(spark, data_dir))
    )


def test_large_location_dimension_avoids_broadcast_and_single_partition(
    strained, awkward_dir, plan_of
):
    plan = plan_of(
        DerivedStarSchema.read(strained, awkward_dir).model(tables.FACT), "simple"
    )
    assert "SinglePartition" not in plan
    assert re.search(r"SortMergeJoin .*_salt", plan)
    assert all("_hot_hash" in join for join in re.findall("BroadcastHashJoin.*", plan))


@pytest.fixture(scope="module")
def merged(strained, data_dir):
    warehouse = Warehouse.scratch(strained)
    first_batch_df = read_input(strained, data_dir, DELIVERIES).where("batch_no = 1")
    upsert(warehouse, read_input(strained, data_dir), first_batch_df)
    warehouse.register(tables.CURRENT_INCIDENTS)
    return warehouse


@pytest.mark.parametrize("through_catalog", [False, True])
def test_merged_table_read_pushes_down_filters_without_shuffle(
    merged, plan_of, through_catalog
):
    name = tables.CURRENT_INCIDENTS
    df = (
        merged.spark.table(merged.catalog_name(name))
        if through_catalog
        else merged.read(name)
    )
    plan = plan_of(df.where("incident_year = 2020"))
    assert "LeftAnti" in plan
    assert plan.count("EqualTo(incident_year,2020)") == 2
    assert not re.search("Exchange|Sort|Window", plan)


def test_lookup_shuffles_keys_but_not_table(merged, plan_of):
    keys_df = merged.spark.range(100).selectExpr("id % 50 AS crime_id")
    plan = plan_of(
        get_incident_table(merged, tables.CURRENT_INCIDENTS).lookup(keys_df), "simple"
    )
    shuffled_sources = re.findall("Exchange.*?(Range|FileScan)", plan, re.DOTALL)
    assert set(shuffled_sources) == {"Range"}


def test_not_null_check_skips_location_key_generation(strained, awkward_dir, plan_of):
    plan = plan_of(check_not_null_rows(strained, awkward_dir))
    assert not re.search("rangepartitioning|ExistingRDD|location_key", plan)


def scans_in_a_tested_build(folder, settings):
    session = get_session("local[4]", settings)
    run_data_tests(session, folder).collect()
    session.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = session._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        executions.apply(i).physicalPlanDescription() or ""
        for i in range(executions.size())
    )
    scan_pattern = re.compile(
        rf"Location: InMemoryFileIndex \[file:{re.escape(folder)}/"
    )
    return sum(len(scan_pattern.findall(plan)) for plan in plans)


def test_build_with_data_tests_scans_raw_table_three_times(strained, tmp_path):
    folder = write_tables(
        tmp_path, {CURRENT_EXTRACT: [make_incident(id) for id in range(50)]}
    )
    prefixes = ("spark.sql.", "spark.blotter.")
    settings = {
        key: value
        for key, value in strained.conf.getAll.items()
        if key.startswith(prefixes)
    }
    # Spark's query history is bounded and shared, so count the scans in a new application.
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        assert pool.submit(scans_in_a_tested_build, folder, settings).result() == 3
