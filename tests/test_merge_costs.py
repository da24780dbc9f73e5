"""Test the shuffle and partitioning behavior of merges. All incidents are synthetic."""

from __future__ import annotations

import re

import pytest

from blotter import tables
from blotter.incremental.star import refresh_star
from blotter.incremental.upsert import upsert
from blotter.sources.inputs import CURRENT_EXTRACT, DELIVERIES, read_input
from blotter.storage import keyed
from blotter.storage.buckets import Buckets
from blotter.storage.warehouse import Warehouse
from tests.compare import assert_matches_reference_sql
from tests.rows import make_delivery_rows, make_incident, write_tables


@pytest.fixture(scope="module")
def feed(tmp_path_factory):
    extract = [make_incident(id) for id in range(3000)] + [
        make_incident(7, ward=str(n)) for n in range(50)
    ]
    updates = make_delivery_rows(
        [make_incident(1, ward=None), make_incident(2)], [make_incident(2, arrest=None)]
    )
    rows_by_table = {CURRENT_EXTRACT: extract, DELIVERIES: updates}
    return write_tables(tmp_path_factory.mktemp("feed"), rows_by_table)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each DataFrame written to buckets, keyed by table name."""
    plans, original_write = {}, Buckets.write

    def capture_plan_and_write(buckets, df, folder):
        plan = df._jdf.queryExecution().executedPlan().toString()
        plans.setdefault(folder.split("/")[-3], []).append(plan)
        original_write(buckets, df, folder)

    monkeypatch.setattr(Buckets, "write", capture_plan_and_write)
    return plans


def sources(spark, folder):
    return read_input(spark, folder), read_input(spark, folder, DELIVERIES)


def test_bucket_count_scales_with_extract_beyond_shuffle_partitions(
    strained, feed, monkeypatch
):
    monkeypatch.setattr(keyed, "_BUCKET_BYTES", 2000)
    warehouse = Warehouse.scratch(strained)
    extract, deliveries = sources(strained, feed)
    upsert(warehouse, extract, deliveries.limit(0))
    shuffle_partitions = int(strained.conf.get("spark.sql.shuffle.partitions"))
    assert (
        warehouse.table(tables.CURRENT_INCIDENTS).manifest().buckets
        > shuffle_partitions
    )
    assert_matches_reference_sql(
        upsert(warehouse, extract, deliveries), feed, "upsert_incidents"
    )


def test_extract_is_shuffled_once_without_prior_sort(
    spark, warehouse, feed, written_plans
):
    extract, deliveries = sources(spark, feed)
    upsert(warehouse, extract, deliveries.limit(0))
    [plan] = written_plans[tables.CURRENT_INCIDENTS.name]
    assert plan.count("Exchange") == 1
    assert "Sort" not in plan.partition("Exchange")[2]


def test_initial_case_and_fact_loads_avoid_reshuffle(strained, feed, written_plans):
    extract, deliveries = sources(strained, feed)
    assert (
        refresh_star(Warehouse.scratch(strained), extract, deliveries.limit(0)).count()
        == 3000
    )
    [case_plan], [fact_plan] = (
        written_plans[tables.DIM_CASE.name],
        written_plans[tables.FACT.name],
    )
    assert "Exchange" not in case_plan
    assert "Exchange" not in fact_plan.partition("FileScan")[0]


def test_upsert_does_not_shuffle_rows_from_earlier_batches(
    spark, warehouse, feed, written_plans, monkeypatch
):
    # Files this small are mostly metadata, which would immediately trigger a base rewrite.
    monkeypatch.setattr(keyed, "REWRITE_SHARE", 10)
    assert_matches_reference_sql(
        upsert(warehouse, *sources(spark, feed)), feed, "upsert_incidents"
    )
    plan = written_plans[tables.CURRENT_INCIDENTS.name][-1]
    assert re.findall("Exchange|FileScan", plan) == ["FileScan", "Exchange", "FileScan"]
