"""Test warehouse builds, data quality checks and monitoring."""

from __future__ import annotations

import re

import duckdb
import pytest

from blotter import tables
from blotter.models.dates import date_dimension
from blotter.models.staging import UnparseableValueError
from blotter.models.star import PublishedStarSchema
from blotter.plans.build import Build, BuildError, read_build_log
from blotter.plans.loading import refresh_raw
from blotter.plans.recovery import build_until
from blotter.quality.data_tests import DataTestError, NotNull, Unique, run_tests, select
from blotter.quality.monitoring import get_table_sizes
from blotter.quality.suite import DATE_KEY_TEST, DECLARED_TESTS, check_warehouse
from blotter.reports.places import district_years
from blotter.storage.table import MissingTableError
from blotter.storage.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.rows import make_incident, make_raw_df

ROWS = [
    make_incident(1),
    make_incident(1),
    make_incident(2, date_text="2031-01-01T00:00:00.000", year_text="2021"),
    make_incident(3, date_text=None),
    make_incident(4, date_text="soon"),
]


def get_model_statuses(runs) -> dict[str, str]:
    return {run.model_name: run.status for run in runs}


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    warehouse = Warehouse(spark, root, {"facts": " marts "}, catalog_prefix="built_")
    refresh_raw(warehouse, make_raw_df(spark, *ROWS))
    Build(warehouse, cluster_fact=True).run()
    return warehouse


@pytest.fixture
def loaded(spark, warehouse):
    refresh_raw(warehouse, make_raw_df(spark, *ROWS))
    return warehouse


def test_each_layer_is_published_in_its_namespace(spark, built):
    names = ("staging.stage_incidents", "dw.dim_case", "marts.fact_incidents")
    assert [spark.table(f"built_{name}").count() for name in names] == [4, 3, 3]
    assert built.tables_in("staging") == {}


def test_stored_rows_have_build_timestamp(built):
    assert built.read(tables.DIM_LOCATION).first().created_at
    assert built.read(tables.FACT).first().fact_created_at


def test_unparseable_dates_are_quarantined(built):
    assert_same_rows(
        built.read(tables.UNPARSEABLE_DATES).select("id", "date_text"), [(4, "soon")]
    )


def test_clustered_fact_has_year_partitions_and_location_bloom_filter(built):
    bloom_filter_query = (
        "SELECT path_in_schema FROM parquet_metadata(?) WHERE bloom_filter_offset > 0"
    )
    file = built.read(tables.FACT).inputFiles()[0].removeprefix("file://")
    assert duckdb.execute(bloom_filter_query, [file]).fetchall() == [("location_key",)]
    partition_dirs = built.table(tables.FACT).manifest().folders
    assert [name.rpartition("/")[2] for name in partition_dirs] == [
        "incident_year=2020",
        "incident_year=2021",
    ]


def test_clustered_fact_lookup_uses_partition_pruning_and_predicate_pushdown(
    built, capsys
):
    day_df = built.read(tables.FACT).where(
        "incident_year = 2020 AND incident_date_key = 20200331"
    )
    day_df.explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(r"PartitionFilters: .*incident_year#\d+ = 2020", plan)
    assert "EqualTo(incident_date_key,20200331)" in plan


def test_data_tests_report_failure_counts_and_failing_rows(built):
    report = check_warehouse(built)
    with pytest.raises(DataTestError, match="unique fact_incidents.incident_key"):
        report.require_pass()
    assert {
        test: outcome.failures
        for test, outcome in report.outcomes.items()
        if outcome.failures
    } == {
        NotNull(tables.STAGED, "incident_datetime"): 1,
        Unique(tables.STAGED, "crime_id"): 1,
        Unique(tables.FACT, "incident_key"): 1,
        DATE_KEY_TEST: 1,
    }
    assert [
        row.crime_id
        for row in DATE_KEY_TEST.offenders(PublishedStarSchema(built)).collect()
    ] == [2]
    assert built.read(tables.TEST_RESULTS).where("status = 'pass'").count() == 19


def test_table_sizes_rank_stored_tables_by_size(built):
    table_sizes = sorted(
        get_table_sizes(built).collect(), key=lambda row: (-row.size_mb, row.table_name)
    )
    assert [row.size_rank for row in table_sizes] == [1, 2, 3, 4, 5, 6]
    assert table_sizes[0].size_mb > 0
    assert {
        (row.schema_name, row.table_name): row.row_count for row in table_sizes
    } == {
        ("raw", "raw_incidents"): 5,
        ("dw", "dim_date"): 7669,
        ("dw", "dim_crime_type"): 1,
        ("dw", "dim_location"): 1,
        ("dw", "dim_case"): 3,
        ("marts", "fact_incidents"): 3,
    }


def test_dimension_rows_are_returned_in_sort_order(built):
    days = PublishedStarSchema(built).in_order(tables.DIM_DATE).take(2)
    assert [day.date_key for day in days] == [20100101, 20100102]


def test_dimension_only_rebuild_preserves_report_labels(spark, loaded):
    Build(loaded).run()
    assert loaded.table(tables.FACT).manifest().partition_by == "incident_year"
    before = district_years(PublishedStarSchema(loaded)).collect()
    assert {row.district_name for row in before} == {"District 001"}

    refresh_raw(
        loaded,
        make_raw_df(spark, make_incident(9, beat="0001", district="009", iucr="0999")),
    )
    Build(loaded).run("staging", "dimensions")
    assert_same_rows(district_years(PublishedStarSchema(loaded)), before)
    assert (
        PublishedStarSchema(loaded).facts("crime_category").first()[0]
        == "Property Crime"
    )


def test_date_dimension_with_duplicate_keys_is_not_published(
    spark, loaded, monkeypatch
):
    duplicated_df = date_dimension(spark).union(date_dimension(spark))
    monkeypatch.setattr("blotter.plans.build.date_dimension", lambda *_: duplicated_df)
    with pytest.raises(BuildError, match="date_key .* occurs 2 times"):
        Build(loaded).run("dim_date")
    assert not loaded.table(tables.DIM_DATE).exists()


def test_restart_builds_only_unfinished_models(loaded):
    build_id = build_until(loaded, tables.DIM_CASE)
    logged = get_model_statuses(read_build_log(loaded).where("seconds >= 0").collect())
    unfinished = {
        "dim_case": "failed",
        "dim_location": "skipped",
        "fact_incidents": "skipped",
    }
    assert {
        name: status for name, status in logged.items() if status != "built"
    } == unfinished
    assert not loaded.table(tables.DIM_CASE).exists()

    resumed = get_model_statuses(Build(loaded, build_id).run())
    assert resumed == {
        name: "built" if name in unfinished else "kept" for name in logged
    }
    assert loaded.read(tables.DIM_CASE).count() == 3


def test_restart_rebuilds_models_after_raw_table_refresh(spark, loaded):
    build = Build(loaded)
    build.run("staging", "dim_case")
    refresh_raw(loaded, make_raw_df(spark, make_incident(9)))
    assert set(get_model_statuses(build.run("staging", "dim_case")).values()) == {
        "built"
    }
    assert_same_rows(loaded.read(tables.DIM_CASE).select("crime_id"), [(9,)])


def test_execution_error_is_raised_after_other_data_tests_finish(spark, loaded):
    Build(loaded).run("dim_date")
    failure_counts = []

    class UniqueSpy(Unique):
        def failures(self, star):
            failure_counts.append(super().failures(star))
            return failure_counts[-1]

    with pytest.raises(MissingTableError):
        run_tests(
            spark,
            PublishedStarSchema(loaded),
            [DATE_KEY_TEST, UniqueSpy(tables.DIM_DATE, "date_key")],
        )
    assert failure_counts == [0]


def test_strict_build_fails_on_unparseable_value(loaded):
    with pytest.raises(BuildError, match="'soon' is not a time") as exc_info:
        Build(loaded, strict=True).run()
    assert isinstance(exc_info.value.__cause__, UnparseableValueError)
    assert not loaded.table(tables.STAGED).exists()


def test_rejects_unknown_selectors(warehouse):
    with pytest.raises(ValueError, match="neither a layer nor a model"):
        Build(warehouse).run("dim_cases")
    with pytest.raises(ValueError, match="No test is picked"):
        select(DECLARED_TESTS, "model:dim_cases")
