"""Test that incremental loads give the same result regardless of batching, reruns or failures."""

from __future__ import annotations

from functools import partial
from hashlib import md5

import pytest
from pyspark.sql.functions import expr

from blotter import tables
from blotter.incremental.backfill import reload_years, write_partitioned_by_year
from blotter.incremental.star import refresh_star
from blotter.incremental.upsert import upsert
from blotter.models.crime_types import OFFENSE_COLUMNS
from blotter.models.locations import (
    COORDINATE_COLUMNS,
    LOCATION,
    from_location_dimension_rows,
)
from blotter.plans.build import Build
from blotter.session import run_concurrently
from blotter.sources.inputs import DELIVERIES, read_input
from blotter.storage.warehouse import Warehouse
from tests.compare import (
    assert_matches_reference_sql,
    assert_same_rows,
    run_reference_sql,
)
from tests.faults import FlakyWarehouse, InjectedFailure
from tests.rows import make_incident, make_raw_df


def fill_location_defaults(record: dict) -> tuple:
    defaults = {"location_description": "Unknown"} | dict.fromkeys(
        COORDINATE_COLUMNS, 0
    )
    values = record | {"ward": None if record["ward"] is None else str(record["ward"])}
    return tuple(
        defaults.get(c, "-1") if values[c] is None else values[c] for c in LOCATION
    )


def compute_offense_key(record: dict) -> str | None:
    parts = [record[name] for name in OFFENSE_COLUMNS]
    return None if None in parts else md5("-".join(parts).encode()).hexdigest()


@pytest.fixture
def sources(spark, awkward_dir):
    return read_input(spark, awkward_dir), read_input(spark, awkward_dir, DELIVERIES)


def test_upsert_resumes_after_last_batch(warehouse, awkward_dir, sources):
    extract, deliveries = sources
    upsert(warehouse, extract, deliveries.where("batch_no = 1"))
    upsert(warehouse, extract, deliveries)
    final_manifest = warehouse.table(tables.CURRENT_INCIDENTS).manifest()
    assert_matches_reference_sql(
        upsert(warehouse, extract, deliveries), awkward_dir, "upsert_incidents"
    )
    assert warehouse.table(tables.CURRENT_INCIDENTS).manifest() == final_manifest


@pytest.mark.parametrize(
    "early",
    ["batch_no != 3", "batch_no != 3 OR load_seq % 20 = 0"],
    ids=["late", "half"],
)
def test_merges_late_arriving_or_split_batch(spark, awkward_dir, sources, early):
    extract, deliveries = sources
    warehouse = Warehouse.scratch(spark)
    assert deliveries.where(early).count() < deliveries.count()

    def merge_in_two_runs(merge_fn):
        merge_fn(warehouse, extract, deliveries.where(early))
        return merge_fn(warehouse, extract, deliveries)

    merge_jobs = (
        partial(merge_in_two_runs, merge_fn) for merge_fn in (upsert, refresh_star)
    )
    upserted_df, _ = run_concurrently(spark, *merge_jobs)
    assert_matches_reference_sql(upserted_df, awkward_dir, "upsert_incidents")
    assert_star_is_current(warehouse, awkward_dir)


def test_merges_rows_with_null_batch_number(warehouse, awkward_dir, sources):
    extract, deliveries = sources
    null_batch_df = deliveries.withColumn("batch_no", expr("if(batch_no = 1, 1, NULL)"))
    assert_matches_reference_sql(
        upsert(warehouse, extract, null_batch_df), awkward_dir, "upsert_incidents"
    )


def test_star_refresh_recovers_after_failure(spark, awkward_dir, sources):
    extract, deliveries = sources
    warehouse = FlakyWarehouse.scratch(spark)
    refresh_star(warehouse, extract, deliveries.where("batch_no = 1"))
    initial_keys = set(
        from_location_dimension_rows(warehouse.read(tables.DIM_LOCATION)).collect()
    )
    warehouse.stop_before(tables.FACT, batch_no=4)
    with pytest.raises(InjectedFailure):
        refresh_star(warehouse, extract, deliveries)
    assert [
        delivery[0] for delivery in warehouse.table(tables.FACT).manifest().deliveries
    ] == [1, 2, 3]
    refresh_star(warehouse, extract, deliveries)
    assert initial_keys < set(
        from_location_dimension_rows(warehouse.read(tables.DIM_LOCATION)).collect()
    )
    assert_star_is_current(warehouse, awkward_dir)
    with pytest.raises(ValueError, match="can't be renumbered"):
        Build(warehouse).run("dimensions")


def assert_star_is_current(warehouse, data_dir):
    fact_rows = warehouse.read(tables.FACT).collect()
    location_rows = from_location_dimension_rows(
        warehouse.read(tables.DIM_LOCATION)
    ).collect()
    locations_by_key = {row.location_key: row[:-1] for row in location_rows}
    assert (
        len(location_rows)
        == len(locations_by_key)
        == len(set(locations_by_key.values()))
    )

    expected_rows = run_reference_sql(data_dir, "upsert_incidents")
    assert len({row.crime_id for row in fact_rows}) == len(fact_rows)
    assert {
        row.crime_id: (
            locations_by_key[row.location_key],
            row.crime_type_key,
            row.last_updated_at,
        )
        for row in fact_rows
    } == {
        row["crime_id"]: (
            fill_location_defaults(row),
            compute_offense_key(row),
            row["last_updated_at"],
        )
        for row in expected_rows
        if row["data_quality_flag"] == "VALID"
    }
    offenses = (
        warehouse.read(tables.DIM_CRIME_TYPE)
        .select("crime_type_key", *OFFENSE_COLUMNS)
        .collect()
    )
    assert len(set(offenses)) == len(offenses)
    assert {row.crime_type_key for row in fact_rows} <= {
        None,
        *(row[0] for row in offenses),
    }
    assert_same_rows(
        warehouse.read(tables.DIM_CASE).select("crime_id", "was_arrest_made"),
        [(row["crime_id"], row["was_arrest_made"]) for row in expected_rows],
    )


def test_backfill_clears_missing_years_and_preserves_other_partitions(spark, warehouse):
    rows = [make_incident(year, year_text=str(year)) for year in (2020, 2021, 2022)]
    write_partitioned_by_year(warehouse, make_raw_df(spark, *rows))
    files_before = warehouse.read(tables.STAGED_BY_YEAR).inputFiles()

    new_extract = make_raw_df(
        spark, make_incident(1, year_text="2020"), make_incident(2, year_text="2022")
    )
    for _ in range(2):
        df = reload_years(warehouse, new_extract, 2021, 2022)
    assert_same_rows(df.select("crime_id", "incident_year"), [(2020, 2020), (2, 2022)])
    assert set(files_before) & set(df.inputFiles()) == {
        file for file in files_before if "=2020/" in file
    }
