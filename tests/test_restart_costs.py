"""Test which inputs a restarted build rereads. All incidents are synthetic."""

from __future__ import annotations

import pytest

from blotter import tables
from blotter.models.locations import location_dimension
from blotter.plans import build
from blotter.plans.recovery import build_until
from tests.compare import assert_same_rows
from tests.rows import make_incident, make_raw_df


@pytest.mark.parametrize("is_reloaded", [False, True])
def test_restart_reparses_raw_table_only_after_reload(
    spark, warehouse, monkeypatch, is_reloaded
):
    files_read = []

    def record_inputs_and_build(staged_df):
        files_read.append(set(staged_df.inputFiles()))
        return location_dimension(staged_df)

    monkeypatch.setitem(
        build._DIMENSION_BUILDERS, tables.DIM_LOCATION, record_inputs_and_build
    )
    warehouse.publish(tables.RAW, make_raw_df(spark, make_incident(1)))
    build_id = build_until(warehouse, tables.DIM_LOCATION)
    if is_reloaded:
        warehouse.publish(tables.RAW, make_raw_df(spark, make_incident(2)))
    build.Build(warehouse, build_id).run()

    files_before_restart, files_after_restart = files_read
    assert (files_before_restart != files_after_restart) == is_reloaded
    assert_same_rows(
        warehouse.read(tables.FACT).select("crime_id"), [(2 if is_reloaded else 1,)]
    )
