"""Test jobs on small inputs against hand-computed results, independently of the reference SQL."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from blotter.incremental.deliveries import merge_change_counts, restated_monthly_counts
from blotter.incremental.history import case_history, extract_diff
from blotter.incremental.star import incremental_star_refresh
from blotter.patterns.hotspots import hotspot_clusters
from blotter.quality.data_tests import DataTestError
from blotter.quality.monitoring import dimension_turnover
from blotter.quality.suite import run_data_tests
from blotter.reports.cube import dashboard_cube, drill_through_incidents
from blotter.reports.periods import year_to_date_summary
from blotter.reports.trends import weekly_spike_alerts
from blotter.sources.inputs import CURRENT_EXTRACT, DELIVERIES, PRIOR_EXTRACT
from tests.compare import assert_same_rows
from tests.rows import (
    make_date_overrides,
    make_delivery_rows,
    make_incident,
    write_tables,
)


def make_day_overrides(year, month, day):
    return make_date_overrides(datetime(year, month, day))


def updated(day):
    return {"updated_on": f"2021-01-{day:02d}T00:00:00.000"}


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_job(job, current, prior=(), batches=(), **kwargs):
        rows = {
            CURRENT_EXTRACT: current,
            PRIOR_EXTRACT: prior,
            DELIVERIES: make_delivery_rows(*batches),
        }
        return job(
            spark, write_tables(tmp_path_factory.mktemp("worked"), rows), **kwargs
        )

    return run_job


def test_spike_must_exceed_recent_mean_plus_three_times_its_sqrt(run):
    mondays = [datetime(2020, 1, 6) + timedelta(weeks=week) for week in range(9)]
    weekly_counts = {
        "A": [4] * 8 + [11],
        "B": [4] * 8 + [10],
        "C": [0] * 7 + [4, 5],
        None: [0] * 8 + [9],
    }
    rows = [
        make_incident(
            district=district, **make_date_overrides(monday + timedelta(days=6))
        )
        for district, counts in weekly_counts.items()
        for monday, count in zip(mondays, counts, strict=True)
        for _ in range(count)
    ]
    early_rows = [make_incident(district="D", **make_day_overrides(2015, 3, 1))] * 9
    expected = [
        ("A", date(2020, 3, 2), 11, 4.0, 7.0),
        ("C", date(2020, 3, 2), 5, 0.5, 4.5),
    ]
    assert_same_rows(run(weekly_spike_alerts, rows + early_rows), expected)


def test_history_collapses_unchanged_versions_and_inserts_late_arrivals(run):
    history_df = run(
        case_history,
        prior=[
            make_incident(**updated(1)),
            make_incident(case_number="OLD", **updated(2)),
        ],
        current=[
            make_incident(**updated(2)),
            make_incident(**updated(9)),
            make_incident(updated_on=None),
        ],
        batches=[
            [make_incident(domestic=True, **updated(5))],
            [make_incident(arrest=True, **updated(5))],
        ],
    )
    jan_1, jan_5, jan_9 = (datetime(2021, 1, day) for day in (1, 5, 9))
    expected = [
        (1, 1, "C1", "THEFT", False, False, jan_1, jan_5, False),
        (1, 2, "C1", "THEFT", True, False, jan_5, jan_9, False),
        (1, 3, "C1", "THEFT", False, False, jan_9, None, True),
    ]
    assert_same_rows(history_df, expected)


def test_extract_diff_ignores_formatting_and_flags_silent_changes(run):
    current = [
        make_incident(1, ward="7.0", date_text="03/31/2020 05:05:00 PM"),
        make_incident(2, beat=None, arrest=True),
        make_incident(3, ward="8", **updated(1)),
        make_incident(5),
    ]
    expected = [
        (2, "changed", "beat,was_arrest_made", True),
        (3, "changed", "last_updated_at,ward", False),
        (4, "removed", None, None),
        (5, "added", None, None),
    ]
    assert_same_rows(
        run(extract_diff, current, [make_incident(id) for id in (1, 2, 3, 4)]), expected
    )


def test_deliveries_update_change_counts_monthly_counts_and_fact_table(run):
    current = [make_incident(id, **updated(5)) for id in (1, 2, 3)]
    redated_incident = make_incident(
        1, arrest=True, **make_day_overrides(2020, 4, 2), **updated(5)
    )
    batches = [
        [
            redated_incident,
            make_incident(2, **make_day_overrides(2020, 5, 1), **updated(4)),
            make_incident(None),
        ],
        [
            make_incident(3, primary_type=None, **updated(6)),
            *[make_incident(4, domestic=True)] * 2,
        ],
    ]
    expected_counts = [(1, 3, 2, 0, 1, 1, 3), (2, 3, 3, 1, 1, 0, 4)]
    assert_same_rows(
        run(merge_change_counts, current, batches=batches), expected_counts
    )

    expected_months = [(1, date(2020, 3, 1), 3, 2), (1, date(2020, 4, 1), 0, 1)]
    assert_same_rows(
        run(restated_monthly_counts, current, batches=batches), expected_months
    )

    fact_df = run(incremental_star_refresh, current, batches=batches)
    expected = [
        (1, "c4ca4238a0b923820dcc509a6f75849b", 20200402, 1, 0, datetime(2021, 1, 5)),
        (2, "c81e728d9d4c2f636f067f89cc14862c", 20200331, 0, 0, datetime(2021, 1, 5)),
        (4, "a87ff679a2f3e71d9181a67b7542122c", 20200331, 0, 1, datetime(2020, 4, 7)),
    ]
    assert_same_rows(fact_df.drop("crime_type_key", "location_key"), expected)


def test_cube_distinguishes_data_nulls_from_rollup_nulls(run):
    rows = [
        make_incident(1, arrest=True),
        make_incident(1, **make_day_overrides(2021, 1, 1)),
        make_incident(2, iucr=None),
    ]
    cube_rows = run(dashboard_cube, rows).collect()
    assert len(cube_rows) == 4 * (3 + 2 + 2 + 1)
    expected = [
        (7, 2020, None, None, None, 2, 1, 0, 2),
        (7, 2021, None, None, None, 1, 0, 0, 1),
        (11, None, "Property Crime", None, None, 2, 1, 0, 1),
        (11, None, None, None, None, 1, 0, 0, 1),
        (12, None, None, "District 001", "Street/Public Area", 3, 1, 0, 2),
        (15, None, None, None, None, 3, 1, 0, 2),
    ]
    assert_same_rows(
        [row for row in cube_rows if row.rolled_up in (7, 11, 12, 15)], expected
    )


def test_year_to_date_includes_start_and_end_dates(run):
    days = [(2023, 9, 30), (2023, 10, 1), (2023, 12, 31), (2024, 1, 1), (2024, 10, 1)]
    rows = [make_incident(**make_day_overrides(*day)) for day in days] + [
        make_incident(arrest=True, **make_day_overrides(2024, 9, 30))
    ] * 2
    rows.append(make_incident(primary_type="BATTERY", **make_day_overrides(2024, 5, 5)))
    expected = [
        ("Property Crime", 3, 1, 2, 0, 2, 2.0),
        ("Violent Crime", 1, 0, 0, 0, 0, None),
    ]
    assert_same_rows(run(year_to_date_summary, rows), expected)


def test_hotspots_cluster_diagonal_cells_and_floor_coordinates(run):
    cell_counts = {(-1, 0): 6, (0, 1): 9, (5, 5): 6, (1, 1): 5} | {
        (x, 9): 1 for x in range(7)
    }
    rows = [
        make_incident(x_coordinate=str(2000 * x + 1999), y_coordinate=str(2000 * y + 1))
        for (x, y), count in cell_counts.items()
        for _ in range(count)
    ]
    expected = [
        (-1, 0, 6, -1, 0, 2, 15),
        (0, 1, 9, -1, 0, 2, 15),
        (5, 5, 6, 5, 5, 1, 6),
    ]
    assert_same_rows(
        run(hotspot_clusters, rows + [make_incident(x_coordinate="0")] * 9), expected
    )


@pytest.mark.parametrize(
    "filters, id",
    [
        ({}, 1),
        ({"year_number": 2022}, 2),
        ({"crime_category": "Drug Related"}, 3),
        ({"location_category": "Educational"}, 4),
        ({"arrest_count": 1}, 5),
    ],
)
def test_drill_through_applies_each_filter(run, filters, id):
    base_fields = {
        "primary_type": "BATTERY",
        "location_description": "APARTMENT",
        "arrest": None,
    }
    overrides = [
        {},
        {"date_text": "2022-12-31T23:59:59.000"},
        {"primary_type": "NARCOTICS"},
    ]
    overrides += [{"location_description": "SCHOOL"}, {"arrest": True}]
    rows = [
        make_incident(i, **base_fields | make_day_overrides(2023, 1, 1) | override)
        for i, override in enumerate(overrides, start=1)
    ]
    assert_same_rows(
        run(drill_through_incidents, rows, **filters).select("crime_id"), [(id,)]
    )


def test_dimension_turnover_compares_by_natural_key(run):
    prior = [
        make_incident(1),
        make_incident(2, iucr="0486"),
        make_incident(3, beat="0999"),
    ]
    current = [
        make_incident(1),
        make_incident(2, iucr="0486", fbi_code="08", arrest=True),
    ]
    current.append(make_incident(4, iucr="0900", beat="0001"))
    expected = [
        ("dim_date", 0, 0, 0, 7669),
        ("dim_crime_type", 1, 0, 1, 1),
        ("dim_location", 1, 1, 0, 1),
        ("dim_case", 1, 1, 1, 1),
    ]
    assert_same_rows(run(dimension_turnover, current, prior), expected)


def test_data_tests_raise_on_failure_when_must_pass_is_set(run):
    with pytest.raises(DataTestError, match="unique stage_incidents.crime_id"):
        run(run_data_tests, [make_incident(1)] * 2, must_pass=True)
