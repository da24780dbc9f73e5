"""Test that reports return the same results on a published star schema as on a derived one."""

from __future__ import annotations

import pytest

from blotter.models.star import PublishedStarSchema
from blotter.plans.build import build_scratch_warehouse
from blotter.plans.exports import WIDE_COLUMNS
from blotter.quality import suite
from blotter.reports import cube, offenses, periods, places
from tests.ahead import submit_selected_cases
from tests.compare import assert_matches_reference_sql

REPORTS = {
    "incidents_by_period": periods.period_totals,
    "incidents_by_weekday": periods.weekday_totals,
    "year_to_date_summary": periods.year_to_date,
    "category_severity_rates": offenses.category_rates,
    "top_crime_types_per_district": offenses.leading_types,
    "case_classification_mix": offenses.case_mix,
    "incidents_by_location_category": places.place_categories,
    "district_beat_rollup": places.area_hierarchy,
    "top_blocks": places.busiest_blocks,
    "dashboard_cube": cube.summary_cube,
    "check_relationships": suite.foreign_key_health,
    "export_wide_incidents": lambda star: star.fact_rows(*WIDE_COLUMNS),
}


@pytest.fixture(scope="module")
def checks(request, strained, awkward_dir):
    star = PublishedStarSchema(build_scratch_warehouse(strained, awkward_dir))

    def check(statement):
        assert_matches_reference_sql(REPORTS[statement](star), awkward_dir, statement)

    yield from submit_selected_cases(request, test_report, check)


@pytest.mark.parametrize("statement", REPORTS)
def test_report(request, checks, statement):
    checks[request.node.name].result()
