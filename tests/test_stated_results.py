"""Run every job on typical, edge-case and empty input and compare it with its reference SQL, if any."""

from __future__ import annotations

import pytest

from blotter import sqlspec
from blotter.jobs import all_jobs
from tests.ahead import submit_selected_cases
from tests.compare import assert_matches_reference_sql

JOBS = all_jobs()


@pytest.fixture(scope="module")
def checks(request, spark, strained, data_dir, awkward_dir, empty_dir):
    inputs = {
        "usual": (spark, data_dir),
        "awkward": (strained, awkward_dir),
        "empty": (spark, empty_dir),
    }

    def check(kind, name):
        session, folder = inputs[kind]
        result_df = JOBS[name](session, folder)
        if name in sqlspec.names():
            assert_matches_reference_sql(result_df, folder, name)
        else:
            result_df.collect()

    yield from submit_selected_cases(request, test_job, check)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("kind", ["usual", "awkward", "empty"])
def test_job(request, checks, kind, name):
    checks[request.node.name].result()
