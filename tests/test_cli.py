"""End-to-end CLI tests, from landing files to reports."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from blotter import tables
from blotter.cli import main
from blotter.jobs import all_jobs
from blotter.storage.warehouse import Warehouse
from tests.compare import assert_matches_reference_sql, run_reference_sql
from tests.rows import CSV_HEADER, csv_line, make_incident


def write_landing_file(folder, name, *rows):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text("\n".join([CSV_HEADER, *map(csv_line, rows)]))
    return str(folder)


@pytest.fixture
def stored(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def blotter(stored):
    return lambda *args: main([*args, "--warehouse", stored.root])


def test_load_build_test_and_report(blotter, tmp_path, capsys):
    rows = make_incident(1, arrest=True), make_incident(2, case_number=None)
    assert (
        blotter("load", write_landing_file(tmp_path / "landing", "a.csv", *rows)) == 0
    )
    assert blotter("build", "facts") == 1
    assert blotter("report", "category_rates") == 2
    assert blotter("build") == 0
    assert blotter("log") == 0
    assert blotter("test", "test_type:unique") == 0
    assert blotter("test", "model:dim_case", "--offenders", "1") == 1
    assert blotter("status") == 0
    assert "fail  not_null dim_case.case_number: 1" in capsys.readouterr().out

    assert blotter("report", "category_rates", "--output", str(tmp_path / "rates")) == 0
    [rates] = pq.read_table(tmp_path / "rates").to_pylist()
    assert (rates["crime_category"], rates["arrest_rate"]) == ("Property Crime", 0.5)


def test_stream_loads_landing_files_incrementally(blotter, stored, tmp_path):
    for id in (1, 2):
        folder = write_landing_file(
            tmp_path / "landing", f"{id}.csv", make_incident(id)
        )
        assert blotter("stream", "csv_loader", folder) == 0
        assert blotter("backfill", "2020", "2020") == 0
    assert sorted(
        row.crime_id for row in stored.read(tables.STAGED_BY_YEAR).collect()
    ) == [1, 2]


def test_merge_and_compact(blotter, stored, awkward_dir):
    assert blotter("merge", awkward_dir) == 0
    assert blotter("compact", "staging", "current_incidents") == 0
    table = stored.table(tables.CURRENT_INCIDENTS)
    assert len(table.manifest().folders) == 1
    assert_matches_reference_sql(
        table.read().drop("load_seq"), awkward_dir, "upsert_incidents"
    )


def test_refreshed_star_schema_supports_reports_and_sql(
    spark, blotter, awkward_dir, tmp_path
):
    assert blotter("refresh", awkward_dir) == 0
    assert (
        blotter("report", "place_categories", "--output", str(tmp_path / "places")) == 0
    )
    flags = [
        row["data_quality_flag"]
        for row in run_reference_sql(awkward_dir, "upsert_incidents")
    ]
    reported_count = sum(pq.read_table(tmp_path / "places")["incidents"].to_pylist())
    joined_df = spark.sql(
        "SELECT * FROM dw.fact_incidents JOIN dw.dim_location USING (location_key)"
    )
    assert reported_count == joined_df.count() == flags.count("VALID")


def test_jobs_are_listed_and_run_by_name(spark, data_dir, capsys):
    assert main(["jobs"]) == 0
    assert "source_freshness" in capsys.readouterr().out
    assert main(["run", "source_freshness", data_dir]) == 0
    assert "incident_updates" in capsys.readouterr().out


def test_docs_list_every_job():
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert sorted(re.findall(r"`(\w+)`", guide)) == list(all_jobs())
