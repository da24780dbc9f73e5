"""Test file ingestion and export. The malformed lines are synthetic."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, format_string, lit

from blotter import tables
from blotter.models.star import DerivedStarSchema
from blotter.plans.exports import export_fact, export_latest_rows, get_export_subfolder
from blotter.plans.loading import RowCountError, load_csv_files, refresh_raw
from blotter.sources.schemas import SchemaMismatchError
from blotter.storage.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.rows import CSV_HEADER, csv_line, make_incident, make_raw_df


def test_partitioned_csv_read_loads_or_rejects_every_line(spark, tmp_path):
    lines = [CSV_HEADER, *(csv_line(make_incident(id)) for id in range(2, 41))]
    malformed = {
        7: "",
        20: CSV_HEADER,
        33: csv_line(make_incident(description='"UNCLOSED')),
    }
    for line_no, text in malformed.items():
        lines[line_no - 1] = text
    (tmp_path / "extract.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    warehouse = Warehouse.scratch(session)

    for _ in range(2):
        raw_df = load_csv_files(warehouse, str(tmp_path))
    assert_same_rows(
        raw_df,
        [make_incident(id).values() for id in range(2, 41) if id not in malformed],
    )
    rejected_df = warehouse.read(tables.REJECTED_LINES)
    assert_same_rows(rejected_df.select("line_no", "line_text"), malformed.items())
    reasons = [(7, "blank"), (20, "repeated_header"), (33, "broken_quoting")]
    assert_same_rows(rejected_df.select("line_no", "reason"), reasons)


def test_exported_extract_round_trips(spark, warehouse, tmp_path):
    texts = [' A, "B" ', "BACK\\SLASH\\", '\\"', "ÉTÉ 😀", "#", None]
    rows = [
        make_incident(id, description=text, arrest=None)
        for id, text in enumerate(texts, start=1)
    ]
    path = str(tmp_path / "extract")
    export_latest_rows(
        make_raw_df(spark, make_incident(0), make_incident(None), *rows),
        len(rows),
        path,
    )
    assert_same_rows(load_csv_files(warehouse, path), [row.values() for row in rows])


@pytest.mark.parametrize(
    "spoil",
    [
        lambda df: df.drop("ward"),
        lambda df: df.withColumn("extra", lit(1)),
        lambda df: df.withColumn("id", col("id").cast("string")),
        lambda df: df.selectExpr("*", "id AS ID"),
    ],
    ids=["missing", "extra", "retyped", "repeated"],
)
def test_rejects_extract_with_schema_mismatch(spark, warehouse, spoil):
    with pytest.raises(SchemaMismatchError):
        refresh_raw(warehouse, spoil(make_raw_df(spark, make_incident())))
    assert not warehouse.table(tables.RAW).exists()


def test_exported_fact_files_are_ordered_by_row_number(strained, awkward_dir, tmp_path):
    fact_df = DerivedStarSchema.read(strained, awkward_dir).model(tables.FACT)
    export_fact(fact_df, str(tmp_path / "fact"))
    files = sorted(tmp_path.glob("fact/*/*.parquet"))
    row_numbers = [
        row_no for file in files for row_no in pq.read_table(file)["row_no"].to_pylist()
    ]
    assert len(files) > 1
    assert row_numbers == list(range(1, fact_df.count() + 1))


def test_export_paths_sort_correctly_beyond_100_000_files(spark):
    path_col = format_string(
        "section=%s/part-%05d-x", get_export_subfolder(col("id")), "id"
    )
    paths = [
        row[0] for row in spark.range(0, 1_100_000, 333).select(path_col).collect()
    ]
    assert paths == sorted(paths)


def test_load_with_row_count_mismatch_is_not_published(spark, warehouse, monkeypatch):
    extract = make_raw_df(spark, make_incident())
    monkeypatch.setattr(extract, "count", lambda: 2)
    with pytest.raises(RowCountError, match="has 2 rows, but 1 were stored"):
        refresh_raw(warehouse, extract)
    assert not warehouse.table(tables.RAW).exists()
