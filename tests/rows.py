"""Helpers for building small test inputs. All incidents are synthetic."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from blotter.models.staging import stage
from blotter.sources.inputs import CURRENT_EXTRACT, SCHEMAS, get_input_path
from blotter.sources.schemas import RAW_SCHEMA

CSV_HEADER = ",".join(RAW_SCHEMA.names)

_DEFAULT_INCIDENT = {
    "id": 1,
    "case_number": "C1",
    "date_text": "2020-03-31T17:05:00.000",
    "year_text": "2020",
    "iucr": "0110",
    "primary_type": "THEFT",
    "description": "MINOR",
    "fbi_code": "06",
    "block": "001XX N FIRST ST",
    "location_description": "STREET",
    "beat": "0111",
    "district": "001",
    "ward": "7",
    "community_area": "12",
    "x_coordinate": "1000",
    "y_coordinate": "2000",
    "latitude": "44.5",
    "longitude": "-38.5",
    "arrest": False,
    "domestic": False,
    "updated_on": "2020-04-07T00:00:00.000",
}


def make_incident(id: int | None = 1, **overrides: object) -> dict:
    """Return a raw incident row with valid defaults and the given overrides."""
    return _DEFAULT_INCIDENT | {"id": id} | overrides


def make_date_overrides(timestamp: datetime) -> dict:
    """Return the field overrides that set an incident's timestamp and year."""
    return {
        "date_text": timestamp.isoformat(timespec="milliseconds"),
        "year_text": str(timestamp.year),
    }


def csv_line(row: dict) -> str:
    """Format a raw row as an unquoted CSV line."""
    return ",".join("" if value is None else str(value) for value in row.values())


def make_delivery_rows(*batches: Sequence[dict]) -> list[dict]:
    """Flatten batches of raw rows in order, adding batch and load metadata."""
    rows = [
        row
        | {
            "batch_no": batch_no,
            "loaded_at": datetime(2025, 1, 1) + timedelta(days=15 * batch_no),
        }
        for batch_no, batch in enumerate(batches, start=1)
        for row in batch
    ]
    return [row | {"load_seq": 10 * position} for position, row in enumerate(rows)]


def make_arrow_table(table: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table]))


def make_raw_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(CURRENT_EXTRACT, rows), SCHEMAS[CURRENT_EXTRACT]
    )


def make_staged_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return stage(make_raw_df(spark, *rows))


def write_tables(
    data_dir: Path,
    tables: Mapping[str, Sequence[dict]],
    files: int = 1,
    dealt: bool = True,
) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty.

    Rows are distributed round-robin across a table's files if ``dealt`` is true. Otherwise they
    are split into contiguous chunks, oldest file first.
    """
    for table in SCHEMAS:
        rows = tables.get(table, [])
        path = Path(get_input_path(str(data_dir), table))
        path.mkdir()
        for file_idx in range(files):
            chunk = slice(
                len(rows) * file_idx // files, len(rows) * (file_idx + 1) // files
            )
            file = path / f"part-{file_idx}.parquet"
            pq.write_table(
                make_arrow_table(
                    table, rows[file_idx::files] if dealt else rows[chunk]
                ),
                file,
            )
            os.utime(file, (file_idx + 1, file_idx + 1))
    return str(data_dir)
