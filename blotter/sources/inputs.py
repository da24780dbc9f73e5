"""Input tables in a data directory, each a Parquet file or directory named `<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from blotter.sources.schemas import (
    CSV_LINE_SCHEMA,
    DELIVERY_SCHEMA,
    RAW_SCHEMA,
    RULE_SCHEMA,
)

CURRENT_EXTRACT = "raw_incidents"
PRIOR_EXTRACT = "prior_incidents"
DELIVERIES = "incident_updates"
CSV_LINES = "csv_lines"
RULES = "category_rules"

# The tables with the raw incident columns, oldest first.
INCIDENT_SOURCES = (PRIOR_EXTRACT, CURRENT_EXTRACT, DELIVERIES)

SCHEMAS: dict[str, StructType] = {
    CURRENT_EXTRACT: RAW_SCHEMA,
    PRIOR_EXTRACT: RAW_SCHEMA,
    DELIVERIES: DELIVERY_SCHEMA,
    CSV_LINES: CSV_LINE_SCHEMA,
    RULES: RULE_SCHEMA,
}


def get_input_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_input(
    spark: SparkSession, data_dir: str, table: str = CURRENT_EXTRACT
) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(get_input_path(data_dir, table))


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader with an optional limit on the number of files per micro-batch."""
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_input(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream with its declared schema, oldest file first."""
    reader = create_stream_reader(spark, files_per_batch).schema(SCHEMAS[table])
    # A plain path must be a directory, so use a glob, which can also match a single file.
    return reader.parquet(f"{data_dir.rstrip('/')}/{{{table}.parquet}}")
