"""Load extracts into the raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from blotter import tables
from blotter.jobs import job
from blotter.operators.joins import union_all
from blotter.session import run_concurrently
from blotter.sources import csv, inputs
from blotter.sources.schemas import RAW_SCHEMA, require_schema
from blotter.storage.warehouse import Warehouse


class RowCountError(RuntimeError):
    """Raised when the written row count doesn't match the extract's row count."""


def refresh_raw(warehouse: Warehouse, extract_df: DataFrame) -> DataFrame:
    """Overwrite the raw table with a full extract and return the new table.

    Readers see the previous version until the write completes and its row count is validated.
    An extract whose columns don't match the declared schema is rejected.
    """
    require_schema(extract_df.schema, RAW_SCHEMA)

    def validate_row_count(written_df: DataFrame) -> None:
        expected, actual = run_concurrently(
            warehouse.spark, extract_df.count, written_df.count
        )
        if actual != expected:
            raise RowCountError(
                f"The extract has {expected} rows, but {actual} were stored"
            )

    return warehouse.publish(
        tables.RAW, extract_df.select(*RAW_SCHEMA.names), gate=validate_row_count
    )


def load_csv_lines(warehouse: Warehouse, lines_df: DataFrame) -> DataFrame:
    """Overwrite the raw table with well-formed lines and the quarantine table with the rest."""
    validated_df = csv.with_outcome(lines_df)
    raw_df, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.publish(tables.RAW, csv.parse_loaded_rows(validated_df)),
        lambda: warehouse.publish(
            tables.REJECTED_LINES, csv.rejected_lines(validated_df)
        ),
    )
    return raw_df


def load_csv_files(warehouse: Warehouse, path: str) -> DataFrame:
    """Run `load_csv_lines` on the CSV files under `path`. Each file must have a header."""
    return load_csv_lines(
        warehouse, csv.number_lines(csv.read_text_lines(warehouse.spark.read, path))
    )


def union_sources(sources: dict[str, DataFrame]) -> DataFrame:
    """Union extracts and update batches as is, tagging each row with its source name."""
    tagged_dfs = (
        df.withColumn("source_name", lit(name)) for name, df in sources.items()
    )
    return union_all(tagged_dfs).select(
        "source_name", "batch_no", "load_seq", *RAW_SCHEMA.names
    )


@job
def load_csv_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed CSV lines into the raw table and quarantine malformed ones."""
    lines_df = inputs.read_input(spark, data_dir, inputs.CSV_LINES)
    return load_csv_lines(Warehouse.scratch(spark), lines_df)


@job
def rejected_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the CSV load and return each line that would be rejected, with the reason."""
    lines_df = inputs.read_input(spark, data_dir, inputs.CSV_LINES)
    return csv.rejected_lines(csv.with_outcome(lines_df))


@job
def full_refresh_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the prior extract, overwrite it with the current one, and return the raw table."""
    warehouse = Warehouse.scratch(spark)
    for extract in (inputs.PRIOR_EXTRACT, inputs.CURRENT_EXTRACT):
        # Infer the schema from the files: the declared schema would hide missing or extra columns.
        refresh_raw(
            warehouse, spark.read.parquet(inputs.get_input_path(data_dir, extract))
        )
    return warehouse.read(tables.RAW)


@job
def stack_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive both full extracts and all update batches in one table."""
    sources = {
        name: inputs.read_input(spark, data_dir, name)
        for name in inputs.INCIDENT_SOURCES
    }
    return Warehouse.scratch(spark).publish(tables.ARCHIVE, union_sources(sources))
