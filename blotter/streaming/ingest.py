"""Streaming ingestion jobs that load, stage and upsert incoming rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from blotter import tables
from blotter.incremental.upsert import get_incident_table
from blotter.jobs import job
from blotter.models.staging import STAGED_COLUMNS, stage, filter_unparseable_dates
from blotter.models.versions import deduplicate_deliveries
from blotter.session import run_concurrently
from blotter.sources import csv
from blotter.sources.inputs import CSV_LINES, DELIVERIES, stream_input
from blotter.storage.table import MicroBatch
from blotter.storage.warehouse import Warehouse
from blotter.streaming.job import StreamJob

_OUTCOMES = (csv.HEADER, csv.LOADED, csv.QUARANTINED)


class CsvLoader(StreamJob):
    """Appends CSV lines to the raw or quarantine table and records load statistics per file.

    The stream must contain numbered lines or come from `csv.read_text_lines` on a landing directory.
    """

    name = "csv_loader"

    def apply(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        classified_df = csv.with_outcome(
            batch_df if "line_no" in batch_df.columns else csv.number_lines(batch_df)
        )
        file_stats_df = classified_df.groupBy("file_name").agg(
            *(
                expr(f"count_if(outcome = '{outcome}') {outcome}_lines")
                for outcome in _OUTCOMES
            ),
            F.min(csv.parse_loaded_id()).alias("min_id"),
            F.max(csv.parse_loaded_id()).alias("max_id"),
        )
        get_table = self.warehouse.table
        run_concurrently(
            batch_df.sparkSession,
            lambda: get_table(tables.RAW).append(
                csv.parse_loaded_rows(classified_df), batch
            ),
            lambda: get_table(tables.REJECTED_LINES).append(
                csv.rejected_lines(classified_df), batch
            ),
            lambda: get_table(tables.LOADED_FILES).append(file_stats_df, batch),
        )

    def result(self) -> DataFrame:
        return (
            self.warehouse.read(tables.LOADED_FILES)
            .groupBy("file_name")
            .agg(
                *(
                    F.sum(f"{outcome}_lines").alias(f"{outcome}_lines")
                    for outcome in _OUTCOMES
                ),
                F.min("min_id").alias("min_id"),
                F.max("max_id").alias("max_id"),
            )
        )


class DeliveryStager(StreamJob):
    """Appends deliveries to the staging table and quarantines rows with unparseable dates."""

    name = "delivery_stager"

    def apply(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        staged_df = stage(batch_df, keep=["load_seq", "batch_no"])
        unparseable_df = filter_unparseable_dates(batch_df)
        get_table = self.warehouse.table
        run_concurrently(
            batch_df.sparkSession,
            lambda: get_table(tables.STAGED_DELIVERIES).append(staged_df, batch),
            lambda: get_table(tables.UNPARSEABLE_DELIVERIES).append(
                unparseable_df, batch
            ),
        )

    def result(self) -> DataFrame:
        return self.warehouse.read(tables.STAGED_DELIVERIES)


class IncidentMerger(StreamJob):
    """Upserts deliveries into the current incidents table. Deliveries may arrive out of order."""

    name = "incident_merger"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stage(stream, keep=["load_seq"]).select(*STAGED_COLUMNS, "load_seq")

    def apply(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        get_incident_table(self.warehouse, tables.CURRENT_INCIDENTS).merge(
            deduplicate_deliveries(batch_df), batch
        )

    def result(self) -> DataFrame:
        return self.warehouse.read(tables.CURRENT_INCIDENTS)


@job
def stream_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV lines as a stream and return load statistics per file."""
    return CsvLoader(Warehouse.scratch(spark)).catch_up(
        stream_input(spark, data_dir, CSV_LINES)
    )


@job
def stream_stage_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the deliveries as a stream and return the staging table."""
    deliveries = stream_input(spark, data_dir, DELIVERIES)
    return DeliveryStager(Warehouse.scratch(spark)).catch_up(deliveries)


@job
def stream_upsert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the deliveries as a stream and return the latest version of each delivered incident."""
    deliveries = stream_input(spark, data_dir, DELIVERIES)
    return IncidentMerger(Warehouse.scratch(spark)).catch_up(deliveries)
