"""Streaming aggregations over the deliveries stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct
from pyspark.sql.streaming import StreamingQuery

from blotter import tables
from blotter.functions.measures import safe_divide
from blotter.incremental.upsert import get_incident_table
from blotter.jobs import job
from blotter.models.staging import (
    IS_VALID,
    MISSING_FLAGS,
    STAGED_COLUMNS,
    VALID,
    build_staging_filter,
    stage,
)
from blotter.models.versions import VERSION_COLUMNS, deduplicate_deliveries
from blotter.operators.joins import union_all
from blotter.operators.versions import DELETED_COLUMN
from blotter.reports.totals import TOTAL_COLUMNS, sum_totals
from blotter.session import setting
from blotter.sources.inputs import DELIVERIES, stream_input
from blotter.storage.scratch import materialize
from blotter.storage.table import MicroBatch
from blotter.storage.warehouse import Warehouse
from blotter.streaming.job import StreamJob

LATE_AFTER_DAYS = 30

_STATE_PARTITIONS = 4
_DISTRICT_DAY_KEY = ["incident_date", "district"]


class DailyDistrictCounts(StreamJob):
    """Counts the incidents whose current version is valid, per day and district.

    Each micro-batch retracts the counts of its incidents' stored versions and adds those of their
    latest versions. Only the affected days and districts are upserted.
    """

    name = "daily_district_counts"

    def prepare(self, stream: DataFrame) -> DataFrame:
        flag_columns = ["was_arrest_made", "is_domestic_violence", "data_quality_flag"]
        return stage(stream, keep=["load_seq"]).select(
            "crime_id", *VERSION_COLUMNS, *_DISTRICT_DAY_KEY, *flag_columns
        )

    def apply(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        versions_table = get_incident_table(self.warehouse, tables.COUNTED_VERSIONS)
        counts_table = self.warehouse.keyed(
            tables.DAILY_DISTRICT_COUNTS, ["cell"], ["micro_batch"]
        )
        # Use a struct so the merge key is non-null even when the district is null.
        merge_key = struct(*_DISTRICT_DAY_KEY).alias("cell")
        incoming_df = materialize(deduplicate_deliveries(batch_df))
        if versions_table.exists():
            existing_df = materialize(versions_table.lookup(incoming_df))
            latest_df = deduplicate_deliveries(existing_df.unionByName(incoming_df))
            deltas_df = union_all(
                [
                    _compute_count_deltas(latest_df, 1),
                    _compute_count_deltas(existing_df, -1),
                ]
            )
            deltas_df = union_all(
                [deltas_df, counts_table.lookup(deltas_df.select(merge_key))]
            )
        else:
            deltas_df = _compute_count_deltas(incoming_df, 1)
        totals_df = deltas_df.groupBy(*_DISTRICT_DAY_KEY).agg(*sum_totals())
        merge_columns = {
            "cell": merge_key,
            DELETED_COLUMN: col("incidents") == 0,
            "micro_batch": lit(batch.number),
        }
        counts_table.merge(totals_df.withColumns(merge_columns), batch)
        versions_table.merge(incoming_df, batch)

    def result(self) -> DataFrame:
        return self.warehouse.read(tables.DAILY_DISTRICT_COUNTS).select(
            *_DISTRICT_DAY_KEY, *TOTAL_COLUMNS
        )


class QualityMonitor(StreamJob):
    """Counts rejected, flagged and late rows per load date.

    There is one group per day, so the state is small enough to keep in Spark's state store.
    """

    name = "quality_monitor"
    output_mode = "update"

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        # A query copies the session config at startup and commits one state store per shuffle partition.
        with setting(
            stream.sparkSession, "spark.sql.shuffle.partitions", str(_STATE_PARTITIONS)
        ):
            return super().start(stream, trigger_interval)

    def prepare(self, stream: DataFrame) -> DataFrame:
        flagged_df = stream.selectExpr(
            "CAST(loaded_at AS DATE) AS load_date",
            f"if({build_staging_filter()}, {STAGED_COLUMNS['data_quality_flag']}, NULL) AS flag",
            f"{STAGED_COLUMNS['incident_date']} AS incident_date",
        )
        is_late = f"datediff(load_date, incident_date) > {LATE_AFTER_DAYS}"
        metric_conditions = {
            "delivered_rows": "true",
            "rejected_rows": "flag IS NULL",
            **{flag.lower(): f"flag = '{flag}'" for flag in MISSING_FLAGS.values()},
            "valid_rows": f"flag = '{VALID}'",
            "late_rows": f"flag IS NOT NULL AND {is_late}",
        }
        daily_metrics_df = flagged_df.groupBy("load_date").agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in metric_conditions.items()
            )
        )
        return daily_metrics_df.withColumn(
            "valid_share", safe_divide("valid_rows", "delivered_rows")
        )

    def apply(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        quality_table = self.warehouse.keyed(
            tables.DELIVERY_QUALITY, ["day"], ["delivered_rows"]
        )
        if quality_table.manifest().covers(batch):
            # Consume the replayed micro-batch anyway: Spark only commits its state once its rows are read.
            batch_df.write.format("noop").mode("append").save()
        quality_table.merge(batch_df.withColumn("day", struct("load_date")), batch)

    def result(self) -> DataFrame:
        return self.warehouse.read(tables.DELIVERY_QUALITY).drop("day")


@job
def stream_daily_district_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the deliveries and return the daily counts per district."""
    deliveries = stream_input(spark, data_dir, DELIVERIES)
    return DailyDistrictCounts(Warehouse.scratch(spark)).catch_up(deliveries)


@job
def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the deliveries and return data quality metrics per load date."""
    deliveries = stream_input(spark, data_dir, DELIVERIES)
    return QualityMonitor(Warehouse.scratch(spark)).catch_up(deliveries)


def _compute_count_deltas(versions_df: DataFrame, sign: int) -> DataFrame:
    return versions_df.where(IS_VALID).selectExpr(
        *_DISTRICT_DAY_KEY,
        f"{sign} AS incidents",
        f"if(was_arrest_made, {sign}, 0) AS arrests",
        f"if(is_domestic_violence, {sign}, 0) AS domestic_incidents",
    )
