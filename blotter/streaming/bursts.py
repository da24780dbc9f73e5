"""Sessionize incidents on each block into bursts, handling out-of-order reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_set,
    count,
    expr,
    lag,
    lit,
    when,
)

from blotter import tables
from blotter.functions.times import period_number
from blotter.jobs import job
from blotter.models.staging import filter_valid, stage
from blotter.operators.joins import lookup_join, union_all, materialize_for_size_stats
from blotter.operators.versions import DELETED_COLUMN
from blotter.session import run_concurrently
from blotter.sources.inputs import DELIVERIES, stream_input
from blotter.storage.keyed import KeyedTable
from blotter.storage.scratch import materialize
from blotter.storage.table import MicroBatch
from blotter.storage.warehouse import Warehouse
from blotter.streaming.job import StreamJob

MAX_GAP_SECONDS = 48 * 3600

_SLOT_KEY = ["block_address", "slot"]
_BURST_KEY = ["block_address", "burst_start"]
_INCIDENT_KEY = ["block_address", "crime_id"]


class BlockBursts(StreamJob):
    """Tracks bursts: two or more incidents on a block with no gap over `MAX_GAP_SECONDS`.

    Event time is split into tumbling windows (slots) of that length, so all events in a slot belong
    to the same burst. Bursts are detected and counted from per-slot aggregates, regardless of a
    block's volume or history. The incident count equals the event count, except for the few
    incidents reported with multiple timestamps; only their events are reread for deduplication.
    A late event may extend or merge bursts, and only bursts with new events are written.
    """

    name = "block_bursts"

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = filter_valid(stage(stream)).where("block_address IS NOT NULL")
        with_slot = events.withColumn(
            "slot", period_number("incident_datetime", MAX_GAP_SECONDS)
        )
        return with_slot.select(*_SLOT_KEY, "incident_datetime", "crime_id")

    def apply(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        bursts_table = self.warehouse.keyed(
            tables.BLOCK_BURSTS, _BURST_KEY, ["micro_batch"]
        )
        event_log = self.warehouse.keyed(tables.BLOCK_EVENTS, _INCIDENT_KEY)
        slots_table = self.warehouse.keyed(tables.SLOT_AGGREGATES, ["block_address"])
        retimed_table = self.warehouse.keyed(tables.RETIMED_EVENTS, _SLOT_KEY)
        batch_id = lit(batch.number)

        events = materialize(_with_earlier_events(batch_df, event_log))
        new_events = events.where("is_new").drop("is_new")
        run_concurrently(
            batch_df.sparkSession,
            lambda: slots_table.merge(
                _aggregate_slots(new_events).withColumn("micro_batch", batch_id), batch
            ),
            lambda: retimed_table.merge(_find_newly_retimed_events(events), batch),
        )
        slots = materialize(
            _get_changed_burst_slots(slots_table.lookup(new_events), batch.number)
        )
        changes = _aggregate_bursts(slots, retimed_table.lookup(slots)).withColumn(
            DELETED_COLUMN, lit(False)
        )
        if bursts_table.exists():
            changes = union_all(
                [changes, _tombstone_merged_bursts(bursts_table, slots)]
            )
        bursts_table.merge(changes.withColumn("micro_batch", batch_id), batch)
        event_log.merge(new_events, batch)

    def result(self) -> DataFrame:
        return self.warehouse.read(tables.BLOCK_BURSTS).drop("micro_batch")


@job
def stream_block_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the deliveries and return the bursts on each block."""
    deliveries = stream_input(spark, data_dir, DELIVERIES)
    return BlockBursts(Warehouse.scratch(spark)).catch_up(deliveries)


def _with_earlier_events(batch_df: DataFrame, event_log: KeyedTable) -> DataFrame:
    """Return all distinct events for the batch's incidents, flagging unseen ones as `is_new`."""
    events = batch_df.withColumn("is_new", lit(True))
    if event_log.exists():
        events = events.unionByName(
            event_log.lookup(batch_df).withColumn("is_new", lit(False))
        )
    return events.groupBy(*batch_df.columns).agg(bool_and("is_new").alias("is_new"))


def _aggregate_slots(events: DataFrame) -> DataFrame:
    return events.groupBy(*_SLOT_KEY).agg(
        F.min("incident_datetime").alias("first"),
        F.max("incident_datetime").alias("last"),
        count("*").alias("events"),
    )


def _find_newly_retimed_events(events: DataFrame) -> DataFrame:
    """Return events newly found in this batch to belong to an incident with multiple timestamps."""
    event_counts = events.groupBy(*_INCIDENT_KEY).agg(
        count("*").alias("times"), expr("count_if(NOT is_new) AS earlier_times")
    )
    retimed = materialize_for_size_stats(event_counts.where("times > 1"))
    joined = lookup_join(
        events, retimed, _INCIDENT_KEY, "inner", spread_by=["incident_datetime"]
    )
    return joined.where("is_new OR earlier_times = 1").select(*_SLOT_KEY, "crime_id")


def _get_changed_burst_slots(slot_aggregates: DataFrame, batch_id: int) -> DataFrame:
    """Return all slots, with their `burst_start`, for bursts with new events in this batch."""
    slots = slot_aggregates.groupBy(*_SLOT_KEY).agg(
        F.min("first").alias("first"),
        collect_set("first").alias("firsts_so_far"),
        F.max("last").alias("last"),
        F.sum("events").alias("events"),
        F.max("micro_batch").alias("micro_batch"),
    )
    block_window = Window.partitionBy("block_address").orderBy("slot")
    gap = col("first") - lag("last").over(block_window)
    is_same_burst = gap <= expr(f"INTERVAL {MAX_GAP_SECONDS} SECONDS")
    return (
        slots.withColumn("opening", when(is_same_burst, None).otherwise(col("first")))
        .withColumn("burst_start", F.max("opening").over(block_window))
        .withColumn(
            "changed_in", F.max("micro_batch").over(Window.partitionBy(*_BURST_KEY))
        )
        .where(col("changed_in") == batch_id)
        .select(*_SLOT_KEY, "burst_start", "firsts_so_far", "last", "events")
    )


def _aggregate_bursts(slots: DataFrame, retimed_events: DataFrame) -> DataFrame:
    """Aggregate slots into one row per burst, keeping bursts with multiple distinct incidents."""
    joined = lookup_join(
        retimed_events, slots, _SLOT_KEY, "inner", spread_by=["crime_id"]
    )
    adjustments = joined.groupBy(*_BURST_KEY, "crime_id").agg(
        expr("1 - count(*) AS incidents")
    )
    partial_counts = union_all(
        [slots.withColumn("incidents", col("events")), adjustments]
    )
    bursts = partial_counts.groupBy(*_BURST_KEY).agg(
        F.max("last").alias("burst_end"),
        F.sum("events").alias("events"),
        F.sum("incidents").alias("incidents"),
    )
    return bursts.where("incidents > 1")


def _tombstone_merged_bursts(bursts_table: KeyedTable, slots: DataFrame) -> DataFrame:
    """Return tombstones for stored bursts that have merged into a burst with an earlier start."""
    candidates = slots.selectExpr(
        "block_address", "burst_start", "explode(firsts_so_far) AS first"
    )
    stale_keys = (
        candidates.where("first > burst_start")
        .select("block_address", "first")
        .toDF(*_BURST_KEY)
    )
    return bursts_table.lookup(stale_keys).select(
        *_BURST_KEY, lit(True).alias(DELETED_COLUMN)
    )
