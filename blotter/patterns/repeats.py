"""Repeat incidents on the same street block."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from blotter.functions.times import seconds_between
from blotter.jobs import job
from blotter.models.staging import read_valid
from blotter.operators.running import OrderedGroups, running_max, running_sum
from blotter.storage.scratch import materialize


def compute_block_gaps(valid_df: DataFrame, days: int = 30) -> DataFrame:
    """Return each distinct event with its block's previous event, time gap and rolling event count.

    An event increments its block's count just after its timestamp and decrements it `days` days
    later. A running sum of these deltas gives every event's count in linear time, whereas a sliding
    window would rescan the whole lookback period for each event on a busy block.
    """
    with_address = valid_df.where("block_address IS NOT NULL")
    events = with_address.select(
        "block_address", "incident_datetime", "crime_id"
    ).distinct()
    expiry = f"incident_datetime + INTERVAL {24 * days:d} HOURS"
    timeline = materialize(events).selectExpr(
        "block_address",
        "crime_id",
        f"stack(3, incident_datetime, false, 0, incident_datetime, true, 1, {expiry}, true, -1)"
        " AS (moment, is_step, step)",
    )
    order_by = ["moment", "is_step", "crime_id", "step"]
    groups = OrderedGroups.of(timeline, ["block_address"], order_by).before(
        previous=running_max(when(~col("is_step"), struct("moment", "crime_id"))),
        recent=running_sum("step"),
    )
    return (
        groups.rows()
        .where("NOT is_step")
        .select(
            "block_address",
            col("moment").alias("incident_datetime"),
            "crime_id",
            col("previous.crime_id").alias("previous_crime_id"),
            seconds_between("previous.moment", "moment").alias("gap_seconds"),
            coalesce("recent", lit(0)).alias(f"events_{days}_days"),
        )
    )


@job
def repeat_incident_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each incident in the current extract, return the time since the last one on its block."""
    return compute_block_gaps(read_valid(spark, data_dir))
