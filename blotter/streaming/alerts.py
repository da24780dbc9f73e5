"""Streaming jobs that emit events as if deliveries were processed in `load_seq` order.

Files may arrive out of order. When a job detects a late row that precedes one it has already
processed, it appends a correction to its earlier output for that incident.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, struct

from blotter import tables
from blotter.jobs import job
from blotter.models.crime_types import CATEGORIES, VIOLENT, severity_level
from blotter.models.staging import STAGED_COLUMNS, VALID, build_staging_filter, stage
from blotter.models.versions import VERSION_COLUMNS, deduplicate_extract
from blotter.operators.grouping import first_per_group
from blotter.operators.running import OrderedGroups, running_max
from blotter.session import run_concurrently
from blotter.sources.inputs import DELIVERIES, read_input, stream_input
from blotter.storage.scratch import materialize
from blotter.storage.table import MicroBatch
from blotter.storage.warehouse import Warehouse
from blotter.streaming.job import StreamJob

# SQL predicate matching raw rows that are valid reports of a violent crime.
_IS_VIOLENT = (
    f"primary_type IN {CATEGORIES[VIOLENT]} AND {build_staging_filter()}"
    f" AND {STAGED_COLUMNS['data_quality_flag']} = '{VALID}'"
)
_ALERT_COLUMNS = [
    "crime_id",
    "load_seq",
    "loaded_at",
    "incident_datetime",
    "primary_crime_type",
    "block_address",
]
_ARREST_COLUMNS = [*VERSION_COLUMNS, "was_arrest_made"]
_CHANGE_COLUMNS = [
    "load_seq",
    "crime_id",
    "last_updated_at",
    "arrest_before",
    "arrest_after",
]
_BOOTSTRAP_BATCH_EXPR = "-1 AS micro_batch"


class ViolentAlerts(StreamJob):
    """Emits one alert per incident, when a delivery first classifies it as a violent crime.

    State is bootstrapped from the extract, which is read only on the first run. If an earlier
    violent row arrives after the alert, it is appended with `is_correction` set and supersedes
    the original alert.
    """

    name = "violent_alerts"

    def __init__(self, warehouse: Warehouse, extract: DataFrame) -> None:
        super().__init__(warehouse)
        self._alerts = warehouse.table(tables.VIOLENT_ALERTS)
        self._known = warehouse.keyed(
            tables.KNOWN_INCIDENTS, ["crime_id"], ["micro_batch"]
        )
        if not self._known.exists():
            by_incident = extract.where("id IS NOT NULL").groupBy(
                col("id").alias("crime_id")
            )
            initial_df = by_incident.agg(
                expr(f"bool_or(({_IS_VIOLENT}) IS TRUE) AS was_violent")
            )
            self._known.merge(
                initial_df.selectExpr(
                    "*", "bigint(NULL) AS alert_seq", _BOOTSTRAP_BATCH_EXPR
                )
            )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stage(stream.where(_IS_VIOLENT), keep=["load_seq", "loaded_at"]).select(
            *_ALERT_COLUMNS
        )

    def apply(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        first_reports = materialize(
            first_per_group(batch_df, ["crime_id"], ["load_seq"])
        )
        reports_to_alert = materialize(
            first_reports.join(
                self._known.lookup(first_reports), "crime_id", "left"
            ).where(
                "was_violent IS NOT TRUE AND (alert_seq IS NULL OR load_seq < alert_seq)"
            )
        )
        alerts = reports_to_alert.select(
            *_ALERT_COLUMNS,
            severity_level().alias("severity_level"),
            isnotnull("was_violent").alias("reclassified"),
            isnotnull("alert_seq").alias("is_correction"),
        )
        self._alerts.append(alerts, batch)
        new_state = reports_to_alert.selectExpr(
            "crime_id", "was_violent", "load_seq AS alert_seq"
        )
        self._known.merge(new_state.withColumn("micro_batch", lit(batch.number)), batch)

    def result(self) -> DataFrame:
        effective_alerts = first_per_group(
            self._alerts.read(), ["crime_id"], ["load_seq"]
        )
        return effective_alerts.drop("is_correction")


class ArrestChanges(StreamJob):
    """Emits an event when an incident's arrest flag changes, ignoring stale updates.

    On the first run, state is bootstrapped from each incident's latest version in the extract. If
    a row arrives out of order, only the affected incident is replayed from its initial state.
    Events are appended with `weight` 1, and again with -1 if a replay retracts them.
    """

    name = "arrest_changes"

    def __init__(self, warehouse: Warehouse, extract: DataFrame) -> None:
        super().__init__(warehouse)
        self._changes = warehouse.table(tables.ARREST_CHANGES)
        self._applied = warehouse.table(tables.APPLIED_ARRESTS)
        self._held = warehouse.keyed(tables.ARREST_STATE, ["crime_id"], ["micro_batch"])
        if not self._held.exists():
            initial_df = deduplicate_extract(stage(extract)).withColumn(
                "initial", struct(*_ARREST_COLUMNS)
            )
            state_exprs = [
                "initial AS version",
                "bigint(NULL) AS last_seq",
                "initial",
                _BOOTSTRAP_BATCH_EXPR,
            ]
            self._held.merge(initial_df.selectExpr("crime_id", *state_exprs))

    def prepare(self, stream: DataFrame) -> DataFrame:
        staged = stage(stream, keep=["load_seq"])
        return staged.select(
            "crime_id", "load_seq", struct(*_ARREST_COLUMNS).alias("version")
        )

    def apply(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        batch_df = materialize(batch_df.withColumn("micro_batch", lit(batch.number)))
        batch_summary = batch_df.groupBy("crime_id").agg(
            F.min("load_seq").alias("first_new_seq"),
            F.max("load_seq").alias("last_new_seq"),
            F.max("version").alias("new_version"),
        )
        incidents = materialize(
            batch_summary.join(
                self._held.lookup(batch_summary), "crime_id", "left"
            ).withColumn("is_late", expr("(first_new_seq < last_seq) IS TRUE"))
        )
        events = self._events(batch_df, incidents, batch)
        run_concurrently(
            batch_df.sparkSession,
            lambda: self._changes.append(events, batch),
            lambda: self._applied.append(batch_df, batch),
        )
        new_state = incidents.selectExpr(
            "crime_id",
            "greatest(version, new_version) AS version",
            "greatest(last_seq, last_new_seq) AS last_seq",
            "initial",
            f"{batch.number} AS micro_batch",
        )
        self._held.merge(new_state, batch)

    def result(self) -> DataFrame:
        return _compute_net_changes(self._changes.read()).drop("weight")

    def _events(
        self, batch_df: DataFrame, incidents: DataFrame, batch: MicroBatch
    ) -> DataFrame:
        baseline = incidents.selectExpr(
            "crime_id", "if(is_late, initial, version) AS version"
        )
        late_incidents = incidents.where("is_late")
        if late_incidents.isEmpty():
            return _detect_arrest_changes(baseline, batch_df)
        processed = self._applied.read().where(col("micro_batch") < batch.number)
        history = processed.join(late_incidents, "crime_id", "semi")
        emitted_events = self._changes.read().join(late_incidents, "crime_id", "semi")
        retractions = emitted_events.withColumn("weight", -col("weight"))
        return _compute_net_changes(
            _detect_arrest_changes(baseline, batch_df.unionByName(history)).unionByName(
                retractions
            )
        )


@job
def stream_violent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the deliveries and return alerts for incidents newly classified as violent."""
    stream_job = ViolentAlerts(Warehouse.scratch(spark), read_input(spark, data_dir))
    return stream_job.catch_up(stream_input(spark, data_dir, DELIVERIES))


@job
def stream_arrest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the deliveries and return all arrest flag changes."""
    stream_job = ArrestChanges(Warehouse.scratch(spark), read_input(spark, data_dir))
    return stream_job.catch_up(stream_input(spark, data_dir, DELIVERIES))


def _detect_arrest_changes(baseline: DataFrame, updates: DataFrame) -> DataFrame:
    """Return change events for `updates`, starting from each incident's baseline, if any."""
    timeline = materialize(updates.unionByName(baseline, allowMissingColumns=True))
    # The last accepted version is always the running max, so no row-by-row iteration is needed.
    groups = OrderedGroups.of(timeline, ["crime_id"], ["load_seq"])
    with_previous = groups.before(held=running_max("version")).rows()
    return (
        with_previous.select("crime_id", "held", "version.*")
        .where("held IS NOT NULL AND NOT held.was_arrest_made <=> was_arrest_made")
        .where(
            "held.last_updated_at IS NULL OR last_updated_at >= held.last_updated_at"
        )
        .selectExpr(
            *_CHANGE_COLUMNS[:3],
            "held.was_arrest_made AS arrest_before",
            "was_arrest_made AS arrest_after",
            "1L AS weight",
        )
    )


def _compute_net_changes(events: DataFrame) -> DataFrame:
    return (
        events.groupBy(*_CHANGE_COLUMNS)
        .agg(F.sum("weight").alias("weight"))
        .where("weight != 0")
    )
