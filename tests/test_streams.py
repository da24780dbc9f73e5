"""Streaming tests with multiple micro-batches, including failures between writes within a batch."""

from __future__ import annotations

from datetime import datetime
from itertools import product

import pytest
from pyspark.errors import StreamingQueryException

from blotter import tables
from blotter.sources.inputs import CSV_LINES, DELIVERIES, read_input, stream_input
from blotter.storage.warehouse import Warehouse
from blotter.streaming.alerts import ArrestChanges, ViolentAlerts
from blotter.streaming.bursts import BlockBursts
from blotter.streaming.counts import DailyDistrictCounts, QualityMonitor
from blotter.streaming.ingest import CsvLoader, DeliveryStager, IncidentMerger
from tests.ahead import submit_selected_cases
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_reference_sql, assert_same_rows
from tests.faults import FlakyWarehouse
from tests.rows import (
    make_date_overrides,
    make_delivery_rows,
    make_incident,
    make_raw_df,
    write_tables,
)

# Reference SQL statement -> (stream class that must match its result, last table the stream writes).
STREAMS = {
    "stream_csv_files": (CsvLoader, tables.LOADED_FILES),
    "stream_stage_incidents": (DeliveryStager, tables.UNPARSEABLE_DELIVERIES),
    "stream_upsert_incidents": (IncidentMerger, tables.CURRENT_INCIDENTS),
    "stream_daily_district_counts": (DailyDistrictCounts, tables.COUNTED_VERSIONS),
    "stream_quality_monitor": (QualityMonitor, tables.DELIVERY_QUALITY),
    "stream_block_bursts": (BlockBursts, tables.BLOCK_EVENTS),
    "stream_violent_alerts": (ViolentAlerts, tables.KNOWN_INCIDENTS),
    "stream_arrest_changes": (ArrestChanges, tables.ARREST_STATE),
}
ALERT_STREAMS = ("stream_violent_alerts", "stream_arrest_changes")


@pytest.fixture(scope="module")
def checks(request, spark, tmp_path_factory):
    rows_by_table = generate_edge_case_tables(seed=2)
    reversed_rows = {name: rows[::-1] for name, rows in rows_by_table.items()}
    input_dirs = {
        "mixed": write_tables(tmp_path_factory.mktemp("mixed"), rows_by_table, files=3),
        "in order": write_tables(
            tmp_path_factory.mktemp("in-order"), rows_by_table, 3, dealt=False
        ),
        "reversed": write_tables(
            tmp_path_factory.mktemp("reversed"), reversed_rows, 3, dealt=False
        ),
    }

    def check_restart(statement, landing):
        stream_cls, last_table = STREAMS[statement]
        warehouse = FlakyWarehouse.scratch(spark)
        input_dir = input_dirs[landing]
        extract_args = (
            [read_input(spark, input_dir)] if statement in ALERT_STREAMS else []
        )
        source = CSV_LINES if stream_cls is CsvLoader else DELIVERIES

        def run_stream():
            stream_df = stream_input(spark, input_dir, source, files_per_batch=1)
            return stream_cls(warehouse, *extract_args).catch_up(stream_df)

        warehouse.stop_before(last_table, batch_no=1)
        with pytest.raises(StreamingQueryException, match="Stopped before"):
            run_stream()
        assert_matches_reference_sql(run_stream(), input_dir, statement)
        assert warehouse.table(last_table).manifest().batches == {stream_cls.name: 2}

    yield from submit_selected_cases(
        request, test_a_restarted_stream_ends_like_one_batch, check_restart
    )


@pytest.mark.parametrize(
    "statement, landing",
    [*product(STREAMS, ["mixed"]), *product(ALERT_STREAMS, ["in order", "reversed"])],
)
def test_a_restarted_stream_ends_like_one_batch(request, checks, statement, landing):
    checks[request.node.name].result()


def test_quality_monitor_limits_state_store_partitions(spark, awkward_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2000")
    monitor = QualityMonitor(Warehouse(session, str(tmp_path)))
    query = monitor.start(stream_input(session, awkward_dir, DELIVERIES))
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] < 10
    assert session.conf.get("spark.sql.shuffle.partitions") == "2000"


def test_late_event_merges_bursts_and_counts_retimed_incident_once(strained, tmp_path):
    def make_event(incident_id, day):
        return make_incident(incident_id, **make_date_overrides(datetime(2025, 3, day)))

    early_events = [
        make_event(1, 5),
        make_event(2, 7),
        make_event(3, 11),
        make_event(4, 12),
    ]
    late_events = [
        make_event(1, 9),
        make_event(2, 7),
        make_event(5, 20),
        make_event(5, 21),
    ]
    input_dir = write_tables(
        tmp_path,
        {DELIVERIES: make_delivery_rows(early_events, late_events)},
        files=2,
        dealt=False,
    )
    stream_df = stream_input(strained, input_dir, DELIVERIES, files_per_batch=1)
    bursts_df = (
        BlockBursts(Warehouse.scratch(strained))
        .catch_up(stream_df)
        .drop("block_address")
    )
    assert_same_rows(bursts_df, [(datetime(2025, 3, 5), datetime(2025, 3, 12), 5, 4)])


def test_late_row_retracts_invalidated_arrest_change(spark, warehouse, tmp_path):
    reversed_rows = make_delivery_rows(
        [make_incident(arrest=True)], [make_incident(arrest=True)]
    )[::-1]
    input_dir = write_tables(
        tmp_path, {DELIVERIES: reversed_rows}, files=2, dealt=False
    )
    stream_df = stream_input(spark, input_dir, DELIVERIES, files_per_batch=1)
    net_changes_df = ArrestChanges(
        warehouse, make_raw_df(spark, make_incident())
    ).catch_up(stream_df)
    assert_same_rows(net_changes_df.select("load_seq", "arrest_after"), [(0, True)])
    changelog_df = warehouse.read(tables.ARREST_CHANGES).select("load_seq", "weight")
    assert_same_rows(changelog_df, [(10, 1), (10, -1), (0, 1)])


def test_stager_quarantines_unparseable_dates(spark, warehouse, tmp_path):
    rows = make_delivery_rows(
        [
            make_incident(1),
            make_incident(2, date_text="soon"),
            make_incident(3, date_text=None),
        ]
    )
    stream_df = stream_input(
        spark, write_tables(tmp_path, {DELIVERIES: rows}), DELIVERIES
    )
    assert_same_rows(
        DeliveryStager(warehouse).catch_up(stream_df).select("crime_id"), [(1,), (3,)]
    )
    quarantined_df = warehouse.read(tables.UNPARSEABLE_DELIVERIES)
    assert_same_rows(quarantined_df.select("id", "date_text"), [(2, "soon")])
