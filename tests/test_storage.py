"""Test that table writes are atomic and scratch files use the configured checkpoint directory."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from blotter import tables
from blotter.session import create_local_df, run_concurrently
from blotter.storage.keyed import KeyedTable
from blotter.storage.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    passing_steps,
    get_checkpoint_dir,
)
from blotter.storage.table import MicroBatch, Delivery, MissingTableError, Table
from blotter.storage.warehouse import Warehouse
from tests.compare import assert_same_rows


def make_ids_df(spark, *values):
    return create_local_df(spark, [(value,) for value in values], "id bigint").coalesce(
        1
    )


def make_versions_df(spark, *rows):
    return create_local_df(
        spark, rows, "id int, version int, is_deleted boolean"
    ).coalesce(1)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"))


@pytest.fixture
def keyed_table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), ["id"], ["version"])


@pytest.fixture
def with_shared_folder(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_SETTING, str(tmp_path))
    return session


def test_reading_unwritten_table_raises(table):
    with pytest.raises(MissingTableError):
        table.read()


def test_reader_keeps_snapshot_when_table_is_replaced(spark, table):
    table.replace(make_ids_df(spark, 1))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 1 AS id"))
    assert_same_rows(snapshot_df, [(1,)])
    assert_same_rows(table.read(), [(2,)])
    assert len(table.unused_folders()) == 1


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(make_ids_df(spark, 1))
    failing_df = spark.range(8).selectExpr(
        "if(id = 7, raise_error('lost executor'), id) AS id"
    )
    with pytest.raises(Exception, match="lost executor"):
        table.replace(failing_df)
    assert_same_rows(table.read(), [(1,)])


def test_pre_commit_validation_sees_new_rows_while_readers_see_old_rows(spark, table):
    def reject_write(written_df):
        assert_same_rows(written_df, [(2,)])
        assert_same_rows(table.read(), [(1,)])
        raise ValueError("refused")

    table.replace(make_ids_df(spark, 1))
    with pytest.raises(ValueError, match="refused"):
        table.replace(make_ids_df(spark, 2), gate=reject_write)
    assert_same_rows(table.read(), [(1,)])


def test_write_conflict_fails_later_commit(spark, table):
    with pytest.raises(FileExistsError):
        table.replace(
            make_ids_df(spark, 1), gate=lambda _: table.replace(make_ids_df(spark, 2))
        )
    assert_same_rows(table.read(), [(2,)])


def test_batch_append_is_idempotent_after_compaction(spark, table):
    table.append(make_ids_df(spark, 1), MicroBatch("feed", 0))
    table.append(make_ids_df(spark, 1), MicroBatch("other feed", 0))
    assert_same_rows(spark.sql(table.select_sql("default")), [(1,), (1,)])
    assert len(table.compact().folders) == 1
    table.append(make_ids_df(spark, 1), MicroBatch("feed", 0))
    assert_same_rows(table.read(), [(1,), (1,)])
    with pytest.raises(ValueError, match="has the columns"):
        table.append(make_ids_df(spark, 1).toDF("other"))


def test_manifest_returns_latest_version(spark, table):
    for version in range(1, 11):
        table.link("elsewhere", make_ids_df(spark).schema)
        assert table.manifest().version == version


def test_merge_upserts_and_deletes_but_ignores_stale_versions(spark, keyed_table):
    keyed_table.merge(
        make_versions_df(spark, (1, 5, False), (2, 5, False), (4, None, False))
    )
    changes_df = make_versions_df(
        spark, (1, 4, False), (2, 7, True), (3, 1, False), (4, 1, False)
    )
    keyed_table.merge(changes_df, MicroBatch("feed", 1))
    assert_same_rows(keyed_table.lookup(changes_df.where("id < 3")), [(1, 5)])
    keyed_table.compact()
    keyed_table.merge(make_versions_df(spark, (2, 6, False)), MicroBatch("feed", 2))
    assert_same_rows(keyed_table.read(), [(1, 5), (3, 1), (4, 1)])


@pytest.mark.parametrize("base_rows, keeps_base", [(4, False), (50_000, True)])
def test_small_increments_are_merged_without_rewriting_large_base(
    spark, keyed_table, base_rows, keeps_base
):
    columns = ["CAST(id AS INT) AS id", "0 AS version", "false AS is_deleted"]
    keyed_table.merge(spark.range(base_rows, numPartitions=1).selectExpr(*columns))
    [base_folder] = keyed_table.manifest().folders
    for batch_no in (1, 2):
        changes_df = make_versions_df(spark, (0, batch_no, False), (batch_no, 1, False))
        keyed_table.merge(changes_df, MicroBatch("feed", batch_no))
    folders = keyed_table.manifest().folders
    assert (base_folder in folders, len(folders)) == (keeps_base, 1 + keeps_base)
    assert_same_rows(
        keyed_table.read().where("id < 4"), [(0, 2), (1, 1), (2, 1), (3, 0)]
    )


@pytest.mark.parametrize("base_rows", [4, 50_000], ids=["rewritten base", "kept base"])
def test_merge_backlog_publishes_one_snapshot_per_batch(spark, keyed_table, base_rows):
    columns = ["CAST(id AS INT) AS id", "5 AS version", "false AS is_deleted"]
    keyed_table.merge(spark.range(base_rows, numPartitions=1).selectExpr(*columns))
    keyed_table.merge(make_versions_df(spark, (0, 8, False)))
    batches = {
        None: {1: 9, -1: None},
        1: {0: 7, 1: 6, 2: 4},
        2: {1: 7, 2: 6, -1: 1},
        3: {0: 6},
    }
    rows = [
        (*row, False, batch_no)
        for batch_no, versions in batches.items()
        for row in versions.items()
    ]
    changes_df = create_local_df(
        spark, rows, "id int, version int, is_deleted boolean, no int"
    )
    keyed_table.merge_backlog(
        changes_df, [Delivery(batch_no, 1, 1) for batch_no in (3, 1, None, 2)], "no"
    )

    snapshots = [
        dict(keyed_table.read(version).where("id < 3").collect())
        for version in (3, 4, 5, 6)
    ]
    before_batch_2 = {-1: None, 0: 8, 1: 9, 2: 5}
    after_batch_2 = {-1: 1, 0: 8, 1: 9, 2: 6}
    assert snapshots == [before_batch_2, before_batch_2, after_batch_2, after_batch_2]


def test_publish_updates_catalog(spark, warehouse):
    years_df = create_local_df(spark, [(1, 2020), (2, 2021)], "id int, year int")
    for df in (years_df, years_df.where("id > 5")):
        warehouse.publish(tables.FACT, df, partition_by="year")
        assert_same_rows(spark.table(warehouse.catalog_name(tables.FACT)), df)


def test_register_all_adds_merged_tables_and_views_to_new_catalog(spark, warehouse):
    fact_table = warehouse.keyed(tables.FACT, ["id"], ["version"])
    fact_table.merge(
        make_versions_df(spark, (1, 1, False), (2, 1, False), (3, 1, False))
    )
    fact_table.merge(make_versions_df(spark, (1, 2, False), (2, 2, True)))
    warehouse.publish_view(tables.DIM_CASE, tables.FACT, ["-id AS id"], "version > 1")

    Warehouse(spark, warehouse.root, catalog_prefix="reopened_").register_all()
    assert_same_rows(spark.table("reopened_dw.fact_incidents"), [(1, 2), (3, 1)])
    assert_same_rows(spark.table("reopened_dw.dim_case"), [(-1,)])


@pytest.mark.parametrize(
    "routes", [{"facts": "../up"}, {"facts": " "}, {"no_such_layer": "dw"}]
)
def test_warehouse_rejects_invalid_layer_routes(spark, tmp_path, routes):
    with pytest.raises(ValueError, match="Can't route"):
        Warehouse(spark, str(tmp_path), routes)


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(cluster_session)


def test_checkpoints_use_shared_dir_and_only_temporary_ones_are_deleted(
    with_shared_folder, tmp_path
):
    session = with_shared_folder
    retained_df = materialize(make_ids_df(session, 1))
    with passing_steps(session):
        run_concurrently(session, lambda: materialize(retained_df))
        assert len(list(tmp_path.rglob("*.parquet"))) == 2
    assert len(list(tmp_path.rglob("*.parquet"))) == 1
    assert_same_rows(retained_df, [(1,)])
