"""Test weighted shard assignment and minimal data movement on layout changes."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from blotter.llm.queries import shard_slots
from blotter.llm.sharding import (
    Shard,
    place,
    build_uniform_layout,
    add_shard,
    write_shards,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import create_docs_df, make_edge_case_docs

LAYOUT = build_uniform_layout(40)
N_KEYS = 40_000


def assign_leaf_shards(spark, layout):
    assignments_df = spark.range(N_KEYS).select(place(col("id"), layout).alias("leaf"))
    return assignments_df.select("leaf.*").collect()


def reweight_layout(weights):
    return [shard._replace(weight=weights.get(shard.shard, 1.0)) for shard in LAYOUT]


def get_shard_reassignments(spark, layout):
    return [
        (a, b)
        for a, b in zip(
            assign_leaf_shards(spark, LAYOUT), assign_leaf_shards(spark, layout)
        )
        if a != b
    ]


def test_all_documents_get_contiguous_slots_per_shard(session, corpus_dir, docs):
    rows = shard_slots(session, corpus_dir).collect()
    texts = [(doc.doc_id, (doc.text or "").encode()) for doc in docs]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "key") for doc_id, text in texts
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        assert Shard(row.region, row.rack, row.shard) in LAYOUT
        assert row.grown_shard in (row.shard, 40)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {doc.doc_id for doc in docs}
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    layout = reweight_layout({0: 3.0, 7: 0.0, 39: 0.5})
    counts = Counter(leaf.shard for leaf in assign_leaf_shards(spark, layout))
    for shard in layout:
        assert counts[shard.shard] == pytest.approx(
            N_KEYS * shard.weight / 40.5, rel=0.15
        )


def test_adding_shard_moves_proportional_share_only_to_new_shard(spark):
    assert add_shard(LAYOUT) == build_uniform_layout(41)
    reassignments = get_shard_reassignments(spark, add_shard(LAYOUT))
    assert {after.shard for _, after in reassignments} == {40}
    assert len(reassignments) == pytest.approx(N_KEYS / 41, rel=0.15)


def test_reweighting_within_rack_does_not_affect_other_racks(spark):
    reassignments = get_shard_reassignments(spark, reweight_layout({5: 1.5, 6: 0.5}))
    assert {(before.rack, after.rack) for before, after in reassignments} == {(1, 1)}
    assert all(before.shard == 6 or after.shard == 5 for before, after in reassignments)


@pytest.mark.parametrize("layout", [[], LAYOUT * 2, reweight_layout({1: -1.0})])
def test_rejects_invalid_layout(spark, layout):
    with pytest.raises(ValueError):
        place(lit(1), layout)


def test_written_shards_contain_all_rows_in_slot_order(strained, tmp_path):
    write_shards(
        create_docs_df(strained, make_edge_case_docs()),
        build_uniform_layout(4, 2, 1),
        str(tmp_path / "out"),
    )
    written_rows = []
    for shard_dir in tmp_path.glob("out/region=*/rack=*/shard=*"):
        rows = pq.read_table(
            sorted(shard_dir.glob("*.parquet")), partitioning=None
        ).to_pylist()
        assert [row.pop("slot") for row in rows] == list(range(len(rows)))
        written_rows += [row.values() for row in rows]
    assert_same_rows(written_rows, make_edge_case_docs())
