"""Shard documents by hierarchical weighted rendezvous hashing, using only DataFrame functions.

Each document is assigned a region, then a rack, then a shard. At each level, every child gets an
exponentially distributed score from a hash of the document id and the child id, with the subtree's
weight as the rate, and the lowest score is selected. Shard sizes are therefore proportional to the
weights. Scores depend on nothing else, so documents never move between sibling subtrees whose
weights are unchanged.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    from_json,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from blotter.llm.documents import document_id, unnest_columns, nest_columns
from blotter.operators.numbering import with_row_number

_LEVELS = ("region", "rack", "shard")


class Shard(NamedTuple):
    """A leaf of the layout tree. A weight of 0 drains the shard."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def build_uniform_layout(
    n_shards: int, shards_per_rack: int = 5, racks_per_region: int = 4
) -> list[Shard]:
    """Return equally weighted shards, numbered from 0, filling racks and regions sequentially."""
    racks = (shard // shards_per_rack for shard in range(n_shards))
    return [
        Shard(rack // racks_per_region, rack, shard) for shard, rack in enumerate(racks)
    ]


def add_shard(layout: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """Add a shard in a new region, so that rebalancing only moves documents to the new shard.

    Adding it to an existing rack would increase the weight of that rack and its region, which
    would also move some documents to their other shards.
    """
    ids = (max(getattr(shard, level) for shard in layout) + 1 for level in _LEVELS)
    return [*layout, Shard(*ids, weight)]


def place(key: Column, layout: Sequence[Shard], seed: int = 0) -> Column:
    """Return a struct of the `region`, `rack` and `shard` assigned to `key`."""
    if len({shard.shard for shard in layout}) < len(layout):
        raise ValueError("Shard numbers must be unique")
    if any(shard.weight < 0 for shard in layout) or not any(
        shard.weight for shard in layout
    ):
        raise ValueError("Weights can't be negative, and one must be positive")

    schema = "struct<region: int, rack: int, shard: int>"
    for _ in _LEVELS:
        schema = f"array<struct<id: int, weight: double, below: {schema}>>"
    active_shards = sorted(shard for shard in layout if shard.weight > 0)
    node = from_json(
        lit(json.dumps(_build_layout_tree(active_shards, _LEVELS))), schema
    )
    for level in _LEVELS:
        node = _draw(node, xxhash64(lit(seed), lit(level), key))
    return node


def assign_shards(docs: DataFrame, layout: Sequence[Shard], seed: int = 0) -> DataFrame:
    """Add `region`, `rack`, `shard` and `slot`, a contiguous zero-based index within the shard.

    The shard depends only on `doc_id`, so rows with the same id share a shard, as do all null ids.
    Slots are ordered by a hash of the id, which randomizes the order within each shard; rows with
    the same id get consecutive slots in arbitrary order. Rows are numbered by range partition to
    avoid processing a whole shard in one task. All rows are preserved regardless of their text,
    and empty input yields no rows.
    """
    sort_key = xxhash64(lit(seed), document_id())
    assigned = nest_columns(
        docs, leaf=place(document_id(), layout, seed), turn=sort_key
    )
    numbered = with_row_number(
        assigned.select("row", "leaf.*", "turn"), ["shard", "turn"], "no"
    )
    # Small enough to broadcast: one row per shard.
    shard_offsets = broadcast(
        numbered.groupBy("shard").agg(F.min("no").alias("first_no"))
    )
    return unnest_columns(
        numbered.join(shard_offsets, "shard"),
        *_LEVELS,
        slot=col("no") - col("first_no"),
    )


def write_shards(
    docs: DataFrame, layout: Sequence[Shard], path: str, seed: int = 0
) -> None:
    """Write Parquet to the new directory `path`, partitioned by region, rack and shard."""
    sorted_docs = assign_shards(docs, layout, seed).sortWithinPartitions(
        *_LEVELS, "slot"
    )
    sorted_docs.write.partitionBy(*_LEVELS).parquet(path)


def _build_layout_tree(shards: list[Shard], levels: Sequence[str]) -> list[dict] | dict:
    if not levels:
        return {level: getattr(shards[0], level) for level in _LEVELS}
    children = (
        (child_id, list(group))
        for child_id, group in groupby(shards, attrgetter(levels[0]))
    )
    return [
        {
            "id": child_id,
            "weight": sum(shard.weight for shard in group),
            "below": _build_layout_tree(group, levels[1:]),
        }
        for child_id, group in children
    ]


def _draw(children: Column, key_hash: Column) -> Column:
    def score_child(child: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(key_hash, child["id"]), 11) + 1
        ) / 2.0**53
        return struct(-log(uniform) / child["weight"], child["below"].alias("below"))

    return array_min(transform(children, score_child))["below"]
