"""Cluster near-duplicate documents using SimHash fingerprints and BK-tree search."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from blotter.llm.bk_tree import BKTree
from blotter.llm.documents import (
    document_key,
    stored,
    text_bytes,
    unnest_columns,
    nest_columns,
)
from blotter.operators.components import connected_components
from blotter.operators.grouping import first_per_group
from blotter.operators.joins import fits_broadcast, lookup_join
from blotter.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_TREE_NODES = 4096

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tree_nodes: int = MAX_TREE_NODES,
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` and near-duplicate group (`component_id`).

    Groups are the connected components of fingerprints within Hamming distance `max_distance`.
    A group's id is its smallest `doc_id`, which is null only if all its ids are. Null and empty
    texts have fingerprint 0 and are grouped normally. Duplicate rows are preserved, a shared id
    alone does not link rows, and other columns are ignored. Texts may have any length.
    `tree_nodes` affects only task size, not the result.
    """
    members = _assign_duplicate_groups(docs, shingle_words, max_distance, tree_nodes)
    return members.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, preserving all columns.

    The row with the smallest id is kept. Ties are broken by text hash, then by the other columns.
    """
    members = _assign_duplicate_groups(
        docs, shingle_words, max_distance, MAX_TREE_NODES
    )
    leader_counts = materialize(members.where("key = leader").groupBy("key").count())
    keyed_docs = nest_columns(docs, key=document_key())

    def filter_by_keys(keys: DataFrame) -> DataFrame:
        return lookup_join(
            keyed_docs, keys.select("key"), ["key"], "inner", skewed_like=members
        )

    deduped = filter_by_keys(leader_counts.where("count = 1"))
    duplicate_keys = leader_counts.where("count > 1")
    if not duplicate_keys.isEmpty():
        tiebreakers = [col("row").cast("string")]
        deduped = deduped.unionByName(
            first_per_group(filter_by_keys(duplicate_keys), ["key"], tiebreakers)
        )
    return unnest_columns(deduped)


def shingle_fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of `text`: the bits set in more than half of its shingle hashes.

    A shingle is `shingle_words` consecutive words, ASCII-lowercased and joined by spaces; a shorter
    text forms a single shingle. Shingles are hashed with XXH64, seeded like Spark's `xxhash64`.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return arrow_udf(compute_fingerprints, "bigint")(text_bytes())


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, tree_nodes: int = MAX_TREE_NODES
) -> DataFrame:
    """Return edges giving the same components as all distinct pairs within `max_distance`.

    When split into `max_distance` + 1 bit blocks, two such fingerprints share at least one block.
    Each fingerprint is therefore assigned to one shard per block and searched only in those shards'
    trees. Trees are built on the executors. They are broadcast if their measured size is within
    Spark's broadcast threshold; otherwise they are shuffle-joined to their searches.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("Fingerprints can be linked at distances from 0 to 63")
    trees = materialize(
        _shard_fingerprints(fingerprints, max_distance + 1, tree_nodes)
        .groupBy("shard", "tree_no", "n_trees")
        .applyInArrow(
            _build_tree, "shard long, tree_no long, n_trees long, tree binary"
        )
    )
    searches = trees.select(
        "shard",
        explode(sequence("tree_no", col("n_trees") - 1)).alias("tree_no"),
        col("tree").alias("queries"),
    )
    if fits_broadcast(trees):
        searches = searches.repartition("shard", "tree_no")
        trees = broadcast(trees)
    tree_pairs = searches.join(trees, ["shard", "tree_no"]).select("queries", "tree")
    return tree_pairs.mapInArrow(
        partial(_find_edges, max_distance), "one long, other long"
    )


@stored
def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, tree_nodes: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `leader` (the key of its group's first row)."""
    fingerprint = shingle_fingerprint(shingle_words).alias("fingerprint")
    fingerprinted = materialize(docs.select(document_key().alias("key"), fingerprint))
    min_key = F.min(struct(isnull("key.doc_id").alias("comes_last"), "key")).alias(
        "first"
    )
    distinct_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(min_key)
    )

    edges = materialize(
        build_fingerprint_edges(distinct_fingerprints, max_distance, tree_nodes)
    )
    components = connected_components(edges).toDF("fingerprint", "component")
    members = components.join(distinct_fingerprints, "fingerprint")
    leaders = materialize(
        members.groupBy("component").agg(F.min("first").alias("first_of_all"))
    )
    with_leaders = lookup_join(
        components, leaders, ["component"], "inner", spread_by=["fingerprint"]
    )
    groups = distinct_fingerprints.join(with_leaders, "fingerprint", "left").select(
        "fingerprint", coalesce("first_of_all", "first")["key"].alias("leader")
    )
    return lookup_join(
        fingerprinted, materialize(groups), ["fingerprint"], "inner", spread_by=["key"]
    )


def _shard_fingerprints(
    fingerprints: DataFrame, n_blocks: int, tree_nodes: int
) -> DataFrame:
    """Assign shards averaging `tree_nodes` / 4 rows, splitting skewed shards into several trees."""
    n_shards = max(1, math.ceil(4 * n_blocks * fingerprints.count() / tree_nodes))
    shard_exprs = []
    for low, high in pairwise(64 * block // n_blocks for block in range(n_blocks + 1)):
        bits = shiftrightunsigned(shiftleft("fingerprint", 64 - high), 64 - high + low)
        shard_exprs.append(pmod(xxhash64(lit(low), bits), lit(n_shards)))
    sharded = fingerprints.select(
        "fingerprint", explode(array(*shard_exprs)).alias("shard")
    )
    tree_counts = sharded.groupBy("shard").agg(
        ceil(count("*") / tree_nodes).alias("n_trees")
    )
    skewed_shards = materialize(tree_counts.where("n_trees > 1"))
    joined = lookup_join(
        sharded, skewed_shards, ["shard"], spread_by=["fingerprint"]
    ).fillna(1, "n_trees")
    return joined.withColumn("tree_no", pmod(xxhash64("fingerprint"), "n_trees"))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def _build_tree(rows: pa.Table) -> pa.Table:
    tree = BKTree.of(rows["fingerprint"].to_numpy().view(np.uint64))
    keys = rows.drop_columns("fingerprint").slice(0, 1)
    return keys.append_column("tree", pa.array([np.stack(tree).tobytes()]))


def _deserialize_tree(serialized: pa.Scalar) -> BKTree:
    return BKTree(*np.frombuffer(serialized.as_py(), np.uint64).reshape(2, -1))


def _find_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each search's matches incrementally and emit one edge per linked fingerprint."""
    for batch in batches:
        for serialized_queries, serialized_tree in zip(
            batch["queries"], batch["tree"], strict=True
        ):
            queries = _deserialize_tree(serialized_queries).nodes
            tree = _deserialize_tree(serialized_tree)
            vertices = np.concatenate([queries, tree.nodes]).view(np.int64)
            roots = np.arange(len(vertices))
            for query_indices, node_indices in tree.search(queries, max_distance):
                roots = _union_components(
                    roots, query_indices, len(queries) + node_indices
                )
            edges = np.stack([vertices, vertices[roots]])
            src, dst = np.unique(edges[:, edges[0] != edges[1]], axis=1)
            yield pa.record_batch({"one": src, "other": dst})


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    while (needs_merge := roots[src] != roots[dst]).any():
        src = roots[src[needs_merge]]
        dst = roots[dst[needs_merge]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
