"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_min, coalesce, collect_set, explode, size

from blotter.operators.joins import lookup_join, materialize_for_size_stats
from blotter.storage.scratch import materialize_and_cleanup, materialize

CHUNK_EDGES = 2_000_000


def connected_components(
    edges_df: DataFrame, chunk_edges: int = CHUNK_EDGES
) -> DataFrame:
    """Return a (`node`, `component`) row for every node that has an edge to another node.

    `edges_df` has two columns of the same type, bigint or string. Duplicate edges don't affect the
    result but go to one task, so deduplicate first if there are many. A component's id is an
    arbitrary member node.

    Each iteration range-partitions the edges by node, which spreads a high-degree node's edges over
    many tasks. Each task runs union-find on its edges in chunks, choosing roots by hash. A node with
    multiple roots links them, and those links form the next iteration's graph. The graph shrinks by
    a constant factor in expectation, so even a long chain takes a logarithmic number of iterations.
    """
    return materialize_and_cleanup(
        edges_df.sparkSession, lambda: _label_iteratively(edges_df, chunk_edges)
    )


def with_component_totals(
    df: DataFrame, edges_df: DataFrame, aggregations: Mapping[str, Column]
) -> DataFrame:
    """Add aggregates over each row's connected component. `df` must have a `node` column."""
    labels_df = connected_components(edges_df)
    joined_df = lookup_join(df, labels_df, ["node"], spread_by=df.columns)
    labelled_df = materialize(
        joined_df.withColumn("component", coalesce("component", "node"))
    )
    totals_df = labelled_df.groupBy("component").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return lookup_join(
        labelled_df, totals_df, ["component"], spread_by=df.columns
    ).drop("component")


def _label_iteratively(edges_df: DataFrame, chunk_edges: int) -> DataFrame:
    labels_by_iteration = []
    for iteration in count():
        roots_df = _find_chunk_roots(edges_df, iteration, chunk_edges)
        # A node has at most one root per chunk, regardless of its degree.
        nodes_df = materialize(
            roots_df.groupBy("node").agg(collect_set("root").alias("roots"))
        )
        labels_by_iteration.append(
            nodes_df.select("node", array_min("roots").alias("component"))
        )
        multi_root_df = nodes_df.where(size("roots") > 1)
        if multi_root_df.isEmpty():
            break
        edges_df = multi_root_df.select(array_min("roots"), explode("roots")).distinct()

    labels_df = labels_by_iteration.pop()
    for previous_labels_df in reversed(labels_by_iteration):
        mapping_df = materialize_for_size_stats(labels_df).toDF("component", "merged")
        joined_df = lookup_join(
            previous_labels_df, mapping_df, ["component"], spread_by=["node"]
        )
        labels_df = joined_df.selectExpr(
            "node", "coalesce(merged, component) AS component"
        )
    return labels_df


def _find_chunk_roots(edges_df: DataFrame, seed: int, chunk_edges: int) -> DataFrame:
    bidirectional_df = (
        edges_df.toDF("one", "other")
        .selectExpr(
            "inline(array(struct(one, other), struct(other AS one, one AS other)))"
        )
        .where("one != other")
        .orderBy("one", "other")
    )

    # Nested so that it is serialized with the task and executors don't need to import it.
    def union_find(chunk: pd.DataFrame) -> pd.DataFrame:
        endpoints, nodes = pd.factorize(np.concatenate([chunk["one"], chunk["other"]]))
        priority_order = np.argsort(
            pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(seed))
        )
        src, dst = np.split(np.argsort(priority_order)[endpoints], 2)
        root = np.arange(len(nodes))
        while (unmerged := root[src] != root[dst]).any():
            src = root[src[unmerged]]
            dst = root[dst[unmerged]]
            np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
            while (root != root[root]).any():
                root = root[root]
        return pd.DataFrame(
            {"node": nodes[priority_order], "root": nodes[priority_order[root]]}
        )

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= chunk_edges:
                yield union_find(pd.concat(buffer))
                buffer = []
        if buffer:
            yield union_find(pd.concat(buffer))

    node_type = edges_df.schema[0].dataType.simpleString()
    return bidirectional_df.mapInPandas(
        process_partition, f"node {node_type}, root {node_type}"
    )
