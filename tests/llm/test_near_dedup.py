"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from blotter.llm.bk_tree import BKTree
from blotter.llm.near_dedup import (
    drop_near_duplicates,
    build_fingerprint_edges,
    shingle_fingerprint,
)
from blotter.llm.queries import near_duplicates
from blotter.session import create_local_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    Doc,
    ascii_lower,
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    split_words,
)


def reference_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes), strict=True)
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def find_near_pairs(fingerprints, radius):
    return {
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    }


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def generate_clustered_fingerprints(n_points):
    """Generate signed fingerprints, most within a small Hamming distance of another."""
    rng = random.Random(n_points)
    points = [0, 2**64 - 1]
    while len(points) < n_points:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 2, 3, 4, 30]))
        )
        points.append(rng.choice(points) ^ flip_mask)
    return sorted({point - 2**63 for point in points})


def test_groups_match_pairwise_reference(session, corpus_dir, docs):
    fingerprints = [reference_simhash(doc.text) for doc in docs]
    components = reference_components(
        fingerprints, find_near_pairs(set(fingerprints), 2)
    )
    id_fingerprints = [
        (doc.doc_id, fp)
        for doc, fp in zip(docs, fingerprints)
        if doc.doc_id is not None
    ]
    min_ids = [
        min(
            (doc_id for doc_id, fp in id_fingerprints if fp in components[doc_fp]),
            default=None,
        )
        for doc_fp in fingerprints
    ]
    expected = zip(
        (doc.doc_id for doc in docs),
        map("{:016x}".format, fingerprints),
        min_ids,
        strict=True,
    )
    assert_same_rows(near_duplicates(session, corpus_dir), expected)


def test_edge_case_corpus_has_near_duplicates_with_distinct_fingerprints():
    fingerprints = {reference_simhash(doc.text) for doc in make_edge_case_docs()}
    assert any(a != b for a, b in find_near_pairs(fingerprints, 2))


def test_short_text_fingerprint_is_xxhash64_of_normalized_words(spark):
    docs_df = create_docs_df(spark, [Doc(1, " Ärger\tNOW ")]).withColumn(
        "found", shingle_fingerprint()
    )
    assert docs_df.selectExpr("found = xxhash64('Ärger now')").first()[0]


@pytest.mark.parametrize("radius", [0, 2, 7, 64])
def test_bk_tree_radius_search_matches_brute_force(radius):
    points = np.array(generate_clustered_fingerprints(600)).view(np.uint64)
    tree = BKTree.of(np.tile(points, 2))
    query_idx, node_idx = np.concatenate(list(tree.search(points, radius)), axis=1)
    actual = list(
        zip(points[query_idx].tolist(), tree.nodes[node_idx].tolist(), strict=True)
    )
    assert sorted(actual) == sorted(find_near_pairs(points.tolist(), radius))


@pytest.mark.parametrize(
    "which, join", [("spark", "BroadcastHash"), ("strained", "SortMerge")]
)
def test_oversized_shards_preserve_components_with_either_join_strategy(
    request, capsys, which, join
):
    points = generate_clustered_fingerprints(400)
    fingerprints_df = create_local_df(
        request.getfixturevalue(which), zip(points), "fingerprint bigint"
    )
    edges_df = build_fingerprint_edges(fingerprints_df, max_distance=2, tree_nodes=8)
    edges_df.explain()
    assert join in capsys.readouterr().out
    assert reference_components(points, edges_df.collect()) == reference_components(
        points, find_near_pairs(points, 2)
    )


def test_deduplication_keeps_one_row_per_group(strained):
    article = generate_text("article", 2000)
    expected = [
        Doc(3, f"{article} more"),
        Doc(8, generate_text(8, 9), "de"),
        Doc(8, "own"),
        Doc(None, "alone"),
    ]
    duplicates = [
        Doc(5, article),
        Doc(None, article),
        Doc(8, generate_text(8, 9), "en"),
        expected[1],
        expected[3],
    ]
    assert_same_rows(
        drop_near_duplicates(create_docs_df(strained, duplicates + expected)), expected
    )
