"""Test weighted SimHash against a reference implementation, and block tables against brute force."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
import regex
import xxhash

from blotter.llm.documents import read_documents
from blotter.llm.fingerprints import (
    fingerprint_documents,
    estimate_cosine_similarity,
    near_fingerprints,
    with_neighbors,
)
from blotter.session import create_local_df
from tests.compare import assert_same_rows
from tests.llm.corpus import create_docs_df, make_docs, generate_text
from tests.llm.test_near_dedup import generate_clustered_fingerprints, find_near_pairs


def reference_fingerprint(text):
    bit_weights = np.zeros(64, int)
    for term, count in Counter(
        regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
    ).items():
        length = min(len(term), 12)
        term_code = (xxhash.xxh64_intdigest(term.encode(), 42) * 16 + length) % 2**64
        digest = xxhash.xxh64_digest(term_code.to_bytes(8, "little"), 42)
        signs = np.where(np.unpackbits(np.frombuffer(digest, np.uint8)), 1, -1)
        bit_weights += signs * length * min(count, 3)
    return int.from_bytes(np.packbits(bit_weights > 0), "big", signed=True)


def test_fingerprints_match_reference_implementation(session, corpus_dir, docs):
    actual_df = fingerprint_documents(read_documents(session, corpus_dir))
    assert_same_rows(
        actual_df, [(doc.doc_id, reference_fingerprint(doc.text)) for doc in docs]
    )


def test_similarity_decreases_as_more_words_change(spark):
    texts = [
        f"{generate_text('kept', n_shared)} {generate_text('new', 400 - n_shared)}"
        for n_shared in (400, 380, 200, 0)
    ]
    fingerprints = dict(
        fingerprint_documents(create_docs_df(spark, make_docs(texts))).collect()
    )
    pairs_df = create_local_df(
        spark, [(fingerprints[0], fingerprints[i]) for i in range(4)], "a long, b long"
    )
    identical, edited, half_changed, unrelated = (
        row[0]
        for row in pairs_df.select(estimate_cosine_similarity("a", "b")).collect()
    )
    assert identical == 1 > edited > half_changed > unrelated >= 0


@pytest.mark.parametrize(
    "radius, key_blocks, tile_side", [(3, 3, 1000), (3, 1, 7), (5, 2, 20)]
)
def test_block_tables_find_each_near_pair_exactly_once(
    strained, radius, key_blocks, tile_side
):
    fingerprints = generate_clustered_fingerprints(400)
    fingerprints_df = create_local_df(strained, zip(fingerprints), "fingerprint bigint")
    actual = near_fingerprints(fingerprints_df, radius, key_blocks, tile_side).collect()
    expected = [
        (left, right)
        for left, right in find_near_pairs(fingerprints, radius)
        if left < right
    ]
    assert sorted(tuple(sorted(row[:2])) for row in actual) == sorted(expected)


def test_neighbors_include_duplicates_and_respect_radius(spark):
    rows = [(5, 0b0), (5, 0b0), (4, 0b111), (3, 0b1111), (None, -1), (6, None)]
    actual_df = with_neighbors(
        create_local_df(spark, rows, "doc_id bigint, fingerprint bigint")
    )
    expected_stats = [(2, 4), (2, 4), (3, 3), (1, 3), (0, None), (None, None)]
    assert_same_rows(
        actual_df,
        [row + stats for row, stats in zip(rows, expected_stats, strict=True)],
    )
