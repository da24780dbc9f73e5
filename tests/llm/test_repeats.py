"""Test word- and byte-level substring deduplication against a sliding-window reference."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256
from itertools import compress
from os.path import commonprefix

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from blotter import sqlspec
from blotter.llm import repeats
from blotter.llm.queries import repeated_bytes, repeated_passages
from blotter.llm.substring_dedup import remove_repeated_passages
from blotter.llm.suffix_dedup import (
    longest_previous_factors,
    remove_repeated_bytes,
    sort_strings,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import Doc, create_docs_df, make_docs, generate_text


def reference_spans(texts, length, keep_first=False):
    """Yield the spans to remove from each text, given as a sequence of words or bytes."""

    def hash_windows(text):
        return (
            hash(text[start : start + length])
            for start in range(len(text) - length + 1)
        )

    counts = Counter(window for text in texts for window in hash_windows(text))
    seen = set()
    for text in texts:
        removal_mask = bytearray(len(text))
        for start, window in enumerate(hash_windows(text)):
            if window in seen if keep_first else counts[window] > 1:
                removal_mask[start : start + length] = b"x" * length
            if keep_first:
                seen.add(window)
        yield [match.span() for match in re.finditer(b"x+", removal_mask)]


def collect_spans(df):
    rows = sorted(df.select("doc_id", "spans").collect())
    return [list(map(tuple, row.spans)) for row in rows]


def generate_texts_with_repeats(seed):
    """Generate texts with variable-length repeats, periodic runs and exact duplicates."""
    rng = random.Random(seed)
    texts = ["".join(rng.choices("abcd", k=40))]
    for _ in range(120):
        parts = []
        for _ in range(rng.randint(0, 5)):
            source = rng.choice(texts)
            start = rng.randrange(20)
            copied = source[start : start + rng.randint(5, 25)]
            generated = "".join(rng.choices("abcd", k=rng.randint(1, 20)))
            parts.append(
                rng.choice(
                    [
                        copied,
                        copied,
                        generated,
                        generated,
                        generated[:3] * rng.randint(2, 9),
                    ]
                )
            )
        texts.append(rng.choice(texts) if rng.random() < 0.1 else "".join(parts))
    return texts


def test_repeated_passages_match_sql_spec(session, corpus_dir):
    conn = duckdb.connect()
    conn.register("documents", pq.read_table(f"{corpus_dir}/documents.parquet"))
    expected = conn.execute(sqlspec.statement("repeated_passages")).fetchall()
    assert_same_rows(repeated_passages(session, corpus_dir), expected)


def test_repeated_bytes_match_sliding_window_reference(session, corpus_dir, docs):
    texts = [(doc.text or "").encode() for doc in docs]
    expected = []
    for doc, text, spans in zip(docs, texts, reference_spans(texts, 200), strict=True):
        keep_mask = np.ones(len(text), bool)
        for start, end in spans:
            keep_mask[start:end] = False
        kept_bytes = bytes(compress(text, keep_mask))
        counts = len(text), len(text) - len(kept_bytes), len(spans)
        expected.append((doc.doc_id, *counts, sha256(kept_bytes).hexdigest()))
    assert_same_rows(repeated_bytes(session, corpus_dir), expected)


@pytest.mark.parametrize(
    "length, keep_first, limit", [(9, False, 3), (8, True, 3), (11, True, 99)]
)
@pytest.mark.parametrize(
    "remove, joint", [(remove_repeated_passages, " "), (remove_repeated_bytes, "")]
)
def test_spans_match_reference_with_split_groups_and_small_chunks(
    spark, monkeypatch, remove, joint, length, keep_first, limit
):
    for name, size in {
        "_PASSAGE_WINDOWS": 17,
        "_BUNDLE_BYTES": 900,
        "_LOT_SEGMENTS": 40,
    }.items():
        monkeypatch.setattr(repeats, name, size)
    texts = generate_texts_with_repeats(length)
    result_df = remove(
        create_docs_df(spark, make_docs(map(joint.join, texts))),
        length,
        keep_first,
        limit,
    )
    assert collect_spans(result_df) == list(reference_spans(texts, length, keep_first))


@pytest.mark.parametrize(
    "remove, unit", [(remove_repeated_passages, "a "), (remove_repeated_bytes, "a")]
)
def test_long_run_of_identical_units_keeps_only_first(spark, remove, unit):
    result_df = remove(
        create_docs_df(spark, make_docs([unit * 10**6])), keep_first=True
    )
    assert collect_spans(result_df) == [[(1, 10**6)]]


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_heavily_duplicated_texts_are_spread_across_partitions(strained, remove):
    long_text = generate_text("copied", 60)
    result_df = remove(
        create_docs_df(strained, make_docs([None, "too short", long_text] * 100)),
        keep_first=False,
    )
    rows = result_df.selectExpr(
        "text", "n_removed > 0 AS is_cut", "spark_partition_id()"
    ).collect()
    partition_counts = Counter((text, is_cut) for text, is_cut, _ in set(rows))
    assert partition_counts == {
        (None, False): 3,
        ("too short", False): 3,
        (long_text, True): 3,
    }


def test_preserves_whitespace_and_orders_null_ids_last(spark):
    docs = [Doc(None, "a b c d"), Doc(2, " x\ta  b\nc y\n\nz "), *[Doc(1, "a b c")] * 2]
    result_df = remove_repeated_passages(
        create_docs_df(spark, docs), min_words=3, keep_first=True
    )
    expected = [(None, "d", 3), (2, " x\ty\n\nz ", 3), *[(1, "a b c", 0)] * 2]
    assert_same_rows(result_df.select("doc_id", "kept_text", "n_removed"), expected)


def test_keeps_first_occurrence_and_drops_partial_utf8_from_text(spark):
    shared = generate_text("shared", 40)
    result_df = remove_repeated_bytes(
        create_docs_df(spark, make_docs([f"{shared}é!", f"so {shared}è?"]))
    )
    expected = [(f"{shared}é!", f"{shared}é!".encode()), ("so ?", b"so \xa8?")]
    assert_same_rows(result_df.select("kept_text", "kept_bytes"), expected)


@pytest.mark.parametrize(
    "text", [b"abaababaabaab", b"a" * 20, b"mississippi", b"abcdefgh"]
)
def test_longest_previous_factors_on_full_suffix_array(text):
    suffixes = [
        list(text[start:].ljust(len(text) + 1, b"\xff")) for start in range(len(text))
    ]
    suffix_array, lcp = sort_strings(np.array(suffixes, np.uint8))
    for start, factor, source in zip(
        suffix_array, *longest_previous_factors(suffix_array, lcp)
    ):
        prefix_lengths = [
            len(commonprefix([text[start:], text[prev_start:]]))
            for prev_start in range(start)
        ]
        assert factor == max(prefix_lengths, default=0)
        assert factor == 0 or prefix_lengths[source] == factor
