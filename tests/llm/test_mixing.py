"""Test that source mixtures meet their targets, stay within budget and don't depend on partitioning."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col

from blotter.llm.mixing import MixTarget, mix_sources, compute_source_weights
from blotter.llm.queries import source_mixture
from blotter.session import create_local_df
from tests.compare import assert_same_rows
from tests.llm.corpus import Doc, create_docs_df, split_words

TOTALS = [90_000, 9_000, 900, 100]


def compute_weights(spark, target, totals=TOTALS):
    rows = compute_source_weights(
        create_local_df(spark, zip(totals), "tokens bigint"), target
    ).collect()
    raw_weights = [row.tokens**row.exponent for row in rows]
    assert [row.source_weight for row in rows] == pytest.approx(
        [weight / sum(raw_weights) for weight in raw_weights]
    )
    return rows


def entropy(rows):
    return -sum(
        row.source_weight * math.log(row.source_weight, len(rows)) for row in rows
    )


def test_exponent_achieves_target_entropy(spark):
    rows = compute_weights(spark, MixTarget(entropy=0.8, max_epochs=1000))
    assert entropy(rows) == pytest.approx(0.8, abs=1e-5)


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    rows = compute_weights(spark, MixTarget(entropy=0.8, max_epochs=3))
    assert entropy(rows) < 0.8
    assert max(row.quota / row.tokens for row in rows) == 3


def test_default_entropy_is_two_thirds_from_baseline_to_uniform(spark):
    baseline_entropy = entropy(compute_weights(spark, MixTarget(entropy=0)))
    default_entropy = entropy(compute_weights(spark, MixTarget(max_epochs=1000)))
    assert default_entropy == pytest.approx((baseline_entropy + 2) / 3, abs=1e-5)


@pytest.mark.parametrize(
    "totals, wanted", [([7], None), ([9, 9], None), ([500, 501, 499], 0.95)]
)
def test_balanced_corpus_is_not_reweighted(spark, totals, wanted):
    assert [
        row.quota for row in compute_weights(spark, MixTarget(wanted), totals)
    ] == totals


def test_rejects_budget_exceeding_max_epochs(spark):
    with pytest.raises(ValueError, match="epochs"):
        compute_weights(spark, MixTarget(budget_tokens=400_001))


def test_sampling_fills_quotas_by_epoch_regardless_of_partitioning(spark, strained):
    sources = ["big"] * 17 + ["small", "small", None]
    docs = [
        Doc(i, None, source=sources[i % 20], n_chars=1 + i % 30) for i in range(2000)
    ]
    target = MixTarget(entropy=0.85, budget_tokens=25_000, block_tokens=200)
    samples = mix_sources(create_docs_df(spark, docs), target, col("n_chars")).collect()
    assert_same_rows(
        mix_sources(create_docs_df(strained, docs[::-1]), target, col("n_chars")),
        samples,
    )

    first_half = [
        row
        for row in samples
        if 2 * row.block_no < max(sample.block_no for sample in samples)
    ]
    for source in set(sources):
        source_rows = [row for row in samples if row.source == source]
        quota = round(source_rows[0].source_weight * 25_000)
        assert quota - 30 < sum(row.n_tokens for row in source_rows) <= quota
        first_half_tokens = sum(
            row.n_tokens for row in first_half if row.source == source
        )
        assert first_half_tokens == pytest.approx(quota / 2, rel=0.15)
        counts_by_doc_id = Counter(row.doc_id for row in source_rows)
        counts = [counts_by_doc_id[doc.doc_id] for doc in docs if doc.source == source]
        assert max(counts) - min(counts) == 1
        assert (max(counts) == 1) == (source == "big")
    assert len({(row.doc_id, row.epoch) for row in samples}) == len(samples)


def test_mixture_uses_word_counts_and_approximates_source_weights(
    session, corpus_dir, docs
):
    doc_sizes = [
        (doc.doc_id, doc.source, len(split_words(doc.text)) + 1) for doc in docs
    ]
    samples = source_mixture(session, corpus_dir).collect()
    assert {row[:3] for row in samples} <= set(doc_sizes)
    for source, weight in {(row.source, row.source_weight) for row in samples}:
        quota = round(weight * sum(size for *_, size in doc_sizes))
        max_doc_size = max(
            size for _, doc_source, size in doc_sizes if doc_source == source
        )
        assert (
            quota - max_doc_size
            < sum(row.n_tokens for row in samples if row.source == source)
            <= quota
        )
