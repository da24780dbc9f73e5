"""Test that each pipeline stage applies its changes and preserves clean documents."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from blotter.llm.documents import DOCUMENT_COLUMNS
from tests.compare import assert_same_rows
from tests.llm.corpus import Doc, create_docs_df, generate_text, write_documents
from tests.llm.test_packing import assert_well_packed, reference_pieces


def make_doc_with_n_chars(doc_id, text, source="web"):
    return Doc(doc_id, text, source=source, n_chars=len(text))


def test_each_stage_produces_expected_output(spark):
    stages = iter(corpus_pipeline.STAGES)

    def run_next_stage(docs):
        result_df = next(stages)[1](
            spark, create_docs_df(spark, docs).selectExpr("*", "1 AS key"), ""
        )
        assert tuple(result_df.columns) == DOCUMENT_COLUMNS
        return [Doc(*row) for row in result_df.collect()]

    clean = [
        make_doc_with_n_chars(i, generate_text(i, 80), "rare" if i < 3 else "web")
        for i in range(30)
    ]
    duplicates = [
        make_doc_with_n_chars(40, clean[5].text),
        make_doc_with_n_chars(41, clean[5].text.replace("L", "l")),
    ]
    # The password is a fake test value.
    secret_doc = make_doc_with_n_chars(
        50, f"{generate_text(50, 60)} password=made-up-123"
    )
    footer_docs = [
        make_doc_with_n_chars(i, f"{generate_text(i, 80)}\nBack to top")
        for i in range(20, 30)
    ]
    low_quality = [
        make_doc_with_n_chars(60, "too short"),
        make_doc_with_n_chars(61, "buy it now " * 30),
        Doc(62, None),
    ]

    docs = run_next_stage(
        [*clean[:20], *footer_docs, *duplicates, secret_doc, *low_quality]
    )
    assert_same_rows(docs, [*clean, *duplicates, secret_doc])
    docs = run_next_stage(docs)
    assert_same_rows(docs, [*clean, secret_doc])
    docs = run_next_stage(docs)
    assert_same_rows(
        docs,
        [
            *clean,
            make_doc_with_n_chars(50, f"{generate_text(50, 60)} password=[REDACTED]"),
        ],
    )

    mixed = run_next_stage(docs)
    sample_counts = Counter(mixed)
    assert set(mixed) < set(docs)
    assert all((sample_counts[doc] > 1) == (doc.source == "rare") for doc in docs)

    packed = next(stages)[1](spark, create_docs_df(spark, mixed), "").collect()
    assert_same_rows(
        [row[:4] for row in packed],
        [piece[:4] for piece in reference_pieces(mixed, 2048)],
    )


def test_pipeline_packs_edge_case_documents(strained, odd_corpus):
    rows = corpus_pipeline.run(strained, odd_corpus).collect()
    assert {None, 2**62} <= {row.doc_id for row in rows}
    assert_well_packed(rows, 2048)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).collect() == []
