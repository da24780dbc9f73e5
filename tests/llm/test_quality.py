"""Test quality rules against a pure Python reference implementation."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from blotter.llm.quality import QualityRules, filter_documents, judge_documents
from blotter.llm.queries import quality_verdicts
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    Doc,
    ascii_lower,
    create_docs_df,
    make_docs,
    generate_text,
    split_words,
)


def normalize_lines(text):
    lines = re.sub("[0-9]", "0", ascii_lower(text)).split("\n")
    return [tuple(split_words(line)) for line in lines if split_words(line)]


def reference_verdicts(docs):
    texts_by_source = defaultdict(set)
    texts_by_line = defaultdict(set)
    for doc in docs:
        texts_by_source[doc.source].add(doc.text or "")
        for line in normalize_lines(doc.text):
            texts_by_line[doc.source, line].add(doc.text)
    for doc in docs:
        text, words = doc.text or "", split_words(doc.text)
        lines = [line for line in text.split("\n") if split_words(line)]
        trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = Counter(trigrams)
        repeat_positions = {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
        max_doc_freq = max(4, len(texts_by_source[doc.source]) / 100)
        boilerplate = [
            line
            for line in normalize_lines(text)
            if len(texts_by_line[doc.source, line]) > max_doc_freq
        ]
        n_boilerplate_words = sum(map(len, boilerplate))
        fails_base_rules = len(words) < 50 or 2 * len(repeat_positions) > len(words)
        mostly_boilerplate = 2 * n_boilerplate_words > len(words)
        yield (
            *(
                doc.doc_id,
                len(words),
                len("".join(words)),
                len(re.findall(r"[#*$%&|<>]", text)),
            ),
            *(
                len(lines) - len(set(lines)),
                len(repeat_positions),
                fails_base_rules,
                not (fails_base_rules or mostly_boilerplate),
            ),
            *(mostly_boilerplate, n_boilerplate_words, len(boilerplate)),
        )


def test_verdicts_match_reference(session, corpus_dir, docs):
    assert_same_rows(quality_verdicts(session, corpus_dir), reference_verdicts(docs))


def test_base_rules_at_boundary_values(spark):
    half_repeated = (
        f"{generate_text('a', 15)} {generate_text('b', 30)} {generate_text('a', 15)}"
    )
    texts = [
        generate_text(0, 49),
        generate_text(1, 50),
        half_repeated,
        half_repeated.replace(generate_text("b", 30), generate_text("b", 29)),
    ]
    result_df = judge_documents(create_docs_df(spark, make_docs(texts)))
    expected = [(0, 0, False), (1, 0, True), (2, 30, True), (3, 30, False)]
    assert_same_rows(result_df.select("doc_id", "n_repeat_words", "kept"), expected)


def test_boilerplate_is_removed_per_source_and_duplicates_count_once(strained):
    footer = "All prices in 2024 are final"
    docs = [
        Doc(1, f"{generate_text(1, 20)}\n{footer}\n\n{generate_text(-1, 3)}"),
        Doc(2, f" all  PRICES in 1999 are final\r\n{generate_text(2, 20)}\n{footer}"),
        Doc(3, f"{generate_text(3, 5)}\n{footer}"),
        Doc(4, f"{generate_text(4, 20)}\n{footer}", source="other"),
        *(Doc(i, generate_text("copied", 20)) for i in range(5, 9)),
        Doc(9, "too short"),
    ]
    filtered_df = filter_documents(
        create_docs_df(strained, docs), QualityRules(min_words=5, max_line_documents=2)
    )
    stripped = [
        Doc(1, f"{generate_text(1, 20)}\n\n{generate_text(-1, 3)}"),
        Doc(2, generate_text(2, 20)),
    ]
    assert_same_rows(filtered_df, stripped + docs[3:8])
