"""Test secret detection against Python regex matching. All credentials are fake."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from blotter.llm.queries import secret_spans
from blotter.llm.secrets import redact_secrets, with_secrets
from tests.compare import assert_same_rows
from tests.llm.corpus import Doc, create_docs_df, make_docs, write_documents

HIGH_CONFIDENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}
ACCESS_ID = "AKIA" + "EXAMPLE0" * 2
LONG_KEY = "MadeUp/Key" * 4
EXPECTED_LINKED_SECRETS = {
    "pwd=sesame": [],
    "user=anna host=db.example.test": [],
    f"nothing but {LONG_KEY}": [],
    "😀 user=anna pwd=sesame": [("user", "anna", 1), ("pass", "sesame", 1)],
    "user=anna\n \npwd=sesame": [],
    "user=anna\n[other]\npwd=sesame": [],
    f"user=anna{' ' * 196}pwd=sesame": [("user", "anna", 1), ("pass", "sesame", 1)],
    f"user=anna{' ' * 197}pwd=sesame": [],
    f"{LONG_KEY}\n{ACCESS_ID}": [("key", LONG_KEY, 1), ("access", ACCESS_ID, 1)],
    f"{ACCESS_ID}\n\n{LONG_KEY}": [("access", ACCESS_ID, 0)],
    "server: db.test:99, password='sesame'": [
        ("host", "db.test:99", 1),
        ("assign", "sesame", 1),
    ],
    "see db://anna:sesame@db.test/x.": [
        ("urluser", "anna", 1),
        ("urlpass", "sesame", 2),
        ("urlhost", "db.test", 1),
    ],
    f"https://code.test/commit/{'0f' * 12}": [("hex", "0f" * 12, 0)],
}


def assert_strong_spans(result_df, docs):
    expected = []
    for doc in docs:
        matches = [
            (match.start(), pattern_idx, f"{kind}:{match.start()}:{match.end()}")
            for pattern_idx, (kind, (pattern, min_length)) in enumerate(
                HIGH_CONFIDENCE_PATTERNS.items()
            )
            for match in re.finditer(pattern, doc.text or "")
            if len(match[1]) >= min_length
        ]
        counts = [
            sum(pattern_idx == kind for _, pattern_idx, _ in matches)
            for kind in range(3)
        ]
        serialized_spans = ",".join(span for *_, span in sorted(matches))
        expected.append(
            (
                doc.doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    rows = [
        (
            *row[:5],
            ",".join(
                span
                for span in row.spans.split(",")
                if span.split(":")[0] in HIGH_CONFIDENCE_PATTERNS
            ),
        )
        for row in result_df.collect()
    ]
    assert_same_rows(rows, expected)


def test_high_confidence_spans_match_regex_reference(session, corpus_dir, docs):
    assert_strong_spans(secret_spans(session, corpus_dir), docs)


def test_high_confidence_spans_on_random_text(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_key",
        "toKen",
        "=",
        "=",
        ": ",
        "'",
        " ",
        "😀",
        "\n\n",
        "AKIA",
    ]
    fragments += ["0123456789ab"] * 3 + ["ABCDEFGH", "x", "user=", "pwd"]
    docs = make_docs(
        "".join(rng.choices(fragments, k=size)) for size in [*range(200), 20_000]
    )
    assert_strong_spans(
        secret_spans(spark, write_documents(tmp_path, docs * 2)), docs * 2
    )


def test_assignment_spans_include_key_name_and_sort_by_its_offset(spark, tmp_path):
    expected_spans = {
        "😀 Password = 'sesame'": "assign:2:20",
        f"token={'0f' * 12}": "assign:0:30,hex:6:30",
        f"{'0f' * 12}api_key: sesame": "hex:0:25,assign:24:39",
        "user=anna pwd=token:sesame": "user:5:9,assign:14:26,pass:14:26",
    }
    result_df = secret_spans(
        spark, write_documents(tmp_path, make_docs(expected_spans))
    ).orderBy("doc_id")
    assert [row.spans for row in result_df.collect()] == list(expected_spans.values())


@pytest.fixture(scope="module")
def scanned(strained):
    return dict(
        with_secrets(create_docs_df(strained, make_docs(EXPECTED_LINKED_SECRETS)))
        .select("text", "secrets")
        .collect()
    )


@pytest.mark.parametrize(
    "text", EXPECTED_LINKED_SECRETS, ids=range(len(EXPECTED_LINKED_SECRETS))
)
def test_low_confidence_matches_require_nearby_related_match_in_same_scope(
    scanned, text
):
    actual = [
        (secret.kind, text[secret.start : secret.end], len(secret.partners))
        for secret in scanned[text]
    ]
    assert actual == EXPECTED_LINKED_SECRETS[text]


def test_redaction_replaces_each_match_once_and_leaves_no_secrets(strained):
    expected_by_text = {
        f"😀é token={'0f' * 12}, then {ACCESS_ID}": "😀é token=[REDACTED], then [REDACTED]",
        f"{ACCESS_ID} 😀\n": "[REDACTED] 😀\n",
        "db://anna:sesame@db.test/x": "db://[REDACTED]:[REDACTED]@[REDACTED]/x",
        "pwd=sesame": "pwd=sesame",
        None: None,
    }
    redacted_df = redact_secrets(
        create_docs_df(strained, [Doc(None, text) for text in expected_by_text] * 2)
    )
    assert_same_rows(
        redacted_df, [Doc(None, text) for text in expected_by_text.values()] * 2
    )
    assert with_secrets(redacted_df).where("size(secrets) > 0").isEmpty()
