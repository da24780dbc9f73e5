"""Test tokenization against the reference tokenizer and packing against best-fit decreasing."""

from __future__ import annotations

import os
import random
import zlib
from bisect import bisect_left, insort
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from blotter.llm.encoders import TextEncoder, WordEncoder, create_encoder
from blotter.llm.packing import assemble_sequences, pack_pieces
from blotter.llm.queries import packed_pieces
from blotter.llm.tokens import DEFAULT_TOKENIZER, cut_into_pieces
from blotter.session import create_local_df
from tests.compare import assert_same_rows
from tests.llm.corpus import create_docs_df, make_docs, generate_text


def get_tokenizer_path(name=DEFAULT_TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_pieces(docs, max_tokens, name=DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    for doc in docs:
        ids = np.array(
            [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_idx, end in enumerate(reversed(range(len(ids), 0, -max_tokens))):
            start = max(0, end - max_tokens)
            yield doc.doc_id, piece_idx, start, end - start, ids[start:end].tobytes()


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_bin = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(best_bin) if best_bin < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def assert_well_packed(rows, capacity):
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    assert (
        len(sequence_lengths)
        <= 1.01 * best_fit_decreasing([row.length for row in rows], capacity) + 1
    )


def test_all_pieces_are_packed_tightly(session, corpus_dir, docs):
    rows = packed_pieces(session, corpus_dir).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in reference_pieces(docs, 2048)
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    assert_well_packed(rows, 2048)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_reference_on_random_text(spark, name):
    rng = random.Random(0)
    fragments = [
        *"   \n\t\r\xa0 \x85\x1c\0aé日😀1.'",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    docs = make_docs(
        "".join(rng.choices(fragments, k=size % 40)) for size in range(1500)
    )
    pieces_df = cut_into_pieces(
        create_docs_df(spark, docs), get_tokenizer_path(name), max_tokens=8
    )
    assert_same_rows(pieces_df, reference_pieces(docs, 8, name))


def test_word_encoder_matches_tokenizer_character_classes():
    tokenizer_json = Path(get_tokenizer_path()).read_text("utf-8")
    code_points = [*range(0x3100), *range(0xE000, 0x20000, 13)]
    texts = pa.array([f"{c}'s {c}1\n{c}{c}a".encode() for c in map(chr, code_points)])
    word_encoder = create_encoder(tokenizer_json)
    text_encoder = TextEncoder(tokenizer_json)
    assert isinstance(word_encoder, WordEncoder)
    for actual, expected in zip(
        word_encoder.encode_all(texts), text_encoder.encode_all(texts), strict=True
    ):
        assert actual.tolist() == expected.tolist()


@pytest.mark.parametrize(
    "lengths",
    [
        [1] * 1000,
        [100] * 5,
        [51] * 200 + [1],
        [34] * 99 + [32] * 70,
        [*range(1, 101)] * 3,
    ],
    ids=["tiny", "full", "roomy", "ties", "even"],
)
def test_edge_case_lengths_pack_as_well_as_best_fit_decreasing(strained, lengths):
    rows = pack_pieces(
        create_local_df(strained, zip(lengths), "length int"), 100
    ).collect()
    assert sorted(row.length for row in rows) == sorted(lengths)
    assert_well_packed(rows, 100)


def test_rejects_out_of_range_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces have no length from 1 to 100"):
        pack_pieces(
            create_local_df(spark, zip([None, 0, 1, 100, 101]), "length int"), 100
        )


def test_packed_sequences_decode_to_original_texts(spark):
    docs = make_docs(generate_text(i, i) for i in range(6))
    pieces_df = cut_into_pieces(create_docs_df(spark, docs), max_tokens=16)
    pieces = []
    for sequence in assemble_sequences(pack_pieces(pieces_df, 16)).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        pieces += [
            (p.doc_id, p.start, ids[p.offset : p.offset + p.length])
            for p in sequence.pieces
        ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    for doc in docs:
        *ids, eos_id = (
            token_id
            for doc_id, _, piece_tokens in sorted(pieces)
            if doc_id == doc.doc_id
            for token_id in piece_tokens
        )
        assert (tokenizer.decode(ids), eos_id) == (doc.text, 0)
