"""Encode batches of text into token ids using a Hugging Face `tokenizers` JSON definition."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from blotter.llm.arrays import (
    find_equal_runs,
    get_binary_buffers,
    lengths_to_offsets,
    concat_ranges,
)

# Byte-level BPE pre-tokenization pattern. Only valid for text without consecutive whitespace.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"
)
_CONSECUTIVE_WHITESPACE_PATTERN = r"[\x09-\x0D\x85\pZ]{2}"
_MAX_PLAIN_WORD_LENGTH = 1000
_SEPARATOR, _SEPARATOR_ID = "\0", 2**31

# Bytes that map to themselves in a byte-level vocabulary. The rest map to U+0100 and up.
_PRINTABLE_BYTES = frozenset([*range(33, 127), *range(161, 173), *range(174, 256)])

_WORD_BATCH_SIZE = 1 << 14


class TextEncoder:
    """Encodes one text at a time with any tokenizer, which is loaded lazily inside the task."""

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._tokenizer = None

    def encode_all(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield token ids for each UTF-8 text in a binary array, without adding special tokens."""
        return (self._encode(text.as_py().decode()) for text in texts)

    def _encode(self, text: str) -> np.ndarray:
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )


class _EncodedWords(NamedTuple):
    """A flat array of token ids, with the start offset and token count of each word."""

    ids: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


class WordEncoder(TextEncoder):
    """A much faster encoder for plain byte-level BPE that returns the same ids as `TextEncoder`.

    Tokens never span a word and the following space, so each distinct word is encoded once per
    batch. Plain words use `tiktoken`, loaded with the tokenizer's vocabulary. Words that are very
    long or contain consecutive whitespace or an added token fall back to the original tokenizer.
    """

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json)
        config = json.loads(tokenizer_json)
        added_tokens = [token["content"] for token in config["added_tokens"]]
        unicode_to_byte = dict(
            enumerate(sorted({*range(256)} - _PRINTABLE_BYTES), start=256)
        )
        self._ranks = {
            token.translate(unicode_to_byte).encode("latin-1"): token_id
            for token, token_id in config["model"]["vocab"].items()
            if token not in added_tokens
        }
        self._not_plain = "|".join(
            [_CONSECUTIVE_WHITESPACE_PATTERN, r"\x00", *map(re.escape, added_tokens)]
        )
        self._merger = None

    def encode_all(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words, text_offsets = _dictionary_encode_words(texts)
        word_indices = words.indices.to_numpy()
        encoded = self._encode_words(words.dictionary)
        for start, end in zip(
            *find_equal_runs(text_offsets[:-1] // _WORD_BATCH_SIZE), strict=True
        ):
            batch = word_indices[text_offsets[start] : text_offsets[end]]
            counts = encoded.counts.take(batch)
            ends = lengths_to_offsets(counts)[
                text_offsets[start + 1 : end] - text_offsets[start]
            ]
            yield from np.split(
                encoded.ids.take(concat_ranges(encoded.starts.take(batch), counts)),
                ends,
            )

    def _encode_words(self, words: pa.Array) -> _EncodedWords:
        is_long = pc.greater(pc.binary_length(words), _MAX_PLAIN_WORD_LENGTH)
        needs_fallback = pc.or_(
            is_long, pc.match_substring_regex(words, self._not_plain)
        )
        plain_words = words.filter(pc.invert(needs_fallback))
        separator = np.uint32([_SEPARATOR_ID])
        chunks = [np.empty(0, np.uint32)]
        for start in range(0, len(plain_words), _WORD_BATCH_SIZE):
            chunks += [
                self._merge(plain_words[start : start + _WORD_BATCH_SIZE]),
                separator,
            ]
        for word in words.filter(needs_fallback):
            chunks += [self._encode(word.as_py()), separator]

        ids = np.concatenate(chunks)
        ends = np.flatnonzero(ids == _SEPARATOR_ID)
        counts = np.diff(ends, prepend=-1) - 1
        positions = np.empty(len(words), np.int64)
        positions[pc.sort_indices(needs_fallback).to_numpy()] = np.arange(len(words))
        return _EncodedWords(
            ids, (ends - counts)[positions], counts[positions].astype(np.int32)
        )

    def _merge(self, words: pa.Array) -> np.ndarray:
        """Encode plain words with `tiktoken`, delimiting them with the separator id."""
        if self._merger is None:
            self._merger = tiktoken.Encoding(
                "words",
                pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
                mergeable_ranks=self._ranks,
                special_tokens={_SEPARATOR: _SEPARATOR_ID},
            )
        data, offsets = get_binary_buffers(words)
        joined = np.insert(data, offsets[1:-1], ord(_SEPARATOR)).tobytes().decode()
        return self._merger.encode_to_numpy(joined, allowed_special="all")


def create_encoder(tokenizer_json: str) -> TextEncoder:
    """Return the fastest encoder that exactly reproduces the given tokenizer's output."""
    is_plain = _is_plain_byte_level(json.loads(tokenizer_json))
    return WordEncoder(tokenizer_json) if is_plain else TextEncoder(tokenizer_json)


def _is_plain_byte_level(config: dict) -> bool:
    """Check for a byte-level BPE with no extra options and token ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
    ):
        return False
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merged_ids = [model["vocab"]["".join(pair)] for pair in pairs]
    return (
        merged_ids == sorted(set(merged_ids))
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and all(
            re.fullmatch("[!-~]+", token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each space adjacent to visible ASCII, keeping whitespace tokens intact.

    Returns the dictionary-encoded words and an offsets array holding the index of each text's
    first word, followed by the total word count.
    """
    data, offsets = get_binary_buffers(texts)
    is_visible = data.view(np.int8) > ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    np.logical_or(is_visible[:-2], is_visible[2:], out=is_boundary[1:-2])
    is_boundary[:-1] &= np.equal(data, ord(" "), out=is_visible)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_string(), len(boundaries) - 1, buffers)
    return pc.dictionary_encode(words), np.searchsorted(boundaries, offsets)
