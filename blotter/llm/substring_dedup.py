"""Word-level exact substring deduplication using fixed-size blocks as anchors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from blotter.llm.arrays import get_binary_buffers, concat_ranges
from blotter.llm.documents import text_bytes, unnest_columns
from blotter.llm.repeats import MAX_GROUP_SIZE, total_span_length, with_repeated_spans
from blotter.llm.windows import SeedRuns, Segments, PassageBatch, select_minimizers

MIN_WORDS = 35

_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    keep_first: bool = False,
    max_group_size: int = MAX_GROUP_SIZE,
) -> DataFrame:
    """Remove every sequence of at least `min_words` words that also occurs elsewhere.

    Words are split on ASCII whitespace and compared exactly. The other occurrence may be in the
    same document, and may overlap. All rows are preserved, with these columns added:

    - `spans`: the maximal removed spans, as word offsets from `start` to `end` (exclusive);
    - `kept_text`: the remaining text, with its original whitespace;
    - `n_words` and `n_removed`.

    With `keep_first`, the earliest occurrence by `doc_id` and position is retained. Null ids sort
    last, and different texts with the same id are ordered by text hash. Nothing is removed from
    null or short text. Rows with identical id and text are duplicates of each other, but with
    `keep_first` none of them counts as the later occurrence. There is no limit on text length.
    `max_group_size` only affects task size.
    """
    with_spans = with_repeated_spans(
        docs, BlockAnchorSearch(min_words), keep_first, max_group_size
    )
    remove_spans_udf = arrow_udf(_remove_word_spans, "n_words bigint, kept_text string")
    return unnest_columns(
        with_spans.withColumn("cut", remove_spans_udf(text_bytes("row.text"), "spans")),
        "spans",
        kept_text=col("cut.kept_text"),
        n_words=col("cut.n_words"),
        n_removed=total_span_length("spans"),
    )


class BlockAnchorSearch:
    """Index non-overlapping blocks, probe the index at every position, and extend the hits.

    A block is half a window long, so every window contains a complete indexed block. Any other
    occurrence of the window matches that block, regardless of alignment.
    """

    probes_per_unit = 1.0

    def __init__(self, min_words: int) -> None:
        if min_words < 1:
            raise ValueError("A repeat has at least one word")
        self.window = min_words
        self.seed = (min_words + 1) // 2

    def normalise(self, text: bytes) -> bytes:
        """Collapse whitespace so that each word is followed by exactly one space."""
        text = text.translate(_WHITESPACE_TO_SPACE).strip()
        while b"  " in text:
            text = text.replace(b"  ", b" ")
        return text and text + b" "

    def unit_offsets(self, data: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.flatnonzero(data == ord(" ")) + 1])

    def probes(self, batch: PassageBatch) -> tuple[np.ndarray, np.ndarray]:
        starts = batch.passage_offsets[:-1]
        counts = np.diff(batch.passage_offsets) - self.seed + 1
        positions = concat_ranges(starts, counts)
        return positions, (positions - np.repeat(starts, counts)) % self.seed == 0

    def claims(
        self, batch: PassageBatch, is_hit: Callable[[np.ndarray], np.ndarray]
    ) -> SeedRuns:
        """Select one anchor per window, as a heavily duplicated passage hits at every position."""
        return select_minimizers(batch, self, is_hit(np.arange(len(batch.seed_hashes))))

    def compare(self, segments: Segments) -> tuple[np.ndarray, np.ndarray]:
        """Extend all hits of an anchor together, one word at a time in both directions.

        Hits stay in the same equivalence class while their words match, which avoids pairwise
        comparisons. A window is a duplicate if its hit shares both its left and right class with
        another hit. Overlapping windows of neighboring anchors later merge into maximal spans.
        """
        max_extension = self.window - self.seed
        words = self._aligned_words(segments, max_extension).T
        *_, anchor_classes = _extend_matches(
            np.zeros(words.shape[1], np.int64), words[max_extension : self.window]
        )
        left_classes = list(
            _extend_matches(anchor_classes, words[:max_extension][::-1])
        )
        right_classes = _extend_matches(anchor_classes, words[self.window :])
        has_earlier, has_duplicate = [], []
        for left, right in zip(reversed(left_classes), right_classes, strict=True):
            classes = _refine_classes(left, right)
            # Class ids follow order of appearance, so each first hit raises the running maximum.
            has_earlier.append(np.diff(np.maximum.accumulate(classes), prepend=-1) == 0)
            has_duplicate.append(np.bincount(classes)[classes] > 1)
        return np.column_stack(has_earlier), np.column_stack(has_duplicate)

    def _aligned_words(self, segments: Segments, max_extension: int) -> np.ndarray:
        """Return one row of word ids per hit, padded outside its segment with a unique sentinel."""
        data, _ = get_binary_buffers(segments.bodies)
        offsets = self.unit_offsets(data)
        n_words = len(offsets) - 1
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        encoded = pc.dictionary_encode(
            pa.Array.from_buffers(pa.large_binary(), n_words, buffers)
        )
        in_segment = segments.columns_held(max_extension, self.window + max_extension)
        word_ids = np.repeat(
            n_words + np.arange(len(in_segment))[:, None], in_segment.shape[1], axis=1
        )
        word_ids[in_segment] = encoded.indices.to_numpy()
        return word_ids


def _extend_matches(
    classes: np.ndarray, next_words: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the equivalence classes of the hits after extending by 0, 1, 2, ... words."""
    yield classes
    for words in next_words:
        classes = _refine_classes(classes, words)
        yield classes


def _refine_classes(classes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return pd.factorize(keys * len(classes) + classes)[0]


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    word_counts, retained_texts = [], []
    for scalar, doc_spans in zip(texts, spans.to_pylist(), strict=True):
        text = scalar.as_py()
        is_space = np.frombuffer(
            b" " + text.translate(_WHITESPACE_TO_SPACE), np.uint8
        ) == ord(" ")
        offsets = np.append(np.flatnonzero(is_space[:-1] > is_space[1:]), len(text))
        bounds = [
            0,
            *(offsets[word] for span in doc_spans for word in span.values()),
            len(text),
        ]
        word_counts.append(len(offsets) - 1)
        retained_texts.append(
            b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True))
        )
    columns = [pa.array(word_counts, pa.int64()), pa.array(retained_texts, pa.string())]
    return pa.StructArray.from_arrays(columns, ["n_words", "kept_text"])
