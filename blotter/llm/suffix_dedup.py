"""Byte-level substring deduplication using a suffix array and longest previous factors (LPF)."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from blotter.llm.arrays import get_binary_buffers, concat_ranges
from blotter.llm.documents import text_bytes, unnest_columns
from blotter.llm.repeats import MAX_GROUP_SIZE, total_span_length, with_repeated_spans
from blotter.llm.windows import SeedRuns, Segments, PassageBatch, select_minimizers

MIN_BYTES = 200

# This byte never occurs in valid UTF-8, so it is safe to use as a segment terminator.
_SENTINEL_BYTE = 0xFF
_SUFFIX_BATCH_SIZE = 1024


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    keep_first: bool = True,
    max_group_size: int = MAX_GROUP_SIZE,
) -> DataFrame:
    """Remove every substring of at least `min_bytes` UTF-8 bytes that has an earlier occurrence.

    Occurrences are ordered by `doc_id` and position; matches may overlap but never span documents.
    If `keep_first` is false, the first occurrence is removed too. All rows are preserved, with
    these columns added:

    - `spans`: the maximal removed spans, as byte offsets from `start` to `end` (exclusive);
    - `kept_bytes`: the remaining bytes, and `kept_text`: the complete characters among them;
    - `n_bytes` and `n_removed`.

    Null ids sort last, and different texts with the same id are ordered by text hash. Nothing is
    removed from null or short text. Rows with identical id and text are duplicates of each other,
    but with `keep_first` none of them counts as the later occurrence. There is no limit on text
    length. `max_group_size` only affects task size.
    """
    with_spans = with_repeated_spans(
        docs, SuffixArraySearch(min_bytes), keep_first, max_group_size
    )
    body = text_bytes("row.text")
    return unnest_columns(
        with_spans,
        "spans",
        kept_bytes=arrow_udf(_get_retained_bytes, "binary")(body, "spans"),
        kept_text=arrow_udf(_get_retained_text, "string")(body, "spans"),
        n_bytes=length(body).cast("bigint"),
        n_removed=total_span_length("spans"),
    )


class SuffixArraySearch:
    """A suffix array of the corpus, partitioned by the minimizer of each suffix's first window.

    Suffixes with a common prefix of `min_bytes` have the same minimizer, so partitioning loses no
    matches. Sorting skips suffixes with a unique minimizer, and also those in the middle of a
    match, whose factor is that of the preceding suffix minus one byte.
    """

    def __init__(self, min_bytes: int) -> None:
        if min_bytes < 2:
            raise ValueError("A repeat has at least two bytes")
        self.window = min_bytes
        self.seed = max(1, min_bytes * 2 // 5)
        self.probes_per_unit = 2 / (self.window - self.seed + 2)

    def normalise(self, text: bytes) -> bytes:
        return text

    def unit_offsets(self, data: np.ndarray) -> np.ndarray:
        return np.arange(len(data) + 1)

    def probes(self, batch: PassageBatch) -> tuple[np.ndarray, np.ndarray]:
        minimizers = select_minimizers(batch, self).seeds
        return minimizers, np.ones(len(minimizers), bool)

    def claims(
        self, batch: PassageBatch, is_hit: Callable[[np.ndarray], np.ndarray]
    ) -> SeedRuns:
        seed_runs = select_minimizers(batch, self)
        is_shared = is_hit(seed_runs.seeds)
        return SeedRuns(*(positions[is_shared] for positions in seed_runs))

    def compare(self, segments: Segments) -> tuple[np.ndarray, np.ndarray]:
        """Flag duplicate windows using previous factors that are at least one window long.

        Windows within such a factor have an earlier occurrence; those at its source are also
        flagged as having a duplicate.
        """
        max_extension = self.window - self.seed
        width = self.window + max_extension
        in_segment = segments.columns_held(max_extension, width + max_extension + 1)
        text = np.full(in_segment.shape, _SENTINEL_BYTE, np.uint8)
        text[in_segment] = get_binary_buffers(segments.bodies)[0]

        rows, columns = _find_match_starts(text[:, :max_extension], segments.groups)
        has_window = in_segment[rows, columns + self.window - 1]
        rows = rows[has_window]
        columns = columns[has_window]
        suffixes = sliding_window_view(text, width + 1, axis=1)[rows, columns]
        order, lcp = sort_strings(suffixes)
        positions = (rows * (max_extension + 1) + columns)[order]
        factors, sources = longest_previous_factors(positions, lcp, self.window)

        is_duplicate = factors >= self.window
        n_windows = factors[is_duplicate] - self.window + 1
        has_earlier = np.zeros((len(text), max_extension + 1), bool)
        has_earlier.ravel()[_union_ranges(positions[is_duplicate], n_windows)] = True
        has_duplicate = has_earlier.copy()
        has_duplicate.ravel()[_union_ranges(sources[is_duplicate], n_windows)] = True
        return has_earlier, has_duplicate


def sort_strings(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and LCP array for a matrix of 0xFF-terminated rows.

    The LCP array holds the length of each sorted row's longest common prefix with the previous row.
    """
    keys = np.ascontiguousarray(strings).view(f"S{strings.shape[1]}").ravel()
    order = np.argsort(keys, kind="stable")
    lcp = np.zeros(len(order), np.int64)
    for start in range(1, len(order), _SUFFIX_BATCH_SIZE):
        batch = strings[order[start - 1 : start + _SUFFIX_BATCH_SIZE]]
        ends_prefix = (batch[1:] != batch[:-1]) | (batch[1:] == _SENTINEL_BYTE)
        lcp[start : start + _SUFFIX_BATCH_SIZE] = ends_prefix.argmax(axis=1)
    return order, lcp


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and source position of each suffix's longest previously occurring prefix.

    The best match among earlier suffixes is the nearest one on either side in suffix order, i.e.
    the previous or next smaller position. Lengths below `min_length` are returned as 0.
    """
    prev_lcp, prev_source = _find_previous_smaller(positions, lcp, min_length)
    reversed_result = _find_previous_smaller(
        positions[::-1], np.roll(lcp[::-1], 1), min_length
    )
    next_lcp, next_source = (values[::-1] for values in reversed_result)
    return np.maximum(prev_lcp, next_lcp), np.where(
        prev_lcp >= next_lcp, prev_source, next_source
    )


def _find_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find each entry's previous smaller position by pointer jumping; return (LCP, position)."""
    match_lengths = lcp.copy()
    pointer = np.arange(len(positions)) - 1
    active = np.arange(len(positions))
    while len(active):
        is_later = positions[pointer[active]] > positions[active]
        active = active[is_later & (match_lengths[active] >= min_length)]
        targets = pointer[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[targets]
        )
        pointer[active] = pointer[targets]
    return np.where(match_lengths >= min_length, match_lengths, 0), positions[pointer]


def _find_match_starts(
    left_contexts: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows and columns where a match with another row in the same group can start.

    `left_contexts` holds the bytes before each row's minimizer. Reversed and sorted, they form a
    trie, and a match between two rows starts where their paths branch.
    """
    n_rows, max_extension = left_contexts.shape
    # Prefix each string with its group id, in 7-bit digits that cannot collide with the sentinel.
    digits = (
        np.unique(groups, return_inverse=True)[1][:, None] >> [21, 14, 7, 0]
    ) & 0x7F
    sentinels = np.full((n_rows, 1), _SENTINEL_BYTE, np.uint8)
    order, lcp = sort_strings(
        np.hstack([digits.astype(np.uint8), left_contexts[:, ::-1], sentinels])
    )
    depths = np.append(lcp - digits.shape[1], -1)

    branches = np.flatnonzero(depths >= 0)
    starts = _find_nearest_shallower(depths, branches, -1)
    ends = _find_nearest_shallower(depths, branches, 1)
    distinct = np.unique(
        starts * (max_extension + 1) + depths[branches], return_index=True
    )[1]
    sizes = (ends - starts)[distinct]
    return order[concat_ranges(starts[distinct], sizes)], np.repeat(
        max_extension - depths[branches[distinct]], sizes
    )


def _find_nearest_shallower(
    depths: np.ndarray, branches: np.ndarray, step: int
) -> np.ndarray:
    pointer = np.arange(len(depths)) + step
    active = branches
    while len(active := active[depths[pointer[active]] >= depths[active]]):
        pointer[active] = pointer[pointer[active]]
    return pointer[branches]


def _union_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the distinct integers covered by possibly overlapping ranges."""
    order = np.argsort(starts)
    ends = np.maximum.accumulate((starts + lengths)[order])
    starts = np.maximum(starts[order], np.append(0, ends)[:-1])
    return concat_ranges(starts, ends - starts)


def _iter_retained_runs(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    for scalar, doc_spans in zip(texts, spans.to_pylist(), strict=True):
        text = scalar.as_py()
        bounds = [
            0,
            *(position for span in doc_spans for position in span.values()),
            len(text),
        ]
        yield [
            text[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        ]


def _get_retained_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        map(b"".join, _iter_retained_runs(texts, spans)), pa.binary(), size=len(texts)
    )


def _get_retained_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    decoded_runs = (
        [run.decode(errors="ignore") for run in runs]
        for runs in _iter_retained_runs(texts, spans)
    )
    return pa.array(map("".join, decoded_runs), pa.string(), size=len(texts))
