"""Task-local data structures and helpers for finding duplicate windows in passages.

A text is a sequence of *units* (words or bytes). A *window* is a run of units of the minimum
duplicate length, and a *seed* is a shorter run within it. Each window's seed is selected by content
alone, so identical windows have identical seeds and only need comparing within a seed's group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa

from blotter.llm.arrays import (
    find_equal_runs,
    get_binary_buffers,
    concat_ranges,
    split_by_size,
    sliding_window_min,
)

# Hash text in batches small enough for their arrays to fit in the CPU cache.
_PASSAGE_BATCH_BYTES = 1 << 17
_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)
_NO_SEED = np.uint64(2**64 - 1)


class PassageBatch(NamedTuple):
    """A batch of concatenated passages. Positions are unit offsets from the start of the batch."""

    passages: pa.RecordBatch
    data: np.ndarray
    unit_offsets: np.ndarray
    passage_offsets: np.ndarray
    seed_hashes: np.ndarray

    def straddling(self, length: int) -> np.ndarray:
        """Return the start positions where a span of `length` units crosses a passage boundary."""
        boundaries = self.passage_offsets[1:-1]
        return concat_ranges(
            boundaries - length + 1, np.full(len(boundaries), length - 1)
        )


class SeedRuns(NamedTuple):
    """Seeds and the run of consecutive windows that selected each. All fields hold positions."""

    seeds: np.ndarray
    first_windows: np.ndarray
    last_windows: np.ndarray


class Segments(NamedTuple):
    """The text covered by runs of candidate windows, in corpus order.

    `lengths` is each segment's length in units, and `leads` is the number of units before its seed.
    """

    groups: np.ndarray
    leads: np.ndarray
    lengths: np.ndarray
    bodies: pa.Array

    def columns_held(self, seed_column: int, width: int, span: int = 1) -> np.ndarray:
        """Return a mask of the start columns where `span` units fit within each segment.

        Rows are aligned so that every seed starts at `seed_column`.
        """
        columns = np.arange(width, dtype=np.int32)
        starts = (seed_column - self.leads)[:, None]
        return (starts <= columns) & (columns <= starts + self.lengths[:, None] - span)


class RepeatSearch(Protocol):
    """A duplicate search strategy that defines units, seed selection and exact comparison."""

    window: int
    seed: int
    probes_per_unit: float

    def normalise(self, text: bytes) -> bytes:
        """Return the text as a canonical sequence of units."""

    def unit_offsets(self, data: np.ndarray) -> np.ndarray:
        """Return the byte offset of each unit in normalised text, plus the final end offset."""

    def probes(self, batch: PassageBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the seed positions to look up and a mask of those to also add to the index."""

    def claims(
        self, batch: PassageBatch, is_hit: Callable[[np.ndarray], np.ndarray]
    ) -> SeedRuns:
        """Return candidate duplicate windows. `is_hit` tests which positions matched the index."""

    def compare(self, segments: Segments) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks, indexed by segment and by window around its seed.

        The first flags windows with an earlier occurrence, the second those with any duplicate.
        """


class SeedHasher:
    """Compute a polynomial rolling hash of the seed at every position in a batch of passages."""

    def __init__(self, search: RepeatSearch) -> None:
        self._search = search
        self._powers = self._inverses = np.empty(0, np.uint64)

    def stretches(self, passages: pa.RecordBatch) -> Iterator[PassageBatch]:
        seed_length = self._search.seed
        for batch in split_by_size(passages, "body", _PASSAGE_BATCH_BYTES):
            data, offsets = get_binary_buffers(batch["body"])
            unit_offsets = self._search.unit_offsets(data)
            sums = self._prefix_sums(data)
            inverses = self._inverses
            if len(unit_offsets) < len(sums):
                sums = sums[unit_offsets]
                inverses = inverses[unit_offsets]
            hashes = sums[seed_length:] - sums[:-seed_length]
            hashes *= inverses[: len(hashes)]
            yield PassageBatch(
                batch,
                data,
                unit_offsets,
                np.searchsorted(unit_offsets, offsets),
                hashes,
            )

    def _prefix_sums(self, data: np.ndarray) -> np.ndarray:
        if len(self._powers) <= len(data):
            size = 2 * len(data)
            self._powers = np.cumprod(np.full(size + 1, _HASH_BASE, np.uint64))[1:]
            self._inverses = np.cumprod(
                np.full(size, pow(_HASH_BASE, -1, 2**64), np.uint64)
            )
        sums = np.zeros(len(data) + 1, np.uint64)
        np.multiply(data, self._powers[: len(data)], out=sums[1:])
        return np.cumsum(sums, out=sums)


def select_minimizers(
    batch: PassageBatch, search: RepeatSearch, allowed: np.ndarray | None = None
) -> SeedRuns:
    """Select each window's minimizer: the `allowed` seed with the lowest hash, leftmost on ties."""
    ranks = batch.seed_hashes & ~_LOW_32_BITS_MASK
    ranks |= np.arange(len(ranks), dtype=np.uint64)
    if allowed is not None:
        ranks[~allowed] = _NO_SEED
    minimizers = sliding_window_min(ranks, search.window - search.seed + 1)
    minimizers[batch.straddling(search.window)] = _NO_SEED
    starts, ends = find_equal_runs(minimizers)
    has_seed = minimizers[starts] != _NO_SEED
    starts, ends = starts[has_seed], ends[has_seed]
    return SeedRuns(
        (minimizers[starts] & _LOW_32_BITS_MASK).astype(np.int64), starts, ends - 1
    )
