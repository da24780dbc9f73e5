"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive items, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    bounds = np.flatnonzero(is_boundary)
    return bounds[:-1], bounds[1:]


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start and exclusive end of each row-wise run of true values in a 2D mask."""
    is_boundary = np.diff(mask, axis=1, prepend=False, append=False)
    rows, columns = np.divmod(np.flatnonzero(is_boundary), is_boundary.shape[1])
    return rows[::2], columns[::2], columns[1::2]


def sliding_window_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of `window_size` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def get_binary_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the value offsets of a binary array without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_by_label(
    batch: pa.RecordBatch, labels: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of consecutive rows with the same label."""
    for start, end in zip(*find_equal_runs(labels), strict=True):
        yield batch.slice(start, end - start)


def split_by_size(
    batch: pa.RecordBatch, column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices that each hold about `target_bytes` of data in `column`."""
    return split_by_label(
        batch,
        lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[:-1]
        // target_bytes,
    )
