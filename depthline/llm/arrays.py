"""Executor-side helpers for ragged arrays, represented as flat values plus row offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

TOKEN_ID_DTYPE = np.dtype("<u4")
SLICE_BYTES = 4 * 1024 * 1024


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def stretches(offsets: np.ndarray, max_values: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive `[start, end)` row ranges of up to `max_values` values. An oversized row gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield start, end
        start = end


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and row offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from flat bytes and row offsets, without copying the bytes."""
    offsets_buffer = pa.array(offsets).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def to_flat_ids(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat token ids of a binary array and its row offsets, measured in tokens."""
    data, offsets = to_flat_bytes(ids)
    return data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize


def from_flat_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from flat token ids and row offsets. Inverse of `to_flat_ids`."""
    return from_flat_bytes(
        ids.astype(TOKEN_ID_DTYPE, copy=False),
        offsets * TOKEN_ID_DTYPE.itemsize,
        pa.binary(),
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of a numeric list array, which must not contain nulls."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list. Several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with a few megabytes of `column` each, to bound a task's memory usage."""
    for batch in batches:
        for start, end in stretches(to_flat_bytes(batch[column])[1], SLICE_BYTES):
            yield batch.slice(start, end - start)
