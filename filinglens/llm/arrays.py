"""Executor-side helpers for ragged arrays.

A ragged array is stored as flat `values` plus `offsets`, where row i is values[offsets[i]:offsets[i + 1]].
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]
RaggedArray = tuple[np.ndarray, np.ndarray]


def lengths_to_offsets(lengths) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row and each row that differs from the previous one."""
    is_group_start = np.zeros(len(columns[0]), bool)
    is_group_start[:1] = True
    for column in columns:
        is_group_start[1:] |= column[1:] != column[:-1]
    return is_group_start


def from_binary(column: pa.Array | pa.ChunkedArray, dtype=np.uint8) -> RaggedArray:
    """Reinterpret the bytes of a string or binary column as a ragged array of `dtype`. Nulls become empty rows."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary column holding the raw bytes of each row."""
    data = np.ascontiguousarray(values).view(np.uint8)
    buffers = [
        None,
        pa.py_buffer(np.asarray(offsets, np.int64) * values.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pad_texts(texts: pa.Array, prefix: bytes, suffix: bytes) -> RaggedArray:
    """Return the UTF-8 bytes of each text, padded with `prefix` and `suffix`. Nulls are treated as empty strings."""
    return from_binary(
        pc.binary_join_element_wise(
            prefix, texts.cast(pa.binary()).fill_null(b""), suffix, b""
        )
    )


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a column into consecutive slices, each exceeding `max_bytes` by at most one row."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    boundaries = [
        *np.flatnonzero(
            mark_group_starts(lengths_to_offsets(sizes)[:-1] // max_bytes)
        ).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def split_text_batches(batches: Batches, max_bytes: int) -> Batches:
    """Split record batches to bound the bytes of `text` in each, regardless of Spark's Arrow batch size."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], max_bytes):
            yield batch[row_slice]
