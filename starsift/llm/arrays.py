"""Executor-side helpers for NumPy views of Arrow columns and size-bounded batching.

Ragged arrays are stored as a flat array plus `offsets`: list i is ``offsets[i]:offsets[i + 1]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from starsift.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Sized so that the arrays derived from one slice of text fit in the CPU cache.
SLICE_BYTES = 1 << 20
# Maximum number of words per temporary array, regardless of text length.
CHUNK_ITEMS = 1 << 18


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def iter_chunk_ranges(
    offsets: np.ndarray, chunk_size: int
) -> Iterator[tuple[int, int]]:
    """Yield ranges of list indices covering about `chunk_size` elements, never splitting a list."""
    return pairwise(run_offsets(offsets[:-1] // chunk_size).tolist())


def chunks(offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each chunk of `CHUNK_ITEMS` elements, yield overlapping list indices and clipped offsets."""
    for start in range(0, offsets[-1], CHUNK_ITEMS):
        clipped = offsets.clip(start, start + CHUNK_ITEMS)
        list_indices = np.flatnonzero(np.diff(clipped))
        yield list_indices, np.append(clipped[list_indices], clipped[-1])


def range_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length `size` marking positions covered by at least one range."""
    depth = np.zeros(size + 1, np.int32)
    np.add.at(depth, starts, np.int32(1))
    np.add.at(depth, ends, np.int32(-1))
    return np.cumsum(depth, dtype=np.int32, out=depth)[:-1] > 0


def to_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a binary column containing the raw bytes of each list."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Extract sorted, non-overlapping byte ranges into a ``large_binary`` column."""
    offsets = np.zeros(2 * len(starts) + 1, np.int64)
    offsets[1::2], offsets[2::2] = starts, ends
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    gaps_and_ranges = pa.Array.from_buffers(pa.large_binary(), 2 * len(starts), buffers)
    return gaps_and_ranges.take(np.arange(1, len(offsets), 2))


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices containing about `SLICE_BYTES` of ``text`` each."""
    for batch in batches:
        for start, end in iter_chunk_ranges(to_bytes(batch["text"])[1], SLICE_BYTES):
            yield batch.slice(start, end - start)


def rebatch_by_group(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch rows already sorted by `key` into tables of about `SLICE_BYTES`, keeping groups whole.

    This allows vectorized processing of millions of small groups instead of one call per group.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        if pending and pending[-1][key][-1].as_py() != keys[0]:
            yield pa.Table.from_batches(pending)
            pending = []
        group_offsets = run_offsets(keys)
        rows_per_table = max(1, SLICE_BYTES * len(batch) // batch.nbytes)
        for start, end in iter_chunk_ranges(group_offsets, rows_per_table):
            pending.append(
                batch.slice(
                    group_offsets[start], group_offsets[end] - group_offsets[start]
                )
            )
            if group_offsets[end] < len(batch):
                yield pa.Table.from_batches(pending)
                pending = []
    if pending:
        yield pa.Table.from_batches(pending)
