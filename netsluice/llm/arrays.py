"""Helpers for ragged arrays (variable-length groups in flat NumPy arrays) and conversion to and from Arrow."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from netsluice.functions.batches import register_pickle_by_value

register_pickle_by_value(__name__)

# The SplitMix64 increment: 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers with good avalanche behavior."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group ID and position within its group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - counts_to_offsets(counts)[group_ids]


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous row in any column."""
    is_start = np.ones(len(columns[0]), np.bool_)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split a sequence into contiguous slices, each totaling at most `target_size` plus its last element's size."""
    starts = np.flatnonzero(
        group_start_mask((np.cumsum(sizes) - sizes) // target_size)
    ).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(sizes)])]


def to_utf8_buffer(
    texts: pa.Array, copy: bool = True
) -> tuple[bytes | memoryview, np.ndarray]:
    """Return the concatenated bytes of `texts` and their offsets, including the end offset. Nulls are not allowed."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    view = memoryview(data or b"")[offsets[0] : offsets[-1]]
    return bytes(view) if copy else view, offsets - offsets[0]


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each group of `values` into one binary value, which is far cheaper for Spark to transfer than an array."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a column created by `pack_binary` into its values and group offsets."""
    data, byte_offsets = to_utf8_buffer(
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return np.frombuffer(data, dtype), byte_offsets // np.dtype(dtype).itemsize
