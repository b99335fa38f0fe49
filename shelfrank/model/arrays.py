"""Conversions between Arrow list columns and NumPy arrays, for use inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert lists of ``width`` numbers to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists), dtype=float).reshape(len(lists), width)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_lists(np.full(len(matrix), matrix.shape[1]), pa.array(matrix.ravel()))


def to_lists(lengths: np.ndarray, values: pa.Array) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def owners(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the parent list index of each element in the flattened lists."""
    return np.repeat(
        np.arange(len(lists)), np.asarray(pc.list_value_length(lists).fill_null(0))
    )
