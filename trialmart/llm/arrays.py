"""NumPy and Arrow helpers for processing data within a single task."""

from itertools import pairwise

import numpy as np
import pyarrow as pa


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def split_into_batches(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into consecutive batches whose total size, excluding the last item, is within `limit`."""
    batch_starts = np.flatnonzero(
        np.diff(counts_to_offsets(sizes)[:-1] // limit, prepend=-1)
    ).tolist()
    return [slice(start, end) for start, end in pairwise([*batch_starts, len(sizes)])]


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into two parallel arrays: the range index and the value of each integer."""
    counts = stops - starts
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - counts_to_offsets(counts)[:-1])[range_indices],
    )


def rank_in_runs(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element of a sorted array within its run of equal keys."""
    return np.arange(len(keys)) - np.searchsorted(keys, keys)


def flatten_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flattened values of an Arrow list array."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    offsets = list_array.offsets.to_numpy().astype(np.int64)
    return offsets - offsets[0], list_array.flatten().to_numpy()


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build an Arrow list array from offsets and values. Inverse of `flatten_list_array`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return flatten_list_array(list_array)[1].reshape(len(list_array), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array. Inverse of `to_matrix`."""
    return build_list_array(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components of each node pair in place (union-find). `roots` holds each node's lowest connected node."""
    while len(left):
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots[:] = compressed
