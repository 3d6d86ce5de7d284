"""Convert vectors and lists between Arrow and NumPy without creating per-row Python objects."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowRows = pa.Table | pa.RecordBatch
ArrowColumn = pa.Array | pa.ChunkedArray

_MAX_SLICE_ELEMENTS = 200_000


class Vectors(NamedTuple):
    """Ids and their vectors, where ``matrix[i]`` is the vector for ``ids[i]``."""

    ids: np.ndarray
    matrix: np.ndarray

    def take(self, rows: np.ndarray | slice) -> Vectors:
        """Return the given rows."""
        return Vectors(self.ids[rows], self.matrix[rows])


def sorted_vectors(rows: ArrowRows) -> Vectors:
    """Read ``(id, features)`` rows sorted by id, ready for ``np.searchsorted``."""
    vectors = Vectors(rows["id"].to_numpy(), to_matrix(rows["features"]))
    return vectors.take(np.argsort(vectors.ids))


def to_parcels(rows: ArrowRows) -> pa.RecordBatch:
    """Serialize ``(id, features, blocks)`` to one ``(block, ids, matrix)`` row per target block."""
    vectors = Vectors(
        rows["id"].to_numpy().astype(np.int64), to_matrix(rows["features"])
    )
    target_blocks = list_values(rows["blocks"])
    counts = np.bincount(target_blocks)
    row_idx = np.repeat(np.arange(len(rows)), list_lengths(rows["blocks"]))
    row_idx, blocks = row_idx[
        stable_argsort(target_blocks, len(counts))
    ], np.flatnonzero(counts)
    groups = [
        vectors.take(idx) for idx in np.split(row_idx, np.cumsum(counts[blocks])[:-1])
    ]
    return pa.record_batch(
        {
            "block": blocks.astype(np.int32),
            "ids": [group.ids.tobytes() for group in groups],
            "matrix": [group.matrix.tobytes() for group in groups],
        }
    )


def unpack_vectors(packed: ArrowRows) -> Vectors:
    """Deserialize :func:`to_parcels` rows into vectors sorted by id, with a single copy."""
    id_chunks = [np.frombuffer(ids.as_buffer(), np.int64) for ids in packed["ids"]]
    ids = np.sort(np.concatenate(id_chunks))
    value_chunks = [
        np.frombuffer(matrix.as_buffer(), np.float64) for matrix in packed["matrix"]
    ]
    matrix = np.empty((len(ids), len(value_chunks[0]) // len(id_chunks[0])))
    for chunk_ids, chunk_values in zip(id_chunks, value_chunks):
        matrix[np.searchsorted(ids, chunk_ids)] = chunk_values.reshape(
            len(chunk_ids), -1
        )
    return Vectors(ids, matrix)


def to_matrix(lists: ArrowColumn) -> np.ndarray:
    """Convert equal-length lists to the rows of a float64 matrix."""
    values = list_values(lists).astype(np.float64, copy=False)
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list array."""
    return to_lists(np.full(len(matrix), matrix.shape[1]), matrix.ravel())


def list_values(lists: ArrowColumn) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def list_lengths(lists: ArrowColumn) -> np.ndarray:
    """Return the length of each list, 0 for a null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def to_lists(lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Split ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def iter_slices(rows: ArrowRows, column: str) -> Iterator[ArrowRows]:
    """Yield slices of ``rows``, each with a bounded number of list elements in ``column``."""
    slice_ids = (
        lengths_to_offsets(list_lengths(rows[column]))[:-1] // _MAX_SLICE_ELEMENTS
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, stop in pairwise([*starts, len(rows)]):
        yield rows.slice(start, stop - start)


def stable_argsort(values: np.ndarray, upper_bound: int) -> np.ndarray:
    """Stably argsort integers below ``upper_bound``. Narrow dtypes are sorted in linear time."""
    return np.argsort(values.astype(np.min_scalar_type(upper_bound)), kind="stable")


def ordered_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute dot products along the last axis, summing from left to right.

    Matrix multiplication is faster, but its rounding depends on a vector's position in the matrix,
    so identical vectors would not tie.
    """
    total = left[..., 0] * right[..., 0]
    for dimension in range(1, left.shape[-1]):
        total += left[..., dimension] * right[..., dimension]
    return total
