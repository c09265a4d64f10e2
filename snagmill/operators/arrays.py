"""Helpers for converting between Arrow list columns and NumPy arrays inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_numpy(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return to_numpy(pc.list_flatten(lists)).reshape(len(lists), -1)


def to_list_array(
    values: np.ndarray | pa.Array, width: int | None = None
) -> pa.ListArray:
    """Convert a matrix, or a flat array with ``width`` values per row, to a list column."""
    if width is None:
        values, width = pa.array(values.ravel()), values.shape[1]
    return pa.ListArray.from_arrays(
        pa.array(np.arange(0, len(values) + 1, width), pa.int32()), values
    )


def rebatch(batches: Iterable[pa.RecordBatch], min_rows: int) -> Iterator[pa.Table]:
    """Combine batches into non-empty tables of at least ``min_rows`` rows; the last may be smaller."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element, given the row ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + length - 1``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    distances = left @ (-2 * right.T)
    distances += (left**2).sum(axis=1)[:, None]
    distances += (right**2).sum(axis=1)
    return np.maximum(distances, 0, out=distances)


def sum_by_group(groups: np.ndarray, values: np.ndarray, num_groups: int) -> np.ndarray:
    """Sum the rows of a matrix by group index."""
    width = values.shape[1]
    flat_indices = (groups[:, None] * width + np.arange(width)).ravel()
    return (
        np.bincount(flat_indices, values.ravel(), num_groups * width)
        .astype(float, copy=False)
        .reshape(num_groups, width)
    )


def principal_axes(matrix: np.ndarray, num_axes: int) -> np.ndarray:
    """Return the leading eigenvectors of a symmetric matrix as columns, zero-padded to ``num_axes`` columns.

    Signs are chosen so that each vector's largest-magnitude entry is positive, making the result deterministic.
    """
    axes = np.zeros((len(matrix), num_axes))
    for i, axis in enumerate(np.linalg.eigh(matrix).eigenvectors.T[::-1][:num_axes]):
        axes[:, i] = axis * np.sign(axis[np.abs(axis).argmax()])
    return axes


class SparseRows(NamedTuple):
    """A CSR matrix: row ``i`` has ``values`` at column ``indices``, both sliced by ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch) -> SparseRows:
        """Build from the list columns ``indices`` and ``weights``."""
        lengths = to_numpy(pc.list_value_length(table["indices"]))
        indices, values = (
            to_numpy(pc.list_flatten(table[name])) for name in ("indices", "weights")
        )
        return cls(lengths_to_offsets(lengths), indices, values)

    @property
    def height(self) -> int:
        return len(self.offsets) - 1

    @property
    def rows(self) -> np.ndarray:
        """The row index of each stored entry."""
        return offsets_to_row_indices(self.offsets)

    def take(self, rows: np.ndarray) -> SparseRows:
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        entries = concat_ranges(self.offsets[rows], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.indices[entries], self.values[entries]
        )

    def transposed(self, width: int) -> SparseRows:
        # Downcast the keys because NumPy sorts integers of up to 16 bits in linear time.
        order = np.argsort(
            self.indices.astype(np.min_scalar_type(self.indices.max(initial=0))),
            kind="stable",
        )
        offsets = np.searchsorted(self.indices[order], np.arange(width + 1))
        return SparseRows(offsets, self.rows[order], self.values[order])

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix. Identical rows produce bitwise-identical results."""
        return sum_by_group(
            self.rows, matrix[self.indices] * self.values[:, None], self.height
        )

    def dense(self, width: int) -> np.ndarray:
        matrix = np.zeros((self.height, width))
        matrix[self.rows, self.indices] = self.values
        return matrix

    def dense_on(self, column_mask: np.ndarray) -> np.ndarray:
        """Return a dense matrix of the columns selected by ``column_mask``."""
        entry_mask = column_mask[self.indices]
        matrix = np.zeros((self.height, column_mask.sum()))
        matrix[
            self.rows[entry_mask],
            (np.cumsum(column_mask) - 1)[self.indices[entry_mask]],
        ] = self.values[entry_mask]
        return matrix

    def compact(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the non-empty columns and a dense float32 matrix of only those columns."""
        columns, compact_indices = np.unique(self.indices, return_inverse=True)
        dense = np.zeros((self.height, len(columns)), np.float32)
        dense[self.rows, compact_indices] = self.values
        return columns, dense
