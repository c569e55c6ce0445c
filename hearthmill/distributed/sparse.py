"""Task-local sparse matrices and the matrix products used by the models."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process rows in bands, and dense operands in bounded batches of cells, to fit in the CPU cache.
_ROWS_PER_BAND = 256
_CELLS_PER_BATCH = 1 << 16
# A column with density above 1 / _DENSE_THRESHOLD is cheaper to multiply in dense form.
_DENSE_THRESHOLD = 20


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix. Row i holds `values[starts[i]:starts[i + 1]]` at the corresponding `columns`."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def counting(
        cls, rows: np.ndarray, columns: np.ndarray, height: int, width: int
    ) -> "SparseRows":
        """Build a matrix of occurrence counts from (row, column) pairs."""
        key_dtype = np.min_scalar_type((height + 1) * width)
        flat_indices, counts = np.unique(
            rows.astype(key_dtype) * width + columns.astype(key_dtype),
            return_counts=True,
        )
        starts = np.searchsorted(
            flat_indices, np.arange(height + 1).astype(key_dtype) * width
        )
        return cls(
            starts,
            _downcast_integers(flat_indices % max(width, 1)),
            _downcast_integers(counts),
            width,
        )

    @classmethod
    def from_lists(
        cls, columns: pa.ListArray, values: pa.ListArray, width: int
    ) -> "SparseRows":
        starts = _lengths_to_offsets(pc.list_value_length(columns).to_numpy())
        return cls(
            starts, columns.flatten().to_numpy(), values.flatten().to_numpy(), width
        )

    @classmethod
    def stacked(cls, matrices: Sequence["SparseRows"]) -> "SparseRows":
        """Vertically stack one or more matrices of equal width."""
        arrays = [
            (np.diff(matrix.starts), matrix.columns, matrix.values)
            for matrix in matrices
        ]
        lengths, columns, values = map(np.concatenate, zip(*arrays))
        return cls(_lengths_to_offsets(lengths), columns, values, matrices[0].width)

    def bands(self) -> Iterator["SparseRows"]:
        """Yield one or more bands of consecutive rows without copying their entries."""
        for start_row in range(0, max(self.height, 1), _ROWS_PER_BAND):
            starts = self.starts[start_row : start_row + _ROWS_PER_BAND + 1]
            entries = slice(starts[0], starts[-1])
            yield SparseRows(
                starts - starts[0],
                self.columns[entries],
                self.values[entries],
                self.width,
            )

    def to_lists(self) -> tuple[pa.ListArray, pa.ListArray]:
        starts = self.starts.astype(np.int32)
        columns = self.columns.astype(np.int32)
        return pa.ListArray.from_arrays(starts, columns), pa.ListArray.from_arrays(
            starts, self.values
        )

    def to_dense(self) -> np.ndarray:
        dense = np.zeros(self.height * self.width)
        dense[self.cells()] = self.values
        return dense.reshape(self.height, self.width)

    @property
    def height(self) -> int:
        return len(self.starts) - 1

    def at(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return the value at each (row, column), or 0 if absent. Stored columns must be sorted within each row."""
        result = np.zeros(len(rows), self.values.dtype)
        order = np.argsort(rows, kind="stable")
        split_points = np.searchsorted(
            rows[order], np.arange(_ROWS_PER_BAND, self.height, _ROWS_PER_BAND)
        )
        for band, query_indices in zip(self.bands(), np.split(order, split_points)):
            stored_keys = np.append(band.cells(), band.height * band.width)
            query_keys = (
                rows[query_indices].astype(np.int64) % _ROWS_PER_BAND * band.width
                + columns[query_indices]
            )
            positions = np.searchsorted(stored_keys, query_keys)
            result[query_indices] = np.where(
                stored_keys[positions] == query_keys,
                np.append(band.values, 0)[positions],
                0,
            )
        return result

    def cells(self) -> np.ndarray:
        """Return each entry's flat, row-major index in the dense matrix."""
        return self.spread(np.arange(self.height) * self.width) + self.columns

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value once per stored entry in that row."""
        return np.repeat(row_values, np.diff(self.starts))

    def reduce_rows(
        self, entry_values: np.ndarray, operation: np.ufunc = np.add
    ) -> np.ndarray:
        """Reduce the entries of each row with `operation`. Empty rows return 0."""
        is_nonempty = np.diff(self.starts) > 0
        result = np.zeros(self.height, entry_values.dtype)
        result[is_nonempty] = operation.reduceat(
            entry_values, self.starts[:-1][is_nonempty]
        )
        return result

    def is_leading(self, k: int) -> np.ndarray:
        """Return a mask of the top `k` entries in each row, including ties."""
        rows = (self.values[start:end] for start, end in pairwise(self.starts))
        thresholds = [
            np.partition(row, -k)[-k] if len(row) > k else -np.inf for row in rows
        ]
        return self.values >= self.spread(np.array(thresholds))

    def dot(self, vector: np.ndarray) -> np.ndarray:
        return self.reduce_rows(vector.take(self.columns) * self.values)

    def transposed_dot(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.spread(vector) * self.values, self.width)

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix. Each row's result, including rounding, is independent of the other rows."""
        return _multiply_matrix(self.padded(), self.height, matrix)

    def padded(self) -> Iterator["_EvenRows"]:
        """Yield the non-empty rows in bounded batches, bucketed by length and zero-padded to the bucket's length."""
        lengths = np.diff(self.starts)
        padded_lengths = lengths + -lengths % (
            1 << np.maximum(np.frexp(lengths)[1] - 3, 0)
        )
        for length in np.unique(padded_lengths[padded_lengths > 0]):
            bucket_rows = np.flatnonzero(padded_lengths == length)
            offsets = np.arange(length)
            batch_size = max(_CELLS_PER_BATCH // length, 1)
            for rows in np.split(
                bucket_rows, range(batch_size, len(bucket_rows), batch_size)
            ):
                entries = self.starts[rows, None] + np.minimum(
                    offsets, lengths[rows, None] - 1
                )
                values = np.where(
                    offsets < lengths[rows, None], self.values.take(entries), 0
                )
                yield _EvenRows(
                    _downcast_integers(rows), self.columns.take(entries), values
                )

    def transposed_times(self, matrix: np.ndarray) -> np.ndarray:
        if matrix.shape[1] == 1:
            return self.transposed_dot(matrix[:, 0])[:, None]
        return self.transposed().times(matrix)

    def transposed(self) -> "SparseRows":
        order = np.argsort(_downcast_integers(self.columns), kind="stable")
        starts = _lengths_to_offsets(np.bincount(self.columns, minlength=self.width))
        return SparseRows(
            starts,
            self.spread(_downcast_integers(np.arange(self.height)))[order],
            self.values[order],
            self.height,
        )

    def with_values(self, values: np.ndarray) -> "SparseRows":
        return replace(self, values=values)

    def take_rows(self, rows: np.ndarray) -> "SparseRows":
        lengths = np.diff(self.starts)[rows]
        starts = _lengths_to_offsets(lengths)
        entries = np.arange(starts[-1]) + np.repeat(
            self.starts[rows] - starts[:-1], lengths
        )
        return SparseRows(
            starts, self.columns[entries], self.values[entries], self.width
        )

    def move_columns(self, column_map: np.ndarray, width: int) -> "SparseRows":
        """Remap column j to `column_map[j]`, dropping columns that map to a negative index."""

        def remap_band(band: SparseRows) -> SparseRows:
            columns = column_map.take(band.columns)
            valid_entries = np.flatnonzero(columns >= 0)
            return SparseRows(
                np.searchsorted(valid_entries, band.starts),
                _downcast_integers(columns[valid_entries]),
                band.values[valid_entries],
                width,
            )

        return SparseRows.stacked([remap_band(band) for band in self.bands()])


class _EvenRows(NamedTuple):
    """A batch of rows padded to the same length, so they can be multiplied in one vectorized call."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


class _DenseBand(NamedTuple):
    """A band's dense columns. Most counts are 0 or 1 and are bit-packed; the rest are stored as indices and values."""

    rows: slice
    columns: np.ndarray
    ones: np.ndarray
    other_cells: np.ndarray
    other_values: np.ndarray

    @classmethod
    def of(cls, start_row: int, columns: np.ndarray, block: SparseRows) -> "_DenseBand":
        flat_indices = block.cells()
        is_other = block.values != 1
        is_one = np.zeros(block.height * block.width, bool)
        is_one[flat_indices] = ~is_other
        rows = slice(start_row, start_row + block.height)
        return cls(
            rows,
            _downcast_integers(columns),
            np.packbits(is_one),
            _downcast_integers(flat_indices[is_other]),
            block.values[is_other],
        )

    def to_dense(self) -> np.ndarray:
        dense = np.unpackbits(
            self.ones, count=(self.rows.stop - self.rows.start) * len(self.columns)
        ).astype(float)
        dense.put(self.other_cells, self.other_values)
        return dense.reshape(-1, len(self.columns))


@dataclass(frozen=True)
class SplitRows:
    """A sparse matrix split into per-band dense columns and a sparse remainder, for repeated dense multiplication.

    The remainder is stored both by row and by column to avoid sorting and padding it for every product.
    """

    bands: list[_DenseBand]
    rest_by_row: list[_EvenRows]
    rest_by_column: list[_EvenRows]
    height: int
    width: int

    @classmethod
    def of(cls, matrix: SparseRows) -> "SplitRows":
        dense_bands, sparse_bands = [], []
        for band_index, band in enumerate(matrix.bands()):
            is_dense = (
                np.bincount(band.columns, minlength=band.width) * _DENSE_THRESHOLD
                > _ROWS_PER_BAND
            )
            if len(dense_columns := np.flatnonzero(is_dense)):
                block = band.move_columns(
                    np.where(is_dense, np.cumsum(is_dense) - 1, -1), len(dense_columns)
                )
                dense_bands.append(
                    _DenseBand.of(band_index * _ROWS_PER_BAND, dense_columns, block)
                )
            sparse_bands.append(
                band.move_columns(
                    np.where(is_dense, -1, np.arange(band.width)), band.width
                )
            )
        remainder = SparseRows.stacked(sparse_bands)
        return cls(
            dense_bands,
            list(remainder.padded()),
            list(remainder.transposed().padded()),
            matrix.height,
            matrix.width,
        )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        product = _multiply_matrix(self.rest_by_row, self.height, matrix)
        for band in self.bands:
            product[band.rows] += band.to_dense() @ matrix.take(band.columns, axis=0)
        return product

    def transposed_times(self, matrix: np.ndarray) -> np.ndarray:
        product = _multiply_matrix(self.rest_by_column, self.width, matrix)
        for band in self.bands:
            product[band.columns] += band.to_dense().T @ matrix[band.rows]
        return product


def _multiply_matrix(
    padded_batches: Iterable[_EvenRows], height: int, matrix: np.ndarray
) -> np.ndarray:
    matrix, product = np.ascontiguousarray(matrix), np.zeros((height, matrix.shape[1]))
    for rows, columns, values in padded_batches:
        chunk_size = max(
            _CELLS_PER_BATCH // (columns.shape[1] * max(matrix.shape[1], 1)), 1
        )
        for start in range(0, len(rows), chunk_size):
            chunk = slice(start, start + chunk_size)
            product[rows[chunk]] = (
                values[chunk, None].astype(float) @ matrix.take(columns[chunk], axis=0)
            )[:, 0]
    return product


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))
