"""A batch of MLlib sparse vectors as flat NumPy arrays, for arithmetic inside tasks."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The weights gathered for one band should fit in the CPU cache.
ENTRIES_PER_BAND = 8_192


class SparseRows(NamedTuple):
    """A CSR matrix: row ``i`` spans ``offsets[i]:offsets[i + 1]`` of ``columns`` and ``values``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def from_vectors(cls, vectors: pa.StructArray, width: int) -> "SparseRows":
        """Build a matrix from the Arrow representation of a sparse vector column."""
        indices = vectors.field("indices")
        offsets = indices.offsets.to_numpy()
        values = vectors.field("values").flatten().to_numpy()
        return cls(offsets - offsets[0], indices.flatten().to_numpy(), values, width)

    def to_vectors(self) -> pa.StructArray:
        """Convert to the Arrow representation of a sparse vector column."""
        n_rows = len(self.offsets) - 1
        offsets = pa.array(self.offsets, pa.int32())
        fields = {
            "type": pa.array(np.zeros(n_rows, np.int8)),
            "size": pa.array(np.full(n_rows, self.width, np.int32)),
            "indices": pa.ListArray.from_arrays(
                offsets, pa.array(self.columns, pa.int32())
            ),
            "values": pa.ListArray.from_arrays(
                offsets, pa.array(self.values, pa.float64())
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def followed_by(self, dense: np.ndarray) -> "SparseRows":
        """Return this matrix with the columns of a dense matrix appended."""
        rows, columns = np.nonzero(dense)
        row_ends = self.offsets[rows + 1]
        return SparseRows(
            self.offsets + np.searchsorted(rows, np.arange(len(self.offsets))),
            np.insert(self.columns, row_ends, self.width + columns),
            np.insert(self.values, row_ends, dense[rows, columns]),
            self.width + dense.shape[1],
        )

    def transposed(self) -> "SparseRows":
        """Return the transposed matrix."""
        n_rows = len(self.offsets) - 1
        order = np.argsort(self.columns)
        rows = np.arange(n_rows, dtype=np.int32).repeat(np.diff(self.offsets))
        offsets = np.searchsorted(self.columns[order], np.arange(self.width + 1))
        return SparseRows(offsets, rows[order], self.values[order], n_rows)


class BandedRows:
    """Sparse rows grouped by similar length into padded bands, for vectorized multiplication."""

    def __init__(self, rows: SparseRows):
        lengths = np.diff(rows.offsets)
        columns = rows.columns.astype(np.min_scalar_type(rows.width))
        remaining = np.argsort(-lengths)[: np.count_nonzero(lengths)]
        self._n_rows, self._bands = len(lengths), []
        while len(remaining):
            positions = np.arange(lengths[remaining[0]])
            band, remaining = np.split(
                remaining, [1 + ENTRIES_PER_BAND // len(positions)]
            )
            is_entry = positions < lengths[band, None]
            indices = (rows.offsets[band, None] + positions) * is_entry
            self._bands.append(
                (band, columns[indices], rows.values[indices] * is_entry)
            )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute the dot product of each row with each vector on the last axis of ``weights``."""
        weights_by_column = weights.reshape(-1, weights.shape[-1]).T.copy()
        products = np.zeros((self._n_rows, 1, weights_by_column.shape[1]))
        for band, columns, values in self._bands:
            products[band] = values[:, None] @ weights_by_column.take(columns, axis=0)
        return products.T.copy().reshape(*weights.shape[:-1], self._n_rows)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per row that depends only on the row's entries."""
        hashes = np.zeros(self._n_rows, np.uint64)
        multiplier = np.uint64(0x9E3779B97F4A7C15)
        for band, columns, values in self._bands:
            bits = values.astype(np.float32).view(np.uint32)
            mixed = (columns.astype(np.uint64) << 32 | bits) * multiplier
            hashes[band] = ((mixed ^ mixed >> 32) * multiplier).sum(
                axis=1, where=values != 0
            )
        return hashes

    def entries(
        self, row_mask: np.ndarray
    ) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
        """Yield ``(index, (columns, values))`` for each non-empty row selected by ``row_mask``."""
        for band, columns, values in self._bands:
            for i in np.flatnonzero(row_mask[band]):
                is_entry = values[i] != 0
                yield band[i], (columns[i, is_entry], values[i, is_entry])
