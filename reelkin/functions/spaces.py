"""How a column of vectors becomes a NumPy matrix inside a task."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

ArrowColumn = pa.Array | pa.ChunkedArray

# The largest matrix a task builds from its rows.
BLOCK_BYTES = 64 << 20


@dataclass(frozen=True, kw_only=True)
class VectorSpace:
    """A way of reading a column as vectors. With ``unit``, they are scaled to length 1; a zero vector stays zero."""

    unit: bool = False

    @property
    def width(self) -> int:
        raise NotImplementedError

    @property
    def block_rows(self) -> int:
        """How many vectors make one block."""
        return max(BLOCK_BYTES // (8 * max(self.width, 1)), 1)

    def scaled(self, unit: bool = True) -> Self:
        return replace(self, unit=unit)

    def matrix(self, column: ArrowColumn) -> np.ndarray:
        """One row of doubles per vector."""
        values = self._values(column)
        return normalize_rows(values) if self.unit else values

    def blocks(self, column: ArrowColumn) -> Iterator[tuple[slice, np.ndarray]]:
        """The column as matrices of bounded size, each with the rows it covers."""
        for start in range(0, len(column), self.block_rows):
            rows = slice(start, start + self.block_rows)
            yield rows, self.matrix(column[rows])

    def _values(self, column: ArrowColumn) -> np.ndarray:
        raise NotImplementedError


@dataclass(frozen=True)
class FlagSpace(VectorSpace):
    """Vectors given as the array of their active features: by name, or by position in ``names``."""

    names: tuple[str, ...]

    @property
    def width(self) -> int:
        return len(self.names)

    def active(
        self, column: ArrowColumn, position_type: DTypeLike = np.int64
    ) -> tuple[np.ndarray, np.ndarray]:
        """How many flags each row has, and the position in ``names`` of every flag, row after row."""
        positions = pc.list_flatten(column)
        if not pa.types.is_integer(positions.type):
            positions = pc.index_in(
                positions, value_set=pa.array(self.names, pa.string())
            )
        if positions.null_count:
            raise ValueError("the table holds features that its metadata does not list")
        return np.asarray(pc.list_value_length(column), np.int64), np.asarray(
            positions, position_type
        )

    def _values(self, column: ArrowColumn) -> np.ndarray:
        sizes, positions = self.active(column)
        values = np.zeros((len(sizes), self.width))
        values[np.repeat(np.arange(len(sizes)), sizes), positions] = 1
        return values


@dataclass(frozen=True)
class DenseSpace(VectorSpace):
    """Vectors given as numeric arrays of one length."""

    length: int

    @property
    def width(self) -> int:
        return self.length

    def _values(self, column: ArrowColumn) -> np.ndarray:
        return np.asarray(pc.list_flatten(column), np.float64).reshape(
            len(column), self.length
        )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    lengths = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.where(lengths > 0, lengths, 1)[:, None]


def split_into_lists(values: pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Cut values into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), values
    )
