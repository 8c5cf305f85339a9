"""Conversions between Arrow and numpy inside tasks.

Features cross to Python as one array column, which is several times cheaper than a hundred separate columns.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_vector(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column as a numpy array; null numbers become NaN."""
    return column.to_numpy(zero_copy_only=False)


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long arrays as a matrix with one row each."""
    values = to_vector(pc.list_flatten(lists))
    return values.reshape(len(lists), len(values) // len(lists))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """A matrix as a column with one array per row."""
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, matrix.ravel()
    )
