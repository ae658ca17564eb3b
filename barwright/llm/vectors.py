"""Validate embedding columns and convert them between Arrow and NumPy."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and all of its components are finite numbers."""
    return coalesce(forall(vector, lambda x: F.abs(x) < float("inf")), lit(False))


def to_matrix(vectors: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    """Convert vectors to a matrix with one row per vector, zero-padded to `n_dims` columns."""
    matrix = np.zeros((len(vectors), n_dims))
    mask = np.arange(n_dims) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[mask] = pc.list_flatten(vectors).to_numpy()
    return matrix


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
