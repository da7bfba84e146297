"""Helpers for feature vectors stored as Spark arrays, or as NumPy matrices inside Arrow tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, lit, zip_with


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two equal-length arrays in double precision."""
    return _array_sum(zip_with(left, right, lambda a, b: a.cast("double") * b))


def squared_distance(left: Column | str, right: Column | str) -> Column:
    """Compute the squared Euclidean distance between equal-length arrays in double precision."""
    return _array_sum(
        zip_with(left, right, lambda a, b: F.pow(a.cast("double") - b, 2))
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow list column to a float64 matrix with one row per vector."""
    values = np.asarray(pc.list_flatten(vectors), dtype=np.float64)
    return values.reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list column with one vector per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_bytes(matrix: np.ndarray, dtype: str) -> pa.BinaryArray:
    """Serialize each matrix row as raw bytes in an Arrow binary column."""
    values = np.ascontiguousarray(matrix, dtype)
    row_type = pa.binary(values.shape[1] * values.itemsize)
    packed_rows = pa.Array.from_buffers(
        row_type, len(values), [None, pa.py_buffer(values)]
    )
    return packed_rows.cast(pa.binary())


def from_bytes(packed_rows: pa.ChunkedArray, dtype: str) -> np.ndarray:
    """Deserialize a non-empty column produced by :func:`to_bytes` into a matrix."""
    combined = pa.concat_arrays(packed_rows.chunks)
    _, _, data_buffer = combined.buffers()
    return np.frombuffer(data_buffer[: combined.total_values_length], dtype).reshape(
        len(packed_rows), -1
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
