"""Arithmetic on ``array<double>`` columns, and their conversion to and from NumPy inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Up to this width, multiplication by a constant matrix is unrolled so that it stays in Spark's generated code.
MAX_UNROLLED_WIDTH = 16


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two vectors, or null if either is null."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def norm(vector: Column) -> Column:
    """Return the Euclidean (L2) norm of a vector."""
    return F.sqrt(dot(vector, vector))


def compact_vector(vector: Column) -> Column:
    """Encode a vector for a shuffle, downcasting to float32 only when that is lossless, as with trained factors."""
    downcast = vector.cast("array<float>")
    is_lossless = downcast.cast("array<double>") == vector
    return F.struct(
        F.when(is_lossless, downcast).alias("single"),
        F.when(~is_lossless, vector).alias("double"),
    )


def expand_vector(compacted: Column) -> Column:
    """Decode the output of ``compact_vector`` back to the original vector."""
    return F.coalesce(compacted["single"].cast("array<double>"), compacted["double"])


def flatten(lists: pa.Array | pa.ChunkedArray, *shape: int) -> np.ndarray:
    """Concatenate the non-null Arrow lists into a NumPy array of shape ``(-1, *shape)``."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False).reshape(-1, *shape)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_packed(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row as a binary value of float32s, which Spark transfers much faster than arrays."""
    data = pa.py_buffer(np.ascontiguousarray(matrix, np.float32))
    return pa.Array.from_buffers(
        pa.binary(4 * matrix.shape[1]), len(matrix), [None, data]
    ).cast(pa.binary())


def from_packed(packed: pa.Array, width: int) -> np.ndarray:
    """Deserialize the output of ``to_packed`` into a float32 matrix."""
    rows = packed.cast(pa.binary(4 * width))
    values = np.frombuffer(
        rows.buffers()[1], np.float32, len(rows) * width, 4 * width * rows.offset
    )
    return values.reshape(-1, width)


def times(column: str, matrix: np.ndarray) -> Column:
    """Multiply the row vector in the named column by a small constant matrix."""
    if max(matrix.shape) <= MAX_UNROLLED_WIDTH:
        return F.array(
            *[_weighted_sum(column, weights) for weights in matrix.T.tolist()]
        ).cast("array<double>")

    @F.arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        return from_matrix(flatten(vectors, len(matrix)) @ matrix)

    return multiply(column)


def _weighted_sum(column: str, weights: list[float]) -> Column:
    return F.expr(
        " + ".join(
            f"`{column}`[{index}] * {weight!r}D" for index, weight in enumerate(weights)
        )
    )
