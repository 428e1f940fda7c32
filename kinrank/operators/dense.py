"""PCA and SVD of tall-and-skinny matrices, given as rows with a ``features`` vector.

One distributed QR pass (TSQR; Demmel et al., 2012) reduces any number of rows to a small triangular factor with the
same inner products between columns. Unlike forming the Gram matrix, this keeps small singular values accurate.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinrank.functions.vectors import flatten, from_matrix, times

# The factor has as many rows as the matrix has columns. Use ``operators.sparse`` for wider matrices.
MAX_WIDTH = 1024

# Number of tasks that merge the per-partition factors before they are collected to the driver.
MERGE_TASKS = 8

# Loadings below this magnitude are treated as zero when normalising the sign of a vector.
LOADING_TOLERANCE = 1e-9


class MatrixSummary(NamedTuple):
    """Small factors that have the same Gram matrices as the raw matrix and the mean-centred matrix."""

    n_rows: int
    raw: np.ndarray
    centred: np.ndarray


class Components(NamedTuple):
    """Eigenvalues or singular values, largest first, and their unit vectors as the columns of ``vectors``."""

    values: np.ndarray
    vectors: np.ndarray

    def first(self, n: int) -> Components:
        """Return the leading ``n`` components."""
        return Components(self.values[:n], self.vectors[:, :n])

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return ``(component, dim, loading, value)``, with components numbered from 1 and dimensions from 0."""
        dim, component = np.indices(self.vectors.shape, dtype=np.int32).reshape(2, -1)
        columns = [component + 1, dim, self.vectors.ravel(), self.values[component]]
        return spark.createDataFrame(
            pa.table(columns, names=["component", "dim", "loading", "value"])
        )

    @classmethod
    def from_table(cls, df: DataFrame, width: int) -> Components:
        """Rebuild the components from the output of ``to_table``."""
        rows = df.toArrow().sort_by([("component", "ascending"), ("dim", "ascending")])
        return cls(
            rows["value"].to_numpy()[::width],
            rows["loading"].to_numpy().reshape(-1, width).T,
        )


def triangular_factor(
    df: DataFrame, width: int, origin: np.ndarray | None = None
) -> np.ndarray:
    """Return a square ``R`` with ``R'R = X'X``. Any ``origin`` is subtracted and a column of ones prepended first."""
    if width > MAX_WIDTH:
        raise ValueError(
            f"a dense decomposition takes at most {MAX_WIDTH} columns, not {width}"
        )
    size = width if origin is None else width + 1

    def factorise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (flatten(batch["features"], width) for batch in batches)
        if origin is not None:
            blocks = (np.insert(block - origin, 0, 1.0, axis=1) for block in blocks)
        yield _factor_to_record_batch(_reduce_qr(blocks, size))

    def merge_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _factor_to_record_batch(
            _reduce_qr((flatten(batch["factor"], size) for batch in batches), size)
        )

    schema = "factor array<double>"
    factors = df.select("features").mapInArrow(factorise_partition, schema)
    if factors.rdd.getNumPartitions() > MERGE_TASKS:
        factors = factors.repartitionById(
            MERGE_TASKS, F.spark_partition_id()
        ).mapInArrow(merge_factors, schema)
    return _reduce_qr(
        (np.reshape(row.factor, (size, size)) for row in factors.collect()), size
    )


def summarise(df: DataFrame, width: int) -> MatrixSummary:
    """Reduce rows of ``width`` finite features to the summary used by the decompositions in this module."""
    # Shifting by one of the rows avoids precision loss from a large offset and makes constant columns exactly zero.
    first_row = df.select("features").first()
    origin = np.array(first_row.features) if first_row else np.zeros(width)
    factor = triangular_factor(df, width, origin)
    return MatrixSummary(
        round(factor[0, 0] ** 2),
        factor[:, 1:] + np.outer(factor[:, 0], origin),
        factor[1:, 1:],
    )


def svd(summary: MatrixSummary) -> Components:
    """Return the singular values and right singular vectors of the raw matrix, without centring or scaling."""
    return _compute_svd(summary.raw)


def pca_covariance(summary: MatrixSummary) -> Components:
    """Return the eigenpairs of the sample covariance matrix, or no components if the variance is zero."""
    values, vectors = _compute_svd(summary.centred)
    components = Components(values**2 / max(summary.n_rows - 1, 1), vectors)
    return components if values.any() else components.first(0)


def pca_correlation(summary: MatrixSummary) -> Components:
    """Return the eigenpairs of the correlation matrix, or no components if a constant column leaves it undefined."""
    column_norms = np.linalg.norm(summary.centred, axis=0)
    values, vectors = _compute_svd(
        summary.centred / np.where(column_norms > 0, column_norms, 1.0)
    )
    components = Components(values**2, vectors)
    return components if column_norms.all() else components.first(0)


def project(df: DataFrame, components: Components) -> DataFrame:
    """Add ``coordinates``: the dot products of the raw features, neither centred nor scaled, with the components."""
    return df.withColumn("coordinates", times("features", components.vectors))


def with_left_vectors(df: DataFrame, components: Components) -> DataFrame:
    """Add ``u``: the row's entries in the left singular vectors. The singular values must be positive."""
    return df.withColumn("u", times("features", components.vectors / components.values))


def reconstruct(df: DataFrame, components: Components) -> DataFrame:
    """Add ``approximation``: the orthogonal projection of the features onto the span of the components."""
    return df.withColumn(
        "approximation", times("features", components.vectors @ components.vectors.T)
    )


def error_by_rank(spark: SparkSession, singular_values: np.ndarray) -> DataFrame:
    """Return ``(n_dims, singular_value, energy_kept, sse)`` for the best approximation at each rank.

    The result is empty for a zero matrix.
    """
    values = singular_values if singular_values.any() else singular_values[:0]
    cumulative_energy = np.cumsum(values**2)
    columns = {
        "n_dims": np.arange(1, len(values) + 1, dtype=np.int32),
        "singular_value": values,
        "energy_kept": cumulative_energy / cumulative_energy[-1:],
        "sse": np.append(np.cumsum(values[::-1] ** 2)[::-1], 0.0)[1:],
    }
    return spark.createDataFrame(pa.table(columns))


def _reduce_qr(blocks: Iterator[np.ndarray], size: int) -> np.ndarray:
    factor = np.zeros((size, size))
    for block in blocks:
        factor = np.linalg.qr(np.vstack([factor, block]), mode="r")
    return factor


def _factor_to_record_batch(factor: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"factor": from_matrix(factor.reshape(1, -1))})


def _compute_svd(matrix: np.ndarray) -> Components:
    """Compute the SVD, normalising signs so that the first non-negligible entry of each vector is positive."""
    _, values, vt = np.linalg.svd(matrix, full_matrices=False)
    leading_entries = vt[
        np.arange(len(vt)), (np.abs(vt) > LOADING_TOLERANCE).argmax(axis=1)
    ]
    return Components(values, vt.T * np.sign(leading_entries))
