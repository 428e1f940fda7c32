"""Jobs that compute and persist feature vectors, principal components and SVD factors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinrank.operators import dense, features, sparse
from kinrank.operators.dense import Components
from kinrank.operators.ratings import current_ratings
from kinrank.session import materialise
from kinrank.sources.store import AppendOnlyTable, save, save_tables

# Singular values below this fraction of the largest are treated as rounding error.
SINGULAR_VALUE_TOLERANCE = 1e-12


def assemble_features(
    measurements: DataFrame, output: str, columns: Sequence[str | int]
) -> DataFrame:
    """Assemble columns, selected by name or position, into feature vectors.

    Writes ``features``, and quarantines rows with a missing or non-finite measurement in ``set_aside``.
    """
    valid_rows = features.assemble(measurements, columns)
    invalid_rows = features.get_invalid_rows(measurements, columns)
    return save_tables(output, features=valid_rows, set_aside=invalid_rows)["features"]


def pca_fit(
    measurements: DataFrame,
    output: str,
    columns: Sequence[str | int],
    covariance: bool = False,
) -> DataFrame:
    """Compute the principal components of the selected columns from their correlation or covariance matrix.

    Writes ``components`` with the column names as metadata, and returns ``(component, feature, loading, eigenvalue)``.
    """
    feature_names = features.column_names(measurements, columns)
    summary = dense.summarise(
        features.assemble(measurements, feature_names), len(feature_names)
    )
    components = (
        dense.pca_covariance(summary) if covariance else dense.pca_correlation(summary)
    )
    stored = save(
        components.to_table(measurements.sparkSession),
        f"{output}/components",
        columns=feature_names,
    )
    feature = F.get(F.lit(feature_names), "dim").alias("feature")
    return stored.select(
        "component", feature, "loading", F.col("value").alias("eigenvalue")
    )


def pca_project(measurements: DataFrame, model: str, n: int = 2) -> DataFrame:
    """Project the measurements onto stored principal components, replacing them with ``pc1``, ``pc2``, etc."""
    table = AppendOnlyTable(measurements.sparkSession, f"{model}/components")
    feature_names = table.settings()["columns"]
    components = Components.from_table(table.read(), len(feature_names)).first(n)
    projected = dense.project(
        features.assemble(measurements, feature_names), components
    ).filter(F.size("coordinates") > 0)
    return features.expand_vector_column(
        projected.drop("features"), "coordinates", [f"pc{i + 1}" for i in range(n)]
    )


def svd_truncated(
    measurements: DataFrame, output: str, columns: Sequence[str | int], rank: int = 1
) -> DataFrame:
    """Compute a truncated SVD of the selected columns and return the ``left`` table.

    Writes ``left``, with a vector ``u`` in place of the columns, ``singular_values`` and ``right``.
    """
    spark = measurements.sparkSession
    feature_rows = features.assemble(measurements, columns)
    components = dense.svd(dense.summarise(feature_rows, len(columns)))
    is_nonzero = components.values > SINGULAR_VALUE_TOLERANCE * components.values[0]
    components = components.first(min(rank, is_nonzero.sum()))
    table = components.to_table(spark).withColumnRenamed("value", "singular_value")
    return save_tables(
        output,
        left=dense.with_left_vectors(feature_rows, components)
        .filter(F.size("u") > 0)
        .drop("features"),
        singular_values=table.filter(F.col("dim") == 0).select(
            "component", "singular_value"
        ),
        right=table.drop("singular_value"),
    )["left"]


def pca_rating_matrix(ratings: DataFrame, output: str, n: int = 10) -> DataFrame:
    """Compute the top ``n`` principal components of the sparse user-item matrix of current ratings.

    Writes ``components``.
    """
    components = sparse.pca(materialise(current_ratings(ratings).drop("ts")), n)
    loadings = sparse.explode_components(components.items, components.values).toDF(
        "item_id", "component", "loading", "eigenvalue"
    )
    return save(
        loadings.select("component", "item_id", "loading", "eigenvalue"),
        f"{output}/components",
    )


def svd_rating_matrix(ratings: DataFrame, output: str, n: int = 10) -> DataFrame:
    """Compute user and item vectors from a truncated SVD of the sparse matrix of current ratings.

    Writes ``user_vectors`` and ``item_vectors``, and returns ``user_vectors``.
    """
    factors = sparse.svd(materialise(current_ratings(ratings).drop("ts")), n)
    users = sparse.explode_components(factors.users, factors.values).toDF(
        "user_id", "component", "u", "singular_value"
    )
    items = sparse.explode_components(factors.items, factors.values).toDF(
        "item_id", "component", "v", "singular_value"
    )
    return save_tables(output, user_vectors=users, item_vectors=items)["user_vectors"]
