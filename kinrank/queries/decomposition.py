"""PCA and SVD queries over specimen measurements, embeddings and ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinrank.operators import dense, features
from kinrank.plans import decompose as jobs
from kinrank.session import new_scratch_folder
from kinrank.sources.store import load
from kinrank.sources.tables import read_table

MEASUREMENT_COLUMNS = ("sepal_length", "sepal_width", "petal_length", "petal_width")
COORDINATE_COLUMNS = ("x", "y")
EMBEDDING_WIDTH = 64


def assemble_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assemble the four measurements of each complete specimen into a feature vector, keeping its species."""
    return jobs.assemble_features(
        read_table(spark, sf_dir, "specimens"),
        new_scratch_folder(spark),
        MEASUREMENT_COLUMNS,
    )


def pca_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the principal components of the specimen measurements from their correlation matrix."""
    return jobs.pca_fit(
        read_table(spark, sf_dir, "specimens"),
        new_scratch_folder(spark),
        MEASUREMENT_COLUMNS,
    )


def pca_project(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project each complete specimen onto the first two principal components, keeping its species."""
    specimens_df = read_table(spark, sf_dir, "specimens")
    model_dir = new_scratch_folder(spark)
    jobs.pca_fit(specimens_df, model_dir, MEASUREMENT_COLUMNS)
    return jobs.pca_project(specimens_df, model_dir)


def pca_covariance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten principal components of the embeddings with their explained variance ratios."""
    components = dense.pca_covariance(_embedding_summary(spark, sf_dir))
    components_df = (
        components.first(10).to_table(spark).withColumnRenamed("value", "eigenvalue")
    )
    return components_df.withColumn(
        "explained", F.try_divide("eigenvalue", F.lit(components.values.sum()))
    )


def pca_rating_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten principal components of the sparse user-item matrix."""
    return jobs.pca_rating_matrix(
        read_table(spark, sf_dir, "ratings"), new_scratch_folder(spark)
    )


def svd_truncated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rank-one SVD of the point cloud: each point's ``u``, the singular value and the right singular vector."""
    output = new_scratch_folder(spark)
    left_vectors_df = jobs.svd_truncated(
        read_table(spark, sf_dir, "point_cloud"), output, COORDINATE_COLUMNS, rank=1
    )
    singular_value_df = load(spark, f"{output}/singular_values").select(
        "singular_value"
    )
    right_vectors_df = load(spark, f"{output}/right")
    loading_cols = [
        right_vectors_df.filter(F.col("dim") == dim)
        .select("loading")
        .scalar()
        .alias(f"v_{name}")
        for dim, name in enumerate(COORDINATE_COLUMNS)
    ]
    return left_vectors_df.select(
        "row_id",
        F.col("u")[0].alias("u"),
        singular_value_df.scalar().alias("singular_value"),
        *loading_cols,
    )


def svd_reconstruct_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each finite point with its reconstruction from the best rank-one approximation."""
    points_df = _low_rank_approximation(
        read_table(spark, sf_dir, "point_cloud"), COORDINATE_COLUMNS, rank=1
    )
    return features.expand_vector_column(
        features.expand_vector_column(points_df, "features", COORDINATE_COLUMNS),
        "approximation",
        ("x_hat", "y_hat"),
    )


def svd_reconstruct_specimens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconstruct the specimen measurements from their best rank-two approximation."""
    specimens_df = _low_rank_approximation(
        read_table(spark, sf_dir, "specimens"), MEASUREMENT_COLUMNS, rank=2
    )
    return features.expand_vector_column(
        specimens_df.drop("features"), "approximation", MEASUREMENT_COLUMNS
    )


def svd_error_by_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the singular values of the embeddings with the retained energy and reconstruction error at each rank."""
    return dense.error_by_rank(
        spark, dense.svd(_embedding_summary(spark, sf_dir)).values
    )


def svd_rating_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute ten latent factors per user from a truncated SVD of the sparse user-item matrix."""
    return jobs.svd_rating_matrix(
        read_table(spark, sf_dir, "ratings"), new_scratch_folder(spark)
    )


def _embedding_summary(spark: SparkSession, sf_dir: str) -> dense.MatrixSummary:
    features_df = features.from_array_column(
        read_table(spark, sf_dir, "embeddings"), "embedding", EMBEDDING_WIDTH
    )
    return dense.summarise(features_df, EMBEDDING_WIDTH)


def _low_rank_approximation(
    df: DataFrame, columns: tuple[str, ...], rank: int
) -> DataFrame:
    features_df = features.assemble(df, columns)
    return dense.reconstruct(
        features_df, dense.svd(dense.summarise(features_df, len(columns))).first(rank)
    )
