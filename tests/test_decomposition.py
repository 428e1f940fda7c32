"""Test PCA and SVD against NumPy results computed on the full matrix."""

from __future__ import annotations

import numpy as np
import pytest
from numpy.testing import assert_allclose

from kinrank.operators import dense, features, sparse
from kinrank.plans import decompose
from kinrank.queries import decomposition as queries
from kinrank.sources.store import load
from tests.compare import assert_rows
from tests.data import CURRENT_RATINGS_SCHEMA, get_latest_ratings, create_df, odd_tables

CORNERS = [(0, 1.0, 2.0), (1, 2.0, 1.0), (2, 3.0, 4.0), (3, 4.0, 3.0)]


def to_finite_matrix(rows):
    matrix = np.array(rows, dtype=float)
    return matrix[np.isfinite(matrix).all(axis=1)]


SPECIMENS = to_finite_matrix([row[1:5] for row in sorted(odd_tables()["specimens"])])
EMBEDDINGS = to_finite_matrix(
    [vector for _, vector in odd_tables()["embeddings"] if vector and len(vector) == 64]
)


def compute_eigenpairs(matrix):
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    return eigenvalues[::-1], (eigenvectors * np.sign(eigenvectors[0]))[:, ::-1]


def as_matrix(df, index, columns, values):
    return df.toPandas().pivot(index=index, columns=columns, values=values)


def dense_ratings(ratings):
    users, items = (sorted(set(ids)) for ids in zip(*ratings))
    return np.array(
        [[ratings.get((user, item), 0.0) for item in items] for user in users]
    )


def test_pca_and_svd_match_hand_computed_values(spark, output):
    points_df = create_df(spark, CORNERS, "point_cloud")
    first_component_df = decompose.pca_fit(points_df, output, ["x", 2]).where(
        "component = 1"
    )
    assert_rows(first_component_df, [(1, "x", 0.707107, 1.6), (1, "y", 0.707107, 1.6)])
    assert_rows(
        decompose.pca_project(points_df, output, n=1),
        enumerate([2.121320, 2.121320, 4.949747, 4.949747]),
    )
    decompose.svd_truncated(points_df, output, ["x", "y"], rank=2)
    assert_rows(
        load(spark, f"{output}/singular_values"), [(1, 7.615773), (2, 1.414214)]
    )


def test_invalid_rows_are_quarantined_and_slices_are_complementary(spark, output):
    points_df = create_df(
        spark, [*CORNERS, (4, None, 1.0), (5, 1.0, float("inf"))], "point_cloud"
    )
    assembled_df = decompose.assemble_features(points_df, output, [2, "x"])
    assert_rows(
        features.slice_rows(assembled_df, 1, 3), [(1, [1.0, 2.0]), (2, [4.0, 3.0])]
    )
    assert_rows(
        features.slice_rows(assembled_df, 1, 3, complement=True).select("row_id"),
        [(0,), (3,)],
    )
    assert_rows(load(spark, f"{output}/set_aside").select("row_id"), [(4,), (5,)])


def test_correlation_pca_components_and_projections_match_numpy(spark, odd_folder):
    eigenvalues, eigenvectors = compute_eigenpairs(np.corrcoef(SPECIMENS.T))
    expected = [
        (i + 1, name, eigenvectors[dim, i], eigenvalues[i])
        for i in range(4)
        for dim, name in enumerate(queries.MEASUREMENT_COLUMNS)
    ]
    assert_rows(queries.pca_correlation(spark, odd_folder), expected, tolerance=1e-9)
    projected = (
        queries.pca_project(spark, odd_folder)
        .orderBy("row_id")
        .select("pc1", "pc2")
        .collect()
    )
    assert_allclose(projected, SPECIMENS @ eigenvectors[:, :2], atol=1e-9)


def test_covariance_pca_is_accurate_with_large_offset(spark, odd_folder):
    eigenvalues, eigenvectors = compute_eigenpairs(np.cov(EMBEDDINGS.T))
    variance_ratios = eigenvalues / eigenvalues.sum()
    expected = [
        (i + 1, dim, eigenvectors[dim, i], eigenvalues[i], variance_ratios[i])
        for i in range(10)
        for dim in range(64)
    ]
    assert_rows(queries.pca_covariance(spark, odd_folder), expected, tolerance=1e-9)


def test_rank_two_reconstruction_matches_numpy(spark, odd_folder):
    u, singular_values, vt = np.linalg.svd(SPECIMENS, full_matrices=False)
    actual_df = (
        queries.svd_reconstruct_specimens(spark, odd_folder)
        .orderBy("row_id")
        .select(*queries.MEASUREMENT_COLUMNS)
    )
    assert_allclose(
        actual_df.collect(), u[:, :2] * singular_values[:2] @ vt[:2], atol=1e-9
    )


def test_svd_error_by_rank_with_fewer_rows_than_columns(spark, odd_folder):
    singular_values = np.pad(np.linalg.svdvals(EMBEDDINGS), (0, 64 - len(EMBEDDINGS)))
    energy = singular_values**2
    expected = [
        (n, singular_values[n - 1], energy[:n].sum() / energy.sum(), energy[n:].sum())
        for n in range(1, 65)
    ]
    assert_rows(queries.svd_error_by_rank(spark, odd_folder), expected, tolerance=1e-7)


def test_summary_merges_correctly_across_many_partitions(spark):
    features_df = create_df(
        spark, list(zip(SPECIMENS.tolist())), "features array<double>"
    ).repartition(20)
    summary = dense.summarise(features_df, 4)
    assert summary.n_rows == len(SPECIMENS)
    assert_allclose(summary.raw.T @ summary.raw, SPECIMENS.T @ SPECIMENS)


def test_degenerate_matrices_have_no_components(spark, output):
    constant_column_df = create_df(
        spark, [(i, 0.1, float(i)) for i in range(7)], "point_cloud"
    )
    assert decompose.pca_fit(constant_column_df, output, ["x", "y"]).isEmpty()
    assert decompose.pca_project(constant_column_df, output).isEmpty()
    assert decompose.pca_fit(
        constant_column_df, output, ["x"], covariance=True
    ).isEmpty()
    assert decompose.svd_truncated(
        create_df(spark, [(1, 0.0, 0.0)], "point_cloud"), output, ["x", "y"]
    ).isEmpty()


@pytest.mark.parametrize(
    "query",
    [
        queries.pca_project,
        queries.pca_covariance,
        queries.pca_rating_matrix,
        queries.svd_reconstruct_specimens,
        queries.svd_error_by_rank,
        queries.svd_rating_matrix,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []


def test_multi_pass_sparse_pca_matches_covariance_eigenpairs(spark, as_if_large):
    rng = np.random.default_rng(4)
    pairs = zip(
        rng.integers(400, size=4000).tolist(), rng.integers(300, size=4000).tolist()
    )
    ratings = {pair: float(rng.integers(1, 6)) for pair in pairs} | {
        (user, 2**40): 5.0 for user in range(300)
    }
    result = sparse.pca(
        create_df(
            spark,
            [(*pair, rating) for pair, rating in ratings.items()],
            CURRENT_RATINGS_SCHEMA,
        )
    )
    vectors = np.array([vector for _, vector in sorted(result.items.collect())])
    covariance = np.cov(dense_ratings(ratings).T)
    assert_allclose(result.values, compute_eigenpairs(covariance)[0][:10], rtol=1e-3)
    assert_allclose(vectors.T @ vectors, np.eye(10), atol=1e-9)
    assert (
        np.linalg.norm(covariance @ vectors - vectors * result.values, axis=0)
        <= 0.01 * result.values
    ).all()
    assert (vectors[0] > 0).all()


def test_rating_matrix_pca_matches_covariance_eigenpairs(spark, odd_folder):
    latest_ratings = get_latest_ratings(odd_tables()["ratings"])
    users, items = (sorted(set(ids)) for ids in zip(*latest_ratings))
    covariance = np.cov(
        [
            [latest_ratings.get((user, item), (0, 0))[1] for user in users]
            for item in items
        ]
    )
    rows = sorted(queries.pca_rating_matrix(spark, odd_folder).collect())
    assert [row[:2] for row in rows] == [
        (component, item) for component in range(1, 11) for item in items
    ]

    loadings, eigenvalues = np.array([row[2:] for row in rows]).T.reshape(
        2, 10, len(items)
    )
    assert_allclose(
        eigenvalues[:, 0], np.linalg.eigvalsh(covariance)[::-1][:10], rtol=0.01
    )
    assert_allclose(loadings @ loadings.T, np.eye(10), atol=1e-6)
    assert (
        np.linalg.norm(loadings @ covariance - eigenvalues * loadings, axis=1)
        <= 0.05 * eigenvalues[:, 0]
    ).all()


def test_sparse_svd_factors_reconstruct_best_low_rank_approximation(spark, output):
    rating_log = odd_tables()["ratings"]
    users_df = decompose.svd_rating_matrix(
        create_df(spark, rating_log, "ratings"), output
    )
    scaled_users = as_matrix(
        users_df.selectExpr("*", "u * singular_value AS scaled"),
        "user_id",
        "component",
        "scaled",
    )
    items = as_matrix(
        load(spark, f"{output}/item_vectors"), "item_id", "component", "v"
    )
    matrix = dense_ratings(
        {pair: rating for pair, (_, rating) in get_latest_ratings(rating_log).items()}
    )
    u, singular_values, vt = np.linalg.svd(matrix, full_matrices=False)
    assert_allclose(
        scaled_users.to_numpy() @ items.to_numpy().T,
        u[:, :10] * singular_values[:10] @ vt[:10],
        atol=0.05,
    )


def test_sparse_component_count_is_limited_by_matrix_rank(spark):
    rank_one_df = create_df(
        spark,
        [(user, item, item + 1.0) for user in range(5) for item in range(3)],
        CURRENT_RATINGS_SCHEMA,
    )
    assert_allclose(sparse.svd(rank_one_df).values, [np.sqrt(5 * 14)])
    assert (
        len(sparse.pca(rank_one_df).values)
        == len(sparse.pca(rank_one_df.where("user_id = 0")).values)
        == 0
    )
