"""Tests that most passes of a large sparse decomposition write only their new columns."""

from __future__ import annotations

import numpy as np

from kinrank.operators import sparse
from kinrank.session import materialise_in_buckets
from tests.traffic import create_ratings_df, generate_clustered_profiles


def test_sparse_pca_writes_incrementally_and_matches_numpy(spark, monkeypatch):
    monkeypatch.setattr(sparse, "GROUP_RATINGS", 2000)
    profiles = generate_clustered_profiles(40, 12, 10, 6)
    widths = []

    def materialise_spy(df, *args, **kwargs):
        stored = materialise_in_buckets(df, *args, **kwargs)
        if kwargs.get("in_place"):
            widths.append(len(stored.first()[1]))
        return stored

    monkeypatch.setattr(sparse, "materialise_in_buckets", materialise_spy)
    eigenvalues, items = sparse.pca(create_ratings_df(spark, profiles), tolerance=1e-4)

    covariance = np.cov(
        [
            [profile.get(item, 0) for item in range(400)]
            for profile in profiles.values()
        ],
        rowvar=False,
    )
    vectors = np.array([vector for _, vector in sorted(items.collect())])
    np.testing.assert_allclose(
        eigenvalues, np.linalg.eigvalsh(covariance)[:-11:-1], rtol=1e-5
    )
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(10), atol=1e-9)
    assert (
        np.linalg.norm(covariance @ vectors - vectors * eigenvalues, axis=0)
        <= 1.01e-4 * eigenvalues
    ).all()
    assert 0 < sum(width > 32 for width in widths) < len(widths) / 4
