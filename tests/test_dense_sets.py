"""Test set similarity search on dense clusters where all users' item sets overlap."""

from __future__ import annotations

from kinrank.operators import jaccard
from kinrank.operators.overlap import build_set_table
from tests import brute_force
from tests.compare import assert_rows
from tests.traffic import create_ratings_df, generate_clustered_profiles


def test_nearest_sets_skips_pair_verification_for_dense_clusters(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "JOINED_PAIRS", 1000)
    monkeypatch.delattr(jaccard, "verify")
    profiles = generate_clustered_profiles(3, 30, 12, 6)
    actual_df = jaccard.nearest_sets(
        build_set_table(create_ratings_df(spark, profiles)), 3
    )
    expected = brute_force.nearest_users(profiles, "tanimoto", 3)
    assert_rows(
        actual_df.select("id", "rnk", "other_id", "jaccard", "n_common"), expected
    )
