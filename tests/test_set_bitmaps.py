"""Bitmap filtering prunes most similarity join candidates without dropping any similar pair."""

from __future__ import annotations

from itertools import combinations

from kinrank.operators import jaccard
from tests.traffic import create_ratings_df, generate_clustered_profiles


def test_candidates_include_all_similar_pairs_with_few_false_positives(spark):
    profiles = generate_clustered_profiles(1, 200, 30, 12)
    sets_df = create_ratings_df(spark, profiles).selectExpr(
        "user_id AS id", "item_id AS element", "12L AS size"
    )
    candidates = {
        tuple(sorted(row[:2]))
        for row in jaccard.prefix_candidates(sets_df, 0.5).collect()
    }
    similar_pairs = {
        (a, b)
        for a, b in combinations(profiles, 2)
        if len(profiles[a].keys() & profiles[b].keys()) >= 8
    }
    assert (
        similar_pairs
        and similar_pairs <= candidates
        and len(candidates) < 8 * len(similar_pairs)
    )
