"""Tests that LSH candidate pairs are verified within their band buckets."""

from __future__ import annotations

from kinrank.operators import jaccard, lsh
from kinrank.operators.overlap import build_set_table
from tests.conftest import BROADCAST_THRESHOLD_SETTING
from tests.traffic import (
    create_ratings_df,
    generate_clustered_profiles,
    measure_shuffle_bytes,
)


def test_bucket_verification_shuffles_less_than_pairwise_verification(spark, request):
    sets = build_set_table(
        create_ratings_df(spark, generate_clustered_profiles(2, 300, 14, 10))
    )
    spark.conf.set(BROADCAST_THRESHOLD_SETTING, -1)
    request.addfinalizer(lambda: spark.conf.unset(BROADCAST_THRESHOLD_SETTING))
    results = []
    pairwise_bytes = measure_shuffle_bytes(
        spark, lambda: results.append(lsh.nearest_sets(sets, 3, queries=sets).collect())
    )
    bucketed_bytes = measure_shuffle_bytes(
        spark, lambda: results.append(lsh.nearest_sets(sets, 3).collect())
    )
    assert len(results[0]) == 1800 and sorted(results[0]) == sorted(results[1])
    assert bucketed_bytes < pairwise_bytes / 4


def test_neighbours_are_unchanged_when_sets_exceed_array_limit(
    spark, request, monkeypatch
):
    profiles = {
        user: dict(list(profile.items())[user % 3 :])
        for user, profile in generate_clustered_profiles(3, 20, 9, 8).items()
    }
    sets = build_set_table(create_ratings_df(spark, profiles))
    expected = sorted(lsh.nearest_sets(sets, 3).collect())
    monkeypatch.setattr(jaccard, "SMALL_SET", 7)
    spark.conf.set(BROADCAST_THRESHOLD_SETTING, -1)
    request.addfinalizer(lambda: spark.conf.unset(BROADCAST_THRESHOLD_SETTING))
    assert expected and sorted(lsh.nearest_sets(sets, 3).collect()) == expected
