"""Tests that work is partitioned by user community without affecting results."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from kinrank.operators import communities, matching, slope_one
from tests import brute_force
from tests.compare import assert_rows
from tests.traffic import create_ratings_df, generate_clustered_profiles


def test_groups_are_balanced_and_colocate_communities(spark):
    profiles = generate_clustered_profiles(20, 30, 10, 7)
    groups = dict(
        communities.group_users(
            create_ratings_df(spark, profiles), F.count("*"), 840
        ).collect()
    )
    assert groups.keys() == profiles.keys()
    assert max(Counter(groups.values()).values()) * 7 <= 1.5 * 840
    assert (
        len({(groups[user], item) for user in profiles for item in profiles[user]})
        < 1.5 * 200
    )


def test_large_community_is_split_evenly(spark):
    groups = communities.group_users(
        create_ratings_df(spark, generate_clustered_profiles(1, 1000, 4, 3)),
        F.count("*"),
        600,
    )
    assert all(
        150 < row["count"] < 250 for row in groups.groupBy("group").count().collect()
    )


def test_slope_one_replicates_item_pairs_to_few_groups(spark, monkeypatch):
    monkeypatch.setattr(matching, "LINKS_PER_GROUP", 5000)
    monkeypatch.setattr(matching, "MAX_LINKS_PER_QUERY", 1000)
    replica_counts = []
    original_in_groups = matching._Search.in_groups

    def in_groups_spy(search, queries, targets, tasks):
        replica_counts.append(queries.select("group", "element").distinct().count())
        return original_in_groups(search, queries, targets, tasks)

    monkeypatch.setattr(matching._Search, "in_groups", in_groups_spy)
    profiles = generate_clustered_profiles(20, 30, 10, 7)
    ratings = create_ratings_df(spark, profiles)
    assert_rows(
        slope_one.recommend(slope_one.fit(ratings), ratings, 2),
        brute_force.slope_one_recommendations(profiles, 2),
    )
    assert 200 <= sum(replica_counts) < 1.5 * 200
