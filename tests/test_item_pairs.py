"""Test item-pair aggregation when the ratings table is too large to broadcast."""

from __future__ import annotations

from kinrank.operators import item_pairs
from kinrank.session import materialise
from tests.compare import assert_rows
from tests.traffic import (
    create_ratings_df,
    generate_clustered_profiles,
    measure_shuffle_bytes,
)


def test_pairs_are_preaggregated_per_cluster_before_shuffle(
    spark, request, monkeypatch
):
    ratings = create_ratings_df(
        spark,
        generate_clustered_profiles(10, 40, 40, 25)
        | {-1: dict.fromkeys(range(0, 400, 10), 2.0), -2: {0: 1.0}},
    )
    expected = item_pairs.count_item_differences(ratings).collect()

    monkeypatch.setattr(item_pairs, "PAIRS_PER_GROUP", 40_000)
    monkeypatch.setattr(item_pairs, "MAX_GROUPED_PROFILE", 30)
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 8,
    }.items():
        request.addfinalizer(
            lambda name=name, original_value=spark.conf.get(name): spark.conf.set(
                name, original_value
            )
        )
        spark.conf.set(name, value)
    grouped_df = item_pairs.count_item_differences(ratings)
    assert_rows(grouped_df, expected)

    monkeypatch.setattr(item_pairs, "PAIRS_PER_GROUP", 10**9)
    joined_df = item_pairs.count_item_differences(ratings)
    assert (
        measure_shuffle_bytes(spark, lambda: materialise(grouped_df))
        < measure_shuffle_bytes(spark, lambda: materialise(joined_df)) / 2
    )
