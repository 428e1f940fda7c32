"""Rating matrix products shuffle one vector per item and group rather than one per rating."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import numpy as np

from kinrank.operators import sparse
from kinrank.session import materialise, rolling_scratch
from tests.data import create_df
from tests.traffic import (
    create_ratings_df,
    generate_clustered_profiles,
    measure_shuffle_bytes,
)


def test_sparse_products_match_dense_for_grouped_and_long_profiles(spark, monkeypatch):
    monkeypatch.setattr(sparse, "GROUP_RATINGS", 150)
    profiles = generate_clustered_profiles(20, 10, 8, 6) | {
        200: dict.fromkeys(range(160), 2.0)
    }
    dense = np.array(
        [[profiles[user].get(item, 0) for item in range(160)] for user in range(201)]
    )
    vectors = np.random.default_rng(0).normal(size=(160, 4))
    items_df = create_df(
        spark, list(enumerate(vectors.tolist())), "item_id bigint, vector array<double>"
    )
    matrix = sparse._BlockedMatrix(create_ratings_df(spark, profiles))
    for multiply, expected in (
        (matrix.times, dense @ vectors),
        (matrix.gram_times, dense.T @ dense @ vectors),
    ):
        np.testing.assert_allclose(
            [vector for _, vector in sorted(multiply(items_df, 4).collect())], expected
        )


def test_gram_product_shuffles_less_than_one_vector_per_user(spark):
    vectors = np.random.default_rng(0).normal(size=(80, 32))
    items_df = create_df(
        spark, list(enumerate(vectors.tolist())), "item_id bigint, vector array<double>"
    )
    matrix = sparse._BlockedMatrix(
        create_ratings_df(spark, generate_clustered_profiles(10, 200, 8, 6))
    )
    assert (
        0
        < measure_shuffle_bytes(spark, matrix.gram_times(items_df, 32).collect)
        < 2000 * 32 * 8 / 4
    )


def test_rolling_scratch_retains_tables_from_last_two_steps(spark):
    with rolling_scratch(spark) as (begin_step, _):
        files = materialise(spark.range(1)).inputFiles()[:1]
        for _ in range(4):
            begin_step()
            files += materialise(spark.range(1)).inputFiles()[:1]
        assert [Path(urlparse(file).path).exists() for file in files] == [
            True,
            False,
            False,
            True,
            True,
        ]
