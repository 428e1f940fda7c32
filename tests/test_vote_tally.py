"""Neighbour ratings are aggregated for all neighbourhood sizes without an extra shuffle."""

from __future__ import annotations

from kinrank.operators import user_cf
from kinrank.session import materialise
from tests.compare import assert_rows
from tests.test_factor_models import get_exchange_columns
from tests.traffic import create_ratings_df, generate_clustered_profiles


def test_neighbourhood_size_sweep_does_not_shuffle_rows_per_size(spark, as_if_large):
    ratings_df = create_ratings_df(spark, generate_clustered_profiles(1, 20, 12, 6))
    ranks_df = spark.range(20).selectExpr(
        "id AS user_id", "explode(sequence(1, 4)) AS rnk"
    )
    neighbours_df = materialise(
        ranks_df.selectExpr("*", "(user_id + rnk) % 20 AS other_id", "1D / rnk AS sim")
    )
    result_df = (
        user_cf.from_neighbours(neighbours_df, ratings_df, signed=False)
        .for_sizes([2, 3, 4])
        .recommend(2)
    )
    plan = result_df._jdf.queryExecution().executedPlan().initialPlan()
    assert not any("n_neighbours" in columns for columns in get_exchange_columns(plan))

    expected = (
        user_cf.from_neighbours(
            neighbours_df.filter("rnk <= 3"), ratings_df, signed=False
        )
        .recommend(2)
        .collect()
    )
    assert expected
    assert_rows(result_df.filter("n_neighbours = 3").drop("n_neighbours"), expected)
