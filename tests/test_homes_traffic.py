"""Assigning items to home blocks shuffles the ratings by item only once, even when there are no hot items."""

from __future__ import annotations

from kinrank.operators.als import blocks
from tests.test_factor_models import get_exchange_columns
from tests.traffic import create_ratings_df, generate_clustered_profiles


def test_windows_share_one_ratings_shuffle_without_hot_items(spark):
    ratings = create_ratings_df(spark, generate_clustered_profiles(3, 10, 8, 5))
    flagged_df = ratings.selectExpr("*", "false AS user_is_hot", "false AS item_is_hot")
    assigned_df = blocks.BlockLayout(
        flagged_df, 150, ["user"], for_tables=False
    )._with_shared_homes(flagged_df, 150)
    plan = assigned_df._jdf.queryExecution().executedPlan().initialPlan()
    assert sum("rating" in columns for columns in get_exchange_columns(plan)) == 1
