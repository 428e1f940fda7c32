"""Building the ALS block layout shuffles the ratings only once."""

from __future__ import annotations

from kinrank.operators.als import blocks
from tests.traffic import (
    create_ratings_df,
    generate_clustered_profiles,
    measure_shuffle_bytes,
)


def test_bucketed_block_write_adds_no_extra_shuffle(spark):
    ratings = create_ratings_df(spark, generate_clustered_profiles(20, 30, 10, 7))
    flagged_df = ratings.selectExpr("*", "false AS user_is_hot", "false AS item_is_hot")
    baseline_bytes = measure_shuffle_bytes(
        spark, lambda: blocks.BlockLayout(flagged_df, 4200, ["user"], for_tables=False)
    )
    bucketed_bytes = measure_shuffle_bytes(
        spark, lambda: blocks.BlockLayout(flagged_df, 4200, ["user"], for_tables=True)
    )
    assert bucketed_bytes <= 1.05 * baseline_bytes
