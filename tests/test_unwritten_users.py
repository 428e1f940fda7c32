"""With many users, explicit ALS defers writing user vectors until training completes."""

from __future__ import annotations

import numpy as np
import pytest

from kinrank.operators import als
from kinrank.operators.als import blocks, training
from tests.test_factor_models import get_exchange_columns
from tests.traffic import create_ratings_df, generate_clustered_profiles


@pytest.mark.parametrize(
    "items_fit", [False, True], ids=["items_in_a_table", "items_broadcast"]
)
def test_user_vectors_are_written_once_without_changing_factors(
    spark, as_if_large, monkeypatch, items_fit
):
    """All 600 users rate one hot item and seven in their cluster; every fifth also rates one from any cluster."""
    monkeypatch.setattr(training, "PIECE_RATINGS", 100)
    monkeypatch.setattr(training, "MIN_BUCKETED_BYTES", 0)
    monkeypatch.setattr(blocks, "BLOCK_RATINGS", 600)
    monkeypatch.setattr(blocks, "MAX_TASK_RATINGS", 3000)
    monkeypatch.setattr("kinrank.operators.communities.MAX_POPULARITY", 100)
    base = generate_clustered_profiles(20, 30, 10, 7)
    profiles = {
        user: profile | {-1: 3.0} | ({} if user % 5 else {user % 199: 4.0})
        for user, profile in base.items()
    }
    ratings_df = create_ratings_df(spark, profiles)
    settings = als.AlsSettings(rank=4, iterations=3)
    written_counts = []
    original_keep_in_place = blocks.BlockLayout.keep_in_place

    def keep_in_place_spy(layout, vector_batches_df):
        plan = vector_batches_df._jdf.queryExecution().executedPlan()
        plan = plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
        assert not any("ratings" in columns for columns in get_exchange_columns(plan))
        stored_df = original_keep_in_place(layout, vector_batches_df)
        written_counts.append(
            stored_df.filter("is_home").selectExpr("sum(size(ids))").first()[0]
        )
        return stored_df

    monkeypatch.setattr(blocks.BlockLayout, "keep_in_place", keep_in_place_spy)
    models = []
    for limit in (10**9, 10_000 if items_fit else -1):
        monkeypatch.setattr(training, "broadcast_limit", lambda _, limit=limit: limit)
        models.append(
            {
                row[:3]: row.factors
                for row in als.fit(ratings_df, settings).factors.collect()
            }
        )

    baseline, deferred = models
    assert len(baseline) == 801 and baseline.keys() == deferred.keys()
    np.testing.assert_allclose(
        [deferred[key] for key in baseline], list(baseline.values()), atol=1e-4
    )
    assert written_counts.count(600) == 1
