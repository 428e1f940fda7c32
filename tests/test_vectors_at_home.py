"""Vectors used only within the block that computed them are not shuffled."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from kinrank.operators import als
from kinrank.operators.als import blocks, training
from tests.traffic import (
    create_ratings_df,
    generate_clustered_profiles,
    measure_shuffle_bytes,
)


@pytest.mark.parametrize(
    "settings", [als.EXPLICIT, als.IMPLICIT], ids=["explicit", "implicit"]
)
def test_block_local_vectors_skip_shuffle_without_changing_factors(
    spark, as_if_large, monkeypatch, settings
):
    """All 600 users rate one hot item and seven in their cluster. One extra user rates all items of every cluster."""
    monkeypatch.setattr(training, "PIECE_RATINGS", 100)
    monkeypatch.setattr(blocks, "BLOCK_RATINGS", 1200)
    monkeypatch.setattr(blocks, "MAX_TASK_RATINGS", 2000)
    monkeypatch.setattr("kinrank.operators.communities.MAX_POPULARITY", 100)
    profiles = {
        user: profile | {-1: 3.0}
        for user, profile in generate_clustered_profiles(20, 30, 10, 7).items()
    }
    trainer = als.Trainer(
        create_ratings_df(spark, profiles | {-1: dict.fromkeys(range(200), 2.0)})
    )
    trainer._laid_out(for_tables=True)
    settings, models, shuffle_bytes = replace(settings, rank=64, iterations=3), [], []

    for min_bucketed_bytes in (0, float("inf")):
        monkeypatch.setattr(
            training, "MIN_BUCKETED_BYTES", min_bucketed_bytes, raising=False
        )
        shuffle_bytes.append(
            measure_shuffle_bytes(spark, lambda: models.append(trainer.fit(settings)))
        )

    bucketed, shuffled = (
        {(row.side, row.id): row.factors for row in model.factors.collect()}
        for model in models
    )
    assert len(bucketed) == 802 and bucketed.keys() == shuffled.keys()
    assert np.allclose(
        [bucketed[key] for key in shuffled], list(shuffled.values()), atol=1e-4
    )
    assert shuffle_bytes[1] - shuffle_bytes[0] > 0.9 * 3 * 600 * 64 * 4
