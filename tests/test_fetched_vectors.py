"""ALS training limits the vector data collected to the driver, regardless of the broadcast threshold."""

from __future__ import annotations

import numpy as np
import pytest

from kinrank.operators import als
from kinrank.operators.als import training
from tests.traffic import create_ratings_df, generate_clustered_profiles


@pytest.fixture
def fetched_bytes(spark, monkeypatch):
    """Record the size of each Arrow table collected to the driver, with the broadcast limit set to 1 GiB."""
    sizes, dataframe_cls = [], type(spark.range(0))
    original_to_arrow = dataframe_cls.toArrow

    def to_arrow_spy(df):
        table = original_to_arrow(df)
        sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", to_arrow_spy)
    monkeypatch.setattr(training, "broadcast_limit", lambda _: 1 << 30)
    return sizes


def test_large_user_factors_are_not_collected_to_driver(spark, fetched_bytes):
    """The 10,000 users have 10 MB of vectors in this pass."""
    trainer = als.Trainer(
        create_ratings_df(spark, generate_clustered_profiles(10, 1000, 10, 2))
    )
    models = trainer.fit_ranks(als.AlsSettings(iterations=1), [36, 40, 42, 44, 46, 48])
    assert max(fetched_bytes) < 1 << 20
    assert models.factors.count() == 6 * 10_100


def test_bytes_collected_across_iterations_stay_within_per_fit_limit(
    spark, monkeypatch, fetched_bytes
):
    """The 600 users have 34 KB of vectors, so the limit allows collecting them twice but not four times."""
    trainer = als.Trainer(
        create_ratings_df(spark, generate_clustered_profiles(2, 300, 10, 4))
    )
    settings = als.AlsSettings(iterations=4)
    baseline = {row[:3]: row.factors for row in trainer.fit(settings).factors.collect()}
    monkeypatch.setattr(training, "MAX_FETCHED_BYTES_PER_FIT", 80_000, raising=False)
    fetched_bytes.clear()
    actual = {row[:3]: row.factors for row in trainer.fit(settings).factors.collect()}
    assert sum(fetched_bytes) < 80_000
    assert baseline.keys() == actual.keys()
    np.testing.assert_allclose(
        [actual[key] for key in baseline], list(baseline.values()), atol=1e-5
    )
