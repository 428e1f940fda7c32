"""Test vector replication across blocks and disk usage during ALS training."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

from kinrank.operators import als
from kinrank.operators.als import blocks, training
from kinrank.session import materialise
from tests.traffic import create_ratings_df, generate_clustered_profiles


def test_vector_replication_is_bounded_and_old_iteration_files_are_deleted(
    spark, as_if_large, monkeypatch
):
    """All 600 users rate one hot item and seven items from their own cluster."""
    monkeypatch.setattr(training, "PIECE_RATINGS", 100)
    monkeypatch.setattr(blocks, "BLOCK_RATINGS", 600)
    monkeypatch.setattr("kinrank.operators.communities.MAX_POPULARITY", 100)
    trainer = als.Trainer(
        create_ratings_df(
            spark,
            {
                user: profile | {-1: 3.0}
                for user, profile in generate_clustered_profiles(20, 30, 10, 7).items()
            },
        )
    )
    files, vector_counts, file_counts = [], [], []

    def materialise_spy(df):
        materialised_df = materialise(df)
        files.append(Path(urlparse(materialised_df.inputFiles()[0]).path))
        vector_counts.append(materialised_df.selectExpr("sum(size(ids))").first()[0])
        file_counts.append(sum(file.exists() for file in files))
        return materialised_df

    monkeypatch.setattr(training, "materialise", materialise_spy)
    assert (
        trainer.fit(replace(als.IMPLICIT, rank=2, iterations=3)).factors.count() == 801
    )
    assert len(files) == 7 and max(file_counts) == 5
    assert max(vector_counts) < 1.5 * 600
