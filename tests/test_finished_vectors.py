"""Final factor vectors are shuffled and written at the precision used for training."""

from __future__ import annotations

from kinrank.operators import als
from tests.traffic import create_ratings_df, generate_clustered_profiles


def test_factors_are_written_as_float_and_read_as_double(spark):
    factors_df = als.fit(
        create_ratings_df(spark, generate_clustered_profiles(2, 10, 5, 3)),
        als.AlsSettings(iterations=1),
    ).factors
    assert dict(factors_df.dtypes)["factors"] == "array<double>"
    assert (
        dict(spark.read.parquet(*factors_df.inputFiles()).dtypes)["factors"]
        == "array<float>"
    )
