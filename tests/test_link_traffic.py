"""Test which item-pair columns the Slope One recommendation search shuffles."""

from __future__ import annotations

from kinrank.operators import matching, slope_one
from kinrank.operators.joins import lookup_packed
from tests.traffic import create_ratings_df, generate_clustered_profiles


def test_pair_lookup_prunes_derivable_mean_column(spark, monkeypatch):
    ratings = create_ratings_df(spark, generate_clustered_profiles(2, 10, 8, 5))
    model, lookup_columns = slope_one.fit(ratings), []
    baseline = sorted(
        slope_one.recommend(model, ratings, 3, exclude_rated=False).collect()
    )

    def lookup_packed_spy(requests_df, targets_df, *args):
        lookup_columns.append(targets_df.columns)
        return lookup_packed(requests_df, targets_df, *args)

    monkeypatch.setattr(matching, "LINKS_PER_GROUP", 200)
    monkeypatch.setattr(matching, "lookup_packed", lookup_packed_spy)
    grouped = sorted(
        slope_one.recommend(model, ratings, 3, exclude_rated=False).collect()
    )
    assert len(baseline) == 60 and grouped == baseline
    assert lookup_columns == [["element", "other_id", "n", "sum_diff"]]
