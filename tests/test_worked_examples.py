"""Test recommenders and evaluation metrics against hand-calculated examples."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql import functions as F

from kinrank.operators import (
    evaluation,
    item_pairs,
    popularity,
    similarity,
    slope_one,
    splits,
    user_cf,
)
from kinrank.operators.lsh import BandingConfig
from kinrank.plans import experiments
from tests.compare import assert_rows
from tests.data import CURRENT_RATINGS_SCHEMA, create_df, tiny_ratings

PAIR_SCHEMA = "user_id bigint, item_id bigint"


@pytest.fixture(scope="module")
def ratings(spark):
    return tiny_ratings(spark)


def select_first_user(df, *columns):
    return df.filter(F.col("user_id") == 1).select(*columns)


def test_slope_one_difference_is_second_item_minus_first(ratings):
    assert_rows(
        item_pairs.filter_item_pair(item_pairs.count_item_differences(ratings), 1, 2),
        [(1, 2, 4, -4.0, -1.0)],
    )
    assert_rows(
        item_pairs.filter_item_pair(item_pairs.count_item_differences(ratings), 2, 1),
        [(2, 1, 4, 4.0, 1.0)],
    )
    differences_df = item_pairs.filter_item_pair(
        item_pairs.item_differences(ratings), 1, 2
    )
    assert sorted(row.diff for row in differences_df.collect()) == [-3, -2, 0, 1]


def test_slope_one_recommendations_with_and_without_rated_items(ratings):
    model = slope_one.fit(ratings)
    columns = ("rnk", "item_id", "score", "support")
    unrated_df = slope_one.recommend(model, ratings)
    assert_rows(
        select_first_user(unrated_df, *columns), [(1, 4, 4.285714, 7), (2, 5, 4.0, 8)]
    )
    assert unrated_df.filter("user_id = 6").isEmpty()
    assert_rows(
        select_first_user(
            slope_one.recommend(model, ratings, exclude_rated=False), *columns
        ),
        [
            (1, 4, 4.285714, 7),
            (2, 1, 4.142857, 7),
            (3, 5, 4.0, 8),
            (4, 3, 3.0, 7),
            (5, 2, 2.875, 8),
        ],
    )


@pytest.mark.parametrize(
    ("measure", "expected"),
    [
        ("euclidean", [0.387426, 0.309017, 0.414214, 0.550510]),
        ("pearson", [-1.0, -1.0, None, 0.995871]),
        ("spearman", [-1.0, -1.0, -1.0, 1.0]),
        ("tanimoto", [0.4, 0.5, 0.75, 0.6]),
    ],
)
def test_user_similarities(ratings, measure, expected):
    actual_df = select_first_user(
        similarity.user_similarities(ratings, measure), "other_id", "n_common", "sim"
    )
    assert_rows(actual_df, zip([2, 3, 4, 5], [2, 2, 3, 3], expected))


def test_pearson_is_numerically_stable_for_large_offsets_and_inexact_constants(spark):
    rows = [(1, item, 1e9 + rating) for item, rating in enumerate([1, 2, 4])]
    rows += [(2, item, rating) for item, rating in enumerate([2, 4, 8])]
    rows += [(3, item, rating) for item, rating in enumerate([0.7, 0.7, 0.7, 0.1])]
    actual_df = similarity.user_similarities(
        create_df(spark, rows, CURRENT_RATINGS_SCHEMA), "pearson"
    )
    assert_rows(
        actual_df, [(1, 2, 3, 1.0), (1, 3, 3, None), (2, 3, 3, None)], tolerance=1e-12
    )


def test_user_cf_scores_with_three_neighbours(ratings):
    def select_scores(recommendations_df):
        return select_first_user(recommendations_df, "item_id", "score")

    assert_rows(
        select_scores(user_cf.fit(ratings, "euclidean", 3).recommend(5)),
        [(4, 4.586938), (5, 3.733285)],
    )
    assert_rows(
        select_scores(user_cf.fit(ratings, "pearson", 3).recommend(5)),
        [(4, 2.012337), (5, 1.0)],
    )
    assert_rows(
        select_scores(user_cf.fit(ratings, "tanimoto", 3).recommend_boolean(5)),
        [(4, 1.1), (5, 1.35)],
    )


def test_rejects_unknown_similarity_measure(ratings):
    with pytest.raises(ValueError, match="unknown similarity"):
        user_cf.fit(ratings, "cosine")


def test_relevance_threshold_is_mean_plus_one_stddev(ratings):
    actual_df = evaluation.relevant_items(ratings).select(
        "user_id", "item_id", "threshold"
    )
    assert_rows(actual_df, [(1, 1, 4.860859), (3, 3, 4.860859), (4, 5, 4.75)])


def test_error_summary_reports_rmse_with_and_without_unscored_rows(spark):
    predictions_df = create_df(
        spark, [(3, 4.0), (3, 1.0), (3, None)], "rating int, score double"
    )
    assert_rows(
        evaluation.error_summary(predictions_df), [(3, 2, 5.0, 1.581139, 1.290994)]
    )


def test_retrieval_metrics_handle_user_without_recommendations(spark):
    recommendations_df = create_df(
        spark, [(1, 10 + rank, rank) for rank in range(1, 6)], f"{PAIR_SCHEMA}, rnk int"
    )
    per_user_df = evaluation.retrieval_metrics_per_user(
        recommendations_df,
        create_df(spark, [(1, 11), (1, 13), (1, 20), (2, 11)], PAIR_SCHEMA),
    )
    assert_rows(per_user_df, [(1, 3, 5, 2, 0.703918), (2, 1, 0, 0, None)])
    summary_df = evaluation.retrieval_summary(
        per_user_df, create_df(spark, [(1, item) for item in range(13)], PAIR_SCHEMA)
    )
    assert_rows(summary_df, [(2, 1, 0.4, 1 / 3, 0.15, 0.703918, 0.5, 4 / 11)])


@pytest.fixture(scope="module")
def panel(spark):
    """Return ratings where only user 1 has a relevant item (item 1).

    As neighbours, users 2 and 3 contribute candidate item 4, while users 4 and 5 contribute item 1.
    """
    profiles = {1: {1: 5.0, 2: 1.0, 3: 1.0}}
    profiles |= dict.fromkeys((2, 3), {2: 1.8, 4: 5.0}) | dict.fromkeys(
        (4, 5), {1: 5.0, 2: 2.0}
    )
    rows = [
        (user, item, rating)
        for user, profile in profiles.items()
        for item, rating in profile.items()
    ]
    return create_df(
        spark,
        [(line_number, *row) for line_number, row in enumerate(rows)],
        "preferences",
    )


def test_leakage_selects_neighbours_who_rated_the_held_out_item(panel):
    """Leaking the held-out item raises the similarity of users 4 and 5 to user 1 from 1/2 to 1/1.71.

    They then outrank users 2 and 3, whose similarity stays at 1/1.8.
    """
    measured = partial(experiments.user_cf_retrieval, panel, n_neighbours=2, at=1)
    assert_rows(measured(leak=False), [(1, 0.0, 0.0, 1 / 3, 0.0, 1.0, None)])
    assert_rows(measured(leak=True), [(1, 1.0, 1.0, 0.0, 1.0, 1.0, 1.0)])


def test_single_wide_lsh_band_misses_neighbours_found_by_exact_search(panel):
    """Exact search gives all four other users similarity 1/3, so items 1 and 4 tie and the lower ID ranks first.

    LSH finds no neighbours for user 1 because all 27 hashes match only for identical item sets.
    """
    actual_df = experiments.lsh_retrieval_loss(
        panel, BandingConfig(n_hashes=27, band_width=27), at=1
    )
    assert_rows(
        actual_df,
        [
            ("exact", 1, 1, 1.0, 1.0, 1.0, 0.0, 0.0, 0.0),
            ("lsh", 1, 0, None, 0.0, None, None, 1.0, None),
        ],
    )


def test_compares_recommenders_on_one_held_out_item(panel):
    """Slope One scores item 4 (4.2) above held-out item 1 (4.0), while the neighbourhood models score them equally.

    With item 4 removed, every recommender retrieves item 1.
    """
    hit = (1, 1, 1.0, 1.0, 1.0)
    miss = (1, 1, 0.0, 0.0, 0.0)
    actual_df = experiments.compare_recommenders_retrieval(panel, at=1).filter(
        "recommender not like 'als%'"
    )
    assert_rows(
        actual_df, [("slope_one", *miss), ("user_cf", *hit), ("boolean_cf", *hit)]
    )
    actual_df = experiments.compare_recommenders_retrieval(
        panel.filter("user_id not in (2, 3)"), at=1
    )
    assert_rows(
        actual_df,
        [
            (name, *hit)
            for name in ("slope_one", "user_cf", "boolean_cf", "als", "als_implicit")
        ],
    )


def test_most_rated_baseline_counts_only_other_users(spark):
    ratings = create_df(
        spark,
        [(1, 1), (1, 2), (1, 3), (1, 9), (2, 1), (2, 2), (2, 4), (3, 1), (3, 4)],
        PAIR_SCHEMA,
    )
    assert_rows(
        popularity.recommend_most_rated(
            ratings, create_df(spark, [(1, 1)], PAIR_SCHEMA), 5
        ),
        [(1, 1, 4, 2.0), (1, 2, 2, 1.0)],
    )


def test_random_holdout_respects_fractions_and_is_deterministic_per_seed(spark):
    ratings = spark.range(20_000).selectExpr(
        "id div 10 AS user_id", "id % 10 AS item_id"
    )
    sampled_rows = set(splits.random_holdout(ratings, 0.9, 0.25, seed=3).collect())
    assert (
        len(sampled_rows)
        == 10 * len({row.user_id for row in sampled_rows})
        == pytest.approx(5000, rel=0.15)
    )
    assert sum(row.split == "train" for row in sampled_rows) / len(
        sampled_rows
    ) == pytest.approx(0.9, abs=0.02)
    assert sampled_rows == set(
        splits.random_holdout(ratings.repartition(3), 0.9, 0.25, seed=3).collect()
    )
    assert sampled_rows != set(
        splits.random_holdout(ratings, 0.9, 0.25, seed=4).collect()
    )
