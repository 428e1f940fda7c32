"""Test every code path of the top-N search against a brute-force reference."""

from __future__ import annotations

import numpy as np
import pytest

from kinrank.operators import jaccard, matching, similarity, slope_one, tree_search
from kinrank.operators.overlap import build_set_table
from kinrank.session import materialise
from tests import brute_force
from tests.compare import assert_rows
from tests.data import CURRENT_RATINGS_SCHEMA, create_df

HUB_DETECTION_SETTINGS = {"LINKS_PER_GROUP": 900, "HUB_LINKS_PER_ROW": 0}
SETTINGS_BY_CODE_PATH = {
    "groups without hubs": {"LINKS_PER_GROUP": 500, "HUB_LINKS_PER_ROW": 10**6},
    "hubs with shortlists that are too short": {
        **HUB_DETECTION_SETTINGS,
        "SHORTLIST_FACTOR": 1,
    },
    "one hub and heavy queries": {
        **HUB_DETECTION_SETTINGS,
        "HUB_SHARE": 0.4,
        "MAX_LINKS_PER_QUERY": 60,
    },
}


@pytest.fixture(params=SETTINGS_BY_CODE_PATH)
def route(request, monkeypatch):
    for name, value in SETTINGS_BY_CODE_PATH[request.param].items():
        monkeypatch.setattr(matching, name, value)


@pytest.fixture(scope="module")
def profiles():
    """Generate profiles with three hot items, a user who rated every item, duplicate profiles and many tied scores."""
    rng = np.random.default_rng(11)
    probabilities = [0.9, 0.6, 0.5] + [0.05] * 37
    user_profiles = {
        user
        - 20: {
            item: float(rng.integers(1, 4))
            for item in range(40)
            if rng.random() < probabilities[item]
        }
        for user in range(70)
    }
    user_profiles[2**62] = {item: float(item % 5) for item in range(40)}
    user_profiles |= {user: {0: 2.0, 1: 3.0, 7: 1.0} for user in range(100, 125)}
    return {user: profile for user, profile in user_profiles.items() if profile}


@pytest.fixture(scope="module")
def ratings(spark, profiles):
    rows = [
        (user, item, rating)
        for user, profile in profiles.items()
        for item, rating in profile.items()
    ]
    return materialise(create_df(spark, rows, CURRENT_RATINGS_SCHEMA))


@pytest.mark.parametrize("measure", ["euclidean", "pearson", "spearman", "tanimoto"])
def test_nearest_users_matches_brute_force(profiles, ratings, route, measure):
    assert_rows(
        similarity.nearest_users(ratings, measure, 3),
        brute_force.nearest_users(profiles, measure, 3),
    )


def test_spearman_on_profile_subset_with_large_table_plans(
    profiles, ratings, as_if_large
):
    assert len(matching.find_hubs(*[ratings.toDF("id", "element", "value")] * 2)) > 1
    actual_df = similarity.nearest_users(
        ratings, "spearman", 40, profiles=ratings.filter("user_id % 5 != 0")
    )
    assert_rows(
        actual_df,
        [
            row
            for row in brute_force.nearest_users(profiles, "spearman", 40)
            if row[0] % 5
        ],
    )


def test_spearman_avoids_self_join_on_three_hot_items(spark):
    """A naive self-join would produce 10.8 billion rows. Even and odd users rank the hot items in opposite orders."""
    users_df = spark.range(60_000).withColumnRenamed("id", "user_id")
    user_items_df = users_df.selectExpr(
        "user_id", "explode(array(-3, -2, -1, user_id div 3)) AS item_id"
    )
    ratings = user_items_df.selectExpr(
        "*",
        "double(if(item_id < 0, if(user_id % 2 = 0, -item_id, 4 + item_id), 5)) AS rating",
    )
    actual_df = materialise(
        similarity.nearest_users(materialise(ratings), "spearman", 2)
    )
    assert actual_df.filter("sim = 1").count() == actual_df.count() == 120_000
    expected = [
        (0, 1, 2, 1.0, 4),
        (0, 2, 4, 1.0, 3),
        (777, 1, 1, 1.0, 3),
        (777, 2, 3, 1.0, 3),
    ]
    assert_rows(actual_df.filter("user_id in (0, 777)"), expected)


def test_slope_one_recommendations_match_brute_force(profiles, ratings, route):
    model = slope_one.fit(ratings)
    assert_rows(
        slope_one.recommend(model, ratings, 3),
        brute_force.slope_one_recommendations(profiles, 3),
    )


@pytest.mark.parametrize(
    "n_popular, measure",
    [(6, "pearson"), (12, "tanimoto"), (12, "slope one"), (50, "euclidean")],
)
def test_many_hot_items_are_excluded_from_join_keys(
    spark, monkeypatch, n_popular, measure
):
    for name, value in HUB_DETECTION_SETTINGS.items():
        monkeypatch.setattr(matching, name, value)
    monkeypatch.setattr(tree_search, "TILE_QUERIES", 70)
    monkeypatch.setattr(tree_search, "TILE_TARGETS", 60)
    original_run, workloads = matching._Search.run, []
    monkeypatch.setattr(
        matching._Search,
        "run",
        lambda self, *args: workloads.append(self.load) or original_run(self, *args),
    )

    rng = np.random.default_rng(n_popular)
    probabilities = dict(enumerate([0.97] * n_popular + [0.03] * 100))
    user_profiles = {
        user: {
            item: float(rng.integers(1, 6))
            for item, prob in probabilities.items()
            if rng.random() < prob
        }
        for user in range(150)
    }
    rows = [
        (user, item, rating)
        for user, profile in user_profiles.items()
        for item, rating in profile.items()
    ]
    ratings = materialise(create_df(spark, rows, CURRENT_RATINGS_SCHEMA))
    if measure == "slope one":
        assert_rows(
            slope_one.recommend(slope_one.fit(ratings), ratings, 3),
            brute_force.slope_one_recommendations(user_profiles, 3),
        )
    else:
        assert_rows(
            similarity.nearest_users(ratings, measure, 3),
            brute_force.nearest_users(user_profiles, measure, 3),
        )
    naive_join_size = (np.bincount([item for _, item, _ in rows]) ** 2).sum()
    assert (
        len(workloads[0].hubs) == n_popular
        and sum(load.ordinary_links for load in workloads) < naive_join_size / 10
    )


@pytest.mark.parametrize("n_popular", [0, 1, 3])
def test_slope_one_prunes_candidates_before_aggregation(spark, monkeypatch, n_popular):
    """Item quality varies, so few candidates have any estimate as high as a user's top scores."""
    monkeypatch.setattr(matching, "LINKS_PER_GROUP", 100_000)
    monkeypatch.setattr(matching, "HUB_LINKS_PER_ROW", 0)
    n_scored_links = spark.sparkContext.accumulator(0)
    original_scored = matching.Group.scored
    overrides = {
        "scored": lambda group, links: n_scored_links.add(len(links[0]))
        or original_scored(group, links)
    }
    monkeypatch.setattr(matching, "Group", type("Group", (matching.Group,), overrides))

    rng = np.random.default_rng(n_popular)
    quality = rng.normal(3, 1, 400)
    user_profiles = {
        user: {
            item: float(round(rng.normal(quality[item], 0.6)))
            for item in [*range(n_popular), *rated_items]
        }
        for user, rated_items in enumerate(rng.integers(400, size=(500, 14)).tolist())
    }
    rows = [
        (user, item, rating)
        for user, profile in user_profiles.items()
        for item, rating in profile.items()
    ]
    ratings = materialise(create_df(spark, rows, CURRENT_RATINGS_SCHEMA))
    model = slope_one.fit(ratings)
    assert_rows(
        slope_one.recommend(model, ratings, 3),
        brute_force.slope_one_recommendations(user_profiles, 3),
    )
    n_links = (
        ratings.filter(f"item_id >= {n_popular}")
        .join(model.pairs, ratings.item_id == model.pairs.item_i)
        .count()
    )
    assert 0 < n_scored_links.value < n_links / (4 if n_popular else 2)


@pytest.mark.parametrize("max_audience", [5, 40, 1000])
def test_nearest_sets_is_independent_of_hot_element_threshold(
    profiles, ratings, monkeypatch, max_audience
):
    monkeypatch.setattr(jaccard, "MAX_AUDIENCE", max_audience)
    actual_df = jaccard.nearest_sets(build_set_table(ratings), 3).select(
        "id", "rnk", "other_id", "jaccard", "n_common"
    )
    assert_rows(actual_df, brute_force.nearest_users(profiles, "tanimoto", 3))


def test_prefix_filter_skips_frequent_elements_for_sets_with_close_neighbours(
    spark, monkeypatch
):
    """All 400 sets overlap on popular items, but each is similar only to the other nine in its cluster."""
    rng = np.random.default_rng(5)
    candidate_counts = []
    original_prefix_join = jaccard._met_in_prefix
    user_profiles = {
        user: dict.fromkeys(
            [
                *rng.permutation(4)[:3],
                *(100 * (user // 10 + 1) + rng.permutation(14)[:12]),
            ],
            1.0,
        )
        for user in range(400)
    }

    def prefix_join_spy(*args):
        candidate_counts.append(original_prefix_join(*args).count())
        return original_prefix_join(*args)

    monkeypatch.setattr(jaccard, "_met_in_prefix", prefix_join_spy)
    monkeypatch.delattr(jaccard, "best_matches")
    ratings = create_df(
        spark,
        [
            (user, int(item), 1.0)
            for user, profile in user_profiles.items()
            for item in profile
        ],
        CURRENT_RATINGS_SCHEMA,
    )
    actual_df = jaccard.nearest_sets(build_set_table(ratings), 3).select(
        "id", "rnk", "other_id", "jaccard", "n_common"
    )
    assert_rows(actual_df, brute_force.nearest_users(user_profiles, "tanimoto", 3))
    assert len(candidate_counts) == 2 and max(candidate_counts) <= 400 * 9


def test_avoids_pair_explosion_for_user_who_rated_every_item(spark):
    """User 1 alone would produce 2.5 billion item pairs. User 2 rates their two shared items one point higher."""
    heavy_user_df = spark.range(50_000).selectExpr(
        "1L AS user_id", "id AS item_id", "double(id % 5) AS rating"
    )
    ratings = materialise(
        heavy_user_df.union(
            create_df(spark, [(2, 0, 1.0), (2, 4, 5.0)], CURRENT_RATINGS_SCHEMA)
        )
    )
    model = slope_one.fit(ratings)
    assert_rows(
        slope_one.recommend(model, ratings, 2), [(2, 1, 9, 5.0, 2), (2, 2, 14, 5.0, 2)]
    )
    predictions_df = slope_one.predict(model, ratings, ratings)
    assert predictions_df.filter("score = rating").count() == 50_002
    assert_rows(
        predictions_df.filter("item_id = 4"),
        [(1, 4, 4.0, 4.0, 50_000), (2, 4, 5.0, 5.0, 2)],
    )


def test_skipping_long_profile_pairs_preserves_candidates_and_recommendations(
    ratings, monkeypatch
):
    full_model = slope_one.fit(ratings)
    monkeypatch.setattr(slope_one, "MIN_LONG_PROFILE", 6)
    monkeypatch.setattr(slope_one, "LONG_PAIRS_PER_RATING", 0)
    unpaired_model = slope_one.fit(ratings)
    requests_df = ratings.select("user_id", "item_id")
    assert unpaired_model.long_users and not full_model.long_users
    assert_rows(
        slope_one.candidates(unpaired_model, ratings, requests_df),
        slope_one.candidates(full_model, ratings, requests_df).collect(),
    )
    recommendations = (
        slope_one.recommend(model, ratings, 3, exclude_rated=False)
        for model in (unpaired_model, full_model)
    )
    assert_rows(next(recommendations), next(recommendations).collect())


def test_avoids_pair_explosion_for_item_rated_by_every_user(spark):
    """A naive self-join of these rows would produce 3.6 billion pairs."""
    users_df = spark.range(60_000).withColumnRenamed("id", "user_id")
    ratings = users_df.selectExpr(
        "user_id", "explode(array(-1, user_id div 2)) AS item_id", "1.0D AS rating"
    )
    actual_df = similarity.nearest_users(materialise(ratings), "tanimoto", 2)
    assert actual_df.count() == 120_000
    assert_rows(
        actual_df.filter("user_id = 777"),
        [(777, 1, 776, 1.0, 2), (777, 2, 0, 1 / 3, 1)],
    )
