"""Branch-and-bound search matches brute force exactly and prunes most pairs on clustered data."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from kinrank.functions.bound_tree import NO_THRESHOLD, find_top_pairs
from kinrank.functions.hub_patterns import Patterns
from kinrank.functions.vectors import from_matrix
from kinrank.operators import matching, similarity, tree_search
from kinrank.operators.als import search
from kinrank.session import materialise
from tests import brute_force
from tests.compare import assert_rows


@pytest.fixture
def scored_pairs(spark, monkeypatch):
    """Return an accumulator that counts the pairs scored by the factor and pattern searches."""
    counter = spark.sparkContext.accumulator(0)

    def wrap_with_counter(func):
        return lambda self, queries, targets: counter.add(
            len(queries) * len(targets)
        ) or func(self, queries, targets)

    for module, name in ((search, "Cones"), (matching, "Patterns")):
        space_cls = getattr(module, name)
        monkeypatch.setattr(
            module,
            name,
            type(name, (space_cls,), {"scores": wrap_with_counter(space_cls.scores)}),
        )
    return counter


@pytest.fixture
def tiled_pairs(monkeypatch):
    """Record the number of query-target pairs co-located in tiles at each search step."""
    counts = []
    original_search = tree_search._Tiles.search

    def search_spy(tiles, visits, n_visits):
        counts.append(n_visits @ tiles.n_filed)
        return original_search(tiles, visits, n_visits)

    monkeypatch.setattr(tree_search._Tiles, "search", search_spy)
    return counts


def table(spark, **columns):
    return materialise(spark.createDataFrame(pa.table(columns)))


def ranked(scores, n):
    """Return ``(row, rnk, column, score)`` for the ``n`` highest finite scores in each row."""
    top_n = np.argsort(-scores, axis=1, stable=True)[:, :n].tolist()
    rows = [
        (i, rnk, j, float(scores[i, j]))
        for i, columns in enumerate(top_n)
        for rnk, j in enumerate(columns, 1)
    ]
    return [row for row in rows if row[3] > -np.inf]


def generate_clustered_ratings(rng, n_users, n_popular, n_clusters=16):
    """Generate a rating matrix for popular items, with NaN for missing ratings. Users in a cluster rate similarly."""
    base_ratings = rng.integers(1, 6, (n_clusters, n_popular))[
        np.arange(n_users) % n_clusters
    ]
    ratings = base_ratings + rng.choice([-0.5, 0, 0.5], base_ratings.shape)
    return np.where(rng.random(base_ratings.shape) < 0.99, ratings, np.nan)


def test_item_scores_do_not_exceed_cone_bound():
    rng = np.random.default_rng(0)
    cones = search.Cones()
    for _ in range(300):
        spread = rng.choice([0, 0.1, 1, 10])
        rank = rng.integers(1, 6)
        items = (
            rng.normal(size=rank) + spread * rng.normal(size=(8, rank))
        ) * rng.integers(3, size=(8, 1))
        users = np.vstack([rng.normal(size=(20, rank)), items, -items])
        centroid = cones.coordinates(items[:3]).mean(axis=0)
        bounds = cones.bounds(
            users, centroid[None], cones.extents(items, centroid)[None]
        )
        assert (users @ items.T <= bounds).all()


@pytest.mark.parametrize("measure", ["euclidean", "pearson", "tanimoto"])
def test_pattern_scores_do_not_exceed_cluster_bound(measure):
    rng, n_pruned = np.random.default_rng(1), 0
    for _ in range(400):
        n_hubs = rng.integers(2, 13)
        noise = rng.choice([0, 0.5, 2])
        density = rng.choice([0.4, 0.9, 1])
        values = rng.integers(1, 6, (46, n_hubs)).astype(float)
        values[:6] = values[0] + noise * rng.integers(-1, 2, (6, n_hubs))
        is_present = rng.random(values.shape) < density
        is_present[np.arange(46), rng.integers(n_hubs, size=46)] = True
        if measure == "tanimoto":
            values[:] = is_present.sum(axis=1, keepdims=True) + rng.integers(
                4, size=(46, 1)
            )
        patterns = np.where(is_present, values, np.nan)

        space = Patterns(
            similarity.MEASURES[measure].scorer, ["value"], ["other_value"], n_hubs, 1
        )
        centroid = space.coordinates(patterns[:3]).mean(axis=0)
        with np.errstate(all="ignore"):
            bounds = space.bounds(
                patterns, centroid[None], space.extents(patterns[:6], centroid)[None]
            )
        assert (space.scores(patterns, patterns[:6]) <= bounds).all()
        n_pruned += (bounds < 0.7).sum()
    assert n_pruned > 2000


def test_tile_with_all_scores_tied_keeps_first_targets():
    queries = np.zeros((400, 2))
    targets = np.random.default_rng(2).normal(size=(4000, 2))
    pairs, ranks = find_top_pairs(
        search.Cones(),
        queries,
        targets,
        2,
        np.full(400, NO_THRESHOLD),
        np.array([[7], [0]]),
    )
    assert pairs.target.reshape(-1, 2).tolist() == [
        [1, 2] if query == 7 else [0, 1] for query in range(400)
    ]
    assert ranks.tolist() == [1, 2] * 400


@pytest.mark.parametrize("tile_items, sample_numbers", [(8192, 1 << 22), (100, 4000)])
def test_top_items_is_exact_and_prunes_most_pairs(
    spark, monkeypatch, scored_pairs, tiled_pairs, tile_items, sample_numbers
):
    monkeypatch.setattr(tree_search, "TILE_TARGETS", tile_items)
    monkeypatch.setattr(tree_search, "SAMPLE_NUMBERS", sample_numbers)
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(20, 8))
    users, items = (
        centroids[rng.integers(20, size=n)] + 0.2 * rng.normal(size=(n, 8))
        for n in (1000, 3000)
    )
    items *= rng.uniform(0.5, 1.5, (len(items), 1))
    scores = users @ items.T
    rated_items = np.argsort(-scores, axis=1)[:, [0, 2]]
    np.put_along_axis(scores, rated_items, -np.inf, axis=1)

    result_df = search.top_items(
        table(spark, user_id=np.arange(len(users)), factors=from_matrix(users)),
        table(spark, item_id=np.arange(len(items)), factors=from_matrix(items)),
        n=3,
        exclude=table(
            spark, user_id=np.arange(len(users)).repeat(2), item_id=rated_items.ravel()
        ),
    )
    assert_rows(result_df, ranked(scores, 3), tolerance=1e-12)
    assert 0 < scored_pairs.value < scores.size / 10
    assert tile_items > len(items) or sum(tiled_pairs) < scores.size / 2


@pytest.mark.parametrize(
    "n_popular, measure", [(12, "euclidean"), (50, "euclidean"), (50, "pearson")]
)
def test_nearest_users_prunes_other_clusters_with_many_popular_items(
    spark, monkeypatch, scored_pairs, tiled_pairs, n_popular, measure
):
    for name, value in {
        "LINKS_PER_GROUP": 200_000,
        "HUB_LINKS_PER_ROW": 0,
        "SHORTLIST_FACTOR": 2,
    }.items():
        monkeypatch.setattr(matching, name, value)
    monkeypatch.setattr(tree_search, "TILE_TARGETS", 48)
    ratings = generate_clustered_ratings(
        np.random.default_rng(n_popular), 640, n_popular
    )
    users, items = np.nonzero(~np.isnan(ratings))
    df = similarity.nearest_users(
        table(spark, user_id=users, item_id=items, rating=ratings[users, items]),
        measure,
        3,
    )

    profiles = {
        user: {item: x for item, x in enumerate(row) if x > 0}
        for user, row in enumerate(ratings.tolist())
    }
    query_ids = range(0, len(ratings), 7)
    rows = [row for row in df.collect() if row.user_id in query_ids]
    assert_rows(
        spark.createDataFrame(rows, df.schema),
        brute_force.nearest_users(profiles, measure, 3, query_ids),
    )
    assert 0 < scored_pairs.value <= sum(tiled_pairs) < len(ratings) ** 2 / 4


def test_users_are_not_replicated_for_moderate_item_counts(spark, tiled_pairs):
    rng = np.random.default_rng(4)
    users = rng.normal(size=(20, 30))
    items = rng.normal(size=(30_000, 30))
    result_df = search.top_items(
        table(spark, user_id=np.arange(len(users)), factors=from_matrix(users)),
        table(spark, item_id=np.arange(len(items)), factors=from_matrix(items)),
        n=3,
    )
    assert_rows(result_df, ranked(users @ items.T, 3), tolerance=1e-12)
    assert len(tiled_pairs) == 1
