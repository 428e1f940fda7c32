"""Test factor models against a NumPy least-squares reference and held-out ratings."""

from __future__ import annotations
from dataclasses import replace

import numpy as np
import pytest

from kinrank.operators import als, similarity, tree_search
from kinrank.operators.als import blocks, least_squares, search, training
from kinrank.plans import neighbours
from kinrank.session import materialise
from kinrank.sources.store import AppendOnlyTable, load
from kinrank.sources.tables import read_table
from tests.compare import assert_rows
from tests.data import CURRENT_RATINGS_SCHEMA, get_latest_ratings, create_df, odd_tables

LATEST_RATINGS = get_latest_ratings(odd_tables()["ratings"])
ALL_RATINGS = {pair: rating for pair, (_, rating) in LATEST_RATINGS.items()}
TRAIN_RATINGS = {
    pair: rating for pair, (ts, rating) in LATEST_RATINGS.items() if ts % 10 < 8
}
TEST_RATINGS = {
    pair: rating for pair, rating in ALL_RATINGS.items() if pair not in TRAIN_RATINGS
}
FAST_ALS_SETTINGS = als.AlsSettings(rank=3, iterations=2)
ARROW_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def filter_known_pairs(pairs, ratings):
    users, items = map(set, zip(*ratings))
    return [(user, item) for user, item in pairs if user in users and item in items]


def vectors(rows):
    return [
        {row.id: np.array(row.factors) for row in rows if row.side == side}
        for side in ("user", "item")
    ]


def expected_top_items(factor_rows, n, excluded=()):
    """Return each user's top ``n`` items as ``(user_id, rnk, item_id, score)`` rows."""
    (users, items), rows = vectors(factor_rows), []
    for user, user_vector in users.items():
        ranked = sorted(
            (-float(user_vector @ vector), item)
            for item, vector in items.items()
            if (user, item) not in excluded
        )
        rows += [
            (user, rank, item, -neg_score)
            for rank, (neg_score, item) in enumerate(ranked[:n], 1)
        ]
    return rows


def root_mean_square(values):
    return np.sqrt(np.mean(np.square(values)))


def distance_from_optimum(own, other, ratings, settings):
    """Return the maximum absolute deviation of ``own`` from the least-squares solution with ``other`` held fixed."""
    fixed = np.array(list(other.values()))
    max_error = 0.0
    for own_id, vector in own.items():
        rating = np.array(
            [ratings.get((own_id, other_id), np.nan) for other_id in other]
        )
        weight = ~np.isnan(rating)
        target = np.nan_to_num(rating)
        reg_scale = (~np.isnan(rating)).sum()
        if settings.implicit:
            weight, target, reg_scale = (
                1 + settings.confidence * np.abs(target),
                target > 0,
                (target > 0).sum(),
            )
        matrix = (
            fixed.T * weight @ fixed
            + settings.regularisation * reg_scale * np.eye(settings.rank)
        )
        max_error = max(
            max_error,
            np.abs(
                np.linalg.lstsq(matrix, fixed.T @ (weight * target))[0] - vector
            ).max(),
        )
    return max_error


def assert_one_side_is_optimal(factor_rows, ratings, settings):
    users, items = vectors(factor_rows)
    assert [set(users), set(items)] == [set(ids) for ids in zip(*ratings)]
    transposed = {(item, user): rating for (user, item), rating in ratings.items()}
    sides = [(users, items, ratings), (items, users, transposed)]
    assert min(distance_from_optimum(*side, settings) for side in sides) < 1e-4


@pytest.fixture(scope="module")
def ratings(spark):
    return materialise(
        create_df(
            spark,
            [(*pair, rating) for pair, rating in ALL_RATINGS.items()],
            CURRENT_RATINGS_SCHEMA,
        )
    )


@pytest.fixture(scope="module")
def log(spark):
    return create_df(spark, odd_tables()["ratings"], "ratings")


@pytest.mark.parametrize(
    "settings",
    [
        replace(FAST_ALS_SETTINGS, rank=12),
        replace(als.IMPLICIT, rank=150, iterations=3),
    ],
    ids=str,
)
def test_factors_are_independent_of_skew_handling_and_partitioning(
    spark, ratings, request, monkeypatch, settings
):
    baseline = sorted(als.fit(ratings, settings).factors.collect())
    assert_one_side_is_optimal(baseline, ALL_RATINGS, settings)

    monkeypatch.setattr(training, "PIECE_RATINGS", 14)
    monkeypatch.setattr(blocks, "MAX_TASK_RATINGS", 200)
    monkeypatch.setattr(blocks, "BLOCK_RATINGS", 40)
    spark.conf.set(ARROW_BATCH_ROWS, 5)
    request.addfinalizer(lambda: spark.conf.unset(ARROW_BATCH_ROWS))
    broadcast = sorted(als.fit(ratings, settings).factors.collect())
    request.getfixturevalue("as_if_large")
    shuffled = sorted(als.fit(ratings.repartition(5), settings).factors.collect())

    assert {row.side for row in baseline if row.n_ratings > 14} == {"user", "item"}
    for actual in (broadcast, shuffled):
        assert [row[:3] for row in actual] == [row[:3] for row in baseline]
        np.testing.assert_allclose(
            [row.factors for row in actual],
            [row.factors for row in baseline],
            atol=1e-5,
        )


def get_exchange_columns(plan):
    """Yield the column names of each shuffle or broadcast exchange in a physical plan."""
    if plan.nodeName().endswith("Exchange"):
        yield set(plan.schema().fieldNames())
    for child_index in range(plan.children().size()):
        yield from get_exchange_columns(plan.children().apply(child_index))


def test_half_step_shuffles_vectors_but_not_ratings_above_broadcast_threshold(
    ratings, as_if_large, monkeypatch
):
    plans = []

    def materialise_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan())
        return materialise(df)

    monkeypatch.setattr(training, "PIECE_RATINGS", 14)
    monkeypatch.setattr(blocks, "MAX_TASK_RATINGS", 60)
    trainer = als.Trainer(ratings)
    monkeypatch.setattr(training, "materialise", materialise_spy)
    trainer.fit(replace(als.IMPLICIT, rank=3, iterations=3))

    half_steps = [list(get_exchange_columns(plan.initialPlan())) for plan in plans[1:]]
    assert len(half_steps) == 6 and all(half_steps)
    for exchange_columns in (
        columns for exchanges in half_steps for columns in exchanges
    ):
        assert exchange_columns & {"vector", "sums"} and not exchange_columns & {
            "rating",
            "ratings",
        }
    assert not ratings.sparkSession.catalog.listTables()


@pytest.mark.parametrize("count", [3, 40])
def test_gradient_steps_converge_to_exact_solution(count):
    rng = np.random.default_rng(count)
    fixed_factors = rng.normal(size=(300, 12))
    ratings = rng.integers(0, 6, count).astype(float)
    problem = least_squares.LeastSquares.of(
        replace(als.IMPLICIT, rank=12), fixed_factors.T @ fixed_factors
    )
    solver_args = np.array([count]), ratings, np.arange(count), fixed_factors
    exact = problem.solve_each(*solver_args, None)
    iterates = [rng.normal(size=(1, 12))]
    for _ in range(6):
        iterates.append(problem.solve_each(*solver_args, iterates[-1]))

    assert np.abs(iterates[1] - exact).max() < np.abs(iterates[0] - exact).max() / 5
    np.testing.assert_allclose(iterates[-1], exact, atol=1e-5)
    np.testing.assert_allclose(
        problem.solve_each(*solver_args, exact), exact, atol=1e-12
    )
    sums = problem.partial_sums(ratings, fixed_factors[:count])
    np.testing.assert_allclose(
        problem.solve_summed(sums, iterates[0][0]), iterates[1][0]
    )


def test_ranks_are_batched_into_passes_of_bounded_width():
    batches = als.passes([*range(2, 50, 2), 2, 300])
    assert sorted(rank for batch in batches for rank in batch) == [
        *range(2, 50, 2),
        300,
    ]
    assert [sum(batch) for batch in batches] == [300, 256, 256, 88]


@pytest.mark.parametrize("tile_items", [4, 1000])
def test_top_items_matches_brute_force_dot_product_ranking(
    spark, monkeypatch, tile_items
):
    monkeypatch.setattr(tree_search, "TILE_TARGETS", tile_items)
    rng = np.random.default_rng(3)
    users = rng.integers(-3, 4, size=(300, 3)).astype(float)
    items = rng.integers(-2, 3, size=(40, 3)) * rng.integers(4, size=(40, 1)).astype(
        float
    )
    excluded = (
        {(0, item) for item in range(39)}
        | {(1, item) for item in range(40)}
        | {(999, 1), (2, 999)}
    )
    excluded |= set(zip(range(300), rng.integers(40, size=300).tolist()))
    expected = []
    for user, scores in enumerate(users @ items.T):
        candidates = [
            item
            for item in np.argsort(-scores, stable=True).tolist()
            if (user, item) not in excluded
        ]
        expected += [
            (user, i + 1, item, float(scores[item]))
            for i, item in enumerate(candidates[:3])
        ]
    actual_df = search.top_items(
        create_df(
            spark,
            list(enumerate(users.tolist())),
            "user_id bigint, factors array<double>",
        ),
        create_df(
            spark,
            list(enumerate(items.tolist())),
            "item_id bigint, factors array<double>",
        ),
        n=3,
        exclude=create_df(spark, list(excluded), "user_id bigint, item_id bigint"),
    )
    assert_rows(actual_df, expected)
