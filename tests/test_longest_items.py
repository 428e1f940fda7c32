"""Top-N search skips the tree for users resolved by the highest-norm items, and is exact on either path."""

from __future__ import annotations

import numpy as np
import pytest

from kinrank.functions.vectors import from_matrix
from kinrank.operators import tree_search
from kinrank.operators.als import search
from tests.compare import assert_rows
from tests.test_tree_search import ranked, table


@pytest.fixture
def tiled_users(monkeypatch):
    """Record how many users visit the tiles at each step of the tree search."""
    visit_counts = []
    original_search = tree_search._Tiles.search

    def search_spy(tiles, visits, n_visits):
        visit_counts.append(n_visits.sum())
        return original_search(tiles, visits, n_visits)

    monkeypatch.setattr(tree_search._Tiles, "search", search_spy)
    return visit_counts


def assert_exact_top_items(spark, users, items, with_rated):
    scores, exclude_df = users @ items.T, None
    if with_rated:
        rated_items = np.argsort(-scores, axis=1)[::2, [0, 2, -1]]
        np.put_along_axis(scores[::2], rated_items, -np.inf, axis=1)
        exclude_df = table(
            spark,
            user_id=np.arange(0, len(users), 2).repeat(3),
            item_id=rated_items.ravel(),
        )
    users_df = table(spark, user_id=np.arange(len(users)), factors=from_matrix(users))
    items_df = table(spark, item_id=np.arange(len(items)), factors=from_matrix(items))
    assert_rows(
        search.top_items(users_df, items_df, 3, exclude_df),
        ranked(scores, 3),
        tolerance=1e-12,
    )


@pytest.mark.parametrize("with_rated", [False, True])
@pytest.mark.parametrize("longest_numbers, most_tiled", [(1 << 21, 0), (8000, 20)])
def test_few_users_fall_back_to_tree_search(
    spark, monkeypatch, tiled_users, longest_numbers, most_tiled, with_rated
):
    """Integer-valued factors produce many ties. All scores are tied for the first user and negative for the second."""
    monkeypatch.setattr(search, "LONGEST_NUMBERS", longest_numbers, raising=False)
    rng = np.random.default_rng(5)
    users, items = (np.rint(2 * rng.normal(size=(n, 4))) for n in (300, 6000))
    users[:, 0], items[:, 0] = 4, 1 + np.abs(items[:, 0])
    users[:2] = [0, 0, 0, 0], [-1, 0, 0, 0]
    assert_exact_top_items(spark, users, items, with_rated)
    assert sum(tiled_users) <= most_tiled


def test_equal_norm_items_fall_back_to_tree_search(spark, monkeypatch, tiled_users):
    monkeypatch.setattr(search, "LONGEST_NUMBERS", 8000, raising=False)
    rng = np.random.default_rng(6)
    users = np.rint(3 * rng.normal(size=(50, 8)))
    items = rng.choice([-1.0, 1.0], (5000, 8))
    assert_exact_top_items(spark, users, items, with_rated=True)
    assert tiled_users == [50]
