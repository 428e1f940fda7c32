"""Scoring shuffles only the factor data it needs, without losing precision."""

from __future__ import annotations

import numpy as np

from kinrank.functions.vectors import from_matrix
from kinrank.operators import als
from tests.test_tree_search import table
from tests.traffic import measure_shuffle_bytes


def build_factor_model(spark, users, items):
    sides = ["user"] * len(users) + ["item"] * len(items)
    ids = [*range(len(users)), *range(len(items))]
    factors = from_matrix(np.vstack([users, items]).astype(np.float64))
    return als.FactorModel(
        table(spark, side=sides, id=ids, factors=factors),
        als.AlsSettings(rank=users.shape[1]),
    )


def measure_scoring_shuffle_bytes(spark, users, items, user_ids, item_ids):
    """Score the given user-item pairs, verify the scores and return the number of bytes shuffled."""
    model = build_factor_model(spark, users, items)
    pairs_df = table(spark, user_id=user_ids, item_id=item_ids)
    rows = []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: rows.extend(model.predict(pairs_df).collect())
    )
    assert sorted(row[:2] for row in rows) == sorted(zip(user_ids, item_ids))
    expected = [users[user].astype(np.float64) @ items[item] for user, item, _ in rows]
    np.testing.assert_allclose(
        [row.score for row in rows], expected, rtol=0, atol=1e-12
    )
    return shuffle_bytes


def test_float32_vectors_are_shuffled_in_single_precision(spark, as_if_large):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(2, 2000, 40))
    ids = (np.arange(2000), rng.permutation(2000))
    float64_bytes = measure_scoring_shuffle_bytes(spark, *vectors, *ids)
    assert (
        measure_scoring_shuffle_bytes(spark, *vectors.astype(np.float32), *ids)
        < 0.65 * float64_bytes
    )


def test_batch_too_large_to_broadcast_does_not_shuffle_unused_vectors(
    spark, as_if_large
):
    vectors = np.random.default_rng(9).normal(size=(2, 4000, 40))
    ids = np.arange(0, 4000, 40)
    assert (
        measure_scoring_shuffle_bytes(spark, *vectors, ids, ids[::-1])
        < vectors.nbytes / 5
    )


def test_recommend_shuffles_only_requested_user_vectors(spark, as_if_large):
    rng, rows = np.random.default_rng(10), []
    users = rng.normal(size=(8000, 40))
    items = rng.normal(size=(5, 40))
    user_ids = np.arange(0, 8000, 80)
    model = build_factor_model(spark, users, items)
    requests_df = table(spark, user_id=user_ids.repeat(2))
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: rows.extend(model.recommend(1, users=requests_df).collect())
    )
    top_items = (users[user_ids] @ items.T).argmax(axis=1)
    assert sorted((row.user_id, row.item_id) for row in rows) == list(
        zip(user_ids, top_items)
    )
    assert shuffle_bytes < users.nbytes / 5
