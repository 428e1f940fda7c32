"""Pure-Python reference implementations used to verify the distributed versions."""

from __future__ import annotations

import math
import statistics
from collections.abc import Iterable

Profile = dict[int, float]


def similarity(own: Profile, other: Profile, measure: str) -> float | None:
    """Return the similarity of two profiles under ``measure``, or None if it is undefined."""
    common_items = sorted(own.keys() & other.keys())
    x = [own[item] for item in common_items]
    y = [other[item] for item in common_items]
    n = len(common_items)
    if not common_items:
        return None
    if measure == "euclidean":
        return 1 / (1 + math.dist(x, y) / math.sqrt(n))
    if measure == "tanimoto":
        return n / len(own.keys() | other.keys())
    if measure == "spearman":
        x, y = (
            [sorted(common_items, key=profile.get).index(item) for item in common_items]
            for profile in (own, other)
        )
    return statistics.correlation(x, y) if len(set(x)) > 1 and len(set(y)) > 1 else None


def nearest_users(
    profiles: dict[int, Profile], measure: str, n: int, users: Iterable[int] = ()
) -> list[tuple]:
    """Return the top ``n`` neighbours of ``users`` (default: all) as ``(user_id, rnk, other_id, sim, n_common)``."""
    rows = []
    for user in users or profiles:
        own = profiles[user]
        scored = [
            (other_id, similarity(own, other, measure), len(own.keys() & other))
            for other_id, other in profiles.items()
        ]
        rows += _rank_top_n(
            user, [row for row in scored if row[0] != user and row[1] is not None], n
        )
    return rows


def slope_one_recommendations(profiles: dict[int, Profile], n: int) -> list[tuple]:
    """Return ``(user_id, rnk, item_id, score, support)`` rows, using deviations from the other users only."""
    rows = []
    for user, own in profiles.items():
        predictions: dict[int, list[float]] = {}
        for other in profiles.values():
            for item in other.keys() - own.keys():
                for common_item in own.keys() & other.keys():
                    predictions.setdefault(item, []).append(
                        own[common_item] + other[item] - other[common_item]
                    )
        rows += _rank_top_n(
            user,
            [
                (item, statistics.fmean(scores), len(scores))
                for item, scores in predictions.items()
            ],
            n,
        )
    return rows


def _rank_top_n(user: int, scored: list[tuple], n: int) -> list[tuple]:
    top_n = sorted(scored, key=lambda row: (-round(row[1], 9), row[0]))[:n]
    return [(user, rank, *row) for rank, row in enumerate(top_n, start=1)]
