"""Scores and cluster upper bounds for patterns: vectors of values at the hubs (the most frequent elements).

A pattern is a row with one block per scorer value and one entry per hub in each block, with NaN for missing hubs.
Patterns are compared only on the hubs they share, so a bound must hold whichever hubs a target is missing.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from kinrank.functions.bound_tree import centroid_scores
from kinrank.functions.link_sums import Scorer, compute_link_terms
from kinrank.functions.numeric import RANKING_SCALE

# Number of hubs whose terms are summed in one matrix multiplication.
HUBS_PER_PRODUCT = 8

# Added to upper bounds so that rounding error never prunes a valid target.
BOUND_SLACK = 1e-6


class ClusterBounds(NamedTuple):
    """Summary of a cluster of patterns: bounding box, bounding ball, and min and max number of hubs per pattern."""

    low: np.ndarray
    high: np.ndarray
    centre: np.ndarray
    radius: float
    fewest: float
    most: float

    def shared_with(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the hubs each query may share with a pattern here, and the minimum non-zero overlap."""
        is_present = self.low <= self.high
        overlap_mask = is_present & ~np.isnan(queries)
        return overlap_mask, np.maximum(
            overlap_mask.sum(axis=1) - (is_present.sum() - self.fewest), 1
        ).astype(int)


def euclidean_bound(queries: np.ndarray, cluster: ClusterBounds) -> np.ndarray:
    """Bound Euclidean similarity, assuming a target shares only the hubs where the query is nearest the box or ball."""
    overlap_mask, min_overlap = cluster.shared_with(queries)

    def compute_min_rms(diffs: np.ndarray) -> np.ndarray:
        return np.sqrt(
            _sum_of_smallest(diffs * diffs, overlap_mask, min_overlap) / min_overlap
        )

    box_distance = compute_min_rms(
        queries - np.clip(queries, cluster.low, cluster.high)
    )
    ball_distance = compute_min_rms(
        queries - cluster.centre
    ) - cluster.radius / np.sqrt(min_overlap)
    return np.where(
        overlap_mask.any(axis=1),
        1 / (1 + np.maximum(box_distance, ball_distance)),
        -np.inf,
    )


def pearson_bound(queries: np.ndarray, cluster: ClusterBounds) -> np.ndarray:
    """Bound Pearson correlation, treating it as the cosine between two mean-centred vectors.

    The angle between the query and the cluster centre is reduced to allow for the sum of squares that either can lose
    to missing hubs, and then by the angular radius of the bounding ball.
    """
    overlap_mask, min_overlap = cluster.shared_with(queries)
    max_overlap = overlap_mask.sum(axis=1)

    def mean_centre(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mean = np.where(overlap_mask, values, 0).sum(axis=1) / max_overlap
        deviations = np.where(overlap_mask, values - mean[:, None], 0)
        sum_sq = (deviations**2).sum(axis=1)
        max_loss = (
            (sum_sq - _sum_of_smallest(deviations**2, overlap_mask, min_overlap))
            * max_overlap
            / min_overlap
        )
        return deviations, sum_sq, np.clip(max_loss, 0, sum_sq)

    (x, x_sum_sq, x_max_loss), (y, y_sum_sq, y_max_loss) = mean_centre(
        queries
    ), mean_centre(cluster.centre)
    max_dot = (x * y).sum(axis=1) + np.sqrt(x_max_loss * y_max_loss)
    denominator_sq = np.where(
        max_dot > 0,
        (x_sum_sq - x_max_loss) * (y_sum_sq - y_max_loss),
        x_sum_sq * y_sum_sq,
    )
    centre_angle = np.arccos(np.clip(max_dot / np.sqrt(denominator_sq), -1, 1))
    # If the ball contains a constant pattern, its angular radius is NaN and the bound is 1.
    angle = np.fmax(
        centre_angle
        - np.arcsin(cluster.radius / np.sqrt(y_sum_sq - y_max_loss) + BOUND_SLACK),
        0,
    )
    has_variance = np.where(overlap_mask, queries, -np.inf).max(axis=1) > np.where(
        overlap_mask, queries, np.inf
    ).min(axis=1)
    return np.where(has_variance, np.cos(angle), -np.inf)


def tanimoto_bound(queries: np.ndarray, cluster: ClusterBounds) -> np.ndarray:
    """Bound Tanimoto similarity, assuming the smallest set has the maximum overlap. Pattern values are set sizes."""
    n_common = np.minimum(cluster.shared_with(queries)[0].sum(axis=1), cluster.most)
    n_union = np.nanmax(queries, axis=1) + np.maximum(cluster.low.min() - n_common, 0)
    return np.where(n_common > 0, n_common / n_union, -np.inf)


class Patterns(NamedTuple):
    """``SearchSpace`` over a scorer's patterns. Scores are rounded to the nine decimals used for ranking."""

    scorer: Scorer
    own: Sequence[str]
    other: Sequence[str]
    n_hubs: int
    leaf_size: int

    def scores(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Score all pairs, computing terms once per distinct hub value and summing them by matrix multiplication."""
        sums = {}
        for hubs in np.array_split(
            range(self.n_hubs), range(HUBS_PER_PRODUCT, self.n_hubs, HUBS_PER_PRODUCT)
        ):
            hub_values = (
                (queries[:, hub :: self.n_hubs], targets[:, hub :: self.n_hubs])
                for hub in hubs
            )
            one_hots, terms = zip(
                *(self._terms_by_value(*values) for values in hub_values)
            )
            for name in terms[0]:
                sums[name] = sums.get(name, 0) + np.hstack(one_hots) @ np.vstack(
                    [hub_terms[name] for hub_terms in terms]
                )
        with np.errstate(all="ignore"):
            score, is_defined = self.scorer.score(**sums)
        return np.where(
            is_defined, np.rint(score * RANKING_SCALE) / RANKING_SCALE, -np.inf
        )

    def coordinates(self, targets: np.ndarray) -> np.ndarray:
        values = targets[:, : self.n_hubs]
        is_missing = np.isnan(values)
        return np.hstack(
            [
                np.where(is_missing, np.nanmean(values, axis=1, keepdims=True), values),
                is_missing,
            ]
        )

    def extents(self, targets: np.ndarray, centre: np.ndarray) -> np.ndarray:
        values = targets[:, : self.n_hubs]
        n_present = (~np.isnan(values)).sum(axis=1)
        distances = np.sqrt(np.nansum((values - centre[: self.n_hubs]) ** 2, axis=1))
        return np.fmax.reduce(
            np.column_stack([-values, values, distances, -n_present, n_present]),
            initial=-np.inf,
        )

    def bounds(
        self, queries: np.ndarray, centres: np.ndarray, extents: np.ndarray
    ) -> np.ndarray:
        if self.scorer.bound is None:
            return np.full((len(queries), len(centres)), np.inf)
        neg_lows, highs, scalar_stats = np.split(
            extents, [self.n_hubs, 2 * self.n_hubs], axis=1
        )
        clusters = map(
            ClusterBounds,
            -neg_lows,
            highs,
            centres[:, : self.n_hubs],
            *(scalar_stats * [1, -1, 1]).T,
        )
        return (
            np.column_stack(
                [self.scorer.bound(queries, cluster) for cluster in clusters]
            )
            + BOUND_SLACK
        )

    def promise(self, queries: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return centroid_scores(self.coordinates(queries), centres)

    def _terms_by_value(
        self, query_values: np.ndarray, target_values: np.ndarray
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Return a one-hot encoding of the query values at a hub, and each distinct value's terms with every target."""
        distinct = np.unique(query_values[~np.isnan(query_values[:, 0])], axis=0)
        one_hot = (query_values[:, None] == distinct).all(axis=2).astype(np.float64)
        own = dict(zip(self.own, distinct.T))
        other = dict(zip(self.other, target_values.T))
        return one_hot, compute_link_terms(
            self.scorer, own, np.s_[:, None], other, np.s_[None, :]
        )


def _sum_of_smallest(values: np.ndarray, mask: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Sum the ``n`` smallest values in each row among those where ``mask`` is true."""
    sums = np.sort(np.where(mask, values, np.inf), axis=1).cumsum(axis=1)
    return sums[np.arange(len(sums)), np.clip(n, 1, sums.shape[1]) - 1]
