"""Branch-and-bound top-N search over a hierarchical k-means tree: the executor side of ``operators.tree_search``."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import NamedTuple, Protocol

import numpy as np

# Maximum number of children per node, and number of k-means iterations per split.
BRANCHING, CLUSTERING_ROUNDS = 16, 3

# Approximate limit on the pairs scored per batch, and on the candidates buffered beyond each query's top N.
SLICE_PAIRS = 1 << 19

# Threshold for a query that has too few matches so far. Undefined scores are -inf, so they still fall below it.
NO_THRESHOLD = float(np.finfo(np.float64).min)


class SearchSpace(Protocol):
    """Interface for scoring queries against targets and bounding the scores within a cluster of targets."""

    leaf_size: int

    def scores(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return a queries-by-targets score matrix, with -inf where the score is undefined."""

    def coordinates(self, targets: np.ndarray) -> np.ndarray:
        """Map targets to points for clustering, so that targets with similar scores are close together."""

    def extents(self, targets: np.ndarray, centre: np.ndarray) -> np.ndarray:
        """Return the targets' extents around a centre. Extents of two sets must merge by element-wise maximum."""

    def bounds(
        self, queries: np.ndarray, centres: np.ndarray, extents: np.ndarray
    ) -> np.ndarray:
        """Return a queries-by-clusters matrix of upper bounds on the score of any target in the cluster."""

    def promise(self, queries: np.ndarray, centres: np.ndarray) -> np.ndarray:
        """Return a queries-by-clusters matrix of heuristic priorities. The highest is searched first."""


class ScoredPairs(NamedTuple):
    """Parallel arrays of query row indices, target row indices and scores."""

    query: np.ndarray
    target: np.ndarray
    score: np.ndarray


class BoundTree(NamedTuple):
    """Cluster tree with parents indexed before children. ``extents`` is set later, as it may be built on a sample."""

    space: SearchSpace
    centres: np.ndarray
    sizes: np.ndarray
    children: list[range]
    extents: np.ndarray | None = None

    @classmethod
    def grow(
        cls, space: SearchSpace, targets: np.ndarray, leaf_size: float
    ) -> BoundTree:
        """Recursively cluster the targets until each leaf has at most ``leaf_size`` targets or cannot be split."""
        clusters = [space.coordinates(targets)]
        centres, children = [clusters[0].mean(axis=0)], []
        for points in clusters:
            subclusters = _cluster(
                points, min(BRANCHING, math.ceil(len(points) / leaf_size))
            )
            children.append(range(len(centres), len(centres) + len(subclusters)))
            centres += [centre for centre, _ in subclusters]
            clusters += [members for _, members in subclusters]
        return cls(
            space, np.array(centres), np.array(list(map(len, clusters))), children
        )

    def leaves(self, targets: np.ndarray) -> np.ndarray:
        """Return the leaf id of each target."""
        points = self.space.coordinates(targets)
        return self._descend(
            len(points),
            lambda rows, child_ids: centroid_scores(
                points[rows], self.centres[child_ids]
            ),
        )

    def measure(self, targets: np.ndarray, leaf_ids: np.ndarray) -> np.ndarray:
        """Compute each node's extents over the given targets, with -inf for nodes that contain none of them."""
        members = _group_indices(leaf_ids)
        for node, child_ids in reversed(list(enumerate(self.children))):
            if child_members := [
                members[child] for child in child_ids if child in members
            ]:
                members[node] = np.concatenate(child_members)
        node_extents = [
            self.space.extents(targets[rows], self.centres[node])
            for node, rows in members.items()
        ]
        extents = np.full((len(self.centres), len(node_extents[0])), -np.inf)
        extents[list(members)] = node_extents
        return extents

    def homes(self, queries: np.ndarray, n: int) -> np.ndarray:
        """Return the leaf each query should search first, preferring leaves large enough for ``n`` good matches."""

        def compute_priority(rows: np.ndarray, child_ids: range) -> np.ndarray:
            is_large = self.sizes[child_ids] >= min(2 * n, self.sizes[child_ids].max())
            return np.where(
                is_large,
                self.space.promise(queries[rows], self.centres[child_ids]),
                -np.inf,
            )

        return self._descend(len(queries), compute_priority)

    def within_reach(
        self, queries: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with its unpruned queries. Raising ``thresholds`` during iteration prunes later nodes."""
        stack = [(0, np.arange(len(queries)), np.inf)]
        while stack:
            node, rows, bounds = stack.pop()
            rows, child_ids = rows[bounds >= thresholds[rows]], self.children[node]
            if len(rows) and child_ids:
                with np.errstate(all="ignore"):
                    bounds = self.space.bounds(
                        queries[rows], self.centres[child_ids], self.extents[child_ids]
                    )
                    stack += [
                        (child_ids[child], rows, bounds[:, child])
                        for child in np.argsort(bounds.mean(axis=0))
                    ]
            elif len(rows):
                yield node, rows

    def _descend(
        self, n_rows: int, priority_fn: Callable[[np.ndarray, range], np.ndarray]
    ) -> np.ndarray:
        node_ids = np.zeros(n_rows, np.int32)
        queue = [(0, np.arange(n_rows))]
        for node, rows in queue:
            node_ids[rows] = node
            if child_ids := self.children[node]:
                indices_by_child = _group_indices(
                    priority_fn(rows, child_ids).argmax(axis=1)
                )
                queue += [
                    (child_ids[child], rows[indices])
                    for child, indices in indices_by_child.items()
                ]
        return node_ids


def find_top_pairs(
    space: SearchSpace,
    queries: np.ndarray,
    targets: np.ndarray,
    n: int,
    thresholds: np.ndarray,
    excluded: np.ndarray,
) -> tuple[ScoredPairs, np.ndarray]:
    """Return each query's top ``n`` pairs at or above its threshold, and their ranks. Ties go to the earlier target.

    ``excluded`` has one ``(query, target)`` column for each pair that must not be returned.
    """
    tree = BoundTree.grow(space, targets, max(space.leaf_size, 4 * n))
    leaf_ids = tree.leaves(targets)
    tree = tree._replace(extents=tree.measure(targets, leaf_ids))

    seed_leaves, thresholds = (
        np.where(thresholds == NO_THRESHOLD, tree.homes(queries, n), -1),
        thresholds.copy(),
    )
    remaining_visits = (
        (leaf, rows[seed_leaves[rows] != leaf])
        for leaf, rows in tree.within_reach(queries, thresholds)
    )
    return find_top_pairs_in_leaves(
        space,
        queries,
        targets,
        n,
        thresholds,
        excluded,
        leaf_ids,
        chain(_group_indices(seed_leaves).items(), remaining_visits),
    )


def find_top_pairs_in_leaves(
    space: SearchSpace,
    queries: np.ndarray,
    targets: np.ndarray,
    n: int,
    thresholds: np.ndarray,
    excluded: np.ndarray,
    leaf_ids: np.ndarray,
    visits: Iterable[tuple[int, np.ndarray]],
) -> tuple[ScoredPairs, np.ndarray]:
    """Like ``find_top_pairs``, given the targets' ``leaf_ids`` and ``visits`` of ``(leaf, sorted query indices)``.

    ``thresholds`` is raised in place, so that a lazy ``visits`` iterator can prune using earlier results.
    """
    targets_by_leaf = _group_indices(leaf_ids)
    excluded_by_leaf = _group_indices(leaf_ids[excluded[1]])
    top_scores = np.repeat(thresholds[:, None], n, axis=1)
    candidates = [ScoredPairs(leaf_ids[:0], leaf_ids[:0], thresholds[:0])]
    n_buffered = 0
    for leaf, query_rows in visits:
        if leaf not in targets_by_leaf:
            continue
        target_rows, batch_size = targets_by_leaf[leaf], max(
            1, SLICE_PAIRS // len(targets_by_leaf[leaf])
        )
        for rows in (
            query_rows[start : start + batch_size]
            for start in range(0, len(query_rows), batch_size)
        ):
            scores = space.scores(queries[rows], targets[target_rows])
            if leaf in excluded_by_leaf:
                _mask_excluded_pairs(
                    scores, rows, target_rows, excluded[:, excluded_by_leaf[leaf]]
                )
            has_candidate = scores.max(axis=1) >= thresholds[rows]
            rows = rows[has_candidate]
            scores = scores[has_candidate]
            top_scores[rows] = np.partition(np.hstack([top_scores[rows], scores]), -n)[
                :, -n:
            ]
            thresholds[rows] = top_scores[rows, 0]
            row, column = np.nonzero(scores >= thresholds[rows, None])
            candidates.append(
                ScoredPairs(rows[row], target_rows[column], scores[row, column])
            )
            if (n_buffered := n_buffered + len(row)) > top_scores.size + SLICE_PAIRS:
                candidates = [_select_top_n(candidates, thresholds, n)[0]]
                n_buffered = 0
    return _select_top_n(candidates, thresholds, n)


def centroid_scores(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return a points-by-centres matrix whose row-wise argmax is the nearest centre."""
    return 2 * points @ centres.T - (centres * centres).sum(axis=1)


def _cluster(points: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Run k-means and return 2 to ``k`` ``(centre, points)`` clusters, or none if the points cannot be split."""
    if k < 2:
        return []
    distinct_idx = np.unique(
        points @ np.sin(np.arange(1, points.shape[1] + 1)), return_index=True
    )[1]
    centres = points[
        distinct_idx[
            np.linspace(0, len(distinct_idx) - 1, min(k, len(distinct_idx))).astype(int)
        ]
    ]
    labels = centroid_scores(points, centres).argmax(axis=1)
    for _ in range(CLUSTERING_ROUNDS):
        membership = np.unique(labels)[:, None] == labels
        centres = membership @ points / membership.sum(axis=1, keepdims=True)
        labels = centroid_scores(points, centres).argmax(axis=1)
    clusters = [
        (centres[label], points[rows]) for label, rows in _group_indices(labels).items()
    ]
    return clusters if len(clusters) > 1 else []


def _group_indices(values: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct value to its indices, in ascending order."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(order, starts[1:])))


def _mask_excluded_pairs(
    scores: np.ndarray, rows: np.ndarray, columns: np.ndarray, excluded: np.ndarray
) -> None:
    query, target = excluded
    row_idx = np.minimum(rows.searchsorted(query), len(rows) - 1)
    in_batch = rows[row_idx] == query
    scores[row_idx[in_batch], columns.searchsorted(target[in_batch])] = -np.inf


def _select_top_n(
    candidates: list[ScoredPairs], thresholds: np.ndarray, n: int
) -> tuple[ScoredPairs, np.ndarray]:
    query, target, score = map(np.concatenate, zip(*candidates))
    order = np.flatnonzero(score >= thresholds[query])
    order = order[np.lexsort((target[order], -score[order], query[order]))]
    ranks = np.arange(1, len(order) + 1) - np.searchsorted(query[order], query[order])
    top_idx = order[ranks <= n]
    return ScoredPairs(query[top_idx], target[top_idx], score[top_idx]), ranks[
        ranks <= n
    ].astype(np.int32)
