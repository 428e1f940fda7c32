"""Exact top-n maximum inner product search (MIPS) using norm-based pruning and a cone tree.

A dot product is the product of two norms and the cosine of the angle between the vectors. For a large catalogue, items
are therefore first scanned in descending norm order, and a user is *resolved* once the remaining norms are too small to
reach the n-th best score (Teflioudi et al., 2015). A bounded number of the largest-norm items is broadcast for this
scan, which resolves most users of an explicit-feedback model.

Unresolved users fall back to a cone tree over all items (Ram and Gray, 2012); see ``operators.tree_search``. Items are
clustered by direction and norm, so each node is a cone: an axis, the maximum angle from the axis to an item, and a norm
range. No item in a cone is at a smaller angle to the user than the cone's edge, which gives an upper bound on its scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinrank.functions.bound_tree import NO_THRESHOLD, find_top_pairs_in_leaves
from kinrank.functions.vectors import flatten, norm
from kinrank.operators.joins import lookup_join
from kinrank.operators.tree_search import find_top_targets
from kinrank.session import materialise

# Catalogues with up to this many items skip the norm scan, since their tree is cheap to build.
SMALL_CATALOG_SIZE = 4096

# Requests for up to this many users search the tree directly, which avoids collecting and broadcasting items.
SMALL_USER_COUNT = 32

# Maximum number of vector elements to broadcast for the largest-norm items, and the number of items scored per band.
LONGEST_NUMBERS, BAND_ITEMS = 1 << 21, 512

# Weight of the log norm in clustering: a 1% larger norm is equivalent to this many hundredths of a radian.
NORM_WEIGHT = 4.0

# Added to cosine bounds so that floating-point error never prunes a valid item.
BOUND_TOLERANCE = 1e-6


def top_items(
    users: DataFrame, items: DataFrame, n: int, exclude: DataFrame | None = None
) -> DataFrame:
    """Return the top ``n`` items per user by dot product as ``(user_id, rnk, item_id, score)``.

    The inputs are ``(user_id, factors)`` and ``(item_id, factors)``. Ties are broken by the lower item id. The
    ``(user_id, item_id)`` pairs in ``exclude`` are never returned.
    """
    queries = users.select("user_id", "factors").toDF("id", "vector")
    targets = items.select("item_id", "factors").toDF("other_id", "vector")
    exclusions = (
        None
        if exclude is None
        else exclude.select("user_id", "item_id").toDF("id", "other_id")
    )
    if (n_targets := targets.count()) <= SMALL_CATALOG_SIZE or queries.limit(
        SMALL_USER_COUNT + 1
    ).count() <= SMALL_USER_COUNT:
        results_df = find_top_targets(queries, targets, Cones(), n, exclusions)
    else:
        results_df = _search_by_descending_norm(
            queries, targets, n_targets, n, exclusions
        )
    return results_df.select("id", "rnk", "other_id", "score").toDF(
        "user_id", "rnk", "item_id", "score"
    )


class Cones:
    """``SearchSpace`` for dot products. A centroid is a mean direction followed by a weighted mean log norm."""

    leaf_size = 32

    def scores(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        return queries @ targets.T

    def coordinates(self, targets: np.ndarray) -> np.ndarray:
        directions, norms = _normalize_vectors(targets)
        return np.column_stack(
            [
                directions,
                NORM_WEIGHT * np.log(np.maximum(norms, np.finfo(np.float32).tiny)),
            ]
        )

    def extents(self, targets: np.ndarray, centroid: np.ndarray) -> np.ndarray:
        directions, norms = _normalize_vectors(targets)
        return np.array(
            [
                _angles_to_centroids(directions, centroid[None]).max(),
                norms.max(),
                -norms.min(),
            ]
        )

    def bounds(
        self, queries: np.ndarray, centroids: np.ndarray, extents: np.ndarray
    ) -> np.ndarray:
        (directions, norms), (max_angle, max_norm, neg_min_norm) = (
            _normalize_vectors(queries),
            extents.T,
        )
        cosines = (
            np.cos(
                np.maximum(_angles_to_centroids(directions, centroids) - max_angle, 0)
            )
            + BOUND_TOLERANCE
        )
        return norms[:, None] * cosines * np.where(cosines > 0, max_norm, -neg_min_norm)

    def promise(self, queries: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        return queries @ centroids[:, :-1].T * np.exp(centroids[:, -1] / NORM_WEIGHT)


class _LargestNormItems(NamedTuple):
    """The largest-norm items, sorted by id and assigned to bands by descending norm.

    ``cut`` is an upper bound on the norms of all omitted items, or None if no items were omitted.
    """

    ids: pa.Array
    vectors: np.ndarray
    bands: np.ndarray
    band_lengths: np.ndarray
    cut: float | None

    @classmethod
    def of(
        cls, targets: pa.Table, width: int, norm_cutoff: float | None
    ) -> _LargestNormItems:
        targets = targets.sort_by("other_id")
        vectors = flatten(targets["vector"], width)
        norms = np.linalg.norm(vectors, axis=1)
        bands = np.empty(len(vectors), np.int32)
        order = np.argsort(-norms, stable=True)
        bands[order] = np.arange(len(order)) // BAND_ITEMS
        return cls(
            targets["other_id"].combine_chunks(),
            vectors,
            bands,
            norms[order[::BAND_ITEMS]],
            norm_cutoff,
        )

    def search(self, batch: pa.RecordBatch, n: int) -> Iterator[pa.RecordBatch]:
        """Search ``(id, vector, barred)`` rows, yielding top-n results for resolved users and ``vector`` for the rest."""
        queries = flatten(batch["vector"], self.vectors.shape[1])
        thresholds = np.full(len(batch), NO_THRESHOLD)
        norm_bounds = np.linalg.norm(queries, axis=1) * (1 + BOUND_TOLERANCE)
        excluded = batch["barred"]
        excluded_idx = np.array(
            [
                pc.list_parent_indices(excluded),
                self.ids.to_numpy(False).searchsorted(flatten(excluded)),
            ]
        )
        visits = (
            (band, np.flatnonzero(norm_bounds * max_norm >= thresholds))
            for band, max_norm in enumerate(self.band_lengths)
        )
        pairs, ranks = find_top_pairs_in_leaves(
            Cones(),
            queries,
            self.vectors,
            n,
            thresholds,
            excluded_idx,
            self.bands,
            visits,
        )

        is_resolved = (
            np.full(len(batch), True)
            if self.cut is None
            else thresholds > norm_bounds * self.cut
        )
        top_n = {
            "id": batch["id"].take(pairs.query),
            "other_id": self.ids.take(pairs.target),
            "score": pairs.score,
        }
        parts = pa.table(top_n | {"rnk": ranks}).filter(
            is_resolved[pairs.query]
        ), pa.table(batch).filter(~is_resolved)
        yield from pa.concat_tables(parts, promote_options="default").drop_columns(
            "barred"
        ).to_batches()


def _search_by_descending_norm(
    queries: DataFrame,
    targets: DataFrame,
    n_targets: int,
    n: int,
    exclusions: DataFrame | None,
) -> DataFrame:
    """Scan the largest-norm targets first, falling back to ``find_top_targets`` only for unresolved queries."""
    if n < 1:
        raise ValueError(f"n must be at least 1, not {n}")
    width = len(targets.first()["vector"])
    largest_norm_df = targets
    norm_cutoff = None
    if (fraction := LONGEST_NUMBERS / width / n_targets) < 1:
        norm_col = norm(F.col("vector"))
        (norm_cutoff,) = targets.select(norm_col.alias("length")).approxQuantile(
            "length", [1 - 0.9 * fraction], 0.1 * fraction
        )
        largest_norm_df = materialise(targets.filter(norm_col > norm_cutoff))
    items_bc = queries.sparkSession.sparkContext.broadcast(
        _LargestNormItems.of(largest_norm_df.toArrow(), width, norm_cutoff)
    )

    id_type = dict(queries.dtypes)["id"]
    other_id_type = dict(targets.dtypes)["other_id"]
    if exclusions is None:
        input_df = queries.withColumn(
            "barred", F.lit(None).cast(f"array<{other_id_type}>")
        )
    else:
        scan_exclusions = exclusions.join(
            F.broadcast(largest_norm_df.select("other_id")), "other_id", "left_semi"
        )
        exclusions_by_query = scan_exclusions.groupBy("id").agg(
            F.collect_set("other_id").alias("barred")
        )
        input_df = queries.join(exclusions_by_query.hint("merge"), "id", "left")

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            result for batch in batches for result in items_bc.value.search(batch, n)
        )

    schema = f"id {id_type}, other_id {other_id_type}, score double, rnk int, vector array<double>"
    results_df = input_df.withColumn(
        "vector", F.col("vector").cast("array<double>")
    ).mapInArrow(search_partition, schema)
    if norm_cutoff is None:
        return results_df.drop("vector")
    results_df = materialise(results_df)
    resolved_df = results_df.filter(F.isnotnull("rnk")).drop("vector")
    unresolved_df = results_df.filter(F.isnull("rnk"))
    if unresolved_df.isEmpty():
        return resolved_df
    unresolved_df = materialise(unresolved_df.select("id", "vector"))
    if exclusions is not None:
        exclusions = materialise(
            lookup_join(exclusions, unresolved_df.select("id"), ["id"], "left_semi")
        )
    return resolved_df.unionByName(
        find_top_targets(unresolved_df, targets, Cones(), n, exclusions)
    )


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors and L2 norms. A zero vector stays zero, so it is orthogonal to every vector."""
    norms = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(norms > 0, norms, 1)[:, None], norms


def _angles_to_centroids(directions: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.arccos(
        np.clip(directions @ _normalize_vectors(centroids[:, :-1])[0].T, -1, 1)
    )
