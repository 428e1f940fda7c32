"""PCA and truncated SVD of the user-by-item rating matrix, with no limit on either dimension.

Both need the leading eigenvectors of ``A'A``, which is never formed explicitly. A restarted block Krylov iteration
(Musco and Musco, 2015) multiplies a block of item vectors by ``A`` and ``A'`` in each pass. Users who rate similar
items are grouped and both products for a group run in one task, so user vectors are never shuffled and each item vector
is sent only once per group. The vectors stay distributed; only their inner products are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinrank.functions.vectors import flatten, from_matrix, times
from kinrank.operators.communities import group_users
from kinrank.operators.dense import LOADING_TOLERANCE, triangular_factor
from kinrank.operators.joins import lookup_join
from kinrank.session import materialise, materialise_in_buckets, rolling_scratch

# Multiply more vectors than requested in each pass, which speeds up convergence when eigenvalues are clustered.
OVERSAMPLING_VECTORS = 22
MAX_PASSES = 60

# Target ratings per group and approximate maximum per task. Profiles larger than a group are multiplied using joins.
GROUP_RATINGS, TASK_RATINGS = 131_072, 1_000_000

# Number of passes that append columns to a large state before it is compacted with a full rewrite.
APPENDED_PASSES = 3

# Directions and eigenvalues below these fractions of the largest are treated as floating-point noise.
DIRECTION_TOLERANCE = 1e-6
EIGENVALUE_TOLERANCE = 1e-10


class Eigenpairs(NamedTuple):
    """Positive eigenvalues, largest first, and ``(item_id, vector)`` with each item's entry in every eigenvector."""

    values: np.ndarray
    items: DataFrame


class Factors(NamedTuple):
    """Singular values with the left vectors ``(user_id, vector)`` and the right vectors ``(item_id, vector)``."""

    values: np.ndarray
    users: DataFrame
    items: DataFrame


def pca(ratings: DataFrame, n: int = 10, tolerance: float = 0.01) -> Eigenpairs:
    """Compute up to ``n`` principal components of the item columns' sample covariance, treating missing ratings as 0.

    Each component's residual is at most ``tolerance`` times its eigenvalue. Signs are normalised so that the first
    non-negligible entry by item id is positive.
    """
    n_users = ratings.select("user_id").distinct().count()
    with rolling_scratch(ratings.sparkSession) as (begin_pass, materialise_result):
        values, items = _solve_eigenpairs(
            _BlockedMatrix(ratings), begin_pass, n, tolerance, centre_over=n_users
        )
        items = materialise_result(items)
    return Eigenpairs(
        values / max(n_users - 1, 1), _normalize_signs(items, len(values))
    )


def svd(ratings: DataFrame, n: int = 10, tolerance: float = 0.01) -> Factors:
    """Compute up to ``n`` singular triplets of the uncentred matrix, treating missing ratings as 0."""
    with rolling_scratch(ratings.sparkSession) as (begin_pass, materialise_result):
        matrix = _BlockedMatrix(ratings)
        eigenvalues, items = _solve_eigenpairs(matrix, begin_pass, n, tolerance)
        users, items = materialise_result(
            matrix.times(items, len(eigenvalues))
        ), materialise_result(items)
    values = np.sqrt(eigenvalues)
    return Factors(
        values, users.withColumn("vector", times("vector", np.diag(1 / values))), items
    )


def explode_components(vectors: DataFrame, values: np.ndarray) -> DataFrame:
    """Explode ``vector`` into one row per 1-based ``component``, with its ``entry`` and the component's ``value``."""
    entries = vectors.select("*", F.posexplode("vector").alias("position", "entry"))
    value = F.get(F.lit(values), "position").alias("value")
    return entries.select(
        *vectors.drop("vector").columns,
        (F.col("position") + 1).alias("component"),
        "entry",
        value,
    )


def _multiply(cells: DataFrame, width: int, output_key: str) -> DataFrame:
    """Multiply the rating matrix, or its transpose, by a block of vectors already joined to its cells."""
    sums = ", ".join(f"sum(rating * vector[{position}])" for position in range(width))
    return cells.groupBy(output_key).agg(
        F.expr(f"array({sums})").cast("array<double>").alias("vector")
    )


class _BlockedMatrix:
    """Ratings packed once into groups of whole profiles, with a routing table of the groups that need each item.

    Both tables are bucketed, so an item table with ``n_buckets`` buckets joins the routing table without a shuffle.
    """

    def __init__(self, ratings: DataFrame):
        self.cells = cells = ratings.select(
            "user_id", "item_id", F.col("rating").cast("double")
        )
        self._types, self._long = dict(cells.dtypes), None
        long_users = materialise(
            cells.groupBy("user_id").count().filter(F.col("count") > GROUP_RATINGS)
        )
        if not long_users.isEmpty():
            self._long = materialise(
                lookup_join(cells, long_users, ["user_id"], "left_semi")
            )
            cells = materialise(
                lookup_join(cells, long_users, ["user_id"], "left_anti")
            )

        n_ratings = self.cells.count()
        parallelism = ratings.sparkSession.sparkContext.defaultParallelism
        self.n_buckets = max(
            1,
            min(parallelism, math.ceil(n_ratings / GROUP_RATINGS)),
            math.ceil(n_ratings / TASK_RATINGS),
        )
        if n_ratings > GROUP_RATINGS:
            grouped = lookup_join(
                cells,
                group_users(cells, F.count("*"), GROUP_RATINGS),
                ["user_id"],
                "inner",
            )
        else:
            grouped = cells.withColumn("group", F.lit(0))
        id_fields = [
            f"{name}s array<{self._types[name]}>, {name}_places binary"
            for name in ("user_id", "item_id")
        ]
        schema = ", ".join(["group int, ratings binary", *id_fields])
        packed = (
            grouped.repartitionById(self.n_buckets, "group")
            .groupBy("group")
            .applyInArrow(_pack_group, schema)
        )
        self._groups = materialise_in_buckets(packed, self.n_buckets, "group")
        routes = self._groups.select(
            "group", F.posexplode("item_ids").alias("place", "item_id")
        )
        self._routes = materialise_in_buckets(routes, self.n_buckets, "item_id")

    def times(self, items: DataFrame, width: int) -> DataFrame:
        """Multiply ``A`` by ``(item_id, vector)`` and return ``(user_id, vector)``."""
        if not width:
            return self.cells.select(
                "user_id", F.array().cast("array<double>").alias("vector")
            ).distinct()
        users = self._in_groups(items, width, "user_id")
        return (
            users if self._long is None else users.union(self._long_users(items, width))
        )

    def gram_times(self, items: DataFrame, width: int) -> DataFrame:
        """Multiply ``A'A`` by ``(item_id, vector)`` and return ``(item_id, vector)``."""
        partial_products = self._in_groups(items, width, "item_id").withColumn(
            "rating", F.lit(1.0)
        )
        if self._long is not None:
            long_user_cells = lookup_join(
                self._long,
                materialise(self._long_users(items, width)),
                ["user_id"],
                "inner",
            )
            partial_products = partial_products.union(
                long_user_cells.select(*partial_products.columns)
            )
        return _multiply(
            partial_products.repartition(self.n_buckets, "item_id"), width, "item_id"
        )

    def _long_users(self, items: DataFrame, width: int) -> DataFrame:
        return _multiply(
            lookup_join(self._long, items, ["item_id"], "inner"), width, "user_id"
        )

    def _in_groups(self, items: DataFrame, width: int, output_key: str) -> DataFrame:
        def multiply_group(group: pa.Table, item_vectors: pa.Table) -> pa.Table:
            user_idx, item_idx = (
                np.frombuffer(group[f"{name}_id_places"][0].as_py(), np.int32)
                for name in ("user", "item")
            )
            ratings = np.frombuffer(group["ratings"][0].as_py())
            vectors = item_vectors.sort_by("place")["vector"]
            products = (
                np.bincount(user_idx, ratings * column[item_idx])
                for column in flatten(vectors, width).T.copy()
            )
            if output_key == "item_id":
                products = (
                    np.bincount(item_idx, ratings * column[user_idx])
                    for column in products
                )
            return pa.table(
                {
                    output_key: group[f"{output_key}s"][0].values,
                    "vector": from_matrix(np.array(list(products)).T),
                }
            )

        routed_vectors = items.join(self._routes.hint("merge"), "item_id").select(
            "group", "place", "vector"
        )
        cogrouped = self._groups.groupBy("group").cogroup(
            routed_vectors.groupBy("group")
        )
        return cogrouped.applyInArrow(
            multiply_group,
            f"{output_key} {self._types[output_key]}, vector array<double>",
        )


def _pack_group(cells: pa.Table) -> pa.Table:
    packed = {
        "group": cells["group"][:1],
        "ratings": [cells["rating"].to_numpy().tobytes()],
    }
    for name in ("user_id", "item_id"):
        encoded = pc.dictionary_encode(cells[name].combine_chunks())
        packed[f"{name}s"] = pa.ListArray.from_arrays(
            [0, len(encoded.dictionary)], encoded.dictionary
        )
        packed[f"{name}_places"] = [encoded.indices.to_numpy().tobytes()]
    return pa.table(packed)


def _solve_eigenpairs(
    matrix: _BlockedMatrix,
    begin_pass: Callable[[], None],
    n: int,
    tolerance: float,
    centre_over: int = 0,
) -> Eigenpairs:
    """Find the leading eigenpairs of ``A'A`` by restarted block Krylov iteration.

    If ``centre_over`` is nonzero, columns are mean-centred over that many users, which requires only their totals.

    Each item's state is one vector: its column total, its entries in the retained vectors and in their images under
    ``A'A``, then the same for the latest block. Every step combines these columns using small coefficient matrices.
    For a large matrix, most passes write only the latest block and append it to the ``stored`` columns of earlier
    passes. The state is then the linear combination of all those columns given by ``basis``.
    """

    def materialise_in_place(df: DataFrame) -> DataFrame:
        return materialise_in_buckets(df, matrix.n_buckets, "item_id", in_place=True)

    block_size = width = n + OVERSAMPLING_VECTORS
    random_vector = F.expr(
        f"transform(sequence(1, {width}), k -> xxhash64(item_id, k) / pow(2, 63))"
    )
    rating = F.col("rating")
    item_stats = matrix.cells.groupBy("item_id").agg(
        F.sum(rating).alias("total"), F.sum(rating * rating).alias("energy")
    )
    # Scale by column norm to favour popular items, which gives a free first step towards the leading eigenvectors.
    initial_vector = F.transform(random_vector, lambda entry: entry * F.sqrt("energy"))
    stored = item_stats.select(
        "item_id", F.array("total").alias("features"), initial_vector.alias("vector")
    )
    block = materialise_in_buckets(stored, matrix.n_buckets, "item_id")
    stored = block.drop("vector")
    retained = np.eye(1)
    n_retained = 0

    for iteration in range(MAX_PASSES):
        block = block.select("item_id", "vector")
        image = matrix.gram_times(block, width).toDF("item_id", "image")
        should_append = matrix.n_buckets > 1 and (
            iteration == 0 or iteration % (APPENDED_PASSES + 1) > 0
        )
        if should_append:
            stored = _append_features(
                _append_features(stored, block, "vector"),
                materialise_in_place(image),
                "image",
            )
            basis = np.pad(retained, (0, 2 * width))
            basis[-2 * width :, -2 * width :] = np.eye(2 * width)
        else:
            begin_pass()
            features = F.concat(times("features", retained), "vector", "image").alias(
                "features"
            )
            joined = stored.join(block.hint("merge"), "item_id").join(
                image.hint("merge"), "item_id"
            )
            stored = materialise_in_place(joined.select("item_id", features))
            basis = np.eye(retained.shape[1] + 2 * width)
        state = (
            stored.withColumn("features", times("features", basis))
            if should_append
            else stored
        )
        ritz = _rayleigh_ritz(
            triangular_factor(state, basis.shape[1]), n_retained, width, centre_over
        )

        if (
            ritz.errors[:n] <= np.maximum(tolerance * ritz.values[:n], ritz.noise)
        ).all():
            n_components = min(n, (ritz.values > ritz.noise).sum())
            vectors = times("features", basis @ ritz.vectors[:, :n_components]).alias(
                "vector"
            )
            return Eigenpairs(
                ritz.values[:n_components], stored.select("item_id", vectors)
            )

        unconverged = np.flatnonzero(ritz.errors > ritz.noise)[:block_size]
        n_retained = min(len(ritz.values), 2 * block_size)
        width = len(unconverged)
        retained = basis @ np.hstack(
            [
                np.eye(len(ritz.vectors), 1),
                ritz.vectors[:, :n_retained],
                ritz.images[:, :n_retained],
            ]
        )
        vector = times(
            "features",
            basis @ (ritz.residuals[:, unconverged] / ritz.errors[unconverged]),
        )
        block = materialise_in_place(stored.select("item_id", vector.alias("vector")))
    raise RuntimeError(
        f"no convergence to a tolerance of {tolerance} within {MAX_PASSES} passes"
    )


def _append_features(
    stored: DataFrame, new_features: DataFrame, column: str
) -> DataFrame:
    """Append an array column to ``features``. Both tables are bucketed identically, so the join needs no shuffle."""
    joined = stored.join(new_features.hint("merge"), "item_id")
    return joined.select("item_id", F.concat("features", column).alias("features"))


class _RitzPairs(NamedTuple):
    """Approximate eigenpairs. Vectors, uncentred images and residuals are linear combinations of the state columns."""

    values: np.ndarray
    vectors: np.ndarray
    images: np.ndarray
    residuals: np.ndarray
    errors: np.ndarray
    noise: float


def _rayleigh_ritz(
    factor: np.ndarray, n_retained: int, width: int, centre_over: int
) -> _RitzPairs:
    """Run one Rayleigh-Ritz step. For coefficients ``c``, ``factor @ c`` has the inner products of ``state @ c``."""
    split_indices = np.cumsum([1, n_retained, n_retained, width])
    total, retained, retained_images, block, block_images = np.split(
        np.eye(len(factor)), split_indices, axis=1
    )
    basis = np.hstack([retained, block])
    images = np.hstack([retained_images, block_images])

    _, singular_values, directions = np.linalg.svd(factor @ basis, full_matrices=False)
    is_independent = singular_values > DIRECTION_TOLERANCE * singular_values[0]
    whitening = directions[is_independent].T / singular_values[is_independent]
    basis = basis @ whitening
    images = images @ whitening
    centred = (
        images - total @ (factor @ total).T @ (factor @ basis) / centre_over
        if centre_over
        else images
    )

    values, rotation = np.linalg.eigh((factor @ basis).T @ (factor @ centred))
    values, rotation = values[::-1], rotation[:, ::-1]
    residuals = centred @ rotation - basis @ rotation * values
    noise_floor = EIGENVALUE_TOLERANCE * np.linalg.norm(factor @ images)
    residual_norms = np.linalg.norm(factor @ residuals, axis=0)
    return _RitzPairs(
        values,
        basis @ rotation,
        images @ rotation,
        residuals,
        residual_norms,
        noise_floor,
    )


def _normalize_signs(items: DataFrame, width: int) -> DataFrame:
    if not width:
        return items
    entries = [F.col("vector")[position] for position in range(width)]
    leading_entries = [
        F.min_by(entry, F.when(F.abs(entry) > LOADING_TOLERANCE, F.col("item_id")))
        for entry in entries
    ]
    signs = np.sign(items.agg(*leading_entries).first())
    return items.withColumn("vector", times("vector", np.diag(signs)))
