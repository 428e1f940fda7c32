"""Exact top-n search over dense vectors, using branch and bound on a cluster tree.

A ``SearchSpace`` defines the scoring function and an upper bound on the scores within a cluster. The top levels of the
tree are built from a bounded sample. All targets are then assigned to leaves and used to compute the cluster extents,
so the bounds hold for every target and the sample affects only how much is pruned.

1. Each query searches its most promising leaf. Its n-th best score there is its pruning threshold (``floor``).
2. It traverses the top-level tree and is routed only to the other leaves whose upper bound reaches that threshold.

The queries and targets of each leaf are partitioned into *tiles* of bounded size, regardless of skew. The task for a
tile builds the rest of the tree over its own targets and continues pruning locally (``functions.bound_tree``).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinrank.functions.bound_tree import (
    NO_THRESHOLD,
    SearchSpace,
    BoundTree,
    find_top_pairs,
)
from kinrank.functions.vectors import flatten
from kinrank.operators.joins import lookup_join
from kinrank.operators.ranking import first_n
from kinrank.session import materialise

# Queries are replicated to every tile they search, and targets to every row of tiles, so tiles are as large as a task
# can hold. These limits cap the targets, the queries and the total vector elements on either side of a tile.
TILE_TARGETS = 131_072
TILE_QUERIES = 65_536
TILE_NUMBERS = 1 << 22
MAX_TASKS_PER_CORE = 64

# The top-level tree is serialised with each task. These are approximate limits on the number of vector elements in its
# sample and on its number of leaves.
SAMPLE_NUMBERS, MAX_LEAVES = 1 << 22, 4096

# Sampled targets per leaf, which keeps the sample small when the tree is small.
SAMPLES_PER_LEAF = 1024

# Queries traverse the tree in batches of this size, to bound the memory used by their candidate leaf lists.
TRAVERSAL_BATCH_SIZE = 1024


def find_top_targets(
    queries: DataFrame,
    targets: DataFrame,
    space: SearchSpace,
    n: int,
    excluded_pairs: DataFrame | None = None,
) -> DataFrame:
    """Return the top ``n`` targets ``(other_id, vector)`` per query ``(id, vector)`` as ``(id, other_id, score, rnk)``.

    Ties are broken by the lower ``other_id``. The ``(id, other_id)`` pairs in ``excluded_pairs`` are never returned.
    """
    if n < 1:
        raise ValueError(f"n must be at least 1, not {n}")
    n_targets = targets.count()
    no_threshold = F.lit(NO_THRESHOLD)
    max_vectors = max(
        1, TILE_NUMBERS // (len(targets.first()["vector"]) if n_targets else 1)
    )
    if n_targets <= min(TILE_TARGETS, max_vectors):
        tiles = _Tiles(
            space,
            n,
            max_vectors,
            targets.withColumn("leaf", F.lit(0)),
            np.array([n_targets]),
            excluded_pairs,
        )
        return tiles.search(
            queries.withColumns({"floor": no_threshold, "leaf": F.lit(0)}),
            np.array([queries.count()]),
        )

    tree, assigned_targets = _assign_targets_to_leaves(
        targets, space, n_targets, min(TILE_TARGETS, max_vectors)
    )
    tiles = _Tiles(
        space,
        n,
        max_vectors,
        assigned_targets,
        _count_by_leaf(assigned_targets, tree),
        excluded_pairs,
    )

    @F.arrow_udf("int")
    def initial_leaf_udf(vectors: pa.Array) -> pa.Array:
        return pa.array(tree.homes(_vectors_to_matrix(vectors), n))

    @F.arrow_udf("array<int>")
    def candidate_leaves_udf(vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
        slices = (
            slice(start, start + TRAVERSAL_BATCH_SIZE)
            for start in range(0, len(vectors), TRAVERSAL_BATCH_SIZE)
        )
        return pa.concat_arrays(
            [
                _find_candidate_leaves(
                    tree,
                    _vectors_to_matrix(vectors[batch]),
                    thresholds[batch].to_numpy(),
                )
                for batch in slices
            ]
        )

    def select_top_n(candidates: DataFrame) -> DataFrame:
        return first_n(candidates, n, ["id"], [F.desc("score"), "other_id"])

    assigned_queries = materialise(
        queries.withColumn("leaf", initial_leaf_udf("vector"))
    )
    initial_top_n = materialise(
        select_top_n(
            tiles.search(
                assigned_queries.withColumn("floor", no_threshold),
                _count_by_leaf(assigned_queries, tree),
            )
        )
    )

    with_thresholds = assigned_queries.join(
        initial_top_n.filter(F.col("rnk") == n), "id", "left"
    ).withColumn("floor", F.nvl("score", no_threshold))
    leaves = F.array_remove(
        candidate_leaves_udf("vector", "floor"), F.col("leaf")
    ).alias("leaves")
    routes = materialise(with_thresholds.select("id", "vector", "floor", leaves))
    leaf_queries = routes.select(
        "id", "vector", "floor", F.explode("leaves").alias("leaf")
    )
    return select_top_n(
        initial_top_n.union(
            tiles.search(leaf_queries, _count_by_leaf(leaf_queries, tree))
        )
    )


class _Tiles(NamedTuple):
    """Tiled search over targets that have been assigned to leaves.

    ``filed`` holds the targets with their ``leaf``, ``n_filed`` the target count per leaf, and ``barred`` the excluded
    pairs. ``room`` is the maximum number of vectors on each side of a tile.
    """

    space: SearchSpace
    n: int
    room: int
    filed: DataFrame
    n_filed: np.ndarray
    barred: DataFrame | None

    def search(self, leaf_queries: DataFrame, query_counts: np.ndarray) -> DataFrame:
        """Return the top ``n`` targets per tile for each query ``(id, vector, floor, leaf)``.

        ``query_counts`` holds the number of queries per leaf.
        """
        cores = leaf_queries.sparkSession.sparkContext.defaultParallelism
        height = -(
            -query_counts
            // min(TILE_QUERIES, self.room, query_counts.sum() // cores + 1)
        )
        width = np.maximum(-(-self.n_filed // min(TILE_TARGETS, self.room)), 1)
        end_offsets = np.cumsum(height * width)
        n_tasks = int(np.clip(end_offsets[-1], 1, MAX_TASKS_PER_CORE * cores))
        height, width, end_offset = (
            F.lit(per_leaf)[F.col("leaf")] for per_leaf in (height, width, end_offsets)
        )

        def assign_tiles(rows: DataFrame, row: Column, column: Column) -> DataFrame:
            with_position = rows.filter(height > 0).select(
                "*", row.alias("row"), column.alias("column")
            )
            return with_position.withColumn(
                "tile", end_offset - F.col("row") * width - F.col("column")
            ).drop("leaf", "row", "column")

        query_row = F.pmod(F.xxhash64("id"), height)
        target_column = F.pmod(F.xxhash64("other_id"), width)
        all_rows, all_columns = (
            F.explode(F.sequence(F.lit(0), size - 1)) for size in (height, width)
        )
        targets = (
            self.filed.repartition(n_tasks, "other_id")
            if n_tasks > cores
            else self.filed
        )
        rows = assign_tiles(leaf_queries, query_row, all_columns).unionByName(
            assign_tiles(targets, all_rows, target_column), True
        )
        if self.barred is not None:
            excluded_pairs = lookup_join(
                self.barred,
                self.filed.select("other_id", "leaf"),
                ["other_id"],
                "inner",
            )
            excluded_pairs = lookup_join(
                excluded_pairs,
                leaf_queries.select("id", "leaf"),
                ["id", "leaf"],
                "left_semi",
            )
            rows = rows.unionByName(
                assign_tiles(excluded_pairs, query_row, target_column), True
            )

        space = self.space
        n = self.n
        dtypes = dict(rows.dtypes)
        partitioned = rows.withColumn(
            "task", (F.col("tile") % n_tasks).cast("int")
        ).repartitionById(n_tasks, "task")
        schema = (
            f"id {dtypes['id']}, other_id {dtypes['other_id']}, score double, rnk int"
        )
        return partitioned.groupBy("task", "tile").applyInArrow(
            lambda tile: _top_n_in_tile(tile, space, n), schema
        )


def _assign_targets_to_leaves(
    targets: DataFrame, space: SearchSpace, n_targets: int, leaf_size: int
) -> tuple[BoundTree, DataFrame]:
    """Return the top-level tree, with extents computed over all targets, and the targets with a ``leaf`` column."""
    n_leaves = min(n_targets / leaf_size, MAX_LEAVES)
    max_rows = min(
        SAMPLE_NUMBERS / len(targets.first()["vector"]), SAMPLES_PER_LEAF * n_leaves
    )
    is_sampled = (
        F.pmod(
            F.xxhash64(F.lit("sample"), "other_id"),
            F.lit(math.ceil(n_targets / max_rows)),
        )
        == 0
    )
    sample = _vectors_to_matrix(
        targets.filter(is_sampled).toArrow().sort_by("other_id")["vector"]
    )
    tree = BoundTree.grow(space, sample, len(sample) / n_leaves)

    @F.arrow_udf("int")
    def leaf_udf(vectors: pa.Array) -> pa.Array:
        return pa.array(tree.leaves(_vectors_to_matrix(vectors)))

    def compute_extents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extents = None
        for batch in batches:
            batch_extents = tree.measure(
                _vectors_to_matrix(batch["vector"]), batch["leaf"].to_numpy()
            ).ravel()
            extents = (
                batch_extents if extents is None else np.maximum(extents, batch_extents)
            )
        if extents is not None:
            yield pa.record_batch({"place": np.arange(len(extents)), "extent": extents})

    assigned_targets = materialise(targets.withColumn("leaf", leaf_udf("vector")))
    partition_extents = assigned_targets.select("vector", "leaf").mapInArrow(
        compute_extents, "place bigint, extent double"
    )
    extents = (
        partition_extents.groupBy("place")
        .agg(F.max("extent").alias("extent"))
        .toArrow()
        .sort_by("place")["extent"]
    )
    return (
        tree._replace(extents=extents.to_numpy().reshape(len(tree.centres), -1)),
        assigned_targets,
    )


def _count_by_leaf(rows: DataFrame, tree: BoundTree) -> np.ndarray:
    count_table = rows.groupBy("leaf").count().toArrow()
    counts = np.zeros(len(tree.centres), np.int64)
    counts[count_table["leaf"].to_numpy()] = count_table["count"].to_numpy()
    return counts


def _find_candidate_leaves(
    tree: BoundTree, queries: np.ndarray, thresholds: np.ndarray
) -> pa.Array:
    is_candidate = np.zeros((len(queries), len(tree.centres)), bool)
    for leaf, rows in tree.within_reach(queries, thresholds):
        is_candidate[rows, leaf] = True
    offsets = np.append(0, is_candidate.sum(axis=1).cumsum()).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.nonzero(is_candidate)[1].astype(np.int32)
    )


def _top_n_in_tile(tile: pa.Table, space: SearchSpace, n: int) -> pa.Table:
    """Return the top ``n`` targets for each query in one tile.

    Each input row is a target (null ``id``), a query (null ``other_id``) or an excluded pair (null ``vector``).
    """
    targets, queries, excluded_pairs = (
        tile.filter(tile[name].is_null()) for name in ("id", "other_id", "vector")
    )
    ids = {"id": queries["id"], "other_id": targets["other_id"]}
    if not len(targets) or not len(queries):
        empty_columns = {
            "score": pa.array([], pa.float64()),
            "rnk": pa.array([], pa.int32()),
        }
        return pa.table(
            {name: values[:0] for name, values in ids.items()} | empty_columns
        )

    targets = targets.sort_by("other_id")
    ids["other_id"] = targets["other_id"]
    excluded_indices = np.array(
        [
            pc.index_in(excluded_pairs[name], values).to_numpy()
            for name, values in ids.items()
        ]
    )
    vectors = _vectors_to_matrix(queries["vector"]), _vectors_to_matrix(
        targets["vector"]
    )
    pairs, ranks = find_top_pairs(
        space, *vectors, n, queries["floor"].to_numpy(), excluded_indices
    )
    id_columns = {
        name: values.take(rows) for (name, values), rows in zip(ids.items(), pairs)
    }
    return pa.table(id_columns | {"score": pairs.score, "rnk": ranks})


def _vectors_to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return flatten(vectors, len(vectors[0]))
