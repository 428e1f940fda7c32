"""Alternating least squares (ALS) on DataFrames, with one implementation for every data size and rank.

Each half step sends the other side's vectors to the rating blocks (``blocks``) and solves each id's least squares
problem there. The normal equations of a hot id are pre-aggregated per chunk, and only the partial sums are shuffled.
Several ranks are trained in the same passes by concatenating their vectors. A low-rank explicit model fuses both half
steps once its user vectors form a large table, and materialises those only for the iterations that are returned.

Explicit problems are always solved exactly. Implicit models have high ranks, so between the first and last iteration
they take a few conjugate gradient steps, warm-started from the previous vectors. Initial vectors depend only on the id
and the seed. Up to rounding, the factors are independent of the partitioning, whether vectors are broadcast or
shuffled, the hot id threshold and the other ranks being trained.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from contextvars import copy_context
from dataclasses import replace
from functools import partial, reduce
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinrank.functions.vectors import flatten, from_matrix, from_packed, to_packed
from kinrank.operators.als.blocks import (
    MESSAGE_SCHEMA,
    Block,
    BlockLayout,
    Vectors,
    pack_messages,
    unpack_messages,
    other_side,
    build_block_messages,
)
from kinrank.operators.als.least_squares import LeastSquares
from kinrank.operators.als.model import EXPLICIT, SIDES, AlsSettings, FactorModel
from kinrank.operators.joins import broadcast_limit, fits_broadcast, lookup_join
from kinrank.session import materialise, rolling_scratch, temporary_scratch

# An id with more ratings than this is a hot key, and its ratings are split into chunks.
PIECE_RATINGS = 32_768

# Maximum sum of the ranks trained together, which bounds the size of a block's vectors.
FACTORS_PER_PASS = 256

# Maximum size of vectors collected to the driver, regardless of the session's broadcast limit. The driver holds
# several copies while broadcasting them, for each concurrent fit.
MAX_COLLECTED_BYTES = 8 << 20

# A side is collected again in every iteration, so its total over a whole fit is capped too.
MAX_FETCHED_BYTES_PER_FIT = 64 << 20

# Below this size, shuffling the vectors is faster than writing them to a bucketed table.
MIN_BUCKETED_BYTES = 262_144

# Up to this rank, recomputing a user vector is cheaper than writing it and reading it back.
MAX_UNMATERIALISED_RANK = 16

# Constants of the published SplitMix64 generator, used to derive initial vectors from ids.
SPLITMIX_CONSTANTS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

PARTIAL_SUMS_SCHEMA = "id bigint, block int, n_ratings int, sums binary, start binary"
MESSAGE_OR_SUMS_SCHEMA = (
    f"{MESSAGE_SCHEMA}, id bigint, n_ratings int, sums binary, start binary"
)

# One side's messages between half steps: a collected Arrow table if small enough to broadcast, otherwise a DataFrame.
_StoredMessages = pa.Table | DataFrame


class Trainer:
    """ALS trainer that reuses one block layout of the current ratings across fits. Only ``sides`` can be solved."""

    def __init__(self, ratings: DataFrame, sides: Sequence[str] = SIDES):
        self._spark = ratings.sparkSession
        side_ids = [
            F.struct(
                F.lit(side).alias("side"),
                F.col(f"{side}_id").cast("bigint").alias("id"),
            )
            for side in SIDES
        ]
        rating_counts = (
            ratings.select(F.inline(F.array(*side_ids)))
            .groupBy("side", "id")
            .agg(F.count("*").alias("n_ratings"))
        )
        self._counts = materialise(rating_counts)
        is_hot = F.col("n_ratings") > PIECE_RATINGS
        totals = (
            self._counts.groupBy("side", is_hot)
            .agg(F.count("*"), F.sum("n_ratings"))
            .collect()
        )
        self._n_ids = {
            side: sum(row[2] for row in totals if row.side == side) for side in SIDES
        }
        self._hot_sides = {row.side for row in totals if row[1]}
        self.n_ratings = sum(row[3] for row in totals if row.side == "user")

        entries = ratings.select(
            *(F.col(f"{side}_id").cast("bigint") for side in SIDES),
            F.col("rating").cast("double"),
        )
        for side in SIDES:
            if side in self._hot_sides:
                hot_ids = (
                    self._ids(side)
                    .filter(is_hot)
                    .select("id", F.lit(True))
                    .toDF(f"{side}_id", f"{side}_is_hot")
                )
                entries = lookup_join(
                    entries, materialise(hot_ids), [f"{side}_id"]
                ).fillna(False, f"{side}_is_hot")
            else:
                entries = entries.withColumn(f"{side}_is_hot", F.lit(False))
        self._lay_out = partial(
            copy_context().run, BlockLayout, entries, self.n_ratings, sides
        )
        self._layout = None
        self._laying_out = threading.Lock()

    def fit(self, settings: AlsSettings) -> FactorModel:
        """Train a model."""
        return FactorModel(
            self.fit_ranks(settings, [settings.rank]).factors.drop("n_factors"),
            settings,
        )

    def fit_ranks(self, settings: AlsSettings, ranks: Sequence[int]) -> FactorModel:
        """Train one model per rank in the same passes over the ratings, and return them keyed by ``n_factors``."""
        factors = self._train(settings, ranks, [settings.iterations])
        return FactorModel(factors.drop("iterations"), settings, ("n_factors",))

    def trace(self, settings: AlsSettings) -> FactorModel:
        """Train once and return a snapshot of the model after each iteration, keyed by ``iterations``."""
        factors = self._train(
            settings, [settings.rank], range(1, settings.iterations + 1)
        )
        return FactorModel(factors.drop("n_factors"), settings, ("iterations",))

    def fit_users(self, model: FactorModel) -> DataFrame:
        """Return the optimal user vectors as ``factors`` rows. The model must have a vector for every rated item."""
        settings = model.settings
        rank = model.settings.rank
        items = model.vectors("item").select(
            F.col("item_id").alias("id"), _packed("factors").alias("vector")
        )
        collected_sides = self._fetched_sides(rank, iterations=1)
        layout = self._laid_out(for_tables="item" not in collected_sides)
        with temporary_scratch(self._spark) as materialise_outside:
            item_messages = self._for_users(
                layout, self._ids("item").join(items, "id"), collected_sides
            )
            users = self._solve(
                layout,
                "user",
                collected_sides,
                _HalfStepProblems.of(settings, [rank], _to_home_messages(items)),
                item_messages,
                None,
            )
            factors = self._as_factors([self._labelled("user", users, rank)], [rank])
            return _cast_factors_to_double(
                materialise_outside(factors.drop("n_factors"))
            )

    def squared_errors(self, models: FactorModel) -> DataFrame:
        """Return ``n_scored`` and ``sse`` for each model of ``fit_ranks`` or ``trace`` that scores any of the ratings.

        The vectors are routed to the user blocks as in training, instead of being joined to every rating.
        """
        (variant,), layout = models.variant, self._laid_out(
            for_tables=not fits_broadcast(models.factors)
        )
        vectors = models.factors.select("side", "id", variant, _packed("factors"))
        routed_vectors = vectors.toDF("side", "id", "variant", "vector").join(
            layout.routes("user").hint("merge"), ["side", "id"]
        )
        block_errors = layout.meet(
            "user",
            routed_vectors,
            _squared_errors,
            "variant int, n_scored bigint, sse double",
        )
        totals = block_errors.groupBy("variant").agg(
            F.sum("n_scored").alias("n_scored"), F.sum("sse").alias("sse")
        )
        return totals.filter("n_scored > 0").withColumnRenamed("variant", variant)

    def _train(
        self, settings: AlsSettings, ranks: Sequence[int], kept: Sequence[int]
    ) -> DataFrame:
        width = sum(ranks)
        collected_sides = self._fetched_sides(width, settings.iterations)
        layout = self._laid_out(for_tables=collected_sides != set(SIDES))
        has_many_users = (
            "user" not in collected_sides
            and self._n_bytes("user", width) >= MIN_BUCKETED_BYTES
        )
        is_cheap_to_recompute = (
            not settings.implicit
            and max(ranks) <= MAX_UNMATERIALISED_RANK
            and "user" not in self._hot_sides
        )
        fuse_half_steps = has_many_users and is_cheap_to_recompute
        with rolling_scratch(self._spark) as (begin_step, materialise_outside):
            initial_vectors = _initialize_vectors(
                self._ids("item"), ranks, settings.seed
            )
            messages = {
                "item": self._for_users(layout, initial_vectors, collected_sides)
            }
            snapshots = []
            for iteration in range(1, settings.iterations + 1):
                if not snapshots:
                    begin_step()
                if fuse_half_steps and iteration not in kept:
                    messages["item"] = self._solve_both(
                        layout,
                        _HalfStepProblems.of(settings, ranks, messages["item"]),
                        messages["item"],
                    )
                    continue
                use_warm_start = (
                    settings.implicit and 1 < iteration < settings.iterations
                )
                for side in SIDES:
                    others, start = messages[other_side(side)], (
                        messages[side] if use_warm_start else None
                    )
                    problems = _HalfStepProblems.of(settings, ranks, others)
                    messages[side] = self._solve(
                        layout, side, collected_sides, problems, others, start
                    )
                    if iteration in kept:
                        side_vectors = self._labelled(side, messages[side], width)
                        snapshots.append(
                            side_vectors.withColumn("iterations", F.lit(iteration))
                        )
            return _cast_factors_to_double(
                materialise_outside(self._as_factors(snapshots, ranks))
            )

    def _solve(
        self,
        layout: BlockLayout,
        side: str,
        collected_sides: set[str],
        problems: _HalfStepProblems,
        others: _StoredMessages,
        start: _StoredMessages | None,
    ) -> _StoredMessages:
        with ExitStack() as cleanup:
            distribute = partial(self._sent, width=problems.width, cleanup=cleanup)
            apply = partial(
                layout.apply, side, others=distribute(others), own=distribute(start)
            )
            with_copies = (
                other_side(side) in layout.sides and side not in collected_sides
            )
            solved = problems.solve_ordinary(partial(apply, False), with_copies)
            if side in self._hot_sides:
                solved = solved.union(
                    problems.solve_hot(
                        apply(True, problems.sum_pieces, PARTIAL_SUMS_SCHEMA),
                        with_copies,
                    )
                )
            if (
                with_copies
                and self._n_bytes(side, problems.width) >= MIN_BUCKETED_BYTES
            ):
                return layout.keep_in_place(solved)
            return _collect_or_materialise(solved, side in collected_sides)

    def _solve_both(
        self, layout: BlockLayout, problems: _HalfStepProblems, items: _StoredMessages
    ) -> _StoredMessages:
        """Run both half steps of an explicit iteration and return the updated item vectors."""
        with_copies = isinstance(items, DataFrame)

        def solve_items(
            block: Block, is_hot: bool, users: np.ndarray
        ) -> pa.RecordBatch:
            if is_hot:
                return problems.sum_pieces(block, users, None)
            return build_block_messages(
                block, problems.solve_block(block, users), with_copies
            )

        with ExitStack() as cleanup:
            item_vectors = self._sent(items, problems.width, cleanup)
            rows = layout.apply_through_users(
                problems.solve_block,
                solve_items,
                MESSAGE_OR_SUMS_SCHEMA,
                item_vectors,
                problems.width,
            )
            rows = layout.keep_in_place(rows)
        solved = rows.filter(F.isnotnull("is_home")).drop(
            "id", "n_ratings", "sums", "start"
        )
        if "item" in self._hot_sides:
            partial_sums = rows.filter(F.isnull("is_home")).select(
                "id", "block", "n_ratings", "sums", "start"
            )
            solved = solved.unionByName(
                problems.solve_hot(partial_sums, with_copies), allowMissingColumns=True
            )
        return solved if with_copies else solved.drop("home").toArrow()

    def _sent(
        self, messages: _StoredMessages | None, width: int, cleanup: ExitStack
    ) -> Vectors | None:
        if not isinstance(messages, pa.Table):
            return messages
        ids, matrix = unpack_messages(messages, width)
        order = np.argsort(ids)
        broadcast_vectors = self._spark.sparkContext.broadcast(
            (ids[order], matrix[order])
        )
        cleanup.callback(broadcast_vectors.destroy)
        return broadcast_vectors

    def _ids(self, side: str) -> DataFrame:
        return self._counts.filter(F.col("side") == side).drop("side")

    def _n_bytes(self, side: str, width: int) -> int:
        return self._n_ids[side] * (16 + 4 * width)

    def _fetched_sides(self, width: int, iterations: int) -> set[str]:
        """Return the sides whose vectors are small enough to collect and broadcast in every iteration."""
        limit = min(
            broadcast_limit(self._spark),
            MAX_COLLECTED_BYTES,
            MAX_FETCHED_BYTES_PER_FIT // iterations,
        )
        return {side for side in SIDES if self._n_bytes(side, width) <= limit}

    def _laid_out(self, for_tables: bool) -> BlockLayout:
        """Return the block layout, building it lazily in the scratch space where this trainer was created."""
        with self._laying_out:
            if self._layout is None or (for_tables and not self._layout.for_tables):
                self._layout = self._lay_out(for_tables)
            return self._layout

    def _for_users(
        self, layout: BlockLayout, items: DataFrame, collected_sides: set[str]
    ) -> _StoredMessages:
        """Build the messages for the user half step from the ``(id, vector)`` rows of all rated items."""
        messages = _to_home_messages(items)
        if "item" not in collected_sides:
            routed_items = items.join(
                layout.routes("user").filter("side = 'item'").hint("merge"), "id"
            )
            messages = messages.union(
                routed_items.select("block", F.lit(False), F.array("id"), "vector")
            )
        return _collect_or_materialise(messages, "item" in collected_sides)

    def _labelled(self, side: str, messages: _StoredMessages, width: int) -> DataFrame:
        """Return ``(id, vector, side)``. Collected vectors are materialised so they don't accumulate on the driver."""

        def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, matrix in (unpack_messages(batch, width) for batch in batches):
                yield pa.record_batch({"id": ids, "vector": from_matrix(matrix)})

        rows = (
            materialise(self._spark.createDataFrame(messages))
            if isinstance(messages, pa.Table)
            else messages
        )
        vectors = rows.filter("is_home").mapInArrow(
            unpack, "id bigint, vector array<float>"
        )
        return vectors.withColumn("side", F.lit(side))

    def _as_factors(
        self, vector_dfs: Sequence[DataFrame], ranks: Sequence[int]
    ) -> DataFrame:
        rows = reduce(DataFrame.union, vector_dfs).join(self._counts, ["side", "id"])
        models = [
            F.struct(
                F.lit(rank).alias("n_factors"),
                F.slice("vector", columns.start + 1, rank).alias("factors"),
            )
            for rank, columns in zip(ranks, _consecutive_slices(ranks))
        ]
        return rows.select("*", F.inline(F.array(*models))).drop("vector")


def fit(ratings: DataFrame, settings: AlsSettings = EXPLICIT) -> FactorModel:
    """Train one model on current ratings."""
    return Trainer(ratings).fit(settings)


def fold_in(model: FactorModel, profiles: DataFrame) -> DataFrame:
    """Return ``(side, id, n_ratings, factors)``: the optimal vector for each full profile, with item vectors fixed.

    Ratings of items missing from the model are ignored, and a profile with only such ratings gets no vector.
    """
    known_ratings = lookup_join(
        profiles, model.vectors("item").select("item_id"), ["item_id"], "left_semi"
    )
    return Trainer(materialise(known_ratings), sides=["user"]).fit_users(model)


def passes(ranks: Iterable[int]) -> list[list[int]]:
    """Group the distinct ranks for ``Trainer.fit_ranks`` using first-fit decreasing bin packing."""
    groups: list[list[int]] = []
    for rank in sorted(set(ranks), reverse=True):
        group = next(
            (group for group in groups if sum(group) + rank <= FACTORS_PER_PASS), None
        )
        if group is None:
            groups.append(group := [])
        group.insert(0, rank)
    return groups


class _HalfStepProblems(NamedTuple):
    """One half step's least squares problem for each rank, paired with its column slice of the concatenated vectors."""

    each: list[tuple[LeastSquares, slice]]
    width: int

    @classmethod
    def of(
        cls, settings: AlsSettings, ranks: Sequence[int], others: _StoredMessages
    ) -> _HalfStepProblems:
        columns = _consecutive_slices(ranks)
        grams = (
            _compute_gram_matrices(others, ranks)
            if settings.implicit
            else [np.zeros((rank, rank)) for rank in ranks]
        )
        problems = [
            LeastSquares.of(replace(settings, rank=len(gram)), gram) for gram in grams
        ]
        return cls(list(zip(problems, columns)), sum(ranks))

    def solve_block(
        self, block: Block, others: np.ndarray, start: np.ndarray | None = None
    ) -> np.ndarray:
        solved = [
            problem.solve_each(
                block.counts,
                block.ratings,
                block.rated,
                _part(others, columns),
                _part(start, columns),
            )
            for problem, columns in self.each
        ]
        return np.hstack(solved)

    def solve_ordinary(
        self, apply: Callable[..., DataFrame], with_copies: bool
    ) -> DataFrame:
        def solve(
            block: Block, others: np.ndarray, start: np.ndarray | None
        ) -> pa.RecordBatch:
            return build_block_messages(
                block, self.solve_block(block, others, start), with_copies
            )

        return apply(solve, MESSAGE_SCHEMA)

    def solve_hot(self, partial_sums: DataFrame, with_copies: bool) -> DataFrame:
        def solve(
            key: tuple[pa.Scalar, ...], pieces: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            vector, block_ids = self._solve_pieces(pieces)
            block_ids = np.array(
                sorted(block_ids)[: None if with_copies else 1], np.int32
            )
            yield pack_messages(
                block_ids,
                np.full(len(block_ids), key[0].as_py()),
                np.tile(vector, (len(block_ids), 1)),
            )

        return partial_sums.groupBy("id").applyInArrow(solve, MESSAGE_SCHEMA)

    def sum_pieces(
        self, block: Block, others: np.ndarray, start: np.ndarray | None
    ) -> pa.RecordBatch:
        def pack_partial_sums(chunk: slice) -> bytes:
            ratings = block.ratings[chunk]
            rated_vectors = others[block.rated[chunk]]
            return b"".join(
                problem.brief_sums(ratings, _part(rated_vectors, columns)).tobytes()
                for problem, columns in self.each
            )

        sums = list(map(pack_partial_sums, _consecutive_slices(block.counts)))
        block_ids = np.full(len(block.ids), block.number, np.int32)
        warm_starts = pa.nulls(len(sums), pa.binary())
        if start is not None:
            warm_starts = pc.if_else(
                np.isnan(start[:, 0]), warm_starts, to_packed(start)
            )
        names = ["id", "block", "n_ratings", "sums", "start"]
        return pa.record_batch(
            [block.ids, block_ids, block.counts, pa.array(sums), warm_starts],
            names=names,
        )

    def _solve_pieces(
        self, pieces: Iterable[pa.RecordBatch]
    ) -> tuple[np.ndarray, list[int]]:
        """Solve a hot id from its partial sums. Return its vector and the ids of the blocks that hold its chunks."""
        ranks = [problem.settings.rank for problem, _ in self.each]
        totals, start, block_ids = [0.0] * len(ranks), None, []
        for chunk in (row for batch in pieces for row in batch.to_pylist()):
            sums = np.frombuffer(chunk["sums"])
            segments = _consecutive_slices(
                min(chunk["n_ratings"], rank) * rank + rank + 1 for rank in ranks
            )
            totals = [
                total + problem.in_full(sums[segment])
                for total, (problem, _), segment in zip(totals, self.each, segments)
            ]
            start = (
                start
                if chunk["start"] is None
                else np.frombuffer(chunk["start"], np.float32)
            )
            block_ids.append(chunk["block"])
        solved = [
            problem.solve_summed(total, _part(start, columns))
            for (problem, columns), total in zip(self.each, totals)
        ]
        return np.concatenate(solved), block_ids


def _squared_errors(block: Block, sent: pa.Table) -> pa.RecordBatch:
    variants = sent["variant"].unique()
    counts = []
    sums = []
    for variant in variants:
        model = sent.filter(pc.equal(sent["variant"], variant))
        row_indices = []
        width = len(model["vector"][0].as_py()) // 4
        for side, ids in zip(SIDES, (block.ids, block.others)):
            known_ids = pc.if_else(pc.equal(model["side"], side), model["id"], None)
            row_indices.append(pc.index_in(ids, known_ids).fill_null(-1).to_numpy())
        user_idx = np.repeat(row_indices[0], block.counts)
        item_idx = row_indices[1][block.rated]
        is_scored = (user_idx >= 0) & (item_idx >= 0)
        matrix = from_packed(model["vector"].combine_chunks(), width)
        scores = np.einsum(
            "ij,ij->i",
            matrix[user_idx[is_scored]],
            matrix[item_idx[is_scored]],
            dtype=np.float64,
        )
        counts.append(len(scores))
        sums.append(np.square(scores - block.ratings[is_scored]).sum())
    return pa.record_batch({"variant": variants, "n_scored": counts, "sse": sums})


def _packed(factors: str) -> Column:
    """Pack variable-length vectors into binary values as float32, the precision in which they were trained."""

    @F.arrow_udf("binary")
    def pack(lists: pa.Array) -> pa.Array:
        offsets = 4 * np.append(
            0, pc.list_value_length(lists).to_numpy().cumsum(dtype=np.int64)
        )
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(flatten(lists).astype(np.float32)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(lists), buffers).cast(
            pa.binary()
        )

    return pack(factors)


def _collect_or_materialise(
    messages: DataFrame, should_collect: bool
) -> _StoredMessages:
    return messages.toArrow() if should_collect else materialise(messages)


def _cast_factors_to_double(factors: DataFrame) -> DataFrame:
    """Cast ``factors`` to double for downstream use. Vectors stay in float32 until they have been written."""
    return factors.withColumn("factors", F.col("factors").cast("array<double>"))


def _to_home_messages(vectors: DataFrame) -> DataFrame:
    """Convert ``(id, vector)`` rows to home messages with no destination block."""
    return vectors.selectExpr(
        "int(null) AS block", "true AS is_home", "array(id) AS ids", "vector"
    )


def _compute_gram_matrices(
    vectors: _StoredMessages, ranks: Sequence[int]
) -> list[np.ndarray]:
    """Return the Gram matrix (the sum of the outer products of all vectors) for each rank."""

    def compute_flat_grams(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        matrices = map(
            partial(_part, unpack_messages(rows, sum(ranks))[1]),
            _consecutive_slices(ranks),
        )
        return np.concatenate([(matrix.T @ matrix).ravel() for matrix in matrices])

    def sum_partition_grams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        entries = np.atleast_1d(sum(map(compute_flat_grams, batches), 0.0))
        yield pa.record_batch({"place": np.arange(len(entries)), "value": entries})

    sizes = [rank * rank for rank in ranks]
    if isinstance(vectors, pa.Table):
        total = compute_flat_grams(vectors)
    else:
        entries = (
            vectors.filter("is_home")
            .select("ids", "vector")
            .mapInArrow(sum_partition_grams, "place bigint, value double")
        )
        indices, values = entries.groupBy("place").sum("value").toArrow().columns
        total = np.bincount(indices.to_numpy(), values.to_numpy(), sum(sizes))
    return [
        total[segment].reshape(rank, rank)
        for rank, segment in zip(ranks, _consecutive_slices(sizes))
    ]


def _initialize_vectors(ids: DataFrame, ranks: Sequence[int], seed: int) -> DataFrame:
    """Add ``vector``: one pseudorandom positive unit vector per rank, concatenated."""

    def generate_unit_vectors(batch_ids: np.ndarray, rank: int) -> np.ndarray:
        state = batch_ids.astype(np.uint64)[:, None] + np.random.default_rng(
            seed
        ).integers(2**64, size=rank, dtype=np.uint64)
        for constant in SPLITMIX_CONSTANTS:
            state = (state ^ (state >> 31)) * constant
        samples = -np.log((state + 1.0) / 2.0**64)
        return samples / np.linalg.norm(samples, axis=1, keepdims=True)

    @F.arrow_udf("binary")
    def generate_packed_vectors(batch_ids: pa.Array) -> pa.Array:
        return to_packed(
            np.hstack(
                [generate_unit_vectors(batch_ids.to_numpy(), rank) for rank in ranks]
            )
        )

    return ids.withColumn("vector", generate_packed_vectors("id"))


def _consecutive_slices(sizes: Iterable[int]) -> list[slice]:
    return [slice(*bounds) for bounds in pairwise(accumulate(sizes, initial=0))]


def _part(vectors: np.ndarray | None, columns: slice) -> np.ndarray | None:
    """Slice out one rank's vectors. They are transferred as float32 and cast to float64 for computation."""
    return None if vectors is None else vectors[..., columns].astype(np.float64)
