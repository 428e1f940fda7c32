"""Block partitioning of ratings for ALS training. Ratings are partitioned once; only factor vectors move afterwards.

Each side's ratings are packed into numbered *blocks* of bounded size. All ratings of a regular id are in one block, its
*home* block. Those of a *hot* id, such as a film that most users rated, are split across its raters' home blocks.

Vectors are broadcast if they are small enough. Otherwise the blocks are stored as a bucketed table, which Spark never
shuffles, and each block packs its vectors into *messages* for the blocks of the other side that need them. A vector is
sent to a block once, however many ratings reference it there. To reduce fan-out, the users of a community and their
items share a home block (``operators.communities``). Messages for the home block are bucketed like the blocks, so only
the replicas for other blocks are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kinrank.functions.vectors import flatten
from kinrank.operators.als.model import SIDES
from kinrank.operators.communities import group_users
from kinrank.operators.joins import lookup_join
from kinrank.session import run_in_parallel, materialise, materialise_in_buckets

BLOCK_RATINGS = 65_536

# Use one task per core, unless the number of ratings per task would fall outside this range.
MIN_TASK_RATINGS = 20_000
MAX_TASK_RATINGS = 1_000_000

# A message holds the concatenated float32 vectors of its ids. Each id appears in exactly one ``is_home`` message.
MESSAGE_SCHEMA = "block int, is_home boolean, ids array<bigint>, vector binary"

# Approximate size limit per message, since Spark reads thousands of rows per batch.
MESSAGE_BYTES = 4096

# One side's vectors: either a DataFrame of messages or a broadcast of (sorted ids, factor matrix).
Vectors = DataFrame | Broadcast


class Block(NamedTuple):
    """Sparse ``ratings`` grouped by id, with ``counts`` entries for each of ``ids``. ``rated`` indexes into ``others``.

    ``sent`` and ``sent_to`` form the routing table: the id at index ``sent[i]`` is needed by block ``sent_to[i]`` of
    the other side. Routes to this block's own ``number`` are omitted.
    """

    number: int
    ids: np.ndarray
    counts: np.ndarray
    others: np.ndarray
    rated: np.ndarray
    ratings: np.ndarray
    sent: np.ndarray
    sent_to: np.ndarray

    def only(self, indices: np.ndarray) -> Block:
        """Return the sub-block for the ids at the given ascending indices, with an empty routing table."""
        mask = np.repeat(np.isin(np.arange(len(self.ids)), indices), self.counts)
        subset = (
            self.ids[indices],
            self.counts[indices],
            self.others,
            self.rated[mask],
            self.ratings[mask],
        )
        return Block(self.number, *subset, self.sent[:0], self.sent_to[:0])


BLOCK_ARRAY_DTYPES = dict(
    zip(
        Block._fields[1:],
        (np.int64, np.int32, np.int64, np.int32, np.float64, np.int32, np.int32),
    )
)

# Maps a block, the vectors of its ``others`` and, optionally, the vectors of its own ids to a batch of result rows.
BlockStep = Callable[[Block, np.ndarray, np.ndarray | None], pa.RecordBatch]


class BlockLayout:
    """Rating blocks for the given sides, built from ``(user_id, item_id, rating, user_is_hot, item_is_hot)`` rows.

    With ``for_tables=False``, the layout is faster to build and is suited to broadcast vectors.
    """

    def __init__(
        self, cells: DataFrame, n_ratings: int, sides: Sequence[str], for_tables: bool
    ):
        n_tasks = min(
            cells.sparkSession.sparkContext.defaultParallelism,
            n_ratings // MIN_TASK_RATINGS,
        )
        n_tasks = max(n_tasks, 1, math.ceil(n_ratings / MAX_TASK_RATINGS))
        self._n_blocks = n_tasks * max(
            1, math.ceil(n_ratings / n_tasks / BLOCK_RATINGS)
        )
        self._n_tasks = n_tasks
        self.sides = sides
        self.for_tables = for_tables

        if for_tables and self._n_blocks > 1:
            cells = materialise(self._with_shared_homes(cells, n_ratings))
        else:
            cells = cells.withColumns(
                {f"{side}_home": self._hashed(f"{side}_id") for side in SIDES}
            )

        def assign_block(side: str) -> Column:
            home_cols = (
                F.when(~F.col(f"{s}_is_hot"), F.col(f"{s}_home"))
                for s in (side, other_side(side))
            )
            return F.coalesce(*home_cols, self._hashed("user_id", "item_id"))

        def build_blocks(side: str) -> DataFrame:
            other_cols = assign_block(other_side(side)), f"{other_side(side)}_id"
            side_df = cells.select(
                assign_block(side),
                f"{side}_is_hot",
                f"{side}_id",
                *other_cols,
                "rating",
            )
            side_df = side_df.toDF(
                "block", "is_hot", "id", "other_block", "other_id", "rating"
            )
            schema = ", ".join(
                [
                    "block int, is_hot boolean",
                    *(f"{name} binary" for name in BLOCK_ARRAY_DTYPES),
                ]
            )
            # Partition to match the buckets, so that writing the packed blocks needs no further shuffle.
            side_df_by_block = (
                side_df.repartition(n_tasks, "block")
                if for_tables
                else side_df.repartitionById(n_tasks, "block")
            )
            df = side_df_by_block.groupBy("block", "is_hot").applyInArrow(
                _pack_block, schema
            )
            return (
                materialise_in_buckets(df, n_tasks, "block", in_place=True)
                if for_tables
                else materialise(df)
            )

        self._packed = dict(
            zip(
                sides,
                run_in_parallel(
                    cells.sparkSession, *[partial(build_blocks, side) for side in sides]
                ),
            )
        )

    def routes(self, side: str) -> DataFrame:
        """Return ``(side, id, block)`` for every user and item referenced by each block of the given side."""

        def extract_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in (
                block for batch in batches for block in _unpack_blocks(batch)
            ):
                for id_side, ids in (
                    (side, block.ids),
                    (other_side(side), block.others),
                ):
                    block_ids = np.full(len(ids), block.number, np.int32)
                    yield pa.record_batch(
                        {
                            "side": pa.repeat(id_side, len(ids)),
                            "id": ids,
                            "block": block_ids,
                        }
                    )

        return (
            self._packed[side]
            .mapInArrow(extract_ids, "side string, id bigint, block int")
            .distinct()
        )

    def keep_in_place(self, messages: DataFrame) -> DataFrame:
        """Materialise a step's messages without a shuffle, bucketed by ``home``, which is null for replicas."""
        with_home_df = messages.withColumn(
            "home", F.when(F.col("is_home"), F.col("block"))
        )
        return materialise_in_buckets(
            with_home_df, self._n_tasks, "home", in_place=True
        )

    def apply(
        self,
        side: str,
        is_hot: bool,
        step: BlockStep,
        schema: str,
        others: Vectors,
        own: Vectors | None = None,
    ) -> DataFrame:
        """Apply ``step`` to each of a side's hot or regular blocks, as selected by ``is_hot``.

        If ``own`` is a DataFrame, a hot id's vector reaches only one of the blocks it is split across; the rest get NaN.
        """
        read_others = _make_vector_reader(others, "others")
        read_own = _make_vector_reader(own, "own")

        def process_block(block: Block, messages: pa.Table | None) -> pa.RecordBatch:
            return step(
                block,
                read_others(block.others, messages),
                read_own(block.ids, messages),
            )

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                process_block(block, None)
                for batch in batches
                for block in _unpack_blocks(batch)
            )

        message_dfs = []
        blocks_df = self._packed[side].where(F.col("is_hot") == is_hot)
        if isinstance(others, DataFrame):
            message_dfs.append(others.withColumn("whose", F.lit("others")))
        if isinstance(own, DataFrame):
            message_dfs.append(own.where("is_home").withColumn("whose", F.lit("own")))
        if not message_dfs:
            return blocks_df.mapInArrow(process_partition, schema)
        return _cogroup_by_block(
            blocks_df, self._delivered(message_dfs), process_block, schema
        )

    def apply_through_users(
        self,
        solve: Callable[[Block, np.ndarray], np.ndarray],
        step: Callable[[Block, bool, np.ndarray], pa.RecordBatch],
        schema: str,
        item_vectors: Vectors,
        width: int,
    ) -> DataFrame:
        """Apply ``step`` to all item blocks, hot or regular, using ``solve`` to get user vectors from ``item_vectors``.

        User vectors are never materialised. Each is computed in the task that processes its home block, and once more
        beforehand if other blocks also need it. Hot users are not supported. Columns that ``step`` omits are null.
        """
        read_items = _make_vector_reader(item_vectors, "others")
        empty_table = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

        def build_replicas(block: Block, others: np.ndarray, _: None) -> pa.RecordBatch:
            indices, inverse = np.unique(block.sent, return_inverse=True)
            return pack_messages(
                block.sent_to,
                block.ids[block.sent],
                solve(block.only(indices), others)[inverse],
            )

        def process_group(blocks: pa.Table, messages: pa.Table) -> pa.Table:
            blocks = blocks.rename_columns({"home": "block"})
            chunks = [
                unpack_messages(
                    messages.filter(pc.equal(messages["whose"], "users")), width
                )
            ]
            for block in _unpack_blocks(blocks.filter(blocks["is_user"])):
                chunks.append(
                    (
                        block.ids,
                        solve(block, read_items(block.others, messages)).astype(
                            np.float32
                        ),
                    )
                )
            ids, vectors = map(np.concatenate, zip(*chunks))
            order = np.argsort(ids)
            item_blocks = blocks.filter(pc.invert(blocks["is_user"]))
            results = [empty_table]
            for block, is_hot in zip(
                _unpack_blocks(item_blocks), item_blocks["is_hot"].to_pylist()
            ):
                user_vectors = vectors[
                    order[ids.searchsorted(block.others, sorter=order)]
                ]
                results.append(pa.table(step(block, is_hot, user_vectors)))
            return pa.concat_tables(results, promote_options="default")

        message_dfs = [
            self.apply(
                "user", False, build_replicas, MESSAGE_SCHEMA, item_vectors
            ).withColumn("whose", F.lit("users"))
        ]
        if isinstance(item_vectors, DataFrame):
            message_dfs.append(item_vectors.withColumn("whose", F.lit("others")))
        # Spark only recognises that a union of two tables preserves bucketing if the bucket column has a distinct name.
        users_df, items_df = (
            self._packed[side].withColumnRenamed("block", "home") for side in SIDES
        )
        blocks_df = users_df.withColumn("is_user", F.lit(True)).union(
            items_df.withColumn("is_user", F.lit(False))
        )
        cogrouped = blocks_df.groupBy("home").cogroup(
            self._delivered(message_dfs).groupBy("block")
        )
        return cogrouped.applyInArrow(process_group, schema)

    def meet(
        self,
        side: str,
        rows_df: DataFrame,
        func: Callable[[Block, pa.Table], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Cogroup a side's blocks with ``rows_df`` on ``block`` and apply ``func`` to each block with matching rows."""
        return _cogroup_by_block(self._packed[side], rows_df, func, schema)

    def _delivered(self, message_dfs: Sequence[DataFrame]) -> DataFrame:
        """Union the messages that have a destination block. Co-partitioning with the blocks avoids another shuffle."""
        payload_cols = ["ids", "vector", "whose"]
        local_dfs = [
            df.select(F.col("home").alias("block"), *payload_cols)
            for df in message_dfs
            if "home" in df.columns
        ]
        remote_dfs = (
            df.where(F.isnull("home")) if "home" in df.columns else df
            for df in message_dfs
        )
        remote_df = reduce(
            DataFrame.union, (df.select("block", *payload_cols) for df in remote_dfs)
        )
        parts = (
            [remote_df.repartition(self._n_tasks, "block"), *local_dfs]
            if local_dfs
            else [remote_df]
        )
        return reduce(DataFrame.union, parts).where(F.isnotnull("block"))

    def _hashed(self, *columns: str) -> Column:
        return F.pmod(F.xxhash64(*columns), F.lit(self._n_blocks)).cast("int")

    def _with_shared_homes(self, cells: DataFrame, n_ratings: int) -> DataFrame:
        """Assign home blocks, co-locating each item with the user block that holds at least half of its ratings, if any.

        The threshold limits the ratings of co-located items to twice those of the user block.
        """
        user_homes_df = group_users(
            cells.where("not user_is_hot"), F.count("*"), n_ratings / self._n_blocks
        )
        joined_df = lookup_join(
            cells, user_homes_df.toDF("user_id", "user_home"), ["user_id"]
        )
        # Salt regular items too: without hot items a null salt is a constant, so Spark reshuffles before each window.
        salt = F.when(F.col("item_is_hot"), self._hashed("user_id")).otherwise(
            self._hashed("item_id")
        )
        joined_df = joined_df.withColumn("piece", salt)
        item_keys = ["item_id", "piece"]
        item_window = Window.partitionBy(*item_keys)
        home_window = Window.partitionBy(*item_keys, "user_home")
        counted_df = joined_df.repartition(*item_keys).withColumn(
            "n_here", F.count("user_home").over(home_window)
        )
        has_majority = 2 * F.max("n_here").over(item_window) >= F.count("*").over(
            item_window
        )
        most_common_home = F.max(F.struct("n_here", "user_home")).over(item_window)[
            "user_home"
        ]
        item_home = F.when(has_majority, most_common_home).otherwise(
            self._hashed("item_id")
        )
        return counted_df.withColumn("item_home", item_home).drop("piece", "n_here")


def other_side(side: str) -> str:
    """Return ``item`` for ``user``, and vice versa."""
    return SIDES[1 - SIDES.index(side)]


def build_block_messages(
    block: Block, vectors: np.ndarray, with_replicas: bool
) -> pa.RecordBatch:
    """Pack a block's vectors into messages for its home block and, optionally, for the other blocks that need them."""
    n_home = len(block.ids)
    replica_slice = slice(None if with_replicas else 0)
    indices = np.concatenate([np.arange(n_home), block.sent[replica_slice]])
    dest_blocks = np.concatenate(
        [np.full(n_home, block.number, np.int32), block.sent_to[replica_slice]]
    )
    return pack_messages(
        dest_blocks, block.ids[indices], vectors.astype(np.float32)[indices]
    )


def pack_messages(
    dest_blocks: np.ndarray, ids: np.ndarray, vectors: np.ndarray
) -> pa.RecordBatch:
    """Pack row vectors into messages, batching consecutive rows by destination. ``dest_blocks[0]`` is the home block."""
    row_bytes = 4 * vectors.shape[1]
    starts = np.union1d(
        np.flatnonzero(np.diff(dest_blocks)) + 1,
        np.arange(0, len(ids), max(1, MESSAGE_BYTES // row_bytes)),
    )
    offsets = np.append(starts, len(ids))
    buffers = [
        None,
        pa.py_buffer(offsets * row_bytes),
        pa.py_buffer(np.ascontiguousarray(vectors, np.float32)),
    ]
    payloads = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
        pa.binary()
    )
    id_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
    dests = dest_blocks[starts]
    return pa.record_batch(
        {
            "block": dests,
            "is_home": dests == dest_blocks[:1],
            "ids": id_lists,
            "vector": payloads,
        }
    )


def unpack_messages(
    messages: pa.Table | pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise messages into an array of ids and the matrix of their vectors."""
    values = np.frombuffer(b"".join(messages["vector"].to_pylist()), np.float32)
    return flatten(messages["ids"]), values.reshape(-1, width)


def _cogroup_by_block(
    blocks_df: DataFrame,
    rows_df: DataFrame,
    func: Callable[[Block, pa.Table], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    def process_group(blocks: pa.Table, rows: pa.Table) -> pa.Table:
        results = [func(block, rows) for block in _unpack_blocks(blocks) if len(rows)]
        return pa.Table.from_batches(results) if results else pa.table({})

    return (
        blocks_df.groupBy("block")
        .cogroup(rows_df.groupBy("block"))
        .applyInArrow(process_group, schema)
    )


def _make_vector_reader(
    vectors: Vectors | None, source: str
) -> Callable[[np.ndarray, pa.Table | None], np.ndarray | None]:
    """Return a function that looks up vectors by id, either in the broadcast or in the messages sent to a block."""

    def read_from_broadcast(
        ids: np.ndarray, messages: pa.Table | None
    ) -> np.ndarray | None:
        return (
            None
            if vectors is None
            else vectors.value[1][vectors.value[0].searchsorted(ids)]
        )

    def read_from_messages(ids: np.ndarray, messages: pa.Table) -> np.ndarray:
        width = len(messages["vector"][0].as_py()) // len(messages["ids"][0]) // 4
        received_ids, matrix = unpack_messages(
            messages.filter(pc.equal(messages["whose"], source)), width
        )
        indices = (
            pc.index_in(ids, pa.array(received_ids, pa.int64()))
            .fill_null(-1)
            .to_numpy()
        )
        return np.vstack([matrix, np.full((1, width), np.nan, np.float32)])[indices]

    return read_from_messages if isinstance(vectors, DataFrame) else read_from_broadcast


def _pack_block(cells: pa.Table) -> pa.Table:
    cells = cells.sort_by([("id", "ascending"), ("other_id", "ascending")])
    ids, id_indices, counts = np.unique(
        cells["id"], return_inverse=True, return_counts=True
    )
    others, other_indices = np.unique(cells["other_id"], return_inverse=True)
    other_blocks = cells["other_block"].to_numpy().astype(np.int64)
    is_remote = other_blocks != cells["block"][0].as_py()
    dest_blocks, send_indices = np.divmod(
        np.unique((other_blocks * len(ids) + id_indices)[is_remote]), len(ids)
    )
    arrays = (
        ids,
        counts,
        others,
        other_indices,
        cells["rating"].to_numpy(),
        send_indices,
        dest_blocks,
    )
    packed = (
        [values.astype(dtype).tobytes()]
        for values, dtype in zip(arrays, BLOCK_ARRAY_DTYPES.values())
    )
    return pa.table(
        [cells["block"][:1], cells["is_hot"][:1], *packed],
        names=["block", "is_hot", *BLOCK_ARRAY_DTYPES],
    )


def _unpack_blocks(packed: pa.RecordBatch | pa.Table) -> Iterator[Block]:
    for row in range(len(packed)):
        arrays = (
            np.frombuffer(packed[name][row].as_py(), dtype)
            for name, dtype in BLOCK_ARRAY_DTYPES.items()
        )
        yield Block(packed["block"][row].as_py(), *arrays)
