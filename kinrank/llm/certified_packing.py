"""Bin packing of whole documents into as few sequences as possible, with lower bounds that certify the result.

Pieces are sorted by length and assigned round-robin to bounded-size partitions, so all partitions get the same length
distribution. Each is packed with best-fit decreasing. Dual feasible functions (Fekete and Schepers, 2001) then give a
lower bound on the number of sequences it needs. A partition that meets this bound is *certified* optimal and is final.

Partitions with an optimality gap keep their full sequences. Their remaining sequences go through an exchange round:
they are repartitioned and repacked, and the new packing is accepted only where it uses fewer sequences. Rounds repeat
until every partition is certified, the packing meets the global lower bound, or a round brings no improvement.

Only keys and lengths are shuffled during packing. Token ids are written once and joined to their placements at the end.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinrank.llm.batches import lengths_to_offsets, pack, iter_text_chunks
from kinrank.llm.text import prepare_texts_for_arrow
from kinrank.llm.tokens import SharedTokenizer
from kinrank.operators.ordering import with_running_totals
from kinrank.session import materialise, temporary_scratch

# Target number of pieces packed per task.
PARTITION_PIECES = 32_768

# The lower bound is maximized over staircase functions with up to this many steps.
MAX_STEPS = 24

PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
PLACEMENT_COLUMNS = ["key", "length", "sequence_id", "offset"]
PACKED_SCHEMA = (
    "key bigint, length bigint, sequence_id bigint, offset bigint, is_full boolean, "
    "partition bigint, n_sequences bigint, lower_bound bigint"
)


class Placement(NamedTuple):
    """The assignment of pieces to sequences, with lower bounds that measure its optimality gap.

    ``places`` has ``(key, length, sequence_id, offset)``. ``certificates`` has ``(exchange, partition, n_sequences,
    lower_bound)`` for every packed partition. The ``lower_bound`` field is the global bound over all pieces.
    """

    places: DataFrame
    certificates: DataFrame
    n_sequences: int
    lower_bound: int


class Packing(NamedTuple):
    """The ``pieces`` of all documents, as ``(doc_id, piece, start, length, ids, key)``, and their ``placement``."""

    pieces: DataFrame
    placement: Placement

    def placed(self, carry: Sequence[Column | str] = ("ids",)) -> DataFrame:
        """Join pieces to their placements, returning ``(doc_id, piece, start, length, <carry>, sequence_id, offset)``."""
        pieces = self.pieces.select("key", "doc_id", "piece", "start", "length", *carry)
        return pieces.join(self.placement.places.drop("length"), "key").drop("key")

    def sequences(self) -> DataFrame:
        """Return one row per sequence with ``sequence_id``, ``n_tokens``, ordered ``doc_ids`` and unpadded ``ids``."""
        parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "parts"
        )
        grouped = (
            self.placed()
            .groupBy("sequence_id")
            .agg(F.sum("length").alias("n_tokens"), parts)
        )
        ids = F.aggregate(
            "parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part)
        )
        return grouped.select(
            "sequence_id",
            "n_tokens",
            F.col("parts.doc_id").alias("doc_ids"),
            ids.alias("ids"),
        )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048
) -> Packing:
    """Tokenize each document, append ``end_id``, and pack the results into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split, and every piece but the first then fills a whole sequence. Token
    ids are stored as little-endian unsigned 32-bit integers.

    Null or empty text is packed as just the end id. Every row is packed, including duplicates and rows with a null id.
    Pieces of equal length are processed in input order. Other columns are ignored, and empty input produces no
    sequences.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield _split_into_pieces(
                chunk["doc_id"], *tokenizer.encode(chunk["text"], end_id), capacity
            )

    with SharedTokenizer(docs.sparkSession, tokenizer_path) as tokenizer:
        tokenized = prepare_texts_for_arrow(docs).mapInArrow(
            tokenize_and_split, PIECES_SCHEMA
        )
        pieces = materialise(
            tokenized.withColumn("key", F.monotonically_increasing_id())
        )
    return Packing(pieces, place_pieces(pieces, capacity))


def place_pieces(pieces: DataFrame, capacity: int) -> Placement:
    """Assign pieces to sequences. Each row needs a unique integer ``key`` and a ``length`` from 1 to ``capacity``.

    A sequence's id is the key of its first piece.
    """
    pieces = pieces.select(F.col("key").cast("long"), F.col("length").cast("long"))
    histogram = np.zeros(capacity + 1, np.int64)
    is_valid_length = F.col("length").between(1, capacity)
    for length, count in (
        pieces.groupBy(F.when(is_valid_length, F.col("length"))).count().collect()
    ):
        if length is None:
            raise ValueError(f"{count} pieces have no length from 1 to {capacity}")
        histogram[length] = count
    global_bound = lower_bound(histogram)
    n_finalized = int(histogram[capacity])

    finalized = [
        pieces.filter(F.col("length") == capacity)
        .select("*", "key", F.lit(0).cast("long"))
        .toDF(*PLACEMENT_COLUMNS)
    ]
    may_improve = (F.col("n_sequences") > F.col("lower_bound")) & ~F.col("is_full")
    is_first_piece = F.col("offset") == 0
    with temporary_scratch(pieces.sparkSession) as materialise_outside:
        partitioned = _partition_by_length(
            pieces.filter(F.col("length") < capacity), int(histogram[:capacity].sum())
        )
        certificates, prev_n_sequences = [], math.inf
        while True:
            packed = materialise(
                partitioned.groupBy("partition").applyInArrow(
                    lambda group: _repack(group, capacity), PACKED_SCHEMA
                )
            )
            certificate = packed.select(
                "partition", "n_sequences", "lower_bound"
            ).distinct()
            certificates.append(
                certificate.select(F.lit(len(certificates)).alias("exchange"), "*")
            )
            count_exprs = map(
                F.count_if, (is_first_piece, is_first_piece & may_improve, may_improve)
            )
            n_packed, n_open, n_open_pieces = packed.agg(*count_exprs).first()
            n_sequences = n_finalized + n_packed
            if not n_open or n_sequences in (global_bound, prev_n_sequences):
                break
            finalized.append(packed.filter(~may_improve).select(*PLACEMENT_COLUMNS))
            n_finalized, prev_n_sequences = n_sequences - n_open, n_sequences
            partitioned = _partition_by_sequence(
                packed.filter(may_improve), n_open_pieces, seed=len(certificates)
            )

        placements = materialise_outside(
            reduce(DataFrame.union, finalized, packed.select(*PLACEMENT_COLUMNS))
        )
        return Placement(
            placements,
            materialise_outside(reduce(DataFrame.union, certificates)),
            n_sequences,
            global_bound,
        )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items into bins, returning each item's bin id (the index of the bin's first item) and offset in that bin.

    Items are placed longest first, each in the bin it fits most tightly. Ties go to the most recently used bin.
    """
    order = np.argsort(-lengths, kind="stable")
    bin_ids = np.empty_like(order)
    offsets = np.empty_like(order)
    # Bit r of ``residual_mask`` is set while some bin has a residual capacity of exactly r.
    bins_by_residual = defaultdict(list)
    residual_mask = 0
    for index, length in zip(order.tolist(), lengths[order].tolist()):
        residual, bin_id = capacity, index
        if fit_mask := residual_mask >> length:
            residual = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
        bin_ids[index], offsets[index] = bin_id, capacity - residual
        bins_by_residual[residual - length].append(bin_id)
        residual_mask |= 1 << (residual - length)
    return bin_ids, offsets


def lower_bound(histogram: np.ndarray) -> int:
    """Return a lower bound on the number of bins needed for ``histogram[x]`` pieces of each length ``x``.

    The bin capacity is the last index of the histogram. A dual feasible function transforms lengths so that any set
    that fits in a bin still fits, which makes the transformed volume a valid bound. The functions used here first round
    lengths down with a staircase function. Then, for each threshold, pieces within the threshold of the capacity count
    as a full bin, and pieces shorter than the threshold count as zero.
    """
    capacity = len(histogram) - 1
    lengths = np.arange(capacity + 1)
    thresholds = np.arange(capacity // 2 + 1)
    # Use arbitrary-precision Python integers so that volumes stay exact for any number of pieces.
    counts = histogram.astype(object)
    n_large_pieces = np.append(0, counts[::-1].cumsum())[thresholds]

    best_bound = 0
    for steps in range(MAX_STEPS + 1):
        rounded, scaled_capacity = lengths, capacity
        if steps:
            quotient, remainder = np.divmod((steps + 1) * lengths, capacity)
            rounded = np.where(remainder == 0, steps * lengths, quotient * capacity)
            scaled_capacity = steps * capacity
        cumulative_volumes = np.append(0, (counts * rounded).cumsum())
        medium_volumes = (
            cumulative_volumes[capacity - thresholds + 1]
            - cumulative_volumes[thresholds]
        )
        best_bound = max(
            best_bound, (n_large_pieces - (-medium_volumes // scaled_capacity)).max()
        )
    return int(best_bound)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray, capacity: int
) -> pa.RecordBatch:
    doc_lengths = np.diff(bounds)
    n_pieces = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    piece_indices = (
        np.arange(len(doc_indices)) - lengths_to_offsets(n_pieces)[doc_indices]
    )
    ends = (
        doc_lengths[doc_indices]
        - (n_pieces[doc_indices] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    columns = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        ends - lengths,
        lengths,
        pack(ids, lengths_to_offsets(lengths)),
    ]
    return pa.record_batch(columns, names=["doc_id", "piece", "start", "length", "ids"])


def _partition_by_length(pieces: DataFrame, n_pieces: int) -> DataFrame:
    """Assign pieces to partitions round-robin, longest first. Each piece starts in its own sequence."""
    ranked = with_running_totals(pieces, [F.desc("length"), "key"], {"turn": F.lit(1)})
    singletons = ranked.withColumns(
        {"sequence_id": F.col("key"), "offset": F.lit(0).cast("long")}
    )
    return _assign_partitions(singletons, F.col("turn"), n_pieces)


def _partition_by_sequence(packed: DataFrame, n_pieces: int, seed: int) -> DataFrame:
    """Hash-partition by sequence id, keeping sequences intact so that each partition has a baseline to improve on."""
    return _assign_partitions(packed, F.xxhash64(F.lit(seed), "sequence_id"), n_pieces)


def _assign_partitions(
    placements: DataFrame, partition_key: Column, n_pieces: int
) -> DataFrame:
    n_partitions = max(1, math.ceil(n_pieces / PARTITION_PIECES))
    assigned = placements.select(
        *PLACEMENT_COLUMNS,
        F.pmod(partition_key, F.lit(n_partitions)).cast("int").alias("partition"),
    )
    return assigned.repartitionById(n_partitions, "partition")


def _repack(partition: pa.Table, capacity: int) -> pa.Table:
    """Repack a partition with best-fit decreasing if that saves sequences, and add its sequence count and lower bound."""
    partition = partition.sort_by("key")
    keys, lengths, sequence_ids, offsets = (
        partition[name].to_numpy() for name in PLACEMENT_COLUMNS
    )
    bin_ids, new_offsets = best_fit_decreasing(lengths, capacity)
    if np.count_nonzero(new_offsets == 0) < np.count_nonzero(offsets == 0):
        sequence_ids, offsets = keys[bin_ids], new_offsets
    stats = {
        "partition": partition["partition"][0].as_py(),
        "n_sequences": np.count_nonzero(offsets == 0),
        "lower_bound": lower_bound(np.bincount(lengths, minlength=capacity + 1)),
    }
    placements = dict(zip(PLACEMENT_COLUMNS, (keys, lengths, sequence_ids, offsets)))
    is_full = np.isin(sequence_ids, sequence_ids[offsets + lengths == capacity])
    return pa.table(
        {
            **placements,
            "is_full": is_full,
            **{name: np.full(len(keys), value) for name, value in stats.items()},
        }
    )
