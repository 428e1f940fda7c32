"""Pack documents into training sequences with bounded-space best-fit bin packing (Csirik and Johnson, 2001).

Each input partition is tokenised and packed in one streaming pass, with a fixed number of open windows (bins). Each
piece goes to the window with the least remaining capacity that fits it. If none fits, the fullest window is closed and
a new one is opened. Only the windows still open at the end of a partition are shuffled: these leftovers are grouped
across several partitions, unpacked, and repacked longest piece first (best-fit decreasing).
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate, count, islice, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kinrank.llm.batches import iter_text_chunks
from kinrank.llm.text import prepare_texts_for_arrow
from kinrank.llm.tokens import ID_TYPE, SharedTokenizer
from kinrank.session import materialise

ID_BYTES = ID_TYPE.itemsize

# Approximate number of leftover windows merged per task.
MERGED_WINDOWS = 1024

# Windows are wide rows, so limit the rows per output batch and the bytes per stored row group.
BATCH_WINDOWS, ROW_GROUP_BYTES = 32, 4 << 20

PIECE_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
WINDOWS_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "pieces": pa.list_(PIECE_TYPE),
        "ids": pa.binary(),
        "leftover": pa.bool_(),
    }
)

# Sequence id layout, from the low bits: a counter of this width, a merge-pass flag bit, the partition or merge group id.
COUNTER_BITS = 32


class Piece(NamedTuple):
    """A contiguous span of one document's token ids that is never split across sequences."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


class OpenWindows:
    """Best-fit packer holding at most ``n_open`` partially filled sequences, sorted by remaining capacity."""

    def __init__(self, length: int, n_open: int):
        self.length, self.n_open = length, n_open
        self.rooms: list[int] = []
        self.windows: list[list[Piece]] = []

    def place(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Add each piece to its best-fit window, yielding windows as they are closed."""
        for piece in pieces:
            best_index = bisect_left(self.rooms, piece.length)
            remaining, window = (
                self._take(best_index)
                if best_index < len(self.rooms)
                else (self.length, [])
            )
            remaining -= piece.length
            window.append(piece)
            if remaining == 0:
                yield window
                continue
            if len(self.rooms) == self.n_open:
                yield self._take(0)[1]
            insert_index = bisect_left(self.rooms, remaining)
            self.rooms.insert(insert_index, remaining)
            self.windows.insert(insert_index, window)

    def _take(self, place: int) -> tuple[int, list[Piece]]:
        return self.rooms.pop(place), self.windows.pop(place)


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    length: int = 2048,
    n_open: int = 128,
) -> DataFrame:
    """Pack each document's token ids, followed by ``end_id``, into sequences of at most ``length`` tokens.

    Returns one row per sequence: ``sequence_id``, ``n_tokens``, ``pieces`` (``doc_id``, ``start``, ``length``,
    ``doc_tokens``, ``offset``) and ``ids``, as little-endian unsigned 32-bit integers. The ids are padded to ``length``
    with ``end_id``, unless the token count is a power of two, which can be batched without padding. Only documents
    longer than ``length`` are split, into full sequences and a remainder.

    A null or empty text is packed as ``end_id`` alone. Every row is packed, including duplicates and rows with a null
    id. Best-fit ties go to the most recently used window. Other columns are ignored, and empty input gives empty output.
    """
    if length < 1 or n_open < 1:
        raise ValueError("length and n_open must be at least 1")

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = OpenWindows(length, n_open)
        sequence_ids = count((2 * TaskContext.get().partitionId()) << COUNTER_BITS)
        for chunk in iter_text_chunks(batches, share=0.5):
            token_ids, offsets = tokenizer.encode(chunk["text"], end_id)
            documents = (
                token_ids[start:stop].tobytes()
                for start, stop in pairwise(offsets.tolist())
            )
            closed_windows = packer.place(
                _split_into_pieces(chunk["doc_id"].to_pylist(), documents, length)
            )
            while batch := _to_record_batch(
                islice(closed_windows, BATCH_WINDOWS), sequence_ids, leftover=False
            ):
                yield batch
        yield _to_record_batch(packer.windows, sequence_ids, leftover=True)

    def merge_leftovers(key: tuple[pa.Scalar], leftovers: pa.Table) -> pa.Table:
        pieces = sorted(
            _unpack_windows(leftovers.sort_by("sequence_id")),
            key=lambda piece: -piece.length,
        )
        packer = OpenWindows(length, len(pieces))
        sequence_ids = count((2 * key[0].as_py() + 1) << COUNTER_BITS)
        closed_windows = list(packer.place(pieces))
        return pa.table(
            _to_record_batch(
                closed_windows + packer.windows, sequence_ids, leftover=False
            )
        )

    schema = from_arrow_schema(WINDOWS_SCHEMA)
    with SharedTokenizer(docs.sparkSession, tokenizer_path) as tokenizer:
        packed = materialise(
            prepare_texts_for_arrow(docs).mapInArrow(pack_partition, schema),
            ROW_GROUP_BYTES,
        )
    merge_group = F.floor(
        F.shiftright("sequence_id", COUNTER_BITS + 1) / max(2, MERGED_WINDOWS // n_open)
    )
    merged = (
        packed.where("leftover")
        .groupBy(merge_group)
        .applyInArrow(merge_leftovers, schema)
    )

    n_bytes = F.length("ids")
    padded_bytes = F.when(F.bit_count(n_bytes) == 1, n_bytes).otherwise(
        length * ID_BYTES
    )
    padded_ids = F.rpad("ids", padded_bytes, F.lit(end_id.to_bytes(ID_BYTES, "little")))
    sequences = packed.where("not leftover").union(merged)
    return sequences.select(
        "sequence_id",
        (n_bytes / ID_BYTES).cast("long").alias("n_tokens"),
        "pieces",
        padded_ids.alias("ids"),
    )


def build_piece_index(sequences: DataFrame) -> DataFrame:
    """Return one row per piece with its document span, sequence position, and token id checksum (``ids_crc32``)."""
    piece_bytes = F.substring(
        "ids",
        (F.col("offset") * ID_BYTES + 1).cast("int"),
        (F.col("length") * ID_BYTES).cast("int"),
    )
    return sequences.select("sequence_id", "ids", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        F.crc32(piece_bytes).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def _split_into_pieces(
    doc_ids: Iterable[int | None], documents: Iterable[bytes], length: int
) -> Iterator[Piece]:
    for doc_id, doc_bytes in zip(doc_ids, documents):
        n_tokens = len(doc_bytes) // ID_BYTES
        for start in range(0, n_tokens, length):
            piece_bytes = doc_bytes[start * ID_BYTES : (start + length) * ID_BYTES]
            yield Piece(
                doc_id, start, len(piece_bytes) // ID_BYTES, n_tokens, piece_bytes
            )


def _unpack_windows(windows: pa.Table) -> Iterator[Piece]:
    for window in windows.to_pylist():
        for piece in window["pieces"]:
            byte_offset = piece.pop("offset") * ID_BYTES
            yield Piece(
                **piece,
                ids=window["ids"][
                    byte_offset : byte_offset + piece["length"] * ID_BYTES
                ],
            )


def _to_record_batch(
    windows: Iterable[list[Piece]], sequence_ids: Iterator[int], leftover: bool
) -> pa.RecordBatch:
    rows = []
    for window in windows:
        offsets = accumulate((piece.length for piece in window), initial=0)
        pieces = [(*piece[:-1], offset) for piece, offset in zip(window, offsets)]
        window_bytes = b"".join(piece.ids for piece in window)
        rows.append(
            {
                "sequence_id": next(sequence_ids),
                "pieces": pieces,
                "ids": window_bytes,
                "leftover": leftover,
            }
        )
    return pa.RecordBatch.from_pylist(rows, WINDOWS_SCHEMA)
