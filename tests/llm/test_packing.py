"""Tests that sequence packing preserves every document and adds little padding."""

from __future__ import annotations

import struct
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from kinrank.llm import packing, queries
from kinrank.llm.packing import OpenWindows, Piece, pack_sequences
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    edge_case_documents,
    read_stored_rows,
)


def expected_pieces(rows, encode, length):
    for doc_id, text, _ in rows:
        ids = [*encode(text), 1]
        yield from (
            (doc_id, start, len(ids), ids[start : start + length])
            for start in range(0, len(ids), length)
        )


def test_packer_uses_best_fit_and_evicts_fullest_window():
    packer = OpenWindows(length=10, n_open=2)
    closed = packer.place(
        Piece(0, 0, length, length, b"") for length in (5, 7, 2, 10, 6, 4)
    )
    assert [[piece.length for piece in window] for window in closed] == [
        [10],
        [7, 2],
        [6, 4],
    ]
    assert packer.rooms == [5]


def reference_best_fit(lengths, capacity, n_open):
    """Return closed then open windows as lists of ``(index, length)``. Ties go to the most recently used window."""
    closed, open_windows = [], []

    def free_space(window):
        return capacity - sum(length for _, length in window)

    for piece in enumerate(lengths):
        window = min(
            (window for window in open_windows if free_space(window) >= piece[1]),
            key=free_space,
            default=[],
        )
        open_windows = [other for other in open_windows if other is not window]
        window.append(piece)
        if free_space(window) and len(open_windows) == n_open:
            closed.append(min(open_windows, key=free_space))
            open_windows.remove(closed[-1])
        if free_space(window):
            open_windows.insert(0, window)
        else:
            closed.append(window)
    return closed + sorted(open_windows, key=free_space)


@given(st.lists(st.integers(1, 20), max_size=200), st.integers(1, 6))
def test_packer_matches_reference_best_fit(lengths, n_open):
    packer = OpenWindows(20, n_open)
    closed = list(
        packer.place(
            Piece(doc_id, 0, length, length, b"")
            for doc_id, length in enumerate(lengths)
        )
    )
    windows = [
        [(piece.doc_id, piece.length) for piece in window]
        for window in closed + packer.windows
    ]
    assert windows == reference_best_fit(lengths, 20, n_open)


def test_edge_case_documents_round_trip(
    spark, as_if_large_corpus, monkeypatch, vocabulary, encode
):
    monkeypatch.setattr(packing, "MERGED_WINDOWS", 6)
    rows = edge_case_documents()
    docs = create_documents_df(spark, rows, clashing=True).repartition(5)
    sequences = pack_sequences(
        docs, vocabulary, end_id=1, length=512, n_open=3
    ).collect()

    actual = []
    for sequence in sequences:
        ids, lengths = np.frombuffer(sequence.ids, "<u4").tolist(), [
            piece.length for piece in sequence.pieces
        ]
        assert [
            *(piece.offset for piece in sequence.pieces),
            sequence.n_tokens,
        ] == list(accumulate(lengths, initial=0))
        assert len(ids) == (
            sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else 512
        )
        assert set(ids[sequence.n_tokens :]) <= {1}
        actual += [
            (p.doc_id, p.start, p.doc_tokens, ids[p.offset : p.offset + p.length])
            for p in sequence.pieces
        ]
    assert sort_rows(actual) == sort_rows(expected_pieces(rows, encode, 512))
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_merges_partial_windows_across_partitions(spark, vocabulary):
    docs = create_documents_df(
        spark, [(doc_id, "the the the") for doc_id in range(8)]
    ).repartition(8)
    assert [
        row.n_tokens
        for row in pack_sequences(docs, vocabulary, end_id=1, length=16).collect()
    ] == [16, 16]


def test_empty_input_returns_no_sequences(spark, vocabulary):
    assert pack_sequences(
        create_documents_df(spark, []), vocabulary, end_id=1
    ).isEmpty()


def test_packed_pieces_on_sample_data(spark, sample_folder, encode):
    pieces = queries.packed_pieces(spark, sample_folder).collect()
    assert sort_rows(row[:5] for row in pieces) == sort_rows(
        (
            doc_id,
            start,
            len(ids),
            zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
            n_tokens,
        )
        for doc_id, start, n_tokens, ids in expected_pieces(
            read_stored_rows(sample_folder), encode, 2048
        )
    )
    token_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
    assert max(token_counts.values()) <= 2048 and sum(
        token_counts.values()
    ) > 0.98 * 2048 * len(token_counts)
