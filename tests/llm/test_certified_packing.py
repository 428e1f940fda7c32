"""Test certified packing against a reference packer, the exact optimum of small cases, and a token id round trip."""

from __future__ import annotations

import math
import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinrank.llm import certified_packing, queries
from kinrank.llm.certified_packing import (
    best_fit_decreasing,
    lower_bound,
    pack_documents,
    place_pieces,
)
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    edge_case_documents,
    read_stored_rows,
)


def brute_force_min_bins(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = [
        (*loads[:i], load + first, *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    ]
    return min(
        brute_force_min_bins(rest, capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


def reference_best_fit(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def get_validated_sequence_lengths(placed_pieces, capacity):
    """Return the sorted sequence lengths, asserting that no sequence has gaps or overlaps or exceeds capacity."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(placed_pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return sorted(sequence_lengths.values())


def expected_pieces(rows, encode, capacity):
    for doc_id, text, _ in rows:
        ids = [*encode(text), 0]
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            yield doc_id, piece_index, max(end - capacity, 0), ids[
                max(end - capacity, 0) : end
            ]


def create_pieces_df(spark, lengths):
    return spark.createDataFrame(list(enumerate(lengths)), "key long, length long")


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 30).flatmap(
        lambda cap: st.tuples(st.just(cap), st.lists(st.integers(1, cap), max_size=8))
    )
)
def test_optimum_is_between_lower_bound_and_best_fit(case):
    capacity, lengths = case
    bin_ids, _ = best_fit_decreasing(np.array(lengths, np.int64), capacity)
    loads = np.bincount(bin_ids, lengths)
    assert sorted(loads[loads > 0]) == reference_best_fit(lengths, capacity)
    bound = lower_bound(
        np.bincount(np.array(lengths, np.int64), minlength=capacity + 1)
    )
    assert (
        math.ceil(sum(lengths) / capacity)
        <= bound
        <= brute_force_min_bins(lengths, capacity)
        <= len(set(bin_ids))
    )


@pytest.mark.parametrize(
    "counts, least",
    [({51: 10}, 10), ({34: 10}, 5), ({26: 12}, 4), ({70: 10, 35: 10}, 15)],
)
def test_lower_bound_accounts_for_unusable_capacity(counts, least):
    assert (
        lower_bound(
            np.bincount(list(counts), list(counts.values()), 101).astype(np.int64)
        )
        == least
    )


def test_certified_partitions_skip_exchange(spark, monkeypatch):
    monkeypatch.setattr(certified_packing, "PARTITION_PIECES", 30)
    placement = place_pieces(create_pieces_df(spark, [70, 35, 35] * 40), 100)
    assert sort_rows(placement.certificates) == [
        (0, partition, 20, 20) for partition in range(4)
    ]
    assert placement.n_sequences == placement.lower_bound == 80


def test_exchange_between_partitions_with_optimality_gaps_reduces_sequence_count(
    spark, monkeypatch
):
    monkeypatch.setattr(certified_packing, "PARTITION_PIECES", 60)
    lengths = np.random.default_rng(0).integers(200, 500, 1200).tolist()
    placement = place_pieces(create_pieces_df(spark, lengths), 1000)
    placed_pieces = placement.places.collect()
    certificates = placement.certificates.collect()
    assert sorted(piece[:2] for piece in placed_pieces) == list(enumerate(lengths))
    assert all(row.lower_bound <= row.n_sequences for row in certificates)

    initial_count = sum(row.n_sequences for row in certificates if row.exchange == 0)
    assert initial_count == sum(
        len(reference_best_fit(sorted(lengths, reverse=True)[partition::20], 1000))
        for partition in range(20)
    )
    assert (
        placement.lower_bound
        <= placement.n_sequences
        == len(get_validated_sequence_lengths(placed_pieces, 1000))
        < initial_count
    )


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="2 pieces have no length from 1 to 10"):
        place_pieces(create_pieces_df(spark, [3, 11, None]), 10)


def test_edge_case_documents_round_trip_through_packing(
    spark, as_if_large_corpus, monkeypatch, vocabulary, encode
):
    monkeypatch.setattr(certified_packing, "PARTITION_PIECES", 16)
    rows = edge_case_documents()
    packing = pack_documents(
        create_documents_df(spark, rows, clashing=True).repartition(3),
        vocabulary,
        end_id=0,
        capacity=512,
    )
    placed_pieces = packing.placed(carry=[]).collect()
    sequences = packing.sequences().collect()
    ids = {row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequences}
    actual = (
        (*piece[:3], ids[piece.sequence_id][piece.offset :][: piece.length])
        for piece in placed_pieces
    )
    assert sort_rows(actual) == sort_rows(expected_pieces(rows, encode, 512))
    assert (
        get_validated_sequence_lengths(placed_pieces, 512)
        == sorted(row.n_tokens for row in sequences)
        == sorted(map(len, ids.values()))
    )


def test_empty_input_returns_no_sequences(spark, vocabulary):
    packing = pack_documents(create_documents_df(spark, []), vocabulary, end_id=0)
    assert packing.sequences().isEmpty() and packing.placement[2:] == (0, 0)


def test_tightly_packed_pieces_query_on_sample_data(spark, sample_folder, encode):
    placed_pieces = queries.tightly_packed_pieces(spark, sample_folder).collect()
    assert sort_rows(piece[:5] for piece in placed_pieces) == sort_rows(
        (
            doc_id,
            piece_index,
            start,
            len(ids),
            zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
        )
        for doc_id, piece_index, start, ids in expected_pieces(
            read_stored_rows(sample_folder), encode, 2048
        )
    )
    assert get_validated_sequence_lengths(placed_pieces, 2048) == reference_best_fit(
        [piece.length for piece in placed_pieces], 2048
    )
